"""Brute-force reference implementations of the corpus operators, for (doc_id, text) rows."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from paystrata.llm.bpe import DEFAULT_RANKS_FILE, SPLIT_PATTERN
from paystrata.llm.quality_rules import BOILERPLATE_PHRASES
from paystrata.llm.tokens import DEFAULT_TOKENIZER_FILE
from tests.llm.corpora import lower_ascii, find_connected_components, split_words

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def line_dedup(rows):
    def split_keyed_lines(text):
        return [
            (lower_ascii(line.strip(" \t\n\x0b\x0c\r")), line)
            for line in (text or "").split("\n")
        ]

    ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key, _ in split_keyed_lines(text):
            ids_by_key[key] |= {doc_id} - {None}
    results = Counter()
    for doc_id, text in rows:
        lines = split_keyed_lines(text)
        kept_lines = [
            line
            for key, line in lines
            if doc_id is None or len(key) < 10 or min(ids_by_key[key]) == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return results


def near_dedup(rows):
    def get_shingles(text):
        words = split_words(lower_ascii(text or ""))
        return {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    docs = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in docs
        if doc_id is not None and shingles
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    component = find_connected_components((doc_id for doc_id, _ in rows), edges)
    return Counter(
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in docs
    )


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def apply_line_rules(text):
    """Filter lines with the default rules and return the remaining text and whether to keep the document."""

    def should_drop_line(line):
        words = split_words(line)
        sentence_end = r"""[.!?…。！？؟।]["'”’»)\]]*"""
        n_separators = len(re.findall(r"\||\s[>»›•·/]\s", line))
        n_symbols = sum(map(line.count, "#*$%&|<>!"))
        has_sentence = (
            re.search(rf"{sentence_end}\s*$", line)
            or len(words) >= 10
            and re.search(rf"{sentence_end}\s", line)
        )
        is_menu = n_separators > 1 and len(words) - n_separators <= 4 * (
            n_separators + 1
        )
        is_boilerplate = len(words) <= 30 and any(
            phrase in line.lower() for phrase in BOILERPLATE_PHRASES
        )
        return words and (
            is_menu
            or is_boilerplate
            or not has_sentence
            or n_symbols > max(2, 0.1 * len("".join(words)))
        )

    filtered_text = "\n".join(
        line for line in (text or "").split("\n") if not should_drop_line(line)
    )
    chars_before, chars_after = (
        len("".join(split_words(content))) for content in (text, filtered_text)
    )
    return (
        filtered_text,
        not compute_base_metrics(None, text)[-1] and 2 * chars_after >= chars_before,
    )


def definition(name=DEFAULT_TOKENIZER_FILE):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def encode_texts(texts, name=DEFAULT_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(definition(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@cache
def rank_encoding(name=DEFAULT_RANKS_FILE):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, definition(name).splitlines())
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_repeated_runs(words, min_words=6, min_repeats=4):
    """Find maximal periodic runs as (start, length, period), reporting each only at its smallest period."""
    word_to_id = {word: index for index, word in enumerate(words)}
    ids = np.array([word_to_id[word] for word in words])
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        ends = boundaries[1::2] + period
        long_enough = ends - starts >= max(min_words, min_repeats * period)
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            if not any(
                np.array_equal(ids[start + q : end], ids[start : end - q])
                for q in range(1, period)
            ):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


def run_summary(doc_id, words):
    runs = find_repeated_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest, 1_000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    collapsed_words = collapsed(words, runs)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        sha256(text.encode()).hexdigest()
        for text in (serialized_runs, " ".join(collapsed_words))
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *digests,
        len(words),
        len(words) - len(collapsed_words),
    )
