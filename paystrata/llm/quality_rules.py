"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much content.

The rules follow those published for C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023). Each document
is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from paystrata.llm.arrays import (
    as_text,
    iter_chunks,
    range_mask,
    factorize,
    lengths_to_offsets,
    splitmix64,
    segment_sums,
)
from paystrata.llm.frames import text_column, make_temp_column_names
from paystrata.llm.words import Words, window_hashes

SYMBOLS = b"#*$%&|<>"
# Phrases typical of legal notices, consent banners and page templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
    "click here",
    "skip to content",
    "subscribe to our newsletter",
)

_SENTENCE_MARK = r"""[.!?…。！？؟।]["'”’»)\]]*"""
_MENU_SEPARATOR = r"\||\s[>»›•·/]\s"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
    "lost_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality checks. A non-blank line is rejected by the first rule it matches.

    Navigation: it has two or more menu separators, and at most ``max_words_per_menu_item`` words per item.
    Boilerplate: it has at most ``max_boilerplate_words`` words and a ``boilerplate`` phrase (case-insensitive).
    Punctuation: it has more than two ``SYMBOLS`` or exclamation marks, and they exceed ``max_mark_share`` of its
    characters; or it lacks terminal punctuation, unless it has at least ``min_paragraph_words`` words and contains
    a sentence boundary.

    A document fails the base checks if it has fewer than ``min_words`` words, or if over ``max_repeat_percent`` of
    them are in repeated n-grams of ``repeat_window`` words. It is kept if it passes the base checks and its rejected
    lines account for at most ``max_lost_share`` of its word characters.
    """

    max_words_per_menu_item: float = 4
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    max_mark_share: float = 0.1
    min_paragraph_words: int = 10
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove failing lines from ``text``, and add per-document quality metrics, ``base_failed`` and ``kept``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words`` are computed on the original text. ``n_navigation_lines``,
    ``n_boilerplate_lines`` and ``n_punctuation_lines`` count the removed lines, and ``lost_chars`` counts the code
    points in their words.

    All rows and other columns are preserved, and ids are not used. Null text stays null; like empty text, it gets 0
    for every metric and fails the minimum word count. Blank lines are preserved. Long texts are evaluated in full.
    """

    @arrow_udf(
        ", ".join(["text string", *(f"{name} bigint" for name in _COUNT_COLUMNS)])
    )
    def evaluate_quality(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_apply_quality_rules(chunk, rules) for chunk in iter_chunks(texts)]
        )

    (result_col,) = make_temp_column_names(docs, "result")
    evaluated = docs.withColumn(
        result_col, evaluate_quality.asNondeterministic()(text_column(docs))
    )
    counts = {name: col(result_col)[name] for name in _COUNT_COLUMNS}
    is_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < rules.min_words) | is_repetitive
    output_columns = {
        "text": when(col("text").isNotNull(), col(result_col)["text"]),
        "base_failed": base_failed,
        "kept": ~base_failed
        & (counts["lost_chars"] <= rules.max_lost_share * counts["word_chars"]),
    }
    return evaluated.withColumns(counts | output_columns).drop(result_col)


def _apply_quality_rules(
    texts: pa.LargeBinaryArray, rules: QualityRules
) -> pa.StructArray:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.values
    line_offsets = lines_by_doc.offsets.to_numpy()
    words = Words(lines)

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_starts))

    n_continuation_bytes = count_bytes(words.data & 0xC0 == 0x80)
    char_counts = (
        segment_sums(words.ends - words.starts, words.first) - n_continuation_bytes
    )
    symbol_counts = count_bytes(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    mark_counts = symbol_counts + count_bytes(words.data == ord("!"))
    failure_masks = _flag_failed_lines(
        lines.view(pa.large_string()), words.counts, char_counts, mark_counts, rules
    )
    failed = np.logical_or.reduce(failure_masks)

    doc_indices = np.repeat(np.arange(len(texts)), np.diff(line_offsets))
    is_duplicate = words.counts > 0
    is_duplicate[
        np.unique(
            doc_indices << 32 | lines.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = False
    n_words, word_chars, n_symbols, n_dup_lines, *removal_counts = (
        segment_sums(line_metric, line_offsets)
        for line_metric in (
            words.counts,
            char_counts,
            symbol_counts,
            is_duplicate,
            *failure_masks,
            char_counts * failed,
        )
    )
    n_repeat_words = _count_repeated_words(words, n_words, rules.repeat_window)
    valid_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(~failed)[line_offsets], lines.filter(~failed)
    )
    cleaned = as_text(pc.binary_join(valid_lines, pa.scalar(b"\n", pa.large_binary())))
    columns = [
        cleaned,
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        *removal_counts,
    ]
    return pa.StructArray.from_arrays(columns, ["text", *_COUNT_COLUMNS])


def _flag_failed_lines(
    lines: pa.LargeStringArray,
    n_words: np.ndarray,
    n_chars: np.ndarray,
    n_marks: np.ndarray,
    rules: QualityRules,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return boolean masks of the lines that fail the navigation, boilerplate and punctuation rules."""

    def count_matches(
        pattern: str, mask: np.ndarray, ignore_case: bool = False
    ) -> np.ndarray:
        counts = np.zeros(len(lines), np.int64)
        counts[mask] = pc.count_substring_regex(
            lines.filter(mask), pattern, ignore_case=ignore_case
        ).to_numpy()
        return counts

    n_separators = count_matches(_MENU_SEPARATOR, n_words > 0)
    is_navigation = (n_separators > 1) & (
        n_words - n_separators <= rules.max_words_per_menu_item * (n_separators + 1)
    )
    is_candidate = (n_words > 0) & ~is_navigation
    is_short = (
        is_candidate
        & (n_words <= rules.max_boilerplate_words)
        & bool(rules.boilerplate)
    )
    is_boilerplate = (
        count_matches(
            "|".join(map(re.escape, rules.boilerplate)), is_short, ignore_case=True
        )
        > 0
    )

    is_candidate &= ~is_boilerplate
    is_fragment = is_candidate & (
        count_matches(rf"{_SENTENCE_MARK}\s*$", is_candidate) == 0
    )
    is_fragment &= (
        count_matches(
            rf"{_SENTENCE_MARK}\s", is_fragment & (n_words >= rules.min_paragraph_words)
        )
        == 0
    )
    is_symbol_heavy = (
        is_candidate & (n_marks > 2) & (n_marks > rules.max_mark_share * n_chars)
    )
    return is_navigation, is_boilerplate, is_fragment | is_symbol_heavy


def _count_repeated_words(words: Words, n_words: np.ndarray, width: int) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each document. Hash matches are verified on the text."""
    word_offsets = lengths_to_offsets(n_words)
    doc_indices = np.repeat(np.arange(len(n_words)), n_words)
    ngram_hashes = window_hashes(words.hashes() + splitmix64(doc_indices), width)
    starts = np.flatnonzero(
        doc_indices[: len(ngram_hashes)] == doc_indices[width - 1 :]
    )
    starts = starts[np.argsort(ngram_hashes[starts])]
    hash_matches = np.flatnonzero(ngram_hashes[starts[1:]] == ngram_hashes[starts[:-1]])
    candidate_starts = starts[np.union1d(hash_matches, hash_matches + 1)]
    ngram_codes = factorize(
        words.phrases(candidate_starts, np.full(len(candidate_starts), width))
    )
    doc_ngram_codes = factorize(
        pa.array(doc_indices[candidate_starts] << 32 | ngram_codes)
    )
    repeat_starts = candidate_starts[np.bincount(doc_ngram_codes)[doc_ngram_codes] > 1]
    return segment_sums(
        range_mask(len(words), repeat_starts, repeat_starts + width), word_offsets
    )
