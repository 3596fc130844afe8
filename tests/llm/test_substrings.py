from __future__ import annotations

import random
from collections import Counter

import pytest

from paystrata.llm import tally
from paystrata.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
    records,
    with_clashing_columns,
    split_words,
)


def brute_force_dedup(rows, width):
    def get_ngrams(text):
        words = split_words(text)
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram.update(dict.fromkeys(get_ngrams(text), doc_id))
    results = Counter()
    for doc_id, text in rows:
        ngrams = get_ngrams(None if doc_id is None else text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        kept_words = tuple(
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        )
        results[
            doc_id,
            len(kept_words) + len(removed_positions),
            len(removed_positions),
            kept_words,
            frozenset(removed_positions),
            text is None,
        ] += 1
    return results


def summarize_result(result_df):
    def summarize_row(row):
        spans = (
            range(span["first_word"], span["first_word"] + span["n_words"])
            for span in row["spans"]
        )
        kept_words = tuple(split_words(row["text"]))
        removed_positions = frozenset().union(*spans)
        return (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            kept_words,
            removed_positions,
            row["text"] is None,
        )

    return Counter(map(summarize_row, records(result_df)))


def make_overlapping_documents(seed, vocab_size):
    """Generate documents by concatenating overlapping slices of a few passages, repeated words and random words."""
    rng = random.Random(seed)
    passages = [random_words(rng, 60, vocab_size) for _ in range(4)] + [
        ["la"] * 60,
        ["tick", "tock"] * 30,
    ]
    rows = []
    for doc_id in rng.sample(range(1_000), 250):
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(50)
            words += rng.choice(passages)[start : start + rng.randrange(8, 40)]
            words += random_words(rng, rng.randrange(3), vocab_size)
        passages += [words] * (len(words) > 50)
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("width", "vocabulary", "frequent"), [(13, 5_000, 2_000), (13, 2, 5), (4, 6, 20)]
)
def test_spans_match_brute_force(spark, width, vocabulary, frequent):
    rows = make_overlapping_documents(width + vocabulary, vocabulary)
    result_df = remove_repeated_passages(
        documents(spark, rows), width, block_bytes=4_000, frequent_anchor=frequent
    )
    assert summarize_result(result_df) == brute_force_dedup(rows, width)


def test_spans_match_brute_force_with_two_stage_anchor_counting(spark, monkeypatch):
    monkeypatch.setattr(tally, "KEYS_PER_SHARD", 100)
    monkeypatch.setattr(tally, "DIRECT_SHARDS", 1)
    rows = make_overlapping_documents(1, 5_000)
    assert summarize_result(
        remove_repeated_passages(documents(spark, rows), block_bytes=4_000)
    ) == brute_force_dedup(rows, 13)


def test_finds_match_across_greedy_factor_boundary_and_preserves_whitespace(spark):
    rows = [(1, "a b c d e"), (2, "d e f g"), (3, "x\n\na b c\td e f g\n y  z")]
    last_row = max(
        records(remove_repeated_passages(documents(spark, rows), 4)),
        key=lambda row: row["doc_id"],
    )
    assert (last_row["text"], last_row["spans"]) == (
        "x\n\n\n y  z",
        [{"first_word": 1, "n_words": 7}],
    )


def test_handles_edge_case_rows_and_extra_columns(spark):
    result_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    )
    assert summarize_result(result_df) == brute_force_dedup(EDGE_CASE_DOCUMENTS, 13)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert summarize_result(
        remove_repeated_passages(documents(spark, rows))
    ) == brute_force_dedup(rows, 13)
