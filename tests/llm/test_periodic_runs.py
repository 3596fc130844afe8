from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from paystrata.llm import periodic_runs
from paystrata.llm.extensions import COVER, PERIOD, LongestCommonExtensionIndex
from paystrata.llm.periodic_runs import (
    RepetitionThresholds,
    collapse_runs,
    summarize_runs,
)
from tests.llm.brute_force import collapsed, run_summary, find_repeated_runs
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_preserved,
    to_multiset,
    documents,
    records,
    with_clashing_columns,
    split_words,
)
from tests.results import get_executed_plan


def nested(rng, depth=3):
    """Generate nested repeats truncated at random, using a vocabulary small enough that runs also overlap by chance."""
    if not depth:
        return rng.choices(["a", "b", "é"], k=rng.randrange(1, 4))
    pattern = nested(rng, depth - 1)
    return (
        rng.choices("abc", k=rng.randrange(3))
        + (pattern * 7)[: rng.randrange(1, 7 * len(pattern))]
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("seed", range(6))
def test_longest_common_extensions_match_brute_force(seed):
    rng = random.Random(seed)
    symbols = (
        [0] * 300
        if seed == 0
        else [ord(word) * 256 for word in nested(rng, 5)[:600] * 2]
    )
    pairs = [rng.sample(range(len(symbols) + 1), 2) for _ in range(4_000)]
    actual = LongestCommonExtensionIndex(np.array(symbols)).between(*np.array(pairs).T)
    assert actual.tolist() == [
        len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs
    ]


@pytest.mark.parametrize(
    "repetition",
    [RepetitionThresholds(), RepetitionThresholds(2, 2), RepetitionThresholds(20, 3)],
    ids=str,
)
def test_runs_match_brute_force(spark, monkeypatch, repetition):
    monkeypatch.setattr(periodic_runs, "PROBES_AT_ONCE", 5_003)
    rng = random.Random(1)
    texts = [nested(rng) for _ in range(400)] + [["a"] * size for size in range(9)] * 2
    for row in records(
        collapse_runs(documents(spark, enumerate(map(" ".join, texts))), repetition)
    ):
        words = texts[row["doc_id"]]
        expected = find_repeated_runs(
            words, repetition.min_words, repetition.min_repeats
        )
        assert [tuple(run.values()) for run in row["runs"]] == expected
        assert row["text"] == " ".join(collapsed(words, expected))
        assert (row["n_words"], row["n_dropped"]) == (
            len(words),
            len(words) - len(row["text"].split()),
        )


def test_preserves_whitespace_outside_runs_and_detects_long_runs_in_full(spark):
    cycle = [f"w{i}" for i in range(30_000)]
    texts = [
        " Go:\n\nha ha\tha  ha ha\nha ! ",
        "no " * 200_000,
        " ".join(cycle * 4),
        " ".join((cycle * 4)[1:]),
    ]
    result_df = collapse_runs(documents(spark, enumerate(texts)))
    rows = records(result_df.orderBy("doc_id"))
    assert [[tuple(run.values()) for run in row["runs"]] for row in rows] == [
        [(1, 6, 1)],
        [(0, 200_000, 1)],
        [(0, 120_000, 30_000)],
        [],
    ]
    assert [row["text"] for row in rows] == [
        " Go:\n\nha ! ",
        "no ",
        " ".join(cycle),
        texts[3],
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    actual = records(
        collapse_runs(with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)))
    )
    assert to_multiset(actual, "doc_id", "text", "n_dropped") == Counter(
        (*row, 0) for row in EDGE_CASE_DOCUMENTS
    )
    assert_clashing_columns_preserved(actual)
    assert collapse_runs(documents(spark, [])).collect() == []
    assert collapse_runs(documents(spark, [(None, None)])).collect() == [
        (None, None, [], 0, 0)
    ]


def test_summary_reports_first_longest_run(spark):
    rows = [(1, "x " * 6 + "a b " * 4 + "y " * 8), (2, None), (2, "no run here")]
    actual = summarize_runs(documents(spark, rows)).collect()
    assert actual == [run_summary(doc_id, split_words(text)) for doc_id, text in rows]
    assert actual[0][1:6] == (3, 6, 8, 2, 4_000) and actual[1][1:6] == (
        0,
        None,
        None,
        None,
        None,
    )
