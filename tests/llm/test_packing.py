from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from paystrata.llm.packing import SequenceRules, best_fit, pack_in_order, pack_sequences
from tests.llm.corpora import to_multiset, records, with_clashing_columns

RULES = SequenceRules(capacity=100, max_sources=3, separate_sources=[("a", "b")])
SCHEMA = "doc_id bigint, source string, n_tokens bigint, copy_of bigint"


def allowed(pieces):
    sources = {source for _, source, _ in pieces}
    clusters = [cluster for *_, cluster in pieces if cluster is not None]
    fits = sum(size for size, *_ in pieces) <= RULES.capacity
    return (
        fits
        and len(sources) <= 3
        and not {"a", "b"} <= sources
        and len(clusters) == len(set(clusters))
    )


@pytest.mark.parametrize("seed", range(4))
def test_best_fit_assigns_each_piece_to_fullest_eligible_bin(seed):
    rng = random.Random(seed)
    sizes = sorted((rng.randrange(1, 70) for _ in range(400)), reverse=seed % 2 == 0)
    pieces = [
        (size, rng.choice([*"aabcde", None]), rng.choice([0, 0, 1, 2, None, size]))
        for size in sizes
    ]
    bins = defaultdict(list)
    for piece, (bin_id, offset) in zip(
        pieces, best_fit(*map(list, zip(*pieces)), RULES), strict=True
    ):
        loads = {
            key: sum(size for size, *_ in contents)
            for key, contents in bins.items()
            if allowed([*contents, piece])
        }
        assert (
            offset == loads[bin_id] == max(loads.values())
            if loads
            else (bin_id, offset) == (len(bins), 0)
        )
        bins[bin_id].append(piece)


def test_packs_each_token_once_within_constraints_regardless_of_row_order(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice("aabcde"), rng.randrange(1, 260), None)
        for doc_id in range(1_000)
    ]
    rows += [(doc_id, "a", 10, 42) for doc_id in range(1_000, 1_500)]
    rows += [
        (None, None, 5, None),
        *[(7, "c", 100, 1)] * 2,
        (8, "c", None, 2),
        (9, "c", 0, 3),
        (10, "d", 50_001, 4),
    ]

    def pack_rows(rows):
        docs_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
        return records(
            pack_sequences(docs_df, RULES, col("copy_of"), shard_pieces=1_000)
        )

    actual = pack_rows(rows)
    expected = [
        (row[0], start, min(row[2] - start, 100))
        for row in rows
        for start in range(0, row[2] or 0, 100)
    ]
    assert to_multiset(actual, "doc_id", "token_start", "n_tokens") == Counter(expected)
    sequences = defaultdict(list)
    for piece in sorted(actual, key=lambda piece: piece["sequence_offset"]):
        sequence = sequences[piece["sequence_id"]]
        assert piece["sequence_offset"] == sum(size for size, *_ in sequence)
        sequence.append((piece["n_tokens"], piece["source"], piece["cluster"]))
    assert all(map(allowed, sequences.values()))
    assert all(
        piece["sequence_tokens"]
        == sum(size for size, *_ in sequences[piece["sequence_id"]])
        for piece in actual
    )
    # Each of the 500 duplicates needs its own sequence, which cannot also hold pieces over 90 tokens or from source b.
    incompatible_tokens = sum(
        piece["n_tokens"]
        for piece in actual
        if piece["n_tokens"] > 90 or piece["source"] == "b"
    )
    assert 500 + incompatible_tokens / 100 > 0.98 * len(sequences)
    assert to_multiset(pack_rows(rows[::-1]), *actual[0]) == to_multiset(
        actual, *actual[0]
    )


def test_packs_clusters_first_in_descending_size_order(spark):
    rows = [
        (0, "a", 80, None),
        *((doc_id, "a", 9, 1) for doc_id in (1, 2)),
        *((n, "a", 5, 2) for n in range(3, 19)),
    ]
    actual = records(
        pack_sequences(spark.createDataFrame(rows, SCHEMA), RULES, col("copy_of"))
    )
    assert set(to_multiset(actual, "cluster", "sequence_offset")) == {
        (2, 0),
        (1, 5),
        (None, 14),
    }


def test_pack_in_order_only_reorders_pieces_within_a_window(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice("acde"), rng.randrange(1, 160), doc_id % 400)
        for doc_id in range(3_000)
    ]
    docs_df = spark.createDataFrame(rows[::-1], SCHEMA)
    actual = records(
        pack_in_order(
            docs_df, [col("doc_id")], RULES, col("copy_of"), stretch_pieces=200
        )
    )
    ranks = {
        piece: rank
        for rank, piece in enumerate(sorted(to_multiset(actual, "doc_id", "piece")))
    }
    assert len(ranks) == len(actual) == sum(-(-row[2] // 100) for row in rows)

    sequences = defaultdict(list)
    for position, piece in enumerate(
        sorted(actual, key=lambda piece: piece["sequence_id"])
    ):
        assert ranks[piece["doc_id"], piece["piece"]] // 200 == position // 200
        sequences[piece["sequence_id"]].append(
            (piece["n_tokens"], piece["source"], piece["cluster"])
        )
    assert all(map(allowed, sequences.values())) and sum(
        row[2] for row in rows
    ) > 95 * len(sequences)


def test_handles_empty_input(spark):
    assert pack_sequences(spark.createDataFrame([], SCHEMA)).count() == 0
