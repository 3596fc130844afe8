from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from paystrata.llm import tally
from tests.building import make_df

SCHEMA = "group bigint, key bigint, mark bigint"
N_SHARDS = 37
HOT_KEY = 7


def run_tally(spark, rows):
    def extract_keys(group):
        return group["key"].to_numpy().astype("uint64"), group[
            "mark"
        ].to_numpy().astype("uint32")

    def with_totals(group, global_counts):
        counts, mark_sums = global_counts.look_up(extract_keys(group)[0])
        return pa.table(
            [*group.columns, counts, mark_sums],
            names=[*group.column_names, "n", "marks"],
        )

    schema = f"{SCHEMA}, n bigint, marks bigint"
    n_keys = N_SHARDS * tally.KEYS_PER_SHARD
    result_df = tally.apply_with_global_counts(
        make_df(spark, SCHEMA, rows), n_keys, extract_keys, with_totals, schema
    )
    return Counter(map(tuple, result_df.collect()))


def brute_force_tally(rows):
    counts, mark_sums = Counter(), Counter()
    for _, key, mark in rows:
        counts[key] += 1
        mark_sums[key] += mark
    return Counter(
        (*row, counts[row[1]], mark_sums[row[1]] % 2**32 if counts[row[1]] > 1 else 0)
        for row in rows
    )


def make_skewed_rows():
    """Generate equal shares of hot, low-cardinality and unique keys, plus a final group with only a unique key."""
    rng = random.Random(0)
    keys = [
        key
        for _ in range(1_000)
        for key in (HOT_KEY, rng.randrange(400), rng.getrandbits(63))
    ]
    return [(rng.randrange(40), key, rng.getrandbits(32)) for key in keys] + [
        (99, -1, 5)
    ]


@pytest.mark.parametrize(
    "direct_shards", [N_SHARDS, 1], ids=["directly", "through relays"]
)
@pytest.mark.parametrize(
    "rows",
    [make_skewed_rows(), [(0, 1, 2)], []],
    ids=["skewed", "no repeats", "no rows"],
)
def test_counts_and_mark_sums_match_brute_force(
    spark, monkeypatch, rows, direct_shards
):
    monkeypatch.setattr(tally, "DIRECT_SHARDS", direct_shards)
    assert run_tally(spark, rows) == brute_force_tally(rows)


def test_hot_key_is_preaggregated_per_block_of_groups(spark, monkeypatch):
    original_ask_shards = tally._ask_shards
    response_dfs = []

    def ask_shards_spy(*args):
        response_dfs.append(original_ask_shards(*args))
        return response_dfs[-1]

    monkeypatch.setattr(tally, "DIRECT_SHARDS", 1)
    monkeypatch.setattr(tally, "_ask_shards", ask_shards_spy)
    rows = [(group, HOT_KEY, 1) for group in range(60)]
    assert run_tally(spark, rows) == brute_force_tally(rows)
    assert [df.count() for df in response_dfs] == [10]
