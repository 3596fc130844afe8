"""Tests for code paths used only on large or skewed data, triggered on small data by lowering their thresholds."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from paystrata.cleaning.flags import DUPLICATE_FLAG, flag_duplicates
from paystrata.operators import rank_sketches, skew, summaries
from paystrata.operators.quantiles import exact_quantiles
from paystrata.operators.ranks import percentile_ranks, with_prefix_sum
from paystrata.operators.sampling import sample_by_key, sample_rows
from paystrata.profiling.sketches import amount_quantiles
from tests.building import column, make_df, index_by_key
from tests.results import max_shuffle_rows, get_executed_plan


@pytest.fixture(scope="module")
def skewed():
    """Return (key, label, amount) rows in which "it's" and null each make up about a third of the key values."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["it's", None, f"k{rng.randrange(40)}"]),
            rng.choice([None, *"abcé"]),
            rng.randrange(500) / 4,
        )
        for _ in range(900)
    ]
    return [*rows, ("empty", None, None), ("tied", "9", 1.0), ("tied", "10", 2.0)]


def test_heavy_keys_are_detected_by_sampling(spark):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )
    assert set(skew.heavy_keys(df, "key", heavy_rows=10_000)) == {"hot", None}
    assert skew.heavy_keys(df, "key") == []


@pytest.fixture
def shuffling(spark, monkeypatch):
    """Return a session with size-based broadcast joins and adaptive query execution disabled."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_heavy_keys_beyond_list_limit_are_spread_across_partitions_and_split_from_light_keys(
    shuffling, monkeypatch
):
    monkeypatch.setattr(skew, "LISTED_HEAVY_KEYS", 2)
    df = shuffling.range(0, 6000, 1, 12).selectExpr(
        "id", "if(id % 6 = 5, id + 10, nullif(id % 6, 0)) AS key"
    )
    lookup_df = shuffling.range(7000).selectExpr("nullif(id, 0) AS key", "id AS value")
    joined = skew.lookup_join(df, lookup_df, "key", heavy_rows=200)
    actual = index_by_key(joined.selectExpr("*", "spark_partition_id() AS task"), "id")
    assert len(actual) == 6000 and all(
        row["value"] == (row["key"] or 0) for row in actual.values()
    )
    assert all(
        len({row["task"] for row in actual.values() if row["key"] == key}) > 1
        for key in (None, 1, 2, 3, 4)
    )

    light_df, heavy_df = skew.split_hot_keys(
        df, "key", skew.heavy_keys(df, "key", 200), heavy_rows=200
    )
    assert (light_df.count(), heavy_df.count(), set(column(heavy_df, "key"))) == (
        1000,
        5000,
        {None, 1, 2, 3, 4},
    )


def test_flag_duplicates_shuffles_only_candidate_duplicates(shuffling):
    id_expr = "CASE WHEN id < 3 THEN NULL WHEN id < 103 THEN string(id % 50) ELSE string(id) END AS transaction_id"
    flagged = flag_duplicates(shuffling.range(20_000).selectExpr("id", id_expr))
    assert {row["id"]: row[DUPLICATE_FLAG] for row in flagged.collect()} == {
        n: n < 103 for n in range(20_000)
    }
    assert 103 <= max_shuffle_rows(flagged) < 150


def test_sampling_unique_rows_before_shuffle_preserves_result(shuffling):
    df = shuffling.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    prefiltered_sample = sample_rows(df, ["key"], 900, seed=7, may_repeat="key < 0")
    assert Counter(prefiltered_sample.collect()) == Counter(
        sample_rows(df, ["key"], 900, seed=7).collect()
    )
    assert 0 < max_shuffle_rows(prefiltered_sample) < 1_200


def test_median_of_large_amounts_does_not_overflow(spark):
    df = make_df(spark, "key string, amount double", [("a", 1e308)])
    assert (
        summaries.summarize_by(
            df, "key", summaries.Measures(medians={"middle": "amount"})
        )
        .first()
        .middle
        == 1e308
    )


def test_large_lookup_join_avoids_broadcast_and_spreads_heavy_keys_across_partitions(
    shuffling,
):
    df = shuffling.range(0, 3000, 1, 12).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    names = {-1: "hot", None: "null", 4: "four", 5: "unused"}
    joined = skew.lookup_join(
        df,
        make_df(shuffling, "key bigint, name string", names.items()),
        "key",
        heavy_rows=200,
    )

    actual = index_by_key(
        joined.selectExpr("*", "spark_partition_id() AS task"), "id"
    ).values()
    assert len(actual) == 3000 and all(
        row["name"] == names.get(row["key"]) for row in actual
    )
    assert "Broadcast" not in get_executed_plan(joined)
    assert all(
        len({row["task"] for row in actual if row["key"] == key}) > 3
        for key in (-1, None)
    )


@pytest.mark.parametrize("n_words", [2**21, 16], ids=["roomy", "crowded"])
def test_semi_and_anti_joins_are_exact_despite_bloom_filter_false_positives(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "_BLOOM_WORDS", n_words)
    keys = [None, *map(str, range(2000))]
    df, lookup_df = (
        make_df(spark, "key string", [(key,) for key in values])
        for values in (keys * 2, keys[::5])
    )
    match_counts = Counter(keys[::5] * 2)
    assert Counter(column(skew.semi_join(df, lookup_df, "key"), "key")) == match_counts
    assert (
        Counter(column(skew.anti_join(df, lookup_df, "key"), "key"))
        == Counter(keys * 2) - match_counts
    )


@pytest.mark.parametrize(
    "heavy",
    [[], ["it's", None, "empty", "tied"], ["k1"] * skew.LISTED_HEAVY_KEYS],
    ids=["none", "some", "many"],
)
def test_summaries_are_independent_of_heavy_key_selection(spark, skewed, heavy):
    frequency_exprs = {"labels": "label", "nothing": "string(NULL)"}
    measures = summaries.Measures(
        {"n": "count(*)"}, frequency_exprs, {"middle": "amount"}
    )
    df = make_df(spark, "key string, label string, amount double", skewed)
    actual = index_by_key(summaries.summarize_by(df, "key", measures, heavy), "key")

    assert {key: row["n"] for key, row in actual.items()} == Counter(
        key for key, _, _ in skewed
    )
    for key, row in actual.items():
        counts = Counter(label for k, label, _ in skewed if k == key and label)
        amounts = [amount for k, _, amount in skewed if k == key and amount is not None]
        assert row["middle"] == (statistics.median(amounts) if amounts else None)
        assert list(row["nothing"].values()) == [0, 0, 0, None, 0, 0.0]
        assert row["labels"] == {
            "n_rows": counts.total(),
            "n_distinct": len(counts),
            "n_repeated": sum(n > 1 for n in counts.values()),
            "top": min(counts, key=lambda label: (-counts[label], label), default=None),
            "top_rows": max(counts.values(), default=0),
            "entropy": pytest.approx(
                -sum(
                    n / counts.total() * math.log(n / counts.total())
                    for n in counts.values()
                )
            ),
        }


@pytest.mark.parametrize(
    ("exact_values", "tasks_per_relay"),
    [(10**6, 100), (1000, 100), (5, 100), (5, 2)],
    ids=["direct", "one pass", "two passes", "several relays"],
)
def test_quantiles_stay_exact_across_refinement_passes(
    spark, monkeypatch, exact_values, tasks_per_relay
):
    monkeypatch.setattr(rank_sketches, "TASKS_PER_RELAY", tasks_per_relay)
    rng = np.random.default_rng(2)
    groups = {
        "skewed": rng.lognormal(0, 4, 30_000),
        "tied in the middle": np.r_[np.zeros(4000), rng.normal(size=8001)],
        "gap in the middle": np.r_[np.zeros(3000), np.ones(3000)],
        "narrow": 1e9 + rng.random(5000) / 1000,
        None: np.array([1.0, 2.0, 10.0, 11.0]),
        "single": np.array([-3.0]),
    }
    rows = [
        ("no values", None),
        *((key, value) for key, values in groups.items() for value in [None, *values]),
    ]
    probabilities = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p999": 0.999}
    df = make_df(spark, "key string, value double", rows).repartition(7, "value")
    actual = index_by_key(
        exact_quantiles(df, "key", "value", probabilities, exact_values=exact_values),
        "key",
    )

    assert actual.pop("no values")["p50"] is None
    assert {key: list(row.values())[1:] for key, row in actual.items()} == {
        key: pytest.approx(
            np.quantile(values, list(probabilities.values())),
            rel=1e-15 if key == "narrow" else 1e-11,
        )
        for key, values in groups.items()
    }


def test_approximate_quantiles_weight_sketches_of_unequal_size_and_range(
    spark, monkeypatch
):
    monkeypatch.setattr(rank_sketches, "TASKS_PER_RELAY", 3)
    columns = (
        "'completed' AS transaction_status_clean",
        "if(id < 4, 'Home', 'Retail') AS mcc_group",
    )
    payments = spark.range(0, 70_000, 1, 7).selectExpr(
        *columns, "double(id) AS transaction_amount"
    )
    actual = {
        (group, p): (n, amount)
        for _, group, p, n, amount in amount_quantiles(payments).collect()
    }

    assert [actual["Home", percentile] for percentile in (25, 50, 75, 90)] == [
        (4, 0),
        (4, 1),
        (4, 2),
        (4, 3),
    ]
    for percentile in (25, 50, 75, 90, 99):
        n, amount = actual["all", percentile]
        assert (
            n == 70_000
            and amount.is_integer()
            and abs(amount / n - percentile / 100) <= rank_sketches.RANK_ERROR
        )


@pytest.mark.parametrize("rows_per_range", [10**6, 60])
def test_percentile_ranks_match_pandas_average_ranks(spark, rows_per_range):
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choice([0.0, 0.0, None, rng.random()]),
            rng.choice([0.3, 0.1 + 0.2, -1.0 * (n % 9)]),
        )
        for n in range(700)
    ]
    df = make_df(spark, "n bigint, a double, b double", rows)
    ranked = percentile_ranks(df, "n", {"pa": "a", "pb": "b"}, rows_per_range)
    actual = ranked.toArrow().to_pandas()
    assert len(actual) == len(rows)
    np.testing.assert_array_equal(
        actual[["pa", "pb"]], actual[["a", "b"]].round(9).rank(pct=True)
    )


def test_prefix_sum_spans_range_partitions_with_composite_keys(spark):
    rows = sorted((n % 3, f"é'{n}", n) for n in range(400))
    df = make_df(spark, "major bigint, minor string, weight bigint", rows[::-1])
    actual = index_by_key(
        with_prefix_sum(df, ["major", "minor"], "weight", "before", rows_per_range=30),
        "weight",
    )
    assert [actual[weight]["before"] for *_, weight in rows] == [
        0,
        *np.cumsum([weight for *_, weight in rows])[:-1],
    ]


def test_sample_rows_ignores_row_order_and_samples_duplicates_individually(spark):
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    sample, shuffled_sample = (
        Counter(column(sample_rows(t, ["key"], 900, seed=7), "key"))
        for t in (df, df.repartition(5))
    )
    assert (
        sample
        == shuffled_sample
        != Counter(column(sample_rows(df, ["key"], 900, seed=8), "key"))
    )
    assert sample.total() == 900
    assert sample.pop(-1) == pytest.approx(300, abs=60) and sample.pop(
        None
    ) == pytest.approx(300, abs=60)
    assert set(sample.values()) == {1}


def test_sample_larger_than_input_returns_all_rows(spark):
    assert sorted(
        column(
            sample_rows(spark.range(5).selectExpr("id % 2 AS id"), ["id"], 9, 1), "id"
        )
    ) == [0, 0, 0, 1, 1]
    assert sorted(column(sample_by_key(spark.range(5), "id", 9, 1), "id")) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_sample_by_key_is_uniform_and_ignores_row_order(spark):
    df = spark.range(20_000)
    sample, shuffled_sample = (
        set(column(sample_by_key(table, "id", 1000, 1), "id"))
        for table in (df, df.repartition(3))
    )
    assert sample == shuffled_sample and len(sample) == 1000
    assert statistics.mean(sample) == pytest.approx(10_000, abs=700)


def broadcast_bytes(plan):
    """Return the total size in bytes of the broadcast exchanges in an executed plan."""
    node_bytes = (
        plan.metrics().apply("dataSize").value()
        if plan.nodeName() == "BroadcastExchange"
        else 0
    )
    return node_bytes + sum(
        broadcast_bytes(plan.children().apply(i)) for i in range(plan.children().size())
    )


@pytest.mark.parametrize(
    "kind", ["bigint({})", "int({})", "string({})", "binary(string({}))"]
)
def test_small_lookup_join_has_bounded_broadcast_size_and_matches_null_keys(
    spark, kind
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = f"{kind.format('nullif(id % 10, 3)')} AS key"
    df = session.range(30).selectExpr("id", key_expr)
    lookup_df = session.range(7).selectExpr(key_expr, "id AS found")
    joined = skew.lookup_join(df, lookup_df, "key").select("id", "found")
    assert sorted(joined.collect()) == [
        (n, n % 10 if n % 10 < 7 else None) for n in range(30)
    ]
    assert (
        0 < broadcast_bytes(joined._jdf.queryExecution().executedPlan()) < 2 * 1024**2
    )


def test_lookup_join_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(skew, "_KEY_HASH", "bigint(coalesce(length({}), 0) % 2)")
    df = make_df(spark, "key string", [("a",), ("b",), ("c",), ("",), ("dd",), (None,)])
    lookup_df = make_df(
        spark, "key string, found bigint", [("a", 1), ("b", 2), ("", 3), (None, 4)]
    )
    joined = skew.lookup_join(df, lookup_df, "key", broadcast=True).collect()
    assert len(joined) == 6 and dict(joined) == {
        "a": 1,
        "b": 2,
        "c": None,
        "": 3,
        "dd": None,
        None: 4,
    }


@pytest.mark.parametrize(
    ("wanted", "listed"),
    [("7", "7L"), ("7L", "7D"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_lookup_join_respects_type_coercion_and_collation(spark, wanted, listed):
    df = spark.sql(f"SELECT explode(array({wanted})) AS key")
    lookup_df = spark.sql(f"SELECT explode(array({listed})) AS key, true AS found")
    assert skew.lookup_join(df, lookup_df, "key", broadcast=True).first().found


@pytest.mark.parametrize(
    ("wanted", "listed"), [("int", "bigint"), ("bigint", "int"), ("bigint", "double")]
)
def test_large_semi_and_anti_joins_match_keys_of_different_numeric_types(
    shuffling, wanted, listed
):
    df = shuffling.range(40).selectExpr(f"{wanted}(id) AS key")
    lookup_df = shuffling.range(0, 40, 2).selectExpr(f"{listed}(id) AS key")
    assert sorted(column(skew.semi_join(df, lookup_df, "key"), "key")) == list(
        range(0, 40, 2)
    )
    assert sorted(column(skew.anti_join(df, lookup_df, "key"), "key")) == list(
        range(1, 40, 2)
    )


def test_bloom_filter_broadcast_has_bounded_memory_overhead(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "_BLOOM_WORDS", 2**17)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    matched = skew.semi_join(session.range(-50, 50), session.range(300_000), "id")
    assert sorted(matched.collect()) == [(n,) for n in range(50)]
    assert (
        0
        < broadcast_bytes(matched._jdf.queryExecution().executedPlan())
        < 3 * 8 * 2**17
    )
