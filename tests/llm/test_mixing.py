from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from paystrata.llm import deadlines, recipe
from paystrata.llm.mixing import (
    BLOCK_BYTES,
    OTHER_SOURCES,
    mix_sources,
    mixture,
    tempered_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_preserved,
    to_multiset,
    documents,
    records,
    with_clashing_columns,
)
from tests.results import get_executed_plan


def make_documents_with_source(spark, rows):
    return documents(spark, rows, source=pa.string())


@pytest.mark.parametrize(
    "weights",
    [{"a": 50, "b": 30, "c": 20}, {"a": 89, **dict.fromkeys("bcdefg", 7), "h": 1}],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, weights):
    sources = [source for source in weights for _ in range(300)]
    docs = make_documents_with_source(
        spark, [(doc_id, "x" * 10, source) for doc_id, source in enumerate(sources)]
    )
    selected_rows = sorted(
        records(mix_sources(docs, weights, block_size=10).where("selected")),
        key=lambda row: row["slot"],
    )
    block_counts = Counter()
    for slot, row in enumerate(selected_rows):
        assert (
            row["release"] <= row["slot"] == slot < row["deadline"]
            and row["block"] == block_counts[row["source"]]
        )
        block_counts[row["source"]] += 1
        for source, weight in weights.items():
            assert (
                abs(
                    block_counts[source]
                    - Fraction(weight * (slot + 1), sum(weights.values()))
                )
                < 1
            )
    assert block_counts["a"] == 300


def test_supports_weights_with_long_schedule_period(spark):
    docs = make_documents_with_source(
        spark,
        [
            (1, "x" * 10_000, "a"),
            (2, "x" * 10_000, "a"),
            (3, "x", "b"),
            (4, "x", "b"),
            (5, "x", "b"),
        ],
    )
    actual = records(
        mix_sources(docs, {"a": 10_000, "b": 1}, block_size=1).where("selected")
    )
    assert sorted(to_multiset(actual, "slot", "source")) == [
        (0, "a"),
        (10_000, "b"),
        (10_001, "a"),
        (20_001, "b"),
    ]


def test_mixture_returns_selected_rows_in_order_with_one_shuffle(spark):
    rng = random.Random(0)
    weights = {"a": 3, "b": 2, OTHER_SOURCES: 1}
    rows = [
        (n if n % 3 else 7, "x" * rng.randrange(900), rng.choice([*"aabc", None]))
        for n in range(900)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "17")
    docs = make_documents_with_source(session, rows + rows[:1] * 60)
    ordered_df = mixture(docs, weights, block_size=256)
    assert len(re.findall("(?<!Broadcast)Exchange", get_executed_plan(ordered_df))) == 1
    actual = ordered_df.collect()
    assert (
        actual
        == mix_sources(docs, weights, 256)
        .where("selected")
        .orderBy("position")
        .select(docs.columns)
        .collect()
    )

    source_bytes = Counter()
    for row in actual:
        source_bytes[row.source if row.source in weights else OTHER_SOURCES] += len(
            row.text
        )
        assert all(
            abs(source_bytes[name] - source_bytes.total() * weight / 6) < 256 + 900
            for name, weight in weights.items()
        )
    assert (
        sum(row.source == "b" for row in actual) == docs.where("source = 'b'").count()
    )


def test_variable_length_documents_get_contiguous_source_offsets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    rows = [
        (doc_id, "x" * rng.randrange(1, 400), rng.choice("aab"))
        for doc_id in range(600)
    ]
    rows += [(doc_id, letter * 9, "a") for doc_id in (5, None) for letter in "pqrs"]
    mixed_df = mix_sources(
        make_documents_with_source(spark, rows), {"a": 1, "b": 1}, block_size=256
    )
    actual = records(mixed_df)
    for source in "ab":
        offset = 0
        for row in sorted(
            (row for row in actual if row["source"] == source),
            key=lambda row: row["position"],
        ):
            assert (row["block"], row["position"] % 256) == divmod(offset, 256)
            offset += len(row["text"])
    sizes = [
        sum(
            len(row["text"])
            for row in actual
            if row["selected"] and row["source"] == source
        )
        for source in "ab"
    ]
    assert abs(sizes[0] - sizes[1]) < 2 * 256 + 400 and sizes[1] == offset

    reordered_df = mix_sources(
        make_documents_with_source(spark, rows[::-1]).repartition(5),
        {"b": 7, "a": 7},
        block_size=256,
    )
    assert to_multiset(
        records(reordered_df), "doc_id", "text", "position"
    ) == to_multiset(actual, "doc_id", "text", "position")
    assert not any(
        keyword in get_executed_plan(mixed_df)
        for keyword in ("Python", "Pandas", "Arrow", "NestedLoop", "SinglePartition")
    )


def test_schedules_edge_case_rows_and_pools_or_excludes_unlisted_sources(spark):
    rows = [
        (*row, source)
        for row in EDGE_CASE_DOCUMENTS
        for source in ("a", "it's ${b}", "banned", None)
    ]
    docs = with_clashing_columns(make_documents_with_source(spark, rows))
    pooled = records(mix_sources(docs, {"it's ${b}": 1, "banned": 0, OTHER_SOURCES: 2}))
    assert to_multiset(pooled, "doc_id", "text", "source") == Counter(rows)
    assert len(
        {row["position"] for row in pooled if row["source"] != "banned"}
    ) == 3 * len(EDGE_CASE_DOCUMENTS)
    assert {
        (row["slot"], row["selected"]) for row in pooled if row["source"] == "banned"
    } == {(None, False)}
    assert_clashing_columns_preserved(pooled)
    only_a = records(mix_sources(docs, spark.sql("SELECT 'a' AS source, 1 AS weight")))
    assert len(only_a) == len(rows) and all(
        row["selected"] == (row["source"] == "a") for row in only_a
    )


def test_tempered_weights_downweight_large_sources_and_cap_small_source_boost(spark):
    sizes = {"large": 6_400, "medium": 3_500, "small": 70, "rare": 20, None: 10}
    docs = make_documents_with_source(
        spark, [(0, "x" * size, source) for source, size in sizes.items()]
    )
    weights = dict(tempered_weights(docs, block_size=1).collect())
    large_weight = 0.985 * 80 / (80 + 3_500**0.5)
    expected = {
        "large": large_weight,
        "medium": 0.985 - large_weight,
        "small": 0.0105,
        "rare": 0.003,
        None: 0.0015,
    }
    assert {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    } == pytest.approx(expected)


def test_long_tail_sources_track_individual_target_weights(spark):
    sources = ["hot"] * 500 + [f"small {n}" for n in range(1_000)]
    docs = make_documents_with_source(
        spark,
        [(doc_id, "x" * BLOCK_BYTES, source) for doc_id, source in enumerate(sources)],
    )
    actual = sorted(
        records(recipe.schedule_mixture(docs).drop("text")), key=lambda row: row["slot"]
    )
    assert len(actual) == len(sources)
    for row in actual:
        weight = (500**0.5 if row["source"] == "hot" else 1) / (500**0.5 + 1_000)
        assert (
            row["target_weight"] == pytest.approx(weight)
            and row["release"] <= row["slot"] < row["deadline"]
        )
        assert (
            weight * row["slot"] - row["block"] < 1
            and row["block"] + 1 - weight * (row["slot"] + 1) < 1
        )
    selected_rows = [row for row in actual if row["selected"]]
    assert [row["slot"] for row in selected_rows] == list(range(len(selected_rows)))
    assert Counter(row["source"] == "hot" for row in selected_rows) == {
        True: 23,
        False: 1_000,
    }


def test_dataframe_and_dict_weights_produce_same_mixture(spark, monkeypatch):
    monkeypatch.setattr(deadlines, "GROUP_BITS", 4)
    monkeypatch.setattr(deadlines, "SPAN_SLOTS", 23)
    rng = random.Random(0)
    weights = {
        "a": 89,
        "b": 31,
        **dict.fromkeys("cdef", 7),
        "g": 2,
        "absent": 1,
        "banned": 0,
        None: 3,
    }
    sources = [source for source in weights if source != "absent"]
    rows = [
        (doc_id, "x" * rng.randrange(25), rng.choice(sources)) for doc_id in range(350)
    ]
    docs = with_clashing_columns(make_documents_with_source(spark, rows))
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight int"
    )
    actual, expected = (
        records(mix_sources(docs, input_weights, block_size=10))
        for input_weights in (weights_df, weights)
    )
    compared_columns = [
        "doc_id",
        "target_weight",
        "block",
        "release",
        "deadline",
        "selected",
    ]
    assert to_multiset(actual, *compared_columns) == to_multiset(
        expected, *compared_columns
    )
    actual_selected, expected_selected = (
        {row["doc_id"]: row for row in result if row["selected"]}
        for result in (actual, expected)
    )
    assert actual_selected == expected_selected and len(actual_selected) > 50

    # Check the slots of unselected rows too. Each source has one extra block that marks where it is exhausted.
    pending_jobs = []
    expected_slots = {}
    period = sum(weights.values())
    for rank, (source, weight) in enumerate(
        sorted(weights.items(), key=lambda item: item[0] or "~")
    ):
        total_bytes = sum(len(text) or 1 for _, text, name in rows if name == source)
        for block in range(math.ceil(total_bytes / 10) + 1 if weight else 0):
            pending_jobs.append(
                (
                    -(-(block + 1) * period // weight),
                    rank,
                    block * period // weight,
                    source,
                    block,
                )
            )
    slot = -1
    while pending_jobs:
        slot = max(slot + 1, min(job[2] for job in pending_jobs))
        pending_jobs.remove(
            next_job := min(job for job in pending_jobs if job[2] <= slot)
        )
        expected_slots[next_job[3:]] = slot
    assert all(
        row["slot"] == expected_slots.get((row["source"], row["block"]))
        for row in actual
    )


def test_empty_input(spark):
    assert (
        mix_sources(
            make_documents_with_source(spark, []),
            tempered_weights(make_documents_with_source(spark, [])),
        ).count()
        == 0
    )


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": 0.5}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="eights"):
        mix_sources(make_documents_with_source(spark, []), weights)
