from __future__ import annotations

import random
from functools import partial

import numpy as np

from paystrata.llm import lines
from paystrata.llm.cuckoo import CuckooFilter
from paystrata.llm.lines import LineIndex, remove_duplicate_lines
from paystrata.operators import skew
from tests.llm.brute_force import line_dedup
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_preserved,
    to_multiset,
    documents,
    records,
    with_clashing_columns,
)
from tests.results import max_shuffle_rows, get_executed_plan

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def corpus(ids, seed=0):
    rng = random.Random(seed)

    def random_line():
        return rng.choice(
            ["On every page", "short", "", f" Shared LINE {rng.randrange(150)}\r"]
        )

    return [
        (
            doc_id,
            "\n".join(
                [
                    random_line(),
                    f"only in document {doc_id}",
                    random_line().lower(),
                    random_line(),
                ]
            ),
        )
        for doc_id in ids
    ]


def test_matches_brute_force_with_edge_cases_and_high_shard_load(spark, monkeypatch):
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 150)
    boundary_length_text = "ééééééééé\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ"
    rows = [
        *corpus(range(500)),
        *EDGE_CASE_DOCUMENTS,
        (600, boundary_length_text.lower()),
        (601, boundary_length_text),
    ]
    actual = records(
        remove_duplicate_lines(with_clashing_columns(documents(spark, rows)))
    )
    assert to_multiset(actual, *COLUMNS) == line_dedup(rows)
    assert to_multiset(actual, *COLUMNS)[601, "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ", 3, 1] == 1
    assert_clashing_columns_preserved(actual)


def test_line_keys_collide_only_for_ascii_case_variants(spark):
    characters = [
        chr(code_point)
        for code_point in (*range(0x21, 0xD800), *range(0xE000, 0x110000, 61))
    ]
    keys_df = lines._extract_line_keys(
        documents(spark, [(1, "\n".join(f"é{char}À" for char in characters))]),
        min_chars=1,
    )
    assert keys_df.select("key").distinct().count() == len(characters) - 26


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    initial_rows, bulk_rows, late_rows = (
        corpus(range(100, 110)),
        corpus(range(300), 1)[::-2],
        corpus(range(400, 410), 2),
    )
    bulk_rows = [row for row in bulk_rows if not 100 <= row[0] < 110]
    index = LineIndex.build(documents(spark, initial_rows), n_shards=3).insert(
        documents(spark, bulk_rows)
    )
    index = index.save(str(tmp_path / "index")).insert(
        documents(spark, late_rows + initial_rows)
    )
    deleted_rows = bulk_rows[::2] + initial_rows[:3]
    index = index.delete(documents(spark, [*deleted_rows, (777, None), (None, None)]))

    remaining = [
        row for row in initial_rows + bulk_rows + late_rows if row not in deleted_rows
    ]
    assert to_multiset(
        records(index.deduplicate(documents(spark, remaining))), *COLUMNS
    ) == line_dedup(remaining)
    assert sorted(index.counts.collect()) == sorted(
        LineIndex.build(documents(spark, remaining)).counts.collect()
    )


def test_index_reshards_when_capacity_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 50)
    rows = corpus(range(300))
    index = LineIndex.build(documents(spark, rows[:5]), n_shards=1).insert(
        documents(spark, rows)
    )
    assert (
        index.n_keys
        == index.counts.count()
        <= 50 * index.n_shards
        == 50 * index.filters.count()
    )
    assert to_multiset(
        records(index.deduplicate(documents(spark, rows))), *COLUMNS
    ) == line_dedup(rows)


def test_text_stays_in_jvm_and_only_modified_documents_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rows = [
        *corpus(range(20)),
        *((doc_id, f"nothing shared in {doc_id}") for doc_id in range(20, 2_000)),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    deduped_df = remove_duplicate_lines(documents(session, rows))
    assert to_multiset(records(deduped_df), *COLUMNS) == line_dedup(rows)
    assert (
        "Python" not in get_executed_plan(deduped_df)
        and 0 < max_shuffle_rows(deduped_df) < 100
    )


def test_handles_skewed_lines_when_index_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lines, "lookup_join", partial(skew.lookup_join, heavy_rows=50))
    rows = [*corpus(range(300)), *EDGE_CASE_DOCUMENTS]
    assert to_multiset(
        records(remove_duplicate_lines(documents(spark, rows))), *COLUMNS
    ) == line_dedup(rows)


def test_dropped_lines_are_not_broadcast_when_uncompressed_size_exceeds_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100_000)
    rows = [(doc_id, "\n".join(["On every page"] * 200)) for doc_id in range(300)]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = remove_duplicate_lines(documents(session, rows))
    assert to_multiset(records(deduped_df), *COLUMNS) == line_dedup(rows)
    assert not [
        node
        for node in get_executed_plan(deduped_df).splitlines()
        if "BroadcastHashJoin" in node and "LeftOuter" in node
    ]


def test_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).count() == 0


def test_cuckoo_filter_never_undercounts_and_rarely_overcounts():
    once, twice, absent = np.random.default_rng(0).integers(
        2**64, size=(3, 20_000), dtype=np.uint64
    )
    cuckoo = CuckooFilter(
        CuckooFilter.of(np.concatenate([once, twice, twice])).to_bytes()
    )
    for hashes, expected_count in ((once, 1), (twice, 2), (absent, 0)):
        assert (
            cuckoo.count(hashes).min() == expected_count
            and (cuckoo.count(hashes) > expected_count).mean() < 0.001
        )
    cuckoo.remove(np.concatenate([once, twice]))
    assert cuckoo.count(twice).min() == 1
    cuckoo.remove(twice)
    assert not any(cuckoo.to_bytes())


def test_cuckoo_filter_evicts_until_full_then_reports_overflow():
    hashes = np.random.default_rng(1).integers(2**64, size=4_200, dtype=np.uint64)
    cuckoo = CuckooFilter(bytes(4_096 * 2))
    assert cuckoo.add(hashes[:3_700]) and cuckoo.count(hashes[:3_700]).min() == 1
    assert not cuckoo.add(hashes[3_700:])
