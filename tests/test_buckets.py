"""Test bucket pruning: lookups, merges and refreshes read only the buckets their keys hash to.

To verify this, the tests deliberately corrupt the files in all other buckets so that reading them would fail.
"""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paystrata.features.behaviour import user_features
from paystrata.features.payments import add_purchase_features
from paystrata.plans.merge import PaymentStore, apply_pulls
from paystrata.plans.refresh import REFRESHED_FEATURES, UserStore
from paystrata.session import configure_session
from paystrata.sources import buckets
from paystrata.sources.keyed_table import KeyedTable
from tests.building import column, make_df, payment, pending, make_pull, raw, records
from tests.comparing import assert_same_records, assert_same_rows
from tests.results import QueryResults, get_executed_plan

EXPORT = [pending(transaction_id=f"t{n}", user_id=f"u{n % 640}") for n in range(1_280)]


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(buckets, "MIN_BUCKET_ROWS", 40)


@contextmanager
def only_buckets_of(spark, folder, keys):
    """Temporarily corrupt buckets that none of `keys` hash to, and yield the fraction of bucket files corrupted."""
    hashes = column(
        make_df(spark, "key string", [(key,) for key in keys]).selectExpr(
            "xxhash64(key) AS hash"
        ),
        "hash",
    )
    bucket_files = list(Path(folder).glob("**/bucket_of_*/*.parquet"))
    backups = {}
    for path in bucket_files:
        n_buckets, bucket_id = map(
            int, path.parent.name.removeprefix("bucket_of_").split("=")
        )
        if all(key_hash % n_buckets != bucket_id for key_hash in hashes):
            backups[path] = path.read_bytes()
            path.write_bytes(b"x" * len(backups[path]))
    yield len(backups) / len(bucket_files)
    for path, content in backups.items():
        path.write_bytes(content)


def test_bucket_count_scales_with_rows_before_bucket_size_does():
    counts = [
        buckets.choose_bucket_count(n_rows)
        for n_rows in (0, 524_287, 524_288, 2 * 10**6, 3 * 10**8, 3 * 10**12)
    ]
    assert counts == [1, 1, 2, 4, 1_024, 131_072]


def test_buckets_are_sorted_and_skewed_key_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = session.range(90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 7, hash(id)) AS key", "id"
    )
    buckets.write_buckets(skewed_df, str(tmp_path), "key", 32)

    keys_per_file = [
        pq.read_table(path)["key"].to_pylist() for path in tmp_path.glob("*/*.parquet")
    ]
    assert (
        all(keys == sorted(keys) for keys in keys_per_file)
        and sum(map(len, keys_per_file)) == 90_000
    )
    assert max(keys.count(7) for keys in keys_per_file) <= 15_000
    ((path,),) = buckets.find_bucket_paths(
        session.sql("SELECT 7L AS key"), "key", [str(tmp_path)]
    )
    assert buckets.read_buckets(session, [path]).filter("key = 7").count() == 30_000


def test_key_lookup_matches_filter_across_versions_and_bucket_layouts(
    spark, tmp_path, small_buckets
):
    table = KeyedTable(
        spark, str(tmp_path), "id", bucket_by="id", max_change_sets=3, rewrite_share=0.5
    )
    table.create(spark.range(700).selectExpr("nullif(id % 650, 5) AS id", "0 AS value"))
    table.upsert(
        spark.range(0, 1_000, 6).selectExpr("id", "1 AS value"), deleted="id = 12"
    )
    table.upsert(spark.sql("SELECT 6L AS id, 2 AS value"))
    table.upsert(spark.sql("SELECT explode(array(12L, NULL)) AS id, 3 AS value"))

    keys = [None, 1, 6, 12, 996, 5_000]
    keys_df = make_df(spark, "id bigint", [(key,) for key in keys])
    snapshots = [Counter(table.read(version).collect()) for version in range(4)]
    for version, rows in enumerate(snapshots):
        assert Counter(table.read(version, among=keys_df).collect()) == {
            r: n for r, n in rows.items() if r.id in keys
        }
    for from_version, to_version in ((0, 3), (1, 2), (3, 3)):
        changes = table.differences(from_version, to_version).collect()
        removed, added = (
            Counter(row[:2] for row in changes if row.change == kind)
            for kind in ("removed", "added")
        )
        assert (removed, added) == (
            snapshots[from_version] - snapshots[to_version],
            snapshots[to_version] - snapshots[from_version],
        )


@pytest.mark.parametrize("n_buckets", [4, 64])
def test_buckets_stay_sorted_when_one_task_writes_multiple_buckets(
    spark, tmp_path, n_buckets
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    configure_session(session)
    buckets.write_buckets(
        session.range(9_000).selectExpr("string(hash(id)) AS key"),
        str(tmp_path),
        "key",
        n_buckets,
    )
    keys_per_file = [
        pq.read_table(path)["key"].to_pylist() for path in tmp_path.glob("*/*.parquet")
    ]
    assert (
        all(keys == sorted(keys) for keys in keys_per_file)
        and sum(map(len, keys_per_file)) == 9_000
    )


def test_single_version_diff_avoids_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", bucket_by="id")
    table.create(spark.range(3).selectExpr("id", "0 AS value"))
    table.upsert(spark.range(2, 4).selectExpr("id", "1 AS value"))
    diff_df = table.differences(0, 1)
    assert "hashpartitioning" not in get_executed_plan(diff_df)
    assert sorted(diff_df.collect()) == [
        (2, 0, "removed"),
        (2, 1, "added"),
        (3, 1, "added"),
    ]


def test_lookup_in_empty_bucket_returns_no_rows(spark, tmp_path, small_buckets):
    table = KeyedTable(spark, str(tmp_path), "id", bucket_by="id")
    table.create(spark.range(5_000).selectExpr("1L AS id"))
    assert table.read(among=spark.sql("SELECT 2L AS id")).collect() == []


def test_small_merge_and_refresh_prune_unrelated_buckets(
    spark, tmp_path, small_buckets
):
    first_batch = [
        make_pull(n, 8, transaction_id=f"t{n}", user_id=f"u{n}") for n in range(200)
    ]
    first_batch += [make_pull(n, 8, transaction_id="") for n in range(200, 400)]
    second_batch = [
        make_pull(500, 2, transaction_id="t1", user_id="too old"),
        make_pull(501, 14, transaction_id="t900", user_id="u3"),
        make_pull(502, 14, transaction_id="late", user_id="newcomer"),
        first_batch[-1],
    ]
    store = PaymentStore(spark, str(tmp_path))
    user_store = UserStore(store)
    store.load_export(raw(spark, *EXPORT))
    store.merge(make_df(spark, "later_pulls", first_batch))
    user_store.refresh()

    with only_buckets_of(
        spark, tmp_path, ["t1", "t900", "late", "399", "u3", "u260", "newcomer"]
    ) as corrupt_fraction:
        store.merge(make_df(spark, "later_pulls", second_batch))
        user_store.refresh()
        changes = (
            store.change_feed(after=1)
            .select("change", "transaction_id", "user_id")
            .collect()
        )
        with pytest.raises(Exception, match="Checksum|FAILED_READ_FILE|FOOTER"):
            store.payments.read().collect()
    assert corrupt_fraction > 0.6
    assert sorted(changes) == [
        ("added", "late", "newcomer"),
        ("added", "t900", "u3"),
        ("removed", "t900", "u260"),
    ]

    merged_df = apply_pulls(
        raw(spark, *EXPORT), make_df(spark, "later_pulls", first_batch + second_batch)
    )
    assert_same_rows(
        store.payments.read().select(merged_df.columns).toArrow(), merged_df.toArrow()
    )
    rebuilt_df = user_features(add_purchase_features(merged_df), REFRESHED_FEATURES)
    assert_same_records(
        records(user_store.read().drop("refresh_status")), records(rebuilt_df)
    )
    assert store.quarantine.read().count() == 200


def test_refresh_interrupted_after_ledger_update_catches_up_with_later_merges(
    spark, tmp_path
):
    store = PaymentStore(spark, str(tmp_path))
    user_store = UserStore(store)
    store.load_export(
        raw(
            spark,
            payment(transaction_id="a", user_id="first"),
            payment(transaction_id="b"),
        )
    )
    user_store.refresh()
    store.merge(
        make_df(
            spark,
            "later_pulls",
            [make_pull(1, 2, transaction_id="a", user_id="second")],
        )
    )
    user_store._update_ledger()
    store.merge(
        make_df(
            spark,
            "later_pulls",
            [make_pull(2, 8, transaction_id="c", user_id="second")],
        )
    )
    user_store.refresh()
    assert dict(user_store.read().select("user_id", "n_transactions").collect()) == {
        "ayu": 1,
        "second": 2,
    }


def test_merge_queries_match_reference_sql_on_bucketed_tables(
    spark, data_dir, expected, monkeypatch
):
    monkeypatch.setattr(buckets, "MIN_BUCKET_ROWS", 800)
    query_names = (
        "merge_later_pulls",
        "payment_change_feed",
        "refresh_user_features",
        "stream_merge_pulls",
    )
    with QueryResults(spark, data_dir) as results:
        for name in query_names:
            results.start(name)
        for name in query_names:
            assert_same_rows(results[name], expected[name])
