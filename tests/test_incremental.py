"""Tests that merges, refreshes and streams match a full run regardless of batching, order, failures or replays."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from paystrata.cleaning.clean import clean_rows
from paystrata.cleaning.geography import CentroidLocator
from paystrata.cleaning.standardize import standardize
from paystrata.features.behaviour import user_features
from paystrata.features.payments import add_purchase_features
from paystrata.operators import skew
from paystrata.plans.merge import PaymentStore, apply_pulls
from paystrata.plans.refresh import REFRESHED_FEATURES, UserStore
from paystrata.sources.keyed_table import KeyedTable
from paystrata.sources.schemas import INPUT_SCHEMAS
from paystrata.sources.storage import OutputStore
from paystrata.streaming import jobs
from paystrata.streaming.queries import stream_duplicate_ids
from paystrata.streaming.runtime import read_parquet_stream
from tests.building import (
    make_arrow_table,
    column,
    make_df,
    index_by_key,
    payment,
    pending,
    make_pull,
    raw,
    records,
    write_tables,
)
from tests.comparing import assert_same_records

EXPORT = [
    pending(transaction_id="resolves", user_id="stays"),
    *[payment(transaction_id="moves", user_id="leaves")] * 2,
    *[payment(transaction_id="repeated", user_id="idle")] * 2,
    payment(transaction_id="", user_id="idle"),
]
PULLS = [
    make_pull(1, 14, transaction_id=" resolves", user_id="stays"),
    make_pull(2, 2, transaction_id="late", user_id="stays"),
    make_pull(3, 2, transaction_id="?", user_id="lost"),
    make_pull(
        4, 8, transaction_id="resolves", user_id="stays", transaction_status="failed"
    ),
    make_pull(
        5,
        2,
        transaction_id="late",
        user_id=None,
        transaction_date="22/3/2024",
        transaction_status="",
    ),
    make_pull(6, 2, transaction_id="moves", user_id="joins"),
]
EXPECTED_MERGED_ROWS = Counter(
    {
        ("resolves", "completed", "updated", 1): 1,
        ("moves", "completed", "updated", 6): 1,
        ("late", "pending", "inserted", 5): 1,
        ("repeated", "completed", "kept", None): 2,
        (None, "completed", "kept", None): 1,
    }
)
DELIVERIES = [
    [
        payment(transaction_id="resent"),
        payment(transaction_id="conflict", merchant_id="kiosk"),
    ],
    [
        *[
            payment(
                transaction_id=" resent ", transaction_amount="1e3", promo_amount="-0"
            )
        ]
        * 2,
        pending(
            transaction_id="conflict", transaction_date="1/3/2024", merchant_id="unpaid"
        ),
        *[
            payment(
                transaction_id="",
                user_id="budi",
                transaction_date="",
                transaction_status="failed",
            )
        ]
        * 2,
    ],
]


def collect_merged_rows(store):
    df = store.payments.read().select(
        "transaction_id", "transaction_status_clean", "row_source", "pull_row_id"
    )
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def store(spark, tmp_path):
    payment_store = PaymentStore(spark, str(tmp_path / "store"))
    payment_store.load_export(raw(spark, *EXPORT))
    return payment_store


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Return a runner that fails a job between writing and committing its second micro-batch, then restarts it."""

    def run_with_restart(
        start_job, sink, method_name, batches=DELIVERIES, table="raw_transactions"
    ):
        (tmp_path / "inbox").mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(table, rows),
                tmp_path / "inbox" / f"{batch_id}.parquet",
            )
        original_write = getattr(sink, method_name)
        calls = []

        def write_then_fail_once(*args):
            calls.append(original_write(*args))
            assert len(calls) != 2, "lost before the commit"

        monkeypatch.setattr(sink, method_name, write_then_fail_once)
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), INPUT_SCHEMAS[table], files_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            start_job(stream_df, str(tmp_path / "job")).result()
        result = start_job(stream_df, str(tmp_path / "job")).result()
        assert len(calls) == 3
        return result

    return run_with_restart


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.BROADCAST_BYTES, 0], ids=["small pulls", "large pulls"]
)
def test_refresh_after_split_and_repeated_merges_matches_full_rebuild(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    user_store = UserStore(store)
    store.merge(make_df(spark, "later_pulls", PULLS[3:]))
    user_store.refresh()
    store.merge(make_df(spark, "later_pulls", PULLS[:3] * 2))
    store.merge(make_df(spark, "later_pulls", PULLS))
    user_store.refresh()
    user_store.refresh()

    assert collect_merged_rows(store) == EXPECTED_MERGED_ROWS
    assert column(store.quarantine.read(), "pull_row_id") == [3]
    assert (store.payments.version(), store.quarantine.version()) == (2, 1)
    refreshed_users = index_by_key(user_store.read())
    statuses = {
        user: row.pop("refresh_status") for user, row in refreshed_users.items()
    }
    assert statuses == {"stays": "touched", "idle": "untouched", "joins": "new"}
    assert refreshed_users["idle"]["recency_days"] == 10
    payments = add_purchase_features(
        apply_pulls(raw(spark, *EXPORT), make_df(spark, "later_pulls", PULLS))
    )
    assert_same_records(
        list(refreshed_users.values()),
        records(user_features(payments, REFRESHED_FEATURES)),
    )


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, store):
    rows_before = collect_merged_rows(store)
    with pytest.raises(PySparkException, match="stopped"):
        store.payments.upsert(
            store.payments.read(), deleted="boolean(raise_error('stopped'))"
        )
    assert collect_merged_rows(store) == rows_before
    store.merge(make_df(spark, "later_pulls", PULLS))
    assert collect_merged_rows(store) == EXPECTED_MERGED_ROWS


def test_streaming_merge_is_idempotent_on_replay(store, interrupted):
    overlapping_batches = [PULLS[:3], PULLS[2:]]
    interrupted(
        lambda pulls, _: jobs.merge_pulls(pulls, store),
        PaymentStore,
        "merge",
        overlapping_batches,
        "later_pulls",
    )
    assert collect_merged_rows(store) == EXPECTED_MERGED_ROWS
    assert column(store.quarantine.read(), "pull_row_id") == [3]


def test_streaming_cleaning_writes_rows_exactly_once(spark, interrupted):
    centroids = make_df(
        spark, "city_centroids", [(0, "Kota Port", "Coast", "Kota", 1.0, 101.0)]
    )
    locator = CentroidLocator.build(centroids, make_df(spark, "region_groups", []))
    output_df = interrupted(
        lambda stream_df, job_dir: jobs.clean_payments(stream_df, locator, job_dir),
        OutputStore,
        "write_table",
    )
    batch_df = clean_rows(
        standardize(raw(spark, *DELIVERIES[0], *DELIVERIES[1])), locator
    )
    assert_same_records(records(output_df), records(batch_df))


def test_late_row_updates_its_event_date_exactly_once(interrupted):
    assert sorted(
        map(tuple, interrupted(jobs.daily_quality, KeyedTable, "upsert").collect())
    ) == [
        ("2024-03-01", 1, 1, 0, 0, 0, 0, 1),
        ("2024-03-12", 4, 0, 0, 4, 0, 4000, 0),
        ("unknown", 2, 0, 2, 0, 2, 0, 0),
    ]


def test_duplicate_id_state_persists_across_restart(interrupted):
    assert sorted(
        map(tuple, interrupted(jobs.duplicate_ids, KeyedTable, "upsert").collect())
    ) == [
        ("conflict", 2, 2, date(2024, 3, 1), date(2024, 3, 12)),
        ("resent", 3, 1, date(2024, 3, 12), date(2024, 3, 12)),
    ]


def test_value_shifted_to_adjacent_column_counts_as_distinct_version(spark, tmp_path):
    versions = [
        payment(merchant_id="x", merchant_name=""),
        payment(merchant_id="", merchant_name="x"),
    ]
    input_dir = write_tables(tmp_path, raw_transactions=versions)
    assert column(stream_duplicate_ids(spark, input_dir), "n_versions") == [2]


def test_user_totals_deduplicate_days_and_merchants_across_batches(interrupted):
    assert sorted(
        map(tuple, interrupted(jobs.user_totals, KeyedTable, "upsert").collect())
    ) == [
        ("ayu", 5, date(2024, 3, 1), date(2024, 3, 12), 2, 0, False, 4, 2, 4000),
        ("budi", 2, None, None, 0, 1, False, 0, 0, 0),
    ]
