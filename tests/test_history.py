"""Tests for month-end feature snapshots and segment history."""

from __future__ import annotations

import math
import statistics

import pytest

from paystrata.cleaning.standardize import standardize
from paystrata.features.payments import add_purchase_features
from paystrata.features.snapshots import get_month_end_dates, build_monthly_snapshots
from paystrata.segments.history import SegmentHistory
from paystrata.segments.model import SegmentModel
from tests.building import payment, pending, raw
from tests.comparing import assert_same_rows

# Large, nearly equal amounts expose catastrophic cancellation in a sum-of-squares variance.
AMOUNTS = [1e12 + 1, 1e12 + 2, 1e12 + 6]
UNTIL_APRIL = [
    payment(transaction_date="5/3/2024", transaction_amount=str(AMOUNTS[0])),
    payment(
        transaction_date="10/3/2024",
        transaction_amount=str(AMOUNTS[1]),
        merchant_id="kiosk",
    ),
    payment(transaction_date="20/3/2024", user_id=""),
    payment(transaction_date="never"),
    payment(transaction_date="", user_id="undated"),
    pending(transaction_date="9/4/2024", user_id="budi"),
]
JUNE = [payment(transaction_date="1/6/2024", transaction_amount=str(AMOUNTS[2]))]


def make_purchases(spark, rows):
    return add_purchase_features(standardize(raw(spark, *rows)))


def collect_snapshots(spark, columns):
    payments = make_purchases(spark, UNTIL_APRIL + JUNE)
    return {
        row[:2]: row[2:]
        for row in build_monthly_snapshots(
            payments, columns, get_month_end_dates(payments)
        ).collect()
    }


def test_snapshots_are_cumulative_and_retain_inactive_users(spark):
    columns = [
        "recency_days",
        "active_months",
        "merchant_diversity",
        "merchant_repeat_ratio",
        "cv_net_amount",
    ]
    march_cv, june_cv = (
        statistics.stdev(AMOUNTS[:n]) / statistics.mean(AMOUNTS[:n]) for n in (2, 3)
    )
    expected = {
        ("2024-03", "ayu"): (10, 1, math.log(2), 0, march_cv),
        ("2024-04", "ayu"): (30, 1, math.log(2), 0, march_cv),
        ("2024-06", "ayu"): (0, 2, math.log(3) - 2 / 3 * math.log(2), 1 / 3, june_cv),
        ("2024-04", "budi"): (0, 1, 0, 0, 0),
        ("2024-06", "budi"): (53, 1, 0, 0, 0),
    }
    assert collect_snapshots(spark, columns) == {
        key: pytest.approx(row, rel=1e-9, abs=0) for key, row in expected.items()
    }


def test_non_additive_features_are_recomputed_per_month(spark):
    actual = collect_snapshots(spark, ["median_net_amount"])
    assert [actual[month, "ayu"] for month in ("2024-03", "2024-04", "2024-06")] == [
        (1e12 + n,) for n in (1.5, 1.5, 2)
    ]


def test_backfill_is_incremental_and_idempotent(spark, data_dir, tmp_path):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("*/year_month=*/*.parquet")
        }

    history = SegmentHistory(spark, str(tmp_path))
    model = SegmentModel.load(spark, data_dir)
    assert history.backfill(make_purchases(spark, []), model).collect() == []
    history.backfill(make_purchases(spark, UNTIL_APRIL), model)
    mtimes_before = get_file_mtimes()
    june_df = history.backfill(
        make_purchases(spark, UNTIL_APRIL + JUNE), model, since="2024-05"
    )
    assert mtimes_before.items() < get_file_mtimes().items() and history.months() == [
        "2024-03",
        "2024-04",
        "2024-06",
    ]
    assert all("year_month=2024-06" in path for path in june_df.inputFiles())
    assert june_df.filter("previous_segment_id IS NOT NULL").count() == 2

    incremental_history = history.read().toArrow()
    history.backfill(make_purchases(spark, UNTIL_APRIL + JUNE), model)
    assert_same_rows(history.read().toArrow(), incremental_history)
    with pytest.raises(ValueError, match="written like"):
        history.backfill(make_purchases(spark, JUNE), model, since="2024-6")
