"""Test the export claims audit and the impact of blank-status policies against hand-computed values."""

from __future__ import annotations

import numpy as np
import pytest

from paystrata.cleaning.standardize import standardize
from paystrata.features.behaviour import (
    ACTIVITY_FEATURES,
    DIVERSITY_FEATURES,
    QUALITY_FEATURES,
    CADENCE_FEATURES,
    MONETARY_FEATURES,
    user_features,
)
from paystrata.features.payments import add_purchase_features
from paystrata.features.scenarios import Scenario, user_features_by_scenario
from paystrata.functions.sql import with_exprs
from paystrata.profiling.blank_policies import blank_status_impact
from paystrata.profiling.queries import audit_export_claims
from paystrata.segments.model import SegmentModel
from paystrata.segments.scaling import InputScaling, Scaling
from paystrata.settings import DEFAULTS
from tests.building import (
    make_box,
    feature,
    index_by_key,
    payment,
    pending,
    raw,
    write_tables,
)
from tests.comparing import assert_same_rows

# Segment 1 contains users with a high failure rate; segment 2 contains users who have been inactive for days.
INPUTS = ("failure_rate", "recency_days")
MODEL = SegmentModel(
    Scaling(tuple(InputScaling(name, 0.0, False, 0.0, 1.0) for name in INPUTS)),
    segment_ids=(0, 1, 2),
    centres=np.array([[0, 0], [0.8, 0], [0, 10]]),
)


def run_audit(spark, base_dir, rows, **claims):
    input_dir = write_tables(
        base_dir / "in",
        raw_transactions=rows,
        admin_boundaries=[feature(0, [make_box(100, 0, 102, 2)])],
    )
    audit_df = audit_export_claims(
        spark, input_dir, str(base_dir / "out"), DEFAULTS.override({"claims": claims})
    )
    return index_by_key(audit_df, "claim")


def test_claims_are_validated_against_raw_text_and_rerun_overwrites_audit(
    spark, tmp_path
):
    empty_audit = run_audit(spark, tmp_path, [])
    assert {name for name, row in empty_audit.items() if row["observed"] != 0} == {
        "first_date",
        "last_date",
        "holiday_lift",
    }
    assert len(empty_audit) == 13 and [
        name for name, row in empty_audit.items() if row["confirmed"]
    ] == ["n_missing"]

    rows = [
        payment(user_id=" ayu", transaction_date="1/3/2024", geo_location="N/A"),
        payment(
            user_id=None,
            transaction_date="8/4/2024",
            transaction_status="failed",
            is_refunded="yes",
        ),
        payment(user_id="", transaction_date="8/4/2024", discount_applied="yes"),
        payment(transaction_date="soon"),
    ]
    audit = run_audit(
        spark, tmp_path, rows, n_users=3, holiday_lift=2.04, last_date="2024-04-08"
    )
    assert [row["observed"] for row in audit.values()] == [
        4,
        3,
        1,
        1,
        20240301,
        20240408,
        3,
        1,
        1,
        1,
        2,
        1,
        1,
    ]
    confirmed = [name for name, row in audit.items() if row["confirmed"]]
    assert confirmed == ["n_users", "first_date", "last_date", "holiday_lift"]


def test_drop_policy_removes_users_and_as_failed_policy_reassigns_segments(spark):
    raw_df = raw(
        spark,
        payment(user_id="early", transaction_date="1/3/2024"),
        payment(user_id="mixed", transaction_date="2/3/2024"),
        pending(user_id="mixed", transaction_date="12/3/2024"),
        pending(
            user_id="waiting", transaction_date="12/3/2024", transaction_status=None
        ),
        pending(user_id="spaced", transaction_date="2/3/2024", transaction_status=" "),
        payment(user_id="", transaction_date="1/3/2024", transaction_status="failed"),
    )
    settings = DEFAULTS.override({"segmentation": {"inputs": list(INPUTS)}})
    assert {
        row[0]: row[1:]
        for row in blank_status_impact(raw_df, MODEL, settings).collect()
    } == {
        "keep_pending": (6, 4, 1 / 6, 0, 0, 0),
        # Dropping blanks moves the latest date to 2 March, so the two previously inactive users count as active.
        "drop": (4, 3, 1 / 4, 0, 1, 2),
        "as_failed": (6, 4, 3 / 6, 1.5 / 4, 0, 2),
    }
    empty_impact = blank_status_impact(raw(spark), MODEL, settings).collect()
    assert [row[1:] for row in empty_impact] == [(0, 0, None, None, 0, 0)] * 3


@pytest.mark.parametrize("heavy_users", [[], ["u1"]], ids=["light", "heavy"])
def test_scenario_features_match_standalone_computation(spark, heavy_users):
    rows = [
        payment(
            user_id=f"u{n % 7}",
            transaction_amount=f"{n}",
            transaction_date=f"{n % 28 + 1}/{n % 3 + 3}/2024",
        )
        for n in range(60)
    ]
    payments_df = add_purchase_features(standardize(raw(spark, *rows)))
    columns = (
        ACTIVITY_FEATURES
        + CADENCE_FEATURES
        + MONETARY_FEATURES
        + DIVERSITY_FEATURES
        + QUALITY_FEATURES
    )
    scenario = Scenario(
        "transaction_amount < 50 AND user_id != 'u0'", {"net_amount": "net_amount - 20"}
    )
    features_df = user_features_by_scenario(
        payments_df, columns, {"a": Scenario(), "b": scenario}, heavy_users=heavy_users
    )
    expected_df = user_features(
        with_exprs(payments_df.filter(scenario.keeps), **scenario.changes), columns
    )
    assert_same_rows(
        features_df.filter("scenario = 'b'").drop("scenario").toArrow(),
        expected_df.toArrow(),
    )
