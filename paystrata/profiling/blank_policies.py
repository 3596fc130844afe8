"""Measure the impact of dropping blank-status payments or treating them as failed, instead of keeping them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.cleaning.standardize import standardize
from paystrata.features.payments import add_purchase_features
from paystrata.features.scenarios import Scenario, user_features_by_scenario
from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.functions.text import is_blank
from paystrata.segments.model import SegmentModel
from paystrata.settings import DEFAULTS, Settings

POLICIES = {
    "keep_pending": Scenario(),
    "drop": Scenario(keeps="NOT is_blank"),
    "as_failed": Scenario(changes={"is_failed": "is_failed OR is_blank"}),
}


def blank_status_impact(
    raw: DataFrame, model: SegmentModel, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per policy with payment and user counts, failure rates, and users lost or changing segment.

    The baseline for lost and moved users is keeping the payments as pending. Each policy recomputes all model
    features, including the table's latest date; ``model`` is not retrained. Rates are null without rows or users.
    """
    flagged = standardize(
        with_exprs(raw, is_blank=is_blank("transaction_status")), settings.cleaning
    )
    columns = [*settings.segmentation.inputs, "n_payments", "n_failed", "failure_rate"]
    users = user_features_by_scenario(
        add_purchase_features(flagged, settings), columns, POLICIES, settings
    )
    scored = model.score(users).withColumnRenamed("scenario", "policy")
    with_baseline = with_exprs(
        scored, usual=f"max({_baseline_expr('segment_id')}) OVER (PARTITION BY user_id)"
    )
    placeholders = raw.sparkSession.sql(
        f"SELECT explode({literal(list(POLICIES))}) AS policy"
    )
    by_policy = with_baseline.unionByName(
        placeholders, allowMissingColumns=True
    ).groupBy("policy")
    totals = by_policy.agg(
        *aliased_exprs(
            n_transactions="coalesce(sum(n_payments), 0)",
            n_users="count(user_id)",
            failure_rate="sum(n_failed) / sum(n_payments)",
            mean_user_failure_rate="avg(failure_rate) FILTER (WHERE user_id IS NOT NULL)",
            n_users_moved="count_if(user_id IS NOT NULL AND segment_id != usual)",
        )
    )
    users_lost_expr = (
        f"max({_baseline_expr('n_users')}) OVER () - n_users AS n_users_lost"
    )
    return totals.selectExpr(
        "* EXCEPT (n_users_moved)", users_lost_expr, "n_users_moved"
    )


def _baseline_expr(column: str) -> str:
    return f"if(policy = 'keep_pending', {column}, NULL)"
