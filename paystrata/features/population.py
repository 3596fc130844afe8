"""Summary statistics across all users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.features.proxies import PROXY_COLUMNS, SENSITIVE_VALUES
from paystrata.functions.sql import literal, aliased_exprs, stack_rows
from paystrata.operators.quantiles import column_medians

_MEDIAN_COLUMNS = (
    "active_months",
    "tenure_days",
    "burstiness",
    "avg_net_amount",
    "cv_net_amount",
    "category_entropy",
    "merchant_repeat_ratio",
    "primary_city_share",
    "failure_rate",
    "refund_rate",
    "weekend_share",
    "payday_share",
)
_SHARES = {
    "multi_city_share": "is_multi_city",
    "credit_card_only_share": "payment_profile = 'credit_card_only'",
    "balance_only_share": "payment_profile = 'balance_only'",
    "promo_user_share": "is_promo_user",
    "android_share": "os_family = 'Android'",
    "legacy_os_share": "is_legacy_os",
}
POPULATION_INPUTS = (
    *_MEDIAN_COLUMNS,
    "is_multi_city",
    "payment_profile",
    "is_promo_user",
    "os_family",
    "is_legacy_os",
)

# These signals have no attribute of their own in the report; the student signal is reported as education.
_UNREPORTED_COLUMNS = (
    "student_signal_confidence",
    "active_lifestyle_signal_confidence",
)


def population_summary(users: DataFrame) -> DataFrame:
    """Return one row with the user count, exact medians of the main features and six population shares."""
    shares = users.selectExpr(
        "count(*) AS n_users",
        *(
            f"try_divide(count_if({cond}), count(*)) AS {name}"
            for name, cond in _SHARES.items()
        ),
    )
    medians = column_medians(users, {name: name for name in _MEDIAN_COLUMNS})
    return shares.unionByName(medians, allowMissingColumns=True).agg(
        *aliased_exprs(
            n_users="max(n_users)",
            **{
                f"median_{name}": f"max(if(name = {literal(name)}, median, NULL))"
                for name in _MEDIAN_COLUMNS
            },
            **{name: f"max({name})" for name in _SHARES},
        )
    )


def proxy_coverage(users: DataFrame) -> DataFrame:
    """Compute user coverage per proxy, the income tier distribution and the base rate of each sensitive value."""
    confidences = [
        name
        for name in PROXY_COLUMNS
        if name.endswith("_confidence") and name not in _UNREPORTED_COLUMNS
    ]
    metrics = [
        *(("coverage", name, f"{name} != 'none'") for name in confidences),
        *(
            ("income_tier", tier, f"income_proxy_tier = {literal(tier)}")
            for tier in ("low", "medium", "high")
        ),
        *(
            ("global_rate", value, f"{column} = {literal(value)}")
            for value, column in SENSITIVE_VALUES.items()
        ),
    ]
    rows = [
        (literal(section), literal(item), f"count_if({cond})", "count(*)")
        for section, item, cond in metrics
    ]
    counts = users.selectExpr(stack_rows(["section", "item", "n_users", "n_all"], rows))
    return counts.filter("section != 'income_tier' OR n_users > 0").selectExpr(
        "section", "item", "n_users", "try_divide(n_users, n_all) AS share"
    )
