"""Sales, growth and holiday lift by category group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paystrata.functions.sql import with_exprs, aliased_exprs
from paystrata.settings import DEFAULTS, Settings


def count_purchases_by_buyer(payments: DataFrame) -> DataFrame:
    """Return the ``count`` of valid purchases per ``user_id`` and ``mcc_group``."""
    return payments.filter("is_valid_purchase").groupBy("user_id", "mcc_group").count()


def category_performance(
    payments: DataFrame, settings: Settings = DEFAULTS, bought: DataFrame | None = None
) -> DataFrame:
    """Compute purchase count, revenue, buyer count, growth and holiday lift per category group.

    ``n_transactions`` counts only purchases with an ID. Growth and lift are null if either comparison
    period has no purchases. The window functions run on one row per group. Pass a precomputed
    ``count_purchases_by_buyer`` result as ``bought`` to avoid shuffling the payments.
    """
    early_month, late_month = settings.analysis.growth_months
    holiday_days = settings.calendar.lebaran_days
    buyer_aggs = {"n_users": "count(DISTINCT user_id)"} if bought is None else {}
    category_totals = (
        payments.filter("is_valid_purchase")
        .groupBy("mcc_group")
        .agg(
            *aliased_exprs(
                n_transactions="count(transaction_id)",
                gmv="coalesce(sum(net_amount), 0D)",
                **buyer_aggs,
                n_early=f"count_if(month(transaction_date) = {early_month})",
                n_late=f"count_if(month(transaction_date) = {late_month})",
                n_in="count_if(is_lebaran_period)",
                n_out="count_if(NOT is_lebaran_period)",
                first_date="min(transaction_date)",
                last_date="max(transaction_date)",
            )
        )
    )
    if bought is not None:
        buyer_counts = bought.groupBy(*aliased_exprs(_group="mcc_group")).agg(
            *aliased_exprs(n_users="count(user_id)")
        )
        category_totals = category_totals.join(
            buyer_counts, expr("mcc_group <=> _group")
        )
    non_holiday_days = f"datediff(max(last_date) OVER (), min(first_date) OVER ()) + 1 - {holiday_days}"
    return with_exprs(category_totals, other_days=non_holiday_days).selectExpr(
        "mcc_group",
        "n_transactions",
        "gmv",
        "n_users",
        "if(least(n_early, n_late) > 0, 100 * (n_late - n_early) / n_early, NULL) AS march_to_may_growth_pct",
        f"if(least(n_in, n_out, other_days) > 0, (n_in / {holiday_days}) / (n_out / other_days), NULL) AS lebaran_lift",
        "row_number() OVER (ORDER BY n_transactions DESC, mcc_group) = 1 AS is_best_selling",
        "row_number() OVER (ORDER BY n_transactions, mcc_group) = 1 AS is_rarely_ordered",
    )
