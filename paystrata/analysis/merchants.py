"""Repeat purchase rates and inferred promo funding by merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.operators.significance import binomial_test
from paystrata.settings import DEFAULTS, AnalysisSettings


def aggregate_by_merchant(payments: DataFrame) -> DataFrame:
    """Count buyers and purchases per merchant. Purchases without a merchant are grouped under a null ID."""
    merchant_user_counts = (
        payments.filter("is_valid_purchase")
        .groupBy("merchant_id", "user_id")
        .agg(
            *aliased_exprs(
                n_transactions="count(*)", n_discounted="count_if(discount_applied)"
            )
        )
    )
    return merchant_user_counts.groupBy("merchant_id").agg(
        *aliased_exprs(
            n_users="count(user_id)",
            n_repeat_users="count_if(user_id IS NOT NULL AND n_transactions > 1)",
            n_transactions="sum(n_transactions)",
            n_discounted="sum(n_discounted)",
        )
    )


def top_repeat_merchants(
    merchants: DataFrame, analysis: AnalysisSettings = DEFAULTS.analysis
) -> DataFrame:
    """Return the top merchants by repeat purchase rate, among those that meet the minimum buyer count."""
    repeat_rates = with_exprs(
        _filter_eligible_merchants(merchants, analysis),
        repeat_rate="n_repeat_users / n_users",
    )
    top_merchants = repeat_rates.orderBy(desc("repeat_rate"), "merchant_id").limit(
        analysis.top_merchants
    )
    return top_merchants.selectExpr(
        "merchant_id",
        "row_number() OVER (ORDER BY repeat_rate DESC, merchant_id) AS merchant_rank",
        "n_users",
        "n_repeat_users",
        "repeat_rate",
    )


def platform_discount_rate(merchants: DataFrame) -> float | None:
    """Return the share of all purchases that were discounted, or ``None`` if there are no purchases."""
    return merchants.selectExpr("sum(n_discounted) / sum(n_transactions)").first()[0]


def promo_sources(
    merchants: DataFrame,
    platform_rate: float | None,
    analysis: AnalysisSettings = DEFAULTS.analysis,
) -> DataFrame:
    """Classify a merchant as ``merchant_funded`` if its discount rate is significantly above the platform rate.

    The export does not record who funds a promo, so the label is only inferred, using an exact two-sided
    binomial test.
    """
    discount_rates = _filter_eligible_merchants(merchants, analysis).selectExpr(
        "merchant_id",
        "n_users",
        "n_transactions",
        "n_discounted",
        "n_discounted / n_transactions AS discount_rate",
        f"double({literal(platform_rate)}) AS platform_discount_rate",
    )
    is_merchant_funded = f"p_value < {literal(analysis.alpha)} AND discount_rate > platform_discount_rate"
    return with_exprs(
        binomial_test(
            discount_rates, "n_transactions", "n_discounted", platform_rate or 0.0
        ),
        promo_source=f"if({is_merchant_funded}, 'merchant_funded', 'platform_baseline')",
    )


def promo_source_summary(classified_merchants: DataFrame) -> DataFrame:
    """Summarize merchant count, purchase count and discount rate by promo source."""
    source_totals = classified_merchants.groupBy("promo_source").agg(
        *aliased_exprs(
            n_merchants="count(*)",
            n_transactions="sum(n_transactions)",
            discount_rate="sum(n_discounted) / sum(n_transactions)",
            platform_discount_rate="max(platform_discount_rate)",
        )
    )
    return with_exprs(
        source_totals, share_of_merchants="n_merchants / sum(n_merchants) OVER ()"
    )


def _filter_eligible_merchants(
    merchants: DataFrame, analysis: AnalysisSettings
) -> DataFrame:
    return merchants.filter(
        f"merchant_id IS NOT NULL AND n_users >= {max(analysis.min_users_per_merchant, 1)}"
    )
