"""Repeat purchases, retention and promo usage by city.

All metrics start from purchase counts per city and user, so map-side partial aggregation handles
skewed city or user keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, aliased_exprs, is_in
from paystrata.operators.significance import chi_square_test, with_significance
from paystrata.settings import DEFAULTS, AnalysisSettings


def aggregate_city_visits(
    payments: DataFrame, analysis: AnalysisSettings = DEFAULTS.analysis
) -> DataFrame:
    """Aggregate purchases by city and user. Purchases without a location are grouped under a null city."""
    purchases = payments.filter("is_valid_purchase AND user_id IS NOT NULL")
    return purchases.groupBy("city", "user_id").agg(
        *aliased_exprs(
            n_purchases="count(*)",
            in_cohort=f"bool_or({is_in('month(transaction_date)', [analysis.cohort_month])})",
            came_back=f"bool_or({is_in('month(transaction_date)', analysis.retention_months)})",
            used_promo="bool_or(discount_applied <=> true)",
        )
    )


def repeat_rate_by_city(visits: DataFrame) -> DataFrame:
    """Compute the share of each city's buyers with more than one purchase in that city."""
    city_totals = (
        visits.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(
            *aliased_exprs(
                n_transactions="sum(n_purchases)",
                n_users="count(*)",
                n_repeat_users="count_if(n_purchases > 1)",
            )
        )
    )
    return with_exprs(city_totals, repeat_rate="n_repeat_users / n_users")


def cohort_retention_by_city(visits: DataFrame) -> DataFrame:
    """Compute the share of cohort-month buyers who purchased again in the retention months, by primary city."""
    return compare_cohorts(aggregate_buyers_by_city(visits))


def compare_cohorts(city_totals: DataFrame) -> DataFrame:
    """Compute ``cohort_retention_by_city`` from the output of ``aggregate_buyers_by_city``."""
    counts = city_totals.filter("n_cohort > 0").select("city", "n_cohort", "n_retained")
    return with_exprs(counts, retention_rate="n_retained / n_cohort")


def never_promo_by_city(visits: DataFrame) -> DataFrame:
    """Compute the share of buyers who never used a discount, by primary city.

    A high share may mean that promos are unavailable, unknown or unwanted there; payment data cannot show which.
    """
    return compare_promo_use(aggregate_buyers_by_city(visits))


def compare_promo_use(city_totals: DataFrame) -> DataFrame:
    """Compute ``never_promo_by_city`` from the output of ``aggregate_buyers_by_city``."""
    return with_exprs(
        city_totals.select("city", "n_users", "n_never"),
        never_promo_share="n_never / n_users",
    )


def aggregate_buyers_by_city(visits: DataFrame) -> DataFrame:
    """Aggregate buyer counts for retention and promo usage by primary city."""
    return (
        _assign_primary_city(visits)
        .groupBy("city")
        .agg(
            *aliased_exprs(
                n_users="count(*)",
                n_never="count_if(NOT used_promo)",
                n_cohort="count_if(in_cohort)",
                n_retained="count_if(in_cohort AND came_back)",
            )
        )
    )


def repeat_city_test(
    repeat_rates: DataFrame, analysis: AnalysisSettings = DEFAULTS.analysis
) -> DataFrame:
    """Run a chi-square test on the output of ``repeat_rate_by_city``; empty if there are no observations."""
    return _test_city_differences(repeat_rates, "n_repeat_users", analysis)


def promo_city_test(
    never_promo_rates: DataFrame, analysis: AnalysisSettings = DEFAULTS.analysis
) -> DataFrame:
    """Run a chi-square test on the output of ``never_promo_by_city``; empty if there are no observations."""
    return _test_city_differences(never_promo_rates, "n_never", analysis)


def _assign_primary_city(visits: DataFrame) -> DataFrame:
    """Assign each buyer with a known location their most frequent purchase city, breaking ties by ascending name."""
    buyers = visits.groupBy("user_id").agg(
        *aliased_exprs(
            city="min(if(city IS NULL, NULL, struct(-n_purchases, city))).city",
            **{
                flag: f"bool_or({flag})"
                for flag in ("in_cohort", "came_back", "used_promo")
            },
        )
    )
    return buyers.filter("city IS NOT NULL")


def _test_city_differences(
    city_totals: DataFrame, success_column: str, analysis: AnalysisSettings
) -> DataFrame:
    test_result = chi_square_test(city_totals, "n_users", success_column).filter(
        "n > 0"
    )
    return with_significance(test_result, analysis.alpha).withColumnRenamed(
        "n_groups", "n_cities"
    )
