"""Business analysis queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.analysis import (
    categories,
    cities,
    devices,
    loyalty,
    merchants,
    payment_methods,
    ratings,
)
from paystrata.dataset import Dataset
from paystrata.operators.crosstab import crosstab
from paystrata.operators.significance import with_significance
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.scratch import materialize


def repeat_rate_by_city(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the repeat purchase rate by city."""
    return cities.repeat_rate_by_city(_load_city_visits(spark, data_dir, settings))


def cohort_retention_by_city(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of March buyers who purchased again in April or May, by city."""
    return cities.cohort_retention_by_city(_load_city_visits(spark, data_dir, settings))


def repeat_city_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether the repeat purchase rate differs by city."""
    return cities.repeat_city_test(
        repeat_rate_by_city(spark, data_dir, settings), settings.analysis
    )


def never_promo_by_city(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each city's buyers who never used a discount."""
    return cities.never_promo_by_city(_load_city_visits(spark, data_dir, settings))


def promo_city_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether discount usage differs by the buyer's primary city."""
    return cities.promo_city_test(
        never_promo_by_city(spark, data_dir, settings), settings.analysis
    )


def top_repeat_merchants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top merchants by repeat purchase rate (15 by default)."""
    totals = merchants.aggregate_by_merchant(
        Dataset.in_folder(spark, data_dir, settings).payments()
    )
    return merchants.top_repeat_merchants(totals, settings.analysis)


def merchant_promo_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer which merchants fund their own discounts, using an exact binomial test against the platform rate."""
    payments = Dataset.in_folder(spark, data_dir, settings).payments()
    totals = materialize(merchants.aggregate_by_merchant(payments), "merchants")
    return merchants.promo_sources(
        totals, merchants.platform_discount_rate(totals), settings.analysis
    )


def promo_source_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize merchant counts and discount rates by inferred promo source."""
    return merchants.promo_source_summary(
        merchant_promo_source(spark, data_dir, settings)
    )


def category_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare category groups by volume, revenue, buyer count, growth and holiday lift."""
    payments = Dataset.in_folder(spark, data_dir, settings).payments(categories=True)
    return categories.category_performance(payments, settings)


def category_status_crosstab(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate payments by category group and status, including empty cells, and test for independence."""
    payments = Dataset.in_folder(spark, data_dir, settings).payments(categories=True)
    return with_significance(
        crosstab(payments, "mcc_group", "transaction_status_clean"),
        settings.analysis.alpha,
    )


def os_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare operating systems by buyer count, revenue and failure rate."""
    return devices.os_performance(
        Dataset.in_folder(spark, data_dir, settings).payments(devices=True)
    )


def os_version_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of Android users covered by each minimum version."""
    payments = Dataset.in_folder(spark, data_dir, settings).payments(devices=True)
    return devices.os_version_coverage(payments, settings.analysis)


def payment_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare payment methods by order value, discounts, refunds, failures and merchant fees."""
    payments = Dataset.in_folder(spark, data_dir, settings).payments()
    return payment_methods.payment_comparison(payments, settings.analysis)


def payment_amount_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether net amounts differ between balance and credit card purchases."""
    payments = Dataset.in_folder(spark, data_dir, settings).payments()
    return payment_methods.payment_amount_test(payments, settings.analysis)


def rating_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean ratings by payment method, category group and discount usage."""
    return ratings.rating_drivers(
        Dataset.in_folder(spark, data_dir, settings).payments(categories=True)
    )


def refund_notes_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test for an association between refunds and transaction notes on rated payments."""
    return ratings.refund_notes_test(
        Dataset.in_folder(spark, data_dir, settings).standardized
    )


def loyalty_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare loyalty members and non-members by payment frequency, spend and active months."""
    users = Dataset.in_folder(spark, data_dir, settings).users(
        ["loyalty_member", *loyalty.ENGAGEMENT_METRICS]
    )
    return loyalty.loyalty_comparison(users)


def loyalty_frequency_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether payment frequency differs between loyalty members and non-members."""
    users = Dataset.in_folder(spark, data_dir, settings).users(
        ["loyalty_member", "n_transactions"]
    )
    return loyalty.loyalty_frequency_test(users, settings.analysis)


def top_decile_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the OS distribution for the top decile of users by payment count."""
    users = Dataset.in_folder(spark, data_dir, settings).users(
        ["n_transactions", "os_family"], stored=True
    )
    return loyalty.top_decile_devices(users)


def _load_city_visits(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return cities.aggregate_city_visits(
        Dataset.in_folder(spark, data_dir, settings).payments(places=True),
        settings.analysis,
    )
