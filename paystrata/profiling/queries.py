"""Profiling queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.cleaning.flags import flag_duplicates
from paystrata.cleaning.geography import add_coordinates
from paystrata.dataset import Dataset
from paystrata.profiling import blank_policies, blanks, claims, distributions, sketches
from paystrata.segments.model import SegmentModel
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.scratch import create_scratch_folder
from paystrata.sources.storage import OutputStore


def audit_export_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the raw export against each configured claim."""
    store = OutputStore(spark, output_dir or create_scratch_folder(spark, "outputs"))
    return claims.audit_claims(Dataset.in_folder(spark, data_dir, settings), store)


def daily_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Payments per day, and the holiday week's lift in daily volume."""
    return distributions.daily_volume(
        Dataset.in_folder(spark, data_dir, settings).standardized, settings.calendar
    )


def co_missingness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which raw columns are blank on the same rows as the status."""
    return blanks.co_missingness(Dataset.in_folder(spark, data_dir, settings).raw)


def blank_rate_by_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the blank-status rate by day, payment method and merchant category."""
    return blanks.blank_rate_by_dimension(
        Dataset.in_folder(spark, data_dir, settings).raw, settings.cleaning
    )


def amount_by_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare payment amounts across blank, completed and failed statuses."""
    return blanks.amount_by_status(
        Dataset.in_folder(spark, data_dir, settings).raw, settings.cleaning
    )


def user_pending_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users by whether all, some or none of their payments have a blank status."""
    return blanks.users_by_pending_class(
        Dataset.in_folder(spark, data_dir, settings).raw, settings.cleaning
    )


def blank_status_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare users, failure rates and saved segments when blank statuses are kept, dropped or treated as failed."""
    model = SegmentModel.load(spark, data_dir, settings.segmentation)
    return blank_policies.blank_status_impact(
        Dataset.in_folder(spark, data_dir, settings).raw, model, settings
    )


def raw_inconsistency_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count inconsistencies in the raw export."""
    return blanks.raw_inconsistencies(Dataset.in_folder(spark, data_dir, settings).raw)


def numeric_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact quartiles and infinite-value counts for the coordinates, daily blank share and holiday lift."""
    dataset = Dataset.in_folder(spark, data_dir, settings)
    daily_blank_rates = blanks.blank_rate_by_dimension(
        dataset.raw, settings.cleaning, dimensions=["day"]
    )
    return distributions.numeric_summary(
        [
            add_coordinates(dataset.standardized, settings.geography).selectExpr(
                "lat", "lon"
            ),
            daily_blank_rates.selectExpr("blank_share AS daily_blank_share"),
            dataset.users(["lebaran_lift"]).drop("user_id"),
        ]
    )


def spend_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users in 30 equal-width bins of average net purchase amount."""
    users = Dataset.in_folder(spark, data_dir, settings).users(
        ["avg_net_amount"], stored=True
    )
    return distributions.histogram(users, "avg_net_amount", count_name="n_users")


def geo_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deterministically sample 20,000 payments with coordinates for mapping; only the sample is reverse geocoded."""
    dataset = Dataset.in_folder(spark, data_dir, settings)
    columns = ["transaction_id", "lat", "lon"]
    points = add_coordinates(dataset.standardized, settings.geography).select(
        *columns, "dq_geo_unparseable"
    )
    sample = distributions.map_sample(
        flag_duplicates(points), columns, settings.analysis
    )
    return dataset.locator.locate(sample).selectExpr(*sample.columns, "city")


def approx_distinct_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct buyers and merchants by month and category group, with all subtotals."""
    return sketches.distinct_reach(
        Dataset.in_folder(spark, data_dir, settings).payments(categories=True)
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quartiles and upper percentiles of amounts by status and category group."""
    return sketches.amount_quantiles(
        Dataset.in_folder(spark, data_dir, settings).payments(categories=True)
    )
