"""Cleaning and geospatial queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.cleaning import audit, geography
from paystrata.cleaning.devices import DEVICE_COLUMNS, add_devices
from paystrata.cleaning.flags import QUALITY_FLAGS, flag_duplicates, flag_rows
from paystrata.cleaning.standardize import STANDARD_COLUMNS
from paystrata.dataset import Dataset
from paystrata.functions.sql import aliased_exprs
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.scratch import create_scratch_folder
from paystrata.sources.storage import OutputStore

_BOUNDARY_FEATURE_COLUMNS = ("feature_idx", "province", "city")


def standardize_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all payments with typed columns, mapping missing-value tokens to null and blank statuses to pending."""
    return Dataset.in_folder(spark, data_dir, settings).standardized.selectExpr(
        *STANDARD_COLUMNS
    )


def missing_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count nulls, missing-value tokens and whitespace-padded values in each export column."""
    return audit.audit_missing(
        Dataset.in_folder(spark, data_dir, settings).raw, settings.cleaning
    )


def quality_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each payment's flags for invalid values, duplicate ids and inconsistent fields."""
    flagged = flag_duplicates(
        flag_rows(Dataset.in_folder(spark, data_dir, settings).standardized)
    )
    return flagged.selectExpr(
        "transaction_id", "user_id", *QUALITY_FLAGS, "merchant_rating_clean"
    )


def parse_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each payment's OS family, device type, OS version and legacy OS flag."""
    payments = add_devices(
        Dataset.in_folder(spark, data_dir, settings).standardized, settings.cleaning
    )
    return payments.selectExpr("transaction_id", "user_agent", *DEVICE_COLUMNS)


def store_table_as_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the standardized payments after a lossless round trip through gzip CSV."""
    payments = standardize_transactions(spark, data_dir, settings)
    store = OutputStore(spark, create_scratch_folder(spark, "csv"))
    store.write_csv("payments", payments)
    return store.read_csv("payments", payments.schema)


def read_boundaries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each boundary feature with its canonical names, geometry counts and bounding box."""
    dataset = Dataset.in_folder(spark, data_dir, settings)
    boundaries = dataset.table("admin_boundaries")
    aliases = dataset.table("province_aliases")
    return geography.describe_boundaries(
        geography.add_boundary_names(boundaries, aliases, settings.geography)
    )


def validate_coordinates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each payment's coordinates, flagging those that are unparseable or outside the country's bounds."""
    payments = geography.add_coordinates(
        Dataset.in_folder(spark, data_dir, settings).standardized, settings.geography
    )
    return payments.selectExpr(
        "transaction_id",
        "geo_location",
        *geography.COORDINATE_COLUMNS,
        "outside_either_axis",
    )


def point_in_polygon_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct payment location with the boundary feature that contains it, if any."""
    within_exprs = (
        f"if(geo_match_method = 'within', {name}, NULL) AS {name}"
        for name in _BOUNDARY_FEATURE_COLUMNS
    )
    return _match_points_to_boundaries(spark, data_dir, settings).selectExpr(
        "lat", "lon", "n_transactions", *within_exprs
    )


def nearest_polygon_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match distinct locations outside all polygons (e.g. offshore) to the nearest feature within the distance limit."""
    outside_points = _match_points_to_boundaries(spark, data_dir, settings).filter(
        "geo_match_method != 'within'"
    )
    return outside_points.selectExpr(
        "lat", "lon", "geo_match_method", *_BOUNDARY_FEATURE_COLUMNS, "distance_m"
    )


def nearest_centroid_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each payment to the nearest configured city centroid, the fallback when there are no boundaries."""
    dataset = Dataset.in_folder(spark, data_dir, settings)
    locator = geography.CentroidLocator.build(
        dataset.table("city_centroids"), dataset.table("region_groups")
    )
    return _located(dataset, locator)


def enrich_geo(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each payment's province, city, region group and match method."""
    dataset = Dataset.in_folder(spark, data_dir, settings)
    return _located(dataset, dataset.locator)


def data_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the export's data quality report as JSON, then read it back and return the flattened metrics."""
    dataset = Dataset.in_folder(spark, data_dir, settings)
    store = OutputStore(spark, create_scratch_folder(spark, "quality"))
    report = audit.build_quality_report(
        dataset.raw, dataset.clean(), settings.cleaning, ids=dataset.standardized
    )
    store.write_document("report.json", report)
    return audit.flatten_report(store.open_document("report.json"))


def _located(dataset: Dataset, locator: geography.Locator) -> DataFrame:
    payments = geography.add_coordinates(
        dataset.standardized, dataset.settings.geography
    )
    return locator.locate(payments.selectExpr("transaction_id", "lat", "lon"))


def _match_points_to_boundaries(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    dataset = Dataset.in_folder(spark, data_dir, settings)
    tables = map(
        dataset.table, ("admin_boundaries", "province_aliases", "region_groups")
    )
    grouped_points = geography.add_coordinates(
        dataset.standardized, settings.geography
    ).groupBy("lat", "lon")
    non_null_points = grouped_points.agg(
        *aliased_exprs(n_transactions="count(lat, lon)")
    ).filter("n_transactions > 0")
    return geography.BoundaryLocator.build(*tables, settings.geography).match(
        non_null_points
    )
