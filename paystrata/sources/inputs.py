"""Input table locations and reader selection by file format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystrata.settings import DEFAULTS, Settings
from paystrata.sources import files
from paystrata.sources.csv_exports import read_csv_export, read_export_lines
from paystrata.sources.geojson import read_feature_collection, read_feature_lines
from paystrata.sources.schemas import INPUT_SCHEMAS, select_export_columns

# Lookup tables that are treated as empty when not supplied.
_OPTIONAL_TABLES = ("province_aliases", "region_groups", "city_centroids")
_CSV_SUFFIXES = (".csv", ".csv.gz")


@dataclass(frozen=True)
class Inputs:
    """The path or glob of each input table.

    A path ending in ``.csv`` or ``.csv.gz`` is read as CSV with a header, boundaries ending in ``.json`` or
    ``.geojson`` as a FeatureCollection, those in ``.geojsonl`` or ``.geojsons`` as one Feature per line, and anything
    else as Parquet.
    """

    raw_transactions: str | None = None
    merchant_categories: str | None = None
    admin_boundaries: str | None = None
    province_aliases: str | None = None
    region_groups: str | None = None
    city_centroids: str | None = None
    later_pulls: str | None = None
    export_lines: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Discover the input tables stored in ``folder`` as ``<name>.parquet``."""
        file_names = files.list_names(spark, folder)
        table_names = [
            name for name in INPUT_SCHEMAS if f"{name}.parquet" in file_names
        ]
        return cls(
            **{name: files.join_path(folder, f"{name}.parquet") for name in table_names}
        )

    def path(self, name: str) -> str:
        if not getattr(self, name):
            raise FileNotFoundError(f"The input table {name} was not supplied")
        return getattr(self, name)

    def is_csv(self, name: str) -> bool:
        return self.path(name).endswith(_CSV_SUFFIXES)

    def read(
        self, spark: SparkSession, name: str, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Read a table with its declared schema. Raise ``ValueError`` if an export lacks any of its 17 columns."""
        schema = INPUT_SCHEMAS[name]
        if name in _OPTIONAL_TABLES and not getattr(self, name):
            null_exprs = (
                f"cast(NULL AS {data_type}) AS {column}"
                for column, data_type in map(str.split, schema.split(","))
            )
            return spark.range(0).selectExpr(*null_exprs)

        path = self.path(name)
        if name == "raw_transactions":
            if self.is_csv(name):
                return read_csv_export(spark, path, settings.cleaning)
            return select_export_columns(spark.read.parquet(path), path)
        if name == "admin_boundaries" and path.endswith((".json", ".geojson")):
            return read_feature_collection(
                spark, path, settings.geography.boundary_properties
            )
        if name == "admin_boundaries" and path.endswith((".geojsonl", ".geojsons")):
            return read_feature_lines(
                spark, path, settings.geography.boundary_properties
            )
        if name == "export_lines" and self.is_csv(name):
            return read_export_lines(spark, path)
        if self.is_csv(name):
            return spark.read.csv(
                path,
                schema,
                header=True,
                escape='"',
                enforceSchema=False,
                mode="FAILFAST",
            )
        return spark.read.schema(schema).parquet(path)
