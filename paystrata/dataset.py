"""Access a run's input tables and derived DataFrames without persisting pipeline stages."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from paystrata.cleaning.clean import clean
from paystrata.cleaning.devices import DEVICE_COLUMNS, add_devices
from paystrata.cleaning.flags import repeated_ids
from paystrata.cleaning.geography import (
    PLACE_COLUMNS,
    Locator,
    add_coordinates,
    choose_locator,
)
from paystrata.cleaning.standardize import standardize
from paystrata.features.behaviour import (
    get_required_measures,
    get_required_payment_columns,
    user_features,
)
from paystrata.features.payments import add_categories, add_purchase_features
from paystrata.operators.concurrency import run_concurrently
from paystrata.operators.skew import heavy_keys
from paystrata.session import configure_session
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.inputs import Inputs
from paystrata.sources.schemas import EXPORT_COLUMNS


@dataclass
class Dataset:
    """Entry point for ad-hoc queries. Joins are added only on request; Spark prunes unused columns."""

    spark: SparkSession
    inputs: Inputs
    settings: Settings = DEFAULTS

    def __post_init__(self) -> None:
        configure_session(self.spark)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Dataset:
        return cls(spark, Inputs.in_folder(spark, data_dir), settings)

    def table(self, name: str) -> DataFrame:
        return self.inputs.read(self.spark, name, self.settings)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("raw_transactions")

    @cached_property
    def standardized(self) -> DataFrame:
        return standardize(self.raw, self.settings.cleaning)

    @cached_property
    def locator(self) -> Locator:
        table_names = ("province_aliases", "region_groups", "city_centroids")
        boundaries = (
            self.table("admin_boundaries") if self.inputs.admin_boundaries else None
        )
        return choose_locator(
            boundaries, *map(self.table, table_names), self.settings.geography
        )

    def clean(self, raw: DataFrame | None = None) -> DataFrame:
        """Return the full cleaned table for the export, or for ``raw`` if given, preserving any extra columns."""
        raw = self.raw if raw is None else raw
        payments = standardize(raw, self.settings.cleaning)
        results = run_concurrently(
            self.spark,
            {
                "locator": lambda: self.locator,
                "repeated": lambda: repeated_ids(payments),
            },
        )
        passthrough_columns = [
            name for name in raw.columns if name not in EXPORT_COLUMNS
        ]
        return clean(
            payments,
            results["locator"],
            self.settings,
            results["repeated"],
            passthrough_columns,
        )

    def payments(
        self, *, categories: bool = False, devices: bool = False, places: bool = False
    ) -> DataFrame:
        """Return standardized payments with purchase features and the requested enrichments."""
        payments = self._located() if places else self.standardized
        if categories:
            payments = add_categories(
                payments, self.table("merchant_categories"), self.settings
            )
        if devices:
            payments = add_devices(payments, self.settings.cleaning)
        return add_purchase_features(payments, self.settings)

    def users(self, columns: Iterable[str], stored: bool = False) -> DataFrame:
        """Return ``user_id`` and the given behavioural features. Set ``stored`` to materialize the result for reuse."""
        columns = list(columns)
        measures = get_required_measures(columns, self.settings)
        enrichments = {
            "categories": ["mcc_group"],
            "devices": DEVICE_COLUMNS,
            "places": PLACE_COLUMNS,
        }
        enrichment_flags = {
            name: bool(get_required_payment_columns(measures, output_columns))
            for name, output_columns in enrichments.items()
        }
        jobs = {"payments": partial(self.payments, **enrichment_flags)}
        if measures.needs_lists:
            jobs["heavy_users"] = partial(heavy_keys, self.standardized, "user_id")
        return user_features(
            columns=columns,
            settings=self.settings,
            stored=stored,
            **run_concurrently(self.spark, jobs),
        )

    def _located(self) -> DataFrame:
        jobs = {
            "locator": lambda: self.locator,
            "points": lambda: add_coordinates(
                self.standardized, self.settings.geography
            ),
        }
        results = run_concurrently(self.spark, jobs)
        return results["locator"].locate(results["points"])
