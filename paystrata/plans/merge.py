"""Merge later pulls from the source into the payments of the initial export.

A pull contains full records. The latest version of a payment, ordered by ``pulled_at`` and then
``pull_row_id``, replaces all earlier rows with that id. This resolves pending payments, applies
corrections and inserts late-arriving payments. Each stored row records its source version, so
merges are idempotent and independent of how the pulls are ordered or batched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystrata.cleaning.standardize import STANDARD_COLUMNS, standardize
from paystrata.functions import text
from paystrata.functions.sql import with_exprs, aliased_exprs
from paystrata.operators.concurrency import run_concurrently
from paystrata.operators.skew import anti_join
from paystrata.settings import DEFAULTS, CleaningSettings
from paystrata.sources.files import join_path
from paystrata.sources.keyed_table import KeyedTable
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.scratch import materialize, materialized

# ``row_source`` is kept, updated or inserted, always relative to the initial export.
MERGED_COLUMNS = (
    *EXPORT_COLUMNS,
    "transaction_status_clean",
    "row_source",
    "pull_row_id",
)
CHANGE_COLUMNS = ("change", *EXPORT_COLUMNS, "transaction_status_clean", "pull_row_id")

_VERSION = "struct(pulled_at, pull_row_id)"
_STORED_COLUMNS = (*STANDARD_COLUMNS, "pulled_at", "pull_row_id", "row_source")


def get_latest_versions(
    pulls: DataFrame, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Return the latest standardized version of each pulled id. Partial aggregation deduplicates before the shuffle."""
    versions = standardize(pulls, cleaning).filter("transaction_id IS NOT NULL")
    record_expr = f"struct({', '.join(STANDARD_COLUMNS)}, pulled_at, pull_row_id)"
    return (
        versions.groupBy("transaction_id")
        .agg(*aliased_exprs(newest=f"max_by({record_expr}, {_VERSION})"))
        .select("newest.*")
    )


def apply_pulls(
    raw: DataFrame, pulls: DataFrame, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Return the standardized payments with ``pulls`` applied, for ad hoc queries. No permanent table is written."""
    latest_versions = materialize(
        get_latest_versions(pulls, cleaning).selectExpr(*STANDARD_COLUMNS), "versions"
    )
    exported = standardize(raw, cleaning).selectExpr(*STANDARD_COLUMNS)
    return anti_join(exported, latest_versions, "transaction_id").union(latest_versions)


def get_latest_raw_records(
    pulls: DataFrame, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Return the latest raw record for each pulled id, with the standardized id as ``payment_id``."""
    keyed_pulls = with_exprs(pulls, payment_id=_standardized_id_expr(cleaning)).filter(
        "payment_id IS NOT NULL"
    )
    latest_record_expr = f"max_by(struct({', '.join(EXPORT_COLUMNS)}), {_VERSION})"
    return (
        keyed_pulls.groupBy("payment_id")
        .agg(*aliased_exprs(newest=latest_record_expr))
        .select("newest.*", "payment_id")
    )


def merge_into_export(
    raw: DataFrame,
    latest_records: DataFrame,
    cleaning: CleaningSettings = DEFAULTS.cleaning,
) -> DataFrame:
    """Upsert the stored output of ``get_latest_raw_records`` into the export, preserving each row's raw text."""
    exported = with_exprs(
        raw.select(*EXPORT_COLUMNS), payment_id=_standardized_id_expr(cleaning)
    )
    return (
        anti_join(exported, latest_records, "payment_id")
        .unionByName(latest_records)
        .drop("payment_id")
    )


def merge_into_clean_table(
    clean: DataFrame,
    latest_records: DataFrame,
    clean_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``clean_fn`` to the stored output of ``get_latest_raw_records`` and upsert the result into ``clean``.

    This is equivalent to cleaning the output of ``merge_into_export``: a clean row depends only on rows with the same
    id, and a pull replaces all of those, so other rows remain valid. Source line metadata is null for pulled rows.
    """
    unchanged = anti_join(
        clean,
        latest_records.selectExpr("payment_id AS transaction_id"),
        "transaction_id",
    )
    return unchanged.unionByName(
        clean_fn(latest_records.drop("payment_id")), allowMissingColumns=True
    )


def pulls_without_id(
    pulls: DataFrame, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Return the distinct pulled rows that cannot be merged because they have no id."""
    return pulls.filter(f"isnull({_standardized_id_expr(cleaning)})").distinct()


@dataclass(frozen=True)
class PaymentStore:
    """The payments table in ``folder``, plus a quarantine table for pulled rows without a merge key.

    Both tables are bucketed by key, so a merge reads only the files that can contain the incoming keys.
    """

    spark: SparkSession
    folder: str
    cleaning: CleaningSettings = DEFAULTS.cleaning

    @property
    def payments(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            join_path(self.folder, "payments"),
            "transaction_id",
            bucket_by="transaction_id",
        )

    @property
    def quarantine(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            join_path(self.folder, "pulls_without_id"),
            "pull_row_id",
            bucket_by="pull_row_id",
        )

    def load_export(self, raw: DataFrame) -> None:
        """Load the initial export, including duplicates and null ids. Does nothing if it is already loaded."""
        exported = with_exprs(
            standardize(raw, self.cleaning),
            pulled_at="cast(NULL AS timestamp_ntz)",
            pull_row_id="bigint(NULL)",
            row_source="'kept'",
        )
        self.payments.create(exported.selectExpr(*_STORED_COLUMNS))

    def merge(self, pulls: DataFrame) -> None:
        """Upsert the versions in ``pulls`` that are newer than the stored ones. Safe to rerun if interrupted."""
        run_concurrently(
            self.spark,
            {
                "upsert": lambda: self._upsert(pulls),
                "quarantine": lambda: self._set_aside(pulls),
            },
        )

    def change_feed(self, after: int = 0) -> DataFrame:
        """Return the rows removed and added by merges since version ``after``, for downstream replication."""
        return self.payments.differences(after, self.payments.version()).selectExpr(
            *CHANGE_COLUMNS
        )

    def _upsert(self, pulls: DataFrame) -> None:
        with materialized(
            get_latest_versions(pulls, self.cleaning), "versions"
        ) as latest_versions:
            stored_versions = (
                self.payments.unresolved(among=latest_versions)
                .groupBy("transaction_id")
                .agg(
                    *aliased_exprs(
                        held_version=f"max({_VERSION})",
                        was_exported="bool_or(row_source != 'inserted')",
                    )
                )
            )
            newer_versions = latest_versions.join(
                stored_versions, "transaction_id", "left"
            ).filter(f"coalesce({_VERSION} > held_version, true)")
            upserts = with_exprs(
                newer_versions, row_source="if(was_exported, 'updated', 'inserted')"
            )
            self.payments.upsert(upserts.selectExpr(*_STORED_COLUMNS))

    def _set_aside(self, pulls: DataFrame) -> None:
        rows_without_id = pulls_without_id(pulls, self.cleaning)
        if self.quarantine.version() is not None:
            already_quarantined = self.quarantine.unresolved(
                among=rows_without_id.select("pull_row_id").distinct()
            )
            rows_without_id = rows_without_id.join(
                already_quarantined.select("pull_row_id"), "pull_row_id", "left_anti"
            )
        self.quarantine.upsert(rows_without_id)


def _standardized_id_expr(cleaning: CleaningSettings) -> str:
    return text.null_if_token(text.trimmed("transaction_id"), cleaning.missing_tokens)
