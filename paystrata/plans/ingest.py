"""Ingest CSV exports and delivered lines into the raw table, quarantining malformed records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from paystrata.functions.sql import aliased_exprs
from paystrata.operators.concurrency import run_concurrently
from paystrata.settings import DEFAULTS, CleaningSettings
from paystrata.sources.csv_exports import (
    IS_RECORD,
    parse_export_lines,
    read_unparsed_export,
    unexpected_headers,
    infer_header,
)
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.storage import OutputStore

RAW_TABLE = "raw_records"
QUARANTINE = "rejected_lines"
HEADER_REPORT = "unexpected_headers"

LINE_COLUMNS = ("line_id", "file_name", "line_status")

log = logging.getLogger(__name__)


def ingest_export(
    path: str, store: OutputStore, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Run ``ingest_lines`` on the export files at ``path``, matching columns by name. Files are split across tasks."""
    records = read_unparsed_export(store.spark, path, cleaning)
    return ingest_lines(
        records, store, cleaning, infer_header(records, cleaning.csv_separator)
    )


def ingest_lines(
    lines: DataFrame,
    store: OutputStore,
    cleaning: CleaningSettings = DEFAULTS.cleaning,
    header: Sequence[str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Overwrite the raw table, quarantine and header report in ``store``, and return each record with its status.

    Short records are kept because trailing fields are often blank anyway. Rejected records are stored with
    their file name, first line number and original text so that they can be fixed and redelivered.
    """
    parsed = parse_export_lines(lines, cleaning.csv_separator, header)
    metadata_columns = (*LINE_COLUMNS, "n_lines")
    tables = {
        RAW_TABLE: parsed.filter("line_status != 'rejected'").selectExpr(
            *metadata_columns, *EXPORT_COLUMNS
        ),
        QUARANTINE: parsed.filter("line_status = 'rejected'").selectExpr(
            *metadata_columns, "line_no", "line_text"
        ),
        HEADER_REPORT: unexpected_headers(lines, cleaning.csv_separator, header),
    }
    stored = run_concurrently(
        store.spark,
        {name: partial(store.write_table, name, df) for name, df in tables.items()},
    )
    if not stored[HEADER_REPORT].isEmpty():
        log.warning(
            "Some files do not start with the 17 column names; see %s",
            store.path(HEADER_REPORT),
        )
    return stored[RAW_TABLE].unionByName(
        stored[QUARANTINE].selectExpr(*metadata_columns), allowMissingColumns=True
    )


def reconcile_line_counts(
    lines: DataFrame, quarantine: DataFrame, clean: DataFrame
) -> DataFrame:
    """Return skipped, quarantined and cleaned line counts and data quality metrics for each delivered file.

    Each count comes from the table that holds those lines, so a lost line shows up as a mismatch in the totals.
    """
    delivered_counts = lines.groupBy("file_name").agg(
        *aliased_exprs(n_lines="count(*)", n_skipped=f"count_if(NOT ({IS_RECORD}))")
    )
    quarantine_counts = quarantine.groupBy("file_name").agg(
        *aliased_exprs(n_quarantined="count(*)")
    )
    clean_metrics = clean.groupBy("file_name").agg(
        *aliased_exprs(
            n_clean="count(*)",
            n_short="count_if(line_status = 'short')",
            n_pending="count_if(is_pending)",
            n_duplicate_id="count_if(dq_duplicate_transaction_id)",
            n_geo_unmatched="count_if(dq_geo_unmatched)",
            n_any_issue="count_if(dq_any_issue)",
            total_amount="sum(transaction_amount)",
        )
    )
    return (
        delivered_counts.join(quarantine_counts, "file_name", "left")
        .join(clean_metrics, "file_name", "left")
        .fillna(0)
    )
