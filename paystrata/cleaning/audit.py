"""Data quality reporting for a payment export."""

from __future__ import annotations

from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame

from paystrata.cleaning.clean import ALL_FLAGS
from paystrata.functions import text
from paystrata.functions.sql import with_exprs, literal, aliased_exprs, safe_divide
from paystrata.operators.concurrency import run_concurrently
from paystrata.settings import DEFAULTS, CleaningSettings
from paystrata.sources.documents import JsonDocumentReader
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.scratch import materialize
from paystrata.sources.storage import Section, records, section

_DISTINCT_COUNTS = {
    "n_users": "user_id",
    "n_merchants": "merchant_id",
    "n_mcc_categories": "merchant_category_id",
}
_SUMMARY_ITEMS = ("n_transactions", *_DISTINCT_COUNTS, "geo_match_coverage_pct")

# Schema of the report sections read by ``flatten_report``, excluding the unbounded lists.
_FIXED_SECTIONS_SCHEMA = """
    summary map<string, double>,
    date_range map<string, date>,
    missing_values map<string, struct<n_missing_total: double>>,
    flags map<string, double>"""


def audit_missing(
    raw_df: DataFrame, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Count nulls, missing-value tokens and whitespace-padded values, with one row per export column.

    A padded token counts as both a token and a padded value. A whitespace-only string counts only as a token.
    """
    rows = raw_df.selectExpr(
        f"array({', '.join(EXPORT_COLUMNS)}) AS cells", "true AS is_row"
    )
    # Add a placeholder row, excluded from the counts, so every column is reported even for an empty export.
    placeholder = raw_df.sparkSession.sql(
        f"SELECT array_repeat(string(NULL), {len(EXPORT_COLUMNS)}), false"
    )
    cells = rows.union(placeholder).selectExpr(
        "posexplode(cells) AS (position, written)", "is_row"
    )
    counts = (
        with_exprs(cells, trimmed=text.trimmed("written"))
        .groupBy("position")
        .agg(
            *aliased_exprs(
                n_rows="count_if(is_row)",
                n_nan="count_if(is_row) - count(written)",
                n_hidden_missing_token=f"count_if({text.is_token('trimmed', cleaning.missing_tokens)})",
                n_whitespace_padded="count_if(trimmed != written AND trimmed != '')",
            )
        )
    )
    n_missing = "(n_nan + n_hidden_missing_token)"
    return counts.selectExpr(
        f"{literal(EXPORT_COLUMNS)}[position] AS column_name",
        "n_nan",
        "n_hidden_missing_token",
        "n_whitespace_padded",
        f"{n_missing} AS n_missing_total",
        f"{safe_divide(f'100 * {n_missing}', 'n_rows')} AS pct_missing_total",
    )


def aggregate_quality_metrics(clean_df: DataFrame) -> DataFrame:
    """Aggregate the row counts, date ranges and flag counts needed by the report, by status and location."""
    return clean_df.groupBy(
        "transaction_status_clean", "geo_match_method", "province", "city"
    ).agg(
        *aliased_exprs(
            n_rows="count(*)",
            first_date="min(transaction_date)",
            last_date="max(transaction_date)",
            **{flag: f"count_if({flag})" for flag in ALL_FLAGS},
        )
    )


def summarize_dataset(quality_metrics: DataFrame) -> DataFrame:
    """Return one row with the payment count, date range, geo match percentage and count of each flag."""
    return quality_metrics.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_transactions",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "100 * sum(n_rows - dq_geo_unmatched) / sum(n_rows) AS geo_match_coverage_pct",
        *(f"coalesce(sum({flag}), 0) AS {flag}" for flag in ALL_FLAGS),
    )


def count_rows_by(quality_metrics: DataFrame, *columns: str) -> DataFrame:
    """Sum ``n_rows`` by ``columns``, dropping groups with a null key and sorting by descending count."""
    counts = (
        quality_metrics.groupBy(*columns)
        .agg(*aliased_exprs(n_rows="sum(n_rows)"))
        .dropna()
    )
    return counts.orderBy(counts.n_rows.desc(), *columns)


def count_distinct_ids(payments: DataFrame) -> DataFrame:
    """Return one row with exact distinct counts of users, merchants and category codes."""
    return payments.selectExpr(
        *(
            f"count(DISTINCT {column}) AS {name}"
            for name, column in _DISTINCT_COUNTS.items()
        )
    )


def build_quality_report(
    raw_df: DataFrame,
    clean_df: DataFrame,
    cleaning: CleaningSettings = DEFAULTS.cleaning,
    ids: DataFrame | None = None,
) -> dict[str, Any]:
    """Build the data quality report as a nested dict for ``OutputStore.write_document``.

    If ``clean_df`` is not materialized, pass the standardized payments as ``ids`` to avoid computing it twice.
    """

    def build_clean_sections() -> dict[str, Section]:
        quality_metrics = materialize(aggregate_quality_metrics(clean_df), "quality")
        sections = {
            "summary": summarize_dataset(quality_metrics),
            "statuses": count_rows_by(quality_metrics, "transaction_status_clean"),
            "geo_methods": count_rows_by(quality_metrics, "geo_match_method"),
            "cities": count_rows_by(quality_metrics, "province", "city"),
        }
        return run_concurrently(
            raw_df.sparkSession,
            {name: partial(section, df) for name, df in sections.items()},
        )

    jobs = {
        "clean": build_clean_sections,
        "missing": lambda: records(audit_missing(raw_df, cleaning)),
        "distinct": lambda: records(
            count_distinct_ids(clean_df if ids is None else ids)
        ),
    }
    results = run_concurrently(raw_df.sparkSession, jobs)
    results |= results.pop("clean")
    totals = results["summary"][0] | results["distinct"][0]
    missing_by_column = {row.pop("column_name"): row for row in results["missing"]}
    return {
        "summary": {item: totals[item] for item in _SUMMARY_ITEMS},
        "date_range": {"first": totals["first_date"], "last": totals["last_date"]},
        "missing_values": {
            column: missing_by_column[column] for column in EXPORT_COLUMNS
        },
        "statuses": results["statuses"],
        "flags": {flag: totals[flag] for flag in ALL_FLAGS},
        "geo_methods": results["geo_methods"],
        "cities": results["cities"],
    }


def flatten_report(report: JsonDocumentReader) -> DataFrame:
    """Flatten a stored report into rows of ``section, item, value, date_value``."""

    def build_metric_struct(
        section_name: str, item: str, value: str = "NULL", date_value: str = "NULL"
    ) -> str:
        fields = f"'section', '{section_name}', 'item', {item}, 'value', double({value}), 'date_value', date({date_value})"
        return f"named_struct({fields})"

    def build_metric_array(
        section_name: str,
        map_column: str,
        value: str = "NULL",
        date_value: str = "NULL",
    ) -> str:
        return f"transform(map_entries({map_column}), e -> {build_metric_struct(section_name, 'e.key', value, date_value)})"

    def flatten_list_section(
        section_name: str, report_key: str, *columns: str
    ) -> DataFrame:
        rows = report.items(
            [report_key],
            ", ".join([*(f"{column} string" for column in columns), "n_rows double"]),
        )
        item = f"concat_ws(' / ', {', '.join(columns)})"
        return rows.selectExpr(
            f"{build_metric_struct(section_name, item, 'n_rows')} AS figure"
        ).select("figure.*")

    fixed_section_exprs = (
        build_metric_array("summary", "summary", "e.value"),
        build_metric_array("date_range", "date_range", date_value="e.value"),
        build_metric_array("missing", "missing_values", "e.value.n_missing_total"),
        build_metric_array("flag", "flags", "e.value"),
    )
    sections = (
        report.parts(_FIXED_SECTIONS_SCHEMA).selectExpr(
            f"inline(concat({', '.join(fixed_section_exprs)}))"
        ),
        flatten_list_section("status", "statuses", "transaction_status_clean"),
        flatten_list_section("geo_method", "geo_methods", "geo_match_method"),
        flatten_list_section("city", "cities", "province", "city"),
    )
    return reduce(DataFrame.union, sections)
