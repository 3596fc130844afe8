"""Readers for CSV payment exports. All values are kept as raw strings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.operators.skew import lookup_join
from paystrata.settings import DEFAULTS, CleaningSettings
from paystrata.sources.csv_records import read_export_records
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.scratch import materialize

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_WITHOUT_CARRIAGE_RETURN = (
    r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
)
_HAS_TEXT = f"trim({_WITHOUT_CARRIAGE_RETURN}) != ''"
IS_RECORD = f"line_no != 1 AND {_HAS_TEXT}"


def read_csv_export(
    spark: SparkSession, path: str, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Read export files into the 17 string columns, matched by header name. Blank fields become empty strings.

    A malformed record fails the read, as there is no quarantine output here; the clean stage quarantines it instead.
    """
    lines_df = read_unparsed_export(spark, path, cleaning)
    parsed_df = parse_export_lines(
        lines_df, cleaning.csv_separator, infer_header(lines_df, cleaning.csv_separator)
    )
    error_message = "concat('Line ', line_no, ' of ', file_name, ' is broken; the clean stage can set it aside')"
    return parsed_df.filter(
        f"isnull(assert_true(line_status != 'rejected', {error_message}))"
    ).select(*EXPORT_COLUMNS)


def read_unparsed_export(
    spark: SparkSession, path: str, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Read multiline records or single lines, depending on ``csv_multiline``. The functions below accept either."""
    return (
        read_export_records(spark, path, cleaning)
        if cleaning.csv_multiline
        else read_export_lines(spark, path)
    )


def infer_header(
    lines_df: DataFrame, separator: str = DEFAULTS.cleaning.csv_separator
) -> tuple[str, ...]:
    """Return the most common header across files. Raise ``ValueError`` if it lacks any of the 17 required columns."""
    header_counts_df = (
        _lines_to_records(lines_df)
        .filter("is_header")
        .groupBy(*aliased_exprs(names=_header_names_expr(separator)))
        .count()
    )
    most_common = header_counts_df.orderBy(
        desc("count"), expr(f"NOT names <=> {literal(EXPORT_COLUMNS)}"), "names"
    ).first()
    names = tuple(most_common.names or ()) if most_common else EXPORT_COLUMNS
    if missing := [name for name in EXPORT_COLUMNS if name not in names]:
        raise ValueError(f"The export's header lacks the required columns {missing}")
    return names


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id, file_name, line_no, line_text``, numbering lines from 1 in each file.

    Large files are read in parallel blocks, so a line number is the line's position within its block plus
    the line count of all preceding blocks.
    """
    text_df = spark.read.text(path, lineSep="\n").selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )
    lines_df = with_exprs(
        materialize(text_df, "lines"), block="concat(block_start, ':', file_name)"
    )
    block_sizes_df = lines_df.groupBy("block", "file_name", "block_start").agg(
        *aliased_exprs(first_id="min(line_id)", size="count(*)")
    )
    lines_before = "sum(size) OVER (PARTITION BY file_name ORDER BY block_start) - size"
    block_offsets_df = materialize(
        block_sizes_df.selectExpr(
            "block", f"{lines_before} - first_id + 1 AS id_to_no"
        ),
        "blocks",
    )
    joined_df = lookup_join(lines_df, block_offsets_df, "block")
    return joined_df.selectExpr(
        "line_id", "file_name", "line_id + id_to_no AS line_no", "line_text"
    )


def parse_export_lines(
    lines_df: DataFrame,
    separator: str = DEFAULTS.cleaning.csv_separator,
    header: Sequence[str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Drop headers and blank lines, then add ``line_status`` and the 17 string columns.

    A line is ``ok`` if it has as many fields as ``header``, and ``short`` if it has fewer (padded with nulls). It is
    ``rejected``, with all columns null, if it has extra fields, an unclosed quote, or text right after a closing quote.
    Spark's CSV reader repairs such lines silently, which is why it is not used here.
    """
    records_df = _lines_to_records(lines_df).filter(
        f"NOT is_header AND (is_cut OR {_HAS_TEXT})"
    )
    content_df = with_exprs(
        records_df, _record=f"if(is_cut, NULL, {_WITHOUT_CARRIAGE_RETURN})"
    ).drop("is_header", "is_cut")
    n_fields = len(header)
    parsed_df = with_exprs(
        with_exprs(content_df, _fields=_fields("_record", separator)),
        line_status=f"""CASE WHEN array_size(_fields) = {n_fields} THEN 'ok'
            WHEN array_size(_fields) < {n_fields} THEN 'short' ELSE 'rejected' END""",
        _fields=f"if(array_size(_fields) <= {n_fields}, _fields, NULL)",
    )
    column_exprs = {
        name: f"get(_fields, {header.index(name)})" for name in EXPORT_COLUMNS
    }
    return with_exprs(parsed_df, **column_exprs).drop("_record", "_fields")


def unexpected_headers(
    lines_df: DataFrame,
    separator: str = DEFAULTS.cleaning.csv_separator,
    header: Sequence[str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Return the files whose first line does not match ``header``, ignoring any byte order mark."""
    mismatched_df = (
        _lines_to_records(lines_df)
        .filter("is_header")
        .filter(f"NOT {_header_names_expr(separator)} <=> {literal(header)}")
    )
    return mismatched_df.selectExpr("file_name", "line_text AS header")


def _lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Conform single lines to the output schema of ``read_export_records``."""
    if "is_header" in lines_df.columns:
        return lines_df
    return with_exprs(lines_df, n_lines="1L", is_header="line_no = 1", is_cut="false")


def _header_names_expr(separator: str) -> str:
    return _fields(
        f"trim(LEADING {literal(_BYTE_ORDER_MARK)} FROM {_WITHOUT_CARRIAGE_RETURN})",
        separator,
    )


def _fields(record_expr: str, separator: str) -> str:
    """Build an expression that splits a CSV record into an array of fields, or null if its quoting is malformed."""
    escaped_sep = re.escape(separator)
    field_pattern = f'"[^"]*+(?:""[^"]*+)*+"|(?!")[^{escaped_sep}]*+'
    record_pattern = literal(
        rf"\A(?:{field_pattern})(?:{escaped_sep}(?:{field_pattern}))*+\z"
    )
    next_field_pattern = literal(rf"\G({field_pattern}){escaped_sep}")
    raw_fields_expr = f"regexp_extract_all(concat({record_expr}, {literal(separator)}), {next_field_pattern}, 1)"
    unquote_expr = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE
        WHEN NOT contains({record_expr}, '"') THEN split({record_expr}, {literal(escaped_sep)}, -1)
        WHEN {record_expr} RLIKE {record_pattern} THEN transform({raw_fields_expr}, f -> {unquote_expr})
        END"""
