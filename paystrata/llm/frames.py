"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64

from paystrata.functions.sql import with_exprs
from paystrata.operators.skew import lookup_join, semi_join, anti_join
from paystrata.session import set_defaults
from paystrata.sources.scratch import materialize

MAX_RUN_LENGTH = 4_096
# SQL expressions that check whether ``text`` contains a word, split it into words, and normalize its whitespace.
HAS_WORD = r"text RLIKE '[^ \\t-\\r]'"
WORDS = r"array_remove(split(coalesce(text, ''), '[ \\t-\\r]+'), '')"
NORMALIZED_TEXT = (
    r"trim(regexp_replace(coalesce(text, ''), '[ \\t-\\r]{2,}|[\\t-\\r]', ' '))"
)

# Keep Arrow batches small: each is buffered several times on both sides of a Python call, all off-heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def text_column(docs: DataFrame) -> Column:
    """Return ``text`` as a string column for a Python UDF, and default the session to small Arrow batches."""
    set_defaults(docs.sparkSession, _SMALL_BATCH_CONF)
    return col("text").cast("string")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_column(docs).alias("text")
    )


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column in ``df``."""
    max_underscores = max(
        (len(column) - len(column.lstrip("_")) for column in df.columns), default=0
    )
    return ["_" * (max_underscores + 1) + name for name in names]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column with the same name."""
    (temp_col,) = make_temp_column_names(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            name: col(temp_col)[name]
            for name in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def choose_num_groups(df: DataFrame, load: float | None, load_per_group: float) -> int:
    """Return enough groups to stay within ``load_per_group``, scaled up by as much as 16x to use idle cores."""
    min_groups = (load or 0) / load_per_group
    return max(
        math.ceil(min_groups),
        min(
            math.ceil(min_groups * 16), df.sparkSession.sparkContext.defaultParallelism
        ),
        1,
    )


def hash_bucket(n_groups: int | Column, *keys: str | Column) -> Column:
    """Return a deterministic bucket id based only on ``keys``, so task retries assign rows to the same buckets."""
    return pmod(xxhash64(*keys), n_groups)


def collapse_duplicates(
    df: DataFrame, run_copies: int = MAX_RUN_LENGTH, **extra_exprs: str
) -> DataFrame:
    """Run-length encode identical rows into runs of at most ``run_copies``.

    Each run is one row with its length (``n_copies``) and starting index (``first_copy``). Identical rows always hash
    to the same bucket, but ``first_copy`` distinguishes their runs so they can be distributed across groups.

    Only ids are counted, and only rows with a duplicate ``doc_id`` are shuffled, after map-side aggregation.
    ``extra_exprs`` are integer SQL expressions evaluated once per distinct row with a duplicate id, and set to 0 for
    all other rows.
    """
    duplicate_ids = materialize(
        df.groupBy("doc_id").count().filter("count > 1"), "repeated-ids"
    )
    default_exprs = {"first_copy": "0L", "n_copies": "1L"} | dict.fromkeys(
        extra_exprs, "0L"
    )
    if duplicate_ids.isEmpty():
        return with_exprs(df, **default_exprs)
    row_counts = semi_join(df, duplicate_ids, "doc_id").groupBy(df.columns).count()
    runs = with_exprs(
        materialize(with_exprs(row_counts, **extra_exprs), "repeated-rows"),
        first_copy=f"explode(sequence(0, count - 1, {run_copies}))",
        n_copies=f"least(count - first_copy, {run_copies})",
    )
    return with_exprs(
        anti_join(df, duplicate_ids, "doc_id"), **default_exprs
    ).unionByName(runs.drop("count"))


def expand_duplicates(runs: DataFrame) -> DataFrame:
    """Reverse ``collapse_duplicates``, adding a 0-based ``copy`` index within each set of identical rows."""
    copy_expr = "explode(sequence(first_copy, first_copy + n_copies - 1)) AS copy"
    return runs.selectExpr("* EXCEPT (first_copy, n_copies)", copy_expr)


def find_oversized_groups(df: DataFrame, key: str, load_expr: str) -> DataFrame:
    """Return a materialized table of ``key, n_pieces`` for groups whose aggregate ``load_expr`` exceeds 1."""
    split_counts = df.groupBy(key).agg(expr(f"bigint(ceil({load_expr})) AS n_pieces"))
    return materialize(split_counts.filter("n_pieces > 1"), "oversized")


def with_split_counts(df: DataFrame, oversized: DataFrame, key: str) -> DataFrame:
    """Add ``n_pieces`` from the output of ``find_oversized_groups``, defaulting to 1 for all other groups."""
    return lookup_join(df, oversized, key).fillna({"n_pieces": 1})
