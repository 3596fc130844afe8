"""Hash-bucketed Parquet directories, so that a lookup reads only the files that can contain its values.

Buckets are ordinary partitions, named like ``bucket_of_64=7``, each sorted by the bucketing column. The bucket count
is a power of two, so one pass over the lookup values finds their buckets in directories of any size. A small table is
stored as a single unpartitioned directory.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.sql import with_exprs
from paystrata.session import uses_concurrent_writers
from paystrata.sources import files

# About 10 MB of payments. With smaller files, the open overhead outweighs the savings from pruning.
MIN_BUCKET_ROWS = 2**18

# Above this many buckets, bucket count and bucket size both grow with the square root of the row count.
_SMALL_BUCKET_LIMIT = 4_096
_BUCKET_NAME_PATTERN = re.compile(r"bucket_of_(\d+)=(\d+)")


def choose_bucket_count(n_rows: int) -> int:
    """Return a power-of-two bucket count, e.g. 4 for two million rows and 131,072 for three trillion."""
    max_buckets = max(n_rows // MIN_BUCKET_ROWS, 1)
    return 2 ** (
        min(max_buckets, math.isqrt(max_buckets * _SMALL_BUCKET_LIMIT)).bit_length() - 1
    )


def write_buckets(rows: DataFrame, folder: str, column: str, n_buckets: int) -> None:
    """Write ``rows`` bucketed by ``column`` with one shuffle. A skewed bucket is written by several tasks."""
    if n_buckets == 1:
        files.create_overwrite_writer(rows).parquet(folder)
        return
    bucket_col = f"bucket_of_{n_buckets}"
    bucketed_df = with_exprs(
        rows, **{bucket_col: _bucket_expr(column, n_buckets)}
    ).hint("rebalance", bucket_col)
    # Spark's fast prefix sort only uses the first sort column, and most rows in a task share the same bucket.
    sort_cols = (
        [column] if uses_concurrent_writers(rows.sparkSession) else [bucket_col, column]
    )
    files.create_overwrite_writer(bucketed_df.sortWithinPartitions(*sort_cols)).parquet(
        folder, partitionBy=bucket_col
    )


def find_bucket_paths(
    lookup_df: DataFrame, column: str, folders: Sequence[str]
) -> list[list[str]]:
    """Return, for each directory, the paths that can contain the values in ``lookup_df``.

    Files in pruned buckets are never listed. Only bucket IDs are collected, so the number of values is not limited.
    """
    layouts = [
        _read_bucket_layout(lookup_df.sparkSession, folder) for folder in folders
    ]
    max_buckets = max(n_buckets for n_buckets, _ in layouts)
    bucket_ids = (
        [0]
        if max_buckets == 1
        else [
            row[0]
            for row in lookup_df.selectExpr(_bucket_expr(column, max_buckets))
            .distinct()
            .collect()
        ]
    )

    def prune_buckets(
        folder: str, n_buckets: int, bucket_paths: dict[int, str]
    ) -> list[str]:
        matched_ids = sorted(
            bucket_paths.keys() & {bucket_id % n_buckets for bucket_id in bucket_ids}
        )
        return (
            [folder]
            if len(matched_ids) == len(bucket_paths)
            else [bucket_paths[bucket_id] for bucket_id in matched_ids]
        )

    return [prune_buckets(folder, *layout) for folder, layout in zip(folders, layouts)]


def read_buckets(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read whole directories and individual buckets, without the bucket partition column."""
    return spark.read.parquet(*paths, recursiveFileLookup=True)


def _bucket_expr(column: str, n_buckets: int) -> str:
    """Build the bucket ID expression. Values are hashed as strings, so equal ints and bigints share a bucket."""
    return f"pmod(xxhash64(string({column})), {n_buckets})"


def _read_bucket_layout(spark: SparkSession, folder: str) -> tuple[int, dict[int, str]]:
    """Return the bucket count and the paths of the non-empty buckets, keyed by bucket ID."""
    matches = [
        match
        for name in files.list_names(spark, folder)
        if (match := _BUCKET_NAME_PATTERN.fullmatch(name))
    ]
    return int(matches[0][1]) if matches else 1, {
        int(match[2]): files.join_path(folder, match[0]) for match in matches
    }
