"""Materialize intermediate results in the cluster's shared checkpoint folder.

A result that several passes need is written once as Parquet under ``spark.checkpoint.dir``. Unlike
a cache, it survives executor loss, truncates the lineage, supports column pruning in each pass,
and has a size that can be checked before a broadcast.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from paystrata.sources.files import TemporaryFolder, join_path


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is accessible to all executors and lasts until the application ends."""
    return _create_temp_folder(spark, purpose).path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and return the stored copy, which lasts until the application ends."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so long-running jobs do not accumulate copies."""
    with temporary_folder(rows.sparkSession, purpose) as folder:
        yield _write_and_reload(rows, folder)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a folder like ``create_scratch_folder``, but delete it when the context exits."""
    folder = _create_temp_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def _write_and_reload(rows: DataFrame, empty_folder: str) -> DataFrame:
    rows.write.mode("append").parquet(empty_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(
        spark,
        join_path(_get_shared_root(spark), f"paystrata-{purpose}-{uuid.uuid4().hex}"),
    )


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return a private temporary folder for local mode, deleted when the process exits."""
    folder = tempfile.TemporaryDirectory(
        prefix="paystrata-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return f"file:{folder.name}"
