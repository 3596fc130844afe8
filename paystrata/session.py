"""Default Spark session configuration for the library's entry points, and resource cleanup for long-running jobs."""

from __future__ import annotations

import gc
from collections.abc import Mapping

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, and by default whole-stage codegen fuses the parsing of all 17
# columns into one method. With this limit Spark generates small methods for such a stage, which run many times faster.
_WIDE_ROW_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# By default a task sorts all its rows before a partitioned write. Concurrent writers stream rows to one open file
# per month or bucket, and fall back to sorting the remaining rows only once this limit is reached.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def configure_session(spark: SparkSession) -> None:
    """Set defaults for wide rows and partitioned writes. Call this if you use the DataFrame functions directly."""
    set_defaults(spark, _WIDE_ROW_CONF | _CONCURRENT_WRITER_CONF)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def uses_concurrent_writers(spark: SparkSession) -> bool:
    """Return whether concurrent output writers are enabled, so partitioned writes process rows in input order."""
    return all(int(spark.conf.get(key)) > 0 for key in _CONCURRENT_WRITER_CONF)


def release_finished_work(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can release unreferenced plans, broadcasts and shuffle files.

    The ContextCleaner only detects them after a driver GC, which it otherwise forces every 30 minutes. Without
    this call, a multi-stage run would retain the memory and executor disk space of all its stages at once.
    """
    gc.collect()
    spark._jvm.System.gc()
