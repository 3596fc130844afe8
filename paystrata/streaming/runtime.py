"""Shared streaming utilities: the file source, exact deduplication and query startup."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paystrata.session import set_defaults, configure_session
from paystrata.sources import files

# Cap the micro-batch size so that a backlog is processed in restartable steps.
MAX_BATCH_BYTES = 256 * 1024**3

# Keep state that grows with the data on disk rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream with an explicit schema."""
    configure_session(spark)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Spark's streaming deduplication shuffles every row, so a heavily duplicated row would skew one
    task. To limit this, duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates()


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``folder`` and resumes from there on restart.

    It polls for new files at ``trigger_interval``, such as ``"5 minutes"``. Without an interval, it
    processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", files.join_path(folder, "checkpoint"))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session overrides it."""
    applied_keys = set_defaults(spark, _STATE_STORE_CONF)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
