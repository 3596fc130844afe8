"""File system operations that DataFrame readers and writers do not provide.

They use the session's Hadoop configuration, so paths may be on any storage that Spark can read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_TRANSFER_BYTES = 2**20


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, which is unambiguous across libraries and machines."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory with a ``_SUCCESS`` marker."""
    return is_file(spark, path) or exists(spark, join_path(path, "_SUCCESS"))


def create_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that overwrites the whole table and writes ``_SUCCESS``, regardless of cluster defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return rows.write.mode("overwrite").options(**options)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, as one Py4J call per name would take seconds in a directory with many buckets.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def write_text(spark: SparkSession, path: str, pieces: Iterable[str | bytes]) -> None:
    """Stream text or UTF-8 bytes to a temporary file, which replaces ``path`` only once the write completes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    buffer = bytearray()
    try:
        try:
            for chunk in pieces:
                buffer += chunk.encode("utf-8") if isinstance(chunk, str) else chunk
                if len(buffer) >= _TRANSFER_BYTES:
                    stream.write(bytes(buffer))
                    buffer.clear()
            stream.write(bytes(buffer))
        finally:
            stream.close()
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
            file_system, temp_path, hadoop_path, rename_options
        )
    finally:
        file_system.delete(temp_path, False)


def read_bytes(
    spark: SparkSession, path: str, last: int | None = None
) -> Iterator[bytes]:
    """Read a file, or only its ``last`` bytes, in chunks of bounded size."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        if last is not None:
            stream.seek(max(file_system.getFileStatus(hadoop_path).getLen() - last, 0))
        while chunk := bytes(stream.readNBytes(_TRANSFER_BYTES)):
            yield chunk
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return b"".join(read_bytes(spark, path)).decode("utf-8")


def signature(spark: SparkSession, paths: Iterable[str]) -> int | None:
    """Hash the names, sizes and modification times of all files under the given paths or globs, without opening them."""
    resolved = {path: _resolve_hadoop_path(spark, path) for path in paths}
    existing_paths = [
        path
        for path, (file_system, hadoop_path) in resolved.items()
        if file_system.globStatus(hadoop_path)
    ]
    if not existing_paths:
        return None
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    return listing_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files or local rows that ``df`` reads. Unknown sizes give a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


class TemporaryFolder:
    """A temporary directory, deleted on request or at application exit. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._target = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._target):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._target)
        self._file_system.deleteOnExit(self._target)

    def remove(self) -> None:
        self._file_system.delete(self._target, True)
        self._file_system.cancelDeleteOnExit(self._target)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
