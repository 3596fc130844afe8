"""Read and write named outputs in a folder: Parquet tables, CSV tables and JSON documents."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paystrata.sources import files
from paystrata.sources.documents import JsonDocumentReader, serialize_json_rows

# RFC 4180 quoting. Spark's defaults would trim values, treat backslashes as escapes and rewrite line breaks.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Payment data is a third smaller than with Snappy, and higher levels do not compress it further.
_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Larger document sections are not collected: executors serialize them, and the bytes are copied into the file.
ROWS_IN_MEMORY = 10_000

Section = list[dict[str, Any]] | DataFrame

# Marks a complete document, since only the top-level closing brace is unindented.
_DOCUMENT_END = b"\n}\n"


@dataclass(frozen=True)
class DocumentReference:
    """Reference to a stored document, which is streamed into another without being loaded into memory."""

    path: str


@dataclass(frozen=True)
class OutputStore:
    """A folder of named outputs. Each write overwrites only the output with the same name."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        if not name.strip("./") or ".." in name.split("/"):
            raise ValueError(f"An output needs a name inside the folder, got {name!r}")
        return files.join_path(self.folder, name)

    def has(self, name: str) -> bool:
        """Return whether the output exists and is complete. Interrupted writes do not count."""
        path = self.path(name)
        if name.endswith(".json") and files.is_file(self.spark, path):
            return (
                b"".join(files.read_bytes(self.spark, path, last=len(_DOCUMENT_END)))
                == _DOCUMENT_END
            )
        return files.is_complete(self.spark, path)

    def write_table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        compact: bool = False,
    ) -> DataFrame:
        """Write ``rows`` as Parquet and return the stored table.

        If ``compact`` is set, compress with Zstandard unless the session already configures a codec.
        """
        session_codec = self.spark.conf.get("spark.sql.parquet.compression.codec", None)
        options = _ZSTD_OPTIONS if compact and not session_codec else {}
        files.create_overwrite_writer(rows).options(**options).parquet(
            self.path(name), partitionBy=list(partition_by) or None
        )
        stored_df = self.read_table(name, rows.schema)
        if partition_by and not stored_df.inputFiles():
            # An empty partitioned write produces no files, so later readers could not infer the schema.
            return self.write_table(name, rows.limit(0))
        return stored_df.selectExpr(*rows.columns) if partition_by else stored_df

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._existing(name))

    def write_csv(self, name: str, rows: DataFrame, compression: str = "gzip") -> None:
        """Write UTF-8 CSV with a header. All values round-trip, except that empty strings become null."""
        files.create_overwrite_writer(rows).options(
            compression=compression, **_LOSSLESS_CSV_OPTIONS
        ).csv(self.path(name))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the output of ``write_csv``, failing if the header or a value does not match ``schema``."""
        reader = self.spark.read.options(
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            **_LOSSLESS_CSV_OPTIONS,
        )
        return reader.schema(schema).csv(self._existing(name))

    def write_document(self, name: str, document: Mapping[str, Any]) -> None:
        """Write a single nested UTF-8 JSON file. Dates become ISO strings; NaN and infinity become null.

        A value may also be a DataFrame of any size, written as an array of rows, or a reference from ``include``.
        """
        files.write_text(
            self.spark, self.path(name), chain(self._json(document, "\n"), "\n")
        )

    def include(self, name: str) -> DocumentReference:
        return DocumentReference(self._existing(name))

    def read_document(self, name: str) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self._existing(name)))

    def scan_document(self, name: str, schema: str) -> DataFrame:
        """Read the document fields in ``schema`` as one nested row. For large arrays, see ``open_document``."""
        return self.open_document(name).parts(schema)

    def open_document(self, name: str) -> JsonDocumentReader:
        """Return a reader that can load the document's arrays as DataFrames."""
        return JsonDocumentReader(self.spark, self._existing(name))

    def _json(self, value: Any, newline: str) -> Iterator[str | bytes]:
        nested_newline = f"{newline}  "
        if isinstance(value, DocumentReference):
            yield from (
                chunk.replace(b"\n", newline.encode())
                for chunk in files.read_bytes(self.spark, value.path)
            )
        elif isinstance(value, Mapping):
            yield "{"
            for index, (key, item) in enumerate(value.items()):
                yield f"{',' if index else ''}{nested_newline}{json.dumps(str(key), ensure_ascii=False)}: "
                yield from self._json(item, nested_newline)
            yield f"{newline}}}"
        elif isinstance(value, DataFrame):
            yield "["
            yield from serialize_json_rows(value, nested_newline.encode())
            yield f"{newline}]"
        elif isinstance(value, (list, tuple)):
            yield "["
            for index, item in enumerate(value):
                yield f"{',' if index else ''}{nested_newline}{json.dumps(_to_json_value(item), ensure_ascii=False)}"
            yield f"{newline}]"
        else:
            yield json.dumps(_to_json_value(value), ensure_ascii=False)

    def _existing(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(
                f"No complete output is stored at {self.path(name)}"
            )
        return self.path(name)


def records(summary: DataFrame, sort: bool = False) -> list[dict[str, Any]]:
    """Collect an aggregate as a list of dictionaries. Its size must be bounded by the configuration.

    If ``sort`` is set, order by all columns from left to right so that the output is deterministic.
    """
    return [
        row.asDict(recursive=True)
        for row in (summary.orderBy(*summary.columns) if sort else summary).collect()
    ]


def section(ordered: DataFrame) -> Section:
    """Build a section for ``write_document``: collected records if small enough, otherwise the DataFrame."""
    first_rows = records(ordered.limit(ROWS_IN_MEMORY + 1))
    return first_rows if len(first_rows) <= ROWS_IN_MEMORY else ordered


def get_first_record(rows: Section) -> dict[str, Any]:
    """Return the first row of a section, or an empty dictionary if it has no rows."""
    return next(
        iter(records(rows.limit(1)) if isinstance(rows, DataFrame) else rows), {}
    )


def _to_json_value(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _to_json_value(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_value(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value.isoformat() if isinstance(value, date) else value
