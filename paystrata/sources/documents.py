"""Distributed serialization and parsing of large arrays in a JSON document, with one element per line."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from paystrata.sources import files
from paystrata.sources.scratch import materialize, temporary_folder

# Matches a key, the document's opening brace, a closing bracket or brace, or the comma after an embedded document.
_STRUCTURE_LINE_PATTERN = r'^(?: *+"(?:[^"\\]++|\\.)*+": |\{$| *+[\]},])'


def serialize_json_rows(df: DataFrame, newline: bytes) -> Iterator[bytes]:
    """Serialize the rows of ``df`` in order as comma-separated JSON objects, each preceded by ``newline``."""
    spark = df.sparkSession
    json_df = df.select(
        to_json(
            _nullify_non_finite(struct("*"), df.schema), {"ignoreNullFields": "false"}
        )
    )
    with temporary_folder(spark, "section") as folder:
        json_df.write.mode("append").text(folder, compression="none", lineSep="\n")
        part_files = [
            name for name in files.list_names(spark, folder) if name.startswith("part-")
        ]
        prefix, separator = newline, b"," + newline
        for part_file in sorted(
            part_files, key=lambda name: (int(name.split("-")[1]), len(name), name)
        ):
            for chunk in files.read_bytes(spark, files.join_path(folder, part_file)):
                yield prefix + chunk.removesuffix(b"\n").replace(b"\n", separator)
                prefix = separator if chunk.endswith(b"\n") else b""


class JsonDocumentReader:
    """Parallel reader for ``Store.write_document`` output. Only structural lines are collected, to locate the arrays."""

    def __init__(self, spark: SparkSession, path: str):
        position_expr = "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS line) AS place"
        lines_df = spark.read.text(path, lineSep="\n").selectExpr(
            position_expr, "value"
        )
        self._lines = materialize(
            lines_df.withColumn("outline", col("value").rlike(_STRUCTURE_LINE_PATTERN)),
            "document",
        )
        self._lists: dict[tuple[str, ...], str] = {}
        key_path, start_positions = [], []
        for (split, line), text, _ in sorted(self._lines.filter("outline").collect())[
            1:-1
        ]:
            position = f"named_struct('split', {split}L, 'line', {line}L)"
            text = text.lstrip()
            if text.endswith(("[", "{")):
                key_path.append(json.JSONDecoder().raw_decode(text)[0])
                start_positions.append(position)
            elif text.startswith(("]", "}")):
                if text.startswith("]"):
                    self._lists[tuple(key_path)] = (
                        f"place > {start_positions[-1]} AND place < {position}"
                    )
                del key_path[-1], start_positions[-1]

    def items(self, key_path: Sequence[str], schema: str) -> DataFrame:
        """Return one row per object in the array at ``key_path``, in no particular order. The array can be any size."""
        elements_df = self._lines.filter(self._lists[tuple(key_path)])
        return _parse_json_lines(elements_df, "trim(TRAILING ',' FROM value)", schema)

    def parts(self, schema: str) -> DataFrame:
        """Return the fields in ``schema`` as one nested row. Elements of other arrays are filtered out before aggregation."""
        data_type = DataType.fromDDL(schema)
        predicates = [
            "outline",
            *(
                predicate
                for key_path, predicate in self._lists.items()
                if _has_field_path(data_type, key_path)
            ),
        ]
        json_expr = (
            "array_join(sort_array(collect_list(struct(place, value))).value, '')"
        )
        return _parse_json_lines(
            self._lines.filter(" OR ".join(predicates)), json_expr, schema
        )


def _parse_json_lines(lines_df: DataFrame, json_expr: str, schema: str) -> DataFrame:
    return lines_df.select(
        from_json(expr(json_expr), schema, {"mode": "FAILFAST"}).alias("row")
    ).select("row.*")


def _has_field_path(data_type: DataType, key_path: Sequence[str]) -> bool:
    if key_path and isinstance(data_type, StructType):
        return key_path[0] in data_type.names and _has_field_path(
            data_type[key_path[0]].dataType, key_path[1:]
        )
    return (
        _has_field_path(data_type.valueType, key_path[1:])
        if key_path and isinstance(data_type, MapType)
        else True
    )


def _nullify_non_finite(value: Column, data_type: DataType) -> Column:
    """Recursively replace NaN and infinity with null, as JSON cannot represent them."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(F.abs(value) < float("inf"), value.cast("double"))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _nullify_non_finite(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, item: _nullify_non_finite(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = (
            _nullify_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return value
