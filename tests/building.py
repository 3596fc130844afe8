"""Builders for small test inputs. All payments, names and places are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paystrata.sources.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def payment(**changes: str | None) -> dict[str, Any]:
    """Build a valid, completed purchase as raw strings, with ``changes`` overriding the defaults."""
    return {
        "transaction_id": "T0",
        "user_id": "ayu",
        "transaction_amount": "1000.0",
        "transaction_date": "12/03/2024",
        "merchant_id": "shop",
        "merchant_name": "Corner Shop",
        "merchant_category_id": "5411",
        "geo_location": "1.0, 101.0",
        "payment_method": "balance",
        "user_agent": "Android 12",
        "loyalty_program": "no",
        "discount_applied": "no",
        "promo_amount": "0.0",
        "transaction_notes": "no",
        "merchant_rating": "4",
        "transaction_status": "completed",
        "is_refunded": "no",
        **changes,
    }


def pending(**changes: str | None) -> dict[str, Any]:
    return payment(**dict.fromkeys(list(payment())[-7:], "") | changes)


def make_pull(row_id: int, hour: int, **changes: str | None) -> dict[str, Any]:
    return {
        "pull_row_id": row_id,
        "pulled_at": datetime(2024, 6, 1, hour),
        **payment(**changes),
    }


def make_box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def feature(index: int, *polygons: list, **changes: str | None) -> dict[str, Any]:
    geometry_type, coordinates = (
        ("Polygon", polygons[0]) if len(polygons) == 1 else ("MultiPolygon", polygons)
    )
    geometry = json.dumps({"coordinates": coordinates, "type": geometry_type})
    properties = {"name_1": "Upland", "name_2": f"Area {index}", "type_2": "Kabupaten"}
    return {"feature_idx": index, **properties, "geometry_json": geometry, **changes}


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or tuples. ``schema`` is an input table name or a DDL string."""
    columns = dict(
        column.split() for column in INPUT_SCHEMAS.get(schema, schema).split(", ")
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    table = make_arrow_table(schema, rows)
    return spark.createDataFrame(
        table if table.num_rows else make_arrow_table(schema, [{}])
    ).limit(table.num_rows)


def raw(spark: SparkSession, *payments: Mapping) -> DataFrame:
    return make_df(spark, "raw_transactions", payments)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def records(df: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict(recursive=True) for row in df.collect()]


def index_by_key(df: DataFrame, key: str = "user_id") -> dict[Any, dict[str, Any]]:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def column(df: DataFrame, name: str) -> list[Any]:
    return [row[0] for row in df.select(name).collect()]
