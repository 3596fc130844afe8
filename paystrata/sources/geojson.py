"""Readers for administrative boundaries in GeoJSON (WGS84, longitude first)."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.sql import with_exprs, finite_or_null, literal
from paystrata.operators.ranks import with_prefix_sum
from paystrata.operators.skew import lookup_join
from paystrata.settings import BoundaryProperties
from paystrata.sources.scratch import materialize

_FEATURE_SCHEMA = "struct<properties: map<string, string>, geometry: string>"
_POLYGON_SCHEMA = "array<array<array<double>>>"
_FILE_AND_BLOCK = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS block",
)
# Whitespace, and the record separator that RFC 8142 puts before each feature.
_FEATURE_TRIM_CHARS = " \t\r\x1e"


def read_feature_collection(
    spark: SparkSession,
    path: str,
    properties: BoundaryProperties = BoundaryProperties(),
) -> DataFrame:
    """Read FeatureCollection files into the ``admin_boundaries`` schema, indexing features from 0 in file name order.

    Each file is parsed once, by a single task; for very large boundaries see ``read_feature_lines``. Raise
    ``ValueError`` if the input is non-empty and any of the ``properties`` is missing from every feature.
    """
    documents_df = spark.read.schema(f"features array<{_FEATURE_SCHEMA}>").json(
        path, multiLine=True, mode="FAILFAST"
    )
    features_df = documents_df.selectExpr(
        *_FILE_AND_BLOCK, "posexplode(features) AS (position, feature)"
    )
    return _as_boundaries(features_df, path, properties)


def read_feature_lines(
    spark: SparkSession,
    path: str,
    properties: BoundaryProperties = BoundaryProperties(),
) -> DataFrame:
    """Read newline-delimited Features like ``read_feature_collection``, but splitting each file across tasks.

    Empty lines are skipped, and a line with invalid JSON fails the read.
    """
    trim_expr = f"btrim(value, {literal(_FEATURE_TRIM_CHARS)}) AS feature"
    text_df = spark.read.text(path, lineSep="\n")
    lines_df = text_df.selectExpr(
        *_FILE_AND_BLOCK, "monotonically_increasing_id() AS position", trim_expr
    )
    parse_expr = f"from_json(feature, '{_FEATURE_SCHEMA}', map('mode', 'FAILFAST'))"
    return _as_boundaries(
        with_exprs(lines_df.filter("feature != ''"), feature=parse_expr),
        path,
        properties,
    )


def parse_geometry(boundaries_df: DataFrame) -> DataFrame:
    """Parse ``geometry_json`` into a ``polygons`` column, nested as polygon, ring, position and ordinate.

    A polygon's first ring is its exterior and the others are holes. The array is empty if the geometry
    is null, is neither a Polygon nor a MultiPolygon, or has any invalid position.
    """
    parse_expr = f"""CASE get_json_object(geometry_json, '$.type')
        WHEN 'Polygon' THEN array(from_json(geometry_json, 'coordinates {_POLYGON_SCHEMA}').coordinates)
        WHEN 'MultiPolygon' THEN from_json(geometry_json, 'coordinates array<{_POLYGON_SCHEMA}>').coordinates
        END"""
    has_finite_coords = f"isnotnull({finite_or_null('get(spot, 0) + get(spot, 1)')})"
    is_valid = f"forall(flatten(flatten(polygons)), spot -> {has_finite_coords})"
    return with_exprs(
        with_exprs(boundaries_df, polygons=parse_expr),
        polygons=f"if({is_valid}, polygons, array())",
    )


def _as_boundaries(
    features_df: DataFrame, path: str, properties: BoundaryProperties
) -> DataFrame:
    """Convert features to boundary rows. Indexing uses only file positions, so geometries are never sorted."""
    materialized_df = materialize(
        with_exprs(features_df, feature_id="monotonically_increasing_id()"), "features"
    )
    property_names = astuple(properties)
    presence_exprs = (
        f"bool_or(map_contains_key(feature.properties, {literal(name)}) <=> true)"
        for name in property_names
    )
    if missing := [
        name
        for name, found in zip(
            property_names, materialized_df.selectExpr(*presence_exprs).first()
        )
        if found is False
    ]:
        raise ValueError(f"No feature in {path} has the properties {missing}")
    positions_df = with_prefix_sum(
        materialized_df.drop("feature"),
        ["file_name", "block", "position"],
        "1",
        "feature_idx",
    )
    index_df = materialize(
        positions_df.select("feature_id", "feature_idx"), "feature-numbers"
    )
    column_mapping = zip(property_names, ("name_1", "name_2", "type_2"))
    return lookup_join(materialized_df, index_df, "feature_id").selectExpr(
        "feature_idx",
        *(
            f"feature.properties[{literal(name)}] AS {column}"
            for name, column in column_mapping
        ),
        "feature.geometry AS geometry_json",
    )
