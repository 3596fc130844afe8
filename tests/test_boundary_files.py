"""Test reading boundaries from multi-file and newline-delimited GeoJSON."""

from __future__ import annotations

import json

import pytest

from paystrata.sources.inputs import Inputs


def feature(number):
    ring = [[number, 0.1], [number + 1, 0.1], [number + 0.5, 1 / 3], [number, 0.1]]
    properties = {
        "NAME_1": "Pulau",
        "NAME_2": f'Bén "{number}"\n',
        "TYPE_2": "Kota" if number % 2 else None,
    }
    geometry = {"type": "Polygon", "coordinates": [ring]} if number % 7 else None
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def read(spark, path):
    return Inputs(admin_boundaries=str(path)).read(spark, "admin_boundaries")


def assert_features_in_order(boundaries_df, n_features):
    rows = boundaries_df.orderBy("feature_idx").collect()
    actual = [
        (*row[:4], row.geometry_json and json.loads(row.geometry_json)) for row in rows
    ]
    assert actual == [
        (n, *feature(n)["properties"].values(), feature(n)["geometry"])
        for n in range(n_features)
    ]


def test_features_are_indexed_consecutively_across_collections(spark, tmp_path):
    for name, indices in {"c": range(3, 9), "a": range(3), "b": ()}.items():
        collection = {
            "type": "FeatureCollection",
            "features": list(map(feature, indices)),
        }
        (tmp_path / f"{name}.geojson").write_text(json.dumps(collection, indent=1))
    assert_features_in_order(read(spark, tmp_path / "*.geojson"), 9)


def test_newline_delimited_geojson_is_split_across_partitions(spark, tmp_path):
    lines = [json.dumps(feature(index), ensure_ascii=False) for index in range(300)]
    (tmp_path / "a.geojsonl").write_bytes(
        "\r\n\r\n".join(lines[:280]).encode("utf-8-sig")
    )
    (tmp_path / "b.geojsonl").write_bytes(
        "".join(f"\x1e{line}\n" for line in lines[280:]).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    boundaries_df = read(session, tmp_path / "*.geojsonl")
    assert_features_in_order(boundaries_df, 300)
    partition_ids = [
        row.task
        for row in boundaries_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    ]
    assert max(map(partition_ids.count, partition_ids)) < 60


def test_malformed_line_raises_and_empty_file_has_no_features(spark, tmp_path):
    (tmp_path / "empty.geojsonl").write_text("\n")
    assert read(spark, tmp_path / "empty.geojsonl").count() == 0
    # Simulate a file truncated partway through its second feature.
    (tmp_path / "cut.geojsonl").write_text(
        f"{json.dumps(feature(1))}\n{json.dumps(feature(2))[:-9]}"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read(spark, tmp_path / "cut.geojsonl")
