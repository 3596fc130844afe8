"""Tests for coordinate parsing, boundaries and spatial joins, using synthetic geometries."""

from __future__ import annotations

import json
import math
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paystrata.cleaning import geography
from paystrata.cleaning.standardize import standardize
from paystrata.dataset import Dataset
from paystrata.operators import geometry
from paystrata.operators.geometry import ChainMatcher
from paystrata.operators.spatial import PolygonIndex
from paystrata.sources.geojson import parse_geometry
from paystrata.sources.inputs import Inputs
from tests.brute_force import metres_to_ring, classify_point_in_ring
from tests.building import (
    make_arrow_table,
    make_box,
    feature,
    make_df,
    index_by_key,
    payment,
    raw,
    records,
    write_tables,
)
from tests.results import get_executed_plan

_STAR = [
    [103 + radius * math.cos(n * math.tau / 70), radius * math.sin(n * math.tau / 70)]
    for n, radius in enumerate([0.9, 0.3] * 35)
]
_OPEN_CONCAVE_WITH_HEIGHTS = [
    [101.75, 1.75, 12],
    [103, 1.75, 12],
    [103, 3, 12],
    [102.5, 2, 12],
    [101.75, 3, 12],
]
SHAPES = {
    7: [[make_box(100, 0, 102, 2), make_box(100.5, 0.5, 101.5, 1.5)[::-1]]],
    9: [[make_box(100.75, 0.75, 101, 1)]],
    3: [[_OPEN_CONCAVE_WITH_HEIGHTS], [make_box(99, -1, 99.25, -0.75)]],
    5: [
        [
            make_box(100, -1, 102, 0),
            make_box(101.5, -1.5, 101.75, -0.5),
            make_box(101, -0.75, 101.625, -0.25),
        ]
    ],
    8: [[_STAR]],
}


def brute_force_match(lat, lon, shapes=SHAPES):
    if lat is None or lon is None or abs(lat) >= 90:
        return None, None, None
    containing_indices = [
        index
        for index, polygons in shapes.items()
        for exterior, *holes in polygons
        if classify_point_in_ring(lon, lat, exterior) == "inside"
        and all(classify_point_in_ring(lon, lat, h) == "outside" for h in holes)
    ]
    if containing_indices:
        return min(containing_indices), None, None
    distances_m = {
        index: min(
            metres_to_ring(lon, lat, ring) for rings in polygons for ring in rings
        )
        for index, polygons in shapes.items()
    }
    min_distance_m = min(distances_m.values())
    if min_distance_m > 50_000:
        return None, None, None
    nearest_idx = min(
        index for index in distances_m if distances_m[index] <= min_distance_m + 0.001
    )
    return (
        None,
        nearest_idx,
        pytest.approx(min_distance_m if min_distance_m >= 0.001 else 0, abs=1e-6),
    )


@pytest.mark.parametrize("max_broadcast", [1000, 1], ids=["broadcast", "by tile"])
def test_spatial_join_matches_brute_force_on_edges_holes_and_overlaps(
    spark, max_broadcast
):
    coords = [(y / 8, x / 8) for y, x in product(range(-14, 29), range(788, 836, 2))]
    coords += [
        (0.25, 100.25),
        (None, 100.0),
        (1.0, None),
        (90.0, 101.0),
        (1e300, -1e300),
        (1.0, 1e300),
        (50.0, 50.0),
    ]
    points = make_df(
        spark,
        "n bigint, lat double, lon double",
        [(n, *coord) for n, coord in enumerate(coords)],
    )
    shapes = parse_geometry(
        make_df(
            spark,
            "admin_boundaries",
            [feature(i, *parts) for i, parts in SHAPES.items()],
        )
    )
    matched_df = PolygonIndex.build(shapes, 50_000, max_broadcast).match(
        points, points_per_task=20
    )

    actual = {
        n: tuple(row.values())[3:] for n, row in index_by_key(matched_df, "n").items()
    }
    assert actual == {n: brute_force_match(*coord) for n, coord in enumerate(coords)}
    assert ("Exchange" in get_executed_plan(matched_df)) == (max_broadcast == 1)


_GRID_POINT_STRATEGY = st.lists(
    st.integers(-4, 4).map(lambda step: step / 4), min_size=2, max_size=2
)
_POLYGON_STRATEGY = st.lists(
    st.lists(_GRID_POINT_STRATEGY, min_size=1, max_size=7), min_size=1, max_size=3
)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(_POLYGON_STRATEGY, min_size=1, max_size=3),
    st.lists(_GRID_POINT_STRATEGY, min_size=1, max_size=30),
)
def test_chain_matcher_matches_brute_force_for_arbitrary_rings(polygons, coords):
    edges = [
        (index, 0, ring_no, min(ring)[0], [start[0], end[0]], [start[1], end[1]])
        for index, rings in enumerate(polygons)
        for ring_no, ring in enumerate(rings)
        for start, end in pairwise([*ring, ring[0]])
    ]
    ring_schema = (
        "feature_idx bigint, polygon_no bigint, ring_no bigint, ring_west double"
    )
    chains = make_arrow_table(
        f"{ring_schema}, xs array<double>, ys array<double>", edges
    )
    actual = (
        ChainMatcher(chains, 50_000).match(*map(pa.array, zip(*coords))).to_pylist()
    )
    shapes = {index: [rings] for index, rings in enumerate(polygons)}
    assert [tuple(match.values()) for match in actual] == [
        brute_force_match(*coord, shapes) for coord in coords
    ]


def test_parses_and_flags_coordinates(spark):
    expected = {
        "-6.2, 106.8": (-6.2, 106.8, False, False, False),
        "6\t,141 , 12.5": (6.0, 141.0, False, False, False),
        "20, 106.8": (20.0, 106.8, False, False, True),
        "106.8, -6.2": (106.8, -6.2, False, True, True),
        "-6,2, 106,8": (-6.0, 2.0, False, False, True),
        ", 200": (None, 200.0, True, False, False),
        "50": (50.0, None, True, False, False),
        "n/a": (None, None, True, False, False),
    }
    df = geography.add_coordinates(
        standardize(raw(spark, *(payment(geo_location=text) for text in expected)))
    )
    actual = df.select(*geography.COORDINATE_COLUMNS, "outside_either_axis").collect()
    assert list(map(tuple, actual)) == list(expected.values())


def test_normalizes_boundary_names(spark):
    expected = {
        ("Old", "Port", "Kotamadya"): ("New", "Kota Port", "Kota"),
        ("old", "Port", "Unknown"): ("old", "Kabupaten Port", "Kabupaten"),
        ("Hill", "Kota Baru", "Kabupaten"): ("Hill", "Kota Baru", "Kabupaten"),
        ("Hill", "Kotabaru", None): ("Hill", "Kabupaten Kotabaru", None),
    }
    boundaries = make_df(
        spark,
        "admin_boundaries",
        [(n, *names, None) for n, names in enumerate(expected)],
    )
    normalized_df = geography.add_boundary_names(
        boundaries, make_df(spark, "province_aliases", [("Old", "New")])
    )
    actual = (
        normalized_df.orderBy("feature_idx")
        .select("province", "city", "city_type")
        .collect()
    )
    assert list(map(tuple, actual)) == list(expected.values())


def test_invalid_geometries_have_no_polygons(spark):
    invalid_geometries = [
        None,
        "not json",
        '{"type": "Polygon"}',
        '{"type": "MultiLineString", "coordinates": [[[0, 0], [1, 1]]]}',
        '{"type": "MultiPolygon", "coordinates": [[[0, 0], [1, 1], [1, 0]]]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [1], [1, 0]]]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [1, "NaN"], [1, 0]]]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [1, 1], [1, 0]], null]}',
        '{"type": "Polygon", "coordinates": [[[0, 0], [1, 1], [1, 0]]]',
    ]
    boundaries = make_df(
        spark,
        "admin_boundaries",
        [
            feature(n, [], geometry_json=text)
            for n, text in enumerate(invalid_geometries)
        ],
    )
    assert [row["polygons"] for row in records(parse_geometry(boundaries))] == [
        []
    ] * len(invalid_geometries)


def test_geojson_feature_collection_matches_boundary_table(spark, tmp_path):
    rows = [
        feature(0, *SHAPES[7]),
        feature(1, *SHAPES[3], type_2=None),
        feature(2, [], geometry_json="null"),
    ]
    features = [
        {
            "type": "Feature",
            "properties": {
                "ID": 1,
                **{name.upper(): row[name] for name in ("name_1", "name_2", "type_2")},
            },
            "geometry": json.loads(row["geometry_json"]),
        }
        for row in rows
    ]
    (tmp_path / "areas.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    geojson_df = Inputs(admin_boundaries=str(tmp_path / "areas.geojson")).read(
        spark, "admin_boundaries"
    )
    table_df = make_df(spark, "admin_boundaries", rows)
    actual, expected = (
        parse_geometry(df).drop("geometry_json") for df in (geojson_df, table_df)
    )
    assert records(actual) == records(expected)


@pytest.mark.parametrize(
    "boundaries", [{}, {"admin_boundaries": []}], ids=["absent", "empty"]
)
def test_falls_back_to_nearest_centroid_without_boundaries(spark, tmp_path, boundaries):
    locations = {"tie": "1, 1", "far": "-80, -170", "nowhere": "1"}
    input_dir = write_tables(
        tmp_path,
        raw_transactions=[
            payment(user_id=user, geo_location=location)
            for user, location in locations.items()
        ],
        city_centroids=[
            (8, "Kota South", "P", "Kota", 0.0, 0.0),
            (3, "Kota North", "Q", "Kota", 2.0, 2.0),
        ],
        region_groups=[(5, "Later", "Kota North"), (1, "Earlier", "Kota North")],
        **boundaries,
    )
    actual = index_by_key(Dataset.in_folder(spark, input_dir).payments(places=True))
    assert {
        user: tuple(row[name] for name in geography.PLACE_COLUMNS)
        for user, row in actual.items()
    } == {
        "tie": ("Q", "Kota North", "Kota", "centroid_fallback", "Earlier", False),
        "far": ("P", "Kota South", "Kota", "centroid_fallback", None, False),
        "nowhere": (None, None, None, "unmatched", None, True),
    }


def test_skips_edge_checks_for_points_far_from_boundary(monkeypatch):
    edges = [
        tuple(zip(*endpoints))
        for endpoints in pairwise(
            [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
        )
    ]
    ring = {"feature_idx": 1, "polygon_no": 0, "ring_no": 0, "ring_west": 0.0}
    matcher = ChainMatcher(
        pa.Table.from_pylist([ring | {"xs": xs, "ys": ys} for xs, ys in edges]), 50_000
    )
    checked_chains = []
    original_edges_seen_from = geometry._edges_seen_from

    def spy_edges_seen_from(x, y, vertices, chain):
        checked_chains.extend(chain)
        return original_edges_seen_from(x, y, vertices, chain)

    monkeypatch.setattr(geometry, "_edges_seen_from", spy_edges_seen_from)
    actual = matcher.match(pa.array([1.0, 3.0]), pa.array([2.0, 1.0]))
    assert actual.field("containing_idx").to_pylist() == [1, 1] and not checked_chains
