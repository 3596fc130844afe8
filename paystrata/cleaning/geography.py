"""Parse payment coordinates and reverse geocode them to a province, city and region group."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paystrata.functions.distances import nearest_centre
from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.functions.text import extract_decimal, to_number
from paystrata.operators.concurrency import run_concurrently
from paystrata.operators.skew import lookup_join
from paystrata.operators.spatial import PolygonIndex
from paystrata.settings import DEFAULTS, GeographySettings
from paystrata.sources.geojson import parse_geometry
from paystrata.sources.scratch import materialize
from paystrata.sources.storage import records

COORDINATE_COLUMNS = ("lat", "lon", "dq_geo_unparseable", "dq_geo_outside_indonesia")
PLACE_COLUMNS = (
    "province",
    "city",
    "city_type",
    "geo_match_method",
    "region_group",
    "dq_geo_unmatched",
)

# Regex for the text preceding each coordinate in geo_location. Extra comma-separated fields are ignored.
_COORDINATE_PREFIX_PATTERNS = {"lat": "", "lon": "[^,]*,"}


def add_coordinates(
    payments: DataFrame, geography: GeographySettings = DEFAULTS.geography
) -> DataFrame:
    """Add ``COORDINATE_COLUMNS`` from the standardized ``geo_location``, formatted as ``lat, lon``.

    ``dq_geo_outside_indonesia`` requires both coordinates to be out of range, so it misses points due north
    or east of the country; ``outside_either_axis`` is the strict check. Swapped coordinates are not corrected.
    """
    extract_exprs = {
        axis: extract_decimal("geo_location", prefix, after=r"(?:,|\z)")
        for axis, prefix in _COORDINATE_PREFIX_PATTERNS.items()
    }
    with_coordinates = with_exprs(
        with_exprs(payments, **extract_exprs),
        **{axis: to_number(axis) for axis in _COORDINATE_PREFIX_PATTERNS},
    )
    lat_out_of_range, lon_out_of_range = (
        f"({axis} < {literal(low)} OR {axis} > {literal(high)})"
        for axis, (low, high) in (
            ("lat", geography.lat_range),
            ("lon", geography.lon_range),
        )
    )
    is_parsed = "lat IS NOT NULL AND lon IS NOT NULL"
    return with_exprs(
        with_coordinates,
        dq_geo_unparseable=f"NOT ({is_parsed})",
        dq_geo_outside_indonesia=f"{is_parsed} AND {lat_out_of_range} AND {lon_out_of_range}",
        outside_either_axis=f"{is_parsed} AND ({lat_out_of_range} OR {lon_out_of_range})",
    )


def add_boundary_names(
    boundaries: DataFrame,
    province_aliases: DataFrame,
    geography: GeographySettings = DEFAULTS.geography,
) -> DataFrame:
    """Add the canonical ``province``, ``city`` and ``city_type`` for each boundary feature.

    A city (Kota) and its surrounding regency (Kabupaten) often share a name, so ``city`` includes the prefix.
    """
    with_aliases = lookup_join(
        boundaries, province_aliases.selectExpr("name_1", "province"), "name_1"
    )
    city_type_map = f"cast({literal(geography.city_types)} AS map<string, string>)"
    city_type = f"coalesce(try_element_at({city_type_map}, type_2), type_2)"
    return with_exprs(
        with_aliases,
        province="coalesce(province, name_1)",
        city=f"""CASE WHEN startswith(name_2, 'Kota ') OR startswith(name_2, 'Kabupaten ') THEN name_2
            WHEN {city_type} = 'Kota' THEN concat('Kota ', name_2) ELSE concat('Kabupaten ', name_2) END""",
        city_type=city_type,
    )


def describe_boundaries(named_boundaries: DataFrame) -> DataFrame:
    """Return one row per feature with its names, its polygon, hole and point counts, and its bounding box."""
    geometries = with_exprs(
        parse_geometry(named_boundaries), spots="flatten(flatten(polygons))"
    )
    return geometries.selectExpr(
        "feature_idx",
        "province",
        "city",
        "city_type",
        "bigint(size(polygons)) AS n_polygons",
        "aggregate(polygons, 0L, (total, rings) -> total + greatest(size(rings) - 1, 0)) AS n_holes",
        "bigint(size(spots)) AS n_points",
        *(
            f"array_{bound}(transform(spots, spot -> spot[{axis_idx}])) AS {bound}_{axis}"
            for bound in ("min", "max")
            for axis_idx, axis in enumerate(("lon", "lat"))
        ),
    )


@dataclass(frozen=True)
class BoundaryLocator:
    """Matches a point to its containing polygon, falling back to the nearest within the distance limit."""

    index: PolygonIndex
    places: DataFrame

    @classmethod
    def build(
        cls,
        boundaries: DataFrame,
        province_aliases: DataFrame,
        region_groups: DataFrame,
        geography: GeographySettings = DEFAULTS.geography,
    ) -> BoundaryLocator:
        def build_index() -> PolygonIndex:
            return PolygonIndex.build(
                parse_geometry(boundaries), geography.nearest_max_km * 1000
            )

        def build_places() -> DataFrame:
            named_boundaries = add_boundary_names(
                boundaries, province_aliases, geography
            )
            return materialize(
                _build_place_lookup(named_boundaries, "feature_idx", region_groups),
                "places",
            )

        return cls(
            **run_concurrently(
                boundaries.sparkSession, {"index": build_index, "places": build_places}
            )
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``PLACE_COLUMNS`` to rows with ``lat`` and ``lon``."""
        return self.match(points).drop("feature_idx", "distance_m")

    def match(self, points: DataFrame) -> DataFrame:
        """Add ``PLACE_COLUMNS``, the matched ``feature_idx`` and, for nearest matches, ``distance_m``."""
        matched = self.index.match(points).selectExpr(
            "* EXCEPT (containing_idx, nearest_idx)",
            "coalesce(containing_idx, nearest_idx) AS feature_idx",
            "if(containing_idx IS NULL, 'nearest', 'within') AS geo_match_method",
        )
        return _add_place_columns(matched, "feature_idx", self.places)


@dataclass(frozen=True)
class CentroidLocator:
    """Matches a point to the nearest city centroid in degrees, at any distance. Ties go to the first listed."""

    centres: Mapping[int, tuple[float, float]]
    places: DataFrame

    @classmethod
    def build(
        cls, city_centroids: DataFrame, region_groups: DataFrame
    ) -> CentroidLocator:
        centres = {
            row["list_pos"]: (row["lat"], row["lon"]) for row in records(city_centroids)
        }
        return cls(
            centres, _build_place_lookup(city_centroids, "list_pos", region_groups)
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``PLACE_COLUMNS`` to rows with ``lat`` and ``lon``."""
        place_id = "bigint(NULL)"
        if self.centres:
            nearest = nearest_centre(
                ["lat", "lon"], self.centres.values(), self.centres.keys()
            )
            place_id = f"if(lat IS NULL OR lon IS NULL, NULL, {nearest}.id)"
        matched = with_exprs(
            points, list_pos=place_id, geo_match_method="'centroid_fallback'"
        )
        return _add_place_columns(matched, "list_pos", self.places).drop("list_pos")


Locator = BoundaryLocator | CentroidLocator


def choose_locator(
    boundaries: DataFrame | None,
    province_aliases: DataFrame,
    region_groups: DataFrame,
    city_centroids: DataFrame,
    geography: GeographySettings = DEFAULTS.geography,
) -> Locator:
    """Return a boundary locator if boundaries exist, otherwise a centroid locator. The two are never mixed."""
    if boundaries is not None:
        locator = BoundaryLocator.build(
            boundaries, province_aliases, region_groups, geography
        )
        if locator.index.shared_chains is not None or not boundaries.isEmpty():
            return locator
    return CentroidLocator.build(city_centroids, region_groups)


def _build_place_lookup(
    place_names: DataFrame, key: str, region_groups: DataFrame
) -> DataFrame:
    """Join place names to region groups, using the first group for a city listed in several."""
    city_regions = region_groups.groupBy("city").agg(
        *aliased_exprs(region_group="min_by(region_group, list_pos)")
    )
    return lookup_join(
        place_names.selectExpr(key, "province", "city", "city_type"),
        city_regions,
        "city",
    )


def _add_place_columns(
    matched: DataFrame, join_key: str, places: DataFrame
) -> DataFrame:
    """Add ``PLACE_COLUMNS`` by joining on ``join_key``. Rows with a null key are flagged as unmatched."""
    exprs = {
        "geo_match_method": f"if({join_key} IS NULL, 'unmatched', geo_match_method)",
        "dq_geo_unmatched": f"{join_key} IS NULL",
    }
    return lookup_join(matched, places, join_key).selectExpr(
        "* EXCEPT (province, city, city_type, geo_match_method, region_group)",
        *(f"{exprs.get(name, name)} AS {name}" for name in PLACE_COLUMNS),
    )
