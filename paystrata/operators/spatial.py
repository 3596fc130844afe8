"""Point-in-polygon spatial join with a nearest-polygon fallback.

Polygon rings are split into short chains of edges. If there are few chains, as with a country's
regencies, they are broadcast and points are matched map-side, with no shuffle and no skew from
duplicate coordinates. Otherwise, the deduplicated points and the chains are cogrouped by tile.

Geometry calculations run in NumPy on Arrow batches. Spark has no containment or distance function, and
the same loops written with its interpreted higher-order array functions were several times slower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.operators.geometry import EARTH_RADIUS_M, ChainMatcher
from paystrata.operators.skew import lookup_join

# With this fixed edge count each chain takes 300 bytes, which caps the broadcast at 30 MB.
_EDGES_PER_CHAIN = 16
MAX_BROADCAST_CHAINS = 100_000
# Tiles are one degree square. A tile with more distinct points than this is split across tasks.
POINTS_PER_TASK = 1_000_000

_MATCH_SCHEMA = "containing_idx bigint, nearest_idx bigint, distance_m double"


@dataclass(frozen=True)
class PolygonIndex:
    """Index of polygon edge chains, with a broadcast copy in ``shared_chains`` if the chain count is small enough."""

    chains: DataFrame
    reach_m: float
    shared_chains: Broadcast | None

    @classmethod
    def build(
        cls,
        shapes_df: DataFrame,
        max_distance_m: float,
        max_broadcast: int = MAX_BROADCAST_CHAINS,
    ) -> PolygonIndex:
        """Index ``feature_idx, polygons`` for containment and nearest-edge queries within ``max_distance_m`` metres."""
        chains_df = _split_into_chains(shapes_df)
        collected_chains = chains_df.limit(max_broadcast + 1).toArrow()
        can_broadcast = 0 < collected_chains.num_rows <= max_broadcast
        return cls(
            chains_df,
            max_distance_m,
            (
                shapes_df.sparkSession.sparkContext.broadcast(collected_chains)
                if can_broadcast
                else None
            ),
        )

    def match(
        self, points_df: DataFrame, points_per_task: int = POINTS_PER_TASK
    ) -> DataFrame:
        """Add three match columns to rows with ``lat`` and ``lon``, breaking ties by lowest ``feature_idx``.

        ``containing_idx`` is the feature with the point strictly inside an exterior ring and outside that
        ring's holes, treating edges as straight lines in degrees. Boundary points are not contained. For
        uncontained points, ``nearest_idx`` and ``distance_m`` describe the nearest edge within ``reach_m``,
        treating edges as straight lines in Web Mercator metres. Points at the poles have no nearest edge.
        """
        if self.shared_chains is None:
            return self._match_by_tile(points_df, points_per_task)
        broadcast_chains = self.shared_chains
        max_distance_m = self.reach_m

        @arrow_udf(_MATCH_SCHEMA)
        def match_points(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            matcher = ChainMatcher(broadcast_chains.value, max_distance_m)
            return (matcher.match(lat, lon) for lat, lon in batches)

        return points_df.withColumn("_match", match_points("lat", "lon")).selectExpr(
            "* EXCEPT (_match)", "_match.*"
        )

    def _match_by_tile(self, points_df: DataFrame, points_per_task: int) -> DataFrame:
        """Match each tile's points against chains within ``reach_m`` and chains that an eastward ray could intersect."""
        max_distance_m = self.reach_m

        def match_tile(locations: pa.Table, chains: pa.Table) -> pa.Table:
            matches = ChainMatcher(chains, max_distance_m).match(
                locations["lat"], locations["lon"]
            )
            return pa.Table.from_struct_array(matches).append_column(
                "_spot", locations["_spot"]
            )

        keyed_df = with_exprs(points_df, _spot="concat(lat, ' ', lon)")
        locations_df = keyed_df.selectExpr("_spot", "lat", "lon").dropna().distinct()
        locations_df = with_exprs(
            locations_df, tile_y=_tile_expr("lat"), tile_x=_tile_expr("lon")
        )
        buffer_deg = literal(math.degrees((max_distance_m + 1) / EARTH_RADIUS_M))
        lat_tiled_df = with_exprs(
            self.chains,
            tile_y=_explode_tiles_expr(
                f"array_min(ys) - {buffer_deg}", f"array_max(ys) + {buffer_deg}"
            ),
        )
        chains_df = with_exprs(
            lat_tiled_df,
            tile_x=_explode_tiles_expr(
                f"ring_west - {buffer_deg}", f"array_max(xs) + {buffer_deg}"
            ),
        )

        tile_cols = ["tile_y", "tile_x"]
        # Safe to broadcast: there are at most 721 x 721 tiles, regardless of data size.
        tiles_df = locations_df.groupBy(*tile_cols).agg(
            *aliased_exprs(n_parts=f"int(ceil(count(*) / {points_per_task}))")
        )
        tiles_df = broadcast(
            tiles_df.join(chains_df.select(*tile_cols).distinct(), tile_cols)
        )
        left = with_exprs(
            locations_df.join(tiles_df, tile_cols), part="pmod(hash(_spot), n_parts)"
        )
        right = with_exprs(
            chains_df.join(tiles_df, tile_cols),
            part="explode(sequence(0, n_parts - 1))",
        )
        left, right = (
            side.drop("n_parts").groupBy(*tile_cols, "part") for side in (left, right)
        )
        matches_df = left.cogroup(right).applyInArrow(
            match_tile, f"{_MATCH_SCHEMA}, _spot string"
        )
        return lookup_join(keyed_df, matches_df, "_spot", broadcast=False).drop("_spot")


def _tile_expr(degrees: str) -> str:
    return f"int(floor(least(greatest({degrees}, -360D), 360D)))"


def _explode_tiles_expr(low: str, high: str) -> str:
    return f"explode(sequence({_tile_expr(low)}, {_tile_expr(high)}))"


def _split_into_chains(shapes_df: DataFrame) -> DataFrame:
    """Split polygon rings into fixed-length edge chains.

    Ring 0 is the exterior ring. Each ring's first vertex is repeated to close the ring and pad its last chain.
    """
    polygons_df = shapes_df.selectExpr(
        "feature_idx", "posexplode_outer(polygons) AS (polygon_no, polygon)"
    )
    rings_df = polygons_df.selectExpr(
        "feature_idx", "polygon_no", "posexplode(polygon) AS (ring_no, ring)"
    )
    padded_ring = f"concat(ring, array_repeat(ring[0], {_EDGES_PER_CHAIN}))"
    coord_exprs = {
        axis: f"transform({padded_ring}, spot -> spot[{index}])"
        for index, axis in enumerate(("xs", "ys"))
    }
    ring_coords_df = with_exprs(
        with_exprs(rings_df.filter("size(ring) > 0"), **coord_exprs),
        ring_west="array_min(xs)",
    )
    chain_starts_df = with_exprs(
        ring_coords_df,
        start=f"explode(sequence(1, size(xs) - {_EDGES_PER_CHAIN}, {_EDGES_PER_CHAIN}))",
    )
    slice_exprs = {
        axis: f"slice({axis}, start, {_EDGES_PER_CHAIN + 1})" for axis in coord_exprs
    }
    return with_exprs(chain_starts_df, **slice_exprs).drop("ring", "start")
