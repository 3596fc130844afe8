"""NumPy kernel of the spatial join: match a batch of points against a task's chains.

A chain is a section of a polygon ring with a fixed number of vertices, so all chains fit in two
coordinate matrices. A grid index narrows each point down to a few candidate chains.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from paystrata.operators.vectors import to_column_matrix

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_M = 6_378_137
# Tolerance, in metres, within which two distances are considered equal.
MILLIMETRE_M = 0.001

_NO_FEATURE = np.iinfo(np.int64).max
_PAIRS_PER_BATCH = 250_000


class _GridIndex:
    """Uniform grid index for finding the bounding boxes that contain a point.

    The cell size is half the root-mean-square box size, so a box covers at most 16 cells on average.
    """

    def __init__(
        self, west: np.ndarray, east: np.ndarray, south: np.ndarray, north: np.ndarray
    ):
        self._box = west, east, south, north
        extents = (east - west, north - south)
        self._width, self._height = (
            float(np.sqrt(np.mean(extent**2))) / 2 or 1.0 for extent in extents
        )
        first_column = np.floor(west / self._width)
        first_row = np.floor(south / self._height)
        n_columns = np.floor(east / self._width) - first_column + 1
        box, offset = _expand(
            (n_columns * (np.floor(north / self._height) - first_row + 1)).astype(int)
        )
        cells = self._cell(
            first_row[box] + offset // n_columns[box],
            first_column[box] + offset % n_columns[box],
        )
        order = cells.argsort()
        self._cells = cells[order]
        self._boxes = box[order]

    def pairs(
        self, x: np.ndarray, y: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of point indices and the indices of their containing boxes. A point never spans batches."""
        cells = self._cell(np.floor(y / self._height), np.floor(x / self._width))
        starts = self._cells.searchsorted(cells, "left")
        counts = self._cells.searchsorted(cells, "right") - starts
        splits = counts.cumsum().searchsorted(
            np.arange(_PAIRS_PER_BATCH, counts.sum(), _PAIRS_PER_BATCH)
        )
        west, east, south, north = self._box
        for batch in np.split(np.arange(len(x)), splits):
            point, offset = _expand(counts[batch])
            point = batch[point]
            box = self._boxes[starts[point] + offset]
            px, py = x[point], y[point]
            inside = (
                (west[box] <= px)
                & (px <= east[box])
                & (south[box] <= py)
                & (py <= north[box])
            )
            yield point[inside], box[inside]

    @staticmethod
    def _cell(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return row + 1j * column


class ChainMatcher:
    """Match points to features, given a non-empty table of ``feature_idx, polygon_no, ring_no, ring_west, xs, ys``."""

    def __init__(self, chains: pa.Table, max_distance_m: float):
        ids = np.column_stack(
            [
                np.asarray(chains[name])
                for name in ("feature_idx", "polygon_no", "ring_no")
            ]
        )
        self._rings, self._ring_of_chain = np.unique(ids, axis=0, return_inverse=True)
        self._polygon_of_ring = np.unique(
            self._rings[:, :2], axis=0, return_inverse=True
        )[1]
        self._feature_of_chain = ids[:, 0]
        self._reach_m = max_distance_m

        lon, lat = self._degrees = tuple(
            np.ascontiguousarray(to_column_matrix(chains[axis]).T)
            for axis in ("xs", "ys")
        )
        # Extend each box to its ring's western bound, since an eastward ray from anywhere in it can hit the chain.
        self._rays = _GridIndex(
            np.asarray(chains["ring_west"]),
            lon.max(axis=1),
            lat.min(axis=1),
            lat.max(axis=1),
        )
        self._west_of_chain = lon.min(axis=1)
        x, y = self._metres = _to_web_mercator(lon, lat)
        pad = max_distance_m + 2 * MILLIMETRE_M
        self._reach = _GridIndex(
            x.min(axis=1) - pad,
            x.max(axis=1) + pad,
            y.min(axis=1) - pad,
            y.max(axis=1) + pad,
        )

    def match(self, lat: pa.Array, lon: pa.Array) -> pa.StructArray:
        """Return each point's ``containing_idx``, falling back to its ``nearest_idx`` and ``distance_m``."""
        with np.errstate(all="ignore"):
            # Pack both coordinates into a complex number to deduplicate points before matching.
            coordinates = lon.to_numpy(zero_copy_only=False) + 1j * lat.to_numpy(
                zero_copy_only=False
            )
            points, inverse = np.unique(coordinates, return_inverse=True)
            containing = self._containing(points.real, points.imag)
            outside = (containing == _NO_FEATURE) & (np.abs(points.imag) < 90)
            nearest = np.full(len(points), _NO_FEATURE)
            distance = np.zeros(len(points))
            nearest[outside], distance[outside] = self._nearest(
                *_to_web_mercator(points.real[outside], points.imag[outside])
            )
        fields = {
            "containing_idx": pa.array(containing, mask=containing == _NO_FEATURE),
            "nearest_idx": pa.array(nearest, mask=nearest == _NO_FEATURE),
            "distance_m": pa.array(distance, mask=nearest == _NO_FEATURE),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields)).take(
            inverse
        )

    def _containing(self, lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
        """Return the lowest index of a feature containing each point.

        A point is inside a ring if it is not on the boundary and an eastward ray crosses an odd number of edges.
        """
        feature_idx = np.full(len(lon), _NO_FEATURE)
        n_rings = len(self._rings)
        for point, chain in self._rays.pairs(lon, lat):
            crossings, touches = self._cast_rays(lon[point], lat[point], chain)
            point_ring_keys, inverse = np.unique(
                point * n_rings + self._ring_of_chain[chain], return_inverse=True
            )
            is_odd = np.bincount(inverse, crossings) % 2 == 1
            on_boundary = np.bincount(inverse, touches) > 0
            point, ring = np.divmod(point_ring_keys, n_rings)
            point_polygon_keys = point * n_rings + self._polygon_of_ring[ring]
            is_hole = self._rings[ring, 2] > 0
            inside = (
                is_odd
                & ~on_boundary
                & ~np.isin(
                    point_polygon_keys,
                    point_polygon_keys[is_hole & (is_odd | on_boundary)],
                )
            )
            np.minimum.at(feature_idx, point[inside], self._rings[ring[inside], 0])
        return feature_idx

    def _cast_rays(
        self, lon: np.ndarray, lat: np.ndarray, chain: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each point's ray crosses its chain an odd number of times, and whether the point is on it.

        A chain entirely east of the point has an odd crossing count if its endpoints are on opposite sides of the ray,
        so individual edges are only tested for chains that span the point's longitude.
        """
        chain_lats = self._degrees[1]
        is_odd = (chain_lats[chain, 0] > lat) != (chain_lats[chain, -1] > lat)
        touches = np.zeros(len(chain), bool)
        candidates = np.flatnonzero(self._west_of_chain[chain] <= lon)
        x1, x2, y1, y2 = _edges_seen_from(
            lon[candidates], lat[candidates], self._degrees, chain[candidates]
        )
        cross_product = x1 * y2 - x2 * y1
        is_odd[candidates] = (
            ((y1 > 0) != (y2 > 0)) & ((cross_product > 0) == (y2 > 0))
        ).sum(axis=1) % 2 == 1
        touches[candidates] = ((cross_product == 0) & (x1 * x2 + y1 * y2 <= 0)).any(
            axis=1
        )
        return is_odd, touches

    def _nearest(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        feature_idx = np.full(len(x), _NO_FEATURE)
        min_distance = np.full(len(x), np.inf)
        for point, chain in self._reach.pairs(x, y):
            x1, x2, y1, y2 = _edges_seen_from(x[point], y[point], self._metres, chain)
            dx, dy = x2 - x1, y2 - y1
            projection = np.nan_to_num(-(x1 * dx + y1 * dy) / (dx * dx + dy * dy)).clip(
                0, 1
            )
            distance = np.sqrt(
                ((x1 + projection * dx) ** 2 + (y1 + projection * dy) ** 2).min(axis=1)
            )
            np.minimum.at(min_distance, point, distance)
            is_nearest = (min_distance[point] <= self._reach_m) & (
                distance <= min_distance[point] + MILLIMETRE_M
            )
            np.minimum.at(
                feature_idx,
                point[is_nearest],
                self._feature_of_chain[chain[is_nearest]],
            )
        return feature_idx, np.where(min_distance < MILLIMETRE_M, 0.0, min_distance)


def _to_web_mercator(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Project to Web Mercator metres, clamping latitude just short of the poles, which map to infinity."""
    lat = lat.clip(-89.999999999, 89.999999999)
    return EARTH_RADIUS_M * np.radians(lon), EARTH_RADIUS_M * np.log(
        np.tan(np.pi / 4 + np.radians(lat) / 2)
    )


def _edges_seen_from(
    x: np.ndarray,
    y: np.ndarray,
    vertices: tuple[np.ndarray, np.ndarray],
    chain: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the edge endpoints ``x1, x2, y1, y2`` of each chain, relative to its paired point."""
    xs = vertices[0][chain] - x[:, None]
    ys = vertices[1][chain] - y[:, None]
    return xs[:, :-1], xs[:, 1:], ys[:, :-1], ys[:, 1:]


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, along with zero-based offsets within each group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - (counts.cumsum() - counts)[group_idx]
