"""NumPy kernels for clustering, run inside Spark tasks on one bounded block of points at a time.

A block is a matrix of shape ``(n_dimensions, n_points)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_column_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one column per array."""
    return np.ascontiguousarray(
        np.asarray(pc.list_flatten(arrays)).reshape(len(arrays), -1).T
    )


def squared_distances(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances of shape ``(n_centres, n_points)``. Equal vectors give exactly 0."""
    distances = np.zeros((len(centres), block.shape[1]))
    for point_coords, centre_coords in zip(block, centres.T):
        difference = point_coords - centre_coords[:, None]
        distances += np.square(difference, out=difference)
    return distances


def cluster_sums(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Assign points to their nearest centre and return each cluster's coordinate sums, point count and inertia."""
    memberships = _memberships(block, centres)
    residuals = centres.T @ memberships
    residuals -= block
    return np.column_stack(
        [
            memberships @ block.T,
            memberships.sum(axis=1),
            memberships @ np.einsum("ij,ij->j", residuals, residuals),
        ]
    )


def _memberships(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one-hot nearest-centre assignments of shape ``(n_centres, n_points)``. Ties go to the first centre.

    Centres are ranked with a matrix product. Distances are computed only where rounding error could change the result.
    """
    squared_norms = np.square(centres).sum(axis=1, keepdims=True)
    scores = -2.0 * centres @ block
    scores += squared_norms
    tolerance = (
        1e-14 * len(block) * (squared_norms.max() + np.einsum("ij,ij->j", block, block))
    )
    memberships = (scores <= scores.min(axis=0) + tolerance).astype(float)
    if len(near_ties := np.flatnonzero(memberships.sum(axis=0) != 1)):
        memberships[:, near_ties] = np.eye(len(centres))[
            :, squared_distances(block[:, near_ties], centres).argmin(axis=0)
        ]
    return memberships


def update_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Compute the cluster means from the output of ``cluster_sums``. An empty cluster keeps its previous centre."""
    sizes = sums[:, -2:-1]
    return np.divide(sums[:, :-2], sizes, out=centres.astype(float), where=sizes > 0)


def draw_exponential_keys(
    block: np.ndarray,
    point_seeds: np.ndarray,
    centres_by_init: Sequence[Sequence[Sequence[float]]],
    n_trials: int,
) -> Iterator[np.ndarray]:
    """For each initialization and trial, yield an exponential sampling key per point, derived from its 64-bit seed.

    A point's rate is its squared distance to the initialization's nearest centre, or 1 if there are no centres yet.
    Its probability of having the smallest key is proportional to that rate. Existing centres get an infinite key.
    """
    for init_index, centres in enumerate(centres_by_init):
        rates = (
            squared_distances(block, np.array(centres)).min(axis=0) if centres else 1.0
        )
        for multiplier in np.random.default_rng([init_index, len(centres)]).integers(
            2**64, size=n_trials, dtype=np.uint64
        ):
            uniform = ((point_seeds * (multiplier | 1) >> 12) + 0.5) / 2**52
            with np.errstate(divide="ignore", over="ignore"):
                keys = -np.log(uniform) / rates
            yield keys
