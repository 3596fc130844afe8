"""Fit K-Means for multiple values of k and multiple initializations at once.

MLlib fits one initialization of one k per job and does not accept initial centres, so comparing four
values of k with ten initializations each would scan the data over a thousand times. Here each pass over
the data advances all unconverged fits together, and each task returns only its partial sums per centre.

Each run is initialized with greedy k-means++ (Arthur and Vassilvitskii, 2007) and iterated to convergence, both
on the full dataset, before the best run for each k is selected. A task holds at most one block of points at a time.

Points are rows with a ``vector`` column containing a fixed-length array of doubles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paystrata.operators import vectors

# Collect partial results directly for up to this many partitions; above it, aggregate them with a shuffle first.
_MAX_DIRECT_PARTITIONS = 256


@dataclass(frozen=True)
class KMeansFit:
    """The result of assigning every point to the nearest of ``centres``.

    ``means`` holds the updated centres, the mean of each cluster's points. An empty cluster keeps its centre.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float
    n_iterations: int = 1

    @property
    def movement(self) -> float:
        return float(((self.means - self.centres) ** 2).sum())


def run_lloyd_iterations(
    points: DataFrame, centres: np.ndarray, max_iterations: int, tolerance: float
) -> KMeansFit:
    """Run Lloyd's algorithm from ``centres`` until the total squared centre shift is at most ``tolerance``."""
    with _pack_points(points) as blocks:
        return _converge(blocks, blocks.assign([centres]), max_iterations, tolerance)[0]


def fit_kmeans(
    points: DataFrame,
    key: str,
    k_values: Sequence[int],
    n_starts: int,
    seed: int,
    max_iterations: int,
    tolerance: float,
    min_distinct: int | None = None,
) -> dict[int, KMeansFit]:
    """Return the best converged fit for each of ``k_values``, with clusters numbered by descending size.

    ``key`` identifies each point, making the result independent of row order and partitioning. Raises
    ``ValueError`` if there are fewer than ``min_distinct`` distinct points (by default, the largest k).
    """
    with _pack_points(points, lot=f"xxhash64({seed}L, {key})") as blocks:
        centre_sets = _init_centres(blocks, n_starts, max(min_distinct or 0, *k_values))
        initial_fits = blocks.assign(
            [centres[:k] for k in k_values for centres in centre_sets]
        )
        fits = _converge(blocks, initial_fits, max_iterations, tolerance)
    fits.sort(key=lambda fit: (not fit.sizes.all(), _rounded_inertia(fit)))
    return {
        k: _sort_clusters_by_size(next(fit for fit in fits if len(fit.centres) == k))
        for k in k_values
    }


def _init_centres(
    blocks: _PointBlocks, n_starts: int, n_centres: int
) -> list[np.ndarray]:
    """Return each run's initial centres in sampling order, so the first k can initialize a fit with k clusters.

    For each additional centre, one pass samples a few candidates per run and another picks the lowest-inertia one.
    """
    n_trials = 2 + int(math.log(n_centres))
    centre_sets: list[list[list[float]]] = [[] for _ in range(n_starts)]
    for n_selected in range(n_centres):
        candidates = blocks.draw(centre_sets, n_trials if n_selected else 1)
        if not candidates:
            raise ValueError(f"Clustering needs at least {n_centres} distinct rows")
        if not n_selected:
            centre_sets = [[candidate] for candidate in candidates]
            continue
        trials = blocks.assign(
            [
                np.array([*centre_sets[i // n_trials], centre])
                for i, centre in enumerate(candidates)
            ]
        )
        centre_sets = [
            min(fits, key=_rounded_inertia).centres.tolist()
            for fits in batched(trials, n_trials)
        ]
    return [np.array(centres) for centres in centre_sets]


def _rounded_inertia(fit: KMeansFit) -> float:
    """Round the inertia to remove floating-point noise from the order in which partial sums were added."""
    return float(f"{fit.inertia:.10g}")


def _sort_clusters_by_size(fit: KMeansFit) -> KMeansFit:
    order = np.argsort(-fit.sizes, kind="stable")
    return replace(
        fit, centres=fit.centres[order], means=fit.means[order], sizes=fit.sizes[order]
    )


@dataclass(frozen=True)
class _PointBlocks:
    """Points packed into binary matrices, which transfer to Python workers at memory-copy speed."""

    rows: DataFrame
    n_partitions: int

    def draw(
        self, centre_sets: Sequence[Sequence[Sequence[float]]], n_trials: int
    ) -> list[list[float]]:
        """Sample ``n_trials`` points per centre set in one pass, weighted by squared distance to the nearest centre.

        Each draw selects the point with the smallest exponential key, so a task only emits its local minima. Returns
        an empty list if every point is already a centre.
        """

        def sample_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            minima: dict[int, tuple[float, list[float]]] = {}
            for batch in batches:
                for block, seeds in zip(batch["block"], batch["lots"]):
                    seeds = np.frombuffer(seeds.as_buffer(), np.uint64)
                    columns = np.frombuffer(block.as_buffer()).reshape(-1, len(seeds))
                    for draw_idx, keys in enumerate(
                        vectors.draw_exponential_keys(
                            columns, seeds, centre_sets, n_trials
                        )
                    ):
                        if keys.min() < minima.get(draw_idx, (np.inf,))[0]:
                            minima[draw_idx] = (
                                keys.min(),
                                columns[:, keys.argmin()].tolist(),
                            )
            if minima:
                keys, points = zip(*minima.values())
                yield pa.record_batch(
                    {"race": list(minima), "time": keys, "vector": points}
                )

        candidates_df = self.rows.mapInArrow(
            sample_partition, "race bigint, time double, vector array<double>"
        )
        if self.n_partitions > _MAX_DIRECT_PARTITIONS:
            candidates_df = (
                candidates_df.groupBy("race")
                .agg(expr("min(struct(time, vector)) AS won"))
                .select("race", "won.*")
            )
        samples = {
            row.race: row.vector
            for row in sorted(candidates_df.collect(), reverse=True)
        }
        return [samples[draw_idx] for draw_idx in sorted(samples)]

    def assign(self, centre_sets: Sequence[np.ndarray]) -> list[KMeansFit]:
        """Assign every point to its nearest centre in each of ``centre_sets``, in a single pass."""
        n_features = centre_sets[0].shape[1]

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((sum(map(len, centre_sets)), n_features + 2))
            for batch in batches:
                for block in batch["block"]:
                    columns = np.frombuffer(block.as_buffer()).reshape(n_features, -1)
                    sums += np.vstack(
                        [
                            vectors.cluster_sums(columns, centres)
                            for centres in centre_sets
                        ]
                    )
            yield pa.record_batch({"sums": [sums.ravel()]})

        partials_df = self.rows.select("block").mapInArrow(
            compute_partial_sums, "sums array<double>"
        )
        if self.n_partitions <= _MAX_DIRECT_PARTITIONS:
            cells = [
                cell for row in partials_df.collect() for cell in enumerate(row.sums)
            ]
        else:
            cells = (
                partials_df.selectExpr("posexplode(sums)")
                .groupBy("pos")
                .sum("col")
                .collect()
            )
        totals = np.zeros((sum(map(len, centre_sets)), n_features + 2))
        for position, value in cells:
            totals.flat[position] += value

        fits = []
        for centres, sums in zip(
            centre_sets, np.split(totals, np.cumsum([len(c) for c in centre_sets]))
        ):
            fits.append(
                KMeansFit(
                    centres,
                    vectors.update_centres(centres, sums),
                    sums[:, -2],
                    math.fsum(sums[:, -1]),
                )
            )
        return fits


@contextmanager
def _pack_points(points: DataFrame, lot: str = "0L") -> Iterator[_PointBlocks]:
    """Pack ``points`` into cached blocks. ``lot`` is a SQL expression for each point's random seed.

    Caching preserves lineage, so lost blocks are recomputed.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = vectors.to_column_matrix(batch["vector"])
                seeds = batch["lot"].to_numpy()
                yield pa.record_batch(
                    {"block": [block.tobytes()], "lots": [seeds.tobytes()]}
                )

    blocks_df = (
        points.selectExpr("vector", f"{lot} AS lot")
        .mapInArrow(pack, "block binary, lots binary")
        .persist()
    )
    try:
        yield _PointBlocks(blocks_df, blocks_df.rdd.getNumPartitions())
    finally:
        blocks_df.unpersist()


def _converge(
    blocks: _PointBlocks,
    fits: Sequence[KMeansFit],
    max_iterations: int,
    tolerance: float,
) -> list[KMeansFit]:
    fits = list(fits)
    for iteration in range(2, max_iterations + 1):
        unconverged = [
            index for index, fit in enumerate(fits) if fit.movement > tolerance
        ]
        if not unconverged:
            break
        for index, fit in zip(
            unconverged, blocks.assign([fits[index].means for index in unconverged])
        ):
            fits[index] = replace(fit, n_iterations=iteration)
    return fits
