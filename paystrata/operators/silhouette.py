"""Euclidean silhouette scores computed on a sample of points.

MLlib only offers the squared Euclidean variant. With unsquared distances the cost is inherently
quadratic, so the metric is defined on a fixed-size sample. Each task scores one slice of the sample and
immediately reduces its distances to per-cluster means, so point pairs are never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs
from paystrata.operators import vectors
from paystrata.operators.sampling import sample_by_key

MAX_SAMPLE = 200_000

_POINTS_PER_SLICE = 640
_POINTS_PER_BATCH = 16


def sampled_silhouettes(
    points_df: DataFrame, key: str, cluster_exprs: list[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` points and return their ``clusters`` and ``silhouettes`` arrays, with one entry per clustering.

    Each of ``cluster_exprs`` gives a point's cluster ID. The score is (b - a) / max(a, b), where a is the
    mean distance to the other sampled points in the same cluster and b is the smallest mean distance to
    another cluster. It is 0 for a singleton cluster, and null if the sample contains only one cluster.
    """
    if size > MAX_SAMPLE:
        raise ValueError(
            f"Every task holds the whole sample, so it may have at most {MAX_SAMPLE} points"
        )
    n_slices = -(-size // _POINTS_PER_SLICE)

    def compute_silhouette(
        distances: np.ndarray, labels: np.ndarray, label: int
    ) -> float | None:
        sums = np.bincount(labels, distances)
        sizes = np.bincount(labels)
        if len(sizes) == 1:
            return None
        intra_dist = sums[label] / max(sizes[label] - 1, 1)
        inter_dist = np.delete(sums / sizes, label).min()
        return (
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[label] > 1 and intra_dist != inter_dist
            else 0.0
        )

    def score_slice(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by(key)
        matrix = vectors.to_column_matrix(sample["vector"])
        labelings = [
            np.unique(labels, return_inverse=True)[1]
            for labels in vectors.to_column_matrix(sample["clusters"])
        ]
        slice_indices = np.flatnonzero(np.asarray(sample["is_mine"]))
        scores = []
        for start in range(0, len(slice_indices), _POINTS_PER_BATCH):
            batch_indices = slice_indices[start : start + _POINTS_PER_BATCH]
            for index, distances in zip(
                batch_indices,
                np.sqrt(vectors.squared_distances(matrix, matrix.T[batch_indices])),
            ):
                scores.append(
                    [
                        compute_silhouette(distances, labels, labels[index])
                        for labels in labelings
                    ]
                )
        slice_points = sample.take(slice_indices)
        clusters = slice_points["clusters"].cast(pa.list_(pa.int64()))
        scores = pa.array(scores, pa.list_(pa.float64()))
        return pa.table(
            {key: slice_points[key], "clusters": clusters, "silhouettes": scores}
        )

    cluster_array = (
        f"array({', '.join(f'bigint({expr})' for expr in cluster_exprs)}) AS clusters"
    )
    sample_df = sample_by_key(points_df, key, size, seed).selectExpr(
        key, "vector", cluster_array
    )
    replicated_df = with_exprs(
        sample_df, slice_no=f"explode(sequence(0, {n_slices - 1}))"
    )
    slices_df = with_exprs(
        replicated_df, is_mine=f"pmod(hash({key}), {n_slices}) = slice_no"
    ).repartitionById(n_slices, "slice_no")
    schema = f"{key} {points_df.schema[key].dataType.simpleString()}, clusters array<bigint>, silhouettes array<double>"
    return slices_df.groupBy("slice_no").applyInArrow(score_slice, schema)
