"""Training and evaluation of segmentation models on materialized user features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from paystrata.functions.distances import (
    nearest_centre,
    squared_distance,
    with_nearest_centre,
)
from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.operators.kmeans import KMeansFit, fit_kmeans
from paystrata.operators.silhouette import sampled_silhouettes
from paystrata.segments.model import SegmentModel
from paystrata.segments.scaling import Scaling
from paystrata.settings import DEFAULTS, SegmentationSettings
from paystrata.sources.storage import records


def cluster_users(
    users: DataFrame, k: int, segmentation: SegmentationSettings = DEFAULTS.segmentation
) -> DataFrame:
    """Fit ``k`` segments and return each user's ``segment_id`` and ``sq_distance`` to that segment's mean."""
    scaling = Scaling.fit(users, segmentation)
    points = scaling.points(users)
    fit = _fit(points, [k], k, segmentation)[k]
    assigned = with_nearest_centre(
        points, scaling.coordinates, fit.centres, range(k), "segment_id"
    )
    distance_expr = squared_distance(
        scaling.coordinates,
        (f"own_mean[{axis}]" for axis in range(len(scaling.inputs))),
    )
    with_mean = with_exprs(
        assigned, own_mean=f"{literal(fit.means.tolist())}[segment_id]"
    )
    return with_mean.selectExpr(
        "user_id", "segment_id", f"{distance_expr} AS sq_distance"
    )


def compare_segment_counts(
    users: DataFrame,
    scaling: Scaling,
    segmentation: SegmentationSettings = DEFAULTS.segmentation,
) -> DataFrame:
    """Return one row per candidate ``k`` with its ``centres``, ``inertia`` and mean sampled ``silhouette``.

    ``is_selected`` marks the highest silhouette score, breaking ties by smallest k. The score requires more
    distinct users than segments, so fewer than ``k_max + 1`` distinct users raises ``ValueError``.
    """
    if not 2 <= segmentation.k_min <= segmentation.k_max:
        raise ValueError("The numbers of segments to try need 2 <= k_min <= k_max")
    points = scaling.points(users)
    k_values = range(segmentation.k_min, segmentation.k_max + 1)
    fits = _fit(points, k_values, segmentation.k_max + 1, segmentation).values()
    cluster_exprs = [
        f"{nearest_centre(scaling.coordinates, fit.centres, range(k))}.id"
        for k, fit in zip(k_values, fits)
    ]
    sample_scores = sampled_silhouettes(
        points,
        "user_id",
        cluster_exprs,
        segmentation.silhouette_sample,
        segmentation.seed,
    )
    mean_scores = (
        sample_scores.selectExpr("posexplode(silhouettes)")
        .groupBy("pos")
        .agg(*aliased_exprs(silhouette="avg(col)"))
    )
    return mean_scores.selectExpr(
        f"pos + {segmentation.k_min} AS k",
        f"{literal([fit.centres.tolist() for fit in fits])}[pos] AS centres",
        f"{literal([fit.inertia for fit in fits])}[pos] AS inertia",
        "silhouette",
        "row_number() OVER (ORDER BY silhouette DESC, pos) = 1 AS is_selected",
    )


def train_model(
    users: DataFrame, segmentation: SegmentationSettings = DEFAULTS.segmentation
) -> tuple[SegmentModel, list[dict[str, Any]]]:
    """Fit each candidate ``k`` and return the best model along with the scores of all candidates."""
    scaling = Scaling.fit(users, segmentation)
    scores = records(compare_segment_counts(users, scaling, segmentation).orderBy("k"))
    centres_by_k = {score["k"]: score.pop("centres") for score in scores}
    best_k = next(score["k"] for score in scores if score["is_selected"])
    return (
        SegmentModel(scaling, tuple(range(best_k)), np.array(centres_by_k[best_k])),
        scores,
    )


def compute_silhouettes(
    users: DataFrame,
    model: SegmentModel,
    segmentation: SegmentationSettings = DEFAULTS.segmentation,
) -> DataFrame:
    """Compute the ``silhouette`` score for a deterministic sample of users, with segments assigned by ``model``.

    Distances use a scaling fitted on ``users``, not the model's stored scaling.
    """
    points = Scaling.fit(users, segmentation).points(model.score(users))
    sample_scores = sampled_silhouettes(
        points,
        "user_id",
        ["segment_id"],
        segmentation.silhouette_sample,
        segmentation.seed,
    )
    return sample_scores.selectExpr(
        "user_id", "clusters[0] AS segment_id", "silhouettes[0] AS silhouette"
    )


def _fit(
    points: DataFrame,
    k_values: Sequence[int],
    min_distinct: int,
    segmentation: SegmentationSettings,
) -> dict[int, KMeansFit]:
    return fit_kmeans(
        points,
        "user_id",
        k_values,
        n_starts=segmentation.n_starts,
        seed=segmentation.seed,
        max_iterations=segmentation.max_iterations,
        tolerance=segmentation.tolerance,
        min_distinct=min_distinct,
    )
