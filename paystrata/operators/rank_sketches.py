"""Approximate ranks within groups, using a two-level merge of quantile sketches.

Spark merges all of a group's sketches in a single task, which receives one sketch from every scan task. Here, an
intermediate merge group (a relay) combines the sketches of a bounded number of tasks and emits evenly spaced points.
The points from all of a group's relays are then ranked by cumulative weight, which scales to any number of scan tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from paystrata.functions.sql import with_exprs, literal

TASKS_PER_RELAY = 8_192
# Rank error bound as a fraction of group size: twice the combined error of the point spacing and accuracy below.
RANK_ERROR = 0.0014

_SKETCH_POINTS = 1_000
_ACCURACY = 5_000
_MIDPOINTS = literal([(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)])


def group_by_relay(rows: DataFrame, *keys: str) -> GroupedData:
    """Group ``rows`` by ``keys`` and a relay ID derived from the input partition ID."""
    return with_exprs(
        rows, _relay=f"spark_partition_id() DIV {TASKS_PER_RELAY}"
    ).groupBy(*keys, "_relay")


def quantile_sketch(value: str) -> str:
    """Build an aggregate expression with the count of non-null values (``size``) and quantile ``points`` taken from them."""
    return f"named_struct('size', count({value}), 'points', percentile_approx({value}, {_MIDPOINTS}, {_ACCURACY}))"


def rank_sketch_points(
    sketches_df: DataFrame, keys: Sequence[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Explode ``_sketch`` into one row per ``_point``, with its ``_rank`` among the group's ``_total`` values.

    Columns in ``counts`` are summed per group; other columns pass through. A sketch emits no more points than it
    has input values, which keeps many small groups cheap. An empty sketch emits a single null point.
    """
    n_points = f"least(greatest(_sketch.size, 1), {_SKETCH_POINTS})"
    spaced_points = f"transform(sequence(1, {n_points}), _at -> _sketch.points[int((_at - 0.5D) * {_SKETCH_POINTS} / {n_points})])"
    weighted_df = with_exprs(
        sketches_df,
        _size="_sketch.size",
        _weight=f"_sketch.size / {n_points}",
        _points=spaced_points,
    )

    partition_by = f"PARTITION BY {', '.join(keys)}"
    total_exprs = {name: f"sum({name}) OVER ({partition_by})" for name in counts}
    totals_df = with_exprs(
        weighted_df.drop("_sketch"),
        _total=f"sum(_size) OVER ({partition_by})",
        **total_exprs,
    )
    points_df = with_exprs(totals_df, _point="explode(_points)").drop(
        "_size", "_points"
    )
    return with_exprs(
        points_df,
        _rank=f"sum(_weight) OVER ({partition_by} ORDER BY _point ROWS UNBOUNDED PRECEDING)",
    ).drop("_weight")
