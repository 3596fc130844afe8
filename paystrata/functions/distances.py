"""Euclidean distances from a row to fixed centres.

Expressions are unrolled term by term because Spark generates code for plain arithmetic but interprets
higher-order array functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, literal


def squared_distance(coordinates: Sequence[str], centre: Iterable[str]) -> str:
    return " + ".join(
        f"pow({x} - {c}, 2)" for x, c in zip(coordinates, centre, strict=True)
    )


def nearest_centre(
    coordinates: Sequence[str], centres: Iterable[Iterable[float]], ids: Iterable[int]
) -> str:
    """Build a struct expression with the nearest centre's ``sq_distance`` and ``id``, breaking ties by lowest id."""
    candidates = (
        f"named_struct('sq_distance', {squared_distance(coordinates, map(literal, centre))}, 'id', {centre_id}L)"
        for centre, centre_id in zip(centres, ids, strict=True)
    )
    return f"array_min(array({', '.join(candidates)}))"


def with_nearest_centre(
    df: DataFrame,
    coordinates: Sequence[str],
    centres: Iterable[Iterable[float]],
    ids: Iterable[int],
    id_column: str,
) -> DataFrame:
    """Add ``sq_distance`` and ``id_column`` from ``nearest_centre``.

    The ``inline`` generator blocks predicate pushdown into the distance expression. Otherwise, optimizer time
    for a filter on these columns doubles with every coordinate, reaching a minute at fifteen.
    """
    with_nearest = with_exprs(df, _nearest=nearest_centre(coordinates, centres, ids))
    return with_nearest.selectExpr(
        "* EXCEPT (_nearest)", f"inline(array(_nearest)) AS (sq_distance, {id_column})"
    )
