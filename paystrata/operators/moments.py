"""Single-pass means, standard deviations, correlations and principal components of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from paystrata.functions.sql import finite_or_null, literal, aliased_exprs, stack_rows


class Scale(NamedTuple):
    """A column's centring and scaling parameters. A ``spread`` of 0 marks a constant column, which standardises to 0."""

    shift: float
    spread: float

    def standardize(self, expr: str) -> str:
        return (
            f"(({expr} - {literal(self.shift)}) / {literal(self.spread)})"
            if self.spread
            else "0D"
        )


def compute_scales(
    df: DataFrame, exprs: Mapping[str, str], sample: bool
) -> dict[str, Scale]:
    """Compute the mean and the sample or population standard deviation of each SQL expression."""
    stddev_func = "stddev_samp" if sample else "stddev_pop"
    indexed_exprs = [
        (str(index), f"double({expr})") for index, expr in enumerate(exprs.values())
    ]
    moments_df = (
        df.selectExpr(stack_rows(["position", "value"], indexed_exprs))
        .groupBy("position")
        .agg(
            *aliased_exprs(
                shift="coalesce(avg(value), 0D)",
                spread=f"if(min(value) < max(value), {stddev_func}(value), 0D)",
            )
        )
    )
    scales = {
        row.position: Scale(row.shift, row.spread) for row in moments_df.collect()
    }
    return {
        name: scales.get(index, Scale(0.0, 0.0)) for index, name in enumerate(exprs)
    }


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a, column_b, n_rows, correlation`` for every ordered pair of ``columns``.

    Each Pearson correlation is computed over the rows where both values are finite, and is null if
    either column is constant on those rows.
    """
    # Append an all-null row so that every pair appears even when the input is empty.
    null_row_df = df.sparkSession.range(1).selectExpr(
        *(f"double(NULL) AS {name}" for name in columns)
    )
    values_df = df.selectExpr(
        *(f"{finite_or_null(name)} AS {name}" for name in columns)
    ).union(null_row_df)
    moments_df = (
        _column_pairs(values_df, columns)
        .groupBy("i", "j")
        .agg(
            *aliased_exprs(
                n_rows="regr_count(y, x)",
                correlation="try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))",
            )
        )
    )
    symmetric_pairs = "explode(array_distinct(array(array(i, j), array(j, i)))) AS pair"
    return moments_df.selectExpr(symmetric_pairs, "n_rows", "correlation").selectExpr(
        f"{literal(columns)}[pair[0]] AS column_a",
        f"{literal(columns)}[pair[1]] AS column_b",
        "n_rows",
        "if(abs(correlation) > 1 OR pair[0] = pair[1], sign(correlation), correlation) AS correlation",
    )


def principal_components(
    df: DataFrame, key: str, columns: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Project each row onto the leading principal components, returning the scores ``pc1, pc2, ...``.

    ``explained_ratio_1, ...`` are the explained variance ratios, or null if the total variance is zero.
    Each component's sign is chosen so that its largest loading is positive. Spark aggregates the covariance
    matrix, whose size depends only on the number of columns, and NumPy computes its eigendecomposition.
    """
    moments_df = (
        _column_pairs(df, columns)
        .groupBy("i", "j")
        .agg(*aliased_exprs(mean="avg(x)", covariance="covar_pop(x, y)"))
    )
    means = np.zeros(len(columns))
    covariance = np.zeros((len(columns), len(columns)))
    for i, j, mean, value in moments_df.collect():
        means[i], covariance[i, j], covariance[j, i] = mean, value, value

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    total_variance = float(np.trace(covariance))
    score_exprs, ratio_exprs = {}, {}
    for rank in range(1, n_components + 1):
        component = eigenvectors[:, -rank]
        component = component * np.sign(component[np.abs(component).round(12).argmax()])
        terms = (
            f"({name} - {literal(mean)}) * {literal(loading)}"
            for name, mean, loading in zip(columns, means, component)
        )
        score_exprs[f"pc{rank}"] = " + ".join(terms) if total_variance else "0D"
        ratio_exprs[f"explained_ratio_{rank}"] = (
            literal(max(eigenvalues[-rank], 0.0) / total_variance)
            if total_variance
            else "double(NULL)"
        )
    return df.select(key, *aliased_exprs(**score_exprs, **ratio_exprs))


def _column_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into values ``x, y`` for all column indices ``i <= j``. Aggregate the result before shuffling."""
    pairs = [
        (str(i), str(j))
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    ]
    vectors_df = df.selectExpr(
        f"array({', '.join(f'double({name})' for name in columns)}) AS vector"
    )
    return vectors_df.selectExpr("vector", stack_rows("ij", pairs)).selectExpr(
        "i", "j", "vector[i] AS x", "vector[j] AS y"
    )
