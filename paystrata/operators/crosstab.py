"""Contingency tables for any two categorical columns, with Pearson's chi-square test of independence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.functions.distributions import chi_square_sf
from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.operators.ranks import with_prefix_sum
from paystrata.operators.skew import lookup_join
from paystrata.sources.scratch import materialize


def crosstab(df: DataFrame, row_var: str, column_var: str) -> DataFrame:
    """Return one row per combination of ``row_var`` and ``column_var`` levels, including empty cells.

    Rows with a null in either column are dropped. Each cell has its count ``n``, its ``row_share`` and the count
    ``expected`` under independence. ``n_total``, ``chi2``, ``dof``, ``p_value`` and ``cramers_v`` describe the whole
    table. Yates' correction is applied to 2x2 tables, and a table with a single row or column has a ``p_value`` of 1.

    ``df`` is scanned once, and both columns may have arbitrarily high cardinality.
    """
    grouped = df.groupBy(*aliased_exprs(a=f"`{row_var}`", b=f"`{column_var}`"))
    counts_df = materialize(grouped.agg(*aliased_exprs(n="count(*)")), "cells").dropna()
    n_total, *n_levels = counts_df.selectExpr(
        "coalesce(sum(n), 0)", "count(DISTINCT a)", "count(DISTINCT b)"
    ).first()
    marginals = {
        axis: counts_df.groupBy(axis).agg(*aliased_exprs(**{f"n_{axis}": "sum(n)"}))
        for axis in "ab"
    }
    (min_levels, small_axis), (max_levels, large_axis) = sorted(zip(n_levels, "ab"))

    indexed_df = with_prefix_sum(marginals[small_axis], [small_axis], "1", "level")
    grid_df = lookup_join(
        with_exprs(
            marginals[large_axis], level=f"explode(sequence(0L, {min_levels - 1}L))"
        ),
        indexed_df,
        "level",
    )
    expected = f"double(n_a) * n_b / {n_total}"
    filled_df = with_exprs(
        grid_df.join(counts_df, ["a", "b"], "left"),
        n="coalesce(n, 0)",
        expected=expected,
    )
    cells_df = materialize(filled_df, "cells")

    dof = max(min_levels - 1, 0) * (max_levels - 1)
    deviation = f"greatest(abs(n - expected) - {0.5 if dof == 1 else 0}D, 0D)"
    chi2 = f"sum(pow({deviation}, 2) / expected)"
    stat_exprs = (
        chi2,
        chi_square_sf(chi2, str(dof)),
        f"sqrt({chi2} / {n_total * (min_levels - 1)})",
    )
    chi2, p_value, cramers_v = map(
        literal, cells_df.selectExpr(*stat_exprs).first() if dof else (0.0, 1.0, None)
    )
    return cells_df.selectExpr(
        f"a AS `{row_var}`",
        f"b AS `{column_var}`",
        "n",
        "n / n_a AS row_share",
        "expected",
        f"{n_total}L AS n_total",
        f"{chi2} AS chi2",
        f"{dof}L AS dof",
        f"{p_value} AS p_value",
        f"double({cramers_v}) AS cramers_v",
    )
