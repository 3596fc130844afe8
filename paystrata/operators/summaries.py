"""Per-key summaries that need more than running totals: frequency statistics and exact medians.

Most keys have only a few rows, so their cheapest plan is a single shuffle followed by local operations
on short sorted arrays. A hot key would not fit in one array or task, so its rows take a separate path
that uses only partial aggregates. Both paths produce the same columns and values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.sql import with_exprs, literal, aliased_exprs, stack_rows
from paystrata.operators.quantiles import exact_quantiles
from paystrata.operators.skew import heavy_keys, split_hot_keys
from paystrata.sources.scratch import materialize


@dataclass(frozen=True)
class Measures:
    """Measures to compute per key. Each field maps output column names to SQL expressions.

    ``totals`` are aggregates with bounded state, such as ``sum(amount)``. ``medians`` are numeric expressions.
    ``tallies`` are string expressions whose non-null values are counted, each producing a struct of:

    - ``n_rows`` and ``n_distinct``;
    - ``n_repeated``: the number of distinct values that occur more than once;
    - ``top`` and ``top_rows``: the most frequent value (the smallest on a tie) and its count;
    - ``entropy``: the Shannon entropy, in nats.
    """

    totals: Mapping[str, str] = field(default_factory=dict)
    tallies: Mapping[str, str] = field(default_factory=dict)
    medians: Mapping[str, str] = field(default_factory=dict)

    @property
    def needs_lists(self) -> bool:
        return bool(self.tallies or self.medians)

    @property
    def formulas(self) -> dict[str, str]:
        return {**self.totals, **self.tallies, **self.medians}


def summarize_by(
    df: DataFrame, key: str, measures: Measures, hot_keys: Sequence[Any] | None = None
) -> DataFrame:
    """Return one row per ``key``, including the null key, with all ``measures``.

    ``df`` should contain only the columns the measures need, since hot key rows are materialized for
    multiple passes. Pass ``hot_keys`` from ``heavy_keys`` if the keys can be read from a cheaper source.
    """
    if not measures.needs_lists:
        return df.groupBy(key).agg(*aliased_exprs(**measures.totals))

    hot_keys = heavy_keys(df, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return _summarize_from_lists(df, key, measures)
    non_hot_df, hot_df = split_hot_keys(df, key, hot_keys)
    hot_summary_df = _summarize_from_partial_aggregates(
        materialize(hot_df, "heavy"), key, measures
    )
    return _summarize_from_lists(non_hot_df, key, measures).unionByName(hot_summary_df)


def _summarize_from_lists(df: DataFrame, key: str, measures: Measures) -> DataFrame:
    """Summarize non-hot keys by collecting their values into sorted arrays.

    Shuffles before aggregating, since these keys rarely have two rows in one input partition to combine map-side.
    """
    value_exprs = {
        **measures.tallies,
        **{name: f"double({expr})" for name, expr in measures.medians.items()},
    }
    list_exprs = {
        name: f"sort_array(collect_list({expr}))" for name, expr in value_exprs.items()
    }
    summary_df = (
        df.repartition(key)
        .groupBy(key)
        .agg(*aliased_exprs(**measures.totals, **list_exprs))
    )

    run_ends = {
        f"_ends_{name}": f"filter(sequence(1, size({name})), i -> NOT get({name}, i - 1) <=> get({name}, i))"
        for name in measures.tallies
    }
    run_lengths = {
        f"_counts_{name}": f"transform(_ends_{name}, (stop, i) -> stop - coalesce(get(_ends_{name}, i - 1), 0))"
        for name in measures.tallies
    }
    frequency_exprs = {
        name: _frequency_stats_from_runs(name, f"_ends_{name}", f"_counts_{name}")
        for name in measures.tallies
    }
    median_exprs = {
        name: f"get({name}, int((size({name}) - 1) DIV 2)) / 2 + get({name}, int(size({name}) DIV 2)) / 2"
        for name in measures.medians
    }
    output_exprs = (
        f"{expr} AS {name}" for name, expr in (frequency_exprs | median_exprs).items()
    )
    return with_exprs(with_exprs(summary_df, **run_ends), **run_lengths).selectExpr(
        key, *measures.totals, *output_exprs
    )


def _frequency_stats_from_runs(
    sorted_values: str, run_ends: str, run_lengths: str
) -> str:
    """Build the frequency statistics struct from a sorted array and the end positions and lengths of its equal-value runs."""
    longest_run_index = (
        f"int(array_position({run_lengths}, array_max({run_lengths}))) - 1"
    )
    return _frequency_stats(
        n_rows=f"size({sorted_values})",
        n_distinct=f"size({run_lengths})",
        n_repeated=f"size(array_remove({run_lengths}, 1))",
        top=f"get({sorted_values}, get({run_ends}, {longest_run_index}) - 1)",
        top_rows=f"array_max({run_lengths})",
        n_log_n=f"aggregate(array_remove({run_lengths}, 1), 0D, (total, n) -> total + n * ln(n))",
    )


def _summarize_from_partial_aggregates(
    df: DataFrame, key: str, measures: Measures
) -> DataFrame:
    measure_dfs = [
        exact_quantiles(
            df.selectExpr(key, f"{expr} AS value"), key, "value", {name: 0.5}
        )
        for name, expr in measures.medians.items()
    ]
    if measures.totals:
        measure_dfs.append(df.groupBy(key).agg(*aliased_exprs(**measures.totals)))
    if measures.tallies:
        unpivot_expr = stack_rows(
            ["tally", "value"],
            [(literal(name), expr) for name, expr in measures.tallies.items()],
        )
        counts_df = (
            df.selectExpr(key, unpivot_expr)
            .groupBy(key, "tally", "value")
            .agg(*aliased_exprs(n="count(value)"))
        )
        frequency_exprs = {}
        for name in measures.tallies:
            filter_clause = f"FILTER (WHERE tally = {literal(name)} AND n > 0)"
            frequency_exprs[name] = _frequency_stats(
                n_rows=f"sum(n) {filter_clause}",
                n_distinct=f"count(*) {filter_clause}",
                n_repeated=f"count_if(n > 1) {filter_clause}",
                top=f"(min(struct(-n, value)) {filter_clause}).value",
                top_rows=f"max(n) {filter_clause}",
                n_log_n=f"sum(n * ln(n)) {filter_clause}",
            )
        measure_dfs.append(
            counts_df.groupBy(key).agg(*aliased_exprs(**frequency_exprs))
        )

    summary_df, *remaining_dfs = measure_dfs
    for measure_df in remaining_dfs:
        summary_df = summary_df.join(
            measure_df.withColumnRenamed(key, "_key"), F.expr(f"{key} <=> _key")
        ).drop("_key")
    return summary_df.selectExpr(key, *measures.formulas)


def _frequency_stats(
    n_rows: str, n_distinct: str, n_repeated: str, top: str, top_rows: str, n_log_n: str
) -> str:
    """Build the frequency statistics struct. ``n_log_n`` is the sum of n ln(n) over the counts of the distinct values."""
    return f"""named_struct(
        'n_rows', coalesce({n_rows}, 0L), 'n_distinct', bigint({n_distinct}), 'n_repeated', bigint({n_repeated}),
        'top', {top}, 'top_rows', coalesce({top_rows}, 0L),
        'entropy', if({n_distinct} > 1, ln({n_rows}) - {n_log_n} / {n_rows}, 0D))"""
