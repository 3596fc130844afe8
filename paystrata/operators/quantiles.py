"""Exact per-group quantiles that scale to groups of any size.

Spark's exact ``percentile`` keeps one counter per distinct value of a group in a single task. Clamping
values to a bracket around the quantile does not change the result, and leaves only the few distinct
values inside the bracket. For large groups, the bracket is first estimated from a mergeable sketch.
Each pass narrows it by a factor of at least 100, and no global sort is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, literal, aliased_exprs, stack_rows
from paystrata.operators.rank_sketches import (
    RANK_ERROR,
    group_by_relay,
    rank_sketch_points,
    quantile_sketch,
)
from paystrata.operators.skew import lookup_join
from paystrata.sources.scratch import materialize

# Maximum number of values per group in the exact percentile step.
EXACT_VALUES = 250_000

# A new bracket spans at most four rank errors plus two sketch points, which is under 1% of the previous bracket.
_NARROWING_FACTOR = 100


def exact_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    probabilities: Mapping[str, float],
    extra_aggs: Mapping[str, str] | None = None,
    largest_group: int | None = None,
    exact_values: int = EXACT_VALUES,
) -> DataFrame:
    """Return one row per ``key`` with the named, linearly interpolated quantiles of ``value_col``, ignoring nulls.

    ``extra_aggs`` are additional aggregates to compute in the final pass. ``largest_group`` is an upper
    bound on the row count of any group; if omitted, it is computed from the data.
    """
    if largest_group is None:
        largest_group = (
            df.groupBy(key).count().selectExpr("coalesce(max(count), 0)").first()[0]
        )

    bracketed_df = with_exprs(
        df,
        _brackets=f"array({', '.join([_bracket('NULL', 'NULL')] * len(probabilities))})",
    )
    while largest_group > exact_values:
        brackets_df = materialize(
            _narrow_brackets(
                bracketed_df, key, value_col, list(probabilities.values())
            ),
            "brackets",
        )
        bracketed_df = lookup_join(df, brackets_df, key)
        largest_group //= _NARROWING_FACTOR

    quantile_exprs = {}
    for index, (name, probability) in enumerate(probabilities.items()):
        clamped = f"least(greatest({value_col}, _brackets[{index}].low), _brackets[{index}].high)"
        quantile_exprs[name] = (
            f"percentile(if({value_col} IS NULL, NULL, {clamped}), {literal(float(probability))})"
        )
    return bracketed_df.groupBy(key).agg(
        *aliased_exprs(**(extra_aggs or {}), **quantile_exprs)
    )


def column_medians(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Return one ``name, median`` row per numeric expression in ``exprs``, or no rows if ``df`` is empty."""
    name_value_pairs = [
        (literal(name), f"double({expr})") for name, expr in exprs.items()
    ]
    unpivoted_df = df.selectExpr(stack_rows(["name", "value"], name_value_pairs))
    return exact_quantiles(
        unpivoted_df, "name", "value", {"median": 0.5}, largest_group=df.count()
    )


def _bracket(low: str, high: str) -> str:
    """Build a struct expression for a bracket. A null bound leaves that side unbounded."""
    return f"named_struct('low', double({low}), 'high', double({high}))"


def _narrow_brackets(
    bracketed_df: DataFrame, key: str, value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Sketch the values strictly inside each bracket and keep the closest points guaranteed to bound the quantile."""
    sketch_structs = []
    for index in range(len(probabilities)):
        bracket = f"_brackets[{index}]"
        inner_value = f"if({value_col} <= {bracket}.low OR {value_col} >= {bracket}.high, NULL, double({value_col}))"
        n_below = f"count_if({value_col} <= {bracket}.low)"
        sketch = quantile_sketch(inner_value)
        sketch_structs.append(
            f"struct({index} AS _index, first({bracket}) AS _old, {n_below} AS _below, {sketch} AS _sketch)"
        )
    sketches_df = group_by_relay(bracketed_df, key).agg(
        *aliased_exprs(
            _n=f"count({value_col})", _parts=f"array({', '.join(sketch_structs)})"
        )
    )
    points_df = rank_sketch_points(
        sketches_df.selectExpr(key, "_n", "inline(_parts)"),
        [key, "_index"],
        counts=["_n", "_below"],
    )

    target_rank = f"(_n - 1) * {literal(map(float, probabilities))}[_index] - _below"
    margin = f"({literal(RANK_ERROR)} * _total + 3)"
    low = f"coalesce(max(if(_rank + {margin} <= {target_rank}, _point, NULL)), first(_old).low)"
    high = f"coalesce(min(if(_rank - {margin} >= {target_rank}, _point, NULL)), first(_old).high)"
    brackets_df = points_df.groupBy(key, "_index").agg(
        *aliased_exprs(_new=_bracket(low, high))
    )
    return brackets_df.groupBy(key).agg(
        *aliased_exprs(_brackets="sort_array(collect_list(struct(_index, _new)))._new")
    )
