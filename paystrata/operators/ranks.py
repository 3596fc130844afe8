"""Exact global ranks and prefix sums without a single-partition window over the data.

Rows are range-partitioned on sampled split points. Each range is sorted in its own task, and the
totals of the preceding ranges come from a broadcast table of bounded size. Sampling only affects
load balancing. These operators scan their input several times, so it should be materialized.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from paystrata.functions.sql import (
    search_sorted_right,
    with_exprs,
    literal,
    aliased_exprs,
)

ROWS_PER_RANGE = 125_000
MAX_RANGES = 10_000

_SAMPLES_PER_RANGE = 20


def percentile_ranks(
    df: DataFrame,
    key: str,
    exprs: Mapping[str, str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add one column per expression: the row's 1-based ascending rank divided by the non-null count.

    Ties get their average rank. Values are first rounded to nine decimal places so that floating-point
    summation order cannot break a tie. ``key`` must be unique and non-null.
    """
    value_exprs = ", ".join(f"double({expr})" for expr in exprs.values())
    unpivoted_df = df.selectExpr(
        key, f"posexplode(array({value_exprs})) AS (measure, value)"
    ).filter("value IS NOT NULL")
    rounded_df = with_exprs(
        unpivoted_df, value="if(abs(value) < 1e15, rint(value * 1e9) / 1e9, value)"
    )
    bucketed_df = _with_range_ids(rounded_df, ["measure", "value"], rows_per_range)

    range_counts_df = with_exprs(
        bucketed_df.groupBy("measure", "_range").agg(
            *aliased_exprs(n_inside="count(*)")
        ),
        n_before="sum(n_inside) OVER (PARTITION BY measure ORDER BY _range) - n_inside",
        n_all="sum(n_inside) OVER (PARTITION BY measure)",
    )
    # An odd-numbered range holds a single value, which may cover most rows. It needs no sort, so it is safe to salt.
    all_tied = "_range % 2 = 1"
    window = f"(PARTITION BY measure, _range, if({all_tied}, pmod(hash({key}), {MAX_RANGES}), 0) ORDER BY value)"
    ranked_df = with_exprs(
        bucketed_df, first_plus_last=f"rank() OVER {window} + count(*) OVER {window}"
    )
    percentile = (
        f"(n_before + if({all_tied}, 1 + n_inside, first_plus_last) / 2) / n_all"
    )
    pivot_exprs = {
        name: f"max(if(measure = {index}, {percentile}, NULL))"
        for index, name in enumerate(exprs)
    }
    percentiles_df = (
        ranked_df.join(broadcast(range_counts_df), ["measure", "_range"])
        .groupBy(key)
        .agg(*aliased_exprs(**pivot_exprs))
    )
    return df.join(percentiles_df, key, "left")


def with_prefix_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    weight: str,
    output_col: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over all strictly preceding rows in ascending ``order_cols`` order.

    ``order_cols`` must be non-null and together uniquely identify a row.
    """
    bucketed_df = _with_range_ids(df, order_cols, rows_per_range)
    range_totals_df = bucketed_df.groupBy("_range").agg(
        *aliased_exprs(_inside=f"sum({weight})")
    )
    offsets_df = range_totals_df.selectExpr(
        "_range", "sum(_inside) OVER (ORDER BY _range) - _inside AS _before"
    )
    running_sum = f"sum({weight}) OVER (PARTITION BY _range ORDER BY {', '.join(order_cols)} ROWS UNBOUNDED PRECEDING)"
    joined_df = with_exprs(
        bucketed_df, **{output_col: f"{running_sum} - {weight}"}
    ).join(broadcast(offsets_df), "_range")
    return joined_df.selectExpr(*df.columns, f"_before + {output_col} AS {output_col}")


def _with_range_ids(
    df: DataFrame, order_cols: Sequence[str], rows_per_range: int
) -> DataFrame:
    """Add a ``_range`` ID that increases with ``order_cols``. Rows equal to a split point get their own odd ID."""
    n_rows = df.count()
    n_ranges = min(math.ceil(n_rows / rows_per_range), MAX_RANGES)
    splits = []
    if n_ranges > 1:
        sample = (
            df.select(*order_cols)
            .sample(min(n_ranges * _SAMPLES_PER_RANGE / n_rows, 1.0), seed=0)
            .collect()
        )
        step = max(len(sample) // n_ranges, 1)
        splits = sorted(set(sorted(map(tuple, sample))[step::step]))
    if not splits:
        # A literal 0 would let the optimizer turn joins on this column into nested loop joins.
        return with_exprs(df, _range=f"pmod(hash({order_cols[0]}), 1)")

    def build_sort_key(values: Sequence[str]) -> str:
        return f"named_struct({', '.join(f'{literal(column)}, {value}' for column, value in zip(order_cols, values))})"

    split_points = f"array({', '.join(build_sort_key([literal(value) for value in split]) for split in splits)})"
    bucketed_df = with_exprs(
        df,
        _range=search_sorted_right(
            build_sort_key(order_cols), split_points, len(splits)
        ),
    )
    return with_exprs(
        bucketed_df,
        _range=f"2 * _range - int(get({split_points}, _range - 1) <=> {build_sort_key(order_cols)})",
    )
