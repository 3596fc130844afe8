"""Compute multiple low-cardinality aggregations in a single scan of a large table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.sql import aliased_exprs
from paystrata.sources.scratch import materialize


@dataclass(frozen=True)
class Subtotals:
    """Specification for aggregating ``measures`` by ``keys`` over the rows matching the ``among`` predicate.

    Each key is a column name or ``expr AS name``. Each measure must be a single count or sum so it can be rolled up.
    """

    keys: Sequence[str]
    measures: Mapping[str, str]
    among: str = "true"

    def of(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(self.among)
            .groupBy(*map(F.expr, self.keys))
            .agg(*aliased_exprs(**self.measures))
        )


def compute_subtotals(df: DataFrame, *specs: Subtotals) -> list[DataFrame]:
    """Compute ``spec.of(df)`` for each spec by rolling up one materialized aggregate grouped by all their keys.

    This is efficient when the number of key combinations is small relative to the row count.
    """
    keys = dict.fromkeys(key for spec in specs for key in spec.keys)
    measures = {
        f"{name}_{index}": f"{expr} FILTER (WHERE {spec.among})"
        for index, spec in enumerate(specs)
        for name, expr in {"_rows": "count(*)", **spec.measures}.items()
    }
    preaggregated_df = materialize(Subtotals(list(keys), measures).of(df), "subtotals")

    def roll_up(index: int, spec: Subtotals) -> DataFrame:
        sum_exprs = {name: f"sum({name}_{index})" for name in spec.measures}
        return Subtotals(
            [key.split()[-1] for key in spec.keys], sum_exprs, f"_rows_{index} > 0"
        ).of(preaggregated_df)

    return [roll_up(index, spec) for index, spec in enumerate(specs)]
