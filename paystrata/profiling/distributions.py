"""Data for exploratory charts: daily volume, quartiles, histograms and a map sample."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from paystrata.cleaning.flags import DUPLICATE_FLAG
from paystrata.functions.calendar import is_lebaran
from paystrata.functions.sql import (
    search_sorted_right,
    with_exprs,
    finite_or_null,
    literal,
    aliased_exprs,
    stack_rows,
)
from paystrata.operators.quantiles import exact_quantiles
from paystrata.operators.sampling import sample_rows
from paystrata.operators.subtotals import Subtotals
from paystrata.settings import DEFAULTS, AnalysisSettings, CalendarSettings
from paystrata.sources.scratch import materialize

DAY_TOTALS = Subtotals(
    ["transaction_date"], {"n_transactions": "count(transaction_date)"}
)


def daily_volume(
    payments: DataFrame, calendar: CalendarSettings = DEFAULTS.calendar
) -> DataFrame:
    """Count payments of any status per observed day, and add the ratio of holiday to non-holiday mean daily volume."""
    return compare_days(DAY_TOTALS.of(payments), calendar)


def compare_days(
    daily_totals: DataFrame, calendar: CalendarSettings = DEFAULTS.calendar
) -> DataFrame:
    """Compute ``daily_volume`` from pre-aggregated ``DAY_TOTALS``."""
    holiday_mean, other_mean = (
        f"avg(if({negation}is_lebaran_period, n_transactions, NULL)) OVER ()"
        for negation in ("", "NOT ")
    )
    flagged = with_exprs(
        daily_totals.filter("n_transactions > 0"),
        is_lebaran_period=is_lebaran("transaction_date", calendar),
    )
    return with_exprs(
        flagged,
        holiday_daily_mean=holiday_mean,
        other_daily_mean=other_mean,
        holiday_lift=f"{holiday_mean} / {other_mean}",
    )


def numeric_summary(tables: Sequence[DataFrame]) -> DataFrame:
    """Return one row per column of ``tables`` with counts, mean, standard deviation, min, max and exact quartiles.

    Nulls are ignored. Infinite values are counted separately and excluded from the other statistics.
    """
    column_names = [name for table in tables for name in table.columns]
    unpivoted = (
        table.selectExpr(
            stack_rows(
                ["variable", "value"],
                [(literal(name), f"double({name})") for name in table.columns],
            )
        )
        for table in tables
    )
    placeholders = tables[0].sparkSession.sql(
        f"SELECT explode({literal(column_names)}) AS variable, double(NULL) AS value"
    )
    values = with_exprs(
        materialize(reduce(DataFrame.union, unpivoted, placeholders), "values"),
        number=finite_or_null("value"),
    )
    agg_exprs = {
        "n": "count(number)",
        "n_infinite": "count_if(abs(value) = double('inf'))",
        "mean_value": "avg(number)",
        "sd_value": "stddev_samp(number)",
        "min_value": "min(number)",
    }
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    summary = exact_quantiles(
        values,
        "variable",
        "number",
        quartiles,
        {**agg_exprs, "max_value": "max(number)"},
    )
    return summary.selectExpr("variable", *agg_exprs, *quartiles, "max_value")


def histogram(
    df: DataFrame, column: str, n_bins: int = 30, count_name: str = "n_rows"
) -> DataFrame:
    """Count the finite values of ``column`` in equal-width bins, including empty bins.

    Each bin includes its lower edge; the last also includes the maximum. The result is empty if there are no
    finite values. ``df`` is scanned twice.
    """
    values = df.selectExpr(f"{finite_or_null(column)} AS value").filter(
        "value IS NOT NULL"
    )
    n_values, low, high = values.selectExpr(
        "count(*)", "coalesce(min(value), 0D)", "coalesce(max(value), 0D)"
    ).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    lower_edges = [low + (high - low) * i / n_bins for i in range(n_bins)]
    edges = literal([*lower_edges, high])

    binned = values.selectExpr(
        f"{search_sorted_right('value', literal(lower_edges), n_bins)} AS bin_no",
        "value",
    )
    all_bins = df.sparkSession.range(
        n_bins if n_values else 0, numPartitions=1
    ).selectExpr("int(id + 1)", "NULL")
    counts = (
        binned.union(all_bins)
        .groupBy("bin_no")
        .agg(*aliased_exprs(**{count_name: "count(value)"}))
    )
    return counts.selectExpr(
        "bin_no",
        f"{edges}[bin_no - 1] AS bin_low",
        f"{edges}[bin_no] AS bin_high",
        count_name,
    )


def map_sample(
    payments: DataFrame,
    columns: Sequence[str],
    analysis: AnalysisSettings = DEFAULTS.analysis,
) -> DataFrame:
    """Select ``columns`` from a deterministic uniform sample of the payments that have both coordinates.

    ``columns`` must include ``transaction_id``, and ``payments`` must have the duplicate ID flag.
    """
    size = analysis.map_sample
    seed = analysis.map_seed
    return sample_rows(
        payments,
        columns,
        size,
        seed,
        among="NOT dq_geo_unparseable",
        may_repeat=DUPLICATE_FLAG,
    )
