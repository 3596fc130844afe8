"""Month-end snapshots of user features, built from monthly aggregates instead of a full recompute per month.

Payments are aggregated by user and month, then accumulated chronologically, so cost scales with the input plus the
output size rather than their product. Every step uses partial aggregation and every window spans only a few months,
so high-volume users need no separate skew handling.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from paystrata.features.behaviour import (
    get_feature_exprs,
    get_required_measures,
    user_features,
)
from paystrata.functions.sql import with_exprs, literal, aliased_exprs, stack_rows
from paystrata.operators.summaries import Measures
from paystrata.settings import DEFAULTS, Settings

# Merge function per monthly aggregate. Set sizes can be summed because day and month sets are disjoint across months.
_MERGE_FUNCTIONS = {
    "count": "sum",
    "count_if": "sum",
    "size": "sum",
    "sum": "sum",
    "min": "min",
    "max": "max",
}
_MOMENTS = ("avg", "stddev_samp")
# Matches tally fields and global aggregates that cannot be derived from monthly aggregates.
_NON_ADDITIVE_PATTERN = re.compile(r"\.(top|n_repeated)|overall_n_")

_USER_MONTH_WINDOW = "PARTITION BY user_id ORDER BY year_month"
_CUMULATIVE_WINDOW = f"OVER ({_USER_MONTH_WINDOW} ROWS UNBOUNDED PRECEDING)"
_PRIOR_MONTHS_WINDOW = (
    f"OVER ({_USER_MONTH_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def get_month_end_dates(payments: DataFrame) -> dict[str, date]:
    """Return the last payment date of each month in the data, in order. Only one row per month is collected."""
    months = payments.groupBy("year_month").agg(
        *aliased_exprs(last_date="max(transaction_date)")
    )
    return dict(sorted(row for row in months.collect() if row.last_date))


def build_monthly_snapshots(
    payments: DataFrame,
    columns: Iterable[str],
    months: Mapping[str, date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return ``year_month``, ``user_id`` and the requested features over all payments up to and including that month.

    ``months`` is the result of ``get_month_end_dates`` or a subset of it. Users appear in every snapshot from their
    first month on, even without further payments. Payments with a null date are ignored. Medians, modes and gaps are
    non-additive, so requesting any of them falls back to a full recompute per month.
    """
    feature_exprs = get_feature_exprs(columns, settings)
    measures = get_required_measures(feature_exprs, settings)
    if not _is_additive(measures, feature_exprs):
        return reduce(
            DataFrame.union,
            (
                _recompute_snapshot(payments, feature_exprs, month, settings)
                for month in months or [""]
            ),
        )

    filtered = payments.filter(
        f"user_id IS NOT NULL AND year_month <= {literal(max(months, default=''))}"
    )
    monthly = _aggregate_monthly_totals(filtered, measures.totals)
    if measures.tallies:
        monthly = monthly.join(
            _aggregate_monthly_tallies(filtered, measures.tallies),
            ["user_id", "year_month"],
            "left",
        )
    cumulative = with_exprs(
        with_exprs(monthly, **_squared_deviation_deltas(measures.totals)),
        **{name: _running_total(name, expr) for name, expr in measures.totals.items()},
        **{name: _running_tally(name) for name in measures.tallies},
        next_month=f"lead(year_month) OVER ({_USER_MONTH_WINDOW})",
    )
    end_dates = f"cast({literal(months)} AS map<string, date>)"
    fill_months = f"map_filter({end_dates}, (month, day) -> month >= year_month AND coalesce(month < next_month, true))"
    snapshots = cumulative.selectExpr(
        "* EXCEPT (year_month)",
        f"explode({fill_months}) AS (snapshot, overall_last_date)",
    )
    return snapshots.select(
        *aliased_exprs(year_month="snapshot", user_id="user_id", **feature_exprs)
    )


def _is_additive(measures: Measures, feature_exprs: Mapping[str, str]) -> bool:
    functions = {_call(expr)[0] for expr in measures.totals.values()}
    needs_recompute = measures.medians or any(
        map(_NON_ADDITIVE_PATTERN.search, feature_exprs.values())
    )
    return functions <= {*_MERGE_FUNCTIONS, *_MOMENTS} and not needs_recompute


def _recompute_snapshot(
    payments: DataFrame, columns: Iterable[str], month: str, settings: Settings
) -> DataFrame:
    users = user_features(
        payments.filter(f"year_month <= {literal(month)}"), columns, settings
    )
    return users.selectExpr(f"{literal(month)} AS year_month", "*")


def _call(agg_expr: str) -> tuple[str, str]:
    function, _, argument = agg_expr.removesuffix(")").partition("(")
    return function, argument


def _aggregate_monthly_totals(
    payments: DataFrame, totals: Mapping[str, str]
) -> DataFrame:
    agg_exprs = {"n_payments": "count(*)"}
    for name, expr in totals.items():
        function, argument = _call(expr)
        if function in _MOMENTS:
            agg_exprs |= {
                f"{name}_{stat}": f"{stat}({argument})"
                for stat in ("count", "sum", "var_pop")
            }
        else:
            agg_exprs[name] = expr
    return payments.groupBy("user_id", "year_month").agg(*aliased_exprs(**agg_exprs))


def _squared_deviation_deltas(totals: Mapping[str, str]) -> dict[str, str]:
    """Build expressions for each month's contribution to the sum of squared deviations (Chan et al., 1983).

    All terms are non-negative, which avoids catastrophic cancellation.
    """
    deltas = {}
    for name in (
        name for name, expr in totals.items() if _call(expr)[0] == "stddev_samp"
    ):
        n = f"{name}_count"
        n_prior = f"sum({name}_count) {_PRIOR_MONTHS_WINDOW}"
        mean_diff = f"try_divide({name}_sum, {n}) - try_divide(sum({name}_sum) {_PRIOR_MONTHS_WINDOW}, {n_prior})"
        between_group_term = (
            f"pow({mean_diff}, 2) * {n} * try_divide({n_prior}, {n_prior} + {n})"
        )
        deltas[f"{name}_squares"] = (
            f"{name}_var_pop * {n} + coalesce({between_group_term}, 0D)"
        )
    return deltas


def _running_total(name: str, agg_expr: str) -> str:
    function = _call(agg_expr)[0]
    n = f"sum({name}_count) {_CUMULATIVE_WINDOW}"
    if function == "avg":
        return f"try_divide(sum({name}_sum) {_CUMULATIVE_WINDOW}, {n})"
    if function == "stddev_samp":
        return f"sqrt(try_divide(sum({name}_squares) {_CUMULATIVE_WINDOW}, {n} - 1))"
    return f"{_MERGE_FUNCTIONS[function]}({name}) {_CUMULATIVE_WINDOW}"


def _aggregate_monthly_tallies(
    payments: DataFrame, tallies: Mapping[str, str]
) -> DataFrame:
    """Compute each tally's monthly increase in row count, distinct count and the sum of n ln(n) over value counts."""
    unpivot_expr = stack_rows(
        ["tally", "value"], [(literal(name), expr) for name, expr in tallies.items()]
    )
    unpivoted = payments.selectExpr("user_id", "year_month", unpivot_expr).filter(
        "value IS NOT NULL"
    )
    counts = unpivoted.groupBy(unpivoted.columns).agg(*aliased_exprs(n="count(*)"))
    counts = with_exprs(
        counts,
        seen="sum(n) OVER (PARTITION BY user_id, tally, value ORDER BY year_month)",
    )
    deltas = {
        "rows": "n",
        "new": "int(seen = n)",
        "n_log_n": "seen * ln(seen) - (seen - n) * ln(greatest(seen - n, 1))",
    }
    agg_exprs = {
        f"{name}_{stat}": f"sum({delta}) FILTER (WHERE tally = {literal(name)})"
        for name in tallies
        for stat, delta in deltas.items()
    }
    return counts.groupBy("user_id", "year_month").agg(*aliased_exprs(**agg_exprs))


def _running_tally(name: str) -> str:
    n_rows, n_distinct, n_log_n = (
        f"coalesce(sum({name}_{stat}) {_CUMULATIVE_WINDOW}, 0)"
        for stat in ("rows", "new", "n_log_n")
    )
    entropy = f"if({n_distinct} > 1, ln({n_rows}) - {n_log_n} / {n_rows}, 0D)"
    return f"named_struct('n_rows', {n_rows}, 'n_distinct', {n_distinct}, 'entropy', {entropy})"
