"""User features for multiple payment scenarios, computed in a single scan and shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from paystrata.features.behaviour import (
    get_feature_exprs,
    get_required_measures,
    get_global_aggregates,
    get_required_payment_columns,
)
from paystrata.functions.sql import with_exprs, literal, aliased_exprs, stack_rows
from paystrata.operators.summaries import Measures, summarize_by
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.scratch import materialize

_SQL_TOKEN_PATTERN = re.compile(r"'(?:\\.|[^'\\])*'|\w+")


@dataclass(frozen=True)
class Scenario:
    """A variant of the payments, defined by a SQL filter (``keeps``) and column override expressions (``changes``)."""

    keeps: str | None = None
    changes: Mapping[str, str] = field(default_factory=dict)

    def restate(self, measure_expr: str, columns: Iterable[str]) -> str:
        """Rewrite a measure for this scenario. Filtered-out payments become all nulls, which every measure ignores."""
        replacements = {
            name: f"({self.changes[name]})" if name in self.changes else name
            for name in columns
        }
        if self.keeps:
            replacements = {
                name: f"if({self.keeps}, {expr}, NULL)"
                for name, expr in replacements.items()
            }
        rewritten = _SQL_TOKEN_PATTERN.sub(
            lambda match: replacements.get(match[0], match[0]), measure_expr
        )
        return (
            rewritten.replace("count(*)", f"count_if({self.keeps})")
            if self.keeps
            else rewritten
        )


def user_features_by_scenario(
    payments: DataFrame,
    columns: Iterable[str],
    scenarios: Mapping[str, Scenario],
    settings: Settings = DEFAULTS,
    heavy_users: Sequence[Any] | None = None,
) -> DataFrame:
    """Return ``scenario``, ``user_id`` and the requested features, as if ``user_features`` ran once per scenario.

    Users with no payments in a scenario have no row for it. Payments without a user are grouped under a null id.
    Measures shared by multiple scenarios are computed once.
    """
    feature_exprs = get_feature_exprs(columns, settings)
    measures = get_required_measures([*feature_exprs, "n_payments"], settings)
    inputs = get_required_payment_columns(measures, payments.columns)
    aliases: dict[tuple[str, str], str] = {}

    def get_alias(name: str, scenario: Scenario) -> str:
        return aliases.setdefault(
            (name, scenario.restate(measures.formulas[name], inputs)),
            f"measure_{len(aliases)}",
        )

    def expand_exprs(exprs: Mapping[str, str]) -> dict[str, str]:
        return {
            get_alias(name, s): s.restate(exprs[name], inputs)
            for name in exprs
            for s in scenarios.values()
        }

    combined = Measures(
        expand_exprs(measures.totals),
        expand_exprs(measures.tallies),
        expand_exprs(measures.medians),
    )
    projected = payments.select(
        *dict.fromkeys(
            ["user_id", *get_required_payment_columns(combined, payments.columns)]
        )
    )
    rows = [
        (literal(key), *(get_alias(name, s) for name in measures.formulas))
        for key, s in scenarios.items()
    ]
    summary = summarize_by(projected, "user_id", combined, heavy_users)
    unpivoted = summary.selectExpr(
        "user_id", stack_rows(["scenario", *measures.formulas], rows)
    )
    users = materialize(unpivoted.filter("n_payments > 0"), "scenarios")

    if global_aggs := get_global_aggregates(feature_exprs):
        stats = users.groupBy("scenario").agg(*aliased_exprs(**global_aggs)).collect()
        for name in global_aggs:
            cases = " ".join(
                f"WHEN scenario = {literal(row.scenario)} THEN {literal(row[name])}"
                for row in stats
            )
            users = with_exprs(
                users, **{name: f"CASE {cases} END" if cases else "NULL"}
            )
    return users.select("scenario", "user_id", *aliased_exprs(**feature_exprs))
