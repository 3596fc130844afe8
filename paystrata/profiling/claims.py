"""Validate a raw export against its documented claims. Run this before relying on any results."""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from paystrata.cleaning.audit import count_distinct_ids
from paystrata.cleaning.geography import add_coordinates
from paystrata.cleaning.standardize import standardize
from paystrata.dataset import Dataset
from paystrata.functions import text
from paystrata.functions.sql import with_exprs, literal, aliased_exprs, stack_rows
from paystrata.operators.concurrency import run_concurrently
from paystrata.profiling.blanks import INCONSISTENCY_CHECKS
from paystrata.profiling.distributions import compare_days
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.scratch import materialize
from paystrata.sources.storage import OutputStore

CLAIMS_TABLE = "export_claims"

MetricValue = float | date | None

log = logging.getLogger(__name__)


def audit_claims(dataset: Dataset, store: OutputStore) -> DataFrame:
    """Write and return ``claim, expected, observed, confirmed`` for each configured claim.

    Dates are encoded as numbers, e.g. 20240301. A claim with no observed value is not confirmed. Unconfirmed
    claims log a warning; they do not fail the run or modify the data.
    """
    expected = asdict(dataset.settings.claims)
    observed = compute_observed_metrics(dataset)
    tolerances = {"holiday_lift": expected.pop("holiday_lift_tolerance")}
    row_exprs = [
        (
            literal(name),
            _numeric_literal(expected[name]),
            _numeric_literal(observed[name]),
        )
        for name in expected
    ]
    metrics = dataset.spark.sql(
        f"SELECT {stack_rows(['claim', 'expected', 'observed'], row_exprs)}"
    )
    is_confirmed = f"coalesce(abs(observed - expected) <= coalesce({literal(tolerances)}[claim], 0), false)"
    audit = store.write_table(CLAIMS_TABLE, with_exprs(metrics, confirmed=is_confirmed))
    if failed_claims := [row.claim for row in audit.filter("NOT confirmed").collect()]:
        log.warning(
            "The export contradicts the claims %s; see %s",
            failed_claims,
            store.path(CLAIMS_TABLE),
        )
    return audit


def compute_observed_metrics(dataset: Dataset) -> dict[str, MetricValue]:
    """Compute the observed value for each claim. IDs are counted raw, including padding and missing-value tokens."""
    results = run_concurrently(
        dataset.spark,
        {
            "ids": count_distinct_ids(dataset.raw).first,
            "others": lambda: _compute_single_pass_metrics(dataset),
        },
    )
    return results["ids"].asDict() | results["others"]


def _compute_single_pass_metrics(dataset: Dataset) -> dict[str, MetricValue]:
    """Derive metrics from counts per day and location, whose cardinality is bounded by the dates and admin areas."""
    settings = dataset.settings
    tokens = settings.cleaning.missing_tokens
    missing_exprs = (
        f"int({name} IS NULL OR {text.is_token(text.trimmed(name), tokens)})"
        for name in EXPORT_COLUMNS
    )
    count_exprs = {"n_transactions": "1", "n_missing": " + ".join(missing_exprs)}
    count_exprs |= {
        name: f"int({condition})" for name, condition in INCONSISTENCY_CHECKS.items()
    }
    payments = add_coordinates(
        standardize(with_exprs(dataset.raw, **count_exprs), settings.cleaning),
        settings.geography,
    )
    sum_exprs = aliased_exprs(
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs}
    )
    by_day_and_location = dataset.locator.locate(payments).groupBy(
        "transaction_date", "province", "city"
    )
    counts = materialize(by_day_and_location.agg(*sum_exprs), "claims")

    coverage_exprs = aliased_exprs(
        first_date="min(transaction_date)",
        last_date="max(transaction_date)",
        n_cities="count(DISTINCT city)",
        n_provinces="count(DISTINCT province)",
    )
    daily_totals = (
        counts.filter("transaction_date IS NOT NULL")
        .groupBy("transaction_date")
        .agg(*sum_exprs)
    )
    (lift,) = (
        compare_days(daily_totals, settings.calendar)
        .selectExpr("max(holiday_lift)")
        .first()
    )
    return counts.select(*sum_exprs, *coverage_exprs).first().asDict() | {
        "holiday_lift": lift
    }


def _numeric_literal(value: MetricValue) -> str:
    return f"double({literal(int(value.isoformat().replace('-', '')) if isinstance(value, date) else value)})"
