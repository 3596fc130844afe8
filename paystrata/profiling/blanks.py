"""Check whether a blank status is a real payment state or an export artifact.

These checks run on the raw strings. A value is blank if it is null or an empty string; whitespace and tokens
such as N/A are not blank. If blanks occur on the same rows across several columns and are unrelated to day,
method, category and amount, they indicate pending payments rather than data loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paystrata.cleaning.standardize import standardize
from paystrata.functions.sql import (
    with_exprs,
    literal,
    aliased_exprs,
    is_in,
    stack_rows,
)
from paystrata.functions.text import is_blank, to_date
from paystrata.operators.quantiles import exact_quantiles
from paystrata.settings import DEFAULTS, CleaningSettings
from paystrata.sources.schemas import EXPORT_COLUMNS

# Predicates that identify inconsistent rows in the raw data.
INCONSISTENCY_CHECKS = {
    "n_failed_with_rating": f"transaction_status = 'failed' AND NOT {is_blank('merchant_rating')}",
    "n_refund_on_failed": "transaction_status = 'failed' AND is_refunded = 'yes'",
    "n_discount_zero_promo": f"discount_applied = 'yes' AND {is_in('promo_amount', [None, '', '0', '0.0'])}",
}

_BLANK_STATUS = is_blank("transaction_status")
_STATUS_GROUPS = ("completed", "failed", "blank")


def co_missingness(raw: DataFrame) -> DataFrame:
    """Count blanks per column and check whether they occur on exactly the rows with a blank status."""
    row_exprs = [
        (
            literal(name),
            f"count_if({is_blank(name)})",
            f"count_if({is_blank(name)} AND {_BLANK_STATUS})",
        )
        for name in EXPORT_COLUMNS
    ]
    counts = raw.selectExpr(
        stack_rows(["column_name", "n_blank", "n_blank_with_status"], row_exprs),
        f"count_if({_BLANK_STATUS}) AS n_status",
    )
    return with_exprs(
        counts,
        same_rows_as_status="n_blank = n_status AND n_blank_with_status = n_status",
    ).drop("n_status")


def blank_rate_by_dimension(
    raw: DataFrame,
    cleaning: CleaningSettings = DEFAULTS.cleaning,
    dimensions: Sequence[str] = ("day", "payment_method", "merchant_category_id"),
) -> DataFrame:
    """Compute the blank-status rate per level of each dimension: the parsed ``day`` or an unmodified raw column."""
    day_expr = f"string({to_date('transaction_date', cleaning.date_layout)})"
    row_exprs = [
        (literal(name), day_expr if name == "day" else name) for name in dimensions
    ]
    unpivoted = raw.selectExpr(
        stack_rows(["dimension", "level"], row_exprs), f"{_BLANK_STATUS} AS is_blank"
    )
    by_level = unpivoted.filter("level IS NOT NULL").groupBy("dimension", "level")
    return with_exprs(
        by_level.agg(*aliased_exprs(n_rows="count(*)", n_blank="count_if(is_blank)")),
        blank_share="n_blank / n_rows",
    )


def amount_by_status(
    raw: DataFrame, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Return the mean and exact median gross amount for completed, failed and blank statuses, including empty groups."""
    is_known_status = is_in("transaction_status", _STATUS_GROUPS[:2])
    group_expr = f"CASE WHEN {_BLANK_STATUS} THEN 'blank' WHEN {is_known_status} THEN transaction_status END"
    classified = with_exprs(raw, status_group=group_expr).filter(
        "status_group IS NOT NULL"
    )
    amounts = standardize(classified, cleaning).selectExpr(
        "status_group", "transaction_amount AS amount", "true AS is_row"
    )
    placeholders = raw.sparkSession.sql(
        f"SELECT explode({literal(_STATUS_GROUPS)}), double(NULL), false"
    )
    agg_exprs = {
        "n_rows": "count_if(is_row)",
        "n_amounts": "count(amount)",
        "mean_amount": "avg(amount)",
    }
    return exact_quantiles(
        amounts.union(placeholders),
        "status_group",
        "amount",
        {"median_amount": 0.5},
        agg_exprs,
        largest_group=raw.count(),
    )


def pending_classes(
    raw: DataFrame, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Assign each user a ``pending_class`` based on whether all, none or some of their rows have a blank status."""
    payments = standardize(with_exprs(raw, is_blank=_BLANK_STATUS), cleaning).filter(
        "user_id IS NOT NULL"
    )
    class_expr = "CASE WHEN bool_and(is_blank) THEN 'all_pending' WHEN bool_or(is_blank) THEN 'mixed' ELSE 'no_pending' END"
    return payments.groupBy("user_id").agg(*aliased_exprs(pending_class=class_expr))


def users_by_pending_class(
    raw: DataFrame, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    counts = (
        pending_classes(raw, cleaning)
        .groupBy("pending_class")
        .agg(*aliased_exprs(n_users="count(*)"))
    )
    return with_exprs(counts, share="n_users / sum(n_users) OVER ()")


def raw_inconsistencies(raw: DataFrame) -> DataFrame:
    """Return one row counting rated or refunded failed payments and discounts with no promo amount, using raw values."""
    conditions = {"n_failed": "transaction_status = 'failed'", **INCONSISTENCY_CHECKS}
    counts = raw.select(
        *aliased_exprs(
            **{name: f"count_if({condition})" for name, condition in conditions.items()}
        )
    )
    share_expr = "try_divide(n_failed_with_rating, n_failed) AS failed_rating_share"
    return counts.selectExpr(*counts.columns[:2], share_expr, *counts.columns[2:])
