"""Data quality flags for standardized payments. Flagged rows are never corrected or dropped."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from paystrata.cleaning.standardize import INVALID_VALUE_FLAGS
from paystrata.functions.sql import with_exprs
from paystrata.operators.skew import flag_matching_keys
from paystrata.sources.scratch import materialize

DUPLICATE_FLAG = "dq_duplicate_transaction_id"

# The last two checks evaluate to null when the result is unknown, as for most pending payments.
_VALUE_CHECKS = {
    "dq_amount_nonpositive": "coalesce(transaction_amount <= 0, true)",
    "dq_promo_negative": "coalesce(promo_amount < 0, false)",
    "dq_promo_exceeds_amount": "coalesce(promo_amount > transaction_amount, false)",
    "dq_rating_out_of_range": "coalesce(merchant_rating < 1 OR merchant_rating > 5, false)",
    "dq_rating_on_non_completed": "merchant_rating IS NOT NULL AND NOT is_completed",
    "dq_refund_on_non_completed": "is_refunded AND NOT is_completed",
    "dq_discount_zero_promo": "discount_applied AND coalesce(promo_amount, 0) = 0",
}

QUALITY_FLAGS = ("dq_bad_date", *INVALID_VALUE_FLAGS, DUPLICATE_FLAG, *_VALUE_CHECKS)
ROW_LEVEL_FLAGS = tuple(name for name in QUALITY_FLAGS if name != DUPLICATE_FLAG)


def flag_rows(payments: DataFrame) -> DataFrame:
    """Add row-level quality flags and ``merchant_rating_clean``, which is null unless the payment completed."""
    return with_exprs(
        payments,
        dq_bad_date="transaction_date IS NULL",
        **_VALUE_CHECKS,
        merchant_rating_clean="if(is_completed, merchant_rating, NULL)",
    )


def repeated_ids(payments: DataFrame) -> DataFrame:
    """Return duplicate transaction ids as a materialized DataFrame. Null ids are treated as equal."""
    counts = payments.groupBy("transaction_id").count()
    return materialize(counts.filter("count > 1").select("transaction_id"), "ids")


def flag_duplicates(
    payments: DataFrame, duplicate_ids: DataFrame | None = None
) -> DataFrame:
    """Flag every row with a duplicate id. Shuffles all ids, but full rows only for likely duplicates."""
    duplicate_ids = repeated_ids(payments) if duplicate_ids is None else duplicate_ids
    return flag_matching_keys(payments, duplicate_ids, "transaction_id", DUPLICATE_FLAG)


def any_flag_set(flags: Iterable[str]) -> str:
    """Return a SQL predicate that checks whether any of ``flags`` is true, treating null as false."""
    return f"coalesce({' OR '.join(flags)}, false)"
