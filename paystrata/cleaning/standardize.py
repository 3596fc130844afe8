"""Parse the raw string columns of an export into typed values."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from paystrata.functions import text
from paystrata.functions.sql import with_exprs
from paystrata.settings import DEFAULTS, CleaningSettings
from paystrata.sources.schemas import EXPORT_COLUMNS, PAYMENT_TYPES

STATUS_COLUMNS = ("transaction_status_clean", "is_completed", "is_pending", "is_failed")
STANDARD_COLUMNS = EXPORT_COLUMNS + STATUS_COLUMNS

_BOOLEAN_COLUMNS = tuple(
    name for name, dtype in PAYMENT_TYPES.items() if dtype == "boolean"
)
INVALID_VALUE_FLAGS = tuple(
    f"dq_invalid_{name}"
    for name in ("payment_method", "transaction_status", *_BOOLEAN_COLUMNS)
)


def standardize(
    raw: DataFrame, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Cast the 17 export columns to their target types, preserving all rows and any other columns.

    Values are trimmed, and missing-value tokens and unparseable values become null. Dates must match the
    format exactly, without surrounding whitespace. Known payment methods and statuses are lowercased, while
    unknown ones keep their case. A missing status is treated as pending. Also adds ``STATUS_COLUMNS`` and
    ``INVALID_VALUE_FLAGS``; the flags are computed here because they need the string values before casting.
    """
    missing_tokens = cleaning.missing_tokens
    allowed_values = {
        "payment_method": cleaning.payment_methods,
        "transaction_status": cleaning.statuses,
        **dict.fromkeys(_BOOLEAN_COLUMNS, ("yes", "no")),
    }
    numeric_tokens = [
        token for token in missing_tokens if re.fullmatch(text.DECIMAL_PATTERN, token)
    ]

    def build_trim_expr(name: str, dtype: str) -> str:
        if dtype == "double":
            return text.extract_decimal(name)
        return text.trimmed(
            name, usual=("", *allowed_values[name]) if name in allowed_values else ()
        )

    def build_cast_expr(name: str, dtype: str) -> str:
        if dtype == "date":
            return text.to_date(name, cleaning.date_layout)
        if dtype == "boolean":
            return text.to_boolean(name)
        if dtype == "double":
            return f"if({text.is_token(name, numeric_tokens)}, NULL, {text.to_number(name)})"
        if name in allowed_values:
            return f"if({text.is_token(name, allowed_values[name])}, lower({name}), {text.null_if_token(name, missing_tokens)})"
        return text.null_if_token(name, missing_tokens)

    status_expr = f"coalesce(lower({text.null_if_token('transaction_status', missing_tokens)}), 'pending')"
    trimmed = with_exprs(
        raw,
        **{
            name: build_trim_expr(name, dtype)
            for name, dtype in PAYMENT_TYPES.items()
            if dtype != "date"
        },
    )
    return with_exprs(
        trimmed,
        **{name: build_cast_expr(name, dtype) for name, dtype in PAYMENT_TYPES.items()},
        transaction_status_clean=status_expr,
        is_completed="lower(transaction_status) <=> 'completed'",
        is_pending=f"{status_expr} = 'pending'",
        is_failed="lower(transaction_status) <=> 'failed'",
        **{
            f"dq_invalid_{name}": f"{name} IS NOT NULL AND NOT {text.is_token(name, (*values, *missing_tokens))}"
            for name, values in allowed_values.items()
        },
    )
