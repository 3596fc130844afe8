"""Factors associated with ratings on completed, rated payments, including refunds and out-of-range ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.functions.sql import literal, aliased_exprs, stack_rows
from paystrata.operators.significance import chi_square_test
from paystrata.operators.subtotals import Subtotals

_IS_RATED = "is_completed AND merchant_rating IS NOT NULL"
_FACTORS = ("payment_method", "mcc_group", "discount_applied")

RATING_TOTALS = Subtotals(
    _FACTORS, {"n": "count(*)", "total": "sum(merchant_rating)"}, _IS_RATED
)
NOTE_TOTALS = Subtotals(
    ["is_refunded <=> true AS refunded"],
    {"n_rated": "count(*)", "n_noted": "count_if(transaction_notes)"},
    _IS_RATED,
)


def rating_drivers(payments: DataFrame) -> DataFrame:
    """Compute the mean rating for each level of payment method, category group and discount usage."""
    return compare_factor_levels(RATING_TOTALS.of(payments))


def compare_factor_levels(rating_totals: DataFrame) -> DataFrame:
    """Compute ``rating_drivers`` from the ``RATING_TOTALS`` aggregates."""
    unpivot_expr = stack_rows(
        ["factor", "level"], [(literal(name), f"string({name})") for name in _FACTORS]
    )
    levels = rating_totals.selectExpr(unpivot_expr, "n", "total").filter(
        "level IS NOT NULL"
    )
    return levels.groupBy("factor", "level").agg(
        *aliased_exprs(n="sum(n)", mean_rating="sum(total) / sum(n)")
    )


def refund_notes_test(payments: DataFrame) -> DataFrame:
    """Return the 2x2 contingency table of refunds and notes with a chi-square test (null if either is constant)."""
    return compare_note_rates(NOTE_TOTALS.of(payments))


def compare_note_rates(note_totals: DataFrame) -> DataFrame:
    """Compute ``refund_notes_test`` from the ``NOTE_TOTALS`` aggregates."""
    cell_exprs = {
        "n_neither": "if(refunded, 0, n_rated - n_noted)",
        "n_notes_only": "if(refunded, 0, n_noted)",
        "n_refund_only": "if(refunded, n_rated - n_noted, 0)",
        "n_both": "if(refunded, n_noted, 0)",
    }
    sum_exprs = {name: f"coalesce(sum({expr}), 0)" for name, expr in cell_exprs.items()}
    return chi_square_test(note_totals, "n_rated", "n_noted", sum_exprs).selectExpr(
        *cell_exprs,
        *(
            f"if(dof = 1, {name}, NULL) AS {name}"
            for name in ("chi2", "p_value", "cramers_v")
        ),
    )
