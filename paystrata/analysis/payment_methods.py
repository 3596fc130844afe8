"""Comparison of balance and credit card payments, including merchant fees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, literal, safe_divide
from paystrata.operators.significance import mann_whitney_test, with_significance
from paystrata.operators.subtotals import Subtotals
from paystrata.settings import DEFAULTS, AnalysisSettings
from paystrata.sources.scratch import materialize

METHOD_TOTALS = Subtotals(
    ["payment_method"],
    {
        "n_payments": "count(*)",
        "n_valid": "count_if(is_valid_purchase AND payment_method IS NOT NULL)",
        "n_transactions": "count_if(is_valid_purchase AND transaction_id IS NOT NULL)",
        "n_amounts": "count_if(is_valid_purchase AND net_amount IS NOT NULL)",
        "net_total": "sum(if(is_valid_purchase, net_amount, NULL))",
        "n_discounted": "count_if(is_valid_purchase AND discount_applied)",
        "n_completed": "count_if(is_completed)",
        "n_refunded": "count_if(is_completed AND is_refunded)",
        "n_failed": "count_if(is_failed)",
    },
)


def payment_comparison(
    payments: DataFrame, analysis: AnalysisSettings = DEFAULTS.analysis
) -> DataFrame:
    """Compute order value, discount, refund and failure rates, and merchant fees for each method with a purchase.

    ``n_transactions`` counts only purchases with an ID. The fee defaults to zero if none is configured. A method
    with no parseable amounts has a null ``aov`` and ``mdr_cost``, and is excluded from ``total_mdr_cost``.
    """
    return compare_methods(METHOD_TOTALS.of(payments), analysis)


def compare_methods(
    method_totals: DataFrame, analysis: AnalysisSettings = DEFAULTS.analysis
) -> DataFrame:
    """Compute ``payment_comparison`` from the ``METHOD_TOTALS`` aggregates."""
    method_metrics = method_totals.filter("n_valid > 0").selectExpr(
        "payment_method",
        "n_transactions",
        "try_divide(net_total, n_amounts) AS aov",
        f"{safe_divide('n_discounted', 'n_valid')} AS discount_rate",
        f"{safe_divide('n_refunded', 'n_completed')} AS refund_rate",
        "n_failed / n_payments AS failure_rate",
    )
    fee_map = f"cast({literal(analysis.merchant_fees)} AS map<string, double>)"
    fee_rate = f"coalesce(try_element_at({fee_map}, payment_method), 0D)"
    method_costs = materialize(
        with_exprs(method_metrics, mdr_cost=f"aov * n_transactions * {fee_rate}"),
        "methods",
    )
    return method_costs.withColumn(
        "total_mdr_cost",
        method_costs.selectExpr("coalesce(sum(mdr_cost), 0D)").scalar(),
    )


def payment_amount_test(
    payments: DataFrame, analysis: AnalysisSettings = DEFAULTS.analysis
) -> DataFrame:
    """Run a Mann-Whitney U test on the net amounts of all balance (first sample) and credit card purchases."""
    purchases = payments.filter(
        "is_valid_purchase AND payment_method IN ('balance', 'credit_card')"
    )
    return with_significance(
        mann_whitney_test(purchases, "net_amount", "payment_method = 'balance'"),
        analysis.alpha,
    )
