"""Engagement by loyalty membership and device usage among the most active users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.operators.ranks import with_prefix_sum
from paystrata.operators.significance import mann_whitney_test, with_significance
from paystrata.settings import DEFAULTS, AnalysisSettings

LOYALTY_GROUP = "if(loyalty_member, 'members', 'non_members')"
ENGAGEMENT_METRICS = ("n_transactions", "total_net_amount", "active_months")


def loyalty_comparison(users: DataFrame) -> DataFrame:
    """Compute mean payment frequency, spend and active months for members and non-members."""
    avg_exprs = {f"avg_{name}": f"avg({name})" for name in ENGAGEMENT_METRICS}
    return users.groupBy(*aliased_exprs(loyalty_group=LOYALTY_GROUP)).agg(
        *aliased_exprs(n_users="count(*)", **avg_exprs)
    )


def loyalty_frequency_test(
    users: DataFrame, analysis: AnalysisSettings = DEFAULTS.analysis
) -> DataFrame:
    """Run a Mann-Whitney U test on the payment counts of members (first sample) and non-members."""
    return with_significance(
        mann_whitney_test(users, "n_transactions", "loyalty_member"), analysis.alpha
    )


def top_decile_devices(users: DataFrame) -> DataFrame:
    """Compute the OS distribution for the exact top decile of the materialized ``users`` by payment count.

    The cutoff comes from a histogram of payment counts, which has at most about sqrt(2N) rows for N payments.
    Only users tied at the cutoff are ranked, with ties broken by ascending user ID.
    """
    histogram = users.groupBy("n_transactions").count()
    n_preceding = "sum(count) OVER (ORDER BY n_transactions DESC) - count"
    eligible_bins = with_exprs(
        histogram, places=f"sum(count) OVER () DIV 10 - ({n_preceding})"
    ).filter("places >= 0")
    cutoff, remaining_slots = map(
        literal, eligible_bins.selectExpr("min(n_transactions)", "min(places)").first()
    )
    tied_users = users.filter(f"n_transactions = {cutoff}").select(
        "user_id", "os_family"
    )
    selected_ties = with_prefix_sum(tied_users, ["user_id"], "1", "n_ahead").filter(
        f"n_ahead < {remaining_slots}"
    )
    top_users = (
        users.filter(f"n_transactions > {cutoff}")
        .select("os_family")
        .union(selected_ties.select("os_family"))
    )
    os_counts = (
        top_users.dropna().groupBy("os_family").agg(*aliased_exprs(n_users="count(*)"))
    )
    return with_exprs(os_counts, share="n_users / sum(n_users) OVER ()")
