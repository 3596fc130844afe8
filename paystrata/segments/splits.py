"""Business metrics by segment label. Small groups are kept, and each rate is reported with its sample size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.analysis.categories import count_purchases_by_buyer
from paystrata.analysis.loyalty import LOYALTY_GROUP
from paystrata.functions.sql import with_exprs, literal, aliased_exprs, stack_rows

# Per-user (denominator, numerator) SQL expressions for each metric.
_METRICS = {
    "repeat_rate": ("buying_cities.n_distinct", "buying_cities.n_repeated"),
    "discount_rate": ("n_valid", "n_discounted"),
    "card_share": ("n_valid", "n_valid_by_card"),
    "legacy_share": ("1", "is_legacy_os"),
    "never_promo_share": ("n_valid > 0", "n_valid > 0 AND n_discounted = 0"),
    "mean_rating": ("n_ratings", "rating_sum"),
}
RATE_INPUTS = (
    "buying_cities",
    "n_valid",
    "n_discounted",
    "n_valid_by_card",
    "is_legacy_os",
    "n_ratings",
    "rating_sum",
)


def segment_rates(users: DataFrame) -> DataFrame:
    """Compute each metric per segment label from the users' ``RATE_INPUTS`` columns, without rescanning payments.

    The denominator of ``repeat_rate`` is the number of (user, city) pairs with a purchase.
    """
    stack_exprs = [
        (literal(name), f"bigint({denom})", f"double({numer})")
        for name, (denom, numer) in _METRICS.items()
    ]
    unpivoted = users.selectExpr(
        "segment_label", stack_rows(["metric", "n", "outcomes"], stack_exprs)
    ).filter("n > 0")
    return unpivoted.groupBy("metric", "segment_label").agg(
        *aliased_exprs(n="sum(n)", value="sum(outcomes) / sum(n)")
    )


def get_top_categories(
    payments: DataFrame, user_segments: DataFrame, top_n: int = 2
) -> DataFrame:
    """Return the ``top_n`` category groups per segment label by purchase count, with their share of purchases.

    Purchases are pre-aggregated per user, so even high-volume users contribute only a few rows to the join.
    """
    return rank_categories(count_purchases_by_buyer(payments), user_segments, top_n)


def rank_categories(
    purchase_counts: DataFrame, user_segments: DataFrame, top_n: int = 2
) -> DataFrame:
    """Return the ``top_n`` category groups per segment label from the output of ``count_purchases_by_buyer``."""
    labelled = purchase_counts.join(user_segments, "user_id")
    counts = labelled.groupBy("segment_label", "mcc_group").agg(
        *aliased_exprs(n_transactions="sum(count)")
    )
    return counts.selectExpr(
        "segment_label",
        "row_number() OVER (PARTITION BY segment_label ORDER BY n_transactions DESC, mcc_group) AS group_rank",
        "mcc_group",
        "n_transactions",
        "n_transactions / sum(n_transactions) OVER (PARTITION BY segment_label) AS share",
    ).filter(f"group_rank <= {top_n}")


def compute_mix_by_loyalty(users: DataFrame) -> DataFrame:
    """Compute the distribution of segment labels separately for loyalty members and non-members."""
    return _compute_distribution(
        with_exprs(users, loyalty_group=LOYALTY_GROUP),
        within="loyalty_group",
        of="segment_label",
    )


def compute_purchase_distribution(users: DataFrame) -> DataFrame:
    """Count users by segment label and number of purchases.

    N payments yield at most about sqrt(2N) distinct purchase counts, so the result stays small without binning.
    """
    return _compute_distribution(users, within="segment_label", of="n_valid_purchases")


def compute_pending_overlap(users: DataFrame, pending_classes: DataFrame) -> DataFrame:
    """Compute the share of users per segment label whose payments all have a blank status."""
    classified_users = users.selectExpr("user_id", "segment_label").join(
        pending_classes, "user_id"
    )
    pending_count_expr = "count_if(pending_class = 'all_pending')"
    return classified_users.groupBy("segment_label").agg(
        *aliased_exprs(
            n_users="count(*)",
            n_all_pending=pending_count_expr,
            all_pending_share=f"{pending_count_expr} / count(*)",
        )
    )


def _compute_distribution(users: DataFrame, within: str, of: str) -> DataFrame:
    counts = users.groupBy(within, of).agg(*aliased_exprs(n_users="count(*)"))
    return with_exprs(
        counts, share=f"n_users / sum(n_users) OVER (PARTITION BY {within})"
    )
