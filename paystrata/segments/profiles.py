"""Summary statistics that profile the users in each segment.

Input DataFrames hold users with ``segment_id`` and ``segment_label``. Window functions run after aggregation,
so they process only a few rows per segment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from paystrata.features.proxies import SENSITIVE_VALUES
from paystrata.functions.sql import with_exprs, literal, aliased_exprs, stack_rows
from paystrata.segments.scaling import impute

_MODE_COLUMNS = {
    "top_city": "primary_city",
    "top_income_tier": "income_proxy_tier",
    "top_payment_profile": "payment_profile",
}
PERSONA_COLUMNS = (*_MODE_COLUMNS.values(), *SENSITIVE_VALUES.values())

_SEGMENT = ("segment_id", "segment_label")


def require_columns(required: Sequence[str], available: Sequence[str]) -> None:
    if missing := [name for name in required if name not in available]:
        raise ValueError(
            f"The profile columns {missing} are not columns of the user table"
        )


def segment_overview(users: DataFrame) -> DataFrame:
    """Rank segments by size and report their mean purchase amount. Segments with the same label are combined."""
    sizes = users.groupBy("segment_label").agg(
        *aliased_exprs(n_users="count(*)", mean_avg_net_amount="avg(avg_net_amount)")
    )
    return sizes.selectExpr(
        "segment_label",
        "n_users",
        "n_users / sum(n_users) OVER () AS share_of_users",
        "mean_avg_net_amount",
        "row_number() OVER (ORDER BY n_users DESC, segment_label) AS size_rank",
    )


def segment_means(
    users: DataFrame, fill_values: Mapping[str, float], numeric_columns: Sequence[str]
) -> DataFrame:
    """Return one mean per segment and feature, for the imputed inputs in ``fill_values`` and ``numeric_columns``."""
    roles = {
        **dict.fromkeys(numeric_columns, "profile"),
        **dict.fromkeys(fill_values, "input"),
    }
    means = (
        impute(users, fill_values)
        .groupBy(*_SEGMENT)
        .agg(
            *aliased_exprs(
                n_users="count(*)", **{name: f"avg(double({name}))" for name in roles}
            )
        )
    )
    stack_exprs = [(literal(name), literal(role), name) for name, role in roles.items()]
    with_shares = with_exprs(means, share_of_users="n_users / sum(n_users) OVER ()")
    return with_shares.selectExpr(
        "*", stack_rows(["feature", "feature_role", "mean_value"], stack_exprs)
    ).selectExpr(
        "segment_id",
        "feature",
        "segment_label",
        "n_users",
        "share_of_users",
        "feature_role",
        "mean_value",
    )


def top_values(
    users: DataFrame, attributes: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` most frequent values per segment and attribute, with their share of non-null values."""
    stack_exprs = [(literal(name), f"string({name})") for name in attributes] or [
        ("string(NULL)",) * 2
    ]
    unpivoted = users.selectExpr(
        *_SEGMENT, stack_rows(["feature", "feature_value"], stack_exprs)
    ).dropna(subset="feature_value")
    counts = unpivoted.groupBy(*unpivoted.columns).agg(
        *aliased_exprs(n_users="count(*)")
    )
    return counts.selectExpr(
        "segment_id",
        "feature",
        "row_number() OVER (PARTITION BY segment_id, feature ORDER BY n_users DESC, feature_value) AS value_rank",
        "segment_label",
        "feature_value",
        "n_users",
        "n_users / sum(n_users) OVER (PARTITION BY segment_id, feature) AS share",
    ).filter(f"value_rank <= {top_n}")


def overrepresented_proxies(
    users: DataFrame, min_factor: float = 1.3, top_n: int = 2
) -> DataFrame:
    """Return the top proxy values that are at least ``min_factor`` times as frequent in a segment as overall.

    Most users have no proxy value, so the mode would be uninformative. The threshold is checked with decimal
    arithmetic. Within a segment, ranking by ``n_holders / all_holders`` is equivalent to ranking by factor.
    """
    count_exprs = ", ".join(
        f"count_if({column} = {literal(value)})"
        for value, column in SENSITIVE_VALUES.items()
    )
    segments = users.groupBy(*_SEGMENT).agg(
        *aliased_exprs(n_users="count(*)", holders=f"array({count_exprs})")
    )
    counts = with_exprs(
        segments.selectExpr(
            *_SEGMENT, "n_users", "posexplode(holders) AS (position, n_holders)"
        ),
        all_users="sum(n_users) OVER (PARTITION BY position)",
        all_holders="sum(n_holders) OVER (PARTITION BY position)",
    )
    observed = "cast(n_holders AS decimal(14)) * cast(all_users AS decimal(14))"
    expected = "cast(n_users AS decimal(14)) * cast(all_holders AS decimal(14))"
    overrepresented = counts.filter(
        f"n_holders > 0 AND {observed} >= {min_factor}BD * {expected}"
    )
    return overrepresented.selectExpr(
        "segment_id",
        "row_number() OVER (PARTITION BY segment_id ORDER BY n_holders / all_holders DESC, position) AS factor_rank",
        "segment_label",
        f"{literal(list(SENSITIVE_VALUES))}[position] AS proxy_value",
        "n_holders / n_users AS segment_share",
        "all_holders / all_users AS global_share",
        "(n_holders / n_users) / (all_holders / all_users) AS factor",
    ).filter(f"factor_rank <= {top_n}")


def segment_personas(users: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Return each segment's top city, income tier and payment profile, overrepresented proxies and purchase means."""
    mode_columns = _MODE_COLUMNS
    modes = (
        top_values(users, list(mode_columns.values()), top_n=1)
        .groupBy("segment_id")
        .agg(
            *aliased_exprs(
                **{
                    name: f"max(if(feature = '{col}', feature_value, NULL))"
                    for name, col in mode_columns.items()
                }
            )
        )
    )
    top_proxies = (
        overrepresented_proxies(users)
        .groupBy("segment_id")
        .agg(
            *aliased_exprs(
                **{
                    f"standout_{rank}": f"max(if(factor_rank = {rank}, proxy_value, NULL))"
                    for rank in (1, 2)
                }
            )
        )
    )
    means = (
        impute(users, fill_values)
        .groupBy(*_SEGMENT)
        .agg(
            *aliased_exprs(
                n_users="count(*)",
                mean_purchases="avg(n_valid_purchases)",
                mean_amount="avg(avg_net_amount)",
            )
        )
    )
    return (
        means.join(modes, "segment_id", "left")
        .join(top_proxies, "segment_id", "left")
        .selectExpr(
            *_SEGMENT,
            "n_users",
            *mode_columns,
            "standout_1",
            "standout_2",
            "mean_purchases",
            "mean_amount",
        )
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count users per segment transition. A segment id of -1 means the user is absent from that snapshot."""
    transitions = before.selectExpr("user_id", "segment_id AS was").join(
        after.selectExpr("user_id", "segment_id AS became"), "user_id", "full"
    )
    grouped = transitions.groupBy(
        *aliased_exprs(
            from_segment_id="coalesce(was, -1)", to_segment_id="coalesce(became, -1)"
        )
    )
    return with_exprs(
        grouped.agg(*aliased_exprs(n_users="count(*)")),
        share_of_from="n_users / sum(n_users) OVER (PARTITION BY from_segment_id)",
    )
