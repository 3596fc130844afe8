"""Behavioural features per user.

Any subset of features requires a single aggregation of the payments, which computes only the measures
those features depend on. Shares and ratios are 0 when there are no underlying payments.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from paystrata.features.measures import GLOBAL_AGGREGATES, slug, user_measures
from paystrata.functions.sql import with_exprs, literal, safe_divide
from paystrata.operators.summaries import Measures, summarize_by
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.scratch import materialize

ACTIVITY_FEATURES = (
    "n_transactions",
    "n_valid_purchases",
    "active_days",
    "active_months",
    "tenure_days",
    "recency_days",
)
CADENCE_FEATURES = ("avg_gap_days", "burstiness")
MONETARY_FEATURES = (
    "total_net_amount",
    "avg_net_amount",
    "median_net_amount",
    "max_net_amount",
    "cv_net_amount",
)
DIVERSITY_FEATURES = (
    "n_categories",
    "n_merchants",
    "category_entropy",
    "merchant_diversity",
    "merchant_repeat_ratio",
)
GEOGRAPHY_FEATURES = (
    "primary_city",
    "primary_province",
    "primary_region_group",
    "primary_city_share",
    "n_cities",
    "n_provinces",
    "is_multi_city",
    "is_multi_province",
)
PAYMENT_PROMO_FEATURES = (
    "credit_card_share",
    "payment_profile",
    "discount_tx_share",
    "total_promo_amount",
    "avg_discount_rate_when_used",
    "is_promo_user",
    "loyalty_member",
)
QUALITY_FEATURES = (
    "failure_rate",
    "refund_rate",
    "avg_rating",
    "rating_std",
    "notes_share",
)
TIMING_FEATURES = ("weekend_share", "payday_share", "lebaran_share", "lebaran_lift")
DEVICE_FEATURES = ("os_family", "device_type", "os_version", "is_legacy_os")


def category_share_columns(settings: Settings = DEFAULTS) -> tuple[str, ...]:
    return (
        *(f"share_{slug(group)}" for group in settings.categories.groups),
        "social_share",
        "essential_share",
    )


def behaviour_columns(settings: Settings = DEFAULTS) -> tuple[str, ...]:
    spending_features = (
        MONETARY_FEATURES + DIVERSITY_FEATURES + category_share_columns(settings)
    )
    return (
        ACTIVITY_FEATURES
        + CADENCE_FEATURES
        + spending_features
        + GEOGRAPHY_FEATURES
        + PAYMENT_PROMO_FEATURES
        + QUALITY_FEATURES
        + TIMING_FEATURES
        + DEVICE_FEATURES
    )


def user_features(
    payments: DataFrame,
    columns: Iterable[str],
    settings: Settings = DEFAULTS,
    *,
    stored: bool = False,
    keep_anonymous: bool = False,
    heavy_users: Sequence[Any] | None = None,
) -> DataFrame:
    """Return one row per user with ``user_id`` and the given features. ``columns`` may also name measures.

    ``payments`` needs only the enriched columns those features depend on. Set ``stored`` to materialize a
    result that will be read more than once. ``keep_anonymous`` adds a row with a null id for payments
    without a user. ``heavy_users`` optionally supplies skewed keys precomputed by ``heavy_keys``.
    """
    feature_exprs = get_feature_exprs(columns, settings)
    measures = get_required_measures(feature_exprs, settings)
    projected = payments.selectExpr(
        "user_id", *get_required_payment_columns(measures, payments.columns)
    )
    summary = summarize_by(projected, "user_id", measures, heavy_users)

    # Defer features that depend on global aggregates until the per-user summary is materialized.
    global_aggs = get_global_aggregates(feature_exprs)
    deferred_exprs = {
        name: expr
        for name, expr in feature_exprs.items()
        if _filter_referenced(GLOBAL_AGGREGATES, {name: expr})
    }
    immediate_exprs = {
        name: expr for name, expr in feature_exprs.items() if name not in deferred_exprs
    }
    users = _select_features(
        summary,
        immediate_exprs
        | {
            name: name
            for name in _filter_referenced(
                measures.formulas, deferred_exprs | global_aggs
            )
        },
    )
    if stored or global_aggs:
        users = materialize(users, "users")
    if global_aggs:
        global_values = users.selectExpr(*global_aggs.values()).first()
        users = with_exprs(users, **dict(zip(global_aggs, map(literal, global_values))))
    if not keep_anonymous:
        users = users.filter("user_id IS NOT NULL")
    return _select_features(
        users, {name: deferred_exprs.get(name, name) for name in feature_exprs}
    )


def get_feature_exprs(columns: Iterable[str], settings: Settings) -> dict[str, str]:
    """Map each requested feature to a SQL expression over the measures and global aggregates."""
    all_exprs = {
        name: name for name in (*user_measures(settings).formulas, *GLOBAL_AGGREGATES)
    }
    for group_exprs in (
        _activity_exprs(),
        _monetary_exprs(),
        _category_exprs(settings),
        _geography_exprs(),
        _payment_promo_exprs(),
        _quality_exprs(),
        _device_exprs(),
    ):
        all_exprs |= group_exprs
    all_exprs |= _timing_exprs(settings)
    columns = list(columns)
    if unknown := [name for name in columns if name not in all_exprs]:
        raise ValueError(f"Unknown user features {unknown}")
    return {name: all_exprs[name] for name in columns}


def get_global_aggregates(exprs: Mapping[str, str]) -> dict[str, str]:
    """Return the global aggregates referenced by ``exprs``, as expressions over the per-user measures."""
    return _filter_referenced(GLOBAL_AGGREGATES, exprs)


def get_required_measures(
    columns: Iterable[str], settings: Settings = DEFAULTS
) -> Measures:
    """Return the measures required to compute the given features."""
    exprs = get_feature_exprs(columns, settings)
    exprs |= get_global_aggregates(exprs)
    all_measures = user_measures(settings)
    return Measures(
        _filter_referenced(all_measures.totals, exprs),
        _filter_referenced(all_measures.tallies, exprs),
        _filter_referenced(all_measures.medians, exprs),
    )


def get_required_payment_columns(
    measures: Measures, candidates: Iterable[str]
) -> list[str]:
    """Return the columns in ``candidates`` that the measures reference."""
    return list(_filter_referenced(dict.fromkeys(candidates), measures.formulas))


def _select_features(users: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    return users.selectExpr(
        "user_id", *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def _filter_referenced(
    definitions: Mapping[str, Any], exprs: Mapping[str, str]
) -> dict[str, Any]:
    """Return the ``definitions`` whose names appear in any of ``exprs``."""
    tokens = set(re.findall(r"\w+", " ".join(exprs.values())))
    return {
        name: definition for name, definition in definitions.items() if name in tokens
    }


def _activity_exprs() -> dict[str, str]:
    """Return activity and cadence expressions over payments of any status.

    Burstiness is (sd - mean) / (sd + mean) of the gaps between payments, with both terms scaled by the gap count.
    """
    n_gaps = "greatest(n_dated - 1, 0)"
    tenure = "bigint(datediff(last_date, first_date))"
    scaled_stddev = f"sqrt({n_gaps} * squared_gaps - pow({tenure}, 2))"
    return {
        "n_transactions": "n_payments",
        "n_valid_purchases": "n_valid",
        "active_days": "bigint(n_days)",
        "active_months": "bigint(n_months)",
        "tenure_days": tenure,
        "recency_days": "bigint(datediff(overall_last_date, last_date))",
        "n_gaps": n_gaps,
        "avg_gap_days": safe_divide(tenure, n_gaps),
        "burstiness": f"if({n_gaps} < 2, 0D, {safe_divide(f'{scaled_stddev} - {tenure}', f'{scaled_stddev} + {tenure}')})",
    }


def _monetary_exprs() -> dict[str, str]:
    """Return spend expressions, which are 0 for users without purchases.

    If a user has purchases but no parseable amounts, all features except the total are null.
    """
    return {
        "total_net_amount": "coalesce(net_sum, 0D)",
        "avg_net_amount": "if(n_valid = 0, 0D, net_mean)",
        "median_net_amount": "if(n_valid = 0, 0D, net_median)",
        "max_net_amount": "if(n_valid = 0, 0D, net_max)",
        "cv_net_amount": "if(n_valid = 0 OR net_mean = 0, 0D, net_deviation / net_mean)",
    }


def _category_exprs(settings: Settings) -> dict[str, str]:
    groups = map(slug, settings.categories.groups)
    return {
        "n_categories": "categories.n_distinct",
        "n_merchants": "merchants.n_distinct",
        "category_entropy": "categories.entropy",
        "merchant_diversity": "merchants.entropy",
        "merchant_repeat_ratio": safe_divide(
            "n_valid - merchants.n_distinct", "n_valid"
        ),
        **{
            f"share_{group}": safe_divide(f"n_group_{group}", "n_valid")
            for group in groups
        },
        "social_share": safe_divide("n_social", "n_valid"),
        "essential_share": safe_divide("n_essential", "n_valid"),
    }


def _geography_exprs() -> dict[str, str]:
    """Return geography expressions over payments of any status. Each primary location is chosen independently."""
    return {
        "primary_city": "cities.top",
        "primary_province": "provinces.top",
        "primary_region_group": "regions.top",
        "primary_city_share": "cities.top_rows / n_payments",
        "n_cities": "cities.n_distinct",
        "n_provinces": "provinces.n_distinct",
        "is_multi_city": "cities.n_distinct > 1",
        "is_multi_province": "provinces.n_distinct > 1",
    }


def _payment_promo_exprs() -> dict[str, str]:
    return {
        "credit_card_share": "n_by_card / n_payments",
        "payment_profile": """CASE n_by_card WHEN 0 THEN 'balance_only'
            WHEN n_payments THEN 'credit_card_only' ELSE 'mixed' END""",
        "discount_tx_share": safe_divide("n_discounted", "n_valid"),
        "total_promo_amount": "coalesce(promo_sum, 0D)",
        "avg_discount_rate_when_used": "if(n_discounted = 0, 0D, used_rate_mean)",
        "is_promo_user": "coalesce(promo_sum > 0, false)",
        "loyalty_member": "n_as_member > 0",
    }


def _quality_exprs() -> dict[str, str]:
    return {
        "failure_rate": "n_failed / n_payments",
        "refund_rate": safe_divide("n_completed - n_valid", "n_completed"),
        "avg_rating": "try_divide(rating_sum, n_ratings)",
        "rating_std": "if(n_ratings < 2, 0D, rating_deviation)",
        "notes_share": "n_with_notes / n_payments",
    }


def _timing_exprs(settings: Settings) -> dict[str, str]:
    """Return purchase timing expressions.

    Lift is the ratio of holiday to non-holiday daily purchases, and is infinite if all purchases fall in the holiday.
    """
    holiday_days = settings.calendar.lebaran_days
    non_holiday_days = (
        f"greatest(datediff(last_purchase, first_purchase) + 1 - {holiday_days}, 1)"
    )
    return {
        "weekend_share": safe_divide("n_on_weekend", "n_valid"),
        "payday_share": safe_divide("n_around_payday", "n_valid"),
        "lebaran_share": safe_divide("n_in_lebaran", "n_valid"),
        "lebaran_lift": f"""CASE n_in_lebaran WHEN 0 THEN 0D WHEN n_valid THEN double('inf')
            ELSE (n_in_lebaran / {holiday_days}) / ((n_valid - n_in_lebaran) / {non_holiday_days}) END""",
    }


def _device_exprs() -> dict[str, str]:
    return {
        "os_family": "systems.top",
        "device_type": "devices.top",
        "os_version": "versions.top",
        "is_legacy_os": "n_on_legacy_os > 0",
    }
