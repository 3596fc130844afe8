"""Per-user aggregate measures. Every user feature is a SQL expression over these measures."""

from __future__ import annotations

import re

from paystrata.functions.sql import literal, is_in
from paystrata.operators.summaries import Measures
from paystrata.settings import SIGNAL_NAMES, Settings

# Table-wide aggregates of the per-user measures, including payments with a null user_id.
GLOBAL_AGGREGATES = {
    "overall_last_date": "max(last_date)",
    "overall_n_valid": "sum(n_valid)",
    **{f"overall_n_{signal}": f"sum(n_{signal})" for signal in SIGNAL_NAMES},
}


def slug(group: str) -> str:
    """Convert a category group to snake_case for use in column names: Food & Dining becomes food_dining."""
    return "_".join(re.findall(r"[a-z0-9]+", group.lower()))


def user_measures(settings: Settings) -> Measures:
    """Return all per-user measures, defined over the columns of the enriched table.

    Only days and months are collected into per-user sets, so set size is bounded by the date range. Same-day
    payments have a gap of 0, so the distinct days and the count of dated payments determine all gaps.
    """
    net_amount = _if_valid("net_amount")
    rating = "if(is_completed, merchant_rating, NULL)"
    categories = settings.categories
    proxies = settings.proxies
    code_sets = {
        "social": categories.social,
        "essential": categories.essential,
        "female_lean": proxies.female_lean_codes,
        "male_lean": proxies.male_lean_codes,
        **{signal: getattr(proxies.signals, signal) for signal in SIGNAL_NAMES},
    }
    agg_exprs = {
        "n_payments": "count(*)",
        "n_valid": "count_if(is_valid_purchase)",
        "n_completed": "count_if(is_completed)",
        "n_failed": "count_if(is_failed)",
        "n_with_notes": "count_if(transaction_notes)",
        "n_as_member": "count_if(loyalty_program)",
        "n_on_legacy_os": "count_if(info_legacy_os)",
        "n_by_card": "count_if(payment_method = 'credit_card')",
        "n_valid_by_card": _count_valid("payment_method = 'credit_card'"),
        "n_dated": "count(transaction_date)",
        "first_date": "min(transaction_date)",
        "last_date": "max(transaction_date)",
        "n_days": "size(collect_set(transaction_date))",
        "n_months": "size(collect_set(trunc(transaction_date, 'MONTH')))",
        "squared_gaps": """aggregate(
            sort_array(collect_set(transaction_date)),
            named_struct('day', min(transaction_date), 'total', 0D),
            (seen, day) -> named_struct('day', day, 'total', seen.total + pow(datediff(day, seen.day), 2)),
            seen -> seen.total)""",
        "net_sum": f"sum({net_amount})",
        "net_mean": f"avg({net_amount})",
        "net_max": f"max({net_amount})",
        "net_deviation": f"stddev_samp({net_amount})",
        "n_discounted": _count_valid("discount_applied"),
        "promo_sum": f"sum({_if_valid('promo_amount')})",
        "used_rate_mean": "avg(if(is_valid_purchase AND discount_applied, discount_rate, NULL))",
        "n_ratings": f"count({rating})",
        "rating_sum": f"sum({rating})",
        "rating_deviation": f"stddev_samp({rating})",
        "n_on_weekend": _count_valid("is_weekend"),
        "n_around_payday": _count_valid("is_payday_window"),
        "n_in_lebaran": _count_valid("is_lebaran_period"),
        "first_purchase": f"min({_if_valid('transaction_date')})",
        "last_purchase": f"max({_if_valid('transaction_date')})",
        **{
            f"n_{name}": _count_valid(is_in("merchant_category_id", codes))
            for name, codes in code_sets.items()
        },
        **{
            f"n_group_{slug(name)}": _count_valid(f"mcc_group = {literal(name)}")
            for name in categories.groups
        },
    }
    frequency_exprs = {
        "categories": _if_valid("merchant_category_id"),
        "merchants": _if_valid("merchant_id"),
        "cities": "city",
        "provinces": "province",
        "regions": "region_group",
        "buying_cities": _if_valid("city"),
        "weekday_cities": "if(is_valid_purchase AND NOT is_weekend, city, NULL)",
        "systems": "os_family",
        "devices": "device_type",
        "versions": "os_version",
    }
    return Measures(agg_exprs, frequency_exprs, medians={"net_median": net_amount})


def _if_valid(column: str) -> str:
    return f"if(is_valid_purchase, {column}, NULL)"


def _count_valid(condition: str) -> str:
    return f"count_if(is_valid_purchase AND {condition})"
