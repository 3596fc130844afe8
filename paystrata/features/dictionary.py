"""Data dictionary for the user feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.features.measures import slug
from paystrata.features.traits import TRAITS
from paystrata.functions.sql import literal, safe_divide, stack_rows
from paystrata.settings import DEFAULTS, SIGNAL_NAMES, Settings
from paystrata.sources.storage import OutputStore

DICTIONARY_SCHEMA = "feature_name string, feature_group string, description string, dtype string, missing_share double"

_DESCRIPTIONS = {
    "identity": {"user_id": "The payer's id, trimmed and case-sensitive."},
    "activity": {
        "n_transactions": "How many payments the user made, whatever their status.",
        "n_valid_purchases": "How many of them were purchases: completed and not refunded.",
        "active_days": "On how many different days the user paid.",
        "active_months": "In how many different calendar months the user paid.",
        "tenure_days": "Days from the user's earliest payment to their latest.",
        "recency_days": "Days from the user's latest payment to the latest payment of anyone.",
        "avg_gap_days": "The mean wait in days from one payment to the next.",
        "burstiness": "From -1 for evenly spaced payments to near 1 for payments that come in bursts.",
    },
    "value": {
        "total_net_amount": "What the user spent on purchases after promos.",
        "avg_net_amount": "The mean purchase after promos; 0 without purchases.",
        "median_net_amount": "The middle purchase after promos; 0 without purchases.",
        "max_net_amount": "The largest purchase after promos; 0 without purchases.",
        "cv_net_amount": "The standard deviation of purchases relative to their mean; null with just one.",
    },
    "category": {
        "n_categories": "How many different category codes the user bought from.",
        "n_merchants": "How many different merchants the user bought from.",
        "category_entropy": "How evenly purchases spread over category codes, in nats.",
        "merchant_diversity": "How evenly purchases spread over merchants, in nats.",
        "merchant_repeat_ratio": "The fraction of purchases that were not the first at a merchant.",
        "social_share": "The fraction of purchases for eating or playing out.",
        "essential_share": "The fraction of purchases for groceries and medicine.",
    },
    "geography": {
        "primary_city": "The city or regency with most of the user's payments.",
        "primary_province": "The province with most of the user's payments.",
        "primary_region_group": "The region group with most of the user's payments.",
        "primary_city_share": "The fraction of all payments, unlocated ones included, made in the primary city.",
        "n_cities": "In how many cities or regencies the user paid.",
        "n_provinces": "In how many provinces the user paid.",
        "is_multi_city": "True if the user paid in two or more cities.",
        "is_multi_province": "True if the user paid in two or more provinces.",
    },
    "payment": {
        "credit_card_share": "The fraction of all payments made by credit card.",
        "payment_profile": "Whether the card is used never (balance_only), always (credit_card_only) or at times.",
        "discount_tx_share": "The fraction of purchases marked as discounted.",
        "total_promo_amount": "The promo money on all of the user's purchases.",
        "avg_discount_rate_when_used": "The mean promo as a fraction of the price, over discounted purchases.",
        "is_promo_user": "True if the user's promo money adds up to more than nothing.",
        "loyalty_member": "True if the user paid as a loyalty member at least once.",
    },
    "quality": {
        "failure_rate": "The fraction of all payments that failed.",
        "refund_rate": "The fraction of completed payments that were refunded.",
        "avg_rating": "The mean rating the user gave on completed payments; null without any.",
        "rating_std": "The standard deviation of those ratings; 0 with fewer than two.",
        "notes_share": "The fraction of all payments with a note attached.",
    },
    "time": {
        "weekend_share": "The fraction of purchases on a Saturday or Sunday.",
        "payday_share": "The fraction of purchases on the days around payday.",
        "lebaran_share": "The fraction of purchases in the Lebaran holiday week.",
        "lebaran_lift": "Daily purchases in the holiday week over those outside it; infinite with none outside.",
    },
    "device": {
        "os_family": "The operating system the user pays with most.",
        "device_type": "The kind of device the user pays with most.",
        "os_version": "The system version the user pays with most.",
        "is_legacy_os": "True if the user ever paid from an outdated Android version.",
    },
    "demographics": {
        "home_city_estimate": "A guess at where the user lives: their primary city.",
        "home_city_confidence": "How strongly that city dominates the user's payments.",
        "work_location_estimate": "A guess at where the user works: where they buy most on weekdays.",
        "work_location_confidence": "How strongly a city other than home dominates weekday purchases.",
        "income_proxy_tier": "A guess at income from card use and the percentile of average spend.",
        "gender_lean_signal": "A lean based on retail stereotypes; not a statement about identity.",
        "gender_lean_confidence": "How strong the lean is, given the purchases that support it.",
        "age_bracket_estimate": "A guess at age from school and university payments.",
        "age_bracket_confidence": "The confidence of the signal that decided the age guess.",
        "education_signal": "Whether university payments suggest that the user is studying.",
        "education_confidence": "The confidence of the student signal.",
        "working_status_estimate": "Whether buying around payday and on weekdays suggests a salary.",
        "working_status_confidence": "At best low, as payments say nothing direct about employment.",
        "marital_family_proxy": "Whether school payments, membership and a settled city suggest a family.",
        "marital_family_confidence": "At best low, as payments say nothing direct about family.",
    },
}


def feature_dictionary(users: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per column of ``users`` with its feature group, description, data type and null rate."""
    feature_docs = _build_feature_docs(settings)
    entries = [
        (
            literal(name),
            *map(literal, feature_docs.get(name, ("other", "Not documented."))),
            literal(dtype),
            str(position),
        )
        for position, (name, dtype) in enumerate(users.dtypes)
    ]
    non_null_counts = ", ".join(f"count(`{name}`)" for name in users.columns)
    counts = users.selectExpr(
        "count(*) AS n_users", f"array({non_null_counts}) AS n_filled"
    )
    columns = ("feature_name", "feature_group", "description", "dtype")
    return counts.selectExpr(
        "*", stack_rows([*columns, "position"], entries)
    ).selectExpr(
        *columns,
        f"{safe_divide('n_users - n_filled[position]', 'n_users')} AS missing_share",
    )


def publish(
    store: OutputStore, name: str, users: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Write the data dictionary for ``users`` as uncompressed CSV so it can be opened in a spreadsheet."""
    store.write_csv(name, feature_dictionary(users, settings), compression="none")


def _build_feature_docs(settings: Settings) -> dict[str, tuple[str, str]]:
    entries = {
        name: (group, description)
        for group, descriptions in _DESCRIPTIONS.items()
        for name, description in descriptions.items()
    }
    for group in settings.categories.groups:
        entries[f"share_{slug(group)}"] = (
            "category",
            f"The fraction of purchases in the {group} group.",
        )
    for trait, indicators in TRAITS.items():
        entries[f"{trait}_raw"] = (
            "personality",
            f"A heuristic for {trait}, from {', '.join(indicators)}.",
        )
        entries[f"{trait}_score"] = (
            "personality",
            f"Where {trait}_raw ranks among all users, up to 100.",
        )
    for signal in SIGNAL_NAMES:
        codes = ", ".join(getattr(settings.proxies.signals, signal))
        entries[f"{signal}_signal_count"] = (
            "demographics",
            f"How many purchases had a category code of {codes}.",
        )
        entries[f"{signal}_signal_confidence"] = (
            "demographics",
            f"How far {signal}_signal_count exceeds chance.",
        )
    return entries
