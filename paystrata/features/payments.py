"""Payment-level features: category, net amount, validity and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.cleaning.clean import CLEAN_COLUMNS
from paystrata.functions import calendar
from paystrata.functions.sql import with_exprs, is_in
from paystrata.operators.skew import lookup_join
from paystrata.settings import DEFAULTS, Settings

PAYMENT_FEATURES = (
    "mcc_description",
    "mcc_group",
    "info_mcc_non_standard",
    "net_amount",
    "discount_rate",
    "is_valid_purchase",
    "is_discount_clean",
    "year_month",
    "week",
    "day_of_week",
    "is_weekend",
    "is_payday_window",
    "is_lebaran_period",
)
ENRICHED_COLUMNS = CLEAN_COLUMNS + PAYMENT_FEATURES


def add_categories(
    payments: DataFrame, merchant_categories: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the merchant category description and group. The join key is a string, so 05411 does not match 5411."""
    mcc_lookup = merchant_categories.selectExpr(
        "merchant_category_id", "description AS mcc_description", "mcc_group"
    )
    return with_exprs(
        lookup_join(payments, mcc_lookup, "merchant_category_id"),
        mcc_description="coalesce(mcc_description, 'Unknown')",
        mcc_group="coalesce(mcc_group, 'Other')",
        info_mcc_non_standard=is_in(
            "merchant_category_id", settings.categories.non_standard
        ),
    )


def add_purchase_features(
    payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the amount, validity and calendar features to standardized payments.

    The recorded amount is gross, so ``net_amount`` subtracts the promo and may be negative. A valid
    purchase is a completed payment that was not refunded; most analyses count only those.
    """
    date_column = "transaction_date"
    return with_exprs(
        payments,
        net_amount="transaction_amount - coalesce(promo_amount, 0)",
        discount_rate="if(transaction_amount > 0, promo_amount / transaction_amount, NULL)",
        is_valid_purchase="is_completed AND NOT is_refunded <=> true",
        is_discount_clean="if(discount_applied, coalesce(promo_amount, 0) != 0, discount_applied)",
        year_month=calendar.year_month(date_column),
        week=f"weekofyear({date_column})",
        day_of_week=calendar.day_name(date_column),
        is_weekend=calendar.on_weekend(date_column),
        is_payday_window=calendar.is_payday_period(date_column, settings.calendar),
        is_lebaran_period=calendar.is_lebaran(date_column, settings.calendar),
    )


def enrich(
    clean_payments: DataFrame,
    merchant_categories: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich cleaned payments, returning ``ENRICHED_COLUMNS`` with one row per input row."""
    categorized = add_categories(clean_payments, merchant_categories, settings)
    return add_purchase_features(categorized, settings).selectExpr(*ENRICHED_COLUMNS)
