"""Tests for report metrics derived from shared, materialized counts."""

from __future__ import annotations

from paystrata.analysis import categories, cities
from paystrata.cleaning.standardize import standardize
from paystrata.features.payments import add_purchase_features
from paystrata.functions.sql import with_exprs
from paystrata.sources.scratch import materialize
from tests.building import index_by_key, payment, raw
from tests.results import get_executed_plan


def make_payments(spark):
    rows = [
        payment(),
        payment(transaction_date="12/04/2024"),
        payment(user_id=None),
        payment(merchant_id=None),
    ]
    rows += [
        payment(
            user_id="budi",
            merchant_id="kiosk",
            transaction_date="1/5/2024",
            discount_applied="yes",
        )
    ]
    return with_exprs(
        add_purchase_features(standardize(raw(spark, *rows))),
        mcc_group="merchant_id",
        city="merchant_id",
    )


def test_category_performance_reuses_materialized_buyer_counts(spark):
    payments = materialize(make_payments(spark), "payments")
    purchase_counts = materialize(
        categories.count_purchases_by_buyer(payments), "bought"
    )
    performance = categories.category_performance(payments, bought=purchase_counts)
    assert "distinct" not in get_executed_plan(performance).lower()
    actual = index_by_key(performance, "mcc_group")
    assert actual == index_by_key(
        categories.category_performance(payments), "mcc_group"
    )
    assert {group: row["n_users"] for group, row in actual.items()} == {
        "shop": 1,
        "kiosk": 1,
        None: 1,
    }


def test_retention_and_promo_use_share_buyer_aggregates(spark):
    totals = materialize(
        cities.aggregate_buyers_by_city(
            cities.aggregate_city_visits(make_payments(spark))
        ),
        "buyers",
    )
    assert cities.compare_cohorts(totals).collect() == [("shop", 1, 1, 1.0)]
    assert sorted(cities.compare_promo_use(totals).collect()) == [
        ("kiosk", 1, 0, 0.0),
        ("shop", 1, 1, 1.0),
    ]
