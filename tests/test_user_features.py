"""Tests for user features, trait scores and proxies against hand-calculated expected values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paystrata.dataset import Dataset
from paystrata.features import behaviour, proxies, traits
from tests.building import make_df, index_by_key, payment, pending, write_tables
from tests.results import get_executed_plan

_HOME, _TOWN = "0, 100", "5, 100"
_MONDAY = "11/03/2024"
_SATURDAY = "16/03/2024"
_PAYDAY = "25/03/2024"


def make_purchases(user, n=1, **overrides):
    return [
        payment(
            **{
                "user_id": user,
                "geo_location": _HOME,
                "transaction_date": _MONDAY,
                **overrides,
            }
        )
    ] * n


PAYMENTS = [
    *(
        row
        for day in (4, 6, 8, 10)
        for row in make_purchases(
            "regular", transaction_date=f"{day}/3/2024", merchant_id=f"m{day}"
        )
    ),
    *make_purchases("bursty", 4, transaction_date="4/3/2024"),
    *make_purchases("bursty", 2, transaction_date="14/3/2024", merchant_id=""),
    *make_purchases(
        "once",
        transaction_date="8/4/2024",
        transaction_amount="300",
        discount_applied="yes",
        promo_amount="60",
    ),
    *make_purchases(
        "unreadable",
        transaction_amount="5d",
        transaction_date="",
        discount_applied="yes",
        geo_location="",
    ),
    *make_purchases("cancels", transaction_amount="50"),
    *make_purchases("cancels", transaction_amount="-50", geo_location=_TOWN),
    pending(user_id="waiting", user_agent="Android 9"),
    pending(user_id="waiting", user_agent="Android 10", geo_location=_TOWN),
    *make_purchases(
        "parent",
        2,
        merchant_category_id="8211",
        loyalty_program="yes",
        transaction_date=_PAYDAY,
    ),
    *make_purchases(
        "parent",
        3,
        merchant_category_id="8220",
        payment_method="credit_card",
        transaction_amount="9000",
    ),
    *make_purchases(
        "commuter", 5, transaction_date=_SATURDAY, merchant_category_id="5541"
    ),
    *make_purchases("commuter", 3, geo_location=_TOWN),
    *make_purchases("stylish", merchant_category_id="7230"),
    *make_purchases("", 2, transaction_date="30/4/2024"),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("users"),
        raw_transactions=PAYMENTS,
        city_centroids=[
            (0, "Home", "South", "Kota", 0.0, 100.0),
            (1, "Town", "North", "Kota", 5.0, 100.0),
        ],
        merchant_categories=[
            ("5411", "Food", "Essentials"),
            ("5541", None, "Unlisted group"),
        ],
    )
    return Dataset.in_folder(spark, data_dir)


@pytest.fixture(scope="module")
def users(data):
    return index_by_key(
        proxies.add_proxies(
            data.users(behaviour.behaviour_columns() + proxies.PROXY_INPUTS)
        )
    )


@pytest.mark.parametrize(
    ("user", "wanted"),
    {
        "regular": {
            "avg_gap_days": 2,
            "burstiness": -1,
            "merchant_diversity": math.log(4),
            "category_entropy": 0,
        },
        "bursty": {
            "burstiness": 1 / 3,
            "active_days": 2,
            "n_merchants": 1,
            "merchant_repeat_ratio": 5 / 6,
        },
        "once": {
            "cv_net_amount": None,
            "lebaran_lift": math.inf,
            "recency_days": 22,
            "avg_discount_rate_when_used": 0.2,
        },
        "unreadable": {
            **dict.fromkeys(
                [
                    "avg_net_amount",
                    "median_net_amount",
                    "avg_discount_rate_when_used",
                    "spend_percentile",
                ]
            ),
            **dict.fromkeys(
                [
                    "tenure_days",
                    "recency_days",
                    "primary_city",
                    "work_location_estimate",
                ]
            ),
            **dict.fromkeys(
                [
                    "total_net_amount",
                    "active_months",
                    "primary_city_share",
                    "lebaran_lift",
                ],
                0,
            ),
        },
        "cancels": {
            "cv_net_amount": 0,
            "primary_city": "Home",
            "primary_province": "North",
            "income_proxy_tier": "low",
        },
        "waiting": {
            "max_net_amount": 0,
            "avg_rating": None,
            "os_version": "10",
            "work_location_confidence": "none",
        },
        "parent": {
            "age_bracket_estimate": "25-45 (parent-leaning)",
            "education_signal": "likely_in_tertiary_education",
            "working_status_estimate": "likely_employed_regular_income",
            "marital_family_proxy": "family_proxy_likely",
            "income_proxy_tier": "high",
            "share_other": 1,
        },
        "commuter": {
            "home_city_confidence": "medium",
            "work_location_estimate": "Town",
            "work_location_confidence": "high",
            "gender_lean_signal": "male_lean",
            "gender_lean_confidence": "high",
            "working_status_estimate": "irregular_or_unknown",
            "share_essentials": 3 / 8,
            "share_other": 0,
        },
        "stylish": {
            "gender_lean_signal": "female_lean",
            "gender_lean_confidence": "none",
            "rating_std": 0,
        },
    }.items(),
)
def test_user_features_match_expected_values(users, user, wanted):
    assert {name: users[user][name] for name in wanted} == pytest.approx(wanted)


def test_excludes_payments_with_missing_user_id(users):
    assert len(users) == 9 and None not in users


def test_features_prune_columns_and_shuffle_once(data):
    plan = get_executed_plan(data.users(["n_merchants"]))
    assert (
        "ReadSchema: struct<user_id:string,merchant_id:string,transaction_status:string,is_refunded:string>"
        in plan
    )
    assert (
        get_executed_plan(
            data.users(
                behaviour.MONETARY_FEATURES
                + behaviour.DIVERSITY_FEATURES
                + behaviour.DEVICE_FEATURES
            )
        ).count("Exchange")
        == 1
    )


def test_rejects_unknown_feature(data):
    with pytest.raises(ValueError, match="shoe_size"):
        data.users(["shoe_size"])


def test_count_equal_to_threshold_gets_lower_confidence(spark):
    base_row = dict.fromkeys(proxies.SIGNAL_INPUTS, 0) | {
        "n_valid": 98,
        "overall_n_valid": 49 * 10**12,
    }
    rows = [
        base_row | {"n_student": n, "overall_n_student": 10**12}
        for n in (0, 3, 4, 6, 7)
    ]
    result_df = proxies.add_category_signals(
        make_df(spark, ", ".join(f"{name} bigint" for name in base_row), rows)
    )
    assert [row.student_signal_confidence for row in result_df.collect()] == [
        "none",
        "low",
        "medium",
        "medium",
        "high",
    ]


def test_trait_reliability_distinguishes_correlated_uncorrelated_and_constant_indicators(
    spark,
):
    rng = np.random.default_rng(5)
    latent = rng.normal(size=400)
    values = {name: rng.normal(size=400) for name in traits.INDICATORS}
    values |= {
        name: sign * latent + values[name] / 20
        for name, sign in traits.TRAITS["conscientiousness"].items()
    }
    values |= {
        name: np.full(400, 0.1) for name in (*traits.TRAITS["neuroticism"], "n_cities")
    }
    values |= {"social_share": latent, "weekend_share": -3 * latent}
    indicators_df = make_df(
        spark, ", ".join(f"{name} double" for name in values), zip(*values.values())
    )
    reliability = index_by_key(traits.trait_reliability(indicators_df), "trait")

    assert [trait for trait, row in reliability.items() if row["reliable"]] == [
        "conscientiousness"
    ]
    assert (
        reliability["conscientiousness"]["cronbach_alpha"]
        > 0.9
        > 0.3
        > reliability["openness"]["cronbach_alpha"]
    )
    correlations = np.corrcoef([values[name] for name in traits.TRAITS["openness"]])[
        np.triu_indices(3, 1)
    ]
    assert reliability["openness"]["mean_correlation"] == pytest.approx(
        correlations.mean()
    )
    for trait in ("neuroticism", "extraversion"):
        assert (
            reliability[trait]["cronbach_alpha"],
            reliability[trait]["mean_correlation"],
        ) == (None, None)
