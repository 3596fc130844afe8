"""Test analysis queries, profiles and segment splits on synthetic data against hand-computed values."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pytest

from paystrata.analysis import categories, loyalty, merchants
from paystrata.analysis.queries import payment_comparison
from paystrata.dataset import Dataset
from paystrata.features.proxies import SENSITIVE_VALUES
from paystrata.operators.crosstab import crosstab
from paystrata.profiling.distributions import histogram
from paystrata.profiling.queries import geo_sample
from paystrata.profiling.sketches import amount_quantiles, distinct_reach
from paystrata.segments import profiles, splits
from tests.building import make_box, feature, make_df, payment, pending, write_tables
from tests.results import QueryResults

WEST = "Kabupaten Area 0"
EAST = "Kabupaten Area 1"
_CAFE = {
    "merchant_id": "cafe",
    "merchant_category_id": "5812",
    "geo_location": "0.5, 101.5",
}
_SHOP = {"geo_location": "0.5, 100.5"}
_PROMO = {"discount_applied": "yes", "promo_amount": "200"}
# Four purchases, one refund, one failure and two pending payments. The gross amount defaults to 1,000.
PAYMENTS = [
    payment(
        user_id="ayu",
        transaction_date="1/3/2024",
        loyalty_program="yes",
        user_agent="Android 9",
        **_SHOP,
    ),
    payment(
        user_id="ayu",
        transaction_date="10/4/2024",
        merchant_rating="5",
        **_SHOP,
        **_PROMO,
    ),
    payment(
        user_id="ayu",
        transaction_date="10/4/2024",
        is_refunded="yes",
        transaction_notes="yes",
        **_SHOP,
    ),
    pending(user_id="ayu", transaction_date="10/4/2024", **_SHOP),
    payment(
        user_id="budi",
        transaction_date="1/3/2024",
        merchant_rating="2",
        user_agent="Android 9",
        **_SHOP,
    ),
    payment(
        user_id="budi",
        transaction_date="1/3/2024",
        transaction_status="failed",
        user_agent="iPad",
        **_CAFE,
    ),
    payment(
        user_id="citra",
        transaction_date="6/5/2024",
        payment_method="credit_card",
        user_agent="iPhone",
        **_CAFE,
    )
    | {"transaction_amount": "3000"},
    pending(
        user_id="dewi", transaction_date="10/4/2024", transaction_amount="500", **_CAFE
    ),
]
LOOKUPS = {
    "admin_boundaries": [
        feature(0, [make_box(100, 0, 101, 1)]),
        feature(1, [make_box(101, 0, 102, 1)]),
    ],
    "merchant_categories": [
        ("5411", "Food", "Essentials"),
        ("5812", "Meals", "Food & Dining"),
    ],
}
# Query name -> (columns to compare, all expected rows).
EXPECTED_RESULTS = {
    "repeat_rate_by_city": (
        "city n_transactions n_users repeat_rate",
        [(WEST, 3, 2, 0.5), (EAST, 1, 1, 0)],
    ),
    "cohort_retention_by_city": ("city n_cohort retention_rate", [(WEST, 2, 0.5)]),
    "never_promo_by_city": (
        "city n_never never_promo_share",
        [(WEST, 1, 0.5), (EAST, 1, 1)],
    ),
    "repeat_city_test": ("n n_cities chi2 dof p_value", [(3, 2, 0, 1, 1)]),
    "promo_city_test": ("n n_cities chi2 significant", [(3, 2, 0, False)]),
    "category_performance": (
        "mcc_group n_transactions gmv n_users lebaran_lift is_best_selling",
        [
            ("Essentials", 3, 2800, 2, (1 / 7) / (2 / 60), True),
            ("Food & Dining", 1, 3000, 1, None, False),
        ],
    ),
    "os_performance": (
        "os_family n_users gmv failure_rate",
        [("Android", 2, 2800, 0), ("iOS", 1, 3000, 0.5)],
    ),
    "os_version_coverage": (
        "os_major n_users coverage distinct_coverage recommended_min_version highest_version_meeting_target",
        [(9, 2, 4 / 3, 1, 9, 9), (12, 2, 2 / 3, 2 / 3, 9, 9)],
    ),
    "payment_comparison": (
        "payment_method aov discount_rate refund_rate failure_rate mdr_cost total_mdr_cost",
        [
            ("balance", 2800 / 3, 1 / 3, 1 / 4, 1 / 7, 19.6, 85.6),
            ("credit_card", 3000, 0, 0, 0, 66, 85.6),
        ],
    ),
    "payment_amount_test": (
        "n1 n2 u_statistic p_value",
        [(3, 1, 0, math.erfc(1 / math.sqrt(2 * 1.125)))],
    ),
    "rating_drivers": (
        "level n mean_rating",
        [
            *[(level, 4, 3.75) for level in ("balance", "Essentials")],
            *[(level, 1, 4) for level in ("credit_card", "Food & Dining")],
            ("false", 4, 3.5),
            ("true", 1, 5),
        ],
    ),
    "refund_notes_test": (
        "n_neither n_notes_only n_refund_only n_both chi2",
        [(4, 0, 0, 1, 5 * 1.5**2 / 16)],
    ),
    "loyalty_comparison": (
        "loyalty_group n_users avg_n_transactions avg_total_net_amount",
        [("members", 1, 4, 1800), ("non_members", 3, 4 / 3, 4000 / 3)],
    ),
    "loyalty_frequency_test": ("n1 n2 u_statistic significant", [(1, 3, 3, False)]),
    "category_status_crosstab": (
        "mcc_group transaction_status_clean n expected dof chi2 p_value",
        [
            (
                group,
                status,
                n,
                total * status_total / 8,
                2,
                184 / 75,
                math.exp(-92 / 75),
            )
            for group, counts, total in (
                ("Essentials", (4, 0, 1), 5),
                ("Food & Dining", (1, 1, 1), 3),
            )
            for status, n, status_total in zip(
                ("completed", "failed", "pending"), counts, (5, 1, 2)
            )
        ],
    ),
    "daily_volume": (
        "transaction_date n_transactions holiday_lift",
        [(date(2024, 3, 1), 3, 2), (date(2024, 4, 10), 4, 2), (date(2024, 5, 6), 1, 2)],
    ),
    "co_missingness": (
        "column_name n_blank same_rows_as_status",
        [(name, 2 * (value == ""), value == "") for name, value in pending().items()],
    ),
    "blank_rate_by_dimension": (
        "level n_rows n_blank",
        [
            *[("2024-03-01", 3, 0), ("2024-04-10", 4, 2), ("2024-05-06", 1, 0)],
            *[("5411", 5, 1), ("5812", 3, 1), ("balance", 7, 2), ("credit_card", 1, 0)],
        ],
    ),
    "amount_by_status": (
        "status_group n_rows mean_amount median_amount",
        [
            ("blank", 2, 750, 750),
            ("completed", 5, 1400, 1000),
            ("failed", 1, 1000, 1000),
        ],
    ),
    "user_pending_classes": (
        "pending_class share",
        [("all_pending", 0.25), ("mixed", 0.25), ("no_pending", 0.5)],
    ),
    "raw_inconsistency_counts": (
        "n_failed failed_rating_share n_refund_on_failed n_discount_zero_promo",
        [(1, 1, 0, 0)],
    ),
    "numeric_summary": (
        "variable n p50 max_value",
        [
            ("daily_blank_share", 3, 0, 0.5),
            ("lat", 8, 0.5, 0.5),
            ("lon", 8, 100.5, 101.5),
            ("lebaran_lift", 4, 0, 34 / 7),
        ],
    ),
}


def assert_rows(table, columns, expected):
    actual = sorted(zip(*table.select(columns.split()).to_pydict().values()))
    approx_rows = [
        tuple(pytest.approx(v) if type(v) in (int, float) else v for v in row)
        for row in sorted(expected)
    ]
    assert actual == approx_rows


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    with QueryResults(
        spark,
        write_tables(
            tmp_path_factory.mktemp("few"), raw_transactions=PAYMENTS, **LOOKUPS
        ),
    ) as results:
        for name in EXPECTED_RESULTS:
            results.start(name)
        yield results


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_values(answers, name):
    assert_rows(answers[name], *EXPECTED_RESULTS[name])


def test_payment_method_without_parsable_amounts_has_null_aov_and_cost(spark, tmp_path):
    rows = [payment(), payment(payment_method="credit_card", transaction_amount="n/a")]
    comparison_df = payment_comparison(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    actual = comparison_df.select(
        "payment_method", "aov", "mdr_cost", "total_mdr_cost"
    ).collect()
    assert sorted(actual) == [("balance", 1000, 7, 7), ("credit_card", None, None, 7)]


def test_merchant_ranking_requires_twenty_buyers_and_breaks_ties_by_lowest_id(spark):
    leaders = [(f"top{n:02d}", 40, 39 - n, 100, 10) for n in range(14)]
    others = [
        ("tie-b", 20, 10, 10, 10),
        ("tie-a", 40, 20, 100, 0),
        ("small", 19, 19, 50, 50),
        (None, 50, 50, 100, 0),
    ]
    schema = "merchant_id string, n_users bigint, n_repeat_users bigint, n_transactions bigint, n_discounted bigint"
    totals_df = make_df(spark, schema, leaders + others)
    expected_ranking = [*((n + 1, f"top{n:02d}") for n in range(14)), (15, "tie-a")]
    assert_rows(
        merchants.top_repeat_merchants(totals_df).toArrow(),
        "merchant_rank merchant_id",
        expected_ranking,
    )

    sources_df = merchants.promo_sources(totals_df, 0.1)
    assert_rows(
        sources_df.filter("promo_source = 'merchant_funded'").toArrow(),
        "merchant_id p_value",
        [("tie-b", 1e-10)],
    )
    expected_summary = [
        ("merchant_funded", 1, 1),
        ("platform_baseline", 15, 140 / 1500),
    ]
    assert_rows(
        merchants.promo_source_summary(sources_df).toArrow(),
        "promo_source n_merchants discount_rate",
        expected_summary,
    )


@pytest.mark.parametrize(
    ("first_day", "lift"), [("4/4/2024", None), ("3/4/2024", 1 / 7)]
)
def test_holiday_lift_requires_date_range_over_seven_days(
    spark, tmp_path, first_day, lift
):
    rows = [payment(transaction_date=day) for day in (first_day, "10/4/2024")]
    input_dir = write_tables(tmp_path, raw_transactions=rows, **LOOKUPS)
    payments_df = Dataset.in_folder(spark, input_dir).payments(categories=True)
    assert_rows(
        categories.category_performance(payments_df).toArrow(),
        "lebaran_lift",
        [(lift,)],
    )


@pytest.mark.parametrize(
    ("n_idle", "wanted"),
    [
        (4, []),
        (5, [("iOS", 1, 1)]),
        (25, [("Android", 1, 0.5), ("iOS", 1, 0.5)]),
        (44, [("Android", 2, 2 / 3), ("iOS", 1, 1 / 3)]),
    ],
)
def test_top_decile_breaks_cutoff_ties_by_lowest_user_id(spark, n_idle, wanted):
    active = [
        ("z", 9, "iOS"),
        ("d", 5, "Unknown"),
        ("c", 5, "Android"),
        ("b", 5, "Android"),
        ("a", 5, None),
    ]
    idle = [(f"idle{n}", 1, "Unknown") for n in range(n_idle)]
    users_df = make_df(
        spark, "user_id string, n_transactions bigint, os_family string", active + idle
    )
    assert_rows(
        loyalty.top_decile_devices(users_df).toArrow(),
        "os_family n_users share",
        wanted,
    )


def test_proxy_overrepresentation_threshold_is_inclusive(spark):
    other_exprs = (
        f"'no_signal' AS {name}"
        for name in set(SENSITIVE_VALUES.values()) - {"gender_lean_signal"}
    )
    gender_lean_expr = """CASE WHEN id % 100 < if(id < 100, 13, 7) THEN 'female_lean'
        WHEN id % 100 > if(id < 100, 67, 81) THEN 'male_lean' END AS gender_lean_signal"""
    users_df = spark.range(200).selectExpr(
        "id DIV 100 AS segment_id",
        "'any' AS segment_label",
        gender_lean_expr,
        *other_exprs,
    )
    assert_rows(
        profiles.overrepresented_proxies(users_df).toArrow(),
        "segment_id proxy_value factor",
        [(0, "female_lean", 1.3)],
    )


def test_splits_by_segment(spark):
    schema = "user_id string, segment_id bigint, segment_label string, loyalty_member boolean, n_valid_purchases bigint"
    users_df = make_df(
        spark,
        schema,
        [
            ("a", 0, "Big", True, 3),
            ("b", 1, "Big", False, 0),
            ("c", 2, "Small", False, 1),
        ],
    )
    expected_mix = [
        ("members", "Big", 1),
        ("non_members", "Big", 0.5),
        ("non_members", "Small", 0.5),
    ]
    assert_rows(
        splits.compute_mix_by_loyalty(users_df).toArrow(),
        "loyalty_group segment_label share",
        expected_mix,
    )
    expected_counts = [("Big", 0, 0.5), ("Big", 3, 0.5), ("Small", 1, 1)]
    assert_rows(
        splits.compute_purchase_distribution(users_df).toArrow(),
        "segment_label n_valid_purchases share",
        expected_counts,
    )
    classes_df = make_df(
        spark,
        "user_id string, pending_class string",
        zip("abc", ["mixed", "all_pending", "no_pending"]),
    )
    overlap = splits.compute_pending_overlap(users_df, classes_df).toArrow()
    assert_rows(
        overlap, "segment_label all_pending_share", [("Big", 0.5), ("Small", 0)]
    )

    payment_rows = [("a", group, True) for group in ("Travel", "Home", "Retail")]
    payment_rows += [("b", "Travel", False), (None, "Home", True)]
    payments_df = make_df(
        spark,
        "user_id string, mcc_group string, is_valid_purchase boolean",
        payment_rows,
    )
    expected_top = [("Big", 1, "Home", 1 / 3), ("Big", 2, "Retail", 1 / 3)]
    assert_rows(
        splits.get_top_categories(payments_df, users_df).toArrow(),
        "segment_label group_rank mcc_group share",
        expected_top,
    )

    metrics_df = users_df.filter("segment_label = 'Big'").selectExpr(
        "segment_label",
        "n_valid_purchases AS n_valid",
        "named_struct('n_distinct', n_valid * 2 DIV 3, 'n_repeated', n_valid DIV 3) AS buying_cities",
        *(
            "n_valid DIV 3 AS n_discounted",
            "n_valid AS n_valid_by_card",
            "loyalty_member AS is_legacy_os",
        ),
        *("2 AS n_ratings", "6D + n_valid AS rating_sum"),
    )
    rates = {
        "repeat_rate": (2, 0.5),
        "discount_rate": (3, 1 / 3),
        "card_share": (3, 1),
        "legacy_share": (2, 0.5),
    }
    rates |= {"never_promo_share": (1, 0), "mean_rating": (4, 3.75)}
    expected_rates = [(name, *rate) for name, rate in rates.items()]
    assert_rows(
        splits.segment_rates(metrics_df).toArrow(), "metric n value", expected_rates
    )


def test_crosstab_applies_yates_correction_and_handles_degenerate_tables(spark):
    pairs = [*[("x", True)] * 10, *[("y", False)] * 10, (None, True), ("z", None)]
    df = make_df(spark, "kind string, flag boolean", pairs)
    expected = [(n, n / 10, 16.2, 0.9) for n in (0, 0, 10, 10)]
    assert_rows(
        crosstab(df, "kind", "flag").toArrow(), "n row_share chi2 cramers_v", expected
    )
    single_cell = crosstab(df.filter("flag"), "kind", "flag").toArrow()
    assert_rows(single_cell, "n dof chi2 p_value cramers_v", [(10, 0, 0, 1, None)])
    assert crosstab(df.limit(0), "kind", "flag").collect() == []


def test_histogram_bins_include_lower_edge_and_last_bin_includes_max(spark):
    df = make_df(
        spark,
        "spend double",
        [(value,) for value in (0.0, 1.9, 2.0, 8.0, None, math.inf)],
    )
    expected = [(1, 0, 2, 2), (2, 2, 4, 1), (3, 4, 6, 0), (4, 6, 8, 1)]
    assert_rows(
        histogram(df, "spend", n_bins=4).toArrow(),
        "bin_no bin_low bin_high n_rows",
        expected,
    )


def test_distinct_reach_subtotals_count_buyer_once_across_months(spark):
    schema = "year_month string, user_id string, is_valid_purchase boolean, mcc_group string, merchant_id string"
    rows = [
        ("2024-03", "ayu", True),
        ("2024-03", "budi", True),
        (None, "ayu", True),
        (None, "citra", False),
    ]
    reach_df = distinct_reach(
        make_df(spark, schema, [(*row, "Home", "shop") for row in rows])
    )
    counts_by_month = {"2024-03": (2, 2, 1), "unknown": (1, 1, 1), "all": (3, 2, 1)}
    expected = [
        (month, group, *counts)
        for month, counts in counts_by_month.items()
        for group in ("Home", "all")
    ]
    assert Counter(reach_df.collect()) == Counter(expected)


def test_amount_quantiles_use_nearest_rank(spark):
    rows = [
        ("completed", "Home", amount) for amount in (10.0, 20.0, 30.0, 40.0, None)
    ] + [("completed", "Travel", 5.0)]
    payments_df = make_df(
        spark,
        "transaction_status_clean string, mcc_group string, transaction_amount double",
        rows,
    )
    quantiles_by_group = {
        ("Home", 4): (10, 20, 30, 40, 40),
        ("Travel", 1): (5,) * 5,
        ("all", 5): (10, 20, 30, 40, 40),
    }
    expected = [
        ("completed", group, percentile, n, amount)
        for (group, n), amounts in quantiles_by_group.items()
        for percentile, amount in zip((25, 50, 75, 90, 99), amounts)
    ]
    assert Counter(amount_quantiles(payments_df).collect()) == Counter(expected)


def test_geo_sample_of_large_table_is_unbiased_and_independent_of_row_order(
    spark, tmp_path
):
    rows = [
        payment(
            transaction_id=f"t{n}", **(_SHOP if n % 4 else {"geo_location": "5, 120"})
        )
        for n in range(40_000)
    ]
    rows += [payment(transaction_id="resent", **_CAFE)] * 20_000 + [
        payment(geo_location="")
    ] * 1_000
    sample, reversed_sample = (
        Counter(
            geo_sample(
                spark,
                write_tables(tmp_path / name, raw_transactions=input_rows, **LOOKUPS),
            ).collect()
        )
        for name, input_rows in (("forward", rows), ("backward", rows[::-1]))
    )
    assert (
        sample == reversed_sample
        and sample.total() == 20_000
        and sample.most_common(2)[1][1] == 1
    )
    city_counts = Counter(row[-1] for row in sample.elements())
    assert [city_counts[city] / 20_000 for city in (WEST, EAST, None)] == pytest.approx(
        [1 / 2, 1 / 3, 1 / 6], abs=0.02
    )
