"""Tests for every query against its reference SQL, or a brute-force implementation where SQL cannot express it."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from paystrata import statements
from paystrata.dataset import Dataset
from paystrata.features.behaviour import behaviour_columns, user_features
from paystrata.sources.schemas import EXPORT_COLUMNS, PAYMENT_TYPES
from tests.brute_force import split_csv_line
from tests.comparing import Expected, assert_same_records, assert_same_rows
from tests.results import QUERIES


@pytest.mark.parametrize(
    "query", [name for name in QUERIES if name in statements.names()]
)
def test_query_matches_reference_sql(query, results, expected):
    assert_same_rows(results[query], expected[query])


@pytest.mark.parametrize("query", QUERIES)
def test_query_plan_has_no_cross_join_or_row_at_a_time_udf(query, results):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in results.plan(query)


def test_sql_statement_is_self_contained(data_dir, expected):
    assert_same_rows(
        Expected(data_dir).query(statements.build_statement("segment_rates")),
        expected["segment_rates"],
    )


def test_ingest_matches_reference_csv_parser(results, expected):
    expected_rows = []
    for line in expected.query("FROM export_lines WHERE line_no > 1").to_pylist():
        text = line["line_text"].removesuffix("\r")
        if text.strip(" "):
            fields = split_csv_line(text)
            status = (
                "rejected"
                if fields is None or len(fields) > 17
                else "ok" if len(fields) == 17 else "short"
            )
            values = dict.fromkeys(EXPORT_COLUMNS) | dict(
                zip(EXPORT_COLUMNS, [] if status == "rejected" else fields)
            )
            expected_rows.append(
                {
                    "line_id": line["line_id"],
                    "file_name": line["file_name"],
                    "line_status": status,
                    **values,
                }
            )
    assert_same_records(results["ingest_csv_exports"].to_pylist(), expected_rows)


def test_feature_dictionary_documents_and_profiles_every_user_column(results, expected):
    users = expected["build_user_features"]
    entries = results["feature_dictionary"].to_pylist()
    assert {entry["feature_name"]: entry["missing_share"] for entry in entries} == {
        name: users[name].null_count / users.num_rows for name in users.column_names
    }
    assert Counter(entry["feature_group"] for entry in entries) == {
        "identity": 1,
        "activity": 8,
        "value": 5,
        "category": 19,
        "geography": 8,
        "payment": 7,
        "quality": 5,
        "time": 4,
        "device": 4,
        "personality": 10,
        "demographics": 27,
    }
    assert {entry["dtype"] for entry in entries} == {
        "string",
        "bigint",
        "double",
        "boolean",
    }
    assert all(entry["description"] for entry in entries)


def test_histogram_matches_numpy(results, expected):
    counts, edges = np.histogram(
        expected["user_value"]["avg_net_amount"].drop_null(), bins=30
    )
    bins = results["spend_histogram"].sort_by("bin_no").to_pydict()
    assert bins["bin_no"] == list(range(1, 31))
    assert bins["n_users"] == counts.tolist()
    assert (bins["bin_low"], bins["bin_high"]) == (
        pytest.approx(edges[:-1]),
        pytest.approx(edges[1:]),
    )


def test_segment_migration_matches_full_rescore_of_merged_export(
    results, expected, data_dir
):
    merged_reference = Expected(data_dir)
    merged_reference["typed"] = expected["merge_later_pulls"].select(EXPORT_COLUMNS)
    format_by_type = {
        "date": "strftime({}, '%d/%m/%Y')",
        "boolean": "['no', 'yes'][{}::INT + 1]",
    }
    columns = (
        f"{format_by_type.get(dtype, '{}::VARCHAR').format(name)} AS {name}"
        for name, dtype in PAYMENT_TYPES.items()
    )
    merged_reference.connection.execute(
        f"CREATE OR REPLACE VIEW raw_transactions AS SELECT {', '.join(columns)} FROM typed"
    )
    before, after = (
        {
            row["user_id"]: row["segment_id"]
            for row in reference["score_saved_model"].to_pylist()
        }
        for reference in (expected, merged_reference)
    )
    transitions = Counter(
        (before.get(user, -1), after.get(user, -1)) for user in before | after
    )
    source_counts = Counter(source for source, _ in transitions.elements())
    expected_rows = [
        {
            "from_segment_id": source,
            "to_segment_id": target,
            "n_users": n,
            "share_of_from": n / source_counts[source],
        }
        for (source, target), n in transitions.items()
    ]
    assert_same_records(results["segment_migration"].to_pylist(), expected_rows)


def test_geo_sample_is_representative_and_drawn_without_replacement(results, expected):
    sample = Counter(tuple(row.values()) for row in results["geo_sample"].to_pylist())
    rows = expected["enrich_geo"].select(results["geo_sample"].column_names).to_pylist()
    population = Counter(
        tuple(row.values()) for row in rows if None not in (row["lat"], row["lon"])
    )
    assert sample.total() == min(20_000, population.total())
    assert sample <= population
    sample_by_city, population_by_city = (
        Counter(row[-1] for row in row_counts.elements())
        for row_counts in (sample, population)
    )
    assert all(
        abs(
            sample_by_city[city] / sample_by_city.total()
            - n / population_by_city.total()
        )
        < 0.02
        for city, n in population_by_city.items()
    )


def test_reach_estimates_are_within_five_percent(results, expected):
    exact = expected.query(
        """SELECT coalesce(month, 'all'), coalesce(mcc_group, 'all'),
            count(*), count(DISTINCT user_id), count(DISTINCT merchant_id)
        FROM (SELECT *, coalesce(year_month, 'unknown') AS month FROM enriched_payments WHERE is_valid_purchase)
        GROUP BY CUBE (month, mcc_group)""",
        uses="enriched_payments",
    )
    estimated = results["approx_distinct_reach"]
    actual_rows, expected_rows = (
        sorted(tuple(row.values()) for row in table.to_pylist())
        for table in (estimated, exact)
    )
    assert [row[:3] for row in actual_rows] == [row[:3] for row in expected_rows]
    assert [row[3:] for row in actual_rows] == [
        pytest.approx(row[3:], rel=0.05, abs=3) for row in expected_rows
    ]


def test_quantile_estimates_are_within_rank_error(results, expected):
    amounts_by_group: dict[tuple, list[float]] = {}
    for row in expected["enriched_payments"].to_pylist():
        for group in (
            (row["mcc_group"], "all") if row["transaction_amount"] is not None else ()
        ):
            amounts_by_group.setdefault(
                (row["transaction_status_clean"], group), []
            ).append(row["transaction_amount"])
    estimates = results["approx_amount_quantiles"].to_pylist()
    assert sorted(tuple(row.values())[:3] for row in estimates) == [
        (*group, percentile)
        for group in sorted(amounts_by_group)
        for percentile in (25, 50, 75, 90, 99)
    ]
    for row in estimates:
        amounts = np.array(
            amounts_by_group[row["transaction_status_clean"], row["mcc_group"]]
        )
        p = row["percentile"] / 100
        assert row["n"] == len(amounts) and row["approx_amount"] in amounts
        assert (amounts < row["approx_amount"]).sum() <= (p + 0.002) * len(amounts) + 1
        assert (amounts <= row["approx_amount"]).sum() >= (p - 0.002) * len(amounts) - 1


def test_skew_handling_for_heavy_users_preserves_user_features(
    spark, data_dir, expected
):
    expected_features = expected["build_user_features"].select(
        ["user_id", *behaviour_columns()]
    )
    ranked_user_ids = expected_features.sort_by([("n_transactions", "descending")])[
        "user_id"
    ].to_pylist()
    payments = Dataset.in_folder(spark, data_dir).payments(
        categories=True, devices=True, places=True
    )
    users = user_features(
        payments,
        behaviour_columns(),
        heavy_users=[None, *ranked_user_ids[:50], *ranked_user_ids[-200:]],
    )
    assert_same_rows(users.toArrow(), expected_features)
