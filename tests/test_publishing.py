"""Tests for the delivery reconciliation, methodology and comparison jobs against independent reference SQL."""

from __future__ import annotations

from collections import Counter

import pytest

from paystrata import statements
from paystrata.cleaning.queries import data_quality_report
from paystrata.plans.report import publish_methodology
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.storage import OutputStore
from tests.brute_force import split_csv_line
from tests.building import make_arrow_table, payment, write_tables
from tests.comparing import Expected

# The example settings overrides, expressed as replacements for constants in the SQL statements.
CHANGED_CONSTANTS = {
    "'2024-04-07' AND '2024-04-13'": "'2024-04-05' AND '2024-04-15'",
    "(n_in / 7) / (n_out / greatest(span - 7, 1))": "(n_in / 11) / (n_out / greatest(span - 11, 1))",
    "THEN 0.007": "THEN 0.01",
    "THEN 0.022": "THEN 0.03",
    "p_value < 0.05": "p_value < 0.01",
    "n_users >= 20": "n_users >= 10",
    "best <= 50000": "best <= 10000",
    "os_major < 8": "os_major < 10",
}
MERGED_EXPORT = r"""
    WITH winners AS (SELECT transaction_id AS id, pull_row_id FROM merged_payments WHERE pull_row_id IS NOT NULL)
    FROM raw_transactions
        ANTI JOIN winners ON id = regexp_replace(transaction_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    UNION ALL BY NAME (SELECT DISTINCT * FROM later_pulls SEMI JOIN winners USING (pull_row_id))"""


def get_comparison_values(table, column):
    return {
        (row["section"], row["item"]): row[column]
        for row in table.to_pylist()
        if row[column] is not None
    }


def get_section_metrics(section, table, item_col, value_col):
    return {
        (section, row[item_col]): row[value_col]
        for row in table.to_pylist()
        if row[value_col] is not None
    }


def copy_with_export(data_dir, rows):
    reference = Expected(data_dir)
    reference.connection.register("export", make_arrow_table("raw_transactions", rows))
    reference.connection.execute(
        "CREATE OR REPLACE VIEW raw_transactions AS FROM export"
    )
    return reference


@pytest.mark.parametrize("query", ["clean_csv_deliveries"])
def test_delivery_totals_reconcile_with_source_lines(
    query, results, expected, data_dir
):
    counts, export_rows = Counter(), []
    for line in expected.query("FROM export_lines").to_pylist():
        text = line["line_text"].removesuffix("\r")
        file_name = line["file_name"]
        counts[file_name, "n_lines"] += 1
        if line["line_no"] == 1 or not text.strip(" "):
            counts[file_name, "n_skipped"] += 1
        elif (fields := split_csv_line(text)) is None or len(fields) > 17:
            counts[file_name, "n_quarantined"] += 1
        else:
            counts.update(
                {(file_name, "n_clean"): 1, (file_name, "n_short"): len(fields) < 17}
            )
            export_rows.append(dict(zip(EXPORT_COLUMNS, fields)))
    actual = results[query].to_pylist()
    assert (
        Counter(
            {
                (row["file_name"], name): row[name]
                for row in actual
                for name in list(row)[1:6]
            }
        )
        == counts
    )

    clean_table = copy_with_export(data_dir, export_rows)["clean_transactions"]
    sum_columns = (
        "is_pending",
        "dq_duplicate_transaction_id",
        "dq_geo_unmatched",
        "dq_any_issue",
        "transaction_amount",
    )
    totals = [
        sum(row[name] for row in actual) for name in results[query].column_names[6:]
    ]
    assert totals == pytest.approx(
        [sum(clean_table[name].drop_null().to_pylist()) for name in sum_columns],
        rel=1e-12,
    )


@pytest.mark.parametrize("query", ["methodology_report"])
def test_methodology_reports_trait_reliability_and_proxy_coverage(
    query, results, expected
):
    rows = {row["attribute"]: row for row in results[query].to_pylist()}
    assert len(rows) == 18 and all(
        row["methodology"] and row["assumption"] for row in rows.values()
    )
    assert {row["n_users"] for row in rows.values()} == {
        expected["build_user_features"].num_rows
    }
    assert {row["feature_name"] for row in rows.values()} <= {
        None,
        *expected["build_user_features"].column_names,
    }
    assert (
        rows["conscientiousness"]["indicators"]
        == "-burstiness,-failure_rate,essential_share,-payday_share"
    )
    for trait in expected["trait_reliability"].to_pylist():
        for name in ("cronbach_alpha", "mean_correlation", "reliable"):
            assert rows[trait["trait"]][name] == pytest.approx(trait[name], abs=1e-9)
    actual_coverage = {
        row["feature_name"]: row["coverage"]
        for row in rows.values()
        if row["coverage"] is not None
    }
    expected_rows = [
        row
        for row in expected["proxy_coverage"].to_pylist()
        if row["section"] == "coverage"
    ]
    assert actual_coverage == {row["item"]: row["share"] for row in expected_rows}


def test_publish_methodology_raises_without_stored_user_features(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="feature_meta"):
        publish_methodology(OutputStore(spark, str(tmp_path)))


@pytest.mark.parametrize("query", ["restate_after_pulls"])
def test_restated_metrics_match_full_rebuild_from_merged_export(
    query, results, expected, data_dir
):
    def get_report_metrics(reference):
        metrics = get_comparison_values(reference["data_quality_report"], "value")
        (headlines,) = reference["analysis_report"].to_pylist()
        metrics |= {
            ("headline", name): value
            for name, value in headlines.items()
            if type(value) in (int, float)
        }
        metrics |= get_section_metrics(
            "gmv", reference["category_performance"], "mcc_group", "gmv"
        )
        return metrics | get_section_metrics(
            "segment", reference["segment_overview"], "segment_label", "n_users"
        )

    merged_rows = expected.query(MERGED_EXPORT, uses="merged_payments").to_pylist()
    assert get_comparison_values(results[query], "value_before") == pytest.approx(
        get_report_metrics(expected), rel=1e-9
    )
    assert get_comparison_values(results[query], "value_after") == pytest.approx(
        get_report_metrics(copy_with_export(data_dir, merged_rows)), rel=1e-9
    )


@pytest.mark.parametrize("query", ["compare_settings"])
def test_comparison_matches_sql_for_default_and_configured_settings(
    query, results, expected, data_dir, monkeypatch
):
    def get_setting_dependent_metrics(reference):
        daily_row = reference["daily_volume"].to_pylist()[0]
        metrics = {
            ("holiday", name): daily_row[name]
            for name in ("holiday_daily_mean", "other_daily_mean", "holiday_lift")
        }
        metrics |= Counter(
            ("promo_source", name)
            for name in reference["merchant_promo_source"]["promo_source"].to_pylist()
        )
        metrics |= Counter(
            ("geo_method", name)
            for name in reference["enrich_geo"]["geo_match_method"].to_pylist()
        )
        return metrics | get_section_metrics(
            "mdr_cost", reference["payment_comparison"], "payment_method", "mdr_cost"
        )

    means_sql = """SELECT segment_id || '/' || feature AS item, mean_value
        FROM segment_profiles WHERE feature_role = 'profile'"""
    default_metrics = get_setting_dependent_metrics(expected) | get_section_metrics(
        "profile", expected.query(means_sql, "segment_profiles"), "item", "mean_value"
    )
    assert get_comparison_values(results[query], "default_value") == pytest.approx(
        default_metrics, rel=1e-9
    )

    sql_by_name = dict(statements._texts())
    for old, new in CHANGED_CONSTANTS.items():
        assert any(old in sql for sql in sql_by_name.values()), old
        sql_by_name = {name: sql.replace(old, new) for name, sql in sql_by_name.items()}
    monkeypatch.setattr(statements, "_texts", lambda: sql_by_name)
    configured_reference = Expected(data_dir)
    means_sql = """SELECT segment_id || '/' || feature AS item, avg(value) AS mean_value
        FROM (SELECT segment_id, lebaran_share, is_legacy_os::DOUBLE AS is_legacy_os
            FROM score_saved_model JOIN build_user_features USING (user_id))
        UNPIVOT (value FOR feature IN (lebaran_share, is_legacy_os)) GROUP BY ALL"""
    configured_metrics = get_section_metrics(
        "profile",
        configured_reference.query(means_sql, "segment_profiles"),
        "item",
        "mean_value",
    )
    configured_metrics |= get_setting_dependent_metrics(configured_reference)
    assert get_comparison_values(results[query], "configured_value") == pytest.approx(
        configured_metrics, rel=1e-9
    )


def test_quality_report_handles_high_cardinality_statuses(spark, tmp_path):
    statuses = [f"status {n}" for n in range(100_500)]
    input_dir = write_tables(
        tmp_path,
        raw_transactions=[payment(transaction_status=status) for status in statuses],
    )
    status_counts = (
        data_quality_report(spark, input_dir).filter("section = 'status'").toArrow()
    )
    assert get_comparison_values(status_counts, "value") == {
        ("status", status): 1 for status in statuses
    }
