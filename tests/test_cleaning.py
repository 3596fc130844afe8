"""Test parsing, data quality flags and auditing of raw text. All dirty values are synthetic."""

from __future__ import annotations

import sys
from datetime import date

import pytest

from paystrata.cleaning import audit
from paystrata.cleaning.devices import DEVICE_COLUMNS, add_devices
from paystrata.cleaning.flags import (
    DUPLICATE_FLAG,
    ROW_LEVEL_FLAGS,
    flag_duplicates,
    flag_rows,
)
from paystrata.cleaning.standardize import STATUS_COLUMNS, standardize
from paystrata.functions.sql import literal
from paystrata.functions.text import WHITE_SPACE
from paystrata.settings import CleaningSettings
from tests.building import column, index_by_key, payment, pending, raw, records


def read(spark, column_name, raw_values, settings=CleaningSettings()):
    return dict(
        zip(
            raw_values,
            column(
                standardize(
                    raw(spark, *(payment(**{column_name: v}) for v in raw_values)),
                    settings,
                ),
                column_name,
            ),
        )
    )


def test_white_space_matches_unicode_property():
    python_only_separators = set("\x1c\x1d\x1e\x1f")
    python_whitespace = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - python_only_separators


def test_text_is_trimmed_and_missing_tokens_become_null(spark):
    expected = {
        f"{WHITE_SPACE}A b{WHITE_SPACE}": "A b",
        "x\N{IDEOGRAPHIC SPACE}": "x",
        "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
        "nano": "nano",
        **dict.fromkeys(
            [None, "", " \t", "NA", " n/A ", "Null", "NONE", "NaN", "-", "?"]
        ),
    }
    assert read(spark, "merchant_name", list(expected)) == expected


def test_only_finite_ascii_decimals_parse_as_numbers(spark):
    invalid = [
        "5d",
        "5f",
        "inf",
        "nan",
        "12,500",
        "0x1p3",
        "1e999",
        "1e",
        ".",
        "1 2",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    expected = {
        " 1.5e4\t": 15000.0,
        "+.5": 0.5,
        "-7.": -7.0,
        "007": 7.0,
        "1E-2": 0.01,
        **dict.fromkeys(invalid),
    }
    assert read(spark, "transaction_amount", list(expected)) == expected


def test_date_parsing_requires_exact_format_and_valid_calendar_date(spark):
    invalid = [" 1/3/2024", "1/3/2024\n", "31/04/2024", "29/2/2023", "1/1/0000"]
    invalid += ["1/3/24", "001/3/2024", "2024-03-01"]
    expected = {
        "7/4/2024": date(2024, 4, 7),
        "29/02/2024": date(2024, 2, 29),
        **dict.fromkeys(invalid),
    }
    assert read(spark, "transaction_date", list(expected)) == expected


def test_date_layout_and_missing_tokens_are_configurable(spark):
    settings = CleaningSettings(
        date_layout="year.month.day", missing_tokens=("", "-999")
    )
    assert read(spark, "transaction_date", ["2024.4.7", "2024x4x7"], settings) == {
        "2024.4.7": date(2024, 4, 7),
        "2024x4x7": None,
    }
    assert read(spark, "promo_amount", ["-999"], settings) == {"-999": None}
    with pytest.raises(ValueError, match="date layout"):
        read(
            spark,
            "transaction_date",
            [""],
            CleaningSettings(date_layout="day/day/year"),
        )


def test_statuses_are_standardized_and_validated(spark):
    expected = {
        " COMPLETED ": ("completed", "completed", True, False, False, False),
        "Failed": ("failed", "failed", False, False, True, False),
        "n/a": (None, "pending", False, True, False, False),
        "Pending": ("Pending", "pending", False, True, False, True),
        "Reversed": ("Reversed", "reversed", False, False, False, True),
    }
    df = standardize(
        raw(spark, *(payment(transaction_status=status) for status in expected))
    )
    actual = df.select(
        "transaction_status", *STATUS_COLUMNS, "dq_invalid_transaction_status"
    ).collect()
    assert list(map(tuple, actual)) == list(expected.values())


def test_each_quality_issue_sets_only_its_own_flags(spark):
    failed = {"transaction_status": "failed", "merchant_rating": ""}
    cases = [
        (payment(), set()),
        (pending(), set()),
        (payment(transaction_date="?"), {"dq_bad_date"}),
        (payment(payment_method="Cash"), {"dq_invalid_payment_method"}),
        (
            payment(loyalty_program="maybe", is_refunded="1"),
            {"dq_invalid_loyalty_program", "dq_invalid_is_refunded"},
        ),
        (payment(transaction_amount="N/A"), {"dq_amount_nonpositive"}),
        (payment(transaction_amount="0"), {"dq_amount_nonpositive"}),
        (payment(promo_amount="-1"), {"dq_promo_negative"}),
        (payment(promo_amount="1001"), {"dq_promo_exceeds_amount"}),
        (payment(merchant_rating="5.5"), {"dq_rating_out_of_range"}),
        (payment(transaction_status="failed"), {"dq_rating_on_non_completed"}),
        (payment(**failed, is_refunded="yes"), {"dq_refund_on_non_completed"}),
        (payment(discount_applied="yes", promo_amount=""), {"dq_discount_zero_promo"}),
    ]
    rows = records(flag_rows(standardize(raw(spark, *(row for row, _ in cases)))))
    assert [{flag for flag in ROW_LEVEL_FLAGS if row[flag]} for row in rows] == [
        flags for _, flags in cases
    ]
    assert (
        rows[1]["dq_refund_on_non_completed"] is None
        and rows[1]["dq_discount_zero_promo"] is None
    )


def test_flags_all_rows_with_duplicate_ids_using_null_safe_equality(spark):
    expected = {"a": True, " a": True, "A": False, None: True, "null": True}
    df = flag_duplicates(
        standardize(
            raw(spark, *(payment(transaction_id=i, user_id=f"<{i}>") for i in expected))
        )
    )
    rows_by_user = index_by_key(df)
    assert {i: rows_by_user[f"<{i}>"][DUPLICATE_FLAG] for i in expected} == expected


def test_parses_device_columns_from_user_agent(spark):
    expected = {
        "Android 4.4.2": ("Android", "Phone", 4.0, "4.4.2", True),
        " Android\t8 ": ("Android", "Phone", 8.0, "8", False),
        "Android .5": ("Android", "Phone", None, ".5", False),
        "iPhone": ("iOS", "Phone", None, None, False),
        "iPad": ("iOS", "Tablet", None, None, False),
        "IPAD": ("Unknown", "Unknown", None, "IPAD", False),
        "Android 7 beta": ("Unknown", "Unknown", None, "Android 7 beta", False),
        "none": (None,) * 5,
    }
    df = add_devices(
        standardize(raw(spark, *(payment(user_agent=agent) for agent in expected)))
    )
    assert list(map(tuple, df.select(*DEVICE_COLUMNS).collect())) == list(
        expected.values()
    )


def test_audit_counts_padded_token_in_both_metrics_and_whitespace_as_missing_token(
    spark,
):
    raw_df = raw(
        spark,
        *(
            payment(merchant_name=text)
            for text in [None, " N/A", "  ", "Shop ", "Shop"]
        ),
    )
    audit_row = index_by_key(audit.audit_missing(raw_df), "column_name")[
        "merchant_name"
    ]
    assert list(audit_row.values())[1:] == [1, 2, 2, 3, 60.0]


def test_audit_of_empty_export_reports_zeros_for_each_column(spark):
    assert [tuple(row)[1:] for row in audit.audit_missing(raw(spark)).collect()] == [
        (0, 0, 0, 0, 0.0)
    ] * 17


def test_literals_round_trip_through_sql_parser(spark):
    text = "it's \\n ${env:HOME} \\u0041 %_ \n\0"
    values = [text, 0.1 + 0.2, -1e-300, float("-inf"), 2**40, True, None, date(1, 1, 1)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
