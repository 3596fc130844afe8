"""Synthetic edge-case rows to append to generated tables. Many of their string values are deliberately malformed."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from paystrata.sources.schemas import INPUT_SCHEMAS
from tests.building import (
    make_arrow_table,
    make_box,
    feature,
    payment,
    pending,
    make_pull,
)

_PAYMENTS = [
    {},
    dict.fromkeys(payment(), ""),
    dict.fromkeys(payment(), "\N{NO-BREAK SPACE}N/a\t"),
    payment(transaction_id=None, user_id=None, transaction_date="2/6/2024"),
    *[payment(transaction_id="copied", user_id="copier")] * 3,
    payment(transaction_id="undated", user_id="undated", transaction_date="30/02/2024"),
    payment(transaction_id="old", user_id="old", transaction_date="29/2/2020"),
    payment(
        transaction_id="no amount",
        user_id="no amount",
        transaction_amount="1e999",
        discount_applied="YES",
    ),
    payment(
        transaction_id="unpriced",
        user_id="no amount",
        transaction_amount="n/a",
        payment_method="barter",
    ),
    payment(transaction_id="plus", user_id="even", transaction_amount="+.5e3"),
    payment(transaction_id="minus", user_id="even", transaction_amount="-500."),
    payment(
        transaction_id="holiday",
        user_id="holiday",
        transaction_date="7/4/2024",
        user_agent="Android 07..1",
    ),
    payment(
        transaction_id="quote",
        user_id="o'neil \\ ${x}",
        merchant_name='"a",b;\\"\r\nc\rd \N{SNOWMAN}',
    ),
    payment(transaction_id="pole", user_id="far", geo_location="90, 110"),
    payment(
        transaction_id="zero",
        user_id="far",
        geo_location="-0.0,-0.0",
        promo_amount="-0.0",
    ),
    payment(transaction_id="corner", user_id="far", geo_location="20, 150"),
    payment(transaction_id="lake", user_id="far", geo_location="20.5, 150.5"),
    payment(transaction_id="shore", user_id="far", geo_location="20.125, 150.5"),
    pending(transaction_id="waiting", user_id="mover"),
]

_EDGE_CASE_ROWS = {
    "raw_transactions": _PAYMENTS,
    "later_pulls": [
        *[
            make_pull(
                1, 8, transaction_id=" copied ", user_id="copier", transaction_status=""
            )
        ]
        * 2,
        make_pull(2, 2, transaction_id="copied", user_id="too old"),
        make_pull(3, 8, transaction_id="waiting", user_id="outranked"),
        make_pull(4, 8, transaction_id="waiting", user_id="newcomer"),
        make_pull(5, 8, transaction_id="null", user_id="lost"),
        make_pull(
            6, 8, transaction_id="late", user_id=None, transaction_date="20/06/2024"
        ),
    ],
    "admin_boundaries": [
        feature(
            9001,
            [make_box(150, 20, 151, 21), make_box(150.25, 20.25, 150.75, 20.75)],
            type_2=None,
        ),
        feature(9002, [], geometry_json='{"type": "Point", "coordinates": [150, 20]}'),
        feature(
            9003,
            [],
            geometry_json='{"type": "Polygon", "coordinates": [[[150, 20], [151',
        ),
    ],
}


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> Path:
    for name in (*INPUT_SCHEMAS, "model_scaling", "model_centres"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in _EDGE_CASE_ROWS:
            table = pa.concat_tables(
                [
                    table,
                    make_arrow_table(name, _EDGE_CASE_ROWS[name]).cast(table.schema),
                ]
            )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return target_dir
