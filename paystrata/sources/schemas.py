"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Export columns in file order, with their data types after cleaning.
PAYMENT_TYPES = {
    "transaction_id": "string",
    "user_id": "string",
    "transaction_amount": "double",
    "transaction_date": "date",
    "merchant_id": "string",
    "merchant_name": "string",
    "merchant_category_id": "string",
    "geo_location": "string",
    "payment_method": "string",
    "user_agent": "string",
    "loyalty_program": "boolean",
    "discount_applied": "boolean",
    "promo_amount": "double",
    "transaction_notes": "boolean",
    "merchant_rating": "double",
    "transaction_status": "string",
    "is_refunded": "boolean",
}
EXPORT_COLUMNS = tuple(PAYMENT_TYPES)


def to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


RAW_TRANSACTIONS_SCHEMA = to_ddl(dict.fromkeys(EXPORT_COLUMNS, "string"))
LATER_PULLS_SCHEMA = (
    f"pull_row_id bigint, pulled_at timestamp_ntz, {RAW_TRANSACTIONS_SCHEMA}"
)

INPUT_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS_SCHEMA,
    "later_pulls": LATER_PULLS_SCHEMA,
    "export_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "admin_boundaries": "feature_idx bigint, name_1 string, name_2 string, type_2 string, geometry_json string",
    "province_aliases": "name_1 string, province string",
    "region_groups": "list_pos bigint, region_group string, city string",
    "city_centroids": "list_pos bigint, city string, province string, city_type string, lat double, lon double",
    "merchant_categories": "merchant_category_id string, description string, mcc_group string",
}


def select_export_columns(df: DataFrame, path: str) -> DataFrame:
    """Select the 17 export columns as strings. Raise ``ValueError`` listing any missing from the export at ``path``."""
    if missing := [name for name in EXPORT_COLUMNS if name not in df.columns]:
        raise ValueError(f"The export at {path} lacks the required columns {missing}")
    return df.selectExpr(*(f"string({name}) AS {name}" for name in EXPORT_COLUMNS))
