"""Run the streaming jobs on the files currently available in an input folder.

Each query processes new files and returns its output table. A later call with the same ``output_dir``
resumes from the checkpoint; without one, the job starts from the beginning in a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.dataset import Dataset
from paystrata.plans.merge import MERGED_COLUMNS, PaymentStore
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.inputs import Inputs
from paystrata.sources.schemas import INPUT_SCHEMAS
from paystrata.sources.scratch import create_scratch_folder
from paystrata.streaming import jobs
from paystrata.streaming.runtime import read_parquet_stream


def stream_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean, flag and geolocate incoming payments, appending each exactly once."""
    locator = Dataset.in_folder(spark, data_dir, settings).locator
    return jobs.clean_payments(
        _read_input_stream(spark, data_dir),
        locator,
        _resolve_output_dir(spark, output_dir),
        settings,
    ).result()


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return volume, revenue, pending share and data quality counts per payment day."""
    return jobs.daily_quality(
        _read_input_stream(spark, data_dir),
        _resolve_output_dir(spark, output_dir),
        settings,
    ).result()


def stream_duplicate_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return duplicate transaction ids with their row counts and distinct version counts."""
    return jobs.duplicate_ids(
        _read_input_stream(spark, data_dir),
        _resolve_output_dir(spark, output_dir),
        settings,
    ).result()


def stream_user_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return cumulative activity, spend, failure rate and loyalty membership per user."""
    return jobs.user_totals(
        _read_input_stream(spark, data_dir),
        _resolve_output_dir(spark, output_dir),
        settings,
    ).result()


def stream_merge_pulls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert incoming pulls and return the stored payments that came from a pull."""
    store = PaymentStore(
        spark, _resolve_output_dir(spark, output_dir), settings.cleaning
    )
    store.load_export(Dataset.in_folder(spark, data_dir, settings).raw)
    merged_df = jobs.merge_pulls(
        _read_input_stream(spark, data_dir, "later_pulls"), store
    ).result()
    return merged_df.filter("pull_row_id IS NOT NULL").selectExpr(*MERGED_COLUMNS)


def _read_input_stream(
    spark: SparkSession, data_dir: str, table: str = "raw_transactions"
) -> DataFrame:
    return read_parquet_stream(
        spark, Inputs.in_folder(spark, data_dir).path(table), INPUT_SCHEMAS[table]
    )


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or create_scratch_folder(spark, "stream")
