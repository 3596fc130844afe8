"""Entry points for jobs that read a folder of input tables and persist their results.

Each function runs its job and returns the stored output. Results are written to ``output_dir``,
or by default to a scratch folder that lasts until the application ends.
"""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from paystrata.dataset import Dataset
from paystrata.features.methodology import METHODOLOGY_SCHEMA, build_feature_metadata
from paystrata.features.payments import PAYMENT_FEATURES
from paystrata.features.queries import build_user_features
from paystrata.plans import comparisons, outputs
from paystrata.plans.config import RunConfig, load_settings
from paystrata.plans.ingest import QUARANTINE, reconcile_line_counts, ingest_lines
from paystrata.plans.merge import MERGED_COLUMNS, PaymentStore
from paystrata.plans.refresh import UserStore
from paystrata.plans.report import HEADLINES_SCHEMA, publish_methodology
from paystrata.plans.runner import describe_outputs, run_stages
from paystrata.plans.stages import enrich_payments, segment_stage
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.inputs import Inputs
from paystrata.sources.scratch import create_scratch_folder
from paystrata.sources.storage import OutputStore

# Example overrides: a longer holiday, higher fees, stricter tests and different profile columns.
EXAMPLE_CHANGES = Path(__file__).with_name("what_if.json")


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the clean, feature, segment and report stages, and return the size of each main output."""
    config, store = _prepare_run(spark, data_dir, output_dir, settings)
    run_stages(spark, config)
    return describe_outputs(store)


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the clean table: every raw payment with typed columns, quality flags, location and device attributes."""
    config, store = _prepare_run(spark, data_dir, output_dir, settings)
    run_stages(spark, config, only="clean")
    return store.read_table(outputs.CLEAN)


def enrich_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the category, amount, purchase and calendar features for every clean payment."""
    config, store = _prepare_run(spark, data_dir, output_dir, settings)
    store.write_table(outputs.CLEAN, Dataset(spark, config.inputs, settings).clean())
    return enrich_payments(spark, config).selectExpr(
        "transaction_id", "user_id", "transaction_date", *PAYMENT_FEATURES
    )


def segment_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a new segmentation model and return each user's labelled segment."""
    config, store = _prepare_run(spark, data_dir, output_dir, settings)
    store.write_table(outputs.USERS, build_user_features(spark, data_dir, settings))
    segment_stage(spark, config)
    return store.read_table(outputs.SEGMENTS)


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the full report using the segmentation model saved in ``data_dir`` and return its headline metrics."""
    config, store = _prepare_run(spark, data_dir, output_dir, settings)
    run_stages(spark, replace(config, saved_model=data_dir))
    return store.scan_document(outputs.RESULTS, HEADLINES_SCHEMA).select("headlines.*")


def ingest_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse each delivered CSV record into 17 string columns, with a status of ok, short or rejected."""
    config, store = _prepare_run(spark, data_dir, output_dir, settings)
    return ingest_lines(
        config.inputs.read(spark, "export_lines"), store, settings.cleaning
    ).drop("n_lines")


def clean_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean partly malformed CSV deliveries, and count each file's cleaned, quarantined and skipped lines."""
    config, store = _prepare_run(spark, data_dir, output_dir, settings)
    lines = config.inputs.read(spark, "export_lines")
    run_stages(
        spark,
        replace(config, inputs=replace(config.inputs, raw_transactions=None)),
        only="clean",
    )
    return reconcile_line_counts(
        lines, store.read_table(QUARANTINE), store.read_table(outputs.CLEAN)
    )


def methodology_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report how each unvalidated trait and proxy is derived, along with trait reliability and proxy coverage."""
    _, store = _prepare_run(spark, data_dir, output_dir, settings)
    users = store.write_table(
        outputs.USERS, build_user_features(spark, data_dir, settings)
    )
    store.write_document(outputs.FEATURE_META, build_feature_metadata(users))
    publish_methodology(store)
    return store.scan_document(outputs.METHODOLOGY, METHODOLOGY_SCHEMA).selectExpr(
        "inline(attributes)"
    )


def compare_settings(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compare holiday, fee, promo, geo-matching and profile metrics between the defaults and ``settings``.

    If ``settings`` is omitted, the overrides are loaded from ``EXAMPLE_CHANGES``.
    """
    return comparisons.compare_settings(
        spark, data_dir, DEFAULTS, settings or load_settings(EXAMPLE_CHANGES)
    )


def restate_after_pulls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare reported metrics before and after the later pulls, using the segmentation model saved in ``data_dir``."""
    config, _ = _prepare_run(spark, data_dir, output_dir, settings)
    return comparisons.restate(spark, replace(config, saved_model=data_dir))


def merge_later_pulls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the later pulls and return the stored payments."""
    return (
        _build_merged_store(spark, data_dir, output_dir, settings)
        .payments.read()
        .selectExpr(*MERGED_COLUMNS)
    )


def payment_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the later pulls and return the change feed of removed and added rows."""
    return _build_merged_store(spark, data_dir, output_dir, settings).change_feed()


def refresh_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the later pulls, then refresh and return the stored activity, monetary and quality features."""
    user_store = UserStore(
        _build_merged_store(spark, data_dir, output_dir, settings), settings
    )
    user_store.refresh()
    return user_store.read()


def _prepare_run(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> tuple[RunConfig, OutputStore]:
    folder = output_dir or create_scratch_folder(spark, "outputs")
    return RunConfig(
        Inputs.in_folder(spark, data_dir), folder, settings=settings
    ), OutputStore(spark, folder)


def _build_merged_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> PaymentStore:
    dataset = Dataset.in_folder(spark, data_dir, settings)
    store = PaymentStore(
        spark, output_dir or create_scratch_folder(spark, "payments"), settings.cleaning
    )
    store.load_export(dataset.raw)
    store.merge(dataset.table("later_pulls"))
    return store
