"""The four pipeline stages. Stages share data only through persisted outputs, and each overwrites its own."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paystrata.cleaning.audit import build_quality_report
from paystrata.cleaning.clean import CLEAN_COLUMNS
from paystrata.dataset import Dataset
from paystrata.features import dictionary
from paystrata.features.behaviour import user_features
from paystrata.features.methodology import feasibility, build_feature_metadata
from paystrata.features.payments import enrich
from paystrata.features.user_table import complete_user_table, user_table_inputs
from paystrata.operators.concurrency import run_concurrently
from paystrata.plans import ingest, merge, outputs
from paystrata.plans.config import RunConfig
from paystrata.plans.report import build_report
from paystrata.segments import profiles
from paystrata.segments.labels import (
    LABEL_INPUTS,
    USER_SEGMENT_COLUMNS,
    LabeledSegments,
)
from paystrata.segments.model import SegmentModel
from paystrata.segments.scaling import compute_fill_values
from paystrata.segments.splits import RATE_INPUTS
from paystrata.segments.training import train_model
from paystrata.sources.inputs import Inputs
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.storage import OutputStore, records

_INGEST_ISSUE_METRICS = {
    "n_quarantined_lines": (ingest.QUARANTINE, "coalesce(sum(n_lines), 0)"),
    "n_unexpected_headers": (ingest.HEADER_REPORT, "count(*)"),
}


def clean_stage(spark: SparkSession, config: RunConfig) -> None:
    """Write the clean table and the data quality report for the export.

    CSV input is ingested first to quarantine malformed records and count their lines. If only ``export_lines`` is
    provided, each line is parsed as one record, and each clean row retains its source file and line.
    With ``restates``, the run reuses the base run's ingested and clean rows and cleans only ``later_pulls``.
    """
    store = OutputStore(spark, config.output)
    dataset = Dataset(spark, config.inputs, config.settings)
    cleaning = config.settings.cleaning
    if config.restates:
        base_store = OutputStore(spark, config.restates)
        pulls = dataset.table("later_pulls")
        store.write_table(
            outputs.UNMERGED_PULLS, merge.pulls_without_id(pulls, cleaning)
        )
        latest_records = store.write_table(
            outputs.PULLED, merge.get_latest_raw_records(pulls, cleaning)
        )
        base_raw, ingest_metrics = _read_ingested(dataset, base_store)
        raw = merge.merge_into_export(base_raw, latest_records, cleaning)
        clean = merge.merge_into_clean_table(
            base_store.read_table(outputs.CLEAN), latest_records, dataset.clean
        )
    else:
        _ingest(dataset, store)
        raw, ingest_metrics = _read_ingested(dataset, store)
        clean = dataset.clean(raw)
    report = build_quality_report(
        raw, store.write_table(outputs.CLEAN, clean, compact=True), cleaning
    )
    store.write_document(
        outputs.QUALITY_REPORT, {"ingestion": ingest_metrics, **report}
    )


def _ingest(dataset: Dataset, store: OutputStore) -> None:
    if _has_only_lines(dataset.inputs):
        ingest.ingest_lines(
            dataset.table("export_lines"), store, dataset.settings.cleaning
        )
    elif dataset.inputs.is_csv("raw_transactions"):
        ingest.ingest_export(
            dataset.inputs.raw_transactions, store, dataset.settings.cleaning
        )


def _read_ingested(
    dataset: Dataset, store: OutputStore
) -> tuple[DataFrame, dict[str, int]]:
    """Return the raw rows and the counts of quarantined lines and unexpected headers."""
    lineage_columns = ingest.LINE_COLUMNS if _has_only_lines(dataset.inputs) else ()
    if not lineage_columns and not dataset.inputs.is_csv("raw_transactions"):
        return dataset.raw, dict.fromkeys(_INGEST_ISSUE_METRICS, 0)
    counts = {
        metric: store.read_table(table).selectExpr(expr).first()[0]
        for metric, (table, expr) in _INGEST_ISSUE_METRICS.items()
    }
    return (
        store.read_table(ingest.RAW_TABLE).select(*EXPORT_COLUMNS, *lineage_columns),
        counts,
    )


def _has_only_lines(inputs: Inputs) -> bool:
    return bool(inputs.export_lines) and not inputs.raw_transactions


def enrich_payments(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Write the enriched table, partitioned by month, and return it."""
    store = OutputStore(spark, config.output)
    categories = config.inputs.read(spark, "merchant_categories")
    enriched = enrich(
        store.read_table(outputs.CLEAN).select(*CLEAN_COLUMNS),
        categories,
        config.settings,
    )
    return store.write_table(
        outputs.ENRICHED, enriched, partition_by=["year_month"], compact=True
    )


def features_stage(spark: SparkSession, config: RunConfig) -> None:
    """Write the enriched payments, the user table with its data dictionary and metadata, and user metrics for the report."""
    store = OutputStore(spark, config.output)
    settings = config.settings
    columns = user_table_inputs(settings) + RATE_INPUTS
    features = user_features(
        enrich_payments(spark, config), columns, settings, stored=True
    )
    users = store.write_table(
        outputs.USERS, complete_user_table(features, settings), compact=True
    )
    jobs = {
        "dictionary": partial(
            dictionary.publish, store, outputs.DICTIONARY, users, settings
        ),
        "feasibility": partial(
            store.write_csv, outputs.FEASIBILITY, feasibility(spark), compression="none"
        ),
        "measures": partial(
            store.write_table,
            outputs.USER_MEASURES,
            features.select("user_id", *RATE_INPUTS),
        ),
        "metadata": lambda: store.write_document(
            outputs.FEATURE_META, build_feature_metadata(users)
        ),
    }
    run_concurrently(spark, jobs)


def segment_stage(spark: SparkSession, config: RunConfig) -> None:
    """Write the segment model, the user segment assignments and the segment profiles."""
    store = OutputStore(spark, config.output)
    segmentation = config.settings.segmentation
    users = store.read_table(outputs.USERS)
    profiles.require_columns(
        segmentation.profile_numbers + segmentation.profile_attributes, users.columns
    )
    if config.saved_model:
        model, k_scores, fill_values = (
            SegmentModel.load(spark, config.saved_model, segmentation),
            [],
            {},
        )
    else:
        model, k_scores = train_model(users, segmentation)
        fill_values = model.scaling.fills
    # Labels and profiles impute with the current users' medians, which only a newly trained model already has.
    if missing_columns := [
        name for name in segmentation.inputs + LABEL_INPUTS if name not in fill_values
    ]:
        fill_values |= compute_fill_values(users, missing_columns)

    labelled = LabeledSegments.among(users, model, fill_values).assign(users)
    input_fill_values = {name: fill_values[name] for name in segmentation.inputs}
    sections = {
        "personas": profiles.segment_personas(labelled, fill_values),
        "means": profiles.segment_means(
            labelled, input_fill_values, segmentation.profile_numbers
        ),
        "top_values": profiles.top_values(labelled, segmentation.profile_attributes),
    }
    jobs = {
        "model": partial(model.save, spark, store.path(outputs.MODEL)),
        "segments": partial(
            store.write_table,
            outputs.SEGMENTS,
            labelled.selectExpr(*USER_SEGMENT_COLUMNS),
        ),
        **{name: partial(records, df, sort=True) for name, df in sections.items()},
    }
    results = run_concurrently(spark, jobs)
    summary = {
        "selected_k": len(model.segment_ids),
        "k_scores": k_scores,
        **{name: results[name] for name in sections},
    }
    store.write_document(outputs.SEGMENT_PROFILES, summary)


def report_stage(spark: SparkSession, config: RunConfig) -> None:
    """Build and write the business report."""
    store = OutputStore(spark, config.output)
    store.write_document(outputs.RESULTS, build_report(store, config.settings))
