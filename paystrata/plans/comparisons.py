"""Compare metrics between two configurations, or before and after later pulls."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from paystrata.analysis.queries import merchant_promo_source, payment_comparison
from paystrata.cleaning.audit import flatten_report
from paystrata.cleaning.queries import enrich_geo
from paystrata.functions.sql import literal, stack_rows
from paystrata.operators.concurrency import run_concurrently
from paystrata.plans import outputs
from paystrata.plans.config import RunConfig
from paystrata.plans.report import HEADLINES_SCHEMA
from paystrata.plans.runner import run_stages
from paystrata.profiling.queries import daily_volume
from paystrata.segments.queries import segment_profiles
from paystrata.settings import Settings
from paystrata.sources.files import join_path
from paystrata.sources.storage import OutputStore

RESTATED = "restated"

_HOLIDAY_ITEMS = ("holiday_daily_mean", "other_daily_mean", "holiday_lift")
_RESULTS_SCHEMA = f"""{HEADLINES_SCHEMA},
    categories struct<performance: array<struct<mcc_group: string, gmv: double>>>,
    segments struct<overview: array<struct<segment_label: string, n_users: bigint>>>"""


def compare_settings(
    spark: SparkSession, data_dir: str, baseline: Settings, configured: Settings
) -> DataFrame:
    """Return the metrics most sensitive to settings as ``section, item, default_value, configured_value``."""
    scenarios = {"default_value": baseline, "configured_value": configured}
    jobs = {
        name: partial(_sensitivity_metrics, spark, data_dir, settings)
        for name, settings in scenarios.items()
    }
    return _join_for_comparison(**run_concurrently(spark, jobs))


def restate(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Recompute all outputs with the later pulls merged in and return ``section, item, value_before, value_after``.

    The initial export's outputs stay in ``config.output``, where only incomplete or stale stages are run. Restated
    outputs go to the ``restated`` subfolder, along with the latest pulled records and the pulled rows without an id.
    Only those latest records are cleaned and geo-enriched; all other clean rows are reused. Ranks and baselines depend
    on the whole table, so downstream stages are rerun. Set ``saved_model`` to keep the segments comparable.
    """
    run_stages(spark, config, only="clean", resume=True)
    restated_config = replace(
        config, output=join_path(config.output, RESTATED), restates=config.output
    )
    scenarios = {"value_before": config, "value_after": restated_config}
    jobs = {
        name: partial(_reported_metrics, spark, run_config)
        for name, run_config in scenarios.items()
    }
    return _join_for_comparison(**run_concurrently(spark, jobs))


def _sensitivity_metrics(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    queries = (
        daily_volume,
        payment_comparison,
        merchant_promo_source,
        enrich_geo,
        segment_profiles,
    )
    jobs = {
        query: partial(query, spark, data_dir, settings=settings) for query in queries
    }
    daily_totals, methods, merchants, geo_matches, profiles = run_concurrently(
        spark, jobs
    ).values()
    holiday_exprs = [(literal(name), f"max({name})") for name in _HOLIDAY_ITEMS]
    return _union_sections(
        holiday=daily_totals.selectExpr(stack_rows(["item", "value"], holiday_exprs)),
        mdr_cost=methods.select("payment_method", "mdr_cost"),
        promo_source=merchants.groupBy("promo_source").count(),
        geo_method=geo_matches.groupBy("geo_match_method").count(),
        profile=profiles.filter("feature_role = 'profile'").selectExpr(
            "concat(segment_id, '/', feature)", "mean_value"
        ),
    )


def _reported_metrics(spark: SparkSession, config: RunConfig) -> DataFrame:
    run_stages(spark, config, resume=True)
    store = OutputStore(spark, config.output)
    quality_metrics = flatten_report(store.open_document(outputs.QUALITY_REPORT))
    results = store.scan_document(outputs.RESULTS, _RESULTS_SCHEMA)
    headlines = results.select("headlines.*")
    numeric_exprs = [
        (literal(name), f"double({name})")
        for name, dtype in headlines.dtypes
        if dtype in ("bigint", "double")
    ]
    analysis_metrics = _union_sections(
        headline=headlines.selectExpr(stack_rows(["item", "value"], numeric_exprs)),
        gmv=results.selectExpr("inline(categories.performance)"),
        segment=results.selectExpr("inline(segments.overview)"),
    )
    return (
        quality_metrics.filter("section != 'date_range'")
        .drop("date_value")
        .union(analysis_metrics)
    )


def _union_sections(**metrics_by_section: DataFrame) -> DataFrame:
    section_dfs = (
        df.toDF("item", "value").selectExpr(
            f"{literal(section)} AS section", "item", "double(value) AS value"
        )
        for section, df in metrics_by_section.items()
    )
    return reduce(DataFrame.union, section_dfs)


def _join_for_comparison(**metrics_by_scenario: DataFrame) -> DataFrame:
    left, right = (
        metrics.withColumnRenamed("value", name)
        for name, metrics in metrics_by_scenario.items()
    )
    return left.join(right, ["section", "item"], "full")
