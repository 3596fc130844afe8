"""Run the pipeline stages in order, individually, or by resuming a previous run."""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import reduce
from json import JSONDecodeError

from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.sql import literal
from paystrata.plans import outputs, stages
from paystrata.plans.config import RunConfig
from paystrata.segments.model import CENTRES_TABLE, SCALING_TABLE
from paystrata.session import release_finished_work, configure_session
from paystrata.sources import files
from paystrata.sources.storage import OutputStore

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """A stage failed or could not start; no downstream stage was run."""


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. ``inputs`` lists source tables; ``reads`` and ``writes`` list pipeline outputs."""

    run: Callable[[SparkSession, RunConfig], None]
    writes: tuple[str, ...]
    reads: tuple[str, ...] = ()
    inputs: tuple[str, ...] = ()


_PLACE_TABLES = (
    "admin_boundaries",
    "province_aliases",
    "region_groups",
    "city_centroids",
)
_MODEL_TABLES = (SCALING_TABLE, CENTRES_TABLE)

STAGES = {
    "clean": Stage(
        stages.clean_stage,
        inputs=("raw_transactions", "export_lines", *_PLACE_TABLES),
        writes=(outputs.CLEAN, outputs.QUALITY_REPORT),
    ),
    "features": Stage(
        stages.features_stage,
        inputs=("merchant_categories",),
        reads=(outputs.CLEAN,),
        writes=(
            outputs.ENRICHED,
            outputs.USERS,
            outputs.USER_MEASURES,
            outputs.DICTIONARY,
            outputs.FEASIBILITY,
            outputs.FEATURE_META,
        ),
    ),
    "segment": Stage(
        stages.segment_stage,
        reads=(outputs.USERS,),
        writes=(
            outputs.SEGMENTS,
            outputs.SEGMENT_PROFILES,
            *(f"{outputs.MODEL}/{name}" for name in _MODEL_TABLES),
        ),
    ),
    "report": Stage(
        stages.report_stage,
        reads=(
            outputs.QUALITY_REPORT,
            outputs.ENRICHED,
            outputs.USERS,
            outputs.USER_MEASURES,
            outputs.FEATURE_META,
            outputs.SEGMENTS,
            outputs.SEGMENT_PROFILES,
        ),
        writes=(outputs.RESULTS, outputs.PROMO_SOURCES, outputs.MAP_SAMPLE),
    ),
}


def run_stages(
    spark: SparkSession,
    config: RunConfig,
    only: str | None = None,
    resume: bool = False,
) -> list[str]:
    """Run all stages, or ``only`` the named one, and return the names of the executed stages.

    With ``resume``, a stage is skipped if it completed with the same configuration and input files, its
    outputs are intact, and no upstream stage has started since. A stage never reads an output made stale
    by an upstream rerun.
    """
    if only is not None and only not in STAGES:
        raise ValueError(f"Unknown stage {only!r}; the stages are {list(STAGES)}")
    configure_session(spark)
    store = OutputStore(spark, config.output)
    finished = _finished_stages(store)
    if config.restates:
        _check_restated_run(
            spark, replace(config, output=config.restates, restates=None)
        )

    executed_stages = []
    for index, (name, stage) in enumerate(STAGES.items()):
        if only not in (None, name):
            continue
        fingerprint = _fingerprint(spark, config, name)
        if (
            resume
            and finished.get(name) == fingerprint
            and all(map(store.has, stage.writes))
        ):
            log.info("Stage %s is already done", name)
            continue
        _check_inputs(store, name, finished)
        finished = {
            upstream: finished[upstream]
            for upstream in list(STAGES)[:index]
            if upstream in finished
        }
        store.write_document(outputs.PROGRESS, finished)
        _run(spark, config, name)
        finished[name] = fingerprint
        store.write_document(outputs.PROGRESS, finished)
        executed_stages.append(name)
    return executed_stages


def describe_outputs(store: OutputStore) -> DataFrame:
    """Return row, user and column counts of the main outputs for reconciliation."""
    summaries = []
    for output in (outputs.CLEAN, outputs.ENRICHED, outputs.USERS, outputs.SEGMENTS):
        table = store.read_table(output)
        summaries.append(
            _describe_output(
                output, table, "count(*)", "count(DISTINCT user_id)", len(table.columns)
            )
        )

    schema = "headlines struct<n_transactions: bigint>, segments struct<sizes: array<struct<n_users: bigint>>>"
    results = store.scan_document(outputs.RESULTS, schema)
    n_users_expr = (
        "aggregate(segments.sizes.n_users, 0L, (total, size) -> total + size)"
    )
    summaries.append(
        _describe_output(
            outputs.RESULTS, results, "headlines.n_transactions", n_users_expr, None
        )
    )
    return reduce(DataFrame.union, summaries)


def _describe_output(
    output: str,
    df: DataFrame,
    n_rows_expr: str,
    n_users_expr: str,
    n_columns: int | None,
) -> DataFrame:
    return df.selectExpr(
        f"{literal(output.removesuffix('.json'))} AS output_name",
        f"{literal(_producer_stage(output))} AS stage",
        f"{n_rows_expr} AS n_rows",
        f"{n_users_expr} AS n_users",
        f"int({literal(n_columns)}) AS n_columns",
    )


def _finished_stages(store: OutputStore) -> dict[str, str]:
    """Return each finished stage's fingerprint. A progress file that is missing or truncated by a crash is ignored."""
    try:
        return store.read_document(outputs.PROGRESS)
    except (FileNotFoundError, JSONDecodeError):
        return {}


def _fingerprint(spark: SparkSession, config: RunConfig, stage_name: str) -> str:
    """Hash the configuration and the sizes and modification times of a stage's external input files."""
    paths = [
        path
        for table in STAGES[stage_name].inputs
        if (path := getattr(config.inputs, table))
    ]
    if stage_name == "clean" and config.restates:
        paths.append(config.inputs.path("later_pulls"))
    if stage_name == "segment" and config.saved_model:
        paths += [files.join_path(config.saved_model, table) for table in _MODEL_TABLES]
    return hashlib.sha256(
        repr((config, files.signature(spark, paths))).encode()
    ).hexdigest()


def _check_restated_run(spark: SparkSession, base_config: RunConfig) -> None:
    store = OutputStore(spark, base_config.output)
    if _finished_stages(store).get("clean") != _fingerprint(
        spark, base_config, "clean"
    ) or not store.has(outputs.CLEAN):
        raise StageError(
            f"{store.path(outputs.CLEAN)} is missing or from another export; rerun its clean stage first"
        )


def _check_inputs(
    store: OutputStore, stage_name: str, finished: Collection[str]
) -> None:
    for dependency in STAGES[stage_name].reads:
        if not store.has(dependency):
            raise StageError(
                f"Stage {stage_name} needs {store.path(dependency)}; run the {_producer_stage(dependency)} stage first"
            )
        if _producer_stage(dependency) not in finished:
            rerun_stage = next(stage for stage in STAGES if stage not in finished)
            raise StageError(
                f"{store.path(dependency)} may be from another export; rerun the {rerun_stage} stage first"
            )


def _producer_stage(output: str) -> str:
    return next(name for name, stage in STAGES.items() if output in stage.writes)


def _run(spark: SparkSession, config: RunConfig, stage_name: str) -> None:
    log.info("Stage %s started", stage_name)
    start_time = time.monotonic()
    try:
        STAGES[stage_name].run(spark, config)
    except Exception as error:
        raise StageError(f"Stage {stage_name} failed: {error}") from error
    release_finished_work(spark)
    log.info("Stage %s finished in %.1f s", stage_name, time.monotonic() - start_time)
