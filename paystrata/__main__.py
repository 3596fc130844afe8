"""Command-line interface; see ``python -m paystrata --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from paystrata.catalog import all_queries
from paystrata.plans.config import load_config, load_settings
from paystrata.plans.ingest import ingest_export
from paystrata.plans.runner import STAGES, StageError, run_stages
from paystrata.settings import DEFAULTS
from paystrata.sources.storage import OutputStore

log = logging.getLogger("paystrata")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if a stage failed or its input was missing."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except StageError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "paystrata", description="Payment analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="clean an export, build features, segment the users and report"
    )
    run.add_argument(
        "--config",
        required=True,
        help="YAML or JSON file with the inputs, the output and any settings",
    )
    run.add_argument("--stage", choices=list(STAGES), help="run only this stage")
    run.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier run finished",
    )
    run.set_defaults(command=_run)

    ingest = subparsers.add_parser(
        "ingest",
        help="store a CSV export as a Parquet table, and quarantine broken records",
    )
    ingest.add_argument("export", help="a file, folder or glob")
    ingest.add_argument(
        "output_dir",
        help="the folder for raw_records, rejected_lines and unexpected_headers",
    )
    ingest.add_argument(
        "--config", help="YAML or JSON file whose settings replace the defaults"
    )
    ingest.set_defaults(command=_run_ingest)

    query = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet input tables"
    )
    query.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="the folder with raw_transactions.parquet and the other tables"
    )
    query.add_argument(
        "--config", help="YAML or JSON file whose settings replace the defaults"
    )
    query.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    query.add_argument(
        "--output-dir",
        help="where a storing or streaming job keeps its tables between runs",
    )
    query.add_argument(
        "--since", metavar="YYYY-MM", help="the first month that a backfill stores"
    )
    query.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _run(options: argparse.Namespace) -> None:
    config = load_config(options.config)
    run_stages(_get_spark_session(), config, only=options.stage, resume=options.resume)


def _run_ingest(options: argparse.Namespace) -> None:
    settings = load_settings(options.config) if options.config else DEFAULTS
    result = ingest_export(
        options.export,
        OutputStore(_get_spark_session(), options.output_dir),
        settings.cleaning,
    )
    result.groupBy("line_status").count().orderBy("line_status").show()


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    if options.output_dir and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} stores nothing; use --save to keep its result"
        )
    if options.since and "since" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} is not a backfill, so --since does not apply")
    settings = options.config and load_settings(options.config)
    kwargs = {
        "output_dir": options.output_dir,
        "since": options.since,
        "settings": settings,
    }
    result = query(
        _get_spark_session(),
        options.data_dir,
        **{name: value for name, value in kwargs.items() if value},
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:<27} {inspect.getdoc(query).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("paystrata").getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
