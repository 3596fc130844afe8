from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paystrata.session import configure_session
from tests.comparing import Expected
from tests.odd_rows import copy_with_edge_case_rows
from tests.results import QueryResults


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that whole queries run on",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Local session with task retries, as on a cluster. The C2 JIT is off because jobs are too short to benefit."""
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    os.environ.setdefault("OMP_NUM_THREADS", "1")
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    os.environ.setdefault("SPARK_SUBMIT_OPTS", java_options)
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure_session(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_dir(request: pytest.FixtureRequest) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")


@pytest.fixture(scope="session")
def data_dir(generated_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a copy of the generated input tables with hand-written edge case rows added."""
    return str(
        copy_with_edge_case_rows(generated_dir, tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture(scope="session")
def expected(data_dir: str) -> Expected:
    return Expected(data_dir)


@pytest.fixture(scope="session")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[QueryResults]:
    """Run the selected tests' end-to-end queries concurrently, since planning dominates their runtime."""
    with QueryResults(spark, data_dir) as query_results:
        for item in request.session.items:
            if query_name := getattr(
                item, "callspec", None
            ) and item.callspec.params.get("query"):
                query_results.start(query_name)
        yield query_results
