"""Cache query results so that each library query runs at most once per test session."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paystrata.catalog import all_queries

QUERIES = all_queries()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_shuffle_rows(df):
    """Return the number of rows written by the plan's largest shuffle. The plan must already have been executed."""

    def max_records_written(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        return max(
            [
                metric.get().value() if metric.isDefined() else 0,
                *map(max_records_written, children),
            ]
        )

    return max_records_written(df._jdf.queryExecution().executedPlan())


class QueryResults(ThreadPoolExecutor):
    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(max_workers=4)
        self._arguments = spark, data_dir
        self._started: dict[str, Future] = {}

    def start(self, name: str) -> Future:
        if name not in self._started:
            self._started[name] = self.submit(self._run, name)
        return self._started[name]

    def __getitem__(self, name: str) -> pa.Table:
        return self.start(name).result()[0]

    def plan(self, name: str) -> str:
        return self.start(name).result()[1]

    def __exit__(self, *exc_info: object) -> None:
        self.shutdown(cancel_futures=True)

    def _run(self, name: str) -> tuple[pa.Table, str]:
        df = QUERIES[name](*self._arguments)
        return df.toArrow(), get_executed_plan(df)
