"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from paystrata.session import release_finished_work

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_LARGE_JOBS = 3


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[Key, Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> dict[Key, Result]:
    """Run ``jobs`` in a thread pool and return their results by key.

    Jobs inherit the caller's job group and scheduler pool. The first failure in submission order is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job))
            for key, job in jobs.items()
        }
        return {key: future.result() for key, future in futures.items()}


def run_large_jobs(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run query-heavy jobs with ``run_concurrently``, keeping driver memory from growing with the number of jobs."""

    def run_and_release(job: Callable[[], Result]) -> Result:
        result = job()
        release_finished_work(spark)
        return result

    return run_concurrently(
        spark,
        {key: partial(run_and_release, job) for key, job in jobs.items()},
        MAX_LARGE_JOBS,
    )
