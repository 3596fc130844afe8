"""Test concurrent job execution and shuffle cleanup."""

from __future__ import annotations

import threading
import time
from functools import partial

import pytest

from paystrata.operators import concurrency
from paystrata.operators.concurrency import MAX_LARGE_JOBS, run_large_jobs
from paystrata.session import release_finished_work


def test_large_jobs_run_concurrently_up_to_limit_and_each_triggers_cleanup(
    spark, monkeypatch
):
    barrier = threading.Barrier(MAX_LARGE_JOBS, timeout=60)
    thread_ids = set()
    release_calls = []
    monkeypatch.setattr(concurrency, "release_finished_work", release_calls.append)

    def square(number):
        thread_ids.add(threading.get_ident())
        barrier.wait()
        return number * number

    numbers = range(3 * MAX_LARGE_JOBS)
    assert run_large_jobs(spark, {n: partial(square, n) for n in numbers}) == {
        n: n * n for n in numbers
    }
    assert (len(thread_ids), len(release_calls)) == (MAX_LARGE_JOBS, len(numbers))


def test_large_job_exception_is_propagated(spark):
    with pytest.raises(ZeroDivisionError):
        run_large_jobs(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})


def test_release_finished_work_removes_only_unreferenced_shuffles(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def run_shuffle():
        df = spark.range(10).repartition(2, "id")
        df.collect()
        (shuffle_id,) = df._jdf.queryExecution().executedPlan().context().shuffleIds()
        return df, shuffle_id

    active_df, active_shuffle_id = run_shuffle()
    finished_shuffle_id = run_shuffle()[1]
    deadline = time.monotonic() + 60
    while tracker.containsShuffle(finished_shuffle_id) and time.monotonic() < deadline:
        release_finished_work(spark)
        time.sleep(0.5)
    assert not tracker.containsShuffle(finished_shuffle_id) and tracker.containsShuffle(
        active_shuffle_id
    )
    assert len(active_df.collect()) == 10
