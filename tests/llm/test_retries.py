"""Results stay the same when tasks are lost after they have done some of their work, and run again."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark import TaskContext
from pyspark.sql import GroupedData, PandasCogroupedOps

from paystrata.llm import queries
from paystrata.operators.concurrency import run_concurrently

QUERIES = (
    queries.near_dedup,
    queries.embedding_dedup,
    queries.line_dedup,
    queries.substring_dedup,
    queries.quality_scores,
    queries.token_shards,
    queries.packed_sequences,
)


def fail_first_attempts(monkeypatch, frame_type, log):
    """Make each Python task fail once, after its first output, and leave a file in ``log``."""

    def lost_once(output):
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            (log / str(task.taskAttemptId())).touch()
            # A failure made up for this test.
            raise ConnectionError("the executor is gone")
        return output

    def replace(owner, method, wrap):
        original = getattr(owner, method)
        monkeypatch.setattr(
            owner, method, lambda self, work, schema: original(self, wrap(work), schema)
        )

    replace(
        frame_type,
        "mapInArrow",
        lambda work: lambda batches: map(lost_once, work(batches)),
    )
    replace(
        GroupedData, "applyInArrow", lambda work: lambda group: lost_once(work(group))
    )
    replace(
        PandasCogroupedOps,
        "applyInArrow",
        lambda work: lambda left, right: lost_once(work(left, right)),
    )


def test_queries_give_the_same_rows_when_their_tasks_run_twice(
    spark, generated_dir, monkeypatch, tmp_path
):
    def rows_of(query):
        return Counter(query(spark, str(generated_dir.parent / "sf0.001")).collect())

    jobs = {query.__name__: partial(rows_of, query) for query in QUERIES}
    undisturbed = run_concurrently(spark, jobs)
    fail_first_attempts(monkeypatch, type(spark.range(0)), tmp_path)
    assert run_concurrently(spark, jobs) == undisturbed
    assert all(undisturbed.values()) and len(list(tmp_path.iterdir())) > 2 * len(
        QUERIES
    )
