"""Tests for memory and disk usage when writing large tables."""

from __future__ import annotations

from paystrata.session import configure_session
from paystrata.sources.storage import OutputStore


def test_write_table_partitions_by_month_without_sorting(spark, tmp_path):
    session = spark.newSession()
    configure_session(session)
    df = session.range(900, numPartitions=1).selectExpr(
        "id", "concat('2024-0', nullif(id % 4, 0)) AS year_month"
    )
    stored_df = OutputStore(session, str(tmp_path)).write_table(
        "months", df, partition_by=["year_month"]
    )

    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        session._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort " not in plan
    assert sorted(stored_df.collect()) == df.collect()
    assert len(list(tmp_path.glob("months/year_month=*/*.parquet"))) == 4
