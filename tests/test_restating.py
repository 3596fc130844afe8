"""Tests that restating a run's clean table after later pulls matches a full rebuild from the merged export."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from paystrata.dataset import Dataset
from paystrata.plans import ingest, outputs
from paystrata.plans.config import RunConfig
from paystrata.plans.runner import StageError, run_stages
from paystrata.sources.inputs import Inputs
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.storage import OutputStore
from tests.building import (
    make_box,
    column,
    feature,
    payment,
    pending,
    make_pull,
    raw,
    write_tables,
)
from tests.test_stages import FakeStages

UNTOUCHED = [
    payment(transaction_id="alone", merchant_name="n/a"),
    *[payment(transaction_id="stays twice")] * 2,
    *[payment(transaction_id="n/a")] * 2,
]
REPLACED = [
    pending(transaction_id=" resolves", merchant_name="n/a"),
    *[payment(transaction_id="was twice")] * 2,
]
LATEST_VERSIONS = [
    payment(transaction_id="resolves ", geo_location="-5.0, 120.0"),
    payment(transaction_id="was twice", user_id="budi"),
    payment(transaction_id="late"),
]
PULLS = [
    *(
        make_pull(row_id, 12, **record)
        for row_id, record in enumerate(LATEST_VERSIONS)
        for _ in range(2)
    ),
    make_pull(8, 6, transaction_id="resolves", transaction_status="failed"),
    make_pull(9, 6, transaction_id="?"),
]


def make_original_and_restated_runs(spark, base_dir):
    input_dir = write_tables(
        base_dir / "in",
        later_pulls=PULLS,
        admin_boundaries=[feature(0, [make_box(100, 0, 102, 2)])],
    )
    lines = [
        EXPORT_COLUMNS,
        *(record.values() for record in UNTOUCHED + REPLACED),
        ["too many"] * 18,
    ]
    (base_dir / "export.csv").write_text(
        "".join(";".join(fields) + "\n" for fields in lines)
    )
    inputs = replace(
        Inputs.in_folder(spark, input_dir),
        raw_transactions=str(base_dir / "export.csv"),
    )
    original_config = RunConfig(inputs, str(base_dir / "first"))
    return original_config, replace(
        original_config,
        output=str(base_dir / "restated"),
        restates=original_config.output,
    )


def test_restatement_cleans_only_pulled_records_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    original_config, restated_config = make_original_and_restated_runs(spark, tmp_path)
    run_stages(spark, original_config, only="clean")
    original_clean, cleaned_ids = Dataset.clean, []

    def spy_clean(dataset, df):
        cleaned_ids.extend(column(df, "transaction_id"))
        return original_clean(dataset, df)

    monkeypatch.setattr(Dataset, "clean", spy_clean)
    run_stages(spark, restated_config, only="clean")
    assert sorted(cleaned_ids) == sorted(
        record["transaction_id"] for record in LATEST_VERSIONS
    )

    store = OutputStore(spark, restated_config.output)
    merged_df = raw(spark, *UNTOUCHED, *LATEST_VERSIONS)
    restated_df = store.read_table(outputs.CLEAN)
    rebuilt_df = original_clean(Dataset(spark, original_config.inputs), merged_df)
    assert restated_df.dtypes == rebuilt_df.dtypes and Counter(
        restated_df.collect()
    ) == Counter(rebuilt_df.collect())
    report = store.read_document(outputs.QUALITY_REPORT)
    assert (
        report["flags"]["dq_duplicate_transaction_id"] == 4
        and report["summary"]["n_transactions"] == 8
    )
    assert report["ingestion"]["n_quarantined_lines"] == 1 and not store.has(
        ingest.RAW_TABLE
    )
    assert column(store.read_table(outputs.UNMERGED_PULLS), "pull_row_id") == [9]


def test_restatement_reruns_on_new_pulls_and_fails_on_changed_export(
    spark, tmp_path, monkeypatch
):
    FakeStages(monkeypatch)
    original_config, restated_config = make_original_and_restated_runs(spark, tmp_path)
    with pytest.raises(StageError, match="rerun its clean stage"):
        run_stages(spark, restated_config)
    run_stages(spark, original_config, only="clean")
    assert [
        run_stages(spark, restated_config, only="clean", resume=True) for _ in range(2)
    ] == [["clean"], []]

    write_tables(tmp_path / "in", later_pulls=PULLS[:1])
    assert [
        run_stages(spark, config, only="clean", resume=True)
        for config in (original_config, restated_config)
    ] == [[], ["clean"]]

    (tmp_path / "export.csv").write_text(";".join(EXPORT_COLUMNS))
    with pytest.raises(StageError, match="from another export"):
        run_stages(spark, restated_config, resume=True)
