"""Tests for the configuration, the stage runner, and an end-to-end CLI run on a synthetic CSV export."""

from __future__ import annotations

import csv
import json
import random
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from paystrata.__main__ import main
from paystrata.plans import outputs, runner
from paystrata.plans.config import RunConfig, load_config
from paystrata.segments.model import SegmentModel
from paystrata.segments.queries import segment_profiles
from paystrata.settings import DEFAULTS
from paystrata.sources import files, storage
from paystrata.sources.inputs import Inputs
from paystrata.sources.storage import OutputStore
from tests.building import make_box, feature, payment, write_tables


class FakeStages:
    """Stub the pipeline stages to write empty outputs. The stage named by ``broken`` raises an error instead."""

    def __init__(self, monkeypatch):
        self.broken = None
        for name, stage in runner.STAGES.items():
            monkeypatch.setitem(
                runner.STAGES, name, replace(stage, run=partial(self.run, name))
            )

    def run(self, name, spark, config):
        if name == self.broken:
            raise OSError("disk full")
        for output in runner.STAGES[name].writes:
            OutputStore(spark, config.output).write_document(output, {})


@pytest.fixture
def fake(monkeypatch):
    return FakeStages(monkeypatch)


@pytest.fixture
def config(tmp_path):
    return RunConfig(Inputs(str(tmp_path / "*.csv")), str(tmp_path / "out"))


def test_missing_input_error_names_upstream_stage(spark, config, fake):
    runner.run_stages(spark, config, only="clean")
    with pytest.raises(runner.StageError, match="run the features stage first"):
        runner.run_stages(spark, config, only="report")


def test_run_stops_on_failure_and_resumes_from_failed_stage(spark, config, fake):
    fake.broken = "segment"
    with pytest.raises(runner.StageError, match="Stage segment failed: disk full"):
        runner.run_stages(spark, config)
    assert not Path(config.output, outputs.RESULTS).exists()
    fake.broken = None
    assert runner.run_stages(spark, config, resume=True) == ["segment", "report"]
    assert runner.run_stages(spark, config, resume=True) == []
    assert runner.run_stages(spark, config) == list(runner.STAGES)


def test_resume_reruns_stale_stages_after_upstream_rerun_or_settings_change(
    spark, config, fake
):
    runner.run_stages(spark, config)
    runner.run_stages(spark, config, only="features")
    assert runner.run_stages(spark, config, resume=True) == ["segment", "report"]
    updated_config = replace(
        config, settings=DEFAULTS.override({"cleaning": {"legacy_android_below": 9}})
    )
    assert runner.run_stages(spark, updated_config, resume=True) == list(runner.STAGES)


def test_resume_reruns_all_stages_when_progress_file_is_truncated(spark, config, fake):
    runner.run_stages(spark, config)
    files.write_text(
        spark, files.join_path(config.output, outputs.PROGRESS), ['{"clean": ']
    )
    assert runner.run_stages(spark, config, resume=True) == list(runner.STAGES)


def test_resume_reruns_all_stages_when_export_changes(spark, config, fake, tmp_path):
    (tmp_path / "export.csv").write_text("first")
    runner.run_stages(spark, config)
    assert runner.run_stages(spark, config, resume=True) == []
    (tmp_path / "export.csv").write_text("the second")
    assert runner.run_stages(spark, config, resume=True) == list(runner.STAGES)


def test_report_rejects_stale_outputs_after_clean_stage_rerun(spark, config, fake):
    runner.run_stages(spark, config)
    runner.run_stages(spark, config, only="clean")
    with pytest.raises(
        runner.StageError, match="another export; rerun the features stage first"
    ):
        runner.run_stages(spark, config, only="report")


def test_resume_rebuilds_missing_model_and_truncated_document(spark, config, fake):
    runner.run_stages(spark, config)
    Path(config.output, outputs.MODEL, "model_centres.parquet").unlink()
    assert runner.run_stages(spark, config, resume=True) == ["segment", "report"]
    files.write_text(
        spark,
        files.join_path(config.output, outputs.RESULTS),
        ['{\n  "headlines": {\n  }'],
    )
    assert runner.run_stages(spark, config, resume=True) == ["report"]


def test_rejects_unknown_profile_column(spark, tmp_path):
    with pytest.raises(ValueError, match="shoe_size"):
        segment_profiles(
            spark,
            str(tmp_path),
            DEFAULTS.override({"segmentation": {"profile_numbers": ["shoe_size"]}}),
        )


def test_example_config_matches_defaults():
    pytest.importorskip("yaml")
    assert (
        load_config(Path(__file__).parents[1] / "config.example.yaml").settings
        == DEFAULTS
    )


def test_settings_override_coerces_types_and_rejects_unknown_keys():
    overrides = {
        "calendar": {"lebaran_end": "2024-04-09"},
        "proxies": {"signals": {"student": [8299]}},
    }
    settings = DEFAULTS.override(overrides)
    assert (settings.calendar.lebaran_end, settings.calendar.lebaran_days) == (
        date(2024, 4, 9),
        3,
    )
    assert (settings.proxies.signals.student, settings.proxies.signals.vehicle) == (
        ("8299",),
        ("5541",),
    )
    with pytest.raises(ValueError, match="alpah"):
        DEFAULTS.override({"analysis": {"alpah": 0.01}})


def test_cli_reports_missing_input(spark, tmp_path, caplog):
    (tmp_path / "run.json").write_text(
        json.dumps({"inputs": {"raw_transactions": "absent.csv"}, "output": "out"})
    )
    assert (
        main(["run", "--config", str(tmp_path / "run.json"), "--stage", "features"])
        == 1
    )
    assert "run the clean stage first" in caplog.text


def test_cli_lists_queries_and_saves_results(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "Payments per day" in capsys.readouterr().out
    data_dir = write_tables(tmp_path, raw_transactions=[payment()] * 2)
    assert (
        main(["query", "daily_volume", data_dir, "--save", str(tmp_path / "days")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "days")).first()[1:3] == (2, False)

    custom_config = {
        "calendar": {"lebaran_start": "2024-03-10", "lebaran_end": "2024-03-16"},
        "output": "unused",
    }
    (tmp_path / "own.json").write_text(json.dumps(custom_config))
    options = [
        "--config",
        str(tmp_path / "own.json"),
        "--save",
        str(tmp_path / "own_days"),
    ]
    assert main(["query", "daily_volume", data_dir, *options]) == 0
    assert spark.read.parquet(str(tmp_path / "own_days")).first()[1:3] == (2, True)


@pytest.fixture(scope="module")
def finished_run(spark, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    rng = random.Random(7)
    choices = {
        "user_id": [f"u{n}" for n in range(25)],
        "transaction_amount": [str(n * 500) for n in range(60)],
        "transaction_date": [
            f"{day}/{month}/2024" for month in (3, 4, 5) for day in range(1, 32)
        ],
        "merchant_id": list("aaabbc"),
        "merchant_category_id": ["5411", "5812", "7230", "8211", "5541"],
        "geo_location": ["0.5, 100.5", "0.5, 101.5", "1.1, 101.7", "unknown"],
        "payment_method": ["balance", "credit_card"],
        "user_agent": ["Android 7", "Android 12", "iPhone"],
        "loyalty_program": ["yes"] + ["no"] * 12,
        "merchant_rating": ["", *"12345"],
        "transaction_status": ["completed"] * 5 + ["failed", ""],
        **dict.fromkeys(
            ["discount_applied", "transaction_notes", "is_refunded"],
            ["yes", "no", "no", "no", "no"],
        ),
    }
    rows = [
        payment(
            transaction_id=f"t{n}", **{k: rng.choice(v) for k, v in choices.items()}
        )
        for n in range(200)
    ]
    write_tables(
        run_dir,
        raw_transactions=rows,
        later_pulls=[],
        admin_boundaries=[
            feature(0, [make_box(100, 0, 101, 1)]),
            feature(1, [make_box(101, 0, 102, 1)]),
        ],
        merchant_categories=[
            ("5411", "Food", "Essentials"),
            ("5812", "Meals", "Food & Dining"),
        ],
        province_aliases=[],
        region_groups=[],
    )
    with open(run_dir / "export.csv", "w", newline="") as export_file:
        csv.writer(export_file, delimiter=";").writerows(
            [rows[0], *(row.values() for row in rows)]
        )
    mcc_lines = [
        "merchant_category_id,description,mcc_group",
        "5411,Food,Essentials",
        "5812,Meals,Food & Dining",
    ]
    (run_dir / "codes.csv").write_text("\n".join(mcc_lines))
    inputs = {
        "raw_transactions": "export.csv",
        "merchant_categories": "codes.csv",
        "admin_boundaries": "admin_boundaries.parquet",
    }
    settings = {"segmentation": {"k_min": 2, "k_max": 3, "n_starts": 2}}
    (run_dir / "run.json").write_text(
        json.dumps({"inputs": inputs, "output": "out", **settings})
    )
    with pytest.MonkeyPatch.context() as patch:
        # Force every unbounded report section to be streamed, as it would be on a large dataset.
        patch.setattr(storage, "ROWS_IN_MEMORY", 1)
        assert main(["run", "--config", str(run_dir / "run.json")]) == 0
    return run_dir


def test_saved_model_reproduces_saved_segments(spark, finished_run):
    store = OutputStore(spark, str(finished_run / "out"))
    scored_df = SegmentModel.load(spark, store.path(outputs.MODEL)).score(
        store.read_table(outputs.USERS)
    )
    stored_df = store.read_table(outputs.SEGMENTS)
    actual, expected = (
        dict(df.select("user_id", "segment_id").collect())
        for df in (scored_df, stored_df)
    )
    assert actual == expected
    profiles = store.read_document(outputs.SEGMENT_PROFILES)
    assert [score["k"] for score in profiles["k_scores"]] == [2, 3]
    assert (
        profiles["selected_k"] == len(profiles["personas"]) == len(set(actual.values()))
    )
    assert store.read_document(outputs.FEATURE_META)["n_features"] == 97


def test_feasibility_table_lists_required_data_for_attributes_without_proxy(
    finished_run,
):
    (csv_path,) = Path(finished_run).glob(f"**/{outputs.FEASIBILITY}/*.csv")
    (row,) = csv.DictReader(csv_path.read_text(encoding="utf-8").splitlines())
    assert (
        row["attribute"] == "industry"
        and row["reason"]
        and "employer" in row["data_needed"]
    )
