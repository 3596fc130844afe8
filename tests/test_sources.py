"""Tests for CSV, JSON and table storage. The malformed lines and files are synthetic."""

from __future__ import annotations

import csv
import json
import shutil
import subprocess
import sys
from datetime import date
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest

from paystrata.plans import outputs
from paystrata.plans.config import RunConfig
from paystrata.plans.ingest import HEADER_REPORT, QUARANTINE, RAW_TABLE, ingest_lines
from paystrata.plans.stages import clean_stage
from paystrata.settings import DEFAULTS
from paystrata.sources import storage
from paystrata.sources.csv_exports import parse_export_lines, read_export_lines
from paystrata.sources.files import TemporaryFolder
from paystrata.sources.inputs import Inputs
from paystrata.sources.keyed_table import KeyedTable
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.scratch import materialized, create_scratch_folder
from paystrata.sources.storage import OutputStore
from tests.brute_force import split_csv_line
from tests.building import column, make_df, index_by_key, payment, pending, records

HEADER = ";".join(EXPORT_COLUMNS)
RECORD = ";".join(payment().values())
SINGLE_LINE_SETTINGS = DEFAULTS.override({"cleaning": {"csv_multiline": False}})


def test_line_parser_matches_reference_on_special_character_combinations(spark):
    texts = [
        "".join(chars)
        for size in range(1, 6)
        for chars in product('a;"\\', repeat=size)
    ]
    texts += ['"' + 'x""' * 20_000 + '";y', 'a\rb;"c\rd"', "\t"]
    lines = make_df(
        spark, "export_lines", [(n, "f", n + 2, text) for n, text in enumerate(texts)]
    )
    parsed = index_by_key(parse_export_lines(lines), "line_text")
    for text in texts:
        fields = [
            parsed[text][name]
            for name in EXPORT_COLUMNS
            if parsed[text][name] is not None
        ]
        assert (fields or None) == split_csv_line(text)
        assert parsed[text]["line_status"] == ("short" if fields else "rejected")


def test_ingest_quarantines_malformed_lines_reports_headers_and_overwrites_outputs(
    spark, tmp_path
):
    lines = [
        (1, "good", 1, f"\N{BYTE ORDER MARK}{HEADER}\r"),
        (2, "good", 2, " N/A " + ";" * 16 + "\r"),
        (3, "good", 3, "  \r"),
        (4, "good", 4, ";" * 17 + "\r"),
        (5, "quoted", 1, ";".join(f'"{name}"' for name in EXPORT_COLUMNS)),
        (6, "wrong", 1, "id;user"),
        (7, "wrong", 2, "t;u"),
    ]
    store = OutputStore(spark, str(tmp_path))
    ingest_lines(
        make_df(
            spark, "export_lines", [(9, "earlier", 2, "x"), (10, "earlier", 3, '"')]
        ),
        store,
    )
    actual = index_by_key(
        ingest_lines(make_df(spark, "export_lines", lines), store), "line_id"
    )

    assert {line_id: row["line_status"] for line_id, row in actual.items()} == {
        2: "ok",
        4: "rejected",
        7: "short",
    }
    assert (
        actual[2]["transaction_id"],
        actual[2]["is_refunded"],
        actual[7]["is_refunded"],
    ) == (" N/A ", "", None)
    assert sorted(column(store.read_table(RAW_TABLE), "line_id")) == [2, 7]
    assert store.read_table(QUARANTINE).select(
        "line_id", "file_name", "line_no", "line_text"
    ).collect() == [lines[3]]
    assert column(store.read_table(HEADER_REPORT), "file_name") == ["wrong"]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    contents = {
        "large.csv": [f"line {n}\r" if n % 7 else "" for n in range(400)],
        "small.csv": ["only"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    rows = index_by_key(read_export_lines(session, str(tmp_path)), "line_id").values()
    assert {
        (Path(row["file_name"]).name, row["line_no"]): row["line_text"] for row in rows
    } == {
        (name, line_no): text
        for name, lines in contents.items()
        for line_no, text in enumerate(lines, 1)
    }


def test_csv_export_is_read_verbatim_by_column_name(spark, tmp_path):
    rows = [
        payment(
            merchant_name='"A"; \\ B\nC', merchant_category_id="0541", user_id=" N/A "
        ),
        pending(),
    ]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8-sig") as export:
        writer = csv.DictWriter(
            export, [*reversed(EXPORT_COLUMNS), "extra"], delimiter=";"
        )
        writer.writeheader()
        writer.writerows(rows)
    assert (
        records(
            Inputs(str(tmp_path / "export.csv"))
            .read(spark, "raw_transactions")
            .orderBy("user_id")
        )
        == rows
    )


@pytest.mark.parametrize(
    "settings", [SINGLE_LINE_SETTINGS, DEFAULTS], ids=["by line", "multi-line"]
)
@pytest.mark.parametrize(
    "broken",
    ['t;"x' + ";" * 15, ";" * 16 + '"x', ";" * 17],
    ids=["quote", "last", "surplus"],
)
def test_direct_read_raises_on_malformed_record(spark, tmp_path, settings, broken):
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, RECORD, broken, RECORD, ""])
    )
    with pytest.raises(
        Exception, match="is broken|unclosed quote|MALFORMED|FAILED_READ_FILE"
    ):
        Inputs(str(tmp_path / "export.csv")).read(
            spark, "raw_transactions", settings
        ).select("user_id").collect()


def test_clean_stage_splits_csv_across_partitions_and_quarantines_malformed_lines(
    spark, tmp_path
):
    def make_line(transaction_id):
        return ";".join(reversed(payment(transaction_id=transaction_id).values()))

    lines = [make_line(f"t{n}") for n in range(1000)]
    lines[3], lines[500], lines[900] = (
        f'"{lines[3]}',
        f"{lines[500]};surplus",
        "no;failed",
    )
    (tmp_path / "export.csv").write_text(
        "\r\n".join([";".join(reversed(EXPORT_COLUMNS)), *lines, ""])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    clean_stage(
        session,
        RunConfig(
            Inputs(str(tmp_path / "export.csv")),
            str(tmp_path / "out"),
            settings=SINGLE_LINE_SETTINGS,
        ),
    )

    store = OutputStore(spark, str(tmp_path / "out"))
    clean_df = store.read_table(outputs.CLEAN)
    assert index_by_key(clean_df, "transaction_id").keys() == {
        None,
        *(f"t{n}" for n in range(1000) if n not in (3, 500, 900)),
    }
    assert len(clean_df.columns) == 53 and sorted(
        column(store.read_table(QUARANTINE), "line_no")
    ) == [5, 502]
    assert (
        store.read_document(outputs.QUALITY_REPORT)["ingestion"]["n_quarantined_lines"]
        == 2
    )
    assert (
        len(
            {
                line_id >> 33
                for line_id in column(store.read_table(RAW_TABLE), "line_id")
            }
        )
        > 3
    )


def test_boundary_properties_are_configurable_and_must_exist(spark, tmp_path):
    feature = {
        "properties": {"prov": "Upland", "name": "Port", "kind": None, "area": 7},
        "geometry": None,
    }
    (tmp_path / "shapes.geojson").write_text(json.dumps({"features": [feature]}))
    inputs = Inputs(admin_boundaries=str(tmp_path / "shapes.geojson"))
    property_names = {"province": "prov", "city": "name", "city_type": "kind"}
    settings = DEFAULTS.override({"geography": {"boundary_properties": property_names}})
    assert inputs.read(spark, "admin_boundaries", settings).collect() == [
        (0, "Upland", "Port", None, None)
    ]
    with pytest.raises(ValueError, match="NAME_1"):
        inputs.read(spark, "admin_boundaries")


def test_export_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "export.csv").write_text(HEADER.replace("user_id", "payer") + "\n")
    with pytest.raises(ValueError, match="user_id"):
        Inputs(str(tmp_path / "export.csv")).read(spark, "raw_transactions")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product('a,"\\\n\r #', repeat=size)
    ]
    texts += [
        None,
        "null",
        "007",
        "\N{SNOWMAN}" * 30_000,
        "\0a\0",
        "\N{BYTE ORDER MARK}a",
    ]
    rows = [
        (text, n, n / 7 * 10.0 ** (n % 40 - 20), text) for n, text in enumerate(texts)
    ]
    df = make_df(
        spark,
        "first string, n bigint, amount double, last string",
        [*rows, (None,) * 4],
    )
    store = OutputStore(spark, str(tmp_path))
    store.write_csv("table", df.limit(1))
    store.write_csv("table", df)
    assert index_by_key(store.read_csv("table", df.schema), "n") == index_by_key(
        df, "n"
    )
    assert list((tmp_path / "table").glob("*.csv.gz"))


def test_write_table_overwrites_all_partitions_regardless_of_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    store = OutputStore(session, str(tmp_path))
    for months in (["2024-03", None], ["2024-04"], []):
        store.write_table(
            "table",
            make_df(
                session, "month string, n bigint", [(month, 1) for month in months]
            ),
            ["month"],
        )
        assert set(column(store.read_table("table"), "month")) == set(months)


def test_missing_or_incomplete_output_raises_file_not_found(spark, tmp_path):
    (tmp_path / "unfinished").mkdir()
    for name in ("absent", "unfinished"):
        with pytest.raises(FileNotFoundError, match=name):
            OutputStore(spark, str(tmp_path)).read_csv(name, "a string")


@pytest.mark.parametrize("name", ["", ".", "/", "../other", "a/.."])
def test_output_path_must_be_inside_store_root(spark, tmp_path, name):
    with pytest.raises(ValueError, match="inside the folder"):
        OutputStore(spark, str(tmp_path)).write_table(name, spark.range(1))


def test_document_is_written_as_single_strict_json_file(spark, tmp_path):
    store = OutputStore(spark, str(tmp_path))
    store.write_document("report.json", {"old": "x" * 999})
    store.write_document(
        "report.json",
        {"city": "Bén", "rows": [{"day": date(2024, 3, 1), "lift": float("inf")}]},
    )
    expected = {"city": "Bén", "rows": [{"day": "2024-03-01", "lift": None}]}
    assert (
        json.loads((tmp_path / "report.json").read_text("utf-8"))
        == store.read_document("report.json")
        == expected
    )


def test_large_sections_are_serialized_and_read_in_parallel(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(2_000).orderBy("id", ascending=False)
    df = df.selectExpr(
        "id",
        r"'Bén\n\": [' AS text",
        "DATE '2024-03-01' AS day",
        "array(double('nan'), .5D) AS x",
    )
    monkeypatch.setattr(
        type(df),
        "toLocalIterator",
        Mock(side_effect=AssertionError("Rows left the tasks")),
    )
    monkeypatch.setattr(storage.files, "_TRANSFER_BYTES", 1_001)
    store = OutputStore(session, str(tmp_path))
    other_sections = {
        "rows": [{"id": -1}],
        "none": df.limit(0),
        "names": ['a": [', "]"],
        "note": "{",
    }
    store.write_document(
        "report.json", {"nested": {"rows": df, "n": 7}, **other_sections}
    )

    expected = [
        {"id": n, "text": 'Bén\n": [', "day": "2024-03-01", "x": [None, 0.5]}
        for n in reversed(range(2_000))
    ]
    assert store.read_document("report.json") == {
        "nested": {"rows": expected, "n": 7},
        **other_sections,
        "none": [],
    }
    report = store.open_document("report.json")
    items = report.items(
        ["nested", "rows"], "id bigint, text string, day string, x array<double>"
    )
    assert storage.records(items, sort=True) == expected[::-1]
    assert items.selectExpr("spark_partition_id()").distinct().count() > 1
    assert report.items(["none"], "id bigint").isEmpty()
    parts = report.parts(
        "nested struct<n: int>, rows array<struct<id: int>>, names array<string>"
    )
    assert storage.records(parts) == [
        {"nested": {"n": 7}, "rows": [{"id": -1}], "names": other_sections["names"]}
    ]
    store.write_document(
        "outer.json", {"inner": store.include("report.json"), "after": 1}
    )
    parts = store.scan_document(
        "outer.json", "inner struct<rows: array<struct<id: int>>>, after int"
    )
    assert storage.records(parts) == [{"inner": {"rows": [{"id": -1}]}, "after": 1}]


def test_large_section_is_fully_streamed_and_failed_write_preserves_existing_document(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "ROWS_IN_MEMORY", 3)
    store = OutputStore(spark, str(tmp_path))
    small_section, large_section = (
        storage.section(spark.range(size)) for size in (3, 50)
    )
    assert isinstance(small_section, list) and storage.get_first_record(
        large_section
    ) == {"id": 0}
    store.write_document(
        "inner.json",
        {"short": small_section, "long": large_section, "none": [], "text": "a\nb"},
    )
    store.write_document("outer.json", {"inner": store.include("inner.json")})
    with pytest.raises(TypeError):
        store.write_document(
            "outer.json", {"long": large_section, "unwritable": object()}
        )

    expected = {
        "short": small_section,
        "long": [{"id": n} for n in range(50)],
        "none": [],
        "text": "a\nb",
    }
    assert store.read_document("outer.json") == {"inner": expected}
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "inner.json",
        "outer.json",
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path))
    with materialized(spark.range(3), "test") as df:
        folder = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.parent == Path(checkpoint_dir.removeprefix("file:"))
    assert not folder.exists()


def test_local_session_leaves_checkpoint_dir_unset(spark):
    create_scratch_folder(spark, "test")
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir() is None
    )


def test_local_scratch_folder_is_deleted_on_process_exit():
    script = "from paystrata.sources.scratch import _local_root; print(_local_root())"
    root = subprocess.check_output(
        [sys.executable, "-c", script], text=True, cwd=Path(__file__).parents[1]
    )
    folder = Path(root.strip().removeprefix("file:"))
    assert folder.parent.is_dir() and not folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))


def test_keyed_table_upserts_deletes_compacts_and_keeps_versions(spark, tmp_path):
    def read_values(version=None):
        return sorted(column(table.read(version), "value"))

    table = KeyedTable(spark, str(tmp_path), "key", max_change_sets=3)
    schema = "key string, value bigint"
    table.create(make_df(spark, schema, [("a", 1), ("a", 2), ("b", 3), (None, 4)]))
    table.create(make_df(spark, schema, [("ignored", 0)]))
    table.upsert(make_df(spark, schema, [("a", 5), ("c", 6)]))
    table.upsert(
        make_df(spark, schema, [("c", 7), ("b", None)]), deleted="value IS NULL"
    )
    assert read_values() == [4, 5, 7]
    table.upsert(make_df(spark, schema, [(None, 8), ("b", 9)]))

    assert (read_values(), read_values(1), read_values(0)) == (
        [5, 7, 8, 9],
        [3, 4, 5, 6],
        [1, 2, 3, 4],
    )
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "0000000003.snapshot"
    }
    assert set(column(table.changes(after=1, until=3), "key")) == {"b", "c", None}
    with pytest.raises(ValueError, match="already at version 3"):
        table.upsert(make_df(spark, schema, []), version=3)


def test_small_upserts_do_not_rewrite_snapshot_and_empty_upserts_create_no_version(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id", max_change_sets=12)
    table.create(spark.range(1000).selectExpr("id", "0 AS value"))
    for step in range(1, 31):
        table.upsert(
            spark.sql(f"SELECT {step % 20}L AS id, {step} AS value"), deleted="id = 11"
        )
    table.upsert(table.read().limit(0))

    assert table.version() == 30 and len(list(tmp_path.glob("*.snapshot"))) == 1
    for folder in table.superseded(keep_from=25):
        shutil.rmtree(folder)
    assert len(list(tmp_path.iterdir())) == 9 and table.read(25).count() == 999
    assert table.changes(after=25, until=30).count() == 5
    updates = {step % 20: step for step in range(12, 31)}
    assert dict(table.read().collect()) == {
        key: updates.get(key, 0) for key in range(1000) if key != 11
    }


@pytest.mark.parametrize(
    ("chosen", "suffix"), [(None, ".zstd.parquet"), ("gzip", ".gz.parquet")]
)
def test_compact_table_uses_zstd_unless_session_sets_codec(
    spark, tmp_path, chosen, suffix
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = OutputStore(session, str(tmp_path)).write_table(
        "table", session.range(50), compact=True
    )
    assert df.count() == 50 and all(name.endswith(suffix) for name in df.inputFiles())
