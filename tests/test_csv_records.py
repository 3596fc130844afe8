"""Test reading CSV with multiline quoted fields. The files are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import gzip
import random
from collections import Counter
from pathlib import Path

import pytest

from paystrata.plans import outputs
from paystrata.plans.config import RunConfig
from paystrata.plans.ingest import HEADER_REPORT, QUARANTINE, RAW_TABLE, ingest_export
from paystrata.plans.stages import clean_stage
from paystrata.settings import CleaningSettings
from paystrata.sources.csv_records import read_export_records
from paystrata.sources.inputs import Inputs
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.storage import OutputStore
from tests.brute_force import split_csv_records
from tests.building import column, index_by_key, payment, records

HEADER = ";".join(EXPORT_COLUMNS)


def session_with_split_sizes(spark, block_bytes, batch_lines=10_000):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_lines))
    return session


def line(**overrides):
    return ";".join(payment(**overrides).values())


@pytest.mark.parametrize(
    ("block_bytes", "batch_lines"), [(7, 10_000), (61, 3), (10**6, 5)]
)
def test_records_match_reference_parser_regardless_of_split_boundaries(
    spark, tmp_path, block_bytes, batch_lines
):
    rng = random.Random(block_bytes)
    contents = [
        "".join(rng.choices('a;\n\r"', [4, 4, 4, 1, quote_weight], k=400))
        for quote_weight in (0.1, 0.5, 2, 6)
    ]
    contents += [
        '"\n' * 41,
        f'a;"{"x" * 90}\n\n\n{"y" * 90}";b\nc',
        '";"\n' * 30,
        'a"b\nc\n"d\ne\n',
        "\n",
        "",
    ]
    for file_index, text in enumerate(contents):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())

    actual = index_by_key(
        read_export_records(
            session_with_split_sizes(spark, block_bytes, batch_lines), str(tmp_path)
        ),
        "line_id",
    ).values()
    assert Counter(
        (int(Path(row["file_name"]).stem), row["line_no"], row["line_text"])
        for row in actual
    ) == Counter(
        (file_index, *record)
        for file_index, text in enumerate(contents)
        for record in split_csv_records(text)
    )
    assert all(
        row["n_lines"] == row["line_text"].count("\n") + 1 and not row["is_cut"]
        for row in actual
    )
    assert all(row["is_header"] == (row["line_no"] == 1) for row in actual)


def test_large_file_is_split_across_partitions_with_few_records_shuffled(
    spark, tmp_path
):
    names = [
        "plain",
        "two\nlines",
        f"looks like\n{line()}\nrecords",
        'a "quote";\r\n\n',
        '12" pizza',
        "\N{SNOWMAN}\r",
    ]
    rows = [
        payment(transaction_id=f"t{n}", merchant_name=names[n % len(names)])
        for n in range(6_000)
    ]
    rows.append(payment(transaction_id="long", merchant_name="spans blocks\n" * 20_000))
    with open(
        tmp_path / "export.csv", "w", newline="", encoding="utf-8-sig"
    ) as export_file:
        export_file.write(f'"{HEADER.replace(";", '";"')}"\r\n')
        csv.DictWriter(export_file, EXPORT_COLUMNS, delimiter=";").writerows(rows)

    session = session_with_split_sizes(spark, 60_000)
    store = OutputStore(session, str(tmp_path / "out"))
    ingested_df = ingest_export(str(tmp_path / "export.csv"), store)
    assert index_by_key(ingested_df.select(*EXPORT_COLUMNS), "transaction_id") == {
        row["transaction_id"]: row for row in rows
    }
    assert len({line_id >> 33 for line_id in column(ingested_df, "line_id")}) > 3
    assert store.read_table(HEADER_REPORT).isEmpty()

    input_files = read_export_records(
        session, str(tmp_path / "export.csv")
    ).inputFiles()
    assert (
        session.read.parquet(
            *(file for file in input_files if "csv-records" in file)
        ).count()
        < len(rows) / 100
    )


def test_malformed_records_are_quarantined_intact_and_rerun_overwrites_outputs(
    spark, tmp_path
):
    extra_field = f'{line(user_id='"a\nb"')};x'
    text_after_quote = line(user_id='"a\n\nb"c')
    unclosed_quote = f't;"u\n{line()}'
    csv_records = [
        HEADER,
        line(user_id='"x\r\n"'),
        "  ",
        extra_field,
        "",
        text_after_quote,
        't;"sh\nort"',
        unclosed_quote,
    ]
    (tmp_path / "export.csv.gz").write_bytes(
        gzip.compress("\r\n".join(csv_records).encode())
    )
    (tmp_path / "earlier.csv").write_text(f'{HEADER}\n{line()}\n"')
    store = OutputStore(spark, str(tmp_path / "out"))
    ingest_export(str(tmp_path / "earlier.csv"), store)
    clean_stage(spark, RunConfig(Inputs(str(tmp_path / "export.csv.gz")), store.folder))

    accepted_df = store.read_table(RAW_TABLE).select(
        "line_status", "n_lines", "user_id", "is_refunded"
    )
    assert sorted(accepted_df.collect()) == [
        ("ok", 2, "x\r\n", "no"),
        ("short", 2, "sh\nort", None),
    ]
    rejected_df = store.read_table(QUARANTINE).select("line_no", "n_lines", "line_text")
    assert sorted(rejected_df.collect()) == [
        (5, 2, f"{extra_field}\r"),
        (8, 3, f"{text_after_quote}\r"),
        (13, 2, unclosed_quote),
    ]
    assert (
        store.read_document(outputs.QUALITY_REPORT)["ingestion"]["n_quarantined_lines"]
        == 7
    )
    assert sorted(column(store.read_table(outputs.CLEAN), "user_id")) == [
        "sh\nort",
        "x",
    ]


def test_record_with_unclosed_quote_is_quarantined_in_bounded_chunks(spark, tmp_path):
    unclosed_record = "\n".join(
        [
            '"stray',
            *(line(transaction_id=f"t{n}") if n % 5 else "" for n in range(2_000)),
        ]
    )
    (tmp_path / "export.csv").write_text(f"{HEADER}\n{line()}\n{unclosed_record}\n")
    store = OutputStore(session_with_split_sizes(spark, 9_000), str(tmp_path / "out"))
    ingest_export(
        str(tmp_path / "export.csv"),
        store,
        CleaningSettings(csv_max_record_bytes=20_000),
    )

    chunks = records(store.read_table(QUARANTINE).orderBy("line_no"))
    assert "\n".join(chunk["line_text"] for chunk in chunks) == unclosed_record
    assert (
        chunks[0]["line_no"] == 3
        and max(len(chunk["line_text"]) for chunk in chunks) < 30_000
    )
    assert column(store.read_table(RAW_TABLE), "transaction_id") == ["T0"]
