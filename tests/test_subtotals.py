from __future__ import annotations

from collections import Counter

from paystrata.operators.subtotals import Subtotals, compute_subtotals
from tests.building import make_df

BY_KIND = Subtotals(["kind"], {"n": "count(*)", "total": "sum(amount)"})
LARGE_BY_FLAG = Subtotals(
    ["flag <=> true AS flagged", "kind"],
    {"n": "count_if(amount > 4)"},
    among="amount > 1",
)
SCHEMA = "kind string, flag boolean, amount double"


def test_computes_all_subtotals_in_one_pass_without_rescanning_source(spark, tmp_path):
    rows = [
        ("a", True, 1.0),
        ("a", None, 2.0),
        ("a", False, 5.0),
        (None, True, 4.0),
        ("b", True, None),
    ]
    make_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / "rows"))
    source_df = spark.read.parquet(str(tmp_path / "rows"))
    expected = [
        [("a", 3, 8.0), (None, 1, 4.0), ("b", 1, None)],
        [(False, "a", 1), (True, None, 0)],
    ]
    specs = BY_KIND, LARGE_BY_FLAG
    for spec, subtotal_df, expected_rows in zip(
        specs, compute_subtotals(source_df, *specs), expected, strict=True
    ):
        assert (
            Counter(subtotal_df.collect())
            == Counter(spec.of(source_df).collect())
            == Counter(expected_rows)
        )
        assert subtotal_df.dtypes == spec.of(source_df).dtypes
        assert set(subtotal_df.inputFiles()).isdisjoint(source_df.inputFiles())


def test_empty_input_returns_empty_subtotals(spark):
    assert [
        df.count()
        for df in compute_subtotals(make_df(spark, SCHEMA, []), BY_KIND, LARGE_BY_FLAG)
    ] == [0, 0]
