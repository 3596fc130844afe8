"""Data skew tests where one ID accounts for at least a third of the rows, as exact duplicates and as distinct texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import GroupedData

from paystrata.llm.classifier import SubwordModel, TrainingConfig
from paystrata.llm.frames import collapse_duplicates, expand_duplicates
from paystrata.llm.lines import remove_duplicate_lines
from paystrata.llm.minhash import find_near_duplicates
from paystrata.llm.mixing import OTHER_SOURCES, mixture
from paystrata.llm.packing import SequenceRules, pack_sequences
from paystrata.llm.substrings import remove_repeated_passages
from paystrata.llm.token_store import write_tokens
from tests.llm.corpora import to_multiset, documents, random_words, records


@pytest.fixture
def limit_groups(monkeypatch):
    """Return a function that patches ``applyInArrow`` to fail when a group with the given column exceeds a row limit."""
    apply_in_arrow = GroupedData.applyInArrow

    def set_limit(column, max_rows):
        def apply_with_limit(grouped_data, func, schema):
            def check_and_apply(group):
                if column in group.column_names and group.num_rows > max_rows:
                    raise MemoryError(f"{group.num_rows} rows in one group")
                return func(group)

            return apply_in_arrow(grouped_data, check_and_apply, schema)

        monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_limit)

    return set_limit


def random_texts(count, n_words=20):
    rng = random.Random(0)
    return [" ".join(random_words(rng, n_words)) for _ in range(count)]


def test_collapse_duplicates_caps_run_length_and_round_trips(spark):
    rows = [*[(1, "a")] * 7, (1, "b"), (2, "a"), *[(None, None)] * 3]
    runs_df = collapse_duplicates(documents(spark, rows), run_copies=3)
    expected = [
        (1, "a", 0, 3),
        (1, "a", 3, 3),
        (1, "a", 6, 1),
        (1, "b", 0, 1),
        (2, "a", 0, 1),
        (None, None, 0, 3),
    ]
    assert to_multiset(
        records(runs_df), "doc_id", "text", "first_copy", "n_copies"
    ) == Counter(expected)
    numbered_rows = [
        (*row, copy_index)
        for row, count in Counter(rows).items()
        for copy_index in range(count)
    ]
    assert to_multiset(
        records(expand_duplicates(runs_df)), "doc_id", "text", "copy"
    ) == Counter(numbered_rows)


def test_repeated_passages_are_removed_in_bounded_groups(spark, limit_groups):
    first, *others = random_texts(401)
    rows = [
        (1, first),
        *[(2, first)] * 400,
        *((2, text) for text in others),
        *[(None, first)] * 400,
    ]
    limit_groups("text", 100)
    actual = records(
        remove_repeated_passages(documents(spark, rows), block_bytes=20_000)
    )
    assert to_multiset(actual, "doc_id", "n_removed") == {
        (1, 0): 1,
        (2, 20): 400,
        (2, 0): 400,
        (None, 0): 400,
    }


def test_duplicate_rows_are_packed_in_bounded_shards(spark, limit_groups):
    rows = [*[(1, "a", 10)] * 5_000, *((doc_id, "a", 10) for doc_id in range(2, 1_002))]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, source string, n_tokens bigint"
    )
    limit_groups("piece", 600)
    actual = records(
        pack_sequences(docs_df, SequenceRules(capacity=100), shard_pieces=500)
    )
    assert to_multiset(actual, "doc_id", "source", "n_tokens") == Counter(rows)
    assert len(to_multiset(actual, "sequence_id", "sequence_offset")) == len(rows)


def test_near_duplicates_are_verified_in_bounded_tiles(
    spark, limit_groups, monkeypatch
):
    first, *others = random_texts(601, n_words=60)
    rows = [
        (1, first),
        *[(2, f"{first} again")] * 600,
        *((2, text) for text in others),
        (3, f"{others[-1]} again"),
    ]
    monkeypatch.setattr("paystrata.llm.linking.PIECE_BYTES", 30_000)
    limit_groups("payload", 500)
    actual = records(find_near_duplicates(documents(spark, rows)))
    assert to_multiset(actual, "doc_id", "component_id") == {
        (1, 1): 1,
        (2, 1): 1_200,
        (3, 1): 1,
    }


def test_mixture_and_write_tokens_distribute_skewed_id_across_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = (
        "if(id % 3 = 0, NULL, 1L) AS doc_id",
        "string(if(id % 3 = 1, 1000, id)) AS text",
        "'a' AS source",
    )
    docs_df = session.range(1_000, 7_000, numPartitions=12).selectExpr(*columns)
    partition_sizes = Counter(
        mixture(docs_df, {OTHER_SOURCES: 1}, block_size=64)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert partition_sizes.total() == 6_000 and max(partition_sizes.values()) < 1_000
    shard_sizes = [
        row.n_docs for row in write_tokens(docs_df, str(tmp_path), end_id=2).collect()
    ]
    assert sum(shard_sizes) == 6_000 and max(shard_sizes) < 1_300


def test_dropped_lines_are_tracked_per_text_not_per_id(spark):
    lines = random_texts(300)
    rows = [
        (1, "\n".join(lines)),
        *((2, f"{line}\nshort") for line in lines),
        *[(2, lines[0])] * 300,
    ]
    result_df = remove_duplicate_lines(documents(spark, rows))
    assert to_multiset(
        records(result_df.filter("doc_id = 2")), "text", "n_dropped"
    ) == {("short", 1): 300, ("", 1): 300}
    assert (
        spark.read.parquet(*result_df.inputFiles())
        .selectExpr("max(size(lost))")
        .first()[0]
        == 1
    )


def test_duplicate_id_counts_as_one_training_example(spark):
    rows = list(enumerate(random_texts(6)))
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in rows], "doc_id bigint, label int"
    )
    config = TrainingConfig(max_bytes=10_000, bucket_bits=10, min_steps=100)
    baseline_model = SubwordModel.fit(documents(spark, rows), labels_df, config)
    model_with_duplicates = SubwordModel.fit(
        documents(spark, rows + rows[:2] * 500), labels_df, config
    )
    assert np.array_equal(baseline_model.embeddings, model_with_duplicates.embeddings)
