"""Tests for the built-in queries and the pipeline, using the generated corpus."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from functools import partial
from hashlib import sha256
from itertools import takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from paystrata.llm import queries
from paystrata.llm.packing import PIECES_PER_RANGE
from paystrata.operators import skew
from tests.comparing import Expected, assert_same_rows
from tests.llm.brute_force import (
    BASE_COLUMNS,
    compute_base_metrics,
    line_dedup,
    apply_line_rules,
    near_dedup,
    encode_texts,
    rank_encoding,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    random_words,
    records,
    find_connected_components,
    with_clashing_columns,
    split_words,
)

DOCUMENTS = "documents.parquet"
EMBEDDINGS = "embeddings.parquet"


def read_parquet_records(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


@pytest.fixture(scope="module")
def quality(generated_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in read_parquet_records(generated_dir / "labels.parquet")
    }


@pytest.mark.parametrize(
    "name", ["substring_dedup", "line_dedup", "near_dedup", "filter_interactions"]
)
def test_query_matches_reference_sql(spark, generated_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, str(generated_dir)).toArrow(),
        Expected(generated_dir)[name],
    )


def test_embedding_dedup_matches_full_cosine_matrix(spark, generated_dir):
    ids, vectors = map(
        np.array,
        zip(
            *(
                (r["vec_id"], r["embedding"])
                for r in read_parquet_records(generated_dir / EMBEDDINGS)
            )
        ),
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = Counter(
        (i, n - 1, component[i], component[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1))
    )
    assert (
        Counter(queries.embedding_dedup(spark, str(generated_dir)).collect())
        == expected
    )


def test_source_mixture_tracks_target_weights_without_splitting_documents(
    spark, generated_dir
):
    sizes = {
        doc["doc_id"]: len((doc["text"] or "").encode()) or 1
        for doc in read_parquet_records(generated_dir / DOCUMENTS)
    }
    actual = sorted(
        records(queries.source_mixture(spark, str(generated_dir))),
        key=lambda row: row["position"],
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(sizes.keys())
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in actual)
    weights = {row["source"]: row["target_weight"] for row in actual}
    source_bytes = Counter()
    for row in takewhile(lambda row: row["selected"], actual):
        source_bytes[row["source"]] += sizes[row["doc_id"]]
        assert max(
            abs(source_bytes[name] - weights[name] * source_bytes.total())
            for name in weights
        ) < 8_192 + max(sizes.values())
    assert (
        sum(weights.values()) == pytest.approx(1)
        and source_bytes.total() > sum(sizes.values()) / 2
    )


def test_token_shards_match_reference_tokenizer(spark, generated_dir):
    docs = sorted(
        read_parquet_records(generated_dir / "documents.parquet"),
        key=lambda row: row["doc_id"],
    )
    expected, offset = [], 0
    for doc, ids in zip(docs, encode_texts([doc["text"] for doc in docs])):
        expected.append(
            (
                doc["doc_id"],
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 2], "<u4")),
            )
        )
        offset += len(ids) + 1
    assert (
        sorted(map(tuple, queries.token_shards(spark, str(generated_dir)).collect()))
        == expected
    )


def test_bpe_round_trip_matches_reference_ids_and_original_text(spark, generated_dir):
    expected = Counter()
    for doc in read_parquet_records(generated_dir / "documents.parquet"):
        ids = np.array(
            rank_encoding().encode_ordinary(text := doc["text"] or ""), "<u4"
        )
        expected[
            doc["doc_id"],
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        ] += 1
    assert (
        Counter(queries.bpe_round_trip(spark, str(generated_dir)).collect()) == expected
    )


def test_near_duplicates_are_packed_into_separate_sequences(spark, tmp_path):
    shared_text = " ".join(f"w{n}" for n in range(60))
    near_duplicates = [
        (doc_id, f"{shared_text} end{n}", "a")
        for n, doc_id in enumerate([1, 2, 2, 3, None])
    ]
    rows = [
        *near_duplicates,
        (7, "quite another text", "a"),
        (8, "", "a"),
        (9, "", "a"),
    ]
    documents(spark, rows, source=pa.string()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = records(queries.packed_sequences(spark, str(tmp_path)))
    lengths = [len(ids) + 1 for ids in encode_texts([text for _, text, _ in rows])]
    assert to_multiset(pieces, "doc_id", "n_tokens") == Counter(
        zip((row[0] for row in rows), lengths)
    )
    duplicate_pieces = [piece for piece in pieces if piece["doc_id"] in (1, 2, 3, None)]
    assert len({piece["sequence_id"] for piece in duplicate_pieces}) == len(
        near_duplicates
    )
    assert {piece["cluster"] for piece in duplicate_pieces} == {1}
    assert (
        len({piece["sequence_id"] for piece in pieces if piece["doc_id"] in (8, 9)})
        == 2
    )


def test_quality_rules_agree_with_labels(spark, generated_dir, quality):
    actual = records(queries.quality_verdicts(spark, str(generated_dir)))
    docs = read_parquet_records(generated_dir / "documents.parquet")
    assert to_multiset(actual, *BASE_COLUMNS) == Counter(
        compute_base_metrics(doc["doc_id"], doc["text"]) for doc in docs
    )
    rule_results = ((doc["doc_id"], *apply_line_rules(doc["text"])) for doc in docs)
    expected = Counter(
        (doc_id, sha256(cleaned_text.encode()).hexdigest(), is_kept)
        for doc_id, cleaned_text, is_kept in rule_results
    )
    assert to_multiset(actual, "doc_id", "kept_sha256", "kept") == expected
    labeled_rows = [
        row
        for row in actual
        if quality.get(row["doc_id"]) is not None and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] == quality[row["doc_id"]] for row in labeled_rows]) > 0.98
    )


def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, generated_dir, quality, tmp_path
):
    actual = records(queries.quality_scores(spark, str(generated_dir)))
    held_out = {
        row["doc_id"]
        for row in actual
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    assert all(row["held_out"] == (row["doc_id"] in held_out) for row in actual)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in actual)
    labeled_rows = [
        row
        for row in actual
        if row["held_out"] and quality.get(row["doc_id"]) is not None
    ]
    assert (
        np.mean([row["predicted"] == quality[row["doc_id"]] for row in labeled_rows])
        > 0.95
    )

    flipped = {
        doc_id: int(not label) if doc_id in held_out else label
        for doc_id, label in quality.items()
    }
    pq.write_table(
        pa.table({"doc_id": list(flipped), "quality": list(flipped.values())}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(generated_dir / "documents.parquet")
    rescored = records(queries.quality_scores(spark, str(tmp_path)))
    assert to_multiset(rescored, "doc_id", "score") == to_multiset(
        actual, "doc_id", "score"
    )


def test_each_pipeline_stage_processes_full_output_of_previous_stage(
    spark, generated_dir, quality, tmp_path
):
    pieces = records(corpus_pipeline.run(spark, str(generated_dir), str(tmp_path)))
    tables = [
        read_parquet_records(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(table[0]) == pq.read_schema(generated_dir / "documents.parquet").names
        for table in tables
    )
    filtered, line_deduped, near_deduped, mixed = (
        {row["doc_id"]: row["text"] for row in table} for table in tables
    )

    assert (
        np.mean(
            [
                (doc_id in filtered) == label
                for doc_id, label in quality.items()
                if label is not None
            ]
        )
        > 0.97
    )
    reference_rows = line_dedup(filtered.items())
    assert line_deduped == {
        doc_id: text
        for doc_id, text, _, n_dropped in reference_rows
        if split_words(text) or not n_dropped
    }
    assert all(
        row["n_chars"] == (row["text"] and len(row["text"]))
        for row in tables[1]
        if row["text"] != ""
    )
    text_versions = {
        *line_deduped.items(),
        *((doc_id, filtered[doc_id]) for doc_id in line_deduped),
    }
    canonical_ids = [
        doc_id for doc_id, *_, is_kept in near_dedup(text_versions) if is_kept
    ]
    assert near_deduped == {doc_id: line_deduped[doc_id] for doc_id in canonical_ids}
    assert mixed.items() < near_deduped.items() and len(mixed) > len(near_deduped) / 2

    token_counts = Counter()
    for piece in pieces:
        token_counts[piece["doc_id"]] += piece["n_tokens"]
    assert token_counts == {
        doc_id: len(ids) + 1 for doc_id, ids in zip(mixed, encode_texts(mixed.values()))
    }
    positions = {doc_id: position for position, doc_id in enumerate(mixed)}
    sequence_ids = [
        piece["sequence_id"]
        for piece in sorted(
            pieces, key=lambda row: (positions[row["doc_id"]], row["piece"])
        )
    ]
    assert all(
        sequence_id // PIECES_PER_RANGE == i // PIECES_PER_RANGE
        for i, sequence_id in enumerate(sequence_ids)
    )
    assert np.corrcoef(sequence_ids, range(len(sequence_ids)))[0, 1] > 0.5


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_pipeline_preserves_edge_case_rows_and_clashing_columns(spark, tmp_path, rows):
    docs = documents(spark, [(*row, None) for row in rows], source=pa.string())
    clashing_columns = {
        name: lit("mine")
        for name in ("score", "n_dropped", "selected", "position", "n_tokens")
    }
    docs = with_clashing_columns(docs).withColumns(clashing_columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    pieces = records(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")))
    mixed = pq.read_table(tmp_path / "out" / "source_mixing")
    assert mixed.column_names == docs.columns
    assert all(
        row[name] == "mine" for row in mixed.to_pylist() for name in clashing_columns
    )
    near_duplicate_ids = {9_005, 9_007, 9_009, 2**62}
    assert {piece["doc_id"] for piece in pieces} == {
        doc_id for doc_id, _ in rows
    } - near_duplicate_ids


def test_each_stage_filters_labeled_multi_source_corpus_with_edge_cases(
    spark, tmp_path
):
    rng = random.Random(0)

    def random_text():
        return "\n".join(" ".join(random_words(rng, 30)) for _ in range(20))

    sources = ["large"] * 80 + ["small"] * 20 + [None] * 20
    clean_rows = [
        (doc_id, random_text(), source) for doc_id, source in enumerate(sources)
    ]
    spam_rows = [
        (doc_id, f"$$ BUY ## NOW !! {doc_id} " * 9, "large")
        for doc_id in (*range(200, 260), None)
    ]
    near_duplicate = (300, f"{clean_rows[0][1]}\nv1 v2 v3 v4", "large")
    edge_cases = [
        near_duplicate,
        (301, clean_rows[1][1], "small"),
        clean_rows[2],
        (None, random_text(), "small"),
        (302, None, None),
        (303, "", None),
    ]
    documents(
        spark, clean_rows + spam_rows + edge_cases, source=pa.string()
    ).write.parquet(str(tmp_path / DOCUMENTS))
    labels = [
        *((row[0], 1) for row in clean_rows),
        *((row[0], 0) for row in spam_rows),
        (302, None),
    ]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    pieces = records(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")))
    tables = (
        read_parquet_records(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    filtered, line_deduped, near_deduped, mixed = (
        to_multiset(table, "doc_id", "text", "source") for table in tables
    )
    assert (
        Counter(clean_rows + edge_cases[:4])
        <= filtered
        <= Counter(clean_rows + edge_cases)
    )
    assert filtered - line_deduped == Counter(edge_cases[:2])
    assert line_deduped - near_deduped == {(300, "v1 v2 v3 v4", "large"): 1}
    unselected_counts = Counter(
        source for *_, source in (near_deduped - mixed).elements()
    )
    assert (
        mixed < near_deduped
        and unselected_counts["large"] > 30
        and unselected_counts.total() - unselected_counts["large"] < 5
    )
    assert Counter(
        piece["doc_id"] for piece in pieces if not piece["piece"]
    ) == Counter(r[0] for r in mixed.elements())


def test_line_dedup_stage_handles_skew_from_repeated_footer(spark, monkeypatch):
    monkeypatch.setattr(
        "paystrata.llm.lines.lookup_join",
        partial(skew.lookup_join, broadcast=False, heavy_rows=50),
    )
    docs = documents(
        spark,
        [
            (doc_id, f"page number {doc_id}\nAll rights reserved")
            for doc_id in range(200)
        ],
    )
    actual = dict(corpus_pipeline.deduplicate_lines(spark, docs, "").collect())
    assert actual == {n: f"page number {n}" for n in range(1, 200)} | {
        0: "page number 0\nAll rights reserved"
    }
