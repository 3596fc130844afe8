from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from paystrata.llm import linking
from paystrata.llm.components import connected_components
from paystrata.llm.hamming import SYMBOL_DTYPE, MultiIndex, hamming_components
from paystrata.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from paystrata.llm.words import Words
from tests.llm.brute_force import near_dedup
from tests.llm.corpora import (
    COLLIDING_WORDS,
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_preserved,
    to_multiset,
    documents,
    random_words,
    records,
    find_connected_components,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.random()}"
    return words


def test_components_match_brute_force_when_groups_exceed_tile_size(spark):
    rng = random.Random(1)
    texts = [random_words(rng, 120) for _ in range(30)]
    texts += [texts[0]] * 60 + [
        apply_random_edits(rng, texts[1], rng.randrange(1, 6)) for _ in range(150)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [texts[2][:80] + random_words(rng, 30) for _ in range(40)]
    rows = list(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))
    assert to_multiset(
        records(find_near_duplicates(documents(spark, rows), piece_rows=12)), *COLUMNS
    ) == near_dedup(rows)


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    words = [f"u{i}" for i in range(300)]
    at_threshold = [(1, " ".join(words[:79])), (2, " ".join(words[:104]).upper())]
    below_threshold = [(3, " ".join(words[150:228])), (4, " ".join(words[150:254]))]
    rows = [*EDGE_CASE_DOCUMENTS, *at_threshold, *below_threshold]
    actual = to_multiset(
        records(find_near_duplicates(with_clashing_columns(documents(spark, rows)))),
        *COLUMNS,
    )
    assert actual == near_dedup(rows)
    assert actual[2, 100, 1, False] == actual[4, 100, 4, True] == 1


def test_drop_near_duplicates_keeps_lowest_id_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (1, "A  b c"),
        (2, "other"),
        (None, "a b c"),
        (4, None),
        (5, None),
    ]
    deduplicated = records(
        drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    )
    assert to_multiset(deduplicated, "doc_id", "text") == Counter(rows[1:])
    assert_clashing_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_index_too_strict_for_threshold():
    with pytest.raises(ValueError, match="would miss pairs"):
        SimilarityConfig(threshold=0.5)


def test_hamming_join_finds_exactly_the_pairs_within_max_distance(spark):
    index = MultiIndex(n_chunks=4, chunk_symbols=5, chunk_errors=2)
    rng = np.random.default_rng(2)
    originals = rng.integers(2**15, size=(100, index.n_symbols)).astype(SYMBOL_DTYPE)
    # Worst case for the pigeonhole principle: three errors per chunk, except that half the rows have one chunk with two.
    errors = rng.permuted(np.tile([1, 1, 1, 0, 0], (100, 4, 1)), axis=2).reshape(
        100, -1
    )
    for row in errors[:50]:
        row[rng.choice(np.flatnonzero(row))] = 0
    signatures = np.concatenate([originals, originals + errors]).astype(SYMBOL_DTYPE)
    table = pa.table(
        {
            "node": np.arange(200),
            "signature": [signature.tobytes() for signature in signatures],
        }
    )
    components_df = hamming_components(spark.createDataFrame(table), index)
    assert index.max_distance == 11 and dict(components_df.collect()) == {
        100 + node: node for node in range(50)
    }


def test_near_duplicate_edges_are_not_repeated_per_tile(spark, monkeypatch):
    original_search, edge_counts = linking._search, []

    def search_spy(tiles, comparer):
        edge_counts.append((edges_df := original_search(tiles, comparer)).count())
        return edges_df

    def make_equality_comparer(payloads):
        values = np.array(payloads.to_pylist())
        return lambda index, candidates: values[candidates] == values[index]

    monkeypatch.setattr(linking, "_search", search_spy)
    columns = (
        "explode(sequence(1L, 6L)) AS group",
        "id AS node",
        "binary(string(greatest(id, 299))) AS payload",
    )
    components_df = linking.link_within_groups(
        spark.range(400).selectExpr(*columns), make_equality_comparer, piece_rows=40
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(1, 300), 0)
    assert sum(edge_counts) < 400


def test_connected_components_handles_path_and_star_graphs_across_buckets(spark):
    nodes = random.Random(3).sample(range(10_000), 600)
    edges = [
        *pairwise(nodes[:120]),
        *((max(nodes[120:400]), node) for node in nodes[120:400]),
    ]
    edges += zip(nodes[400::2], nodes[401::2])
    edges_df = spark.createDataFrame(
        [*edges, (None, 1), (7, 7)], "one bigint, other bigint"
    ).repartition(4)
    expected = {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }
    assert sorted(
        map(tuple, connected_components(edges_df, links_per_task=150).collect())
    ) == sorted(expected.items())


def test_hash_collisions_do_not_affect_matches_or_shingle_counts(spark):
    word_a, word_b = COLLIDING_WORDS
    assert len(set(Words(pa.array(COLLIDING_WORDS, pa.large_binary())).hashes())) == 1
    rows = [
        (1, word_a),
        (2, word_b),
        (3, f"{word_a} " * 5 + f"{word_b} " * 5),
        (4, "a b " * 4),
        (5, "A b " * 9),
    ]
    actual = to_multiset(
        records(find_near_duplicates(documents(spark, rows))), *COLUMNS
    )
    assert (
        actual == near_dedup(rows)
        and actual[3, 6, 3, True] == actual[5, 2, 4, False] == 1
    )
