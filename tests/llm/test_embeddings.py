from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paystrata.llm import embeddings
from paystrata.llm.cover_tree import (
    CoverTree,
    DualTraversal,
    cosines_to_angles,
    l2_normalize,
)
from paystrata.llm.embeddings import find_similar_embeddings
from tests.llm.corpora import (
    to_multiset,
    records,
    find_connected_components,
    with_clashing_columns,
)

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, ids, vectors, element_type=pa.float64()):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def make_clustered_vectors(seed, width, n_vectors):
    """Generate clusters of varying spread to cover fully linked, split and pruned node pairs."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, width))
    spreads = np.array([0, 1e-9, 0.02, 0.3, 0.5, 5])[:, None]
    cluster_ids = rng.choice(6, n_vectors, p=[0.1, 0.1, 0.3, 0.2, 0.1, 0.2])
    return centroids[cluster_ids] + spreads[cluster_ids] * rng.normal(
        size=(n_vectors, width)
    )


def cosine_similarities(left, right):
    left = left.astype(float)
    right = right.astype(float)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, 0.999), (3, 0.9), (8, 0.9), (64, 0.9), (5, -0.2)]
)
def test_dual_traversal_matches_brute_force(width, threshold):
    halves = np.split(make_clustered_vectors(width, width, 900), 2)
    left, right = (
        CoverTree.build(np.arange(450), np.arange(450) % 3 + 1, half) for half in halves
    )
    adjacency = cosine_similarities(left.vectors, right.vectors) >= threshold
    traversal = DualTraversal(CoverTree.from_bytes(left.to_bytes()), right, threshold)
    assert traversal.n_links.tolist() == [
        *(adjacency @ right.weights),
        *(left.weights @ adjacency),
    ]
    assert dict(enumerate(traversal.labels)) == find_connected_components(
        range(900), (np.argwhere(adjacency) + [0, 450]).tolist()
    )


def test_children_partition_their_parent_and_radii_cover_their_points():
    tree = CoverTree.build(
        np.arange(2_000), np.ones(2_000, int), make_clustered_vectors(0, 3, 2_000)
    )
    for node in range(2_000, len(tree.first)):
        members = tree.points[tree.first[node] :][: tree.size[node]]
        children = tree.children(np.array([node]))
        assert cosines_to_angles(members @ members[0]).max() <= tree.radius[node] + 1e-7
        assert (
            tree.first[children].tolist()
            == (tree.first[node] + np.cumsum([0, *tree.size[children]])[:-1]).tolist()
        )
        assert tree.size[children].sum() == tree.size[node]


@pytest.mark.parametrize("width", [3, 32])
def test_links_and_components_match_brute_force_across_blocks(
    spark, monkeypatch, width
):
    if width == 3:
        # Simulate a checkpoint directory PyArrow cannot open, so the trees' top levels are distributed via a join.
        monkeypatch.setattr(embeddings, "arrow_uri", lambda _: None)
    vectors = make_clustered_vectors(width, width, 600).astype(np.float32)
    ids = np.random.default_rng(0).permutation(600)
    adjacency = cosine_similarities(vectors, vectors) >= 0.9
    component = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = Counter(
        (i, n - 1, component[i], component[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1))
    )
    actual_df = find_similar_embeddings(
        table(spark, ids, vectors, pa.float32()), block_points=50
    )
    assert to_multiset(records(actual_df), *COLUMNS) == expected


def test_tight_clusters_need_little_cross_block_replication(spark, monkeypatch):
    rng = np.random.default_rng(0)
    cluster_ids = np.arange(100_000) % 1_000
    centroids = rng.normal(size=(1_000, 64))
    vectors = (centroids[cluster_ids] + 0.03 * rng.normal(size=(100_000, 64))).astype(
        np.float32
    )
    # By the triangle inequality, two vectors are linked if and only if they are in the same cluster.
    max_radius = cosines_to_angles(
        (l2_normalize(vectors) * l2_normalize(centroids)[cluster_ids]).sum(axis=1)
    ).max()
    assert (
        2 * max_radius
        < np.arccos(0.9)
        < cosines_to_angles(np.triu(cosine_similarities(centroids, centroids), 1).max())
        - 2 * max_radius
    )

    original_fn = embeddings._guests
    replica_counts = []
    monkeypatch.setattr(
        embeddings,
        "_guests",
        lambda replicas_df, size: replica_counts.append(replicas_df.count())
        or original_fn(replicas_df, size),
    )
    column = pa.ListArray.from_arrays(np.arange(100_001) * 64, vectors.ravel())
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(100_000), "embedding": column})
    )
    actual = find_similar_embeddings(vectors_df).toArrow().sort_by("vec_id")
    assert (
        set(actual["n_links"].to_pylist()) == {99}
        and actual["component_id"].to_pylist() == cluster_ids.tolist()
    )
    assert replica_counts[0] < 15_000, replica_counts


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, np.inf],
        [-np.inf],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 0.0, 1.0]),
        (2, [3.0, 0.0, 1.0]),
        (3, [1e300, 1e300]),
        (4, [1e-300, 1e-300]),
        (4, None),
        (5, [1e300, 1e300]),
        (6, [1.0, 1.0, 0.0, 0.0]),
        (None, [3.0, 1.0, 0.0]),
    ]
    actual_df = find_similar_embeddings(
        with_clashing_columns(table(spark, *zip(*rows)))
    )
    linked = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 2, 3, True),
        (4, 2, 3, False),
        (5, 2, 3, False),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 109), 6, None)]
    assert to_multiset(records(actual_df), *COLUMNS) == Counter(linked + singletons)


def test_empty_input(spark):
    assert find_similar_embeddings(table(spark, [], [])).count() == 0
