"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one weighted point. The top level of the index is a bounded set of
well-separated centres. Each point is assigned to its nearest centre: to the inner cell if it is within half the
threshold angle, otherwise to the outer cell. Covering radii determine which cell pairs can be pruned or fully linked.
Each cell is partitioned into bounded blocks of neighbouring points, and a cover tree per block finds its local links.

Routing trees (``crown`` in column names and paths) sit between cells and blocks, indexing the centres and radii of the
blocks' compact subtrees. The routing trees of unresolved cell pairs are compared, and a subtree is shuffled to another
block only if its own radius allows a match there.

Cost depends on the data distribution. For clustered vectors it is linear in the number of points plus quadratic in the
number of clusters. Exact bounds cannot prune uniformly distributed high-dimensional vectors, so all pairs of routing
trees are then compared using matrix products. Shuffle volume stays low because tasks read the stored trees by key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from paystrata.functions.sql import with_exprs, aliased_exprs, is_in
from paystrata.llm.arrays import lengths_to_offsets
from paystrata.llm.components import connected_components
from paystrata.llm.cover_tree import (
    ANGLE_TOLERANCE,
    CoverTree,
    DualTraversal,
    cosines_to_angles,
    l2_normalize,
    iter_candidate_pairs,
)
from paystrata.llm.frames import (
    choose_num_groups,
    hash_bucket,
    find_oversized_groups,
    with_split_counts,
)
from paystrata.llm.locations import arrow_uri
from paystrata.operators.ranks import with_prefix_sum
from paystrata.operators.skew import lookup_join
from paystrata.sources import files
from paystrata.sources.scratch import materialize, materialized, temporary_folder
from paystrata.sources.storage import OutputStore

BLOCK_POINTS = 8_192
MAX_CENTRES = 1_024

_SAMPLES_PER_CENTRE = 8
_NUM_HYPERPLANES = 62
_TREE_PAIRS_PER_TASK = 16
_MATCH_SCHEMA = "node bigint, n_links bigint, partner bigint"
# NaN sorts above infinity, so one comparison rules out both.
_IS_VALID_VECTOR = """array_size(array_compact(vector)) = array_size(vector) AND (array_min(vector) < 0 OR array_max(vector) > 0)
    AND array_min(vector) > double('-inf') AND array_max(vector) < double('inf')"""


def find_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    column: str = "embedding",
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Link all rows whose cosine similarity, computed in double precision, is at least ``threshold``.

    Returns one row per ``vec_id``: ``n_links`` counts the other ids linked to it, ``component_id`` is the smallest id
    in its connected component, and ``kept`` is true for that smallest id. Other input columns are ignored.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never linked. Vectors of
    different dimensions are never linked to each other. Rows are deduplicated by id, keeping the smallest valid vector.
    Rows with a null id collapse into one row, which is kept and has no links and no component.
    """
    if not -1 < threshold < 1 - ANGLE_TOLERANCE:
        raise ValueError("The threshold must lie strictly between -1 and 1")
    element_type = (
        "float"
        if dict(vectors.select(column).dtypes).popitem()[1] == "array<float>"
        else "double"
    )
    typed = vectors.select(
        col("vec_id").cast("bigint"),
        col(column).cast(f"array<{element_type}>").alias("vector"),
    )
    valid_vector_expr = f"if(vec_id IS NOT NULL AND {_IS_VALID_VECTOR}, vector, NULL)"
    rows = materialize(
        typed.groupBy("vec_id").agg(*aliased_exprs(vector=f"min({valid_vector_expr})")),
        "vectors",
    )
    distinct_vectors = (
        rows.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(*aliased_exprs(node="min(vec_id)", weight="count(*)"))
    )
    points = materialize(distinct_vectors, "points")

    matches = _search(points, threshold, block_points)
    link_counts = matches.groupBy("node").agg(*aliased_exprs(n_links="sum(n_links)"))
    components = connected_components(matches.select("node", "partner"))
    linked_nodes = materialize(link_counts.join(components, "node", "left"), "linked")
    rows_with_node = lookup_join(
        rows, points.filter("weight > 1").select("vector", "node"), "vector"
    )
    results = lookup_join(
        rows_with_node.selectExpr("vec_id", "coalesce(node, vec_id) AS node"),
        linked_nodes,
        "node",
    )
    return results.selectExpr(
        "vec_id",
        "coalesce(n_links - 1, 0) AS n_links",
        "coalesce(component, node) AS component_id",
        "coalesce(component, node) <=> vec_id AS kept",
    )


def _search(points: DataFrame, threshold: float, block_points: int) -> DataFrame:
    """Run the similarity search and return the materialized matches.

    For each node, ``n_links`` sums to the total weight of its linked points, including itself. The ``node, partner``
    edges span the connected components of the similarity graph.
    """
    spark = points.sparkSession
    max_angle = math.acos(threshold)
    centres = _select_coarse_centres(points, block_points, max_angle)
    with ExitStack() as stack:
        assigned = stack.enter_context(
            materialized(_assign_cells(points, centres, max_angle), "cells")
        )
        # Merge sparse inner cells into their outer cells, as they would be compared with as many blocks as full ones.
        sparse_flags = assigned.groupBy("cell").agg(
            *aliased_exprs(is_sparse=f"count(*) < {block_points // 16}")
        )
        members = with_exprs(
            assigned.join(broadcast(sparse_flags), "cell"), cell="cell | int(is_sparse)"
        )
        cell_aggs = aliased_exprs(
            radius="max(angle)",
            weight="sum(weight)",
            leader="min(node)",
            count="count(*)",
        )
        cells = members.groupBy("cell", "width", "centre").agg(*cell_aggs).toArrow()
        linked_pairs, unresolved_pairs = _compare_cells(cells, centres, max_angle)

        cell_links = (
            spark.createDataFrame(linked_pairs)
            .groupBy("cell")
            .agg(*aliased_exprs(n_links="sum(weight)", partner="min(leader)"))
        )
        member_matches = members.join(broadcast(cell_links), "cell").select(
            "node", "n_links", "partner"
        )
        cell_edges = spark.createDataFrame(linked_pairs).selectExpr(
            "own_leader AS node", "0L AS n_links", "leader"
        )

        blocks = _assign_blocks(members, cells, "sides", block_points).groupBy(
            "cell", "block"
        )
        trees = stack.enter_context(materialized(_build_trees(blocks, "cell"), "trees"))
        subtrees = stack.enter_context(
            materialized(_assign_subtrees(trees, points, max_angle / 2), "subtrees")
        )
        candidates = _find_candidate_blocks(
            subtrees.filter("node = subtree"), unresolved_pairs, max_angle, block_points
        )
        self_join_cells = unresolved_pairs.filter(
            pc.field("cell") == pc.field("other_cell")
        )["cell"].to_pylist()
        self_pairs = trees.filter(is_in("cell", self_join_cells)).selectExpr(
            "tree", "NULL AS guests"
        )
        cross_pairs = trees.join(
            _guests(subtrees.join(candidates, "subtree"), block_points), "home"
        ).select("tree", "guests")
        return materialize(
            _traverse_tree_pairs(cross_pairs.union(self_pairs), threshold)
            .union(member_matches)
            .union(cell_edges),
            "findings",
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the dimension, row indices and unit vectors for each distinct vector dimension."""
    widths = np.asarray(pc.list_value_length(vectors))
    for width in np.unique(widths).tolist():
        indices = np.flatnonzero(widths == width)
        yield width, indices, l2_normalize(_to_matrix(vectors.take(indices)))


def _select_coarse_centres(
    points: DataFrame, block_points: int, max_angle: float
) -> dict[int, np.ndarray]:
    """Select centres for each vector dimension by farthest-first traversal of a bounded sample.

    The sample affects only load balancing, not the result.
    """
    n_centres = min(math.ceil(points.count() / block_points), MAX_CENTRES)
    n_samples = max(n_centres * _SAMPLES_PER_CENTRE, 256)
    sample = (
        points.orderBy(xxhash64("node"))
        .limit(n_samples)
        .select("vector")
        .toArrow()["vector"]
    )
    centres = {}
    for width, _, candidates in _group_by_dimension(sample):
        # Start from the densest direction so that a large cluster of near-duplicates gets an inner cell.
        selected = [
            int(
                (candidates[:256] @ candidates.T >= math.cos(max_angle / 2))
                .sum(axis=1)
                .argmax()
            )
        ]
        max_cosines = candidates @ candidates[selected[0]]
        while len(selected) < n_centres * len(candidates) / len(
            sample
        ) and max_cosines.min() < math.cos(max_angle / 2):
            selected.append(int(max_cosines.argmin()))
            max_cosines = np.maximum(max_cosines, candidates @ candidates[selected[-1]])
        centres[width] = candidates[selected]
    return centres


def _get_centres_for_dimension(
    centres: dict[int, np.ndarray], width: int
) -> np.ndarray:
    """Return the centres for a dimension, falling back to the first basis vector if the dimension was not sampled."""
    return centres[width] if width in centres else np.eye(1, width)


def _assign_cells(
    points: DataFrame, centres: dict[int, np.ndarray], max_angle: float
) -> DataFrame:
    """Add each point's ``cell`` and ``sides``, a random hyperplane hash used to sort neighbours close together."""

    @arrow_udf("centre bigint, angle double, sides bigint")
    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        (nearest, signatures), angles = np.zeros((2, len(vectors)), np.int64), np.zeros(
            len(vectors)
        )
        for width, indices, unit_vectors in _group_by_dimension(vectors):
            cosines = unit_vectors @ _get_centres_for_dimension(centres, width).T
            nearest[indices], angles[indices] = cosines.argmax(
                axis=1
            ), cosines_to_angles(cosines.max(axis=1))
            normals = np.random.default_rng(0).normal(size=(width, _NUM_HYPERPLANES))
            signatures[indices] = (unit_vectors @ normals > 0) @ (
                1 << np.arange(_NUM_HYPERPLANES)
            )
        return pa.StructArray.from_arrays(
            [nearest, angles, signatures], ["centre", "angle", "sides"]
        )

    assigned = points.withColumn("place", find_nearest_centre("vector")).select(
        *points.columns, "place.*"
    )
    cell_expr = f"2 * (bigint(array_size(vector)) * {MAX_CENTRES} + centre) + int(angle > {max_angle / 2 - 2 * ANGLE_TOLERANCE}D)"
    return with_exprs(assigned, width="array_size(vector)", cell=cell_expr)


def _compare_cells(
    cells: pa.Table, centres: dict[int, np.ndarray], max_angle: float
) -> tuple[pa.Table, pa.Table]:
    """Return the fully linked cell pairs (ordered) and the pairs that radius bounds cannot resolve (unordered)."""
    widths, centre_ids, radii = (
        cells[name].to_numpy() for name in ("width", "centre", "radius")
    )
    angles = np.full((cells.num_rows, cells.num_rows), np.inf)
    for width in np.unique(widths).tolist():
        unit_vectors = _get_centres_for_dimension(centres, width)[
            centre_ids[widths == width]
        ]
        angles[np.ix_(widths == width, widths == width)] = cosines_to_angles(
            unit_vectors @ unit_vectors.T
        )
    radius_sums = radii[:, None] + radii + ANGLE_TOLERANCE
    is_fully_linked = angles + radius_sums <= max_angle

    left, right = map(cells.take, np.nonzero(is_fully_linked))
    linked_pairs = {
        "cell": left["cell"],
        "own_leader": left["leader"],
        "leader": right["leader"],
        "weight": right["weight"],
    }
    left, right = map(
        cells.take,
        np.nonzero(np.triu(~is_fully_linked & (angles - radius_sums <= max_angle))),
    )
    return pa.table(linked_pairs), pa.table(
        {"cell": left["cell"], "other_cell": right["cell"]}
    )


def _assign_blocks(
    rows: DataFrame, cells: pa.Table, sort_col: str, size: int
) -> DataFrame:
    """Add ``block``, splitting each cell evenly into blocks of at most ``size`` rows, ordered by ``sort_col``.

    ``cells`` provides the row ``count`` of each cell.
    """
    counts = cells.select(["cell", "count"]).sort_by("cell")
    offsets = counts.append_column(
        "first", pa.array(lengths_to_offsets(counts["count"].to_numpy())[:-1])
    )
    ranked = with_prefix_sum(rows, ["cell", sort_col, "node"], "1", "n_before")
    with_offsets = ranked.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), "cell"
    )
    return with_exprs(
        with_offsets, block=f"(n_before - first) * ceil(count / {size}) DIV count"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _build_trees(groups: GroupedData, key: str) -> DataFrame:
    """Build a cover tree per group, returning ``key``, ``home`` (the smallest node id) and the serialized ``tree``."""

    def build_tree(points: pa.Table) -> pa.Table:
        tree = CoverTree.build(
            points["node"].to_numpy(),
            points["weight"].to_numpy(),
            _to_matrix(points["vector"]),
        )
        return pa.table(
            {key: points[key][:1], "home": [tree.ids.min()], "tree": [tree.to_bytes()]}
        )

    return groups.applyInArrow(build_tree, f"{key} bigint, home bigint, tree binary")


def _assign_subtrees(
    trees: DataFrame, points: DataFrame, max_radius: float
) -> DataFrame:
    """Return each point with its block id (``home``), its ``subtree`` centre id and that subtree's ``radius``."""

    def split_into_subtrees(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            tree = CoverTree.from_bytes(block["tree"])
            roots = tree.subtrees(max_radius)
            point_roots, (n_points, width) = (
                np.repeat(roots, tree.size[roots]),
                tree.vectors.shape,
            )
            columns = {
                name: np.full(n_points, block[name]) for name in ("cell", "home")
            }
            columns |= {
                "subtree": tree.ids[tree.first[point_roots]],
                "radius": tree.radius[point_roots],
            }
            vectors = pa.ListArray.from_arrays(
                np.arange(n_points + 1) * width, tree.vectors.ravel()
            )
            yield pa.record_batch(
                columns | {"node": tree.ids, "weight": tree.weights, "vector": vectors}
            )

    point_schema = f"node bigint, weight bigint, vector {dict(points.dtypes)['vector']}"
    return trees.mapInArrow(
        split_into_subtrees,
        f"cell bigint, home bigint, subtree bigint, radius double, {point_schema}",
    )


def _build_routing_tree(centres: pa.Table) -> pa.Table:
    """Build a routing tree over subtree centres. It never counts links, so its weights store block ids instead."""
    nodes, block_ids, radii = (
        centres[name].to_numpy() for name in ("node", "home", "radius")
    )
    routing_tree = CoverTree.build(
        nodes, block_ids, _to_matrix(centres["vector"]), radii
    )
    return pa.table({"crown": centres["crown"][:1], "tree": [routing_tree.to_bytes()]})


def _find_candidate_blocks(
    centres: DataFrame, cell_pairs: pa.Table, max_angle: float, crown_points: int
) -> DataFrame:
    """Return materialized pairs of a ``subtree`` and a target block (``host``) that may contain a match.

    For each pair of blocks, only the one with the smaller id is the target.
    """
    spark = centres.sparkSession
    cells = centres.groupBy("cell").count().toArrow()
    assigned = with_exprs(
        _assign_blocks(centres, cells, "home", crown_points),
        crown="concat(cell, '_', block)",
    )
    with temporary_folder(spark, "crowns") as folder:
        routing_trees = assigned.groupBy("crown").applyInArrow(
            _build_routing_tree, "crown string, tree binary"
        )
        stored_trees = OutputStore(spark, folder).write_table(
            "crowns", routing_trees, partition_by=["crown"]
        )
        base_uri = arrow_uri(files.uri(spark, folder))

        def load_tree(pair: dict, side: str) -> CoverTree:
            if base_uri is None:
                return CoverTree.from_bytes(pair[f"{side}_tree"])
            return CoverTree.from_bytes(
                pq.read_table(f"{base_uri}/crowns/crown={pair[side]}")["tree"][
                    0
                ].as_py()
            )

        def find_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair in _iter_rows(batches):
                left = load_tree(pair, "ours")
                right = load_tree(pair, "theirs")
                for left_idx, right_idx in iter_candidate_pairs(left, right, max_angle):
                    left_blocks = left.weights[left_idx]
                    right_blocks = right.weights[right_idx]
                    subtree_ids = np.where(
                        left_blocks > right_blocks,
                        left.ids[left_idx],
                        right.ids[right_idx],
                    )
                    candidates = pa.table(
                        {
                            "subtree": subtree_ids,
                            "host": np.minimum(left_blocks, right_blocks),
                        }
                    )
                    if (is_cross_block := left_blocks != right_blocks).any():
                        yield from candidates.filter(is_cross_block).group_by(
                            candidates.column_names, False
                        ).aggregate([]).to_batches()

        tree_pairs = _pair_routing_trees(spark, cells, cell_pairs, crown_points)
        for side in () if base_uri else ("ours", "theirs"):
            tree_pairs = tree_pairs.join(stored_trees.toDF(side, f"{side}_tree"), side)
        return materialize(
            tree_pairs.mapInArrow(
                find_candidates, "subtree bigint, host bigint"
            ).distinct(),
            "visits",
        )


def _pair_routing_trees(
    spark: SparkSession, cells: pa.Table, cell_pairs: pa.Table, crown_points: int
) -> DataFrame:
    """Return the keys of all routing tree pairs for ``cell_pairs``, repartitioned across tasks."""
    n_trees = -(-cells["count"].to_numpy() // crown_points)
    n_left, n_right = (
        n_trees[pc.index_in(cell, cells["cell"].combine_chunks()).to_numpy()]
        for cell in cell_pairs.columns
    )
    pairs = spark.createDataFrame(
        cell_pairs.append_column("n", [n_left]).append_column("m", [n_right])
    )
    n_tasks = min(
        choose_num_groups(pairs, n_left @ n_right, _TREE_PAIRS_PER_TASK),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    left_blocks = with_exprs(pairs, block="explode(sequence(0, n - 1))").repartition(
        n_tasks
    )
    tree_pairs = with_exprs(
        left_blocks,
        other_block="explode(sequence(if(cell = other_cell, block, 0), m - 1))",
    )
    keys = aliased_exprs(
        ours="concat(cell, '_', block)", theirs="concat(other_cell, '_', other_block)"
    )
    return tree_pairs.select(*keys).repartition(n_tasks)


def _guests(travellers: DataFrame, block_points: int) -> DataFrame:
    """Build bounded-size query trees (``guests``) from the points routed to each target block (``home``)."""
    oversized = find_oversized_groups(travellers, "host", f"count(*) / {block_points}")
    salted = with_split_counts(travellers, oversized, "host").withColumn(
        "party", hash_bucket(col("n_pieces"), "node")
    )
    return _build_trees(salted.groupBy("host", "party"), "host").selectExpr(
        "host AS home", "tree AS guests"
    )


def _traverse_tree_pairs(tree_pairs: DataFrame, threshold: float) -> DataFrame:
    def traverse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in _iter_rows(batches):
            trees = [CoverTree.from_bytes(tree) for tree in pair.values() if tree]
            traversal = DualTraversal(trees[0], trees[-1], threshold)
            ids = np.concatenate([trees[0].ids, trees[-1].ids])
            # A block with no query tree is self-joined, so emit its points only once.
            matched_idx = np.flatnonzero(
                traversal.n_links[: sum(len(tree.ids) for tree in trees)]
            )
            yield pa.record_batch(
                {
                    "node": ids,
                    "n_links": traversal.n_links,
                    "partner": ids[traversal.labels],
                }
            ).take(matched_idx)

    return tree_pairs.mapInArrow(traverse, _MATCH_SCHEMA)
