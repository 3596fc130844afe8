"""Connected components of matching members within groups of any size, without enumerating all pairs.

Each task runs a breadth-first search over a bounded tile of a group and emits at most one edge per member. Oversized
groups are hashed into overlapping tiles, which connects large clusters of near-duplicates in linear time. Members
left outside the group's largest component are then compared with all others, tile by tile, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, aliased_exprs
from paystrata.llm.arrays import as_bytes, find_run_starts
from paystrata.llm.components import as_stars, connected_components
from paystrata.llm.frames import (
    choose_num_groups,
    hash_bucket,
    find_oversized_groups,
    with_split_counts,
)
from paystrata.operators.skew import lookup_join
from paystrata.sources.scratch import materialize, materialized

# Takes a tile's payloads and returns a predicate that tests which candidate members match a query member.
Comparer = Callable[[pa.LargeBinaryArray], Callable[[int, np.ndarray], np.ndarray]]

ROWS_PER_SPLIT = 1_024
PIECE_BYTES = 4 * 2**20

# Each member of an oversized group is initially assigned to two tiles, so a tile is a quarter the size of a split.
_TILES_PER_SPLIT = 8


def link_within_groups(
    members: DataFrame, comparer: Comparer, piece_rows: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Return the ``connected_components`` of the matching pairs of ``members`` that share a group.

    ``members`` has a ``group``, an integer ``node`` and a binary ``payload``. A node may belong to multiple groups,
    and may appear in the same group with different payloads.
    """
    annotated = with_exprs(
        members.select("group", "node", "payload"),
        size="length(payload)",
        draw="hash(node, payload)",
    )
    with materialized(annotated, "members") as stored:
        load = f"greatest(count(*) / {piece_rows}, sum(size) / {PIECE_BYTES})"
        oversized = find_oversized_groups(stored, "group", load)
        with_splits = with_split_counts(stored, oversized, "group")
        n_tiles = f"if(n_pieces = 1, 1, {_TILES_PER_SPLIT} * n_pieces)"
        tile_ids_expr = f"array(pmod(xxhash64(draw, 1), {n_tiles}), pmod(xxhash64(draw, 2), {n_tiles}))"
        tiles = with_exprs(
            with_splits, tile=f"explode(array_distinct({tile_ids_expr}))"
        )
        components = connected_components(_search(tiles, comparer))
        if oversized.isEmpty():
            return components
        tiles = _build_remaining_tiles(
            with_splits.filter("n_pieces > 1").drop("n_pieces"), components, load
        )
        return connected_components(_search(tiles, comparer).union(components))


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, load: str
) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with every other member.

    Node ids are replaced with component ids, so the tiles do not emit edges that are already known.
    """
    labelled = with_exprs(
        members.join(components, "node", "left"), component="coalesce(component, node)"
    )
    component_loads = labelled.groupBy("group", "component").agg(
        *aliased_exprs(load=load)
    )
    group_stats = component_loads.groupBy("group").agg(
        *aliased_exprs(
            n_components="count(*)",
            main="max(struct(load, component)).component",
            n_main="bigint(ceil(max(load)))",
            n_stray="greatest(bigint(ceil(sum(load) - max(load))), 1)",
        )
    )
    disconnected_groups = materialize(
        group_stats.filter("n_components > 1"), "unfinished"
    )
    split_pairs = with_exprs(
        lookup_join(labelled, disconnected_groups, "group").filter("main IS NOT NULL"),
        piece="if(component = main, n_stray + pmod(draw, n_main), pmod(draw, n_stray))",
        partner="explode(sequence(0, n_stray + if(component = main, 0, n_main) - 1))",
    )
    tile_expr = "greatest(piece, partner) * n_stray + least(piece, partner)"
    return with_exprs(
        split_pairs.filter("piece != partner"), tile=tile_expr, node="component"
    )


def _search(tiles: DataFrame, comparer: Comparer) -> DataFrame:
    """Return edges spanning the matching members of each tile. Most tiles are tiny, so each Python call gets a batch.

    Near-duplicates co-occur in many tiles of a batch, so each call reduces their edges to one per node.
    """

    def search_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(
            [("group", "ascending"), ("tile", "ascending"), ("node", "ascending")]
        )
        nodes = batch["node"].to_numpy()
        payloads = as_bytes(batch["payload"])
        tile_starts = find_run_starts(
            batch["group"].to_numpy(), batch["tile"].to_numpy()
        )
        roots = nodes.copy()
        for start, end in pairwise([*tile_starts.tolist(), len(nodes)]):
            if end - start > 1:
                roots[start:end] = nodes[
                    start
                    + _find_component_roots(end - start, comparer(payloads[start:end]))
                ]
        return as_stars(
            pa.table({"node": nodes, "component": roots}).filter(nodes != roots)
        )

    n_batches = choose_num_groups(
        tiles, tiles.selectExpr("sum(size)").first()[0], 2 * PIECE_BYTES
    )
    n_tasks = min(
        n_batches, int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    batch = hash_bucket(n_batches, "group", "tile").cast("int").alias("batch")
    batches = tiles.select("group", "tile", "node", "payload", batch).repartitionById(
        n_tasks, "batch"
    )
    return batches.groupBy("batch").applyInArrow(
        search_batch, "node bigint, component bigint"
    )


def _find_component_roots(
    size: int, is_match: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each member's component. Members that are already connected are never compared."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        visited = [root]
        for member in visited:
            if not len(unvisited):
                break
            matches = is_match(member, unvisited)
            visited.extend(unvisited[matches].tolist())
            unvisited = unvisited[~matches]
        roots[visited] = root
    return roots
