"""Distributed connected components. The graph does not need to fit in a single task or on the driver."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paystrata.functions.sql import aliased_exprs
from paystrata.llm.frames import hash_bucket
from paystrata.operators.skew import lookup_join
from paystrata.sources.scratch import materialize, materialized

EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = "node bigint, component bigint"


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` rows mapping each node to its component's minimum node, which is itself omitted.

    ``links`` is an edge list with two integer columns; edges with a null endpoint are ignored. As in the star
    contraction of Kiveris et al. (2014), two steps alternate: bounded buckets of edges are each contracted to stars,
    then every edge is redirected to the smallest neighbour of its smaller endpoint. The number of iterations is
    logarithmic in component size, and each one is materialized. A high-degree node's edges are spread across its
    neighbours' buckets.
    """
    edges = (
        links.toDF("one", "other")
        .filter("one != other")
        .selectExpr("bigint(one)", "bigint(other)")
    )
    edges = materialize(edges, "links")
    n_buckets = max(math.ceil(edges.count() / links_per_task), 1)

    def contract_edges(links: DataFrame, *keys: str) -> DataFrame:
        buckets = links.withColumn("bucket", hash_bucket(n_buckets, *keys)).groupBy(
            "bucket"
        )
        return materialize(buckets.applyInArrow(as_stars, _EDGE_SCHEMA), "components")

    stars = contract_edges(edges, "one", "other")
    while n_buckets > 1:
        min_neighbours = stars.groupBy("node").agg(
            *aliased_exprs(onward="min(component)", n_links="count(*)")
        )
        parent_lookup = min_neighbours.selectExpr("node AS component", "onward")
        with materialized(
            lookup_join(stars, parent_lookup, "component"), "links"
        ) as joined_edges:
            if (
                joined_edges.filter("onward IS NOT NULL").isEmpty()
                and min_neighbours.filter("n_links > 1").isEmpty()
            ):
                break
            stars = contract_edges(
                joined_edges.selectExpr(
                    "node", "coalesce(onward, component) AS component"
                ),
                "node",
            )
    return stars


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the ``left`` and ``right`` index pairs, labelling each set with its smallest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def as_stars(links: pa.Table) -> pa.Table:
    """Contract each component in ``links`` to a star, with an edge from every other node to its minimum node."""
    nodes, endpoints = np.unique(
        np.concatenate([links[0].to_numpy(), links[1].to_numpy()]), return_inverse=True
    )
    roots = nodes[merge_labels(np.arange(len(nodes)), *np.split(endpoints, 2))]
    return pa.table({"node": nodes, "component": roots}).filter(nodes != roots)
