"""Cover trees (Beygelzimer, Kakade and Langford, 2006) over a bounded block of unit vectors within a single task.

The metric is angular distance: two vectors meet a cosine threshold if and only if their angle is at most its arccos.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from paystrata.llm.arrays import (
    range_mask,
    from_blob,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    to_blob,
)
from paystrata.llm.components import merge_labels

# Exceeds the rounding error of any computed angle, so that distance bounds never misclassify a pair.
ANGLE_TOLERANCE = 1e-6

_LEAF_SIZE = 32
_MATMUL_BATCH_ROWS = 256
_COSINE_TOLERANCE = 1e-12

_NodeSets = list[tuple[np.ndarray, np.ndarray]]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize finite, non-zero vectors to unit length in double precision."""
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree in which each node is a contiguous range of points, starting with its centre.

    Nodes ``0`` to ``n - 1`` are the individual points and node ``n`` is the root. A node's child centres are more
    than half its level's radius apart and cover its points within that distance. ``radius`` is the actual angle to
    the farthest point. ``weights`` is the number of duplicate vectors that each point represents.
    """

    ids: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    child_offsets: np.ndarray
    child_nodes: np.ndarray

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        weights: np.ndarray,
        vectors: np.ndarray,
        point_radii: np.ndarray | float = 0,
    ) -> CoverTree:
        """Build a tree. A point with a non-zero ``point_radii`` entry is the centre of a subtree stored elsewhere."""
        points = l2_normalize(vectors)
        order = np.argsort(ids, kind="stable")
        n = len(ids)
        node_ranges = [(point, 1) for point in range(n)] + [(0, n)]
        point_radii = np.broadcast_to(point_radii, n)
        radii = []
        children = [[point] for point in range(n)]
        while len(children) < len(node_ranges):
            start, size = node_ranges[len(children)]
            members = order[start : start + size]
            angles = cosines_to_angles(points[members] @ points[members[0]])
            radii.append((angles + point_radii[members]).max())
            if size <= _LEAF_SIZE or angles.max() < 4 * ANGLE_TOLERANCE:
                children.append(list(range(start, start + size)))
                continue
            level_radius = np.pi / 2 ** np.floor(
                np.log2(np.pi / (angles.max() - ANGLE_TOLERANCE))
            )
            parents = _greedy_cover(points[members], level_radius / 2)
            members[:] = members[np.lexsort((parents != np.arange(size), parents))]
            children.append([])
            sizes = np.unique(parents, return_counts=True)[1]
            for child_start, child_size in zip(
                (start + lengths_to_offsets(sizes)).tolist(), sizes.tolist()
            ):
                children[-1].append(
                    child_start if child_size == 1 else len(node_ranges)
                )
                if child_size > 1:
                    node_ranges.append((child_start, child_size))
        adjacency = lengths_to_offsets(
            [len(nodes) for nodes in children]
        ), np.concatenate(children)
        return cls(
            ids[order],
            weights[order],
            vectors[order],
            *np.array(node_ranges).T,
            np.append(point_radii[order], radii),
            *adjacency,
        )

    @classmethod
    def from_bytes(cls, blob: bytes) -> CoverTree:
        return cls(**from_blob(blob))

    def to_bytes(self) -> bytes:
        return to_blob(
            {field.name: getattr(self, field.name) for field in fields(self)}
        )

    @property
    def root(self) -> np.ndarray:
        return np.array([len(self.ids)])

    @cached_property
    def points(self) -> np.ndarray:
        return l2_normalize(self.vectors)

    @cached_property
    def node_weights(self) -> np.ndarray:
        prefix_sums = lengths_to_offsets(self.weights)
        return prefix_sums[self.first + self.size] - prefix_sums[self.first]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all ``nodes``. An individual point is its own child."""
        starts = self.child_offsets[nodes]
        return self.child_nodes[
            concat_ranges(starts, self.child_offsets[nodes + 1] - starts)
        ]

    def subtrees(self, max_radius: float) -> np.ndarray:
        """Return the topmost nodes with radius <= ``max_radius``, in point order. Each point is in exactly one."""
        nodes = self.root
        while (exceeds_radius := self.radius[nodes] > max_radius).any():
            nodes = np.concatenate(
                [nodes[~exceeds_radius], self.children(nodes[exceeds_radius])]
            )
        return nodes[np.argsort(self.first[nodes])]


def iter_candidate_pairs(
    left: CoverTree, right: CoverTree, max_angle: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of point pairs that, given their radii, may have members within ``max_angle``."""
    pending = [(left.root, right.root)]
    for left_nodes, right_nodes, cosines in _iter_near_node_pairs(
        left, right, max_angle, pending
    ):
        is_candidate = (
            cosines_to_angles(cosines)
            - left.radius[left_nodes]
            - right.radius[right_nodes]
            - ANGLE_TOLERANCE
            <= max_angle
        )
        is_point_pair = (left_nodes < len(left.ids)) & (right_nodes < len(right.ids))
        yield left_nodes[is_candidate & is_point_pair], right_nodes[
            is_candidate & is_point_pair
        ]
        pending += _expand_node_pairs(
            left,
            right,
            left_nodes[is_candidate & ~is_point_pair],
            right_nodes[is_candidate & ~is_point_pair],
        )


class DualTraversal:
    """Dual-tree search for all pairs of ``left`` and ``right`` points with cosine similarity >= ``threshold``.

    A node pair is pruned if its lower distance bound is too large, and matched in full if its upper bound is small
    enough; otherwise both nodes are expanded. Point pairs are never materialized. For each point of ``left`` and then
    ``right``, ``n_links`` is the total weight of its matches and ``labels`` is the first point in its component.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self._left = left
        self._right = right
        self._threshold = threshold
        self._reach = float(np.arccos(threshold))
        self.labels = np.arange(len(left.ids) + len(right.ids))
        self._link_steps = np.zeros(len(self.labels) + 1, np.int64)
        self._linked: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_linked = 0

        pending = [(left.root, right.root)]
        for batch in _iter_near_node_pairs(left, right, self._reach, pending):
            pending += self._decide(*batch)
        self._record()
        self.n_links = np.cumsum(self._link_steps)[:-1]

    def _decide(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, cosines: np.ndarray
    ) -> _NodeSets:
        """Match or prune node pairs by their distance bounds, and return the node sets to compare at the next level."""
        left, right = self._left, self._right
        angles = cosines_to_angles(cosines)
        margin = left.radius[left_nodes] + right.radius[right_nodes] + ANGLE_TOLERANCE
        is_point_pair = (left_nodes < len(left.ids)) & (right_nodes < len(right.ids))
        is_borderline = is_point_pair & (
            np.abs(cosines - self._threshold) < _COSINE_TOLERANCE
        )
        if is_borderline.any():
            cosines[is_borderline] = _direct_cosine_similarity(
                left.vectors[left_nodes[is_borderline]],
                right.vectors[right_nodes[is_borderline]],
            )
        is_match = np.where(
            is_point_pair, cosines >= self._threshold, angles + margin <= self._reach
        )
        self._linked.append((left_nodes[is_match], right_nodes[is_match]))
        self._n_linked += len(self._linked[-1][0])
        if self._n_linked > 16 * len(self.labels):
            self._record()

        needs_expansion = ~is_point_pair & ~is_match & (angles - margin <= self._reach)
        return _expand_node_pairs(
            left, right, left_nodes[needs_expansion], right_nodes[needs_expansion]
        )

    def _record(self) -> None:
        """Flush buffered node matches into the counts and component labels to keep memory bounded."""
        if not self._linked:
            return
        left, right = self._left, self._right
        left_nodes, right_nodes = map(np.concatenate, zip(*self._linked))
        self._linked, self._n_linked = [], 0
        starts = np.concatenate(
            [left.first[left_nodes], len(left.ids) + right.first[right_nodes]]
        )
        ends = starts + np.concatenate([left.size[left_nodes], right.size[right_nodes]])
        match_weights = np.concatenate(
            [right.node_weights[right_nodes], left.node_weights[left_nodes]]
        )
        np.add.at(self._link_steps, starts, match_weights)
        np.subtract.at(self._link_steps, ends, match_weights)
        non_centres = np.flatnonzero(range_mask(len(self.labels), starts + 1, ends))
        self.labels = merge_labels(
            merge_labels(self.labels, non_centres - 1, non_centres),
            *np.split(starts, 2),
        )


def _iter_near_node_pairs(
    left: CoverTree, right: CoverTree, max_angle: float, pending: _NodeSets
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield nearby node pairs and their cosines until ``pending`` is empty. The caller may extend it while iterating."""
    while pending:
        all_left_nodes, right_nodes = pending.pop()
        centres = right.points[right.first[right_nodes]].T
        for start in range(0, len(all_left_nodes), _MATMUL_BATCH_ROWS):
            left_nodes = all_left_nodes[start : start + _MATMUL_BATCH_ROWS]
            cosines = left.points[left.first[left_nodes]] @ centres
            angle_bounds = (
                max_angle
                + left.radius[left_nodes]
                + right.radius[right_nodes].max()
                + ANGLE_TOLERANCE
            )
            candidates = np.flatnonzero(
                cosines
                >= np.where(angle_bounds < np.pi, np.cos(angle_bounds), -np.inf)[
                    :, None
                ]
            )
            yield left_nodes[candidates // len(right_nodes)], right_nodes[
                candidates % len(right_nodes)
            ], cosines.ravel()[candidates]


def _expand_node_pairs(
    left: CoverTree, right: CoverTree, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> _NodeSets:
    starts = find_run_starts(left_nodes)
    return [
        (left.children(left_nodes[start : start + 1]), right.children(candidates))
        for start, candidates in zip(starts, np.split(right_nodes, starts[1:]))
    ]


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Return each point's nearest centre. A point becomes a centre unless an earlier centre is within ``radius``."""
    centres = np.zeros(0, np.int64)
    batches = np.split(
        np.arange(len(points)),
        range(_MATMUL_BATCH_ROWS, len(points), _MATMUL_BATCH_ROWS),
    )
    for batch in batches:
        uncovered = batch[
            (points[batch] @ points[centres].T < np.cos(radius)).all(axis=1)
        ]
        covers = np.triu(points[uncovered] @ points[uncovered].T >= np.cos(radius), 1)
        is_centre = np.ones(len(uncovered), bool)
        for candidate in np.flatnonzero(covers.any(axis=1)):
            if is_centre[candidate]:
                is_centre &= ~covers[candidate]
        centres = np.append(centres, uncovered[is_centre])

    parents = np.arange(len(points))
    centre_matrix = points[centres].T
    for batch in batches:
        non_centres = np.setdiff1d(batch, centres, assume_unique=True)
        parents[non_centres] = centres[
            (points[non_centres] @ centre_matrix).argmax(axis=1)
        ]
    return parents


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to keep its squares in floating-point range without adding rounding error."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def _direct_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Symmetric and exact for small integers, unlike a unit-vector dot product."""
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
