"""Byte-pair encoding as dynamic programming over prefixes (Berglund and van der Merwe, 2023), within a single task.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair. So among the
tokens that are suffixes of a prefix, exactly one is compatible with the last token of the preceding prefix. Appending
bytes never changes that token, so the encoding of any prefix can be recovered by backtracking from its last token.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd

from paystrata.llm.arrays import find_run_starts

# Below this many active pieces, a vectorized step is slower than processing each piece separately.
LOCKSTEP_PIECES = 200

_NO_RANK = 2**31 - 1


def build_merge_tables(ranks: Mapping[bytes, int]) -> dict[str, list | np.ndarray]:
    """Build the ``LastTokenEncoder`` tables: ``tokens`` by rank, the two merged ``parts`` of each, and a reverse trie."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    tokens = [None] * (max(ranks.values()) + 1)
    parts = np.full((2, max(ranks.values()) + 1), -1)
    nodes: dict[int, int] = {}
    rank_by_node = {}
    for token, rank in ranks.items():
        tokens[rank], node = token, 0
        if len(token) > 1:
            parts[:, rank] = _find_last_merge(token, ranks)
        for byte in reversed(token):
            node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
        rank_by_node[node] = rank
    node_tokens = np.array(
        [-1, *(rank_by_node.get(node, -1) for node in nodes.values())]
    )
    return {
        "tokens": tokens,
        "parts": parts,
        "edges": np.array(list(nodes)),
        "node_tokens": node_tokens,
    }


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(left + right, _NO_RANK), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= ranks[token]:
            raise ValueError(f"The token {token!r} is not a merge of two earlier ones")
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class LastTokenEncoder:
    """Builds and reads last-token tables, which map each byte of a piece to the last token of the prefix ending there."""

    def __init__(
        self,
        tokens: list[bytes | None],
        parts: np.ndarray,
        edges: np.ndarray,
        node_tokens: np.ndarray,
    ):
        self.tokens = tokens
        self.lengths = np.array([len(token or b"") for token in tokens])
        self._left, self._right = parts
        self._edges = pd.Index(edges)
        self._node_tokens = node_tokens
        merged = np.flatnonzero(self._left >= 0)
        self._pairs = pd.Index(self._left[merged] << 32 | self._right[merged])
        self._pair_ranks = np.append(merged, _NO_RANK)
        # Rank of the merge that creates each token, or -1 for single-byte tokens.
        self._born = np.where(self._left >= 0, np.arange(len(tokens)), -1)
        self._one_may_follow = lru_cache(2**16)(self._one_may_follow)

    def fill(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Build the table for a batch of pieces, byte by byte. Adjacent pieces share the work for a common prefix."""
        last_tokens = np.zeros(len(data), np.int64)
        depth = 0
        starts = offsets[:-1]
        ends = offsets[1:]
        prefix_ids = np.zeros(len(offsets) - 1, np.int64)
        while len(active := np.flatnonzero(ends - starts > depth)) >= LOCKSTEP_PIECES:
            starts, ends, positions = (
                starts[active],
                ends[active],
                starts[active] + depth,
            )
            run_starts = find_run_starts(prefix_ids[active], data[positions])
            prefix_ids = np.repeat(
                np.arange(len(run_starts)), np.diff(run_starts, append=len(positions))
            )
            last_tokens[positions] = self._valid_tokens(
                data, last_tokens, positions[run_starts], depth
            )[prefix_ids]
            depth += 1
        for start, end in zip(starts[active].tolist(), ends[active].tolist()):
            last_tokens[start:end] = self.extend(
                data[start:end].tobytes(), last_tokens[start : start + depth].tolist()
            )
        return last_tokens

    def extend(self, piece: bytes, prefix_table: list[int]) -> list[int]:
        """Build the table for a single piece, resuming from the already computed ``prefix_table``."""
        last_tokens = list(prefix_table)
        ranks = self._ranks
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            for start in reversed(range(end)):
                token = ranks.get(piece[start:end])
                if token is not None and (
                    start == 0 or self._one_may_follow(last_tokens[start - 1], token)
                ):
                    last_tokens.append(token)
                    break
        return last_tokens

    def token_ends(self, offsets: np.ndarray, last_tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the table entries in the final encoding, backtracking from the end of each piece."""
        is_token_end = np.zeros(len(last_tokens), bool)
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            is_token_end[positions] = True
            positions = positions - self.lengths[last_tokens[positions]]
        return is_token_end

    def _valid_tokens(
        self,
        data: np.ndarray,
        last_tokens: np.ndarray,
        positions: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        """Return the last token at each of ``positions``, all of which are ``depth`` bytes into their piece."""
        rows = np.arange(len(positions))
        nodes = np.zeros(len(positions), np.int64)
        candidates = []
        while len(rows) and len(candidates) <= depth:
            nodes = (
                self._edges.get_indexer(
                    256 * nodes + data[positions[rows] - len(candidates)]
                )
                + 1
            )
            rows, nodes = rows[nodes > 0], nodes[nodes > 0]
            tokens = self._node_tokens[nodes]
            candidates.append((rows[tokens >= 0], tokens[tokens >= 0]))
        valid = np.zeros(len(positions), np.int64)
        if len(candidates) > depth:
            rows, full_prefix_tokens = candidates.pop()
            valid[rows] = full_prefix_tokens
        if candidates:
            rows, tokens = map(np.concatenate, zip(*candidates))
            compatible = self._may_follow(
                last_tokens[positions[rows] - self.lengths[tokens]], tokens
            )
            valid[rows[compatible]] = tokens[compatible]
        return valid

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of the compatible token pairs, i.e. those that are the encoding of their own bytes.

        The merges that created both tokens are undone in reverse order. A pair is invalid if the parts at the boundary
        would have merged before the merge just undone; rank ties go to the leftmost merge.
        """
        rows = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_RANK)
        valid = []
        while len(rows):
            no_earlier_merge = (
                self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]
                >= rank_limit
            )
            left_rank = self._born[left]
            right_rank = self._born[right]
            fully_split = (left_rank < 0) & (right_rank < 0)
            valid.append(rows[no_earlier_merge & fully_split])
            active = np.flatnonzero(no_earlier_merge & ~fully_split)
            rows = rows[active]
            left = left[active]
            right = right[active]
            split_left = (left_rank > right_rank)[active]
            rank_limit = np.where(split_left, left, right + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
        return np.concatenate(valid)

    def _one_may_follow(self, left: int, right: int) -> bool:
        """Return whether a single token pair is compatible; the scalar version of ``_may_follow``."""
        rank_limit = _NO_RANK
        while self._merges.get(left << 32 | right, _NO_RANK) >= rank_limit:
            if self._born[left] > self._born[right]:
                rank_limit, left = left, self._right.item(left)
            elif self._born[right] >= 0:
                rank_limit = right + 1
                right = self._left.item(right)
            else:
                return True
        return False

    @cached_property
    def _ranks(self) -> dict[bytes | None, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))
