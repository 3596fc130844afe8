"""A multi-index Hamming join (Norouzi, Punjani and Fleet, 2012) on signatures of 16-bit symbols.

A signature is split into chunks. Two signatures that differ in fewer than ``n_chunks * (chunk_errors + 1)``
symbols have, by the pigeonhole principle, a chunk with at most ``chunk_errors`` differences. Each chunk is
therefore indexed once per combination of that many masked positions, which guarantees such a pair shares a key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paystrata.llm.arrays import as_bytes, find_run_starts, splitmix64, unpack_binary
from paystrata.llm.frames import choose_num_groups, hash_bucket
from paystrata.llm.linking import ROWS_PER_SPLIT, link_within_groups
from paystrata.llm.tally import GlobalCounts, apply_with_global_counts

SYMBOL_DTYPE = np.dtype("<u2")

_KEYS_PER_GROUP = 250_000


@dataclass(frozen=True)
class MultiIndex:
    """Chunking parameters for signatures. The defaults give 120 symbols, 120 keys and a distance threshold of 47."""

    n_chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.n_chunks < 1 or not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError(
                "A multi-index needs at least one chunk, and fewer errors than symbols in a chunk"
            )

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_symbols

    @property
    def n_keys(self) -> int:
        return self.n_chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    @property
    def max_distance(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def keys(self, signatures: pa.LargeBinaryArray) -> np.ndarray:
        """Return one row of index keys per signature: a hash of each chunk under each error mask."""
        chunks = self._symbols(signatures).reshape(
            -1, self.n_chunks, self.chunk_symbols
        )
        patterns = np.array(
            list(
                combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
                )
            )
        )
        keys = splitmix64(np.arange(1, self.n_keys + 1)).reshape(
            self.n_chunks, len(patterns)
        )
        for positions in patterns.T:
            keys = splitmix64(keys + chunks[:, :, positions])
        return keys.reshape(-1, self.n_keys)

    def comparer(
        self, signatures: pa.LargeBinaryArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        symbols = self._symbols(signatures)
        max_distance = self.max_distance
        return (
            lambda query, candidates: (symbols[candidates] != symbols[query]).sum(
                axis=1, dtype=np.uint16
            )
            <= max_distance
        )

    def _symbols(self, signatures: pa.LargeBinaryArray) -> np.ndarray:
        return (
            unpack_binary(signatures)[1].view(SYMBOL_DTYPE).reshape(-1, self.n_symbols)
        )


def hamming_components(
    signatures: DataFrame, index: MultiIndex, piece_rows: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Return the ``connected_components`` of all signature pairs within Hamming distance ``index.max_distance``.

    ``signatures`` is a materialized table with an integer ``node`` and a binary ``signature``. Keys are counted
    first, so signatures are never shuffled to singleton buckets. Near-duplicates share most of their keys, so each
    bucket id is derived from the bucket's members, which deduplicates buckets with identical membership.
    """

    def extract_keys(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node_hashes = splitmix64(group["node"].to_numpy()).astype(np.uint32)
        return index.keys(as_bytes(group["signature"])).ravel(), np.repeat(
            node_hashes, index.n_keys
        )

    def assign_buckets(group: pa.Table, global_counts: GlobalCounts) -> pa.Table:
        sizes, member_hashes = global_counts.look_up(extract_keys(group)[0])
        buckets = np.sort(
            np.where(sizes > 1, sizes << 32 | member_hashes, 0).reshape(
                -1, index.n_keys
            )
        ).ravel()
        entries = find_run_starts(buckets, np.arange(len(buckets)) // index.n_keys)
        entries = entries[buckets[entries] != 0]
        rows = group.take(entries // index.n_keys)
        return pa.table(
            {
                "group": buckets[entries],
                "node": rows["node"],
                "payload": rows["signature"],
            }
        )

    n_keys = signatures.count() * index.n_keys
    group = hash_bucket(choose_num_groups(signatures, n_keys, _KEYS_PER_GROUP), "node")
    grouped = signatures.select("node", "signature", group.alias("group"))
    members = apply_with_global_counts(
        grouped,
        n_keys,
        extract_keys,
        assign_buckets,
        "group bigint, node bigint, payload binary",
    )
    return link_within_groups(members, index.comparer, piece_rows)
