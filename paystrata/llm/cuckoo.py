"""Vectorized cuckoo filter (Fan et al., 2014) for processing one shard within a single task."""

from __future__ import annotations

import numpy as np

from paystrata.llm.arrays import splitmix64

_SLOTS_PER_BUCKET = 4
_MAX_EVICTION_ROUNDS = 500
_FINGERPRINT_DTYPE = np.dtype("<u2")


class CuckooFilter:
    """Approximate multiset of 64-bit hashes that overcounts about one hash in 10,000 and never undercounts.

    Each hash maps to a 16-bit fingerprint and two buckets. Either bucket can be derived from the other using only
    the fingerprint.
    """

    def __init__(self, table: bytes):
        self._slots = (
            np.frombuffer(table, _FINGERPRINT_DTYPE)
            .reshape(-1, _SLOTS_PER_BUCKET)
            .copy()
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from ``hashes`` with a load factor of at most 0.5. No hash may occur more than four times."""
        n_buckets = 2 ** max((len(hashes) // 2).bit_length(), 4)
        while not (
            cuckoo := cls(
                bytes(n_buckets * _SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize)
            )
        ).add(hashes):
            n_buckets *= 2
        return cuckoo

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def count(self, hashes: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._locate(hashes)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).sum(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Insert one copy of each hash. Return False if the filter overflowed and must be rebuilt.

        In each round, every bucket accepts one pending fingerprint, evicting an entry if it is full. Evicted and
        still pending fingerprints try their alternate bucket in the next round.
        """
        buckets, fingerprints = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(
            _MAX_EVICTION_ROUNDS
            if len(hashes) <= self._slots.size - np.count_nonzero(self._slots)
            else 0
        ):
            if not len(fingerprints):
                break
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            is_free = self._slots[unique_buckets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(is_free)),
            )
            fingerprints[first_idx], self._slots[unique_buckets, slots] = (
                self._slots[unique_buckets, slots],
                fingerprints[first_idx],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(fingerprints)

    def remove(self, hashes: np.ndarray) -> None:
        """Remove one copy of each hash. Every hash must have been added previously."""
        buckets, fingerprints = self._locate(hashes)
        while len(fingerprints):
            in_bucket = (self._slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            matches = self._slots[unique_buckets] == fingerprints[first_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError(
                    "A hash cannot be removed from a filter that does not hold it"
                )
            self._slots[unique_buckets, matches.argmax(axis=1)] = 0
            buckets = np.delete(buckets, first_idx)
            fingerprints = np.delete(fingerprints, first_idx)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the primary buckets and fingerprints. Fingerprint 0 is reserved for empty slots."""
        return (hashes % len(self._slots)).astype(np.int64), np.maximum(
            hashes >> 48, 1
        ).astype(_FINGERPRINT_DTYPE)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (splitmix64(fingerprints) % (len(self._slots) - 1) + 1).astype(
            np.int64
        )
