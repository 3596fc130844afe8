"""Vectorized word splitting and n-gram hashing for a chunk of texts, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paystrata.llm.arrays import (
    factorize,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    splitmix64,
    unpack_binary,
)

_SPACE = pa.scalar(b" ", pa.large_binary())
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())
# Words up to this length use vectorized hashing, eight bytes at a time. Longer ones are rare and hashed individually.
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lower_ascii(texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return pc.ascii_lower(texts.view(pa.large_string())).view(pa.large_binary())


class Words:
    """The whitespace-delimited words of a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans word indices ``first[t]:first[t + 1]``
    and starts at offset ``text_starts[t]`` in ``data``, where each text is followed by a space.
    """

    def __init__(self, texts: pa.LargeBinaryArray):
        self.text_starts, self.data = unpack_binary(
            pc.binary_join_element_wise(texts, _EMPTY_BYTES, _SPACE)
        )
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        words_and_separators = pack_binary(
            np.append(self._edges, len(self.data)), self.data
        )
        return words_and_separators.take(2 * indices)

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Return the words of each span joined by single spaces."""
        spans = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths),
            self.take(concat_ranges(start_indices, lengths)),
        )
        return pc.binary_join(spans, _SPACE)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words from 0. Unlike hashes, codes never collide but are only valid for this batch."""
        return factorize(self.take(np.arange(len(self))))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(prefixes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            blocks = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ blocks)
            pending = pending[lengths[pending] > offset + 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].astype(np.uint64)
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return splitmix64(combined)
