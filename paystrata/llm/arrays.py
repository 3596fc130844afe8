"""Executor-side array utilities and conversions between Arrow and NumPy."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text, so batches are processed in chunks of this size.
CHUNK_BYTES = 2**19


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert a string or binary column to a single binary array, replacing nulls with empty bytes."""
    values = texts.cast(pa.large_binary())
    return pc.fill_null(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values, b""
    )


def as_text(values: pa.Array) -> pa.StringArray:
    """Reinterpret bytes as Spark strings without validation, so that invalid UTF-8 passes through unchanged."""
    return values.cast(pa.binary()).view(pa.string())


def as_unicode(texts: pa.LargeBinaryArray) -> pa.LargeStringArray:
    """Decode bytes as UTF-8, substituting a replacement character for each invalid sequence."""
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()],
            pa.large_string(),
        )


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Yield one or more binary chunks of whole texts. A chunk exceeds ``chunk_bytes`` by at most its last text."""
    values = as_bytes(texts)
    offsets, _ = unpack_binary(values)
    boundaries = find_run_starts(offsets[:-1] // chunk_bytes)[1:]
    for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
        yield values[start:end]
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS so that idle Python workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def unpack_binary(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``len(values) + 1`` offsets, rebased to 0, and the data buffer they index."""
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_binary(offsets: np.ndarray, items: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each slice of ``items`` between consecutive ``offsets`` into a binary value. Items may be matrix rows."""
    item_bytes = items.itemsize * int(np.prod(items.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * item_bytes),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_blob(arrays: Mapping[str, np.ndarray]) -> bytes:
    np.savez(blob := io.BytesIO(), **arrays)
    return blob.getvalue()


def from_blob(blob: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(blob)))


def factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first occurrence."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of ``columns`` differs from the previous row, including the first row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean ``values`` between each pair of consecutive ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions in any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed
