"""Read and write shards of token ids in the Zstandard seekable format.

Each document is an independent frame of little-endian token ids. A skippable frame follows with the token id width
and the document ids, and the file ends with the standard seek table, which lists every frame's sizes and checksum.
Any Zstandard decoder can therefore decompress a shard into a plain stream of token ids.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from paystrata.llm.arrays import lengths_to_offsets

# The magic numbers and layouts of the seekable format, and the magic number of the document index.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_INDEX_MAGIC = 0x184D2A50
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or a frame does not match its seek table entry."""


class ShardWriter:
    def __init__(self, sink: BinaryIO, id_bytes: int, level: int):
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0
        self._sink, self._id_bytes = sink, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        index = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids],
            _INDEX_ENTRY_DTYPE,
        ).tobytes()
        index = bytes([self._id_bytes]) + index
        self._write_frame(
            _build_skippable_frame(
                _INDEX_MAGIC, index + _checksum(index).to_bytes(4, "little")
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._sink.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class ShardReader:
    """Random-access shard reader that loads only the seek table and document index on open.

    ``starts`` holds the token offset of each document, followed by the total token count.
    """

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - struct.calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, struct.calcsize(_FOOTER_FORMAT))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not n_frames:
            raise CorruptShardError("The shard does not end with a seek table")
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        seek_table = self._read(footer_offset - table_size, table_size)
        frame_sizes, self._content_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._frame_offsets = lengths_to_offsets(frame_sizes).tolist()

        index = self._frame(n_frames - 1)[struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :]
        if _checksum(index[:-4]).to_bytes(4, "little") != index[-4:]:
            raise CorruptShardError("The shard's list of documents fails its checksum")
        index_entries = np.frombuffer(index[1:-4], _INDEX_ENTRY_DTYPE)
        self._id_bytes = index[0]
        self.doc_ids = pa.array(
            index_entries["doc_id"].copy(), mask=index_entries["is_null"].copy()
        )
        self.starts = lengths_to_offsets(self._content_sizes[:-1]) // self._id_bytes

    def ids(self, position: int) -> np.ndarray:
        """Return the token ids of one document, reading only its frame."""
        frame = self._frame(position)
        try:
            size_matches = (
                zstandard.frame_content_size(frame) == self._content_sizes[position]
            )
            content = zstandard.decompress(frame) if size_matches else b""
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"Frame {position} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[position]:
            raise CorruptShardError(f"Frame {position} fails its checksum")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _frame(self, position: int) -> bytes:
        start, end = self._frame_offsets[position : position + 2]
        return self._read(start, end - start)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0 or offset + size > self._source.size():
            raise CorruptShardError("The shard is cut off")
        return self._source.read_at(size, offset)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload
