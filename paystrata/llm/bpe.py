"""Byte-level BPE tokenization: encoding, decoding and incremental re-encoding of edited text.

A regex pre-tokenizes each text into pieces. For each distinct piece in a chunk of texts, a last-token table records
the final token of every prefix, and the token ids are derived from it. If the table is stored with the ids, an append
or edit only recomputes entries from the change to the end of its word. Rows are independent, so there is no shuffle.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, struct

from paystrata.llm.arrays import (
    as_bytes,
    as_unicode,
    iter_chunks,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from paystrata.llm.frames import text_column, with_struct_fields
from paystrata.llm.last_tokens import LastTokenEncoder, build_merge_tables
from paystrata.llm.tokens import resolve_tokenizer_path
from paystrata.sources import files

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Match contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 3 * 2**20
_NEXT_WORD_END = regex.compile(r"\S(?= )")
_LAST_WORD_END = regex.compile(r"\S(?= )", regex.REVERSE)


@dataclass(frozen=True)
class BytePairTokenizer:
    """BPE tokenizer for DataFrames. Token ids are arrays, or little-endian int32 bytes when ``packed``.

    All methods preserve every row and all other columns. Document ids are not used, so duplicate rows get the same
    result. Empty input produces empty output.
    """

    in_tasks: _WorkerTokenizer

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Load a ranks file with one Base64 token and its rank per line, and broadcast the merge tables.

        ``path`` defaults to ``DEFAULT_RANKS_FILE`` in ``TOKENIZER_DIR``. Matches of ``pattern`` must fully cover any
        text, and none may extend from another character into a space. Character classes follow the ``regex`` module's
        Unicode version.
        """
        if (splitter := regex.compile(pattern)).groups:
            raise ValueError("The split pattern must not have capturing groups")
        lines = map(
            str.split,
            files.read_text(
                spark, path or resolve_tokenizer_path(DEFAULT_RANKS_FILE)
            ).splitlines(),
        )
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        return cls(
            _WorkerTokenizer(
                spark.sparkContext.broadcast({"tables": build_merge_tables(ranks)}),
                splitter,
            )
        )

    def encode(
        self, docs: DataFrame, packed: bool = False, editable: bool = False
    ) -> DataFrame:
        """Tokenize ``text`` and add ``ids`` and ``n_tokens``, without truncation or special tokens.

        Null and empty texts produce no ids, and invalid UTF-8 is encoded as replacement characters. Merges of equal
        rank apply left to right. ``editable`` adds ``last_tokens``, one id per byte, for ``append`` and ``edit``.
        """
        tokenizer = self.in_tasks
        id_columns = ["ids", "last_tokens"] if editable else ["ids"]

        @arrow_udf(_build_schema(id_columns, packed, "n_tokens bigint"))
        def encode_texts(texts: pa.Array) -> pa.Array:
            results = []
            for chunk in iter_chunks(texts, _CHUNK_BYTES):
                encoded = tokenizer.encode(chunk, editable)
                columns = [
                    *(
                        _ids_to_arrow(*offsets_and_ids, packed)
                        for offsets_and_ids in encoded
                    ),
                    np.diff(encoded[0][0]),
                ]
                results.append(
                    pa.StructArray.from_arrays(columns, [*id_columns, "n_tokens"])
                )
            return pa.concat_arrays(results)

        return with_struct_fields(
            docs, encode_texts.asNondeterministic()(text_column(docs))
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column; null if ``ids`` is null or has a null or unknown id."""
        tokenizer = self.in_tasks

        @arrow_udf("binary")
        def decode_ids(column: pa.Array) -> pa.Array:
            offsets, ids = _ids_from_arrow(column)
            tokens = pa.array(tokenizer.tables.tokens, pa.binary())
            token_bytes = tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
            )
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes, mask=column.is_null()),
                pa.scalar(b""),
            )

        return encoded_df.withColumn("decoded", decode_ids("ids"))

    def append(self, encoded_df: DataFrame, suffix: Column) -> DataFrame:
        """Append ``suffix`` to each text and update its encoding. See ``edit``."""
        return self.edit(encoded_df, length("text"), length("text"), suffix)

    def edit(
        self, encoded_df: DataFrame, start: Column, end: Column, replacement: Column
    ) -> DataFrame:
        """Replace the zero-based character range ``[start, end)`` with ``replacement`` in rows encoded as editable.

        ``text``, ``ids``, ``n_tokens`` and ``last_tokens`` are updated to match a full ``encode`` of the new text, and
        ``n_recomputed`` counts the recomputed table entries. Null texts are treated as empty and null positions as 0.
        Out-of-range positions are clamped, and an ``end`` before ``start`` deletes nothing.
        """
        tokenizer = self.in_tasks
        packed = dict(encoded_df.dtypes)["ids"] == "binary"
        id_columns = ["ids", "last_tokens"]

        @arrow_udf(
            _build_schema(
                id_columns,
                packed,
                "text string",
                "n_tokens bigint",
                "n_recomputed bigint",
            )
        )
        def edit_texts(
            texts: pa.Array, ids: pa.Array, last_tokens: pa.Array, edits: pa.Array
        ) -> pa.Array:
            old_texts, replacements = (
                as_unicode(as_bytes(array)).to_pylist()
                for array in (texts, edits.field(2))
            )
            old_lists = [
                np.split(values, offsets[1:-1])
                for offsets, values in map(_ids_from_arrow, (ids, last_tokens))
            ]
            spans = (edits.field(index).fill_null(0).to_pylist() for index in (0, 1))
            new_texts, *new_lists, n_recomputed = zip(
                *map(tokenizer.edit, old_texts, *old_lists, *spans, replacements)
            )
            lengths = [
                np.array([len(values) for values in column]) for column in new_lists
            ]
            columns = [
                _ids_to_arrow(lengths_to_offsets(n), np.concatenate(column), packed)
                for n, column in zip(lengths, new_lists)
            ]
            columns += [pa.array(new_texts), lengths[0], pa.array(n_recomputed)]
            return pa.StructArray.from_arrays(
                columns, [*id_columns, "text", "n_tokens", "n_recomputed"]
            )

        edits = struct(
            start.cast("bigint").alias("start"),
            end.cast("bigint").alias("end"),
            replacement.cast("string"),
        )
        return with_struct_fields(
            encoded_df,
            edit_texts.asNondeterministic()(
                text_column(encoded_df), *id_columns, edits
            ),
        )


@dataclass(frozen=True)
class _WorkerTokenizer:
    """Executor-side tokenizer, serialized with each task. It uses no paystrata code outside this package."""

    vocabulary: Broadcast
    splitter: regex.Pattern

    @property
    def tables(self) -> LastTokenEncoder:
        """Return the encoder, built lazily and cached per Python worker."""
        cache = self.vocabulary.value
        if "built" not in cache:
            cache["built"] = LastTokenEncoder(**cache["tables"])
        return cache["built"]

    def encode(
        self, texts: pa.LargeBinaryArray, editable: bool
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return per-text offsets and flattened values for the ids and, if ``editable``, the last-token tables."""
        matches = [
            self.splitter.findall(text) for text in as_unicode(texts).to_pylist()
        ]
        pieces = pa.array(matches, pa.large_list(pa.large_binary()))
        dict_encoded = pieces.values.dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
        offsets, data = unpack_binary(dict_encoded.dictionary.take(order))
        piece_indices = np.argsort(order)[dict_encoded.indices.to_numpy()]

        def gather_by_text(
            piece_offsets: np.ndarray, values: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            gathered = pa.LargeListArray.from_arrays(
                piece_offsets, values.astype("<i4")
            ).take(piece_indices)
            return (
                gathered.offsets.to_numpy()[pieces.offsets.to_numpy()],
                gathered.values.to_numpy(),
            )

        last_tokens = self.tables.fill(offsets, data)
        is_token_end = self.tables.token_ends(offsets, last_tokens)
        return [
            gather_by_text(
                lengths_to_offsets(is_token_end)[offsets], last_tokens[is_token_end]
            ),
            *([gather_by_text(offsets, last_tokens)] if editable else []),
        ]

    def edit(
        self,
        text: str,
        ids: np.ndarray,
        last_tokens: np.ndarray,
        start: int,
        end: int,
        replacement: str,
    ) -> tuple:
        """Re-tokenize only the words around the edit, reusing table entries for unchanged piece prefixes."""
        tables, start = self.tables, min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        prev_match = _LAST_WORD_END.search(text, 0, start)
        next_match = _NEXT_WORD_END.search(text, end)
        window_start = prev_match.end() if prev_match else 0
        window_end = next_match.end() if next_match else len(text)
        start_byte, edit_byte, end_byte = (
            len(text[:offset].encode()) for offset in (window_start, start, window_end)
        )
        old_sizes = (
            len(piece.encode())
            for piece in self.splitter.findall(text[window_start:window_end])
        )
        old_ends = dict(pairwise(accumulate(old_sizes, initial=start_byte)))

        entries, n_recomputed = [], 0
        for piece in map(
            str.encode,
            self.splitter.findall(
                text[window_start:start] + replacement + text[end:window_end]
            ),
        ):
            offset = start_byte + len(entries)
            reused = last_tokens[
                offset : min(old_ends.get(offset, 0), edit_byte, offset + len(piece))
            ]
            entries += tables.extend(piece, reused.tolist())
            n_recomputed += len(piece) - len(reused)

        window = np.array(entries, "<i4")
        new_ids = window[tables.token_ends(np.array([0, len(window)]), window)]
        start_token, end_token = np.searchsorted(
            lengths_to_offsets(tables.lengths[ids]), [start_byte, end_byte]
        )
        return (
            text[:start] + replacement + text[end:],
            np.concatenate([ids[:start_token], new_ids, ids[end_token:]]),
            np.concatenate([last_tokens[:start_byte], window, last_tokens[end_byte:]]),
            n_recomputed,
        )


def _build_schema(id_columns: list[str], packed: bool, *extra_fields: str) -> str:
    return ", ".join(
        [
            *(f"{name} {'binary' if packed else 'array<int>'}" for name in id_columns),
            *extra_fields,
        ]
    )


def _ids_to_arrow(offsets: np.ndarray, ids: np.ndarray, packed: bool) -> pa.Array:
    return (
        pack_binary(offsets, ids).cast(pa.binary())
        if packed
        else pa.ListArray.from_arrays(offsets, ids)
    )


def _ids_from_arrow(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_ids_to_arrow``, returning offsets and ids. Null rows have no ids, and null ids become -1."""
    if pa.types.is_list(column.type):
        return (
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
            column.flatten().fill_null(-1).to_numpy(),
        )
    offsets, data = unpack_binary(as_bytes(column))
    if (offsets % 4).any():
        raise ValueError("Packed ids must have four bytes each")
    return offsets // 4, data.view("<i4")
