"""Tokenize text inside Spark tasks using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from paystrata.llm.arrays import (
    as_unicode,
    iter_chunks,
    lengths_to_offsets,
    pack_binary,
    release_memory,
    unpack_binary,
)
from paystrata.llm.frames import text_column
from paystrata.sources import files

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_CHUNK_BYTES = 3 * 2**20
_CACHE_BYTES = 48 * 2**20
_PIECES_PER_CALL = 200
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def resolve_tokenizer_path(file_name: str) -> str:
    """Return the path of ``file_name`` in the local ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    return files.join_path(
        f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}", file_name
    )


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size depends only on the vocabulary.

    Defaults to ``DEFAULT_TOKENIZER_FILE`` in the local ``TOKENIZER_DIR`` directory.
    """
    definition = files.read_text(
        spark, path or resolve_tokenizer_path(DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast({"definition": definition})


def get_worker_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the encoder for a broadcast tokenizer, cached per Python worker while its tasks use that broadcast."""
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(worker_state["definition"])
    return worker_state["encoder"]


def with_token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``: the untruncated token count of ``text`` (0 if null) plus one end-of-document token."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = get_worker_encoder(tokenizer)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [np.diff(offsets) for offsets, _ in encoder.encode(texts)]
                )
                + 1
            )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the expensive call in inferred filters.
    return docs.withColumn(
        "n_tokens", count_tokens.asNondeterministic()(text_column(docs))
    )


class Encoder:
    """Encode texts to the same token ids as the underlying tokenizer, without truncation or added special tokens.

    A plain byte-level BPE never merges across the space before a word, so texts are split there and each distinct
    piece is encoded once, which is several times faster. Other tokenizers encode whole texts. When the piece
    cache exceeds ``remembered_bytes``, entries with no hits since the previous eviction are evicted.
    """

    def __init__(self, definition: str, remembered_bytes: int = _CACHE_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._by_piece = _is_plain_byte_level_bpe(config)

        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._begins_word = np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES, invert=True)
        for token in config["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
            self._begins_word[token["content"].encode()[0]] = False

        self._remembered_bytes = remembered_bytes
        self._pieces, self._piece_ids = pa.array([], pa.large_binary()), self._call([])
        self._came_again = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(offsets, ids)`` for each chunk of texts, where ``offsets`` delimits each text's token ids."""
        for chunk in iter_chunks(texts, _CHUNK_BYTES):
            if self._by_piece:
                yield self._encode_by_piece(chunk)
            else:
                ids = self._call(as_unicode(chunk).to_pylist())
                yield ids.offsets.to_numpy(), ids.values.to_numpy()
            release_memory()

    def _encode_by_piece(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets, data = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pack_binary(boundaries, data).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
            ids.values.to_numpy(),
        )

    def _ids_of(self, unique_pieces: pa.LargeBinaryArray) -> pa.LargeListArray:
        if self._pieces.nbytes + self._piece_ids.nbytes > self._remembered_bytes:
            self._forget_rare_pieces()
        input_indices = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(cache_misses)]
        )
        self._came_again = np.pad(
            self._came_again | (input_indices >= 0), (0, len(cache_misses))
        )
        return self._piece_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Concatenate pieces at word boundaries to batch tokenizer calls, then split the ids by token byte length."""
        offsets, data = unpack_binary(as_unicode(pieces).view(pa.large_binary()))
        begins_word = self._begins_word[data.take(offsets[:-1] + 1, mode="clip")] & (
            np.diff(offsets) > 1
        )
        can_concat = (
            (data[offsets[:-1]] == 0x20)
            & begins_word
            & (np.arange(len(pieces)) % _PIECES_PER_CALL > 0)
        )
        ids = self._call(
            pack_binary(offsets[np.append(~can_concat, True)], data)
            .view(pa.large_string())
            .to_pylist()
        ).values
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids
        )

    def _call(self, texts: list[str]) -> pa.LargeListArray:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            (encode([text], add_special_tokens=False)[0].ids for text in texts),
            pa.large_list(pa.uint32()),
        )

    def _forget_rare_pieces(self) -> None:
        self._pieces, self._piece_ids = self._pieces.filter(
            self._came_again
        ), self._piece_ids.filter(self._came_again)
        self._came_again = np.zeros(len(self._pieces), bool)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether ``config`` defines a byte-level BPE with the standard pre-tokenizer regex and no other processing."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer.get("add_prefix_space"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
