"""Write and read a tokenized corpus as compressed shards with random access to individual documents.

A store is a directory of seekable shards plus a Parquet ``manifest`` that lists them in order. Tasks write shards
through PyArrow, so the directory must be on HDFS, S3, GCS, Azure or a shared mount, given as a Spark-style path.
Each shard is renamed to its final name only once fully written, task retries are idempotent, and the manifest
is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from paystrata.functions.sql import with_exprs
from paystrata.llm.arrays import lengths_to_offsets, pack_binary, find_run_starts
from paystrata.llm.frames import choose_num_groups, select_id_and_text
from paystrata.llm.locations import arrow_uri
from paystrata.llm.seekable import ShardReader, ShardWriter
from paystrata.llm.tokens import Encoder, broadcast_tokenizer, get_worker_encoder
from paystrata.operators.ranks import with_prefix_sum
from paystrata.sources import files
from paystrata.sources.scratch import materialized
from paystrata.sources.storage import OutputStore

SHARD_TOKENS = 2**27
SHARD_DOCUMENTS = 2**19

_TOKENS_PER_BATCH = 2**20
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
    }
)


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
    compression_level: int = 3,
) -> DataFrame:
    """Tokenize each document without truncation, append ``end_id`` and write it in ascending ``doc_id`` order.

    ``store_dir`` must be new or empty. Returns the manifest: each shard's ``file``, ``n_docs``, ``n_tokens``, first and
    last ``doc_id``, and ``start``, its global token offset. A shard is closed once it reaches ``shard_tokens``.

    Null or empty text is stored as just ``end_id``. No rows are dropped: null ``doc_id`` values sort first, and
    duplicates are ordered by the ``xxhash64`` of their text, which spreads them across partitions. Other columns are
    ignored, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    store_uri = _resolve_location(spark, store_dir)
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    if files.list_names(spark, store_dir):
        raise FileExistsError(f"{store_dir} is not empty")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        if (first_batch := next(batches, None)) is None:
            return
        encoder = get_worker_encoder(tokenizer)
        id_bytes = 2 if max(encoder.n_ids - 1, end_id) < 2**16 else 4
        documents = _encode_documents(chain([first_batch], batches), encoder, end_id)
        for shard_idx, first_doc in enumerate(documents):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{shard_idx:05d}.zst"
            )
            shard = _write_shard(
                store_uri,
                file_name,
                chain([first_doc], documents),
                shard_tokens,
                id_bytes,
                compression_level,
            )
            manifest_row = (
                file_name,
                len(shard.doc_ids),
                shard.n_tokens,
                shard.doc_ids[0],
                shard.doc_ids[-1],
            )
            yield pa.record_batch(
                [[value] for value in manifest_row], schema=_MANIFEST_SCHEMA
            )

    # Exact duplicates are interchangeable, so they can be salted with their source partition id to avoid skew.
    keyed_df = with_exprs(
        select_id_and_text(docs),
        version="xxhash64(text)",
        origin="spark_partition_id()",
    )
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "version", "origin"
    ).sortWithinPartitions("doc_id", "version", "text")
    with materialized(
        sorted_df.mapInArrow(write_shards, from_arrow_schema(_MANIFEST_SCHEMA)),
        "shards",
    ) as shards_df:
        return OutputStore(spark, store_dir).write_table(
            "manifest", with_prefix_sum(shards_df, ["file"], "n_tokens", "start")
        )


def read_tokens(
    spark: SparkSession,
    store_dir: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for the stored documents, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset. ``ids`` is an array, or little-endian 32-bit integers as binary
    if ``packed`` is set. Only the frames of the requested documents are read, and a corrupt frame fails the job.
    """
    store_uri = _resolve_location(spark, store_dir)
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(store_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain(shard, requested_ids):
                with file_system.open_input_file(f"{path}/{shard['file']}") as source:
                    yield from _read_documents(
                        ShardReader(source), shard["start"], requested_ids, packed
                    )

    manifest_df = OutputStore(spark, store_dir).read_table("manifest")
    n_partitions = choose_num_groups(
        manifest_df,
        manifest_df.selectExpr("sum(n_tokens)").first()[0],
        SHARD_TOKENS / 4,
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest_df.repartitionByRange(n_partitions, "file").mapInArrow(
        read_shards, schema
    )


def _resolve_location(spark: SparkSession, store_dir: str) -> str:
    if store_uri := arrow_uri(files.uri(spark, store_dir)):
        return store_uri
    raise ValueError(
        f"Token shards cannot be on the file system of {store_dir}, as PyArrow does not support it"
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for offsets, ids in encoder.encode(batch["text"]):
            for start, end in pairwise(offsets.tolist()):
                yield next(doc_ids), np.append(ids[start:end], np.uint32(end_id))


def _write_shard(
    store_uri: str,
    file_name: str,
    documents: Iterator[tuple[int, np.ndarray]],
    shard_tokens: int,
    id_bytes: int,
    compression_level: int,
) -> ShardWriter:
    """Write one shard, consuming ``documents`` until the token or document limit is reached."""
    file_system, path = FileSystem.from_uri(store_uri)
    file_system.create_dir(path)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as sink:
        shard = ShardWriter(sink, id_bytes, compression_level)
        for doc_id, ids in documents:
            shard.add(doc_id, ids)
            if shard.n_tokens >= shard_tokens or len(shard.doc_ids) >= SHARD_DOCUMENTS:
                break
        shard.finish()
    file_system.move(temp_path, f"{path}/{file_name}")
    return shard


def _may_contain(shard: dict, requested_ids: np.ndarray) -> bool:
    first_id = shard["first_doc_id"]
    last_id = shard["last_doc_id"]
    n_below = 0 if first_id is None else requested_ids.searchsorted(first_id)
    return (
        last_id is not None and requested_ids.searchsorted(last_id, "right") > n_below
    )


def _read_documents(
    shard: ShardReader,
    shard_offset: int,
    requested_ids: np.ndarray | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    doc_indices = np.arange(len(shard.doc_ids))
    if requested_ids is not None:
        doc_indices = doc_indices[
            pc.is_in(shard.doc_ids, pa.array(requested_ids)).to_numpy(
                zero_copy_only=False
            )
        ]
    lengths = np.diff(shard.starts)
    batch_starts = find_run_starts(
        lengths_to_offsets(lengths[doc_indices])[:-1] // _TOKENS_PER_BATCH
    )
    for batch_indices in np.split(doc_indices, batch_starts)[1:]:
        ids = np.concatenate([shard.ids(i) for i in batch_indices], dtype="<i4")
        offsets = lengths_to_offsets(lengths[batch_indices])
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids.take(batch_indices),
                "start": shard_offset + shard.starts[batch_indices],
                "n_tokens": lengths[batch_indices],
                "ids": (
                    pack_binary(offsets, ids).cast(pa.binary())
                    if packed
                    else pa.ListArray.from_arrays(offsets, ids)
                ),
            }
        )
