from __future__ import annotations

import io
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard

from paystrata.llm.locations import arrow_uri
from paystrata.llm.seekable import CorruptShardError, ShardReader, ShardWriter
from paystrata.llm.token_store import read_tokens, write_tokens
from paystrata.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder, with_token_counts
from tests.llm.brute_force import definition, encode_texts
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
    records,
    with_clashing_columns,
)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_full_texts(name):
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        "　",
        "\x1c",
        "\x85",
        "a",
        "the",
        "'s",
        "'",
        "É",
        "7",
        "!",
        "🙂",
        "“",
    ]
    fragments += ["<", "<|endoftext|>"]
    rng = random.Random(0)
    encoder = Encoder(definition(name))
    for _ in range(3):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(14)))
                for _ in range(3_000)
            ),
        ]
        ((offsets, ids),) = encoder.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == encode_texts(texts, name)


def text_hash(text):
    return (
        42
        if text is None
        else int.from_bytes(xxhash.xxh64_digest(text.encode(), seed=42), signed=True)
    )


def test_edge_case_rows_round_trip_across_multiple_shards(spark, tmp_path):
    rng = random.Random(1)
    store_dir = tmp_path / "a store"
    rows = [
        (doc_id, " ".join(random_words(rng, 30)))
        for doc_id in rng.sample(range(500), 200)
    ]
    rows += EDGE_CASE_DOCUMENTS
    manifest_df = write_tokens(
        with_clashing_columns(documents(spark, rows)),
        str(store_dir),
        end_id=2,
        shard_tokens=1_000,
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0], text_hash(row[1])))
    expected, token_stream = [], []
    for (doc_id, _), ids in zip(rows, encode_texts([text for _, text in rows])):
        expected.append(
            {
                "doc_id": doc_id,
                "start": len(token_stream),
                "n_tokens": len(ids) + 1,
                "ids": [*ids, 2],
            }
        )
        token_stream += expected[-1]["ids"]
    assert records(read_tokens(spark, str(store_dir)).orderBy("start")) == expected

    requested_ids = {rows[50][0], 9_006, -5, 123_456}
    filtered_rows = records(
        read_tokens(spark, str(store_dir), requested_ids).orderBy("start")
    )
    assert filtered_rows == [row for row in expected if row["doc_id"] in requested_ids]

    shards = sorted(store_dir.glob("*.zst"))
    assert [shard.name for shard in shards] == sorted(
        row.file for row in manifest_df.collect()
    ) and len(shards) > 10
    concatenated = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == token_stream
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), str(store_dir), end_id=2)


def test_converts_spark_uris_and_fails_fast_on_unsupported_schemes(spark, monkeypatch):
    assert arrow_uri("s3a://bucket/a%20b/tokens") == "s3://bucket/a%20b/tokens"
    assert (
        arrow_uri("wasbs://box@account.blob.core.windows.net/t")
        == "abfss://box@account.dfs.core.windows.net/t"
    )
    assert arrow_uri("file:/mnt/shared") == "file:///mnt/shared"
    monkeypatch.setattr("paystrata.sources.files.uri", lambda _, path: path)
    with pytest.raises(ValueError, match="PyArrow does not support"):
        write_tokens(
            spark.sql("SELECT 1 AS doc_id, raise_error('read') AS text"),
            "viewfs://cluster/tokens",
            end_id=2,
        )


def test_handles_empty_input(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), end_id=2)
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_token_counts_include_end_of_document_token(spark):
    counts_df = with_token_counts(
        documents(spark, [(1, None), (2, ""), (3, "Hello world")])
    )
    assert [row.n_tokens for row in counts_df.orderBy("doc_id").collect()] == [1, 1, 3]


def test_corruption_is_detected_and_isolated_to_affected_frame():
    writer = ShardWriter(sink := io.BytesIO(), id_bytes=4, level=3)
    writer.add(7, np.array([70_000, 1, 2]))
    end_of_first_frame = sink.tell()
    writer.add(8, np.array([5, 2]))
    writer.finish()
    # Simulate corruption by flipping a bit in the first frame.
    corrupted = bytearray(sink.getvalue())
    corrupted[end_of_first_frame - 1] ^= 1
    reader = ShardReader(pa.BufferReader(bytes(corrupted)))
    assert reader.doc_ids.to_pylist() == [7, 8] and reader.ids(1).tolist() == [5, 2]
    with pytest.raises(CorruptShardError):
        reader.ids(0)
    for truncated in (sink.getvalue()[:-3], sink.getvalue()[-20:], b""):
        with pytest.raises(CorruptShardError):
            ShardReader(pa.BufferReader(truncated))


def test_token_ids_do_not_depend_on_encoder_cache():
    rng = random.Random(1)
    encoder = Encoder(definition(DEFAULT_TOKENIZER_FILE), remembered_bytes=3_000)
    # Deliberately malformed UTF-8.
    invalid_utf8 = [b"\xff", b"caf\xc3", b"\xe2\x82 \x80"]
    for iteration in range(30):
        words = [b"w%d" % rng.paretovariate(0.3) for _ in range(300)] + invalid_utf8 * (
            iteration % 3 == 0
        )
        texts = [b" ".join(rng.sample(words, 80)) for _ in range(5)]
        ((offsets, ids),) = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == encode_texts([text.decode(errors="replace") for text in texts])
