from __future__ import annotations

import base64
import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from paystrata.llm.bpe import BytePairTokenizer
from paystrata.llm.last_tokens import build_merge_tables
from tests.llm.brute_force import rank_encoding
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_preserved,
    documents,
    records,
    with_clashing_columns,
)
from tests.results import get_executed_plan

FRAGMENTS = [
    *"aabeinrst     \n\n\t\r.,-=_'0129é日語🙂",
    "'s",
    "'ll",
    "'r",
    " the",
    "tion",
    "\xa0",
    "　",
    "\x1c",
    "\x85",
]


@pytest.fixture(scope="module")
def coder(spark):
    return BytePairTokenizer.load(spark)


def random_texts(seed, count, max_fragments=60):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_reference_and_round_trips(spark, name):
    rng = random.Random(0)
    encoding = rank_encoding(name)
    token_strings = [
        token.decode(errors="ignore") for token in encoding.token_byte_values()
    ]
    texts = [
        *random_texts(0, 1_500),
        "<|endoftext|>",
        "".join(rng.choices("ab", k=20_000)),
    ]
    texts += [
        "".join(rng.choices(token_strings, k=40)).replace(" ", "", 30)
        for _ in range(1_500)
    ]
    texts += [
        prefix + char * length
        for char in "a.-= \n0é"
        for length in range(1, 90)
        for prefix in ("", " ")
    ]
    coder = BytePairTokenizer.load(spark, str(Path(os.environ["TOKENIZER_DIR"]) / name))
    for row in records(coder.decode(coder.encode(documents(spark, enumerate(texts))))):
        assert row["ids"] == encoding.encode_ordinary(row["text"]) and row[
            "n_tokens"
        ] == len(row["ids"])
        assert row["decoded"] == row["text"].encode()


def test_handles_edge_case_rows_and_clashing_columns(spark, coder):
    decoded_df = coder.decode(
        coder.encode(
            with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), packed=True
        )
    )
    actual = records(decoded_df)
    assert [
        (row["doc_id"], row["text"]) for row in actual
    ] == EDGE_CASE_DOCUMENTS and "Exchange" not in get_executed_plan(decoded_df)
    for row in actual:
        assert np.frombuffer(
            row["ids"], "<u4"
        ).tolist() == rank_encoding().encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert_clashing_columns_preserved(actual)
    assert coder.encode(documents(spark, [])).collect() == []
    assert coder.encode(documents(spark, [(None, None)])).collect() == [
        (None, None, [], 0)
    ]
    # The input is intentionally invalid UTF-8.
    assert (
        coder.decode(coder.encode(spark.sql("SELECT string(X'61FF') AS text")))
        .first()
        .decoded
        == "a�".encode()
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, coder):
    ids_df = spark.createDataFrame(
        [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([50_256],)],
        "ids array<int>",
    )
    assert [row.decoded for row in coder.decode(ids_df).collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_editable_encoding_stores_last_token_of_each_prefix(spark, coder):
    word = " internationalisationsaaaaaaaaa"
    (row,) = coder.encode(documents(spark, [(1, word)]), editable=True).collect()
    assert row.last_tokens == [
        rank_encoding().encode_ordinary(word[: end + 1])[-1] for end in range(len(word))
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edit_and_append_match_full_reencoding(spark, coder, packed):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            text,
            start := rng.randrange(len(text) + 3),
            start + rng.randrange(4),
            inserted,
        )
        for doc_id, (text, inserted) in enumerate(
            zip(random_texts(1, 3_000, 30), random_texts(2, 3_000, 4))
        )
    ]
    rows += [(-1, None, None, None, "new"), (-2, "as it was", 5, -7, None)]
    docs = documents(spark, rows, start=pa.int64(), end=pa.int64(), new=pa.string())
    edited_df = coder.edit(
        coder.encode(docs, packed, editable=True), col("start"), col("end"), col("new")
    )
    actual_df = coder.append(edited_df, col("new"))

    def edit_and_append(text, start, end, new):
        return text[:start] + new + text[max(start, end) :] + new

    texts = [
        (doc_id, edit_and_append(text or "", start or 0, end or 0, new or ""))
        for doc_id, text, start, end, new in rows
    ]
    expected_df = coder.encode(documents(spark, texts), packed, editable=True)
    assert records(actual_df.select(expected_df.columns)) == records(expected_df)


def test_edit_and_append_recompute_only_suffix_of_affected_word(spark, coder):
    encoded_df = coder.encode(
        documents(spark, [(1, "some words " * 5_000), (2, "ab" * 5_000)]), editable=True
    )
    assert [
        row.n_recomputed for row in coder.append(encoded_df, lit("cde")).collect()
    ] == [3, 3]
    assert [
        row.n_recomputed
        for row in coder.edit(encoded_df, lit(9_995), lit(9_996), lit("x")).collect()
    ] == [3, 5]


def test_executor_tokenizer_unpickles_without_paystrata_installed(coder):
    script = "import pickle, sys; sys.modules['paystrata'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(type(coder.in_tasks)),
        check=True,
    )


def test_rejects_invalid_bpe_vocabulary(spark, tmp_path):
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not a merge"):
        build_merge_tables(single_bytes | {b"abc": 256, b"ab": 257})
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="every byte"):
        BytePairTokenizer.load(spark, str(tmp_path / "ranks"))
