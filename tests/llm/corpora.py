"""Small synthetic corpora and reference helpers shared across tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

LONG_TEXT = " ".join(
    f"w{i * 7919 % 100_003}{'.\n' * (i % 40 == 39)}" for i in range(120_000)
)
_SHARED_SENTENCE = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen."
EDGE_CASE_DOCUMENTS: list[Document] = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\n\x0b\x0c\r "),
    (9_004, "word"),
    (9_005, "WORD\n"),
    (9_006, _SHARED_SENTENCE),
    (9_006, _SHARED_SENTENCE),
    (9_007, _SHARED_SENTENCE.replace(" ", " \t")),
    (9_007, f"Another text under the same id.\n{_SHARED_SENTENCE}"),
    (None, _SHARED_SENTENCE),
    (None, None),
    (-5, "Élan vital 　 naïve 🙂 \x00 \x1c ÉLAN x\r\n\r\n"),
    (2**62, f"{'x' * 5_000} {'x' * 4_999}y {_SHARED_SENTENCE}"),
    (9_008, LONG_TEXT),
    (9_009, f"A new beginning\n{LONG_TEXT}"),
]
# Two synthetic words with the same 64-bit hash, for testing hash collisions.
COLLIDING_WORDS = ("s~g\x7f8{e", "^\x02\x1d\x00\x7f\x01.b")
# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "key",
    "group",
    "node",
    "row",
    "shard",
    "total",
    "_result",
    "__result",
    "_stream",
    "_salt",
    "a.b c",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(rows: list[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def random_words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    return [
        f"{'é' * (word_id % 7)}v{word_id}"
        for word_id in rng.choices(range(vocab_size), k=count)
    ]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
