"""Hot key detection and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
)

from paystrata.functions.sql import with_exprs, aliased_exprs, is_in
from paystrata.sources.files import estimate_input_bytes
from paystrata.sources.scratch import materialize

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 100_000
# Maximum number of hot keys collected to the driver, largest first. The rest are detected with a Bloom filter.
LISTED_HEAVY_KEYS = 2_000
# A table is broadcast only if both its input file size and its in-memory size are within this limit.
BROADCAST_BYTES = 32 * 1024**2

# Tables with a file size up to this fraction of the limit are broadcast without a scan to estimate in-memory size.
_UNMEASURED_SHARE = 1 / 32
_HOT_KEY_SAMPLE_HITS = 100
# Fixed size of a broadcast Bloom filter, in 64-bit words. The false positive rate is 5% at 20 million keys.
_BLOOM_WORDS = 2**21
# Words are packed into arrays because broadcasting one word per row would take ten times the space.
_BLOOM_WORDS_PER_ROW = 16
# Types for which equal values always have the same hash.
_HASHED_TYPES = (IntegerType(), LongType(), StringType(), BinaryType())
_KEY_HASH = "xxhash64({})"


def heavy_keys(rows: DataFrame, key: str, heavy_rows: int = HOT_KEY_ROWS) -> list[Any]:
    """Return the keys with roughly ``heavy_rows`` rows or more, most frequent first. Null counts as a key.

    Counts are estimated from a sample, which only affects how rows are routed and never changes results.
    A key at twice the threshold is missed with probability below 1e-14. If ``LISTED_HEAVY_KEYS`` keys are
    returned, the list may be truncated; each omitted key has less than 1 / ``LISTED_HEAVY_KEYS`` of the rows.
    """
    top_keys_df = (
        _sampled_counts(rows, key, heavy_rows)
        .orderBy(desc("count"))
        .limit(LISTED_HEAVY_KEYS)
    )
    return [row[0] for row in top_keys_df.collect()]


def split_hot_keys(
    rows: DataFrame, key: str, hot_keys: Sequence[Any], heavy_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (non-hot, hot) by key. ``hot_keys`` comes from ``heavy_keys`` and may be truncated."""
    is_hot = is_in(key, hot_keys)
    if len(hot_keys) < LISTED_HEAVY_KEYS:
        return rows.filter(f"NOT {is_hot}"), rows.filter(is_hot)
    flagged_df = _bloom_join(
        rows, materialize(_sampled_counts(rows, key, heavy_rows), "heavy"), key, "left"
    )
    is_hot = f"({is_hot} OR _bits IS NOT NULL)"
    return flagged_df.filter(f"NOT {is_hot}").drop(
        "_block", "_bits"
    ), flagged_df.filter(is_hot).drop("_block", "_bits")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    broadcast: bool | None = None,
    heavy_rows: int = HOT_KEY_ROWS,
    chosen_from: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``table``, which must have one row per ``key``, using null-safe equality.

    A small table is broadcast to avoid shuffling ``rows``. The decision is based on its file and in-memory
    sizes, unless the caller sets ``broadcast`` explicitly. Otherwise both sides are shuffled, and hot keys
    are salted across all reducers. The salt comes from the input partition ID, because it spreads out
    duplicate rows and is stable across task retries. If ``rows`` is expensive to compute, pass the
    DataFrame it was filtered from as ``chosen_from`` to detect hot keys there instead.
    """
    table = table.withColumnRenamed(key, "_lookup_key")
    join_condition = f"{key} <=> _lookup_key"
    if broadcast is None:
        broadcast = _fits_broadcast(table)
    if broadcast:
        if (
            rows.select(key).schema[0].dataType
            == table.schema["_lookup_key"].dataType
            in _HASHED_TYPES
        ):
            join_condition = _hashed_join_condition(key, "_lookup_key")
        return rows.join(F.broadcast(table), expr(join_condition), "left").drop(
            "_lookup_key"
        )

    source_df = rows if chosen_from is None else chosen_from
    hot_keys = [] if rows.isStreaming else heavy_keys(source_df, key, heavy_rows)
    if not hot_keys:
        return rows.join(table, expr(join_condition), "left").drop("_lookup_key")

    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    fallback_salt_count = "1"
    if len(hot_keys) == LISTED_HEAVY_KEYS:
        # Hot keys omitted from the list are smaller than all listed ones, so they need far fewer salts to fit a task.
        hot_keys_df = materialize(_sampled_counts(source_df, key, heavy_rows), "heavy")
        fallback_salt_count = (
            f"if(_bits IS NULL, 1, {n_salts // LISTED_HEAVY_KEYS + 4})"
        )
        rows = _bloom_join(rows, hot_keys_df, key, "left")
        table = _bloom_join(
            table,
            hot_keys_df.withColumnRenamed(key, "_lookup_key"),
            "_lookup_key",
            "left",
        )

    def salt_count_expr(column: str) -> str:
        return f"if({is_in(column, hot_keys)}, {n_salts}, {fallback_salt_count})"

    salted_df = with_exprs(
        rows, _salt=f"spark_partition_id() % {salt_count_expr(key)}"
    ).drop("_block", "_bits")
    replicated_df = with_exprs(
        table,
        _lookup_salt=f"explode(sequence(0, {salt_count_expr('_lookup_key')} - 1))",
    ).drop("_block", "_bits")
    joined_df = salted_df.join(
        replicated_df, expr(f"{join_condition} AND _salt = _lookup_salt"), "left"
    )
    return joined_df.drop("_lookup_key", "_salt", "_lookup_salt")


def semi_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose key exists in ``table``, which must have one row per key. Matching is null-safe.

    If the table is too large to broadcast, only the rows that pass a Bloom filter of its keys are shuffled.
    """
    keys_df = table.selectExpr(key, "true AS _listed")
    broadcast = _fits_broadcast(keys_df)
    candidates_df = rows if broadcast else _bloom_join(rows, table, key, "left_semi")
    return (
        lookup_join(candidates_df, keys_df, key, broadcast, chosen_from=rows)
        .filter("_listed")
        .drop("_listed")
    )


def anti_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose key does not exist in ``table``; see ``flag_matching_keys``."""
    return (
        flag_matching_keys(rows, table, key, "_listed")
        .filter("NOT _listed")
        .drop("_listed")
    )


def flag_matching_keys(
    rows: DataFrame, table: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key exists in ``table``; see ``sparse_lookup_join``."""
    joined_df = sparse_lookup_join(rows, table.selectExpr(key, "true AS _listed"), key)
    return joined_df.selectExpr(
        "* EXCEPT (_listed)", f"_listed IS NOT NULL AS {flag_col}"
    )


def sparse_lookup_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run a ``lookup_join`` optimized for the case where only some rows have a match.

    If the table is too large to broadcast, ``rows`` is scanned twice so that only Bloom filter matches are shuffled.
    """
    if _fits_broadcast(table):
        return lookup_join(rows, table, key, broadcast=True)
    candidates_df, unmatched_df = (
        _bloom_join(rows, table, key, how) for how in ("left_semi", "left_anti")
    )
    joined_df = lookup_join(
        candidates_df, table, key, broadcast=False, chosen_from=rows
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _sampled_counts(rows: DataFrame, key: str, heavy_rows: int) -> DataFrame:
    min_hits = min(_HOT_KEY_SAMPLE_HITS, heavy_rows)
    return (
        rows.select(key)
        .sample(min_hits / heavy_rows, seed=0)
        .groupBy(key)
        .count()
        .filter(f"count >= {min_hits}")
    )


def _fits_broadcast(table: DataFrame) -> bool:
    """Check both file and in-memory size, since a row can take ten times its compressed size in memory."""
    file_bytes = estimate_input_bytes(table)
    if file_bytes > BROADCAST_BYTES:
        return False
    return (
        file_bytes <= BROADCAST_BYTES * _UNMEASURED_SHARE
        or _estimate_memory_bytes(table) <= BROADCAST_BYTES
    )


def _estimate_memory_bytes(table: DataFrame) -> int:
    """Estimate in-memory size as a header per row, a word per value, and the string size of variable-length values."""
    names = [f"_{index}" for index in range(len(table.columns))]
    size_exprs = [
        (
            "8"
            if isinstance(field.dataType, (NumericType, BooleanType))
            else f"16 + nvl(octet_length(string({name})), 0)"
        )
        for name, field in zip(names, table.schema)
    ]
    return (
        table.toDF(*names)
        .selectExpr(f"coalesce(sum(32L + {' + '.join(size_exprs)}), 0)")
        .first()[0]
    )


def _hashed_join_condition(left_key: str, right_key: str) -> str:
    """Express ``left_key <=> right_key`` as an equi-join on a 64-bit hash, plus a check for hash collisions.

    With a single long join key, Spark's broadcast hash table is about the size of its rows. Any other key, including a
    null-safe one (a pair), takes at least one memory page of up to 64 MB on the driver and every executor, even for few rows.
    """
    keys_equal = f"coalesce({left_key} = {right_key}, {left_key} IS NULL AND {right_key} IS NULL)"
    return (
        f"{_KEY_HASH.format(left_key)} = {_KEY_HASH.format(right_key)} AND {keys_equal}"
    )


def _bloom_join(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    """Join to a Bloom filter of the keys in ``table``, allowing false positives. Each key sets three bits of one word."""
    common_type = rows.select(key).union(table.select(key)).schema[0].dataType
    key_hash = _KEY_HASH.format(f"cast({key} AS {common_type.simpleString()})")
    word_index = f"({key_hash} & {_BLOOM_WORDS - 1})"
    block_index = f"{word_index} DIV {_BLOOM_WORDS_PER_ROW}"
    word_offset = f"int({word_index} % {_BLOOM_WORDS_PER_ROW})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    word_exprs = ", ".join(
        f"bit_or(if(place = {offset}, bits, 0L))"
        for offset in range(_BLOOM_WORDS_PER_ROW)
    )
    bitmasks_df = table.select(
        *aliased_exprs(_block=block_index, place=word_offset, bits=bitmask)
    )
    bloom_df = (
        bitmasks_df.repartition("_block")
        .groupBy("_block")
        .agg(*aliased_exprs(_bits=f"array({word_exprs})"))
    )
    return rows.join(
        F.broadcast(bloom_df),
        expr(f"{block_index} = _block AND (({bitmask}) & ~_bits[{word_offset}]) = 0"),
        how,
    )
