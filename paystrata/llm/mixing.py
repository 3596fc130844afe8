"""Mix sources to target weights using Pfair scheduling (Baruah et al., 1996), in pure Spark SQL.

Each source's documents are concatenated in a seeded random order and split into fixed-size blocks. For weight ``w``,
block ``j`` (zero-based) is released at slot ``floor(j / w)`` and must run before slot ``ceil((j + 1) / w)``.
Each slot is assigned the released block with the earliest deadline. No deadline is missed, so after any number of
slots every source is less than one block from its target share. A document is positioned by its first block, so when
counting whole documents a source may also be ahead by the size of its longest document.

Any number of sources is supported. The schedule is computed from ids and sizes only, the documents are shuffled once,
and no stage sends all rows of a source or id to a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, struct

from paystrata.functions.sql import (
    with_exprs,
    literal,
    aliased_exprs,
    is_in,
    stack_rows,
)
from paystrata.llm.deadlines import schedule_earliest_deadline_first
from paystrata.llm.frames import (
    collapse_duplicates,
    make_temp_column_names,
    expand_duplicates,
    with_struct_fields,
)
from paystrata.operators.skew import lookup_join
from paystrata.sources.scratch import materialize

# Catch-all key for a weights mapping: groups unlisted sources and rows with a null source into one stream.
OTHER_SOURCES = None
BLOCK_BYTES = 8_192
# Sum of the tempered weights, large enough that rounding them to integers loses no more precision than a double.
TOTAL_WEIGHT = 10**15

Weights = Mapping[str | None, int] | DataFrame

_RANGES_PER_PARTITION = 8
_MAX_RANGE_BITS = 18
_BLOCKS_PER_RUN = 8_192
_SEGMENTS_PER_CELL = 16
_INVALID_WEIGHTS_MESSAGE = "Weights must be whole numbers that are not negative, name each source once, and not all be 0"
# Non-null stream key that sorts rows with a null source last.
_SOURCE_STREAM_KEY = "coalesce(concat('=', string(source)), '~')"
# Unique row key, also used as the sort key within a stream.
_ROW_KEY = ["draw", "ticket", "copy"]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_BYTES,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in a weighted mixture of the ``source`` values.

    ``weights`` are relative (e.g. percentages) and apply to ``size``, which defaults to the byte length of ``text``.
    Pass a mapping, or a DataFrame with one ``source, weight`` row per source, where null matches a null source.
    Adds the ``target_weight`` of the row's source, the ``block`` the row starts in, that block's ``release``,
    ``deadline`` and ``slot``, the row's ``position`` in the mixed stream, and ``selected``. The mixture ends at the
    first slot whose source is exhausted; rows before it are selected and match the target shares. Later rows are
    not selected, and their positions continue the schedule with gaps.

    Rows of a source with no weight get null schedule columns and are not selected. Null or empty text has size 1, and
    long text spans as many of its source's blocks as needed. Rows with duplicate or null ids are positioned like any
    others, by a hash of all their values. All rows and columns are preserved, and the result is independent of input
    order and partitioning.
    """
    rows, placements = _build_schedule(docs, weights, block_size, size, seed)
    (placement_col,) = make_temp_column_names(docs, "place")
    joined = rows.join(placements.drop("stream"), _ROW_KEY).select(
        "row.*", col("place").alias(placement_col)
    )
    return with_struct_fields(joined, col(placement_col)).drop(placement_col)


def mixture(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_BYTES,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``mix_sources``, with their original columns, ordered by position.

    Within a source, position increases with the random sort key ``draw``, so a small lookup table of range boundaries
    routes each row directly to its output partition. Rows are shuffled twice only if there are so many sources that
    this table is too large to broadcast.
    """
    rows, placements = _build_schedule(docs, weights, block_size, size, seed)
    placements = materialize(
        placements.filter("place.selected").select(
            "stream", *_ROW_KEY, "place.position"
        ),
        "mixture",
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_size = (
        placements.selectExpr("max(position)").first()[0] or 0
    ) // n_partitions + 1
    join_key_expr = f"concat(shiftright(draw, {63 - (n_partitions // _SEGMENTS_PER_CELL).bit_length()}), stream)"
    upper_bounds = placements.groupBy(
        *aliased_exprs(cell=join_key_expr, stretch=f"int(position DIV {range_size})")
    ).agg(*aliased_exprs(draw="max(draw)"))
    boundaries = materialize(
        upper_bounds.groupBy("cell").agg(
            *aliased_exprs(cuts="sort_array(collect_list(struct(draw, stretch)))")
        ),
        "cuts",
    )

    combined = with_exprs(
        rows.drop("length").unionByName(placements, allowMissingColumns=True),
        cell=join_key_expr,
    )
    partition_expr = "get(filter(cuts, cut -> cut.draw >= draw), 0).stretch AS stretch"
    routed = (
        lookup_join(combined, boundaries, "cell")
        .selectExpr(partition_expr, *_ROW_KEY, "position", "row")
        .dropna(subset="stretch")
    )
    position_expr = f"min(position) OVER (PARTITION BY stretch, {', '.join(_ROW_KEY)})"
    positioned = with_exprs(
        routed.repartitionById(n_partitions, "stretch"), position=position_expr
    )
    return (
        positioned.filter("row IS NOT NULL AND position IS NOT NULL")
        .sortWithinPartitions("position")
        .select("row.*")
    )


def tempered_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    max_boost: float = 1.5,
    block_size: int = BLOCK_BYTES,
    size: Column | None = None,
) -> DataFrame:
    """Compute ``mix_sources`` weights proportional to block count raised to ``exponent``, downweighting large sources.

    Each source is capped at ``max_boost`` times its natural share, so that a tiny source does not end the mixture
    early. Returns one ``source, weight`` row per source, however small; the weights sum to about ``TOTAL_WEIGHT``.
    """
    sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(_size(size)).alias("total")
    )
    sizes = sizes.selectExpr(
        "source", f"(total + {block_size - 1}) DIV {block_size} AS blocks"
    )
    sizes = materialize(sizes, "source-sizes")

    # One row per distinct source size: fewer than sqrt(2n) rows for n blocks in total.
    size_groups = with_exprs(
        sizes.groupBy("blocks").count(),
        power=f"pow(blocks, {literal(exponent)})",
        most=f"{literal(max_boost)} * blocks / sum(count * blocks) OVER ()",
    )
    # Redistribute the excess share of capped sources. The scale factor increases with each binding cap, then decreases.
    order_asc = f"ORDER BY pow(blocks, {literal(1 - exponent)}), blocks"
    order_desc = f"ORDER BY pow(blocks, {literal(1 - exponent)}) DESC, blocks DESC"
    remaining_share_expr = f"1 - sum(count * most) OVER ({order_asc}) + count * most"
    size_groups = with_exprs(
        size_groups,
        scale=f"({remaining_share_expr}) / sum(count * power) OVER ({order_desc})",
    )
    weight_expr = (
        f"ceil(least(power * max(scale) OVER (), most) * {TOTAL_WEIGHT}) AS weight"
    )
    return sizes.join(size_groups.selectExpr("blocks", weight_expr), "blocks").select(
        "source", "weight"
    )


def _build_schedule(
    docs: DataFrame, weights: Weights, block_size: int, size: Column | None, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of ``row`` structs and ``place`` structs, both with ``stream`` and the ``_ROW_KEY`` columns."""
    if block_size < 1:
        raise ValueError("Blocks need a size")
    stream_expr, quotas, period = _stream_quotas(docs, weights)
    sized_docs = docs.select(
        *aliased_exprs(doc_id="bigint(doc_id)", stream=stream_expr),
        _size(size).alias("length"),
        struct("*").alias("row"),
    )
    collapsed = collapse_duplicates(
        sized_docs,
        twin="xxhash64(string(row))",
        ticket="monotonically_increasing_id() + 1",
    )
    rows = with_exprs(
        expand_duplicates(collapsed), draw=f"xxhash64({seed}L, doc_id, twin, copy)"
    ).drop("doc_id", "twin")

    row_offsets, totals = _compute_stream_offsets(
        materialize(rows.drop("row"), "mixture-sizes")
    )
    n_blocks_expr = (
        f"(coalesce(total, 0) + {block_size - 1}) DIV {block_size} AS n_blocks"
    )
    schedule = _assign_block_slots(
        quotas.join(totals, "stream", "left").selectExpr(
            "stream", "quota", n_blocks_expr
        ),
        period,
    )
    end_slot = schedule.filter("block = n_blocks").selectExpr("min(slot)").first()[0]
    placement_fields = aliased_exprs(
        target_weight=f"quota / {period}",
        block="if(slot IS NULL, NULL, block)",
        release="release",
        deadline="deadline",
        slot="slot",
        position=f"slot * {block_size} + begin % {block_size}",
        selected=f"coalesce(slot < {literal(end_slot)}, false)",
    )
    scheduled_rows = with_exprs(row_offsets, block=f"begin DIV {block_size}").join(
        schedule, ["stream", "block"], "left"
    )
    return rows, scheduled_rows.select(
        "stream", *_ROW_KEY, struct(*placement_fields).alias("place")
    )


def _stream_quotas(docs: DataFrame, weights: Weights) -> tuple[str, DataFrame, int]:
    """Return the stream key SQL expression, each ``stream`` with a positive slot ``quota``, and the sum of quotas."""
    stream_expr = _SOURCE_STREAM_KEY
    if not isinstance(weights, DataFrame):
        stream_expr = (
            f"if({is_in('string(source)', weights)}, {_SOURCE_STREAM_KEY}, '~')"
        )
        weight_rows = [
            (f"string({literal(source)})", literal(weight))
            for source, weight in weights.items()
        ]
        weights = docs.sparkSession.sql(
            f"SELECT {stack_rows(['source', 'weight'], weight_rows or [('NULL', '0')])}"
        )
    quotas = materialize(
        weights.selectExpr(f"{_SOURCE_STREAM_KEY} AS stream", "weight"),
        "mixture-weights",
    )
    n_invalid = "count_if(weight < 0 OR weight != bigint(weight)) + count(*) - count(DISTINCT stream)"
    period, n_invalid = quotas.selectExpr("sum(bigint(weight))", n_invalid).first()
    if n_invalid or period == 0:
        raise ValueError(_INVALID_WEIGHTS_MESSAGE)
    return (
        stream_expr,
        quotas.filter("weight > 0").selectExpr("stream", "bigint(weight) AS quota"),
        period or 1,
    )


def _assign_block_slots(streams: DataFrame, period: int) -> DataFrame:
    """Assign and materialize slots for each stream's ``n_blocks`` blocks, plus an end-of-stream sentinel block."""
    block_ranges = with_exprs(
        streams, start=f"explode(sequence(0L, n_blocks, {_BLOCKS_PER_RUN}))"
    )
    n_partitions = int(streams.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_expr = (
        f"explode(sequence(start, least(start + {_BLOCKS_PER_RUN - 1}, n_blocks)))"
    )
    blocks = with_exprs(
        block_ranges.repartition(n_partitions, "stream", "start"), block=block_expr
    ).drop("start")
    period_expr = f"cast({period} AS decimal(19))"
    release_expr = f"block * {period_expr} DIV quota"
    deadline_expr = f"((block + 1) * {period_expr} + quota - 1) DIV quota"
    return schedule_earliest_deadline_first(
        with_exprs(blocks, release=release_expr, deadline=deadline_expr), ["stream"]
    )


def _compute_stream_offsets(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``sizes`` with each row's ``begin`` offset in its ``stream``, and the ``total`` size of each stream."""
    n_ranges = (
        int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _RANGES_PER_PARTITION
    )
    rows = with_exprs(
        sizes,
        part=f"shiftright(draw, {64 - min(n_ranges.bit_length(), _MAX_RANGE_BITS)})",
    )

    # Two-level prefix sum: the size of all preceding ``draw`` ranges plus that of the preceding rows in the same range.
    range_totals = materialize(
        rows.groupBy("stream", "part").agg(*aliased_exprs(total="sum(length)")),
        "mixture-ranges",
    )
    range_offsets = with_exprs(
        range_totals,
        before="sum(total) OVER (PARTITION BY stream ORDER BY part) - total",
    )
    running_sum_expr = f"sum(length) OVER (PARTITION BY stream, part ORDER BY {', '.join(_ROW_KEY)} ROWS UNBOUNDED PRECEDING)"
    joined = with_exprs(rows, inside=f"{running_sum_expr} - length").join(
        range_offsets, ["stream", "part"]
    )
    return with_exprs(joined, begin="before + inside"), range_totals.groupBy(
        "stream"
    ).agg(*aliased_exprs(total="sum(total)"))


def _size(size: Column | None) -> Column:
    return greatest(
        (octet_length("text") if size is None else size).cast("bigint"), lit(1)
    )
