"""Pack documents into training sequences using best-fit decreasing, subject to source and duplicate constraints.

Only documents longer than a sequence are split, into full sequences plus a remainder (Ding et al., 2024). The pieces
are hash-partitioned into shards of bounded size, which spreads a skewed source or cluster evenly; duplicate rows are
distributed round-robin. When document order matters, the shards are consecutive ranges of that order instead. Each
shard is packed by a single task, which processes pieces in descending order of duplicate conflict count and then
length.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from paystrata.functions.sql import with_exprs
from paystrata.llm.frames import hash_bucket, collapse_duplicates, expand_duplicates
from paystrata.operators.ranks import with_prefix_sum
from paystrata.sources.scratch import materialize

PIECES_PER_SHARD = 20_000
PIECES_PER_RANGE = 1_000

_PIECE_COLUMNS = ("doc_id", "source", "cluster", "piece", "token_start", "n_tokens")
_RESULT_SCHEMA = """doc_id bigint, source string, cluster bigint, piece bigint, token_start bigint, n_tokens bigint,
    sequence_id bigint, sequence_offset bigint, sequence_tokens bigint"""


@dataclass(frozen=True)
class SequenceRules:
    """Per-sequence limits: ``capacity`` tokens, ``max_sources`` sources, and no pair listed in ``separate_sources``."""

    capacity: int = 2_048
    max_sources: int | None = None
    separate_sources: Collection[tuple[str, str]] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or (self.max_sources is not None and self.max_sources < 1):
            raise ValueError("A sequence must have room for a token and a source")


def pack_sequences(
    docs: DataFrame,
    rules: SequenceRules = SequenceRules(),
    cluster: Column | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents by ``n_tokens``, assigning those with the same integer ``cluster`` to different sequences.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, the ``piece`` index, its ``token_start`` in the
    document and its ``n_tokens``, then ``sequence_id``, the piece's ``sequence_offset``, and ``sequence_tokens``, the
    sequence's token count. Sequence ids are unique but not consecutive. Other columns are ignored.

    A document whose ``n_tokens`` is null or below 1 produces no pieces. A null cluster never conflicts, and a null
    source counts as a distinct source. Rows with duplicate or null ids are packed like any others. Ties are broken by
    the pieces' values, so the result is independent of input order and partitioning.
    """
    lengths = _materialize_lengths(docs, rules, cluster)
    n_shards = math.ceil(
        (lengths.selectExpr("sum(n_pieces)").first()[0] or 1) / shard_pieces
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        pieces, bins, offsets = _pack_shard(shard, rules)
        return _build_placement_table(
            pieces, bins, bins * n_shards + shard["shard"][0].as_py(), offsets
        )

    pieces = _split_into_pieces(expand_duplicates(collapse_duplicates(lengths)), rules)
    base_shard = hash_bucket(n_shards, "doc_id", "piece", "cluster", "n_tokens")
    shards = pieces.select(
        *_PIECE_COLUMNS, ((base_shard + col("copy")) % n_shards).alias("shard")
    )
    return shards.groupBy("shard").applyInArrow(pack_shard, _RESULT_SCHEMA)


def pack_in_order(
    docs: DataFrame,
    order: Sequence[Column],
    rules: SequenceRules = SequenceRules(),
    cluster: Column | None = None,
    stretch_pieces: int = PIECES_PER_RANGE,
) -> DataFrame:
    """Pack like ``pack_sequences``, with sequences following the ``order`` columns, which must be non-null.

    Each range of ``stretch_pieces`` consecutive pieces is packed independently, and its sequences are numbered by the
    token-weighted mean rank of their pieces. The sequences up to any id therefore hold a prefix of the pieces, to
    within one range. Smaller ranges preserve the order more closely; larger ranges pack more efficiently.
    """
    sort_keys = {f"order_{index}": column for index, column in enumerate(order)}

    def pack_range(shard: pa.Table) -> pa.Table:
        pieces, bins, offsets = _pack_shard(shard, rules)
        sizes = pieces["n_tokens"].to_numpy()
        ranks = pieces["turn"].to_numpy()
        mean_ranks = np.bincount(bins, sizes * (ranks - ranks.min())) / np.bincount(
            bins, sizes
        )
        return _build_placement_table(
            pieces,
            bins,
            ranks.min() + np.argsort(np.argsort(mean_ranks, kind="stable"))[bins],
            offsets,
        )

    doc_offsets = with_prefix_sum(
        _materialize_lengths(docs, rules, cluster, **sort_keys),
        list(sort_keys),
        "n_pieces",
        "n_before",
    )
    ranked_pieces = with_exprs(
        _split_into_pieces(doc_offsets, rules), turn="n_before + piece"
    )
    ranges = ranked_pieces.selectExpr(
        *_PIECE_COLUMNS, "turn", f"turn DIV {stretch_pieces} AS stretch"
    )
    return ranges.groupBy("stretch").applyInArrow(pack_range, _RESULT_SCHEMA)


def _materialize_lengths(
    docs: DataFrame,
    rules: SequenceRules,
    cluster: Column | None,
    **extra_columns: Column,
) -> DataFrame:
    columns = [
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        col("n_tokens").cast("bigint"),
    ]
    extra_columns["cluster"] = (lit(None) if cluster is None else cluster).cast(
        "bigint"
    )
    lengths = materialize(
        docs.select(
            *columns, *(column.alias(name) for name, column in extra_columns.items())
        ),
        "lengths",
    )
    return with_exprs(
        lengths.filter("n_tokens > 0"),
        n_pieces=f"(n_tokens - 1) DIV {rules.capacity} + 1",
    )


def _split_into_pieces(lengths: DataFrame, rules: SequenceRules) -> DataFrame:
    start_expr = f"piece * {rules.capacity}"
    pieces = with_exprs(lengths, piece="explode(sequence(0, n_pieces - 1))")
    return with_exprs(
        pieces,
        token_start=start_expr,
        n_tokens=f"least(n_tokens - {start_expr}, {rules.capacity})",
    )


def _pack_shard(
    shard: pa.Table, rules: SequenceRules
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the shard's pieces in packing order, with their bin ids and offsets."""
    pieces = _sort_for_packing(shard)
    columns = (pieces[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
    return pieces, *np.array(list(best_fit(*columns, rules))).T


def _build_placement_table(
    pieces: pa.Table, bins: np.ndarray, sequence_ids: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    sequence_tokens = np.bincount(bins, pieces["n_tokens"].to_numpy()).astype(np.int64)[
        bins
    ]
    placement = {
        "sequence_id": sequence_ids,
        "sequence_offset": offsets,
        "sequence_tokens": sequence_tokens,
    }
    return pa.table({name: pieces[name] for name in _PIECE_COLUMNS} | placement)


def _sort_for_packing(pieces: pa.Table) -> pa.Table:
    """Sort pieces by conflict count and then length, both descending.

    Conflicting pieces go first because each needs a separate bin, which other pieces can then fill. The pieces of a
    cluster stay contiguous, at the sort position of the longest one.
    """
    tiebreakers = [
        (name, "ascending") for name in ("cluster", "source", "doc_id", "piece")
    ]
    by_length = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
    clusters = defaultdict(list)
    for index, cluster in enumerate(by_length["cluster"].to_pylist()):
        clusters[(index,) if cluster is None else cluster].append(index)
    return by_length.take(
        [
            index
            for members in sorted(clusters.values(), key=len, reverse=True)
            for index in members
        ]
    )


@dataclass(slots=True)
class _Bin:
    """A sequence being packed. ``sources`` and ``clusters`` are bitmasks of its contents."""

    number: int
    room: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Open bins indexed by remaining capacity, with a bitmask of those capacities for finding the next larger one."""

    def __init__(self) -> None:
        self._by_room: defaultdict[int, list[_Bin]] = defaultdict(list)
        self._rooms = 0

    def add(self, open_bin: _Bin) -> None:
        self._by_room[open_bin.room].append(open_bin)
        self._rooms |= 1 << open_bin.room

    def take(
        self,
        size: int,
        source_bit: int,
        conflict_mask: int,
        max_sources: int,
        cluster: int,
        excluded_bins: list[_Bin],
    ) -> _Bin | None:
        """Pop the best-fitting compatible bin. Scanned bins containing ``cluster`` are moved to ``excluded_bins``."""
        capacity, best_bin = size, None
        while best_bin is None and (capacity_mask := self._rooms >> capacity):
            capacity += (capacity_mask & -capacity_mask).bit_length() - 1
            bins = self._by_room[capacity]
            for index in reversed(range(len(bins))):
                if bins[index].clusters & cluster:
                    excluded_bins.append(bins.pop(index))
                elif (
                    not bins[index].sources & conflict_mask
                    and (bins[index].sources | source_bit).bit_count() <= max_sources
                ):
                    best_bin = bins.pop(index)
                    break
            if not bins:
                self._rooms ^= 1 << capacity
            capacity += 1
        return best_bin


def best_fit(
    sizes: list[int],
    sources: list[str | None],
    clusters: list[int | None],
    rules: SequenceRules,
) -> Iterable[tuple[int, int]]:
    """Yield each piece's bin id and offset, using the best-fitting compatible bin or opening a new one.

    While processing consecutive pieces of one cluster, bins that contain the cluster are excluded from the search,
    so a large group of duplicates does not rescan the same bins.
    """
    source_bits = {
        source: 1 << bit for bit, source in enumerate(dict.fromkeys(sources))
    }
    repeated_clusters = (
        cluster
        for cluster, count in Counter(clusters).items()
        if count > 1 and cluster is not None
    )
    cluster_bits = {cluster: 1 << bit for bit, cluster in enumerate(repeated_clusters)}
    conflict_masks: defaultdict[str | None, int] = defaultdict(int)
    for source_a, source_b in rules.separate_sources:
        conflict_masks[source_a] |= source_bits.get(source_b, 0)
        conflict_masks[source_b] |= source_bits.get(source_a, 0)

    open_bins = _OpenBins()
    n_bins = 0
    max_sources = rules.max_sources or len(source_bits)
    for cluster, group in groupby(
        zip(sizes, sources, clusters), key=lambda piece: cluster_bits.get(piece[2], 0)
    ):
        excluded_bins: list[_Bin] = []
        for size, source, _ in group:
            best_bin = open_bins.take(
                size,
                source_bits[source],
                conflict_masks[source],
                max_sources,
                cluster,
                excluded_bins,
            )
            if best_bin is None:
                best_bin = _Bin(n_bins, rules.capacity)
                n_bins = n_bins + 1
            yield best_bin.number, rules.capacity - best_bin.room
            best_bin.room -= size
            best_bin.sources |= source_bits[source]
            best_bin.clusters |= cluster
            if best_bin.room:
                open_bins.add(best_bin)
        for excluded_bin in excluded_bins:
            open_bins.add(excluded_bin)
