"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

A document's reference consists of all documents with a smaller id. The reference is partitioned into blocks by
content, so each text segment is shuffled only to the one block that could contain a long match for it:

1. A window's anchor (minimizer) is the minimum hash of the shorter n-grams inside it, so equal windows have
   equal anchors. Consecutive windows with the same anchor form a segment.
2. Anchors are counted over the whole corpus. A segment with a unique anchor cannot match and is not shuffled.
   The others are partitioned by anchor, or by window hash if the anchor is a hot key.
3. Each block indexes its segments and greedily factorizes them against those of earlier documents, comparing the
   actual words. Factors at least one window long are merged per document to give the duplicate spans.

Hashes are used only for partitioning, so the result is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from paystrata.llm.arrays import (
    as_bytes,
    as_text,
    range_mask,
    lengths_to_offsets,
    pack_binary,
    find_run_starts,
    splitmix64,
    segment_sums,
)
from paystrata.llm.frames import (
    choose_num_groups,
    hash_bucket,
    select_id_and_text,
    collapse_duplicates,
    expand_duplicates,
)
from paystrata.llm.tally import GlobalCounts, apply_with_global_counts
from paystrata.llm.words import Words, window_hashes

BLOCK_BYTES = 3 * 2**20
# An anchor shared by more segments than this would skew its block.
FREQUENT_ANCHOR_THRESHOLD = 2_000

_WORDS_PER_COMPARISON = 8
_SEGMENT_SCHEMA = "block bigint, home bigint, position bigint, doc_id bigint, n_words int, words binary"
_FACTOR_SCHEMA = "home bigint, position bigint, n_words int"
_RESULT_SCHEMA = """doc_id bigint, text string, n_words bigint, n_removed bigint,
    spans array<struct<first_word: bigint, n_words: bigint>>, first_copy bigint, n_copies bigint"""


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    block_bytes: int = BLOCK_BYTES,
    frequent_anchor: int = FREQUENT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and
    the zero-based ``spans`` of removed words. Other columns are ignored. Matching uses the input text and ignores
    differences in whitespace between words; text outside the spans is unchanged.

    Null text stays null and has no words. Rows with a null id are left unchanged and never match. Rows that share
    an id are processed separately and are not matched against each other. Task memory is proportional to
    ``block_bytes`` plus the longest text, regardless of how many rows share an id or a text.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    docs = select_id_and_text(docs)
    n_bytes = (
        docs.selectExpr("sum(coalesce(octet_length(text), 0) + 16L)").first()[0] or 0
    )
    n_blocks = choose_num_groups(docs, n_bytes, block_bytes)
    grouped = collapse_duplicates(docs).withColumn(
        "group", hash_bucket(n_blocks, "doc_id", "text", "first_copy")
    )

    # Assume about six bytes per word, and that each window shares its anchor with min_words / 4 neighbours.
    n_anchors = n_bytes / 6 / (1 + min_words / 4)
    partition_fn = partial(
        _partition_segments,
        width=min_words,
        n_blocks=n_blocks,
        frequent=frequent_anchor,
    )
    segments = apply_with_global_counts(
        grouped,
        n_anchors,
        partial(_segment_anchors, width=min_words),
        partition_fn,
        _SEGMENT_SCHEMA,
    )
    factors = segments.groupBy("block").applyInArrow(
        lambda block: _factorize_block(block, min_words), _FACTOR_SCHEMA
    )
    deduplicated = (
        grouped.groupBy("group")
        .cogroup(factors.groupBy("home"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )
    return expand_duplicates(deduplicated).drop("copy")


def _read_group(group: pa.Table) -> tuple[pa.Table, Words]:
    """Sort the documents deterministically and split them into words, so word positions are stable across passes."""
    sorted_docs = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_docs, Words(as_bytes(sorted_docs["text"]))


def _anchored_windows(
    docs: pa.Table, words: Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of every window. Rows with a null id sort last and are excluded."""
    windows = words.window_starts(width)
    windows = windows[windows < words.first[docs.num_rows - docs["doc_id"].null_count]]
    min_hashes = window_hashes(hashes, width // 2)
    for _ in range(width - width // 2):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    return windows, min_hashes[windows]


def _segment_starts(windows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return find_run_starts(keys, windows - np.arange(len(windows)))


def _segment_anchors(group: pa.Table, width: int) -> tuple[np.ndarray, int]:
    docs, words = _read_group(group)
    windows, anchors = _anchored_windows(docs, words, words.hashes(), width)
    return anchors[_segment_starts(windows, anchors)], 0


def _partition_segments(
    group: pa.Table, tally: GlobalCounts, width: int, n_blocks: int, frequent: int
) -> pa.Table:
    """Return the candidate duplicate segments, each assigned to a block.

    A segment that also occurs in an earlier document of this group is already known to be a single factor. It is
    sent to an arbitrary block without its words. This limits skew: even a passage found in a third of all documents
    reaches its own block only once per group.
    """
    docs, words = _read_group(group)
    hashes = words.hashes()
    windows, anchors = _anchored_windows(docs, words, hashes, width)
    starts = _segment_starts(windows, anchors)
    counts = np.repeat(
        tally.look_up(anchors[starts])[0], np.diff(starts, append=len(windows))
    )
    keys = np.where(counts > frequent, window_hashes(hashes, width)[windows], anchors)
    windows = windows[counts > 1]
    keys = keys[counts > 1]

    starts = _segment_starts(windows, keys)
    positions = windows[starts]
    lengths = np.diff(starts, append=len(windows)) + width - 1
    phrases = words.phrases(positions, lengths).cast(pa.binary())
    doc_ids = docs["doc_id"].take(words.text_numbers()[positions]).to_numpy()
    is_known_duplicate = doc_ids[_first_occurrence_indices(phrases)] < doc_ids
    blocks = (
        splitmix64(
            np.where(is_known_duplicate, positions.astype(np.uint64), keys[starts])
        )
        % n_blocks
    )
    return pa.table(
        {
            "block": blocks.astype(np.int64),
            "home": np.full(len(starts), docs["group"][0].as_py()),
            "position": positions,
            "doc_id": doc_ids,
            "n_words": lengths.astype(np.int32),
            "words": phrases.take(
                pa.array(np.arange(len(starts)), mask=is_known_duplicate)
            ),
        }
    )


def _first_occurrence_indices(values: pa.Array) -> np.ndarray:
    """Return, for each value, the index of its first occurrence."""
    codes = values.dictionary_encode().indices.to_numpy()
    return find_run_starts(np.maximum.accumulate(codes))[codes]


def _factorize_block(block: pa.Table, width: int) -> pa.Table:
    is_known_duplicate = block["words"].is_null().to_numpy()
    segments = block.filter(~is_known_duplicate).sort_by("doc_id")
    words = Words(as_bytes(segments["words"]))
    segment_indices = words.text_numbers()
    starts, lengths = _ReferenceBlock(
        words, segments["doc_id"].to_numpy()[segment_indices], width
    ).parse()
    factor_segments = segment_indices[starts]
    factors = {
        "home": segments["home"].to_numpy()[factor_segments],
        "position": segments["position"].to_numpy()[factor_segments]
        + starts
        - words.first[factor_segments],
        "n_words": lengths.astype(np.int32),
    }
    return pa.concat_tables(
        [pa.table(factors), block.select(list(factors)).filter(is_known_duplicate)]
    )


class _ReferenceBlock:
    """Segments sorted by document id, with an index from each window to its first occurrence."""

    def __init__(self, words: Words, doc_ids: np.ndarray, width: int):
        self._words, self._width = words, width
        self._symbols = (
            words.take(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        self._stretch_ends = np.repeat(words.first[1:], words.counts)
        windows = words.window_starts(width)
        window_symbols = sliding_window_view(np.pad(self._symbols, (0, width)), width)[
            windows
        ]
        first_occurrences = windows[
            _first_occurrence_indices(
                pack_binary(np.arange(len(windows) + 1), window_symbols)
            )
        ]
        is_duplicate = doc_ids[first_occurrences] < doc_ids[windows]
        self._seeds = np.append(windows[is_duplicate], len(words))
        self._sources = first_occurrences[is_duplicate]

    def parse(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and length of every factor at least one window long.

        Parsing is vectorized across segments, one factor per iteration. Words are literals up to the next window
        that occurs in an earlier document. From that seed, the factor extends for as long as it matches its source.
        A greedy parse would miss a match that begins inside one factor and ends less than a window beyond it, so
        windows that span each boundary are also checked, and parsing resumes from the last one that matches.
        """
        starts = [np.zeros(0, np.int64)]
        lengths = [np.zeros(0, np.int64)]
        seed_indices = np.searchsorted(self._seeds, self._words.first[:-1])
        segment_ends = self._words.first[1:]
        while (is_active := self._seeds[seed_indices] < segment_ends).any():
            seed_indices = seed_indices[is_active]
            segment_ends = segment_ends[is_active]
            starts.append(self._seeds[seed_indices])
            lengths.append(self._match_lengths(starts[-1], self._sources[seed_indices]))
            boundaries = starts[-1] + lengths[-1]
            seed_indices = np.searchsorted(self._seeds, boundaries)
            seed_indices -= self._seeds[seed_indices - 1] + self._width > boundaries
        return np.concatenate(starts), np.concatenate(lengths)

    def _match_lengths(self, targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        max_lengths = np.minimum(
            self._stretch_ends[targets] - targets, self._stretch_ends[sources] - sources
        )
        lengths = np.full(len(targets), self._width)
        active = np.flatnonzero(lengths < max_lengths)
        while len(active):
            offsets = lengths[active, None] + np.arange(_WORDS_PER_COMPARISON)
            target_symbols, source_symbols = (
                self._symbols.take(starts[active, None] + offsets, mode="clip")
                for starts in (targets, sources)
            )
            prefix_mask = np.logical_and.accumulate(
                (target_symbols == source_symbols)
                & (offsets < max_lengths[active, None]),
                axis=1,
            )
            lengths[active] += prefix_mask.sum(axis=1)
            active = active[prefix_mask[:, -1]]
        return lengths


def _remove_spans(group: pa.Table, factors: pa.Table) -> pa.Table:
    docs, words = _read_group(group)
    positions = factors["position"].to_numpy()
    is_removed = range_mask(
        len(words), positions, positions + factors["n_words"].to_numpy()
    )
    doc_indices = words.text_numbers()
    run_starts = find_run_starts(is_removed, doc_indices)
    starts = run_starts[is_removed[run_starts]]
    ends = np.append(run_starts, len(words))[1:][is_removed[run_starts]]

    byte_starts = words.starts[starts]
    byte_ends = words.ends[ends - 1]
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[words.text_starts[1:] - 1] = False
    span_offsets = np.searchsorted(starts, words.first)
    sizes = (
        np.diff(words.text_starts)
        - 1
        - segment_sums(byte_ends - byte_starts, span_offsets)
    )
    texts = as_text(pack_binary(lengths_to_offsets(sizes), words.data[keep_mask]))

    spans = pa.StructArray.from_arrays(
        [starts - words.first[doc_indices[starts]], ends - starts],
        ["first_word", "n_words"],
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": texts.take(
                pa.array(np.arange(len(texts)), mask=docs["text"].is_null().to_numpy())
            ),
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.first),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "first_copy": docs["first_copy"],
            "n_copies": docs["n_copies"],
        }
    )
