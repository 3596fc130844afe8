"""Detect and collapse periodic runs (consecutive repeats of a word sequence) with any period length.

A run of period ``q`` contains a long span of words that each equal the word ``q`` positions later. For each period
it is therefore enough to probe at a stride that hits every such span, and extend the matches in both directions. The
stride grows with the period, so ``n`` words need about ``n ln(n) / 3`` constant-time probes. Words are compared
exactly, and each document is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from paystrata.llm.arrays import (
    as_text,
    iter_chunks,
    range_mask,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_run_starts,
    segment_sums,
)
from paystrata.llm.extensions import LongestCommonExtensionIndex
from paystrata.llm.frames import NORMALIZED_TEXT, text_column, make_temp_column_names
from paystrata.llm.words import Words

PROBES_AT_ONCE = 2**17

_RESULT_FIELDS = {
    "text": "string",
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
    "n_words": "bigint",
    "n_dropped": "bigint",
}


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for a run: at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run must hold its period at least twice")


def collapse_runs(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Add the ``runs`` found in ``text``, and remove the words of each run that follow its first period.

    Each run is maximal and has a ``start`` (zero-based word index), a ``length`` and its smallest ``period``. Runs may
    overlap or nest, and are sorted by start and then period. ``n_words`` is the original word count and ``n_dropped``
    the number removed. Each word is removed with its preceding whitespace; all other whitespace is preserved.

    All rows and other columns are preserved. Ids are ignored, so duplicate rows get the same result. Null text
    stays null and, like empty text, has no words or runs. Texts are scanned in full regardless of length.
    """

    @arrow_udf(", ".join(map(" ".join, _RESULT_FIELDS.items())))
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_collapse(Words(chunk), thresholds) for chunk in iter_chunks(texts)]
        )

    (result_col,) = make_temp_column_names(docs, "result")
    collapsed = docs.withColumn(
        result_col, collapse.asNondeterministic()(text_column(docs))
    )
    outputs = {name: col(result_col)[name] for name in _RESULT_FIELDS}
    return collapsed.withColumns(
        outputs | {"text": when(col("text").isNotNull(), outputs["text"])}
    ).drop(result_col)


def summarize_runs(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Summarize each ``collapse_runs`` row: ``doc_id``, ``n_runs``, longest run, and hashes of runs and collapsed text.

    Ties for the longest run go to the first, and ``exponent_milli`` is its repeat count in thousandths. The
    longest-run columns are null if there are no runs.
    """
    collapsed = collapse_runs(docs.select("doc_id", "text"), thresholds)
    with_longest_run = collapsed.selectExpr(
        "*",
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS run",
    )
    run_lines_expr = r"transform(runs, each -> concat(each.start, ',', each.length, ',', each.period, '\n'))"
    return with_longest_run.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "run.*",
        "1000 * run.length DIV run.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        f"sha2({NORMALIZED_TEXT}, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped",
    )


def _collapse(words: Words, thresholds: RepetitionThresholds) -> pa.StructArray:
    starts, lengths, periods = _find_runs(words, thresholds)
    relative_starts = starts - words.first[words.text_numbers()[starts]]
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )
    runs_by_text = pa.ListArray.from_arrays(np.searchsorted(starts, words.first), runs)
    n_dropped = segment_sums(
        range_mask(len(words), starts + periods, starts + lengths), words.first
    )

    keep_mask = ~range_mask(
        len(words.data),
        words.ends[starts + periods - 1],
        words.ends[starts + lengths - 1],
    )
    keep_mask[words.text_starts[1:] - 1] = False
    texts = as_text(
        pack_binary(
            lengths_to_offsets(keep_mask)[words.text_starts], words.data[keep_mask]
        )
    )
    return pa.StructArray.from_arrays(
        [texts, runs_by_text, words.counts, n_dropped], list(_RESULT_FIELDS)
    )


def _find_runs(words: Words, thresholds: RepetitionThresholds) -> np.ndarray:
    """Return run starts, lengths and periods in sorted order. Unique sentinels stop matches at the end of each text."""
    text_indices = np.arange(len(words.counts))
    symbols = np.insert(words.codes(), words.first[1:], len(words) + text_indices)
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(symbols[::-1])

    run_batches = [np.zeros((3, 0), np.int64)]
    for text_ids, offsets, periods, strides in _generate_probe_batches(
        words.counts, thresholds
    ):
        probes = words.first[text_ids] + text_ids + offsets
        hits = np.flatnonzero(symbols[probes] == symbols[probes + periods])
        text_ids = text_ids[hits]
        probes = probes[hits]
        periods = periods[hits]
        strides = strides[hits]
        n_forward = forward_lce.between(probes, probes + periods)
        n_backward = backward_lce.between(
            len(symbols) - probes, len(symbols) - probes - periods
        )
        is_first_in_run = (n_backward < strides) & (n_backward + n_forward >= strides)
        run_batches.append(
            np.stack(
                [
                    probes - n_backward - text_ids,
                    n_backward + n_forward + periods,
                    periods,
                ]
            )[:, is_first_in_run]
        )

    # Deduplicate: a run is also detected at multiples of its period, with the same start and length.
    runs = np.unique(np.hstack(run_batches), axis=1)
    runs = runs[:, find_run_starts(runs[0], runs[1])]
    return np.ascontiguousarray(runs[:, np.lexsort((runs[2], runs[0]))])


def _generate_probe_batches(
    n_words: np.ndarray, thresholds: RepetitionThresholds
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of probes: text index, word offset, period and stride (the minimum number of matches in a run)."""
    n_periods = n_words // thresholds.min_repeats
    text_ids = np.repeat(np.arange(len(n_words)), n_periods)
    periods = concat_ranges(np.ones_like(n_periods), n_periods)
    strides = (
        np.maximum(thresholds.min_words, thresholds.min_repeats * periods) - periods
    )
    grid_offsets = lengths_to_offsets((n_words[text_ids] - periods) // strides)
    for batch_start in range(0, grid_offsets[-1], PROBES_AT_ONCE):
        grid_ids = np.repeat(
            np.arange(len(periods)),
            np.diff(grid_offsets.clip(batch_start, batch_start + PROBES_AT_ONCE)),
        )
        probe_indices = batch_start + np.arange(len(grid_ids)) - grid_offsets[grid_ids]
        yield text_ids[grid_ids], (probe_indices + 1) * strides[grid_ids] - 1, periods[
            grid_ids
        ], strides[grid_ids]
