"""Parallel record boundary detection for large CSV files whose quoted fields may contain line breaks.

A task that starts in the middle of a file cannot know whether it is inside a quoted field. Counting quotes does not
help, as a quote within an unquoted field is literal text. Each block is therefore scanned speculatively from both start
states. The per-block summaries, a few numbers each, are then combined in file order to resolve the actual states.

Once both states converge, which happens soon after the first quoted field, a task assembles multiline records locally.
Only records near block and batch boundaries are shuffled.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.operators.skew import lookup_join
from paystrata.settings import DEFAULTS, CleaningSettings
from paystrata.sources.scratch import materialize

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A fragment is a run of lines in the same record under either start state. Its position and offset count the preceding
# lines and bytes in its block. For a block that starts outside (0) or inside (1) quotes, ``began`` is the start offset of
# the fragment's record (-1 if it started in an earlier block), and ``open`` is whether the fragment ends inside quotes.
_FRAGMENT_SCHEMA = """block string, position bigint, offset bigint, n_lines bigint, n_bytes bigint,
    began_0 bigint, began_1 bigint, open_0 boolean, open_1 boolean, text string"""


def read_export_records(
    spark: SparkSession, path: str, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Read CSV files as unparsed records. Record boundaries do not depend on how Spark splits the files.

    Each record has a unique ``line_id``, its ``file_name``, the ``line_no`` of its first line, ``n_lines``, its raw
    ``line_text`` and ``is_header``. A line break inside quotes is always part of the field, so an unmatched
    opening quote consumes all lines up to the next quote, producing one malformed record.

    Such a record can be as large as its file. Above ``csv_max_record_bytes`` it is split into chunks of about that size,
    each with its own line number, and all but the first flagged ``is_cut``. No lines are lost.
    """
    separator = cleaning.csv_separator
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "concat(_metadata.file_block_start, ':', _metadata.file_path) AS block",
        f"{_ends_inside_quotes('value', separator, starts_inside=False)} AS open_0",
        f"{_ends_inside_quotes('value', separator, starts_inside=True)} AS open_1",
        "value AS text",
    )
    indexed_df = with_exprs(
        lines_df.mapInArrow(_split_into_fragments, _FRAGMENT_SCHEMA),
        line_id="monotonically_increasing_id()",
    )
    fragments_df = materialize(indexed_df, "csv-pieces")
    resolved_df = with_exprs(
        lookup_join(
            fragments_df,
            materialize(_compute_block_start_states(fragments_df), "csv-blocks"),
            "block",
        ),
        line_no="lines_before + position + 1",
        offset="bytes_before + offset",
        record="coalesce(bytes_before + nullif(if(inside, began_1, began_0), -1), open_record)",
        is_open="if(inside, open_1, open_0)",
    )
    # Headers are materialized with the reassembled records, so they can be read without scanning all records.
    is_complete = "record = offset AND NOT is_open AND line_no > 1"
    columns = ("line_id", "file_name", "line_no", "n_lines", "text AS line_text")
    complete_df = resolved_df.filter(is_complete).selectExpr(
        *columns, "false AS is_header", "false AS is_cut"
    )
    reassembled_df = _join_fragments(
        resolved_df.filter(f"NOT ({is_complete})"), cleaning.csv_max_record_bytes
    )
    return complete_df.unionByName(materialize(reassembled_df, "csv-records"))


def _ends_inside_quotes(line_expr: str, separator: str, starts_inside: bool) -> str:
    """Build a predicate for whether a line ends inside a quoted field.

    Text after a closing quote makes the record malformed, but is treated as unquoted up to the next separator.
    """
    escaped_sep = re.escape(separator)
    open_field_pattern = '"[^"]*+(?:""[^"]*+)*+'
    pattern = rf'\A(?:(?:{open_field_pattern}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+{open_field_pattern}\z'
    input_expr = f"""concat('"', {line_expr})""" if starts_inside else line_expr
    return f"""if(contains({line_expr}, '"'), {input_expr} RLIKE {literal(pattern)}, {starts_inside})"""


def _split_into_fragments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, block_batches in groupby(
        _split_batches_by_block(batches), key=lambda batch: batch["block"][0].as_py()
    ):
        yield from _scan_block(block_batches)


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["block"]).run_ends.to_pylist()]
        ):
            yield batch[start:end]


def _scan_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the fragments of one block. Two-row arrays hold one row per possible start state."""
    in_quotes = np.array([[0], [1]])
    record_start = np.array([[-1], [-1]])
    position = 0
    offset = 0
    for batch in batches:
        open_0, open_1 = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("open_0", "open_1")
        )
        offsets = offset + np.append(
            0, np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64)
        )
        # Each line preserves, toggles or resets the quote state. After a reset, earlier lines no longer matter.
        toggles = np.cumsum(open_0)
        end_states = (
            toggles
            - np.maximum.accumulate(
                np.where(open_0 == open_1, toggles - open_0, -in_quotes), axis=1
            )
        ) % 2
        start_states = np.hstack([in_quotes, end_states[:, :-1]])
        record_starts = np.maximum.accumulate(
            np.where(start_states, record_start, offsets[:-1]), axis=1
        )

        boundaries = np.union1d(
            np.flatnonzero(~start_states.all(axis=0)), [0, batch.num_rows]
        )
        first_indices, last_indices = boundaries[:-1], boundaries[1:] - 1
        yield pa.record_batch(
            {
                "block": batch["block"][: len(first_indices)],
                "position": position + first_indices,
                "offset": offsets[first_indices],
                "n_lines": np.diff(boundaries),
                "n_bytes": np.diff(offsets[boundaries]),
                **{
                    f"began_{state}": record_starts[state, first_indices]
                    for state in (0, 1)
                },
                **{
                    f"open_{state}": end_states[state, last_indices] == 1
                    for state in (0, 1)
                },
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(boundaries, batch["text"]), "\n"
                ),
            }
        )
        in_quotes = end_states[:, -1:]
        record_start = record_starts[:, -1:]
        position = position + batch.num_rows
        offset = offsets[-1]


def _compute_block_start_states(fragments_df: DataFrame) -> DataFrame:
    """Compute each block's preceding line and byte counts, initial quote state and previous record's start offset."""
    blocks_df = fragments_df.groupBy("block").agg(
        *aliased_exprs(
            n_lines="sum(n_lines)",
            n_bytes="sum(n_bytes)",
            **{f"began_{state}": f"nullif(max(began_{state}), -1)" for state in (0, 1)},
            **{f"open_{state}": f"max_by(open_{state}, position)" for state in (0, 1)},
        )
    )
    blocks_df = with_exprs(
        blocks_df,
        file_name="substr(block, instr(block, ':') + 1)",
        start="bigint(split_part(block, ':', 1))",
    )
    preceding_window = "OVER (PARTITION BY file_name ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    blocks_df = with_exprs(
        blocks_df,
        lines_before=f"coalesce(sum(n_lines) {preceding_window}, 0)",
        bytes_before=f"coalesce(sum(n_bytes) {preceding_window}, 0)",
        flips=f"count_if(open_0) {preceding_window}",
    )
    blocks_df = with_exprs(
        blocks_df,
        inside=f"(flips - coalesce(max(if(open_0 = open_1, flips, 0)) {preceding_window}, 0)) % 2 = 1",
    )
    open_record_expr = f"max(bytes_before + if(inside, began_1, began_0)) {preceding_window} AS open_record"
    return blocks_df.selectExpr(
        "block", "file_name", "lines_before", "bytes_before", "inside", open_record_expr
    )


def _join_fragments(fragments_df: DataFrame, max_bytes: int) -> DataFrame:
    chunks_df = fragments_df.groupBy(
        "file_name", "record", *aliased_exprs(part=f"(offset - record) DIV {max_bytes}")
    ).agg(
        *aliased_exprs(
            line_id="min_by(line_id, offset)",
            line_no="min(line_no)",
            n_lines="sum(n_lines)",
            line_text=r"array_join(sort_array(collect_list(struct(offset, text))).text, '\n')",
        )
    )
    return with_exprs(chunks_df, is_header="line_no = 1", is_cut="part > 0").drop(
        "record", "part"
    )
