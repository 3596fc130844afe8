"""Find duplicate 64-bit keys in a large table without creating a row per key.

Rows arrive in groups of bounded size. Each group pre-aggregates its keys and sends them in batches to the shards
that own them, so even a hot key reaches its shard only once per group. Each shard sums the counts and responds to
each group with the totals for that group's duplicate keys. Within a shard, keys are hashed to 32 bits: collisions
may merge a few distinct keys, but equal keys are always counted together.

With very many shards, each message would hold little more than one key, and a hot key's shard would receive a
message from every group. In that case, relays add an intermediate aggregation stage. Each relay combines the counts
from one block of groups for one band of shards and queries the shards on their behalf. This reduces both fan-out and
fan-in by about the square root of the shard count, without changing the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paystrata.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
    segment_sums,
)
from paystrata.llm.frames import choose_num_groups

KEYS_PER_SHARD = 1_000_000
# Maximum number of shards that groups send to directly. Above this, requests go through relays.
DIRECT_SHARDS = 16_384

_MESSAGE_SCHEMA = (
    "asker bigint, shard bigint, keys array<int>, counts array<int>, marks array<int>"
)
_RELAY_MESSAGE_SCHEMA = "asker bigint, relay bigint, shards array<int>, keys array<int>, counts array<int>, marks array<int>"

# (encoded keys, counts, marks). Counts and marks are either per-key arrays or scalars that apply to every key.
_Entries = tuple[np.ndarray, np.ndarray | int, np.ndarray | int]


class GlobalCounts:
    """Lookup table of global counts and summed marks for one group's duplicate keys."""

    def __init__(
        self, codes: np.ndarray, counts: np.ndarray, marks: np.ndarray, n_shards: int
    ):
        order = np.argsort(codes, kind="stable")
        self._codes = codes[order]
        self._counts = counts[order]
        self._marks = marks[order]
        self._n_shards = n_shards

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the global count and summed marks for each of the group's ``keys``. Unique keys get 1 and 0."""
        return self.look_up_codes(_codes(keys, self._n_shards))

    def look_up_codes(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self._codes, codes)
        indices[np.append(self._codes, -1)[indices] != codes] = -1
        return np.append(self._counts, 1)[indices], np.append(self._marks, 0)[indices]


def apply_with_global_counts(
    rows: DataFrame,
    n_keys: float,
    key_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | int]],
    apply_fn: Callable[[pa.Table, GlobalCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``apply_fn`` on each ``group`` of ``rows``, passing it the global counts of that group's keys.

    ``key_fn`` returns a group's keys and a mark for each: an integer that is summed per key modulo 2**32. ``n_keys``
    is the estimated number of keys across all groups, used to size the shards. The rows are shuffled once and read
    twice.
    """
    n_shards = choose_num_groups(rows, n_keys, KEYS_PER_SHARD)

    def extract_entries(group: pa.Table) -> _Entries:
        keys, marks = key_fn(group)
        return _codes(keys, n_shards), 1, marks

    if n_shards <= DIRECT_SHARDS:
        responses = _ask_shards(rows, "group", extract_entries)
    else:
        responses = _count_via_relays(rows, extract_entries, n_shards)

    def apply_to_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        return apply_fn(group, GlobalCounts(*_entries(responses), n_shards))

    return (
        rows.groupBy("group")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(apply_to_group, schema)
    )


def _ask_shards(
    rows: DataFrame, asker: str, entries_of: Callable[[pa.Table], _Entries]
) -> DataFrame:
    """Group ``rows`` by the ``asker`` column and return responses with the totals for each group's duplicate keys."""

    def build_requests(group: pa.Table) -> pa.Table:
        codes, _, counts, marks = _sum_by_key(*entries_of(group))
        starts = find_run_starts(codes >> 32)
        routing_columns = {
            "asker": np.full(len(starts), group[asker][0].as_py()),
            "shard": codes[starts] >> 32,
        }
        return _write(
            routing_columns, np.append(starts, len(codes)), codes, counts, marks
        )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        keys = _flatten_column(requests, "keys")
        _, inverse, counts, marks = _sum_by_key(
            keys,
            _flatten_column(requests, "counts"),
            _flatten_column(requests, "marks"),
        )
        return _build_responses(
            requests, "shard", keys, counts[inverse], marks[inverse]
        )

    return (
        rows.groupBy(asker)
        .applyInArrow(build_requests, _MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _MESSAGE_SCHEMA)
    )


def _count_via_relays(
    rows: DataFrame, entries_of: Callable[[pa.Table], _Entries], n_shards: int
) -> DataFrame:
    """Run ``_ask_shards`` in two stages, aggregating through relays.

    Each block has as many groups as there are bands, so a relay handles about the same load as one group.
    """
    n_bands = math.isqrt(n_shards)

    def build_relay_requests(group: pa.Table) -> pa.Table:
        codes, _, counts, marks = _sum_by_key(*entries_of(group))
        group_id = group["group"][0].as_py()
        bands = (codes >> 32) * n_bands // n_shards
        starts = find_run_starts(bands)
        routing_columns = {
            "asker": np.full(len(starts), group_id),
            "relay": group_id // n_bands * n_bands + bands[starts],
        }
        return _write(
            routing_columns, np.append(starts, len(codes)), codes, counts, marks
        )

    def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        codes = _entries(requests)[0]
        return _build_responses(
            requests,
            "relay",
            codes,
            *GlobalCounts(*_entries(responses), n_shards).look_up_codes(codes),
        )

    relay_requests = rows.groupBy("group").applyInArrow(
        build_relay_requests, _RELAY_MESSAGE_SCHEMA
    )
    responses = _ask_shards(relay_requests, "relay", _entries)
    return (
        relay_requests.groupBy("relay")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(forward_responses, _RELAY_MESSAGE_SCHEMA)
    )


def _codes(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Encode each key with its shard id in the high 32 bits and a hash of the key in the low 32 bits."""
    hashes = splitmix64(keys)
    return ((hashes >> 32) % n_shards << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray | int, marks: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, each input key's index among them, and the summed counts and marks."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    counts, marks = (
        np.add.reduceat(
            np.broadcast_to(values, keys.shape)[order], starts, dtype=np.int64
        )
        for values in (counts, marks)
    )
    return keys[order[starts]], inverse, np.minimum(counts, 2**32 - 1), marks


def _build_responses(
    requests: pa.Table,
    responder_col: str,
    codes: np.ndarray,
    counts: np.ndarray,
    marks: np.ndarray,
) -> pa.Table:
    """Build a response to each request with the totals for its duplicate ``codes``, skipping requests with none."""
    is_duplicate = counts > 1
    lengths = segment_sums(is_duplicate, lengths_to_offsets(_message_lengths(requests)))
    routing_columns = {
        name: requests[name].to_numpy() for name in ("asker", responder_col)
    }
    return _write(
        routing_columns,
        lengths_to_offsets(lengths),
        codes[is_duplicate],
        counts[is_duplicate],
        marks[is_duplicate],
    ).filter(lengths > 0)


def _write(
    routing_columns: dict[str, np.ndarray],
    offsets: np.ndarray,
    codes: np.ndarray,
    counts: np.ndarray,
    marks: np.ndarray,
) -> pa.Table:
    """Pack entries into messages. Relay messages have no ``shard`` routing column, so they store each key's shard."""
    shards = {} if "shard" in routing_columns else {"shards": codes >> 32}
    columns, offsets = shards | {
        "keys": codes,
        "counts": counts,
        "marks": marks,
    }, offsets.astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for name, values in columns.items()
    }
    return pa.table(routing_columns | list_columns)


def _entries(messages: pa.Table) -> _Entries:
    """Unpack shard or relay messages into flat arrays of codes, counts and marks."""
    if "shard" in messages.column_names:
        shards = np.repeat(messages["shard"].to_numpy(), _message_lengths(messages))
    else:
        shards = _flatten_column(messages, "shards").astype(np.int64)
    return (
        shards << 32 | _flatten_column(messages, "keys"),
        _flatten_column(messages, "counts"),
        _flatten_column(messages, "marks"),
    )


def _message_lengths(messages: pa.Table) -> np.ndarray:
    return pc.list_value_length(messages["keys"]).to_numpy()


def _flatten_column(messages: pa.Table, name: str) -> np.ndarray:
    return messages[name].combine_chunks().flatten().to_numpy().view(np.uint32)
