"""Exact-size uniform sampling, deterministic for given data and seed regardless of row order.

Each row is hashed to a position between 0 and 1, and the rows with the lowest positions are selected.
Rows well above the expected cutoff are filtered out map-side, so the final sort handles only slightly
more rows than the sample size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, literal, aliased_exprs


def uniform_hash(columns: Sequence[str], seed: int) -> str:
    """Build an expression that hashes ``columns`` and ``seed`` to a deterministic pseudorandom number in [0, 1)."""
    return (
        f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(columns)}), 11) / {2**53}D)"
    )


def sample_by_key(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement by their unique ``key``, or return all rows if there are fewer."""
    hashed_df = with_exprs(df, _position=uniform_hash([key], seed))
    candidates_df = hashed_df.filter(
        f"_position * {df.count()} < {_oversample_size(size)}"
    )
    return candidates_df.orderBy("_position", key).limit(size).drop("_position")


def sample_rows(
    df: DataFrame,
    columns: Sequence[str],
    size: int,
    seed: int,
    among: str = "true",
    may_repeat: str = "true",
) -> DataFrame:
    """Sample ``size`` rows matching the ``among`` predicate, or all if there are fewer, and select ``columns``.

    Sampling is without replacement and treats duplicates as separate rows. Duplicates are counted, numbered
    and assigned to consecutive strata of the unit interval, ``size`` per stratum, so that only the first
    strata of a heavily duplicated row are exploded. Rows where ``may_repeat`` is false must be unique.
    They need no counting, so only the sample candidates among them are shuffled.
    """
    (population_size,) = df.selectExpr(f"count_if({among})").first()
    fraction = literal(min(_oversample_size(size) / max(population_size, 1), 1.0))
    prefiltered_df = df.filter(
        f"{may_repeat} OR {uniform_hash([*columns, '0L'], seed)} <= {fraction}"
    )
    counts_df = (
        prefiltered_df.groupBy(*columns)
        .agg(*aliased_exprs(_copies=f"count_if({among})"))
        .filter("_copies > 0")
    )
    n_exploded = f"least(_copies, ceil(_copies * {fraction} / {size}) * {size})"
    exploded_df = with_exprs(counts_df, _copy=f"explode(sequence(0, {n_exploded} - 1))")
    stratum_start = f"(_copy - _copy % {size})"
    offset = f"{uniform_hash([*columns, '_copy'], seed)} * least({size}, _copies - {stratum_start})"
    candidates_df = with_exprs(
        exploded_df, _position=f"({stratum_start} + {offset}) / _copies"
    ).filter(f"_position <= {fraction}")
    return candidates_df.orderBy("_position", *columns).limit(size).selectExpr(*columns)


def _oversample_size(size: int) -> int:
    """Return a target candidate count ten standard deviations above ``size``, to avoid an undersized sample."""
    return size + 10 * math.isqrt(size) + 100
