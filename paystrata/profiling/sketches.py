"""Single-pass sketches using a few kilobytes per group, for when exact aggregates are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.operators.rank_sketches import (
    group_by_relay,
    rank_sketch_points,
    quantile_sketch,
)

# 2^14 HyperLogLog registers give a relative standard error of 0.8%.
_LOG2_REGISTERS = 14
# Each group's sketches are first merged in this many salt buckets, so no single task receives them from all tasks.
_RELAYS = 256
_PERCENTILES = (25, 50, 75, 90, 99)


def distinct_reach(payments: DataFrame) -> DataFrame:
    """Count purchases and estimate distinct buyers and merchants by month and category group, with ``all`` subtotals.

    Purchase counts are exact. Subtotals merge the per-group sketches, so an ID present in several groups is
    counted once and payment rows are not replicated for each grouping set.
    """
    partial_sketches = (
        payments.filter("is_valid_purchase")
        .withColumn("relay", spark_partition_id() % _RELAYS)
        .groupBy(
            *aliased_exprs(year_month="coalesce(year_month, 'unknown')"),
            "mcc_group",
            "relay",
        )
        .agg(
            *aliased_exprs(
                n="count(*)",
                users=f"hll_sketch_agg(user_id, {_LOG2_REGISTERS})",
                merchants=f"hll_sketch_agg(merchant_id, {_LOG2_REGISTERS})",
            )
        )
    )
    agg_exprs = aliased_exprs(
        n_transactions="coalesce(sum(n), 0)",
        approx_users="hll_sketch_estimate(hll_union_agg(users, true))",
        approx_merchants="hll_sketch_estimate(hll_union_agg(merchants, true))",
    )
    keys = ["year_month", "mcc_group"]
    subtotals = partial_sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *agg_exprs
    )
    return subtotals.unionByName(
        partial_sketches.agg(*agg_exprs), allowMissingColumns=True
    ).fillna("all", keys)


def amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate gross amount quartiles and upper percentiles by status and category group, with ``all`` subtotals.

    Each estimate is an observed amount from its group, with a rank error of at most ``RANK_ERROR``. Subtotals reuse
    the per-group sketches.
    """
    keys = ["transaction_status_clean", "mcc_group"]
    partial_sketches = (
        group_by_relay(payments, *keys)
        .agg(*aliased_exprs(_sketch=quantile_sketch("transaction_amount")))
        .filter("_sketch.size > 0")
    )
    points = rank_sketch_points(
        with_exprs(partial_sketches, mcc_group="explode(array(mcc_group, NULL))"), keys
    )
    percentile_exprs = (
        f"min(if(100 * _rank >= {percentile} * _total, _point, NULL))"
        for percentile in _PERCENTILES
    )
    quantiles = points.groupBy(*keys).agg(
        *aliased_exprs(
            n="first(_total)", amounts=f"array({', '.join(percentile_exprs)})"
        )
    )
    return quantiles.selectExpr(
        "*", "posexplode(amounts) AS (position, approx_amount)"
    ).selectExpr(
        "transaction_status_clean",
        "coalesce(mcc_group, 'all') AS mcc_group",
        f"{literal(_PERCENTILES)}[position] AS percentile",
        "n",
        "approx_amount",
    )
