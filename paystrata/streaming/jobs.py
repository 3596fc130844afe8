"""Streaming jobs. Each stores its output table and checkpoint in its own folder.

Payments can arrive arbitrarily late, so there are no watermarks and late rows are never dropped.
The aggregation jobs keep running totals in Spark's state store and upsert the totals changed by
each micro-batch. These are absolute values rather than increments, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paystrata.cleaning.clean import clean_rows
from paystrata.cleaning.flags import ROW_LEVEL_FLAGS, any_flag_set, flag_rows
from paystrata.cleaning.geography import Locator
from paystrata.cleaning.standardize import standardize
from paystrata.features.payments import add_purchase_features
from paystrata.functions.sql import aliased_exprs
from paystrata.plans.merge import PaymentStore
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.files import join_path
from paystrata.sources.keyed_table import KeyedTable
from paystrata.sources.schemas import EXPORT_COLUMNS
from paystrata.sources.storage import OutputStore
from paystrata.streaming.runtime import deduplicate_stream, large_state, start

_PURCHASE_TOTAL = "coalesce(sum(if(is_valid_purchase, net_amount, NULL)), 0D)"


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query. ``read`` returns its output table as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table, or raise its error if it failed."""
        self.query.awaitTermination()
        return self.read()


def clean_payments(
    arrivals: DataFrame,
    locator: Locator,
    folder: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> RunningJob:
    """Clean incoming payments and append them to a table, omitting the two flags that later rows could change.

    Each batch writes its own partition and overwrites it on replay, so retries do not create duplicates.
    """
    store = OutputStore(arrivals.sparkSession, join_path(folder, "table"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.write_table(
            f"batch={batch_id}",
            clean_rows(standardize(batch_df, settings.cleaning), locator, settings),
        )

    query = start(arrivals.writeStream.foreachBatch(write_batch), folder, every)
    return RunningJob(
        query, lambda: store.spark.read.parquet(store.folder).drop("batch")
    )


def daily_quality(
    arrivals: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> RunningJob:
    """Maintain volume, revenue, pending share and flagged row counts per payment day."""
    payments = add_purchase_features(
        flag_rows(standardize(arrivals, settings.cleaning)), settings
    )
    metrics = payments.groupBy("transaction_date").agg(
        *aliased_exprs(
            n_transactions="count(*)",
            n_pending="count_if(is_pending)",
            n_failed="count_if(is_failed)",
            n_valid="count_if(is_valid_purchase)",
            n_flagged=f"count_if({any_flag_set(ROW_LEVEL_FLAGS)})",
            gmv=_PURCHASE_TOTAL,
            pending_share="count_if(is_pending) / count(*)",
        )
    )
    keyed_df = metrics.selectExpr(
        "coalesce(string(transaction_date), 'unknown') AS payment_day",
        *metrics.columns[1:],
    )
    return _start_upsert_job(keyed_df, "payment_day", folder, every)


def duplicate_ids(
    arrivals: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> RunningJob:
    """Maintain a table of duplicate transaction ids. One distinct version means a resend; more mean a conflict.

    Each version is a separate state row holding a 128-bit hash of the typed values, so state rows never grow.
    """
    payments = standardize(arrivals, settings.cleaning).filter(
        "transaction_id IS NOT NULL"
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in EXPORT_COLUMNS)
    hash_exprs = (
        f"xxhash64(1, {hash_inputs}) AS new_version",
        f"xxhash64(2, {hash_inputs}) AS second_half",
    )
    new_versions = deduplicate_stream(
        payments.selectExpr("transaction_id", *hash_exprs)
    )
    transaction_dates = payments.selectExpr("transaction_id", "transaction_date")
    events = transaction_dates.unionByName(new_versions, allowMissingColumns=True)
    id_stats = events.groupBy("transaction_id").agg(
        *aliased_exprs(
            n_rows="count_if(new_version IS NULL)",
            n_versions="count(new_version)",
            first_date="min(transaction_date)",
            last_date="max(transaction_date)",
        )
    )
    with large_state(arrivals.sparkSession):
        return _start_upsert_job(
            id_stats.filter("n_rows > 1"), "transaction_id", folder, every
        )


def user_totals(
    arrivals: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> RunningJob:
    """Maintain activity, spend, failure rate and loyalty membership per user.

    Active days are bounded by the calendar, so they are collected in a set. Distinct merchants are unbounded,
    so each (user, merchant) pair is a separate state row and is counted on its first occurrence.
    """
    payments = add_purchase_features(
        standardize(arrivals, settings.cleaning), settings
    ).filter("user_id IS NOT NULL")
    purchases = payments.filter("is_valid_purchase AND merchant_id IS NOT NULL")
    new_merchants = deduplicate_stream(
        purchases.selectExpr("user_id", "merchant_id AS new_merchant")
    )
    event_columns = (
        "user_id",
        "transaction_date",
        "is_failed",
        "loyalty_program",
        "is_valid_purchase",
        "net_amount",
    )
    events = payments.selectExpr(*event_columns).unionByName(
        new_merchants, allowMissingColumns=True
    )
    n_transactions_expr = "count_if(new_merchant IS NULL)"
    user_stats = events.groupBy("user_id").agg(
        *aliased_exprs(
            n_transactions=n_transactions_expr,
            first_date="min(transaction_date)",
            last_date="max(transaction_date)",
            active_days="bigint(size(collect_set(transaction_date)))",
            failure_rate=f"count_if(is_failed) / {n_transactions_expr}",
            loyalty_member="count_if(loyalty_program) > 0",
            n_valid_purchases="count_if(is_valid_purchase)",
            n_merchants="count(new_merchant)",
            total_net_amount=_PURCHASE_TOTAL,
        )
    )
    with large_state(arrivals.sparkSession):
        return _start_upsert_job(user_stats, "user_id", folder, every)


def merge_pulls(
    pulls_stream: DataFrame, store: PaymentStore, every: str | None = None
) -> RunningJob:
    """Upsert each batch of pulls, ignoring stale and resent versions. The store's export must be loaded first."""
    writer = pulls_stream.writeStream.foreachBatch(
        lambda batch_df, _: store.merge(batch_df)
    )
    return RunningJob(start(writer, store.folder, every), store.payments.read)


def _start_upsert_job(
    totals: DataFrame, key: str, folder: str, every: str | None
) -> RunningJob:
    table = KeyedTable(totals.sparkSession, join_path(folder, "table"), key)
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return RunningJob(start(writer, folder, every), table.read)
