"""Incrementally refresh per-user features from the stored payments, without recomputing or scanning all users."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paystrata.features.behaviour import (
    ACTIVITY_FEATURES,
    QUALITY_FEATURES,
    MONETARY_FEATURES,
    get_required_measures,
    get_required_payment_columns,
    user_features,
)
from paystrata.features.payments import add_purchase_features
from paystrata.functions.sql import with_exprs
from paystrata.operators.skew import lookup_join
from paystrata.plans.merge import PaymentStore
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.files import join_path
from paystrata.sources.keyed_table import KeyedTable
from paystrata.sources.scratch import materialized

REFRESHED_FEATURES = ACTIVITY_FEATURES + MONETARY_FEATURES + QUALITY_FEATURES

# Every user's recency changes with the table's latest date, so store ``last_date`` and derive recency on read.
_STORED_FEATURES = tuple(
    "last_date" if name == "recency_days" else name for name in REFRESHED_FEATURES
)
# Composite key of transaction and user. It is null for payments without an id, which no pull can replace.
_ENTRY = "concat(length(transaction_id), ':', transaction_id, coalesce(concat(':', user_id), ''))"


@dataclass(frozen=True)
class UserStore:
    """Per-user activity, monetary and quality features, stored alongside their source payments.

    Payments are bucketed by id, so the few columns that the features need are copied to a ``ledger`` table
    bucketed by user. A refresh reads only the buckets of the changed payments and their users.

    Each version shares the number of the payments version it reflects, so a refresh processes exactly
    the outstanding changes even if it is interrupted, repeated or run after several merges.
    Payments without a user are aggregated into a hidden row, as they may contain the table's latest date.
    """

    source: PaymentStore
    settings: Settings = DEFAULTS

    @property
    def users(self) -> KeyedTable:
        return KeyedTable(
            self.source.spark,
            join_path(self.source.folder, "users"),
            "user_id",
            bucket_by="user_id",
        )

    @property
    def ledger(self) -> KeyedTable:
        return KeyedTable(
            self.source.spark,
            join_path(self.source.folder, "user_ledger"),
            "entry",
            bucket_by="user_id",
        )

    def refresh(self) -> None:
        """Recompute users whose payments changed since the last refresh, and delete users with no payments left."""
        latest_version = self._update_ledger()
        if self.users.version() is None:
            with materialized(
                self._features(self.ledger.read(0)), "users"
            ) as initial_users:
                self.users.create(
                    with_exprs(initial_users, refresh_status="'untouched'")
                )
        if (processed_version := self.users.version()) == latest_version:
            return

        with materialized(
            self.ledger.changes(processed_version, latest_version)
            .select("user_id")
            .distinct(),
            "owners",
        ) as affected_users:
            initial_users = self.users.read(0, among=affected_users).selectExpr(
                "user_id", "true AS was_exported"
            )
            recomputed = self._features(
                self.ledger.read(latest_version, among=affected_users)
            )
            changes = lookup_join(affected_users, initial_users, "user_id").join(
                recomputed.withColumnRenamed("user_id", "_user"),
                expr("user_id <=> _user"),
                "left",
            )
            status_expr = "if(was_exported, 'touched', 'new') AS refresh_status"
            upserts = changes.selectExpr("user_id", *_STORED_FEATURES, status_expr)
            self.users.upsert(
                upserts, deleted="n_transactions IS NULL", version=latest_version
            )

    def read(self) -> DataFrame:
        """Return one row per user, with a ``refresh_status`` of new, touched or untouched since the initial export."""
        stored = self.users.read()
        with_last_date = stored.withColumn(
            "overall_last_date", stored.selectExpr("max(last_date)").scalar()
        )
        with_recency = with_exprs(
            with_last_date,
            recency_days="bigint(datediff(overall_last_date, last_date))",
        )
        return with_recency.filter("user_id IS NOT NULL").selectExpr(
            "user_id", "refresh_status", *REFRESHED_FEATURES
        )

    def superseded(self) -> list[str]:
        """List the folders that a retention job can delete because neither reads nor the next refresh need them."""
        return [
            *self.users.superseded(),
            *self.ledger.superseded(keep_from=self.users.version()),
            *self.source.payments.superseded(keep_from=self.ledger.version()),
        ]

    def _update_ledger(self) -> int:
        """Sync the ledger to the latest payments version and return that version.

        If a payment's user changes, its entry moves to the new user.
        """
        payments = self.source.payments
        if self.ledger.version() is None:
            initial_version = self.users.version() or 0
            self.ledger.create(
                self._entries(payments.read(initial_version)), initial_version
            )
        processed_version = self.ledger.version()
        latest_version = payments.version()
        if processed_version < latest_version:
            entries = self._entries(
                payments.differences(processed_version, latest_version), "change"
            )
            ranked_entries = with_exprs(
                entries, _rank="row_number() OVER (PARTITION BY entry ORDER BY change)"
            )
            self.ledger.upsert(
                ranked_entries.filter("_rank = 1").drop("_rank"),
                "change = 'removed'",
                version=latest_version,
            )
        return latest_version

    def _entries(self, payments: DataFrame, *passthrough_columns: str) -> DataFrame:
        purchases = add_purchase_features(payments, self.settings)
        required_columns = get_required_payment_columns(
            get_required_measures(_STORED_FEATURES, self.settings), purchases.columns
        )
        return purchases.selectExpr(
            f"{_ENTRY} AS entry", "user_id", *required_columns, *passthrough_columns
        )

    def _features(self, entries: DataFrame) -> DataFrame:
        return user_features(
            entries, _STORED_FEATURES, self.settings, keep_anonymous=True
        )
