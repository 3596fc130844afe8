"""Upserts into plain Parquet, for clusters without a transactional table format."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.sql import with_exprs
from paystrata.operators.skew import semi_join, anti_join
from paystrata.sources import files
from paystrata.sources.buckets import (
    choose_bucket_count,
    find_bucket_paths,
    read_buckets,
    write_buckets,
)
from paystrata.sources.scratch import materialized

# Directory types, in sort order within a version. A digest holds the compacted changes since the snapshot.
_CHANGES, _DIGEST, _SNAPSHOT = _KINDS = "changes", "digest", "snapshot"
_METADATA_COLUMNS = ("_deleted", "_version")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as versioned directories: a snapshot followed by change sets.

    An upsert writes only its own rows, to a new directory that readers ignore until it is committed.
    Its cost is therefore independent of table size, and an interrupted write leaves the table unchanged.
    Change sets are compacted every ``max_change_sets`` upserts to keep reads cheap. The snapshot is
    rewritten only once changes reach ``rewrite_share`` of its rows, so that cost is also proportional
    to the change volume. Old directories are never deleted; see ``superseded``. Concurrent writers are not supported.

    If ``bucket_by`` is set, to the key or a column functionally dependent on it, every directory is
    bucketed. A read filtered with ``among`` then opens only the matching buckets.
    """

    spark: SparkSession
    folder: str
    key: str
    bucket_by: str | None = None
    max_change_sets: int = 24
    rewrite_share: float = 0.25

    def version(self) -> int | None:
        """Return the latest committed version, counting from 0, or ``None`` if there is none."""
        names = reversed(files.list_names(self.spark, self.folder))
        return next(
            (_parse_version(name) for name in names if self._is_complete(name)), None
        )

    def create(self, df: DataFrame, version: int = 0) -> None:
        """Write the initial snapshot, which may have duplicate or null keys. No-op if the table exists."""
        if self.version() is None:
            self._write(df, version, _SNAPSHOT)

    def upsert(
        self, df: DataFrame, deleted: str = "false", version: int | None = None
    ) -> None:
        """Replace all rows for each key in ``df`` with its single new row, or delete them where ``deleted`` is true.

        ``version`` lets a derived table use the version number of its upstream table. Without it, an empty
        upsert does not create a new version.
        """
        current_version = self.version()
        if current_version is None:
            self._write(df.filter(f"NOT ({deleted})"), version or 0, _SNAPSHOT)
            return
        new_version = current_version + 1 if version is None else version
        if new_version <= current_version:
            raise ValueError(f"{self.folder} is already at version {current_version}")
        with materialized(
            with_exprs(df, _deleted=deleted, _version=f"{new_version}L"), "changes"
        ) as changes_df:
            if version is not None or not changes_df.isEmpty():
                self._write(changes_df, new_version, _CHANGES)
                self._compact()

    def read(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest.

        ``among`` filters the result. It has one row per lookup value of ``bucket_by``, or of the key if that is unset.
        """
        folders = self._folders(version)
        snapshot_df, changes_df = self._scan(folders, among)
        if changes_df is None:
            return snapshot_df
        latest_df = changes_df if len(folders) == 2 else self._newest(changes_df)
        unchanged_df = anti_join(snapshot_df, latest_df, self.key)
        return unchanged_df.union(
            latest_df.filter("NOT _deleted").selectExpr(*snapshot_df.columns)
        )

    def unresolved(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows plus some superseded ones, skipping the join that ``read`` uses to merge versions."""
        snapshot_df, changes_df = self._scan(self._folders(None), among)
        return (
            snapshot_df
            if changes_df is None
            else snapshot_df.union(changes_df.selectExpr(*snapshot_df.columns))
        )

    def changes(self, after: int, until: int) -> DataFrame:
        """Return the rows written or deleted in the version range ``(after, until]``."""
        return self._written(after, until).drop(*_METADATA_COLUMNS)

    def differences(self, after: int, until: int) -> DataFrame:
        """Return the row-level diff from version ``after`` to ``until``, with ``change`` set to removed or added.

        If the table is bucketed by its key, only the buckets of the changed keys are read.
        """
        changes_df = self._written(after, until)
        # Keys are unique within a single change set, so it needs no deduplication.
        latest_df = changes_df if until - after == 1 else self._newest(changes_df)
        lookup_df = (
            latest_df.select(self.key)
            if self._looked_up_by == self.key
            else latest_df.select(self.bucket_by).distinct()
        )
        removed_df = with_exprs(self.read(after, among=lookup_df), change="'removed'")
        if self._looked_up_by != self.key:
            removed_df = semi_join(removed_df, latest_df, self.key)
        return removed_df.union(
            with_exprs(latest_df.filter("NOT _deleted"), change="'added'").selectExpr(
                *removed_df.columns
            )
        )

    def superseded(self, keep_from: int | None = None) -> list[str]:
        """List the directories that a retention job may delete once versions before ``keep_from`` are no longer needed.

        By default only the latest version is retained. The initial snapshot is never listed.
        """
        keep_from = self.version() if keep_from is None else keep_from
        names = [
            name
            for name in files.list_names(self.spark, self.folder)
            if self._is_complete(name)
        ]
        required_folders = self._folders(keep_from)
        candidates = (
            files.join_path(self.folder, name)
            for name in names[1:]
            if _parse_version(name) <= keep_from
        )
        return [folder for folder in candidates if folder not in required_folders]

    @property
    def _looked_up_by(self) -> str:
        return self.bucket_by or self.key

    def _scan(
        self, folders: list[str], among: DataFrame | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Read the snapshot and changes, filtered by ``among``. Changes are ``None`` if no change set can match."""
        unpruned_paths = [[folder] for folder in folders]
        snapshot_paths, *change_paths = (
            unpruned_paths
            if among is None
            else find_bucket_paths(among, self._looked_up_by, folders)
        )

        def read_matching_rows(paths: list[str]) -> DataFrame:
            df = read_buckets(self.spark, paths)
            return df if among is None else semi_join(df, among, self._looked_up_by)

        snapshot_df = (
            read_matching_rows(snapshot_paths)
            if snapshot_paths
            else read_buckets(self.spark, unpruned_paths[0]).limit(0)
        )
        return snapshot_df, (
            read_matching_rows(list(chain(*change_paths)))
            if any(change_paths)
            else None
        )

    def _written(self, after: int, until: int) -> DataFrame:
        names = [
            name
            for name in files.list_names(self.spark, self.folder)
            if name.endswith(_CHANGES)
        ]
        names = [
            name
            for name in names
            if after < _parse_version(name) <= until and self._is_complete(name)
        ]
        if not names:
            return with_exprs(
                self.read(after).limit(0), _deleted="false", _version="0L"
            )
        return read_buckets(
            self.spark, [files.join_path(self.folder, name) for name in names]
        )

    def _compact(self) -> None:
        snapshot_folder, *change_folders = self._folders(None)
        if len(change_folders) < self.max_change_sets:
            return
        snapshot_df, changes_df = (
            read_buckets(self.spark, paths)
            for paths in ([snapshot_folder], change_folders)
        )
        if changes_df.count() >= self.rewrite_share * snapshot_df.count():
            self._write(self.read(), self.version(), _SNAPSHOT)
        else:
            self._write(self._newest(changes_df), self.version(), _DIGEST)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        rank_expr = (
            f"row_number() OVER (PARTITION BY {self.key} ORDER BY _version DESC)"
        )
        return with_exprs(changes_df, _age=rank_expr).filter("_age = 1").drop("_age")

    def _folders(self, version: int | None) -> list[str]:
        """List the directories for ``version``: the latest snapshot, the latest digest after it, then later change sets."""
        folders: list[str] = []
        for name in reversed(files.list_names(self.spark, self.folder)):
            allowed_kinds = (
                _SNAPSHOT if folders and folders[0].endswith(_DIGEST) else _KINDS
            )
            if (
                name.endswith(allowed_kinds)
                and (version is None or _parse_version(name) <= version)
                and self._is_complete(name)
            ):
                folders.insert(0, files.join_path(self.folder, name))
                if name.endswith(_SNAPSHOT):
                    return folders
        raise FileNotFoundError(f"No table is stored at {self.folder}")

    def _is_complete(self, name: str) -> bool:
        return name.endswith(_KINDS) and files.is_complete(
            self.spark, files.join_path(self.folder, name)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        n_buckets = choose_bucket_count(df.count()) if self.bucket_by else 1
        write_buckets(
            df,
            files.join_path(self.folder, f"{version:010d}.{kind}"),
            self._looked_up_by,
            n_buckets,
        )


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition(".")[0])
