"""Line deduplication against an incremental index that supports inserting and deleting documents.

A line's key is 128 bits of its SHA-256, computed after trimming whitespace and lowercasing A to Z. When several
documents share a key, the one with the smallest id owns it, and the matching lines are dropped from the others.
Texts are never modified in place, so deleting a document from the index passes ownership to the next smallest id.

Exact tables record which documents reference each key, and how many. As a prefilter, each key shard has a cuckoo
filter that stores a key once if one document contains it and twice if several do. It costs a few bytes per key
and lets new and unshared lines, which are the majority, skip the join with the exact table. Only the filters
are processed in Python; texts stay in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from paystrata.functions.sql import with_exprs, literal, aliased_exprs
from paystrata.llm.arrays import as_bytes, unpack_binary
from paystrata.llm.cuckoo import CuckooFilter
from paystrata.llm.frames import (
    choose_num_groups,
    hash_bucket,
    find_oversized_groups,
    make_temp_column_names,
    with_split_counts,
)
from paystrata.operators.skew import lookup_join, sparse_lookup_join, semi_join
from paystrata.sources import files
from paystrata.sources.scratch import materialize, materialized
from paystrata.sources.storage import OutputStore

MIN_CHARS = 10
KEYS_PER_SHARD = 250_000

_TABLES = ("references", "counts", "filters")
_FILTER_SCHEMA = "shard bigint, filter binary"
_DIGEST_ALGORITHM = "sha256"
_LINES_EXPR = r"split(coalesce(string(text), ''), '\n')"
# Distinguishes texts that share an id, so each list of dropped lines is bounded by the length of one text.
_VERSION_EXPR = "xxhash64(string(text))"


def remove_duplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Index ``docs`` and deduplicate them against one another; see ``LineIndex.deduplicate``."""
    with materialized(_extract_line_keys(docs, min_chars), "lines") as lines:
        return _drop_lines(docs, LineIndex._of(lines, min_chars).surplus(lines))


@dataclass(frozen=True)
class LineIndex:
    """An immutable line index. ``insert`` and ``delete`` return a new index and materialize only the delta.

    ``references`` has a row per ``key`` and ``doc_id``, ``counts`` has the ``n_docs`` and ``owner`` of each key, and
    ``filters`` has one ``filter`` per ``shard``. Unless saved, these tables last only until the application ends.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_keys: int
    n_shards: int
    min_chars: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int = MIN_CHARS, n_shards: int | None = None
    ) -> LineIndex:
        """Index lines of at least ``min_chars`` code points. By default, ``n_shards`` is derived from the key count."""
        return cls._of(_extract_line_keys(docs, min_chars), min_chars, n_shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        store = OutputStore(spark, folder)
        parameters = store.read_document("index.json")
        if parameters.pop("digest", None) != _DIGEST_ALGORITHM:
            raise ValueError(
                f"The index at {folder} has keys of another kind; build it anew"
            )
        return cls(*map(store.read_table, _TABLES), **parameters)

    def save(self, folder: str) -> LineIndex:
        """Write the index, with all changes merged, to a new folder and return the reloaded index."""
        store = OutputStore(self.counts.sparkSession, folder)
        if files.list_names(store.spark, folder):
            raise FileExistsError(f"{folder} is not empty")
        for name in _TABLES:
            store.write_table(name, getattr(self, name))
        parameters = {
            "n_keys": self.n_keys,
            "n_shards": self.n_shards,
            "min_chars": self.min_chars,
        }
        store.write_document("index.json", {"digest": _DIGEST_ALGORITHM, **parameters})
        return self.load(store.spark, folder)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index with the lines of ``docs`` added. Inserts are idempotent."""
        with materialized(
            _distinct_references(_extract_line_keys(docs, self.min_chars)),
            "line-references",
        ) as incoming_refs:
            existing_refs = semi_join(
                self.references, incoming_refs.select("doc_id").distinct(), "doc_id"
            )
            new_refs = materialize(
                incoming_refs.join(existing_refs, ["key", "doc_id"], "left_anti"),
                "line-references",
            )
        with materialized(
            self._screened(new_refs.select("key").distinct(), copies=1), "line-keys"
        ) as candidate_keys:
            existing_counts = semi_join(self.counts, candidate_keys, "key").toDF(
                "key", "n_before", "owner_before"
            )
            joined = (
                _counted(new_refs)
                .join(existing_counts, "key", "left")
                .fillna({"n_before": 0})
            )
            changes = with_exprs(
                joined, n_docs="n_before + n_docs", owner="least(owner_before, owner)"
            )
            return self._changed(self.references.unionByName(new_refs), changes)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Return a new index without the documents listed in the ``doc_id`` column. Unknown ids are ignored."""
        deleted_ids = materialize(
            doc_ids.selectExpr("bigint(doc_id) AS doc_id").distinct(), "leaving"
        )
        remaining_refs = self.references.join(
            deleted_ids, "doc_id", "left_anti"
        ).select("key", "doc_id")
        with materialized(
            semi_join(self.references, deleted_ids, "doc_id").groupBy("key").count(),
            "line-keys",
        ) as deleted_counts:
            joined = deleted_counts.join(
                _counted(semi_join(remaining_refs, deleted_counts, "key")),
                "key",
                "left",
            ).fillna({"n_docs": 0})
            return self._changed(
                remaining_refs, with_exprs(joined, n_before="n_docs + count")
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove lines from ``text`` that are shared in the index and owned by another document.

        Adds ``n_lines`` (the original count) and ``n_dropped``, and preserves all rows and other columns. Insert new
        documents first. A null text stays null and, like an empty one, counts as one line. Lines repeated only
        within a document are kept. Rows with a null id are unchanged and own no lines. Rows that share an id are
        treated as one document, so a repeated row is not a duplicate of itself. Texts and lines are never truncated,
        and most texts with no dropped lines are not shuffled.
        """
        with materialized(_extract_line_keys(docs, self.min_chars), "lines") as lines:
            return _drop_lines(docs, self.surplus(lines))

    def surplus(self, references: DataFrame) -> DataFrame:
        """Filter materialized ``key, doc_id`` rows to those whose key is shared and owned by another document."""
        candidates = materialize(
            self._screened(references, copies=2), "line-candidates"
        )
        owners = self.counts.filter("n_docs > 1").select("key", "owner")
        return (
            lookup_join(candidates, owners, "key")
            .filter("doc_id != owner")
            .drop("owner")
        )

    def _screened(self, rows: DataFrame, copies: int) -> DataFrame:
        """Return rows whose key is in its cuckoo filter at least ``copies`` times. Skewed shards are probed in splits."""
        columns = rows.columns

        def probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
            if not filters.num_rows:
                return probes.select(columns)[:0]
            match_counts = CuckooFilter(filters["filter"][0].as_py()).count(
                _keys_to_hashes(probes["key"])
            )
            return probes.select(columns).filter(match_counts >= copies)

        sharded = rows.withColumns(
            {"shard": hash_bucket(self.n_shards, "key"), "origin": spark_partition_id()}
        )
        oversized = find_oversized_groups(
            sharded, "shard", f"count(*) / {2 * KEYS_PER_SHARD}"
        )
        salt = hash_bucket(col("n_pieces"), *columns, "origin")
        probes = (
            with_split_counts(sharded, oversized, "shard")
            .withColumn("piece", salt)
            .drop("origin")
        )
        filters = with_exprs(
            with_split_counts(self.filters, oversized, "shard"),
            piece="explode(sequence(0, n_pieces - 1))",
        )
        cogrouped = probes.groupBy("shard", "piece").cogroup(
            filters.groupBy("shard", "piece")
        )
        return cogrouped.applyInArrow(probe_filter, rows.schema)

    def _changed(self, references: DataFrame, changes: DataFrame) -> LineIndex:
        """Apply ``key, n_before, n_docs, owner`` change rows. A filter that overflows is rebuilt from the exact counts.

        Once the shards exceed twice their target key count, the shard count is increased and all filters are rebuilt.
        """
        shard = hash_bucket(self.n_shards, "key").alias("shard")
        changes = materialize(
            changes.select("key", "n_before", "n_docs", "owner", shard), "line-changes"
        )
        upserts = changes.filter("n_docs > 0").select(self.counts.columns)
        counts = self.counts.join(changes.select("key"), "key", "left_anti").union(
            upserts
        )
        n_keys = (
            self.n_keys
            + changes.selectExpr(
                "count_if(n_before = 0) - count_if(n_docs = 0)"
            ).first()[0]
        )
        if n_keys > 2 * self.n_shards * KEYS_PER_SHARD:
            return self._with_new_filters(
                references, counts, n_keys, None, self.min_chars
            )

        changed_shards = changes.select("shard").distinct()
        by_shard = changes.groupBy("shard").cogroup(
            semi_join(self.filters, changed_shards, "shard").groupBy("shard")
        )
        with materialized(
            by_shard.applyInArrow(_update_filter, _FILTER_SCHEMA), "line-filters"
        ) as updated:
            rebuilt = _build_filters(
                semi_join(
                    counts.select("*", shard), updated.filter("filter IS NULL"), "shard"
                )
            )
            new_filters = materialize(
                updated.filter("filter IS NOT NULL").union(rebuilt), "line-filters"
            )
        filters = self.filters.join(
            new_filters.select("shard"), "shard", "left_anti"
        ).union(new_filters)
        return replace(
            self, references=references, counts=counts, filters=filters, n_keys=n_keys
        )

    @classmethod
    def _of(
        cls, lines: DataFrame, min_chars: int, n_shards: int | None = None
    ) -> LineIndex:
        references = materialize(_distinct_references(lines), "line-references")
        counts = materialize(_counted(references), "line-counts")
        return cls._with_new_filters(
            references, counts, counts.count(), n_shards, min_chars
        )

    @classmethod
    def _with_new_filters(
        cls,
        references: DataFrame,
        counts: DataFrame,
        n_keys: int,
        n_shards: int | None,
        min_chars: int,
    ) -> LineIndex:
        n_shards = n_shards or choose_num_groups(counts, n_keys, KEYS_PER_SHARD)
        filters = materialize(
            _build_filters(counts.withColumn("shard", hash_bucket(n_shards, "key"))),
            "line-filters",
        )
        return cls(references, counts, filters, n_keys, n_shards, min_chars)


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``key, doc_id, version, line_no`` for each line with at least ``min_chars`` characters after trimming."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{_VERSION_EXPR} AS version", "text"
    ).filter("doc_id IS NOT NULL")
    lines = texts.selectExpr(
        "doc_id", "version", f"posexplode({_LINES_EXPR}) AS (line_no, line)"
    )
    stripped = with_exprs(lines, line=f"btrim(line, {literal(whitespace)})").filter(
        f"length(line) >= {min_chars}"
    )
    # When UTF-8 is decoded as Latin-1, the only uppercase letters are A to Z and some lead bytes, which remain
    # distinguishable by their continuation bytes. This is four times as fast as translate.
    lowercase_expr = "lower(if(octet_length(line) = length(line), line, decode(binary(line), 'ISO-8859-1')))"
    return stripped.selectExpr(
        f"unhex(left(sha2({lowercase_expr}, 256), 32)) AS key",
        "doc_id",
        "version",
        "line_no",
    )


def _distinct_references(lines: DataFrame) -> DataFrame:
    return lines.select("key", "doc_id").distinct()


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        *aliased_exprs(n_docs="count(*)", owner="min(doc_id)")
    )


def _keys_to_hashes(keys: pa.ChunkedArray) -> np.ndarray:
    return unpack_binary(as_bytes(keys))[1].view("<u8")[::2]


def _copies(n_docs: pa.ChunkedArray) -> np.ndarray:
    return np.minimum(n_docs.to_numpy(), 2)


def _to_filter_row(rows: pa.Table, cuckoo: CuckooFilter | None) -> pa.Table:
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "filter": pa.array([cuckoo and cuckoo.to_bytes()], pa.binary()),
        }
    )


def _build_filters(sharded_counts: DataFrame) -> DataFrame:
    def build_shard_filter(counts: pa.Table) -> pa.Table:
        hashes = np.repeat(_keys_to_hashes(counts["key"]), _copies(counts["n_docs"]))
        return _to_filter_row(counts, CuckooFilter.of(np.sort(hashes)))

    return (
        sharded_counts.select("shard", "key", "n_docs")
        .groupBy("shard")
        .applyInArrow(build_shard_filter, _FILTER_SCHEMA)
    )


def _update_filter(changes: pa.Table, filters: pa.Table) -> pa.Table:
    """Apply ``changes`` to a shard's filter. The returned filter is null if the shard had none or it overflowed."""
    if not filters.num_rows:
        return _to_filter_row(changes, None)
    cuckoo = CuckooFilter(filters["filter"][0].as_py())
    hashes = _keys_to_hashes(changes["key"])
    deltas = _copies(changes["n_docs"]) - _copies(changes["n_before"])
    cuckoo.remove(np.repeat(hashes, np.maximum(-deltas, 0)))
    return _to_filter_row(
        changes,
        cuckoo if cuckoo.add(np.repeat(hashes, np.maximum(deltas, 0))) else None,
    )


def _drop_lines(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    by_doc_version = duplicate_lines.groupBy(
        *aliased_exprs(loser="concat(doc_id, ' ', version)")
    )
    lines_to_drop = materialize(
        by_doc_version.agg(*aliased_exprs(lost="collect_set(line_no)")), "line-losses"
    )
    rows = docs.select(
        *aliased_exprs(loser=f"concat(bigint(doc_id), ' ', {_VERSION_EXPR})"),
        struct("*").alias("row"),
    )
    (dropped_col,) = make_temp_column_names(docs, "lost")
    joined = sparse_lookup_join(rows, lines_to_drop, "loser").select(
        "row.*", col("lost").alias(dropped_col)
    )
    # The outer lambda only binds the array of lines; otherwise the text would be split again for every retained line.
    retained_expr = f"transform(array_except(sequence(0, size(all_lines) - 1), {dropped_col}), number -> all_lines[number])"
    deduped_text_expr = rf"transform(array({_LINES_EXPR}), all_lines -> array_join({retained_expr}, '\n'))[0]"
    output_exprs = {
        "text": f"if({dropped_col} IS NULL, string(text), {deduped_text_expr})",
        "n_lines": f"bigint(size({_LINES_EXPR}))",
        "n_dropped": f"coalesce(array_size({dropped_col}), 0L)",
    }
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    ).drop(dropped_col)
