"""Audit filter interactions: removals, redundant failures and labelled documents lost per filter, for any ordering.

Texts are scanned once, and the failing ids of each filter are written to a table. Everything else is a join on ids.
Anti joins with the tables in an ordering's prefix give the remaining rows, a semi join with the next filter's table
gives its removals, and a semi join with a label's ids gives the labelled documents lost.

The remaining rows depend only on the set of filters in a prefix, so they are reused across orderings: five filters
have 120 orderings but only 32 subsets. Only rows that fail multiple filters are tracked per subset, because the
outcome for all other rows is independent of the ordering.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from paystrata.functions.sql import with_exprs, literal, aliased_exprs, is_in
from paystrata.operators.concurrency import run_concurrently
from paystrata.operators.skew import lookup_join, semi_join
from paystrata.sources.scratch import materialize, create_scratch_folder
from paystrata.sources.storage import OutputStore

# Sentinel prefix for rows that fail exactly one filter, which removes them regardless of the ordering.
_ANY_PREFIX = -1
_STEPS_SCHEMA = "array<struct<filter_order: array<string>, step: int, filter_name: string, filter: bigint, prefix: bigint>>"


@dataclass(frozen=True)
class ExactDuplicateFilter:
    """Filter that rejects a row if any row in the table with a smaller id has the same non-null text in ``of``."""

    of: Column


@dataclass(frozen=True)
class FilterAudit:
    """Per-document filter results.

    ``rows`` holds every document's ``row_id``, ``doc_id`` and ``part``. ``failing`` maps filter names to failing rows.
    """

    rows: DataFrame
    failing: Mapping[str, DataFrame]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        filters: Mapping[str, Column | ExactDuplicateFilter],
        part: Column,
        folder: str | None = None,
    ) -> FilterAudit:
        """Evaluate ``filters`` (true means the row fails) and write the ids to ``folder`` or a scratch folder.

        Every row is counted separately, including duplicates and rows with a null id. A null predicate passes, and a
        null ``part`` becomes the empty string. Duplicates are detected by the SHA-256 of the full text. Rows with a
        null id are excluded from duplicate matching, and rows that share an id are not duplicates of each other.
        Other columns are ignored.
        """
        if not 0 < len(filters) < 63:
            raise ValueError("An audit takes from 1 to 62 filters")
        store = OutputStore(
            docs.sparkSession,
            folder or create_scratch_folder(docs.sparkSession, "filter-audit"),
        )
        filter_exprs = [
            (
                unhex(sha2(rule.of, 256))
                if isinstance(rule, ExactDuplicateFilter)
                else rule
            )
            for rule in filters.values()
        ]
        evaluated = docs.select(
            monotonically_increasing_id().alias("row_id"),
            col("doc_id").cast("bigint"),
            coalesce(part.cast("string"), lit("")).alias("part"),
            *(expr.alias(f"test_{i}") for i, expr in enumerate(filter_exprs)),
        )
        results = store.write_table("verdicts", evaluated)

        def write_failing_rows(index: int, rule: Column | ExactDuplicateFilter) -> None:
            column = f"test_{index}"
            failing = (
                _find_duplicate_rows(results, column)
                if isinstance(rule, ExactDuplicateFilter)
                else results.filter(column)
            )
            store.write_table(
                f"failing_{index}", failing.select("row_id", "doc_id", "part")
            )

        run_concurrently(
            store.spark,
            {
                i: partial(write_failing_rows, i, rule)
                for i, rule in enumerate(filters.values())
            },
        )
        store.write_document("filters.json", {"names": list(filters)})
        return cls.load(store.spark, store.folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FilterAudit:
        """Load a saved audit, which can report on other orderings and labels without rescanning the texts."""
        store = OutputStore(spark, folder)
        schema = "row_id bigint, doc_id bigint, part string"
        names = store.read_document("filters.json")["names"]
        failing = {
            name: store.read_table(f"failing_{i}", schema)
            for i, name in enumerate(names)
        }
        return cls(store.read_table("verdicts", schema), failing)

    def survivors(self, filter_names: Iterable[str]) -> DataFrame:
        """Return the rows that pass all of the given filters."""
        return reduce(
            lambda df, name: df.join(self.failing[name], "row_id", "left_anti"),
            filter_names,
            self.rows,
        )

    def removed(self, name: str, after: Iterable[str] = ()) -> DataFrame:
        """Return the rows that filter ``name`` removes when it runs after the filters in ``after``."""
        return self.survivors(after).join(self.failing[name], "row_id", "left_semi")

    def redundant(self, name: str, after: Iterable[str] = ()) -> DataFrame:
        """Return the rows that fail filter ``name`` but were already removed by the filters in ``after``."""
        return self.failing[name].join(self.survivors(after), "row_id", "left_anti")

    def report(
        self,
        orders: Iterable[Sequence[str]] | None = None,
        labels: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including steps with zero counts.

        ``orders`` defaults to all permutations of the filters. Each row has the step's ``filter_name`` and counts the
        rows ``kept`` after it, ``removed`` by it, failing it but removed earlier (``redundant``), and failing only that
        filter (``unique_fails``). Each entry in ``labels`` adds a column counting the removed rows whose ``doc_id`` is
        in that table. ``shapley`` sums the filter's removals across the orderings. Empty input has no parts and
        produces an empty report.
        """
        labels = labels or {}
        filter_bits = {name: 1 << i for i, name in enumerate(self.failing)}
        orders = list(
            dict.fromkeys(
                map(tuple, permutations(filter_bits) if orders is None else orders)
            )
        )
        if any(len(filter_bits.keys() & order) < len(order) for order in orders):
            raise ValueError(
                f"An order may name each of the filters {list(filter_bits)} once"
            )
        steps = [
            {
                "filter_order": order,
                "step": i + 1,
                "filter_name": name,
                "filter": filter_bits[name],
                "prefix": prefix,
            }
            for order in orders
            for i, (name, prefix) in enumerate(
                zip(order, accumulate(map(filter_bits.get, order), initial=0))
            )
        ]
        part_counts = self._counted(
            self._removals(filter_bits, {step["prefix"] for step in steps}),
            list(labels.values()),
        )
        step_rows = part_counts.selectExpr(
            "*", f"inline(from_json({literal(json.dumps(steps))}, '{_STEPS_SCHEMA}'))"
        )

        def build_count_expr(prefix: str | int, metric_idx: int = 0) -> str:
            return f"coalesce(try_element_at(counts, array(filter, {prefix}))[{metric_idx}], 0)"

        metrics = {
            "redundant": f"{build_count_expr(0)} - {build_count_expr('prefix')}",
            "unique_fails": build_count_expr(_ANY_PREFIX),
        }
        for metric_idx, name in enumerate(["removed", *labels]):
            metrics[name] = (
                f"{build_count_expr('prefix', metric_idx)} + {build_count_expr(_ANY_PREFIX, metric_idx)}"
            )
        return with_exprs(step_rows, **metrics).selectExpr(
            *("part", "filter_order", "step"),
            "n_rows - sum(removed) OVER (PARTITION BY part, filter_order ORDER BY step) AS kept",
            *("removed", "redundant", "unique_fails", *labels),
            "sum(removed) OVER (PARTITION BY part, filter) AS shapley",
            "filter_name",
        )

    def _removals(
        self, filter_bits: Mapping[str, int], prefixes: Collection[int]
    ) -> DataFrame:
        """Materialize one row per document, ``filter`` and ``prefix`` bitmask after which that filter removes it."""
        failures = _union_all(
            with_exprs(table, filter=f"{filter_bits[name]}L")
            for name, table in self.failing.items()
        )
        failure_counts = failures.groupBy(self.rows.columns).count()
        multi_failures = materialize(
            failure_counts.filter("count > 1").drop("count"), "contested"
        )
        remaining = with_exprs(multi_failures, prefix="0L")
        for name, table in self.failing.items():
            extended_prefix = f"prefix + {filter_bits[name]}L"
            required_prefixes = {
                prefix % (2 * filter_bits[name]) for prefix in prefixes
            }
            passing = remaining.filter(is_in(extended_prefix, required_prefixes)).join(
                table, "row_id", "left_anti"
            )
            remaining = materialize(
                remaining.union(with_exprs(passing, prefix=extended_prefix)),
                "survivors",
            )

        removals = [
            with_exprs(
                failures.join(multi_failures, "row_id", "left_anti"),
                prefix=f"{_ANY_PREFIX}L",
            )
        ]
        for name, table in self.failing.items():
            removals.append(
                with_exprs(
                    remaining.join(table, "row_id", "left_semi"),
                    filter=f"{filter_bits[name]}L",
                )
            )
        return materialize(_union_all(removals), "removals")

    def _counted(
        self, removals: DataFrame, label_tables: Sequence[DataFrame]
    ) -> DataFrame:
        """Aggregate each part into ``n_rows`` and ``counts``, a map from filter and prefix to removal counts.

        Each value holds the total number of removals followed by the number for each label.
        """
        label_ids = [
            table.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
            for table in label_tables
        ]
        metric_dfs = [
            removals,
            *(semi_join(removals, table, "doc_id") for table in label_ids),
            self.rows,
        ]
        tagged = _union_all(
            with_exprs(df, kind=str(i)) for i, df in enumerate(metric_dfs)
        )
        count_exprs = ", ".join(f"count_if(kind = {i})" for i in range(len(metric_dfs)))
        group_counts = tagged.groupBy("part", "filter", "prefix").agg(
            *aliased_exprs(by_kind=f"array({count_exprs})")
        )
        map_expr = (
            "map_from_entries(collect_list(struct(array(filter, prefix), by_kind)))"
        )
        return group_counts.groupBy("part").agg(
            *aliased_exprs(n_rows="sum(element_at(by_kind, -1))", counts=map_expr)
        )


def _find_duplicate_rows(df: DataFrame, hash_col: str) -> DataFrame:
    groups = (
        df.dropna(subset=hash_col)
        .groupBy(hash_col)
        .agg(*aliased_exprs(first_id="min(doc_id)", last_id="max(doc_id)"))
    )
    canonical_ids = materialize(
        groups.filter("first_id < last_id").drop("last_id"), "originals"
    )
    return lookup_join(df, canonical_ids, hash_col).filter("doc_id > first_id")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
