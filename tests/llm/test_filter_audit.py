from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, isnull, lit

from paystrata.llm import recipe
from paystrata.llm.filter_audit import FilterAudit
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    records,
    with_clashing_columns,
    split_words,
)

COUNTS = ("kept", "removed", "redundant", "unique_fails", "lost")
LABELLED = [*range(0, 300, 3), 9_006, 9_006, None, 777]


def corpus():
    """Generate documents covering many combinations of filter failures and the exact value of each threshold."""
    rng = random.Random(0)

    def random_text():
        n_words, letter, symbol = (
            rng.choice([199, 200]),
            rng.choice("aA"),
            rng.choice(["", "#"]),
        )
        vocab_size = rng.randrange(97, 103)
        return " ".join(f"{letter}{n % vocab_size}" for n in range(n_words)) + symbol

    rows = [
        *((doc_id, random_text()) for doc_id in range(300)),
        (301, "AAA" + "é" * 97),
        (302, "AAA" + "é" * 96),
    ]
    return [
        (*row, rng.choice(["en", "en", "", None, "de"]))
        for row in rows + EDGE_CASE_DOCUMENTS
    ]


def get_failed_filters(doc_id, text, rows):
    text, words = text or "", split_words(text)
    same_text_ids = (
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and None not in (other_id, doc_id)
    )
    failed = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= letter <= "Z" for letter in text) > 3 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(other_id < doc_id for other_id in same_text_ids),
    }
    return {name for name in failed if failed[name]}


def apply_filters_sequentially(rows, orders):
    filter_results = [
        (doc_id, lang or "", get_failed_filters(doc_id, text, rows))
        for doc_id, text, lang in rows
    ]
    report = {}
    for partition, order in (
        (partition, order)
        for partition in {partition for _, partition, _ in filter_results}
        for order in orders
    ):
        partition_rows = remaining = [
            (doc_id, failed)
            for doc_id, row_partition, failed in filter_results
            if row_partition == partition
        ]
        for step, name in enumerate(order, 1):
            removed = [doc_id for doc_id, failed in remaining if name in failed]
            remaining = [row for row in remaining if name not in row[1]]
            failure_sets = [failed for _, failed in partition_rows if name in failed]
            n_labeled_removed = sum(
                doc_id is not None and doc_id in LABELLED for doc_id in removed
            )
            n_redundant = len(failure_sets) - len(removed)
            report[partition, order, step] = (
                len(remaining),
                len(removed),
                n_redundant,
                failure_sets.count({name}),
                n_labeled_removed,
            )
    return report


def collect_audit_report(spark, audit, orders=None):
    rows = records(
        audit.report(
            orders, {"lost": documents(spark, [(doc_id,) for doc_id in LABELLED])}
        )
    )
    totals = Counter()
    for row in rows:
        totals[row["part"], row["filter_order"][row["step"] - 1]] += row["removed"]
    assert all(
        row["shapley"] == totals[row["part"], row["filter_name"]] for row in rows
    )
    return {
        (row["part"], tuple(row["filter_order"]), row["step"]): tuple(
            map(row.get, COUNTS)
        )
        for row in rows
    }


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    audit_dir = str(tmp_path_factory.mktemp("audit"))
    docs = with_clashing_columns(
        documents(spark, corpus(), lang=pa.string())
    ).withColumn("part", lit("mine"))
    FilterAudit.build(docs, recipe.audited_filters(), col("lang"), audit_dir)
    return FilterAudit.load(spark, audit_dir)


def test_report_matches_sequential_filtering_for_every_order(spark, stored):
    assert collect_audit_report(spark, stored) == apply_filters_sequentially(
        corpus(), list(permutations("ABCDE"))
    )


def test_custom_orders_allow_subsets_but_reject_duplicate_or_unknown_filters(
    spark, stored
):
    orders = [tuple("EBDAC"), tuple("DC")]
    assert collect_audit_report(spark, stored, orders) == apply_filters_sequentially(
        corpus(), orders
    )
    for order in ("AA", "AX"):
        with pytest.raises(ValueError, match="once"):
            stored.report([order])


def test_lists_retained_removed_and_redundant_rows_for_a_step(stored):
    rows = corpus()
    filter_results = [
        (doc_id, get_failed_filters(doc_id, text, rows)) for doc_id, text, _ in rows
    ]
    for actual_df, predicate in (
        (stored.survivors("EC"), lambda failed: not failed & set("EC")),
        (
            stored.removed("A", after="EC"),
            lambda failed: "A" in failed and not failed & set("EC"),
        ),
        (
            stored.redundant("A", after="EC"),
            lambda failed: "A" in failed and failed & set("EC"),
        ),
    ):
        assert to_multiset(records(actual_df), "doc_id") == Counter(
            (doc_id,) for doc_id, failed in filter_results if predicate(failed)
        )


def test_empty_input(spark):
    assert (
        FilterAudit.build(documents(spark, []), {"empty": isnull("text")}, lit("all"))
        .report()
        .collect()
        == []
    )
