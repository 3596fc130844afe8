"""Production configuration of the corpus operators, shared by the predefined queries and the pipeline."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from paystrata.functions.sql import aliased_exprs
from paystrata.llm.classifier import SubwordModel
from paystrata.llm.filter_audit import ExactDuplicateFilter
from paystrata.llm.frames import HAS_WORD, WORDS, select_id_and_text
from paystrata.llm.minhash import drop_near_duplicates, find_near_duplicates
from paystrata.llm.mixing import mix_sources, mixture, tempered_weights
from paystrata.llm.packing import SequenceRules, pack_in_order, pack_sequences
from paystrata.llm.tokens import with_token_counts
from paystrata.operators.skew import lookup_join, semi_join
from paystrata.sources import files
from paystrata.sources.scratch import materialize

END_ID = 2
MIN_QUALITY_SCORE = 0.3
# Hold out 20% of the ids. Their labels are used to evaluate the classifier, never to train it.
HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
SEQUENCE_RULES = SequenceRules(capacity=2_048, max_sources=4)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a classifier on ``labels.quality``, excluding the holdout set, and add its ``score`` to each document."""
    training_labels = labels.filter(f"NOT ({HELD_OUT})").selectExpr(
        "doc_id", "quality AS label"
    )
    return SubwordModel.fit(docs, training_labels).score(docs)


def audited_filters() -> dict[str, Column | ExactDuplicateFilter]:
    """Return filters for short (A), repetitive (B), uppercase-heavy (C), markup (D) and duplicate (E) texts.

    Null text is treated as empty.
    """
    return {
        "A": expr(f"size({WORDS}) < 200"),
        "B": expr(f"100L * size(array_distinct({WORDS})) < 50L * size({WORDS})"),
        "C": expr("100L * regexp_count(text, '[A-Z]') > 3L * length(text)"),
        "D": col("text").rlike("[#$%&*|]"),
        "E": ExactDuplicateFilter(expr("coalesce(text, '')")),
    }


def schedule_mixture(docs: DataFrame) -> DataFrame:
    """Add each document's position in a mixture that weights each source by the square root of its size."""
    return mix_sources(docs, tempered_weights(docs))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Return the documents selected by ``schedule_mixture``, in mixture order."""
    return mixture(docs, tempered_weights(docs))


def drop_near_copies(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, matching on current text or the text in ``originals``.

    Line deduplication removes shared lines from the later duplicate, so its leftover text alone would not match.
    """
    columns = ("bigint(doc_id) AS doc_id", "xxhash64(string(text)) AS version")
    versions = docs.selectExpr(*columns, "true AS is_left").union(
        originals.selectExpr(*columns, "false")
    )
    change_flags = versions.groupBy("doc_id").agg(
        *aliased_exprs(has_changed="bool_or(is_left) AND min(version) < max(version)")
    )
    changed_ids = materialize(
        change_flags.filter("has_changed AND doc_id IS NOT NULL").select("doc_id"),
        "changed-ids",
    )
    original_texts = semi_join(select_id_and_text(originals), changed_ids, "doc_id")
    return drop_near_duplicates(
        docs, other_texts=materialize(original_texts, "earlier-texts")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences by token count, in storage order. Exact duplicates never share a sequence."""
    try:
        metadata = docs.metadataColumn("_metadata")
        sort_keys = {
            "name_length": length(metadata["file_name"]),
            "name": metadata["file_name"],
            "row": metadata["row_index"],
        }
    except AnalysisException:
        sort_keys = {"row": monotonically_increasing_id()}
    keyed_docs = docs.select(
        "doc_id",
        "source",
        "text",
        *(column.alias(name) for name, column in sort_keys.items()),
    )
    return pack_in_order(
        with_token_counts(keyed_docs),
        list(map(col, sort_keys)),
        SEQUENCE_RULES,
        xxhash64("text"),
    )


def pack_separating_near_duplicates(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences by token count, in any order. Near-duplicates never share a sequence."""
    # Derive a large surrogate id from the text when doc_id is null, so that these rows are also compared.
    node_expr = (
        f"coalesce(bigint(doc_id), shiftrightunsigned(xxhash64(text), 2) + {2**62})"
    )
    duplicates = find_near_duplicates(
        docs.selectExpr(f"{node_expr} AS doc_id", "text")
    ).filter("NOT kept")
    duplicates = materialize(
        duplicates.selectExpr("doc_id AS node", "component_id").distinct(),
        "near-copies",
    )
    # Near-duplicate detection never matches blank texts, so cluster identical ones by their hash.
    blank_hash_expr = f"if({HAS_WORD}, NULL, xxhash64(text)) AS wordless"
    token_counts = with_token_counts(docs).selectExpr(
        "doc_id", "source", "n_tokens", f"{node_expr} AS node", blank_hash_expr
    )
    clustered = lookup_join(
        materialize(token_counts, "token-counts"), duplicates, "node"
    )
    return pack_sequences(
        clustered, SEQUENCE_RULES, cluster=coalesce("wordless", "component_id", "node")
    )
