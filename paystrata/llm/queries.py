"""Predefined corpus queries over a directory with the Parquet tables ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.functions.sql import with_exprs
from paystrata.llm import recipe
from paystrata.llm.bpe import BytePairTokenizer
from paystrata.llm.embeddings import find_similar_embeddings
from paystrata.llm.filter_audit import FilterAudit
from paystrata.llm.frames import NORMALIZED_TEXT
from paystrata.llm.lines import remove_duplicate_lines
from paystrata.llm.minhash import find_near_duplicates
from paystrata.llm.pii import derive_corpus_key, pseudonymize
from paystrata.llm.quality_rules import clean_lines
from paystrata.llm.substrings import remove_repeated_passages
from paystrata.llm.token_store import read_tokens, write_tokens
from paystrata.sources.scratch import create_scratch_folder

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.paystrata.pseudonym.secret"

_TEXT_DIGEST_EXPR = "sha2(coalesce(text, ''), 256) AS kept_sha256"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words seen in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({NORMALIZED_TEXT}, 256) AS kept_sha256"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its cluster, and whether it is kept."""
    return find_similar_embeddings(recipe.read_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a weighted interleaving of the sources, and whether it is selected."""
    sized_docs = _read_documents(spark, data_dir, "source").selectExpr(
        "*", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    return recipe.schedule_mixture(sized_docs).drop("text")


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to seekable token shards, then read back each one's offset, token count and checksum."""
    shard_dir = output_dir or create_scratch_folder(spark, "tokens")
    write_tokens(_read_documents(spark, data_dir), shard_dir, recipe.END_ID)
    return read_tokens(spark, shard_dir, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and symbol metrics, removed line counts, and whether it is kept."""
    return clean_lines(_read_documents(spark, data_dir)).selectExpr(
        "* EXCEPT (text)", _TEXT_DIGEST_EXPR
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents; return line counts and a hash of the remaining text."""
    return remove_duplicate_lines(_read_documents(spark, data_dir)).selectExpr(
        "* EXCEPT (text)", _TEXT_DIGEST_EXPR
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on five-word shingles, and whether it is kept."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in 2,048-token training sequences, keeping near-duplicates separate."""
    return recipe.pack_separating_near_duplicates(
        _read_documents(spark, data_dir, "source")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII and credentials pseudonymized, along with the replacement counts.

    The key is read from the session's ``spark.paystrata.pseudonym.secret``. If unset, it is derived from the corpus,
    so pseudonyms are deterministic for this corpus but cannot be linked across corpora.
    """
    docs = _read_documents(spark, data_dir)
    secret = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    return pseudonymize(docs, secret.encode() if secret else derive_corpus_key(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it is in the holdout set."""
    scored = recipe.score_quality(
        _read_documents(spark, data_dir), recipe.read_table(spark, data_dir, "labels")
    )
    prediction_expr = f"int(score >= {recipe.MIN_QUALITY_SCORE}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{recipe.HELD_OUT} AS held_out", "score", prediction_expr
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report removals and cost per language and step for all 120 orderings of the five filters."""
    audit = FilterAudit.build(
        _read_documents(spark, data_dir, "lang"),
        recipe.audited_filters(),
        col("lang"),
        output_dir,
    )
    labels = recipe.read_table(spark, data_dir, "labels")
    report = audit.report(
        labels={
            "good_lost": labels.filter("quality = 1"),
            "toxic_lost": labels.filter("toxic = 1"),
        }
    )
    return with_exprs(report, filter_order="array_join(filter_order, '')")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, and hashes of its token ids and decoded bytes."""
    tokenizer = BytePairTokenizer.load(spark)
    decoded = tokenizer.decode(
        tokenizer.encode(_read_documents(spark, data_dir), packed=True)
    )
    digest_exprs = (
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return decoded.selectExpr("doc_id", "n_tokens", *digest_exprs)


def _read_documents(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> DataFrame:
    return recipe.read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more_columns
    )
