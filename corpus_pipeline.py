"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output from Parquet, so losing an executor recomputes at most part of one
stage. Every stage except the last preserves its input columns, regardless of their names. All stages process texts
of any length without truncation, and return empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from paystrata.llm import recipe
from paystrata.llm.frames import HAS_WORD, make_temp_column_names
from paystrata.llm.lines import remove_duplicate_lines
from paystrata.sources.scratch import create_scratch_folder
from paystrata.sources.storage import OutputStore

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``.

    Only the text is scored, so identical texts get the same result, with or without an ID. Null text is scored as
    empty text. If there are no usable labels, all documents are kept.
    """
    scored = recipe.score_quality(
        _alias_passthrough_columns(docs), recipe.read_table(spark, sf_dir, "labels")
    )
    return _restore_columns(
        scored.filter(col("score") >= recipe.MIN_QUALITY_SCORE), docs
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents left with no words as a result.

    Texts that were already null or had no words lose no lines and are kept, as are rows without an ID. Rows with
    the same ID are not deduplicated against each other.
    """
    cleaned = remove_duplicate_lines(_alias_passthrough_columns(docs)).filter(
        f"n_dropped = 0 OR {HAS_WORD}"
    )
    restored = _restore_columns(cleaned, docs)
    if "n_chars" not in docs.columns:
        return restored
    return restored.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, matching on their current text or their text in the ``documents`` table.

    Each group keeps all rows with its smallest ID. Rows with null text, no words or no ID never count as duplicates.
    """
    return recipe.drop_near_copies(docs, recipe.read_table(spark, sf_dir, "documents"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and return the selected documents in mixture order.

    Rows without a source are treated as a separate source. Null or empty text counts as one byte. Duplicate rows
    and rows without an ID are handled like any other row.
    """
    return recipe.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into training sequences whose IDs follow the mixture order.

    Null or empty text yields only the end token, and long texts span multiple sequences. Every row is packed, with
    or without an ID or source, and identical texts are assigned to different sequences.
    """
    return recipe.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is written under its name in ``output_dir``, which defaults to the shared checkpoint
    directory. The chunks in the sequences reference the texts in ``source_mixing``.
    """
    store = OutputStore(spark, output_dir or create_scratch_folder(spark, "corpus"))
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write_table(name, stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Give passthrough columns temporary names so that operator output columns cannot overwrite them."""
    aliases = make_temp_column_names(
        docs, *(f"column{index}" for index in range(len(docs.columns)))
    )
    return docs.toDF(
        *(
            name if name in _OPERATOR_INPUT_COLUMNS else alias
            for name, alias in zip(docs.columns, aliases)
        )
    )


def _restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for each stage's table")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        options.data_dir,
        options.output_dir,
    )


if __name__ == "__main__":
    main()
