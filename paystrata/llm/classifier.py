"""A fastText-style text classifier using subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams within words are hashed to rows of an embedding table. Each document's
embeddings are mean-pooled and fed to a softmax layer. Both layers are trained with stochastic gradient descent
on a bounded sample of labelled documents. Scoring uses the full text of every document and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from paystrata.functions.sql import aliased_exprs
from paystrata.llm.arrays import (
    iter_chunks,
    from_blob,
    release_memory,
    find_run_starts,
    splitmix64,
    to_blob,
)
from paystrata.llm.frames import select_id_and_text, text_column
from paystrata.llm.words import Words
from paystrata.sources.storage import OutputStore

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MODEL_TABLE = "subword_model"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    Labelled documents are sampled in seeded order, without truncation, up to ``max_documents`` and ``max_bytes``.
    The embedding table has shape ``(2 ** bucket_bits, dimensions)``. Small samples are trained for more than
    ``epochs`` epochs to reach ``min_steps`` updates.
    """

    max_documents: int = 6_000
    max_bytes: int = 24 * 2**20
    bucket_bits: int = 18
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (3, 4)
    epochs: int = 4
    min_steps: int = 4_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Binary classifier. ``embeddings`` has one row per hash bucket; ``output`` and ``bias`` one column per label."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    ngram_sizes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> SubwordModel:
        """Train a model to predict ``label`` (0 or 1) from ``text`` alone, joining ``labels`` on ``doc_id``.

        Null and invalid labels are ignored, and conflicting labels resolve to 0. Rows are deduplicated by id,
        keeping the minimum text. If there are no labelled documents, the model scores everything 0.5.
        The result does not depend on row order or partitioning.
        """

        def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            examples = (
                (*features, label)
                for batch in batches
                for features, label in zip(
                    _iter_hashed_features(batch["text"], config),
                    batch["label"].to_pylist(),
                )
            )
            model = to_blob(_train_sgd(list(examples), config))
            release_memory()
            yield pa.record_batch({"model": [model]})

        model_rows = (
            _sample_training_data(select_id_and_text(docs), labels, config)
            .mapInArrow(train, "model binary")
            .collect()
        )
        return cls(
            **(from_blob(model_rows[0].model) if model_rows else _train_sgd([], config))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. Null texts and texts with no words are scored by the bias alone.

        All rows and other columns are preserved. Only ``text`` is read, so identical texts get identical scores.
        """
        # Mean pooling and the output layer are linear, so precompute each bucket's contribution to the log-odds.
        bucket_logits = docs.sparkSession.sparkContext.broadcast(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        )
        bias = float(self.bias[1] - self.bias[0])
        ngram_sizes = self.ngram_sizes.tolist()

        def predict_proba(texts: pa.LargeBinaryArray) -> np.ndarray:
            totals = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for offsets, buckets in _features(
                texts, ngram_sizes, len(bucket_logits.value).bit_length() - 1
            ):
                non_empty = np.flatnonzero(np.diff(offsets))
                totals[non_empty] += np.add.reduceat(
                    bucket_logits.value.take(buckets),
                    offsets[non_empty],
                    dtype=np.float64,
                )
                counts += np.diff(offsets)
            return (1 + np.tanh((totals / np.maximum(counts, 1) + bias) / 2)) / 2

        @arrow_udf("double")
        def subword_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [predict_proba(chunk) for chunk in iter_chunks(texts, 2**17)]
                )
            )

        # Mark the UDF nondeterministic so that the optimizer does not evaluate it twice when filtering on the score.
        return docs.withColumn(
            "score", subword_score.asNondeterministic()(text_column(docs))
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        OutputStore(spark, model_dir).write_table(
            _MODEL_TABLE,
            spark.createDataFrame(pa.table({"model": [to_blob(vars(self))]})),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SubwordModel:
        return cls(
            **from_blob(
                OutputStore(spark, model_dir).read_table(_MODEL_TABLE).first().model
            )
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample ``text, label`` into one sorted partition. Ids are sampled first, so only their texts are shuffled."""
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(label) AS label"
    ).filter("label IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_exprs(label="min(label)")
    )
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    candidates = matched_labels.withColumn("draw", xxhash64(lit(config.seed), "doc_id"))
    sampled_docs = docs.join(
        broadcast(candidates.orderBy("draw", "doc_id").limit(config.max_documents)),
        "doc_id",
    )
    deduped_docs = sampled_docs.groupBy("draw", "doc_id", "label").agg(
        *aliased_exprs(text="min(text)")
    )
    doc_bytes = "coalesce(octet_length(text), 0) + 1"
    bytes_before = f"sum({doc_bytes}) OVER (ORDER BY draw, doc_id ROWS UNBOUNDED PRECEDING) - ({doc_bytes})"
    docs_with_offsets = deduped_docs.selectExpr(
        "text", "label", f"{bytes_before} AS bytes_before"
    )
    return docs_with_offsets.filter(f"bytes_before < {config.max_bytes}")


def _features(
    texts: pa.LargeBinaryArray, ngram_sizes: Iterable[int], bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-text offsets and hash buckets for each feature type: words, bigrams and character n-grams."""
    words = Words(texts)
    hashes = words.hashes()
    yield words.first, (hashes >> 64 - bucket_bits).view(np.int64)
    # Hash bigrams by the difference of their word hashes, so all repeated-word bigrams share a vector, even unseen ones.
    bigram_starts = words.window_starts(2)
    yield np.searchsorted(bigram_starts, words.first), (
        splitmix64(hashes[bigram_starts] - hashes[bigram_starts + 1])
        >> 64 - bucket_bits
    ).view(np.int64)

    char_codes, text_starts = _encode_characters(words)
    is_word_char = char_codes != 0x20
    ngram_hashes = char_codes * _HASH_MULTIPLIER
    inside_word = np.ones(len(char_codes), bool)
    for size in range(2, max(ngram_sizes, default=0) + 1):
        ngram_hashes = (
            (ngram_hashes ^ ngram_hashes >> 15)[:-1] + char_codes[size - 1 :]
        ) * _HASH_MULTIPLIER
        inside_word = inside_word[:-1] & (is_word_char[size - 2 : -1] | (size == 2))
        if size in ngram_sizes:
            starts = np.flatnonzero(inside_word)
            yield np.searchsorted(starts, text_starts), ngram_hashes[
                starts
            ] >> 32 - bucket_bits


def _encode_characters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code per character, with spaces around each word, and the index of each text's leading space."""
    data = np.concatenate(
        [[0x20], np.maximum(words.data, 0x20)], dtype=np.uint8, casting="unsafe"
    )
    is_continuation = data & 0xC0 == 0x80
    char_codes = data[~is_continuation].astype(np.uint32)
    continuations = np.flatnonzero(is_continuation)
    char_indices = continuations - np.arange(1, len(continuations) + 1)
    run_starts = find_run_starts(char_indices)
    byte_positions = np.minimum(
        np.arange(1, len(continuations) + 1)
        - np.repeat(run_starts, np.diff(run_starts, append=len(continuations))),
        3,
    )
    np.add.at(
        char_codes,
        char_indices,
        data[continuations].astype(np.uint32) << (8 * byte_positions).astype(np.uint32),
    )
    return char_codes, words.text_starts - np.searchsorted(
        continuations, words.text_starts
    )


def _iter_hashed_features(
    texts: pa.Array, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their relative frequencies."""
    for chunk in iter_chunks(texts):
        feature_groups = list(_features(chunk, config.ngram_sizes, config.bucket_bits))
        for i in range(len(chunk)):
            features = np.concatenate(
                [
                    buckets[offsets[i] : offsets[i + 1]]
                    for offsets, buckets in feature_groups
                ]
            )
            buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
            yield buckets, (counts / max(len(features), 1)).astype(np.float32)


def _train_sgd(
    examples: list[tuple[np.ndarray, np.ndarray, int]], config: TrainingConfig
) -> dict[str, np.ndarray]:
    """Minimise cross-entropy with per-document SGD, decaying the learning rate linearly to 0.

    Embedding updates are divided by the squared L2 norm of the document's feature weights, so that the mean
    embedding moves by the same amount for short and long documents.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    embedding_rows = embeddings.view(f"V{embeddings[0].nbytes}").ravel()
    n_epochs = max(config.epochs, math.ceil(config.min_steps / max(len(examples), 1)))
    order = [index for _ in range(n_epochs) for index in rng.permutation(len(examples))]
    for step, index in enumerate(order):
        buckets, weights, label = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        exp_logits = np.exp((logits := mean @ output + bias) - logits.max())
        error = exp_logits / exp_logits.sum() - (np.arange(2) == label)
        error *= config.learning_rate * (1 - step / len(order))
        if len(buckets):
            vectors -= np.outer(weights / (weights @ weights), output @ error)
            embedding_rows[buckets] = vectors.view(embedding_rows.dtype).ravel()
        output -= np.outer(mean, error) / (1 + mean @ mean)
        bias -= error / config.dimensions
    return {
        "embeddings": embeddings,
        "output": output,
        "bias": bias,
        "ngram_sizes": np.array(config.ngram_sizes),
    }
