from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from paystrata.llm.classifier import (
    SubwordModel,
    TrainingConfig,
    _iter_hashed_features,
    _train_sgd,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_preserved,
    to_multiset,
    documents,
    records,
    with_clashing_columns,
    split_words,
)

TRAINING = TrainingConfig(bucket_bits=16)


def corpus(ids):
    """Generate documents of unique words, so only word suffixes distinguish odd IDs from even IDs."""
    rng = random.Random(ids[0])

    def random_word(doc_id):
        return "".join(rng.choices("abcdefghijklm", k=6)) + rng.choice(
            ["", ["ément", "ung"][doc_id % 2]]
        )

    return [
        (doc_id, " ".join(random_word(doc_id) for _ in range(rng.randrange(20, 60))))
        for doc_id in ids
    ]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (9_001, 1),
        (9_002, 0),
        (9_004, None),
        (9_005, 7),
        (9_006, 0),
        (9_006, 1),
        (None, 1),
        (5_555, 0),
    ]
    labels_df = labels(
        spark, [*((doc_id, doc_id % 2) for doc_id in range(300)), *edge_case_labels]
    )
    docs = with_clashing_columns(
        documents(spark, corpus(range(300)) + EDGE_CASE_DOCUMENTS)
    )
    return SubwordModel.fit(docs, labels_df, TRAINING)


def test_subword_features_generalize_to_unseen_words(spark, model):
    scored = model.score(documents(spark, corpus(range(1_000, 1_300)))).collect()
    assert np.mean([(row.score > 0.5) == row.doc_id % 2 for row in scored]) > 0.97


def extract_feature_bags(texts, config=TRAINING):
    return list(_iter_hashed_features(pa.array(texts), config))


def test_features_are_unigrams_bigrams_and_character_ngrams():
    def count_features(text):
        words = split_words(text)
        char_ngrams = [
            f" {word} "[start : start + n]
            for word in words
            for n in (3, 4)
            for start in range(len(word) + 3 - n)
        ]
        return Counter(
            [*((word,) for word in words), *zip(words, words[1:]), *char_ngrams]
        )

    texts = ["the other theme\tis the ether", "naïve 日本語 a the\nother naïveté"]
    actual = [
        dict(zip(*bag))
        for bag in extract_feature_bags(texts, TrainingConfig(bucket_bits=30))
    ]
    expected = [
        {feature: n / counts.total() for feature, n in counts.items()}
        for counts in map(count_features, texts)
    ]
    # Hash buckets cannot be mapped back to features, so match them by relative frequency in both texts.
    frequencies = [
        sorted([bag.get(key, 0) for bag in bags] for key in bags[0] | bags[1])
        for bags in (actual, expected)
    ]
    np.testing.assert_allclose(*frequencies, rtol=1e-6)


def test_sgd_step_follows_gradient_and_score_is_softmax_of_mean_embedding(spark, model):
    def predict_proba(embeddings, output, bias, buckets, frequencies):
        exp_logits = np.exp(
            frequencies @ embeddings[buckets].astype(float) @ output + bias
        )
        return exp_logits[1] / exp_logits.sum()

    rows = corpus(range(2_000, 2_010))
    expected = [
        predict_proba(model.embeddings, model.output, model.bias, *bag)
        for bag in extract_feature_bags([text for _, text in rows])
    ]
    assert [
        row.score for row in model.score(documents(spark, rows)).collect()
    ] == pytest.approx(expected, abs=1e-5)

    (bag,), one_step_config = extract_feature_bags(["an example"]), replace(
        TRAINING, epochs=1, min_steps=1
    )
    initial = _train_sgd([], one_step_config)
    updated = _train_sgd([(*bag, 1)], one_step_config)
    perturbed = initial["embeddings"].copy()
    perturbed[bag[0][0], 3] = 1e-3
    gradient = (
        np.log(predict_proba(perturbed, initial["output"], initial["bias"], *bag) / 0.5)
        / 1e-3
    )
    step_size = one_step_config.learning_rate / (bag[1] @ bag[1])
    assert updated["embeddings"][bag[0][0], 3] == pytest.approx(
        step_size * gradient, rel=1e-3
    )


def test_edge_case_scores_depend_only_on_text(spark, model, tmp_path):
    actual = records(
        model.score(with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)))
    )
    assert to_multiset(actual, "doc_id", "text") == Counter(
        EDGE_CASE_DOCUMENTS
    ) and all(0 <= row["score"] <= 1 for row in actual)
    assert_clashing_columns_preserved(actual)
    model.save(spark, str(tmp_path))
    rescored_df = SubwordModel.load(spark, str(tmp_path)).score(
        documents(spark, EDGE_CASE_DOCUMENTS[::-1]).coalesce(1)
    )
    assert {row.text: row.score for row in rescored_df.collect()} == {
        row["text"]: row["score"] for row in actual
    }


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    rows = corpus(range(200))
    labels_df = labels(spark, ((doc_id, doc_id % 2) for doc_id in range(200)))
    config = replace(TRAINING, max_documents=20, max_bytes=1_000, min_steps=0)
    forward_model, reversed_model = (
        SubwordModel.fit(documents(spark, ordered), labels_df, config)
        for ordered in (rows, rows[::-1])
    )
    assert np.array_equal(forward_model.embeddings, reversed_model.embeddings)
    assert (
        0
        < forward_model.embeddings.any(axis=1).sum()
        < 3 * (1_000 + max(len(text) for _, text in rows))
    )


def test_score_is_one_half_without_training_data(spark):
    untrained = SubwordModel.fit(documents(spark, []), labels(spark, []), TRAINING)
    assert untrained.score(documents(spark, [])).collect() == []
    assert untrained.score(documents(spark, [(1, "any text")])).first().score == 0.5
