"""Tests for the quality classifier, including its accuracy on held-out documents."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from lumatile.llm import classifier, queries
from lumatile.llm.arrays import GOLDEN_GAMMA, mix64
from lumatile.llm.classifier import (
    FeatureConfig,
    QualityModel,
    TrainingConfig,
    fit_quality_model,
)
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    to_string_array,
)
from tests.support.compare import rows_of

FAST_TRAINING = TrainingConfig(min_steps=500)


def make_labelled_docs(spark, n_docs: int):
    """Return documents and labels, with clean text for even ids and corrupted text for odd ids."""
    texts = [
        [word.upper() + "!" if i % 2 else word for word in generate_words(40, i)]
        for i in range(n_docs)
    ]
    docs = documents(spark, texts)
    return docs, docs.selectExpr("doc_id", "1 - doc_id % 2 AS quality")


def test_scoring_and_training_use_same_features():
    features = FeatureConfig(buckets=1000)
    texts = to_string_array(EDGE_CASE_TEXTS)
    values = np.random.default_rng(0).normal(size=1002)
    bag_means = [weights @ values[indices] for indices, weights in features.bags(texts)]
    unbatched_means = [
        features.means(to_string_array([text]), values)[0] for text in EDGE_CASE_TEXTS
    ]
    np.testing.assert_allclose(features.means(texts, values), bag_means, atol=1e-6)
    assert features.means(texts, values).tolist() == unbatched_means


def reference_feature_indices(text: str, buckets: int) -> list[int]:
    """Return all feature indices for a text, hashing one string at a time."""

    def mix_int(value: int) -> int:
        return int(mix64(np.array([value % (1 << 64)], np.uint64))[0])

    def hash_string(string: str) -> int:
        return mix_int(
            sum(
                mix_int(ord(c)) * pow(GOLDEN_GAMMA, i, 1 << 64)
                for i, c in enumerate(string, 1)
            )
        )

    def hash_to_index(value: int) -> int:
        return ((value >> 32) * buckets >> 32) + len(classifier.RESERVED)

    indices = [classifier.END_OF_TEXT]
    previous_hash = 0
    for word in (f" {word.decode()} " for word in text.encode().split()):
        ngrams = [word[i : i + n] for n in (2, 3, 4) for i in range(len(word) - n + 1)]
        indices += [hash_to_index(hash_string(string)) for string in (word, *ngrams)]
        if hash_string(word) == previous_hash:
            indices += [classifier.SAME_WORD_AGAIN] * classifier.REPEAT_WEIGHT
        else:
            indices.append(
                hash_to_index(
                    mix_int(previous_hash * GOLDEN_GAMMA + hash_string(word) + 1)
                )
            )
        previous_hash = hash_string(word)
    return indices


def test_score_matches_reference_softmax_of_mean_embedding(spark):
    sample_normal = np.random.default_rng(0).normal
    model = QualityModel(
        FeatureConfig(1000),
        sample_normal(size=(1002, 4)),
        sample_normal(size=(2, 4)),
        sample_normal(size=2),
    )
    for row in model.score(
        documents(spark, EDGE_CASE_TEXTS).withColumn("score", lit("old"))
    ).collect():
        mean_embedding = model.embeddings[
            reference_feature_indices(row.text or "", 1000)
        ].mean(axis=0)
        exp_logits = np.exp(model.output @ mean_embedding + model.bias)
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum())


def test_word_features_include_char_ngrams_with_boundary_markers():
    ((_, weights),) = FeatureConfig(char_ngrams=(2, 3)).bags(to_string_array(["été"]))
    assert len(weights) == 1 + 4 + 3 + 1 + 1


def test_scores_unseen_and_edge_case_texts(spark):
    docs, labels = make_labelled_docs(spark, 120)
    model = fit_quality_model(docs, labels.where("doc_id < 60"), training=FAST_TRAINING)
    scores = rows_of(model.score(docs.where("doc_id >= 60")), "doc_id", "score")
    assert all((score > 0.5) == (doc_id % 2 == 0) for doc_id, score in scores)

    with_corrupted_tail = generate_words(2000, 1) + [
        word.upper() + "!" for word in generate_words(40_000, 2)
    ]
    edge_case_docs = samples.with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, with_corrupted_tail])
    )
    rows = model.score(edge_case_docs).orderBy("doc_id").collect()
    assert all(0 <= row.score <= 1 for row in rows) and rows[-1].score < 0.3
    assert rows[0].score == rows[1].score == rows[2].score
    samples.assert_clashing_columns_survive(rows)


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark):
    docs, labels = make_labelled_docs(spark, 40)
    invalid_rows = [(0, None), (1, 7), (None, 1), (999, 0)]
    invalid_labels = spark.createDataFrame(invalid_rows, labels.schema.toNullable())
    training = TrainingConfig(max_examples=25, min_steps=100)
    baseline_model = fit_quality_model(docs, labels, training=training)
    noisy_inputs = docs.union(docs).repartition(5), labels.union(invalid_labels).union(
        labels
    )
    np.testing.assert_array_equal(
        fit_quality_model(*noisy_inputs, training=training).embeddings,
        baseline_model.embeddings,
    )


def test_training_sample_respects_max_bytes(spark, monkeypatch):
    sampled_texts = []
    original_bags = FeatureConfig.bags
    monkeypatch.setattr(
        classifier.FeatureConfig,
        "bags",
        lambda self, texts: sampled_texts.extend(texts.to_pylist())
        or original_bags(self, texts),
    )
    fit_quality_model(
        *make_labelled_docs(spark, 40),
        training=TrainingConfig(max_bytes=2000, min_steps=1),
    )
    assert 1500 < sum(len(text.encode()) for text in sampled_texts) <= 2000


def test_scores_are_one_half_without_training_examples(spark):
    model = fit_quality_model(*make_labelled_docs(spark, 0))
    assert rows_of(model.score(documents(spark, ["a", None])), "score") == [(0.5,)] * 2
    assert rows_of(model.score(documents(spark, []))) == []


def test_query_is_accurate_on_held_out_labels(spark, corpus_dir, corpus, corpus_texts):
    rows = queries.quality_scores(spark, corpus_dir).collect()
    true_labels = dict(corpus.sql("SELECT doc_id, quality FROM labels").fetchall())
    assert sorted(row.doc_id for row in rows) == sorted(corpus_texts)
    for row in rows:
        assert row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert np.mean(predictions) == pytest.approx(label, abs=0.1)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs, labels = make_labelled_docs(spark, 30)
    flipped_quality = when(queries.held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    models = []
    for name, variant_labels in (
        ("true", labels),
        ("flipped", labels.withColumn("quality", flipped_quality)),
    ):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        variant_labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        models.append(queries.quality_model(spark, f"{tmp_path}/{name}"))
    np.testing.assert_array_equal(*(model.embeddings for model in models))
