"""A quality classifier based on averaged subword embeddings (Joulin et al. 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from lumatile.llm import arrays
from lumatile.llm.batches import add_columns, text_of
from lumatile.llm.words import Words, to_code_points
from lumatile.operators.staging import checkpoint, stage

# These two features have reserved embedding rows, ahead of the hashed features.
END_OF_TEXT, SAME_WORD_AGAIN = RESERVED = range(2)
# Upweight the repeated-word feature so that the word's own n-grams do not dominate it.
REPEAT_WEIGHT = 8
# Smoothing term: a feature's step size is inversely proportional to its mean frequency plus this.
RARE_FEATURE_FRACTION = 1e-4
# Number of examples per feature extraction batch, which keeps intermediate arrays small.
MINIBATCH_SIZE = 64


@dataclass(frozen=True)
class FeatureConfig:
    """Text feature extraction: words, character n-grams, word bigrams and an end-of-text marker."""

    buckets: int = 1 << 18
    char_ngrams: tuple[int, ...] = (2, 3, 4)

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct feature ids of each text and their relative frequencies."""
        text_offsets, word_ids, bigrams, subwords, vocab_offsets = self._extract(texts)
        for start, end in pairwise(text_offsets):
            words = word_ids[start:end]
            indices = arrays.concat_ranges(
                vocab_offsets[words], vocab_offsets[words + 1] - vocab_offsets[words]
            )
            all_features = np.concatenate(
                [subwords[indices], bigrams[start:end], np.int32([END_OF_TEXT])]
            )
            feature_ids, counts = np.unique(all_features, return_counts=True)
            counts[feature_ids == SAME_WORD_AGAIN] *= REPEAT_WEIGHT
            yield feature_ids, (counts / counts.sum()).astype(np.float32)

    def means(self, texts: pa.Array, values: np.ndarray) -> np.ndarray:
        """Average per-feature `values` over each text, summing each distinct word only once."""
        text_offsets, word_ids, bigrams, subwords, vocab_offsets = self._extract(texts)
        word_sums = arrays.sums(values.take(subwords), vocab_offsets).take(word_ids)
        weights = np.where(bigrams == SAME_WORD_AGAIN, REPEAT_WEIGHT, 1)
        totals = (
            arrays.sums(word_sums + weights * values.take(bigrams), text_offsets)
            + values[END_OF_TEXT]
        )
        return totals / (
            arrays.sums(np.diff(vocab_offsets).take(word_ids) + weights, text_offsets)
            + 1
        )

    def _extract(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = Words(texts)
        vocabulary, word_ids = words.vocabulary()
        code_points, offsets = to_code_points(vocabulary)
        # Mark word boundaries with a space, shared between adjacent vocabulary entries.
        padded = np.insert(code_points, offsets, ord(" ")).astype(np.uint64)
        rolling_hash = arrays.RollingHash(arrays.mix64(padded))
        starts = offsets[:-1] + np.arange(len(vocabulary))
        lengths = np.diff(offsets) + 2
        word_hashes = rolling_hash.of(starts, lengths)

        ngram_counts = [np.maximum(lengths - n + 1, 0) for n in self.char_ngrams]
        vocab_offsets = arrays.lengths_to_offsets(
            sum(ngram_counts, np.ones_like(lengths))
        )
        subwords = np.empty(vocab_offsets[-1], np.int32)
        subwords[vocab_offsets[:-1]] = self._row(word_hashes)
        write_offsets = vocab_offsets[:-1] + 1
        for n, count in zip(self.char_ngrams, ngram_counts):
            ngrams = rolling_hash.of(arrays.concat_ranges(starts, count), n)
            subwords[arrays.concat_ranges(write_offsets, count)] = self._row(ngrams)
            write_offsets = write_offsets + count

        current = word_hashes.take(word_ids)
        previous = np.roll(current, 1)
        previous[words.offsets[:-1][words.counts > 0]] = 0
        bigrams = self._row(
            arrays.mix64(previous * np.uint64(arrays.GOLDEN_GAMMA) + current + 1)
        )
        bigrams[previous == current] = SAME_WORD_AGAIN
        return words.offsets, word_ids, bigrams, subwords, vocab_offsets

    def _row(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.buckets) >> 32).astype(np.int32) + len(
            RESERVED
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `max_examples` texts and `max_bytes` in total.

    Examples are sampled by a hash of their ids and are never truncated. For small samples,
    training continues beyond `epochs` until at least `min_steps` steps have run.
    """

    max_examples: int = 5000
    max_bytes: int = 32 << 20
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 6000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Feature embeddings and a softmax layer that maps their mean to the labels 0 and 1."""

    features: FeatureConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a `score` column with the probability of label 1, which depends only on the text.

        Null or empty text is scored on the end-of-text feature alone, and identical texts get
        identical scores. Text is never truncated. An existing `score` column is replaced, and empty
        input returns no rows.
        """
        # The layer is linear, so each feature's contribution to the log odds reduces to a scalar.
        coefficients = self.embeddings.astype(np.float64) @ (
            self.output[1] - self.output[0]
        )
        features = self.features
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> list[np.ndarray]:
            return [
                np.exp(-np.logaddexp(0, -features.means(texts, coefficients) - bias))
            ]

        return add_columns(docs, predict_proba, "score double", text_of(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train a model by stochastic gradient descent on a bounded sample of the labelled documents.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored, and rows
    are deduplicated. With no training examples, every score is 0.5. The model is independent of
    row order and partitioning.
    """
    examples = _sample_training_data(docs, labels, training, id, text, label)
    batches = examples.to_batches(MINIBATCH_SIZE)
    bags = [bag for batch in batches for bag in features.bags(batch["text"])]
    targets = np.eye(2, dtype=np.float32)[examples["label"].to_numpy()]

    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros(
        (len(RESERVED) + features.buckets, training.dimensions), np.float32
    )
    output = rng.standard_normal((2, training.dimensions), np.float32)
    output /= np.linalg.norm(output, axis=1, keepdims=True)
    bias = np.zeros(2, np.float32)
    step_sizes = _compute_step_sizes(bags, len(embeddings))

    epochs = max(training.epochs, ceil(training.min_steps / len(bags))) if bags else 0
    order = [index for _ in range(epochs) for index in rng.permutation(len(bags))]
    for step, index in enumerate(order):
        feature_ids, freqs = bags[index]
        vectors = embeddings.take(feature_ids, axis=0)
        mean = freqs @ vectors
        logits = output @ mean + bias
        error = targets[index] - np.exp(logits - np.logaddexp(*logits))
        error *= training.learning_rate * (1 - step / len(order))
        embeddings[feature_ids] = vectors + np.outer(
            freqs * step_sizes.take(feature_ids), error @ output
        )
        output += np.outer(error, mean) / (1 + mean @ mean)
        bias += error
    return QualityModel(features, embeddings, output, bias)


def _compute_step_sizes(bags: list[tuple], n_features: int) -> np.ndarray:
    """Compute step sizes that offset how averaging shrinks gradients, especially of rare features."""
    mean_freqs = np.zeros(n_features, np.float32)
    for feature_ids, freqs in bags:
        mean_freqs[feature_ids] += freqs / len(bags)
    step_sizes = 1 / (mean_freqs + RARE_FEATURE_FRACTION)
    return step_sizes / float(
        np.median(
            [freqs**2 @ step_sizes[feature_ids] for feature_ids, freqs in bags] or [1]
        )
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig,
    id: str,
    text: str,
    label: str,
) -> pa.Table:
    texts = docs.select(id, text_of(text)).toDF("id", "text")
    doc_labels = labels.select(id, col(label).try_cast("double")).toDF("id", "label")
    doc_labels = (
        doc_labels.where("label IN (0, 1)")
        .join(texts.select("id"), "id", "left_semi")
        .distinct()
    )
    doc_labels = doc_labels.selectExpr(
        "id", "int(label) AS label", f"xxhash64(id, {training.seed}) AS draw"
    )
    sampled_labels = stage(
        doc_labels.orderBy("draw", "label").limit(training.max_examples)
    )

    # Collect sizes first so that no more than `max_bytes` of text is sent to the driver.
    sample_key = xxhash64("draw", "label", "text")
    text_size = octet_length("text")
    examples = texts.join(sampled_labels.side(), "id").withColumn("draw", sample_key)
    examples = checkpoint(examples.where(text_size <= training.max_bytes).distinct())
    sizes = (
        examples.select("draw", text_size)
        .orderBy("draw")
        .limit(training.max_examples)
        .collect()
    )
    running_totals = accumulate(n_bytes for _, n_bytes in sizes)
    keys_within_budget = [
        row.draw
        for row, total in zip(sizes, running_totals)
        if total <= training.max_bytes
    ]
    sample = examples.where(col("draw") <= max(keys_within_budget, default=None))
    return sample.select("draw", "label", "text").toArrow().sort_by("draw")
