"""Quality scoring with random-indexing word vectors and a two-layer network with calibrated probabilities.

In random indexing (Kanerva et al., 2000) every word has a fixed, sparse, random index vector, and its embedding is the
sum of the index vectors of its context words across the corpus. This takes one pass and needs no labels. Runs of
punctuation and line breaks count as words and case is preserved, because these distinguish low-quality text from prose.
Words with the same shape share one index vector dimension, so what is learned about some symbols generalizes to others.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crossdock.llm.arrays import flatten_bytes, to_list_array, get_row_indices, row_sums
from crossdock.llm.corpus import text_as_bytes
from crossdock.llm.symbols import WORDS_AND_MARKS, WordSequences
from crossdock.llm.tasks import Columns, aggregate_counters, with_arrow_columns
from crossdock.llm.training import (
    MAX_EXAMPLES,
    minimize,
    prior_logit,
    sigmoid,
    sample_training_examples,
)
from crossdock.sources.scratch import scratch_scope

_ALL_BYTES = [bytes([value]) for value in range(256)]
# Words are hashed into a fixed number of buckets, which caps the vectors at 8 MB for any corpus.
WORD_BUCKETS = 1 << 16
EMBEDDING_DIM = 32
# A word's shape is determined by its last byte: lowercase or non-ASCII, uppercase, digit, or punctuation and other.
_NUM_WORD_SHAPES = 4
_BYTE_TO_SHAPE = np.array(
    [
        (b.islower() or not b.isascii(), b.isupper(), b.isdigit(), True).index(True)
        for b in _ALL_BYTES
    ]
)
_INDEX_SIGNS = (1, 1, -1, 1, -1)
_NUM_FEATURES = EMBEDDING_DIM + 2
_HIDDEN_UNITS = 32
_WEIGHT_DECAY = 2e-3
_CALIBRATION_STRIDE = 5


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WordSequences(texts, WORDS_AND_MARKS)
    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
    shapes = _BYTE_TO_SHAPE[vocab_bytes[vocab_offsets[1:] - 1]][words.codes]
    return (words.hashes() * _NUM_WORD_SHAPES % WORD_BUCKETS).view(
        np.int64
    ) + shapes, words.bounds


def build_word_vectors(docs: DataFrame) -> np.ndarray:
    """Build a unit vector per word bucket from each word in `docs` and its two neighbors. Unseen buckets are zero."""
    rng = np.random.default_rng(0)
    index_dims = rng.integers(
        _NUM_WORD_SHAPES,
        EMBEDDING_DIM,
        size=(len(_INDEX_SIGNS), WORD_BUCKETS),
        dtype=np.uint8,
    )
    index_dims[0] = np.arange(WORD_BUCKETS) % _NUM_WORD_SHAPES

    def accumulate_contexts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        buckets, offsets = _hash_words_to_buckets(batch["text"])
        bigram_starts = np.flatnonzero(np.diff(get_row_indices(np.diff(offsets))) == 0)
        left = buckets[bigram_starts]
        right = buckets[bigram_starts + 1]
        table_offsets = np.concatenate([buckets, left, right]) * EMBEDDING_DIM
        contexts = np.concatenate([buckets, right, left])
        for dims, sign in zip(index_dims, _INDEX_SIGNS):
            np.add.at(table.ravel(), table_offsets + dims[contexts], sign)

    sums = aggregate_counters(
        docs.select(text_as_bytes(docs)),
        accumulate_contexts,
        (WORD_BUCKETS, EMBEDDING_DIM),
    )
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def _compute_pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, the norm of that mean, and the mean cosine similarity of adjacent words.

    The cosine similarity is a signal for repetition.
    """
    buckets, offsets = _hash_words_to_buckets(texts)
    embeddings = np.take(vectors, buckets, axis=0)
    similarities = np.zeros(len(buckets) + 1, np.float32)
    similarities[1:-1] = np.einsum("ij,ij->i", embeddings[1:], embeddings[:-1])
    similarities[offsets] = 0
    sizes = np.maximum(np.diff(offsets), 1)
    means = row_sums(embeddings, offsets) / sizes[:, None]
    return np.column_stack(
        [
            means,
            np.linalg.norm(means, axis=1),
            row_sums(similarities[:-1], offsets) / sizes,
        ]
    )


class CalibratedMLP:
    """A two-layer perceptron calibrated with temperature scaling (Guo et al., 2017).

    One fifth of each class is held out from training to choose the temperature. Unless both classes have examples,
    the network predicts the smoothed fraction of positive labels.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray) -> None:
        rng = np.random.default_rng(0)
        self.center = 0.0
        self.spread = 1.0
        self.temperature = 1.0
        self.hidden_weights = rng.normal(
            0, features.shape[1] ** -0.5, (features.shape[1], _HIDDEN_UNITS)
        )
        self.hidden_bias = np.zeros(_HIDDEN_UNITS)
        self.weights = np.zeros(_HIDDEN_UNITS)
        self.bias = np.array([prior_logit(labels)])
        if labels.any() and not labels.all():
            self.center = features.mean(axis=0)
            self.spread = features.std(axis=0).mean() + 1e-6
            is_held_out = np.zeros(len(labels), bool)
            for class_indices in (np.flatnonzero(labels), np.flatnonzero(~labels)):
                is_held_out[
                    class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
                ] = True
            self._fit(features[~is_held_out], labels[~is_held_out])
            if is_held_out.any():
                self._calibrate(features[is_held_out], labels[is_held_out])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._layers(features)[-1] / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.center) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.weights + self.bias

    def _fit(self, features: np.ndarray, labels: np.ndarray) -> None:
        def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
            inputs, hidden, logits = self._layers(features[batch])
            errors = (sigmoid(logits) - labels[batch]) / len(batch)
            hidden_errors = np.outer(errors, self.weights) * (hidden > 0)
            return [
                inputs.T @ hidden_errors + _WEIGHT_DECAY * self.hidden_weights,
                hidden_errors.sum(axis=0),
                errors @ hidden + _WEIGHT_DECAY * self.weights,
                errors.sum(),
            ]

        minimize(
            [self.hidden_weights, self.hidden_bias, self.weights, self.bias],
            compute_gradients,
            len(labels),
        )

    def _calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        # Platt's smoothed targets prevent a few perfectly separated examples from driving the temperature to 0.
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        temperatures = np.geomspace(1 / 8, 8, 97)
        logits = self._layers(features)[-1] / temperatures[:, None]
        self.temperature = float(
            temperatures[
                (np.logaddexp(0, logits) - targets * logits).sum(axis=1).argmin()
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: CalibratedMLP

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of good quality. A text that is null or has no words pools to a zero vector."""

        def score_batch(texts: pa.Array) -> Columns:
            return [
                self.network.probabilities(
                    _compute_pooled_features(texts, self.vectors)
                )
            ]

        return with_arrow_columns(
            docs, score_batch, [text_as_bytes(docs)], "score double"
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Learn word vectors from all `docs`, then train the network on up to `max_examples` with a `label` in `labels`.

    See `sample_training_examples` for edge cases. Only the examples' pooled features are collected to the driver.
    """
    vectors = build_word_vectors(docs)

    def extract_features(texts: pa.Array) -> Columns:
        return [
            to_list_array(
                _compute_pooled_features(texts, vectors).ravel(),
                _NUM_FEATURES * np.arange(len(texts) + 1),
            )
        ]

    with scratch_scope():
        examples = sample_training_examples(docs, labels, label, max_examples)
        features_df = with_arrow_columns(
            examples,
            extract_features,
            [text_as_bytes(examples)],
            "features array<double>",
        )
        table = features_df.drop("text").toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return QualityModel(vectors, CalibratedMLP(features, table["label"].to_numpy()))
