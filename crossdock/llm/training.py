"""Shared training utilities for the text classifiers: fold assignment, bounded sampling and the optimizer."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.llm.corpus import text_key, text_as_string
from crossdock.sources.scratch import materialize

MAX_EXAMPLES = 20_000
_BATCH_SIZE = 256


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `n_folds` equals `fold`. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` documents by id hash, returning `doc_id`, `text` and a boolean `label`.

    Null ids and labels are dropped. Each id is deduplicated to its majority label (true on a tie) and minimum text.
    """
    sampled_labels = (
        _deduplicate_labels(labels, label_col)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", text_as_string(docs)).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def sample_distinct_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Like `sample_training_examples`, but deduplicate and sample by the text hash `text_key`.

    Each text gets the minimum of its labeled ids and their majority label (true on a tie). Deduplication runs before
    sampling, so duplicate texts are not overweighted and do not displace other texts.
    """
    keyed_docs = docs.select(
        "doc_id", text_key(docs).alias("text_key"), text_as_string(docs)
    )
    sampled_labels = (
        keyed_docs.drop("text")
        .join(_deduplicate_labels(labels, label_col), "doc_id")
        .distinct()
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), _majority_label("label"))
        .orderBy("text_key")
        .limit(max_examples)
    )
    examples = keyed_docs.join(F.broadcast(sampled_labels), ["doc_id", "text_key"])
    return materialize(
        examples.groupBy("doc_id", "text_key", "label").agg(F.min("text").alias("text"))
    )


def _deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    return (
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(_majority_label(label_col))
    )


def _majority_label(label_col: str) -> Column:
    return (F.avg(F.col(label_col).cast("double")) >= 0.5).alias("label")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    n_examples: int,
    n_steps: int = 1500,
    learning_rate: float = 0.02,
) -> None:
    """Fit `parameters` in place with Adam and linear learning rate decay to 0. `gradient_fn` takes example indices."""
    rng = np.random.default_rng(0)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.choice(n_examples, min(n_examples, _BATCH_SIZE), replace=False)
        for param, gradient, m, v in zip(
            parameters, gradient_fn(batch), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            param -= learning_rate * (1 - step / n_steps) * update
