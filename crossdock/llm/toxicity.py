"""Toxicity scoring with a linear model over character n-grams scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss. Features are binary n-gram
indicators rather than frequencies, so an insult carries the same weight regardless of text length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.llm.arrays import (
    sizes_to_offsets,
    to_code_points,
    gram_hashes,
    to_list_array,
    get_row_indices,
    python_values,
    concat_ranges,
    row_sums,
    sorted_distinct,
)
from crossdock.llm.corpus import text_as_string
from crossdock.llm.symbols import ALPHANUMERIC, WordSequences
from crossdock.llm.tasks import Columns, split_batches, map_batches, with_arrow_columns
from crossdock.llm.training import (
    MAX_EXAMPLES,
    sample_distinct_training_examples,
    minimize,
    prior_logit,
    sigmoid,
)
from crossdock.sources.scratch import materialize, scratch_scope

NGRAM_LENGTHS = range(3, 9)
_WEIGHT_DECAY = 5e-4


def _extract_ngrams(
    texts: pa.Array, vocab: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray, pd.Index]:
    """Return the distinct (row index, n-gram id) pairs as two arrays, along with the vocabulary of n-gram hashes.

    N-grams not in `vocab` are dropped; by default it is built from `texts`. N-grams are extracted from lowercased
    words padded with a space on each side, once per distinct word in the batch.
    """
    words = WordSequences(pc.utf8_lower(texts), ALPHANUMERIC)
    code_points, bounds = to_code_points(
        [f" {word} " for word in python_values(words.vocabulary.cast(pa.string()))]
    )
    counts_by_length = [
        np.maximum(np.diff(bounds) - length + 1, 0) for length in NGRAM_LENGTHS
    ]
    word_ids = np.concatenate([get_row_indices(counts) for counts in counts_by_length])
    hashes = np.concatenate(
        [
            gram_hashes(code_points, n)[concat_ranges(bounds[:-1], counts)]
            for n, counts in zip(NGRAM_LENGTHS, counts_by_length)
        ]
    )
    hashes = hashes.view(np.int64)
    ngram_ids, vocab = (
        pd.Index(hashes).factorize()
        if vocab is None
        else (vocab.get_indexer(hashes), vocab)
    )
    word_ids = word_ids[ngram_ids >= 0]
    ngram_ids = ngram_ids[ngram_ids >= 0]

    ngrams_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    sizes = ngrams_per_word[words.codes]
    occurrences = ngram_ids[np.argsort(word_ids, kind="stable")][
        concat_ranges(sizes_to_offsets(ngrams_per_word)[words.codes], sizes)
    ]
    pairs = sorted_distinct(
        np.repeat(get_row_indices(np.diff(words.bounds)), sizes) << 32 | occurrences
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, vocab


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: the selected n-gram hashes with their log-count ratios and weights."""

    grams: pd.Index
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the text is toxic. Null or empty text is scored from the bias alone."""
        coefficients = self.ratios * self.weights

        def score_batch(texts: pa.Array) -> Columns:
            row_idx, ngram_ids, _ = _extract_ngrams(texts, self.grams)
            return [
                sigmoid(
                    self.bias
                    + np.bincount(row_idx, coefficients[ngram_ids], len(texts))
                )
            ]

        return with_arrow_columns(
            docs, score_batch, [text_as_string(docs)], "score double"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on at most `max_examples` distinct texts with a `label` in `labels`; see `sample_distinct_training_examples`.

    N-grams are counted and tested for significance on the executors, and every one that passes becomes a feature.
    Training collects each example's feature indices to the driver rather than its text.
    If no n-gram is significant, e.g. when there are none, every text is scored with the smoothed toxic class prior.
    """
    with scratch_scope():
        examples = sample_distinct_training_examples(docs, labels, label, max_examples)
        selected_ngrams = _select_significant_ngrams(examples).toArrow().sort_by("gram")
        vocab = pd.Index(selected_ngrams["gram"].to_numpy())
        ratios = selected_ngrams["ratio"].to_numpy().astype(np.float32)
        features, targets = _collect_ngram_features(examples, vocab)
    weights = np.zeros_like(ratios)
    bias = np.array([prior_logit(targets)])

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        rows = [features[i] for i in batch]
        ngram_ids = np.concatenate(rows, dtype=np.intp)
        sizes = [len(row) for row in rows]
        logits = row_sums((ratios * weights)[ngram_ids], sizes_to_offsets(sizes)) + bias
        errors = (sigmoid(logits) - targets[batch]) / len(batch)
        ngram_errors = np.bincount(ngram_ids, np.repeat(errors, sizes), len(vocab))
        return [ngram_errors * ratios + _WEIGHT_DECAY * weights, errors.sum()]

    if len(vocab):
        minimize([weights, bias], compute_gradients, len(targets))
    return ToxicityModel(vocab, ratios, weights, float(bias[0]))


def _select_significant_ngrams(examples: DataFrame) -> DataFrame:
    """Return the n-grams associated with the label according to a G-test, with their log-count `ratio`.

    The significance threshold grows with the number of n-grams to correct for multiple comparisons.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            row_idx, ngram_ids, vocab = _extract_ngrams(batch["text"])
            is_toxic = python_values(batch["label"])[row_idx]
            yield vocab.to_numpy(), *(
                np.bincount(ngram_ids[mask], minlength=len(vocab))
                for mask in (is_toxic, ~is_toxic)
            )

    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    aggregated_df = (
        map_batches(examples, count_ngrams, "gram long, toxic long, clean long")
        .groupBy("gram")
        .agg(*sum_exprs)
    )
    counts_df = materialize(aggregated_df)
    vocab_size, toxic_total, clean_total = (
        counts_df.agg(F.count("*"), *sum_exprs).fillna(0).first()
    )
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("label")).first()

    toxic = F.col("toxic")
    clean = F.col("clean")
    n_clean = n_examples - n_toxic
    n_present = toxic + clean
    n_absent = n_examples - toxic - clean
    cells = [(toxic, n_present * n_toxic), (clean, n_present * n_clean)]
    cells += [
        (n_toxic - toxic, n_absent * n_toxic),
        (n_clean - clean, n_absent * n_clean),
    ]
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed * n_examples / margins)
        ).otherwise(0)
        for observed, margins in cells
    )
    ratio = F.log((toxic + 1) / (toxic_total + 1) * (clean_total + 1) / (clean + 1))
    significant_df = counts_df.where(
        log_likelihood_ratio > 0.6 * math.log(vocab_size + 1)
    )
    return significant_df.select("gram", ratio.alias("ratio"))


def _collect_ngram_features(
    examples: DataFrame, vocab: pd.Index
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each example's n-gram indices into `vocab` and its label, ordered by `text_key`."""

    def featurize(texts: pa.Array) -> Columns:
        row_idx, ngram_ids, _ = _extract_ngrams(texts, vocab)
        return [
            to_list_array(
                ngram_ids.astype(np.int32),
                sizes_to_offsets(np.bincount(row_idx, minlength=len(texts))),
            )
        ]

    table = (
        with_arrow_columns(
            examples, featurize, [examples["text"]], "numbers array<int>"
        )
        .drop("text")
        .toArrow()
    )
    # Reorder zero-copy views of the rows, since sorting the table would double its memory use.
    order = np.argsort(table["text_key"].to_numpy())
    features = [row.values.to_numpy() for row in table["numbers"]]
    return [features[i] for i in order], table["label"].to_numpy()[order]
