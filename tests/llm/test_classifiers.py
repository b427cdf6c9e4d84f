"""Tests for the toxicity and quality classifiers, covering held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossdock.llm import queries
from crossdock.llm.quality import CalibratedMLP, fit_quality
from crossdock.llm.toxicity import fit_toxicity
from crossdock.llm.training import (
    sample_distinct_training_examples,
    in_fold,
    sigmoid,
    sample_training_examples,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_edge_case_documents,
    generate_text,
    read_table_rows,
    create_df_with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, flag int"
PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
PARAMETRIZE_QUERIES = pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 1, 3, 0.7),
        (queries.quality_scores, "quality", 0, 5, 0.3),
    ],
)


@PARAMETRIZE_QUERIES
def test_accuracy_on_held_out_documents(
    spark, larger_data, query, label, fold, folds, threshold
):
    true_labels = dict(read_table_rows(larger_data, "labels", "doc_id", label))
    rows = collect_sorted_rows(query(spark, larger_data))
    assert len(rows) == len(read_table_rows(larger_data, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % folds == fold
        ) and predicted == (score >= threshold)
    label_pairs = np.array(
        [
            (true_labels[key], predicted)
            for key, held_out, _, predicted in rows
            if held_out and key in true_labels
        ]
    )
    assert np.mean(label_pairs[:, 0] == label_pairs[:, 1]) > 0.97
    assert all(
        np.mean(label_pairs[label_pairs[:, 0] == value, 1] == value) > 0.85
        for value in (0, 1)
    )


@PARAMETRIZE_QUERIES
def test_held_out_labels_do_not_leak_into_scores(
    spark, tiny_data, tmp_path, query, label, fold, folds, threshold
):
    labels = read_table_rows(tiny_data, "labels", "doc_id", label)
    flipped_labels = [
        (doc_id, value ^ (zlib.crc32(str(doc_id).encode()) % folds == fold))
        for doc_id, value in labels
    ]
    frame(spark, f"doc_id long, {label} int", flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = spark.read.parquet(f"{tiny_data}/documents.parquet").withColumns(
        {"lang": F.lit("x"), "source": F.lit("y")}
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, tiny_data)
    )


@PARAMETRIZE_CLASSIFIERS
def test_edge_cases_get_valid_probabilities_and_positives_score_high(spark, fit):
    # "grumpkin" is an insult made up for the test.
    examples = [
        (100 + i, generate_text(i, 30, 50) + " Grumpkin!!" * 9 * (i % 2))
        for i in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples[:150]] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = create_df_with_conflicting_columns(
        spark,
        examples + generate_edge_case_documents(),
        "score",
        "label",
        "flag",
        "features",
        "bits",
    )
    model = fit(
        docs_df,
        create_df_with_conflicting_columns(
            spark, labels, "text", "label", schema=LABEL_SCHEMA
        ),
        "flag",
    )
    scored_rows = collect_sorted_rows(model.score(docs_df), "doc_id", "score")
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[0] == pytest.approx(scores[1])
    assert all(round(scores[doc_id]) == doc_id % 2 for doc_id, _ in examples[150:])


@PARAMETRIZE_CLASSIFIERS
@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, fit, labels, share
):
    docs_df = frame(spark, DOCUMENT_SCHEMA, [(1, "some words"), (2, None)])
    scored_df = fit(docs_df, frame(spark, LABEL_SCHEMA, labels), "flag").score(docs_df)
    assert [
        score for (score,) in collect_sorted_rows(scored_df, "score")
    ] == pytest.approx([share, share])


@PARAMETRIZE_CLASSIFIERS
def test_empty_tables(spark, fit):
    docs_df = frame(spark, DOCUMENT_SCHEMA, [])
    assert (
        collect_sorted_rows(
            fit(docs_df, frame(spark, LABEL_SCHEMA, []), "flag").score(docs_df)
        )
        == []
    )


def test_training_sample_is_bounded_and_has_unique_ids(spark):
    docs_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
    )
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(1, 0), (1, 1), (2, 0), (2, 0), (2, 1), (3, 1), (4, None), (None, 1)],
    )
    assert collect_sorted_rows(
        sample_training_examples(docs_df, labels_df, "flag", 9)
    ) == [(1, True, "a"), (2, False, ""), (3, True, "c")]
    assert sample_training_examples(docs_df, labels_df, "flag", 2).count() == 2


def test_distinct_sample_deduplicates_before_sampling(spark):
    duplicates = [(doc_id, "copy") for doc_id in range(10, 100)]
    docs_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(0, "copy"), (1, "b"), (1, "a"), (2, None), (2, None), (3, ""), *duplicates],
    )
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [
            (1, 1),
            (2, 0),
            (3, 1),
            *((doc_id, int(doc_id < 20)) for doc_id, _ in duplicates),
        ],
    )
    sample_df = sample_distinct_training_examples(docs_df, labels_df, "flag", 4).select(
        "doc_id", "label", "text"
    )
    assert collect_sorted_rows(sample_df) == [
        (1, True, "a"),
        (1, True, "b"),
        (2, True, ""),
        (10, False, "copy"),
    ]
    assert sample_distinct_training_examples(docs_df, labels_df, "flag", 2).count() == 2


def test_duplicate_examples_do_not_affect_toxicity_scores(spark):
    # "grumpkin" is an insult made up for the test.
    rows = [
        (i, generate_text(i, 30, 50) + " grumpkin" * (i % 2), i % 2) for i in range(400)
    ]
    duplicates = [(-i, *rows[201][1:]) for i in range(1, 201)]
    base_df, duplicated_df = (
        frame(spark, f"{DOCUMENT_SCHEMA}, toxic int", data)
        for data in (rows, rows + duplicates)
    )
    assert collect_sorted_rows(
        fit_toxicity(duplicated_df, duplicated_df).score(base_df)
    ) == collect_sorted_rows(fit_toxicity(base_df, base_df).score(base_df))


def test_rare_insult_is_detected_among_thousands_of_more_predictive_ngrams(spark):
    # The toxic texts and the insult "grumpkin" are made up for the test.
    toxic_texts = [f"{generate_text(0, 700, 10**6)} {i}" for i in range(100)]
    texts = toxic_texts + [
        generate_text(i, 30, 50) + " grumpkin" * (i < 40) for i in range(200)
    ]
    labels_df = frame(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 140)) for doc_id in range(300)]
    )
    model = fit_toxicity(
        frame(spark, DOCUMENT_SCHEMA, list(enumerate(texts))), labels_df, "flag"
    )
    unseen_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [
            (0, generate_text(999, 30, 50)),
            (1, generate_text(999, 30, 50) + " grumpkin"),
        ],
    )
    scores = dict(collect_sorted_rows(model.score(unseen_df), "doc_id", "score"))
    assert scores[0] < 0.3 and scores[1] >= queries.TOXIC_FROM
    assert len(model.grams) > 10_000


def test_held_out_recall_when_a_third_of_rows_are_duplicates(spark, larger_data):
    docs_df = spark.read.parquet(f"{larger_data}/documents.parquet").select(
        "doc_id", "text"
    )
    labels_df = spark.read.parquet(f"{larger_data}/labels.parquet").select(
        "doc_id", "toxic"
    )
    # The duplicated text and its label are synthetic.
    duplicates_df = spark.range(-(docs_df.count() // 2), 0).select(
        "id", F.lit(generate_text(0, 400, 10**6))
    )
    all_labels_df = labels_df.union(duplicates_df.select("id", F.lit(1)))
    model = fit_toxicity(
        docs_df.union(duplicates_df), all_labels_df.where(~in_fold(1, 3))
    )
    labeled_scores = np.array(
        collect_sorted_rows(
            model.score(docs_df.join(labels_df.where(in_fold(1, 3)), "doc_id")),
            "toxic",
            "score",
        )
    )
    is_toxic = labeled_scores[:, 0] == 1
    is_flagged = labeled_scores[:, 1] >= queries.TOXIC_FROM
    assert is_flagged[is_toxic].mean() > 0.85 and is_flagged[~is_toxic].mean() < 0.01


def test_mlp_learns_calibrated_probabilities_for_nonlinear_target():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 2))
    true_probs = sigmoid(3 * features[:, 0] * features[:, 1])
    model = CalibratedMLP(features[:5000], rng.random(5000) < true_probs[:5000])
    assert (
        np.abs(model.probabilities(features[5000:]) - true_probs[5000:]).mean() < 0.05
    )


def test_calibration_temperature_is_high_when_mlp_overfits_noise():
    rng = np.random.default_rng(2)
    assert (
        CalibratedMLP(rng.normal(size=(300, 30)), rng.random(300) < 0.5).temperature > 4
    )
