"""Tests for the corpus pipeline, both per stage on hand-crafted inputs and end to end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crossdock.llm.pieces import decode_pieces
from crossdock.llm.queries import PIECE_MODEL
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_edge_case_documents,
    generate_text,
    read_table_rows,
    get_tokenizer_path,
    create_df_with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

STAGES = [stage for _, stage in corpus_pipeline.STAGES]


def run_stage(stage, spark, data_dir, texts):
    docs_df = frame(spark, DOCUMENT_SCHEMA, list(enumerate(texts))).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    rows = collect_sorted_rows(stage(spark, docs_df, data_dir))
    assert all(n_chars == len(text) for _, text, n_chars in rows)
    return {doc_id: text for doc_id, text, _ in rows}


def test_filters_out_low_quality_documents(spark, sample_data):
    quality_labels = dict(read_table_rows(sample_data, "labels", "doc_id", "quality"))
    high_quality_text = next(
        text
        for doc_id, text in read_table_rows(sample_data, "documents", "doc_id", "text")
        if quality_labels.get(doc_id)
    )
    low_quality_text = "%%% ".join(high_quality_text.split())
    assert run_stage(
        corpus_pipeline.keep_good_quality,
        spark,
        sample_data,
        [high_quality_text, low_quality_text],
    ) == {0: high_quality_text}


def test_keeps_one_document_per_near_duplicate_group(spark, tiny_data):
    texts = [
        generate_text(1, 200),
        generate_text(2, 200),
        generate_text(1, 200),
        f"{generate_text(1, 195)} new end",
        generate_text(1, 120),
    ]
    assert run_stage(corpus_pipeline.keep_one_per_group, spark, tiny_data, texts) == {
        doc_id: texts[doc_id] for doc_id in (0, 1, 4)
    }


def test_removes_duplicate_passages(spark, tiny_data):
    texts = [
        generate_text(1, 60),
        f"before\n{generate_text(1, 50)} after",
        generate_text(1, 55),
        f" {generate_text(1, 49)}\n",
        "",
    ]
    actual = run_stage(corpus_pipeline.cut_repeated_passages, spark, tiny_data, texts)
    assert actual == {0: texts[0], 1: "before\nafter", 3: texts[3], 4: ""}


def test_removes_benchmark_text(spark, tiny_data):
    (benchmark_text,) = max(
        read_table_rows(tiny_data, "benchmark", "text"), key=lambda row: len(row[0])
    )
    texts = [
        generate_text(1, 50),
        f"{generate_text(2, 50)} {benchmark_text}",
        f"{benchmark_text} {generate_text(3, 5000)}",
    ]
    assert run_stage(
        corpus_pipeline.remove_benchmark_text, spark, tiny_data, texts
    ) == {0: texts[0], 2: generate_text(3, 5000)}


@pytest.mark.parametrize("stage", STAGES[:-1])
def test_stage_preserves_input_columns_and_handles_empty_input(spark, tiny_data, stage):
    conflicting_columns = (
        "row",
        "score",
        "n_words",
        "kept_text",
        "contaminated",
        "component_id",
    )
    docs_df = create_df_with_conflicting_columns(
        spark, generate_edge_case_documents(), *conflicting_columns
    )
    result_df = stage(spark, docs_df, tiny_data)
    assert result_df.dtypes == docs_df.dtypes and set(
        collect_sorted_rows(result_df, *conflicting_columns)
    ) <= {("extra",) * len(conflicting_columns)}
    assert stage(spark, docs_df.limit(0), tiny_data).count() == 0


def test_end_to_end_pipeline_leaves_most_documents_unchanged(spark, tiny_data):
    input_texts = dict(read_table_rows(tiny_data, "documents", "doc_id", "text"))
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, tiny_data), get_tokenizer_path(PIECE_MODEL)
    )
    output_texts = dict(
        collect_sorted_rows(decoded_df.where("lossless"), "doc_id", "decoded_text")
    )
    assert (
        len(set(output_texts.values()))
        == len(output_texts)
        == decoded_df.count()
        < len(set(input_texts.values()))
    )
    assert sum(
        text == input_texts[doc_id] for doc_id, text in output_texts.items()
    ) > 0.7 * len(input_texts)
