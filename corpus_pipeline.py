"""Build training sequences from raw documents: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the data directory containing `documents`, `labels`
and `benchmark`. All stages but the last preserve the input columns. Empty tables and edge-case rows are handled as
documented by each stage's operator; documents that a stage does not flag pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.llm.corpus import read_table
from crossdock.llm.decontamination import decontaminate
from crossdock.llm.jaccard import drop_near_duplicates
from crossdock.llm.queries import GOOD_FROM, sample_piece_sequences, quality_model
from crossdock.llm.suffix_trees import remove_repeated_passages
from crossdock.sources.scratch import materialize


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the input columns in a `row` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_rows(packed_df: DataFrame, text_col: str) -> DataFrame:
    """Restore the original rows with `text_col` as their text, recomputing `n_chars` where the text changed."""
    row = F.col("row").withField("text", F.col(text_col))
    if "n_chars" in packed_df.schema["row"].dataType.names:
        text_changed = F.col(text_col) != F.col("text")
        row = row.withField(
            "n_chars",
            F.when(text_changed, F.length(text_col)).otherwise(F.col("row.n_chars")),
        )
    return packed_df.select(row.alias("row")).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All documents are kept if there are no training labels."""
    scored_df = quality_model(spark, sf_dir).score(_pack_rows(docs))
    return _unpack_rows(scored_df.where(F.col("score") >= GOOD_FROM), "text")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% Jaccard similarity on 5-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document. Drop documents that lose all their words."""
    deduped_df = remove_repeated_passages(_pack_rows(docs))
    return _unpack_rows(
        deduped_df.where(
            (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
        ),
        "kept_text",
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark text, and remove matching spans of 13 or more words from the rest."""
    flagged_df = decontaminate(_pack_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return _unpack_rows(flagged_df.where(~F.col("contaminated")), "kept_text")


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its `doc_id`, `piece_ids`, `n_pieces` and a `lossless` flag."""
    return sample_piece_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("sentencepiece_encoding", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared checkpoint directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
