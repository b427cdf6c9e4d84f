"""Queries that run the text operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.llm.corpus import read_table, text_as_bytes, get_tokenizer_path
from crossdock.llm.decontamination import decontaminate
from crossdock.llm.jaccard import jaccard_groups
from crossdock.llm.pieces import encode_pieces
from crossdock.llm.quality import QualityModel, fit_quality
from crossdock.llm.suffix_arrays import remove_repeated_bytes
from crossdock.llm.suffix_trees import remove_repeated_passages
from crossdock.llm.token_counts import count_tokens
from crossdock.llm.toxicity import fit_toxicity
from crossdock.llm.training import in_fold

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOXIC_FROM, GOOD_FROM = 0.7, 0.3
# (held-out fold, number of folds) for each classifier.
_TOXICITY_HELD_OUT = (1, 3)
_QUALITY_HELD_OUT = (0, 5)


def _select_predictions(
    scored_df: DataFrame, held_out: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        in_fold(*held_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.where(~in_fold(*_TOXICITY_HELD_OUT)))
    return _select_predictions(model.score(docs), _TOXICITY_HELD_OUT, TOXIC_FROM)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the documents and labels in `data_dir`."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality(docs, labels.where(~in_fold(*_QUALITY_HELD_OUT)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored_df = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _select_predictions(scored_df, _QUALITY_HELD_OUT, GOOD_FROM)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `limit` tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    n_bytes = F.length(text_as_bytes(counts_df)).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a hash of each remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"\s+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier, returning byte counts and a hash of each remaining text."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sample_piece_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a sampled segmentation of each document, its length, and whether it decodes to the original text."""
    encoded_df = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "lossless",
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `sample_piece_sequences` on all documents in `data_dir`."""
    return sample_piece_sequences(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
