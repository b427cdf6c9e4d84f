"""Text table readers, and the column expressions and join helpers that operators use to read and identify documents."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_ID_RANK = 2**63 - 1
BITMAP_WORDS = 1 << 19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_as_bytes(df: DataFrame) -> Column:
    """Return the raw bytes of `text`, treating null as empty."""
    return F.coalesce(df["text"], F.lit("")).cast("binary").alias("text")


def text_as_string(df: DataFrame, column: str = "text") -> Column:
    """Return `column` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(df[column], F.lit(""))).alias(column)


def doc_rank(docs: DataFrame) -> Column:
    """Return the sort key that orders duplicates: `doc_id`, with nulls last."""
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(NULL_ID_RANK))


def text_key(docs: DataFrame) -> Column:
    """Return a hash of the text, which distinguishes rows with the same `doc_id` but different text."""
    return F.xxhash64(text_as_bytes(docs))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_rank`, `text_key` and binary `text`, so no input column can collide with an operator's own."""
    return docs.select(
        doc_rank(docs).alias("doc_rank"),
        text_key(docs).alias("text_key"),
        text_as_bytes(docs),
    )


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Return the condition that joins results derived from `select_keyed_texts` back to their documents."""
    return (doc_rank(docs) == results["doc_rank"]) & (
        text_key(docs) == results["text_key"]
    )


def split_by_bloom_filter(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    n_words: int = BITMAP_WORDS,
    *,
    column: str = "doc_rank",
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `lookup_df[column]`, and the rest, which a join need not shuffle.

    The keys are hashed into a bitmap that is broadcast as at most `n_words` rows of 64 bits. As it fills up, the first
    result contains more false positives, but a row that matches `lookup_df` never ends up in the second.
    """

    def locate_bit(value: Column) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(value), F.lit(64 * n_words))
        return F.shiftright(slot, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")
        )

    word, bit = locate_bit(lookup_df[column])
    bitmap = lookup_df.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    word, bit = locate_bit(key)
    is_set = (word == bitmap["word"]) & (bit.bitwiseAND(bitmap["bits"]) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi"), df.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join with a materialized table that matches few rows of `df`, dropping most others before the shuffle."""
    candidates, _ = split_by_bloom_filter(df, df[on[0]], lookup_df, column=on[0])
    return candidates.join(lookup_df, list(on))
