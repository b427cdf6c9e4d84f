"""Detect duplicate receipts, which would otherwise be transferred twice."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.operators.joins import lookup_join
from crossdock.operators.receipts import LINE_KEY
from crossdock.sources.scratch import (
    materialize,
    materialize_with_summary,
    materialize_if_large,
)

_CONTENT_COLUMNS = ("item_code", "quantity", "warehouse_code")
_BUCKET_KEY = ("created_date", "line_count", "fingerprint")


def find_duplicate_receipts(
    receipts: DataFrame, lines: DataFrame, line_hash: Column | None = None
) -> DataFrame:
    """Return receipts with two or more lines that duplicate an earlier same-day receipt, with its `original_id`.

    Line comparison is order-independent and null-safe. An additive fingerprint of `line_hash` buckets the
    candidates without collecting each receipt's lines. Each candidate is then compared line by line with only
    the first receipt in its bucket. Mismatches are re-bucketed in the next iteration, so hash collisions
    increase runtime but never change the result.
    """
    line_hash = F.xxhash64(*_CONTENT_COLUMNS) if line_hash is None else line_hash
    fingerprint = F.struct(F.bit_xor(line_hash), F.sum(F.shiftright(line_hash, 44)))
    fingerprints = lines.groupBy("receipt_id").agg(
        F.count("*").alias("line_count"), fingerprint.alias("fingerprint")
    )
    candidates = fingerprints.where(F.col("line_count") > 1).join(
        receipts, "receipt_id"
    )

    iteration_results = []
    while True:
        candidate_pairs = _add_bucket_min_id(
            candidates.select("receipt_id", *_BUCKET_KEY)
        )
        compared, mismatch_count = materialize_with_summary(
            _compare(candidate_pairs, lines), F.count_if("differs")
        )
        iteration_results.append(compared)
        if not mismatch_count:
            break
        candidates = compared.where("differs")
    duplicates = reduce(DataFrame.union, iteration_results).where(~F.col("differs"))
    return duplicates.select("receipt_id", "original_id", "created_date", "line_count")


def _add_bucket_min_id(candidates: DataFrame) -> DataFrame:
    """Keep the candidates in buckets with multiple receipts and add the bucket's minimum id as `original_id`."""
    candidates = materialize_if_large(candidates)
    buckets = candidates.groupBy(*_BUCKET_KEY).agg(
        F.min("receipt_id").alias("original_id"), F.count("*").alias("members")
    )
    shared_buckets = buckets.where(F.col("members") > 1).drop("members")
    return materialize(
        lookup_join(
            candidates,
            shared_buckets,
            _BUCKET_KEY,
            spread=["receipt_id"],
            hot_in=candidates,
        )
    )


def _compare(candidate_pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the non-original rows of `candidate_pairs`, with `differs` set if their lines do not match the original's."""
    candidate_lines = lookup_join(
        lines, candidate_pairs, ["receipt_id"], spread=LINE_KEY, hot_in=lines
    )
    content_counts = materialize_if_large(
        candidate_lines.groupBy(
            "original_id", "receipt_id", F.struct(*_CONTENT_COLUMNS).alias("content")
        ).count()
    )
    is_original = F.col("receipt_id") == F.col("original_id")
    # Line counts are equal, so the receipts match if each candidate line occurs equally often in the original.
    join_keys = ["original_id", "content", "count"]
    original_counts = content_counts.where(is_original).select(join_keys)
    unmatched = lookup_join(
        content_counts.where(~is_original),
        original_counts,
        join_keys,
        "left_anti",
        hot_in=content_counts,
    )
    mismatched_receipts = unmatched.select(
        "receipt_id", F.lit(True).alias("differs")
    ).distinct()
    return (
        candidate_pairs.where(~is_original)
        .join(mismatched_receipts, "receipt_id", "left")
        .fillna({"differs": False})
    )
