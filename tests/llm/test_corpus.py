"""Tests for the Bloom filter that excludes documents with no matches from a join."""

import pytest

from crossdock.llm.corpus import (
    BITMAP_WORDS,
    NULL_ID_RANK,
    doc_rank,
    bloom_filter_join,
    split_by_bloom_filter,
)
from tests.llm.corpora import sort_rows, create_df_with_conflicting_columns
from tests.support import frame, collect_sorted_rows


@pytest.mark.parametrize("words", [1, BITMAP_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words):
    rows = [(doc_id, "text") for doc_id in (*range(-100, 100), 0, None, None)]
    matching_rows = [row for row in rows if row[0] is None or row[0] % 5 == 0]
    docs_df = create_df_with_conflicting_columns(
        spark, rows, "word", "bits", "doc_rank"
    )
    keys_df = frame(
        spark,
        "doc_rank long",
        [(rank,) for rank in (*range(-100, 100, 5), NULL_ID_RANK)],
    )
    candidates, unmatched = (
        collect_sorted_rows(df, "doc_id", "text")
        for df in split_by_bloom_filter(docs_df, doc_rank(docs_df), keys_df, words)
    )
    assert sort_rows(candidates + unmatched) == sort_rows(rows) and not set(
        unmatched
    ) & set(matching_rows)
    assert (candidates == sort_rows(matching_rows)) == (words > 1)


def test_bloom_filter_join_matches_inner_join(spark, as_if_large):
    left_df = frame(
        spark,
        "key long, part int",
        [(key, part) for key in (*range(-50, 50), 0, None) for part in (0, 1)],
    )
    right_df = frame(
        spark,
        "key long, part int, note string",
        [(0, 0, "a"), (0, 0, "b"), (-7, 1, "c"), (None, 0, "d")],
    )
    assert collect_sorted_rows(
        bloom_filter_join(left_df, right_df, ["key", "part"])
    ) == collect_sorted_rows(left_df.join(right_df, ["key", "part"]))
