"""Tests for benchmark decontamination, checked against a brute-force n-gram index."""

import random
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crossdock.llm import queries
from crossdock.llm.decontamination import SuffixAutomaton, decontaminate
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    find_benchmark_hits,
    digest,
    sort_rows,
    generate_edge_case_documents,
    generate_text,
    read_table_rows,
    create_df_with_conflicting_columns,
)
from tests.support import frame, get_physical_plan, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"
LETTERS_STRATEGY = st.text("abc", max_size=14)


@given(st.lists(LETTERS_STRATEGY, max_size=5), LETTERS_STRATEGY)
def test_suffix_automaton_finds_longest_match_at_each_position(items, text):
    match_lengths = [length for _, length in SuffixAutomaton(items).matches(text)]
    assert match_lengths == [
        max(
            size
            for size in range(stop + 1)
            if not size or any(text[stop - size : stop] in item for item in items)
        )
        for stop in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(13, 10**6), (6, 10**6), (1, 10**6), (6, 500)]
)
def test_hit_counts_and_item_ids_match_reference(spark, window, shard_bytes):
    rng = random.Random(window)
    items = [
        (item_id, generate_text(item_id, rng.randrange(3, 25), 3))
        for item_id in range(30)
    ]
    items += [
        items[0],
        (0, "One"),
        (None, "LINES"),
        (31, None),
        (32, "?!"),
        (33, "İstanbul ß"),
        (34, items[1][1]),
    ]
    docs = [
        (100 + i, f"{generate_text(-i, i, 3)}, {rng.choice(items[:30])[1].upper()}")
        for i in range(80)
    ]
    docs += generate_edge_case_documents()
    input_dfs = create_df_with_conflicting_columns(
        spark, docs, "item_ids", "n_hit", "item_id"
    ), create_df_with_conflicting_columns(spark, items, schema=ITEM_SCHEMA)
    actual = collect_sorted_rows(
        decontaminate(*input_dfs, window, shard_bytes=shard_bytes),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
    )
    assert actual == sort_rows(find_benchmark_hits(docs, items, window))


def test_removes_long_matches_and_flags_documents_by_coverage(spark):
    docs = [
        (1, "x A-b, c! y z w"),
        (2, "x a b c y z"),
        (3, "Short one"),
        (4, "a b"),
        (5, None),
    ]
    items_df = frame(spark, ITEM_SCHEMA, [(1, "a b c d"), (2, "short")])
    result_df = decontaminate(
        frame(spark, DOCUMENT_SCHEMA, docs), items_df, 3, Fraction(1, 2)
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept_text", "contaminated") == [
        (1, "x y z w", False),
        (2, "x y z", True),
        (3, "Short one", True),
        (4, "a b", False),
        (5, None, False),
    ]


def test_empty_tables(spark):
    empty_items_df = frame(spark, ITEM_SCHEMA, [])
    assert collect_sorted_rows(
        decontaminate(frame(spark, DOCUMENT_SCHEMA, [(1, "a b")]), empty_items_df),
        "n_hit",
        "kept_text",
    ) == [(0, "a b")]
    assert (
        collect_sorted_rows(
            decontaminate(frame(spark, DOCUMENT_SCHEMA, []), empty_items_df)
        )
        == []
    )


def test_query_on_sample_documents_matches_reference_without_shuffle(
    spark, sample_data
):
    docs = read_table_rows(sample_data, "documents", "doc_id", "text")
    hits = find_benchmark_hits(
        docs, read_table_rows(sample_data, "benchmark", "item_id", "text"), 13
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            digest(",".join(ids)),
            0 < n_words <= 20 * n_hit,
        )
        for doc_id, n_words, n_hit, ids in hits
    ]
    result_df = queries.benchmark_contamination(spark, sample_data)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == sort_rows(expected) and any(
        row[-1] for row in expected
    )
