"""Tests for repeated word and byte removal, checked against a brute-force index of all windows."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crossdock.llm import queries, repeats
from crossdock.llm.arrays import sizes_to_offsets, gram_hashes
from crossdock.llm.suffix_arrays import SuffixSorter, merge_sort, remove_repeated_bytes
from crossdock.llm.suffix_trees import find_internal_nodes, remove_repeated_passages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    digest,
    sort_rows,
    generate_edge_case_documents,
    generate_overlapping_documents,
    generate_text,
    find_removed_positions,
    read_table_rows,
    create_df_with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

CONFLICTING_COLUMNS = (
    "doc_rank",
    "text_key",
    "spans",
    "start",
    "prefix",
    "n_removed",
    "KEPT_TEXT",
)


def expected_words(docs, window):
    sequences = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in docs
    ]
    return [
        (
            doc_id,
            len(words),
            len(removed),
            [word for pos, word in enumerate(words) if pos not in removed],
        )
        for (doc_id, words), removed in zip(
            sequences, find_removed_positions(sequences, window, within_document=False)
        )
    ]


def expected_bytes(docs, window):
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = []
    for (doc_id, data), removed in zip(
        sequences, find_removed_positions(sequences, window, within_document=True)
    ):
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        expected.append(
            (
                doc_id,
                len(data),
                len(removed),
                sum(pos - 1 not in removed for pos in removed),
                kept_bytes,
            )
        )
    return expected


def check_words(spark, docs, window, **options):
    result = remove_repeated_passages(
        create_df_with_conflicting_columns(spark, docs, *CONFLICTING_COLUMNS),
        window,
        **options,
    )
    rows = collect_sorted_rows(
        result, "doc_id", "n_words", "n_removed", "kept_text", "spans"
    )
    assert all(row[-1] == "extra" for row in rows)
    actual = [(*row[:3], (row[3] or "").encode().split()) for row in rows]
    assert sort_rows(actual) == sort_rows(expected_words(docs, window))


def check_bytes(spark, docs, window, **options):
    result = remove_repeated_bytes(
        create_df_with_conflicting_columns(spark, docs, *CONFLICTING_COLUMNS),
        window,
        **options,
    )
    actual_df = result.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    )
    assert collect_sorted_rows(actual_df) == sort_rows(expected_bytes(docs, window))


PARAMETRIZE_WORDS_AND_BYTES = pytest.mark.parametrize(
    ("check", "window"), [(check_words, 50), (check_bytes, 100)]
)


@PARAMETRIZE_WORDS_AND_BYTES
def test_edge_case_and_overlapping_documents(spark, check, window):
    check(
        spark,
        generate_edge_case_documents() + generate_overlapping_documents(1, 90),
        window,
    )


@pytest.mark.parametrize(
    ("check", "window"),
    [(check_words, 50), (check_words, 2), (check_bytes, 100), (check_bytes, 9)],
)
def test_skewed_prefixes_are_split_and_extended(spark, as_if_large, check, window):
    docs = generate_overlapping_documents(2, 60)
    check(
        spark,
        [*docs, *docs[-3:] * 8, *((None, text) for _, text in docs[-9:])],
        window,
        group_segments=4,
    )


@PARAMETRIZE_WORDS_AND_BYTES
def test_prefix_hash_collisions_do_not_affect_results(
    spark, monkeypatch, check, window
):
    monkeypatch.setattr(
        repeats,
        "gram_hashes",
        lambda values, length: gram_hashes(values, length) % 4096,
    )
    check(spark, generate_overlapping_documents(3, 40), window, group_segments=12)


@PARAMETRIZE_WORDS_AND_BYTES
def test_empty_table(spark, check, window):
    check(spark, [], window)


def test_removes_passage_from_later_documents_only_and_preserves_whitespace(spark):
    docs = [
        (1, "a b c a b c"),
        (2, "x\ta  b\nc  y\n"),
        (3, "a b z"),
        (4, "q a b c\n"),
        (5, None),
    ]
    result = remove_repeated_passages(frame(spark, DOCUMENT_SCHEMA, docs), 3)
    assert collect_sorted_rows(result, "doc_id", "kept_text", "removed_spans") == [
        (1, "a b c a b c", []),
        (2, "x\ty\n", [{"start": 1, "stop": 4}]),
        (3, "a b z", []),
        (4, "q ", [{"start": 1, "stop": 4}]),
        (5, None, []),
    ]


def test_very_long_periodic_texts(spark):
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "x" * 2_000_000), (2, "ab " * 500_000), (3, "ab " * 400_000 + "end")],
    )
    assert collect_sorted_rows(remove_repeated_bytes(docs), "doc_id", "kept_bytes") == [
        (1, b"x"),
        (2, b"ab "),
        (3, b"end"),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(docs), "doc_id", "n_removed"
    ) == [(1, 0), (2, 0), (3, 400_000)]


def test_group_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    max_group_sizes = []
    search_groups = repeats._search_groups

    def search_groups_spy(grouped_df, *args):
        max_group_sizes.append(
            grouped_df.groupBy("prefix", "part")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return search_groups(grouped_df, *args)

    monkeypatch.setattr(repeats, "_search_groups", search_groups_spy)
    docs = [
        (n, f"{generate_text(n, 20)} {generate_text(-1, 60)} {generate_text(-n, 20)}")
        for n in range(900)
    ]
    check_words(spark, docs, 50, group_segments=50)
    assert len(max_group_sizes) > 1 and max(max_group_sizes) < 100


def test_queries_on_sample_documents(spark, tiny_data):
    docs = read_table_rows(tiny_data, "documents", "doc_id", "text")
    expected_word_rows = [
        (*row[:3], digest(b" ".join(row[3]))) for row in expected_words(docs, 50)
    ]
    assert collect_sorted_rows(
        queries.repeated_passages(spark, tiny_data)
    ) == sort_rows(expected_word_rows)
    expected_byte_rows = [
        (*row[:4], digest(row[4])) for row in expected_bytes(docs, 100)
    ]
    assert collect_sorted_rows(queries.repeated_bytes(spark, tiny_data)) == sort_rows(
        expected_byte_rows
    )


def test_finds_internal_nodes_of_banana_suffix_tree():
    suffixes = np.array([list(b"banana"[start:].ljust(6, b"\0")) for start in range(6)])
    depths, sizes, leaves = find_internal_nodes(np.zeros(6, int), suffixes)
    nodes = [
        (depth, sorted(node_leaves))
        for depth, node_leaves in zip(
            depths, np.split(leaves, sizes_to_offsets(sizes)[1:-1])
        )
    ]
    assert nodes == [(0, [0, 1, 2, 3, 4, 5]), (1, [1, 3, 5]), (2, [2, 4]), (3, [1, 3])]


@given(st.lists(st.lists(st.integers(0, 5), max_size=40), max_size=5))
def test_merge_sort_is_stable_within_each_list(lists):
    sort_keys = [
        (list_index, value)
        for list_index, values in enumerate(lists)
        for value in values
    ]
    values = np.array([value for _, value in sort_keys])
    order = merge_sort(
        np.array([len(sublist) for sublist in lists], int),
        lambda left, right: values[left] < values[right],
    )
    assert order.tolist() == sorted(range(len(sort_keys)), key=sort_keys.__getitem__)


def test_suffix_sort_detects_hash_collisions_and_retries(monkeypatch):
    hash_calls = []
    hash_prefixes = SuffixSorter._hash_prefixes
    monkeypatch.setattr(
        SuffixSorter,
        "_hash_prefixes",
        lambda self: hash_calls.append(hash_prefixes(self)),
    )
    for seed in range(30):
        data = np.uint8(np.random.default_rng(seed).random(100) < 0.08)
        suffixes = [data[start : start + 30].tobytes() for start in range(70)]
        order, is_new = SuffixSorter(data, modulus=251).sort(
            np.arange(70), np.full(70, 30), np.array([70])
        )
        assert [suffixes[start] for start in order] == sorted(suffixes)
        assert [suffixes[start] for start in order[is_new]] == sorted(set(suffixes))
    assert len(hash_calls) > 30
