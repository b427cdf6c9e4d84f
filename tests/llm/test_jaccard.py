"""Tests for the Jaccard similarity join and its building blocks, checked against an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crossdock.llm import jaccard, queries
from crossdock.llm.components import EDGES_PER_TASK, connected_components
from crossdock.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_join
from crossdock.llm.set_trie import SetTrie
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    sort_rows,
    generate_edge_case_documents,
    generate_text,
    compute_similarity_groups,
    read_table_rows,
    create_df_with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=12
)


def generate_near_duplicate_documents(seed, count):
    """Generate texts by lightly editing earlier ones, producing similarity chains and many pairs near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + size, size, vocab_size).split()
        for size, vocab_size in ((2, 2), (9, 3), (60, 4), (150, 900))
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = [
                f"W{rng.randrange(4)}"
            ] * rng.randrange(2)
        texts.append(words)
    return list(zip(rng.sample(range(100, 10**6), count), map(" ".join, texts)))


@pytest.mark.parametrize(("words", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_components_and_degrees_match_all_pairs_reference(spark, words, threshold):
    docs = generate_edge_case_documents() + generate_near_duplicate_documents(
        words, 250
    )
    result_df = jaccard_join(
        create_df_with_conflicting_columns(
            spark, docs, "n_shingles", "digest", "doc_rank"
        ),
        words,
        float(threshold),
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        compute_similarity_groups(docs, words, Fraction(threshold))
    )


def test_oversized_buckets_do_not_drop_or_duplicate_edges(spark, as_if_large):
    docs = generate_near_duplicate_documents(7, 300)
    expected = compute_similarity_groups(docs, 3, Fraction(9, 10))
    docs_df = frame(spark, DOCUMENT_SCHEMA, docs)
    assert collect_sorted_rows(
        jaccard_join(docs_df, 3, 0.9, block_sets=8)
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        jaccard_groups(docs_df, 3, 0.9, block_sets=8)
    ) == sort_rows([row[:3] for row in expected])


def test_large_near_duplicate_group_avoids_pairwise_block_comparison(
    spark, monkeypatch
):
    row_counts = []
    original_compare = jaccard._compare
    monkeypatch.setattr(
        jaccard,
        "_compare",
        lambda df, *args: row_counts.append(df.count()) or original_compare(df, *args),
    )
    docs_df = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(i, f"{generate_text(0, 200)} copy{i}") for i in range(1000)],
    )
    assert set(
        collect_sorted_rows(jaccard_groups(docs_df, block_sets=20), "component_id")
    ) == {(0,)}
    assert sum(row_counts) == 2 * 1000


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    letters = "a b c d e f g h i"
    docs = [
        (2, letters),
        (1, letters[:-2].upper()),
        (3, letters[:-4]),
        (3, letters[:-4]),
        (4, ""),
        (5, ""),
        (6, None),
    ]
    docs_df = create_df_with_conflicting_columns(
        spark, [*docs, (None, letters), (None, "alone")], "row", "first", "doc_rank"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, 1, 3, 4, 5, 6)
    ]


def test_empty_table(spark):
    assert jaccard_join(frame(spark, DOCUMENT_SCHEMA, [])).count() == 0


def test_query_on_sample_documents_matches_reference(spark, sample_data):
    expected = compute_similarity_groups(
        read_table_rows(sample_data, "documents", "doc_id", "text"), 3, Fraction(9, 10)
    )
    assert collect_sorted_rows(
        queries.similar_documents(spark, sample_data)
    ) == sort_rows([row[:3] for row in expected])


@given(
    SETS_STRATEGY, SETS_STRATEGY, st.fractions(Fraction(1, 10), 1, max_denominator=10)
)
def test_set_trie_search_matches_brute_force(indexed_sets, probe_sets, threshold):
    trie = SetTrie([np.array(sorted(members), np.uint64) for members in indexed_sets])
    matches = trie.similar(
        [np.array(sorted(members), np.uint64) for members in probe_sets], threshold
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, indexed_set in enumerate(indexed_sets)
        for probe_id, probe_set in enumerate(probe_sets)
        if len(indexed_set & probe_set) >= threshold * len(indexed_set | probe_set)
    ]


@pytest.mark.parametrize("task_edges", [1, 40, EDGES_PER_TASK])
def test_connected_components_on_long_path_and_star_graphs(spark, task_edges):
    path = random.Random(0).sample(range(500), 500)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(600, 900)),
        (1000, 1000),
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(
                frame(spark, "one long, other long", edges), task_edges
            )
        )
    )
    assert roots == dict.fromkeys(path, 0) | dict.fromkeys(range(600, 901), 600)
