"""Tests for LZ phrase fingerprints, checked against the exact Jaccard similarity of the full phrase sets."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crossdock.llm.fingerprints import (
    add_fingerprints,
    compare_fingerprints,
    likeness,
    extract_lz_phrases,
    compute_signature,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    sort_rows,
    generate_edge_case_documents,
    read_table_rows,
    create_df_with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows


def jaccard(left, right):
    left = extract_lz_phrases(left)
    right = extract_lz_phrases(right)
    return len(left & right) / len(left | right) if left | right else 1.0


def test_lz_phrases_match_hand_parsed_examples():
    assert extract_lz_phrases("aababcabcda") == {"a", "ab", "abc", "abcd"}
    assert extract_lz_phrases("abracadabra") == {"a", "b", "r", "ac", "ad", "ab", "ra"}


@given(st.text("abc🙂", max_size=100), st.text("abc🙂", max_size=100))
def test_similarity_is_exact_for_short_texts(left, right):
    assert likeness(compute_signature(left), compute_signature(right)) == pytest.approx(
        jaccard(left, right)
    )


def test_similarity_approximates_jaccard_for_long_texts(tiny_data):
    texts = [
        text
        for (text,) in read_table_rows(tiny_data, "documents", "text")
        if len(text) > 1500
    ]
    pairs = [
        *zip(texts, texts[1:]),
        *((left, left[:1000] + right) for left, right in zip(texts, texts[1:])),
    ]
    errors = [
        likeness(compute_signature(left), compute_signature(right))
        - jaccard(left, right)
        for left, right in pairs
    ]
    assert max(map(abs, errors)) < 0.12 and abs(sum(errors) / len(errors)) < 0.03


def test_adds_and_compares_fingerprints_for_edge_case_documents(spark):
    docs = generate_edge_case_documents()
    docs_df = create_df_with_conflicting_columns(
        spark, docs, "fingerprint", "near_start"
    ).selectExpr("*", "left(text, 20) AS start")
    result_df = compare_fingerprints(
        add_fingerprints(docs_df, {"start": "start"}),
        "fingerprint",
        "start_fingerprint",
    )
    expected = []
    for doc_id, text in ((doc_id, text or "") for doc_id, text in docs):
        similarity = likeness(compute_signature(text), compute_signature(text[:20]))
        expected.append(
            (doc_id, compute_signature(text).tobytes().hex(), similarity, similarity)
        )
    assert collect_sorted_rows(
        result_df, "doc_id", "fingerprint", "near_start", "likeness"
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert (
        collect_sorted_rows(add_fingerprints(frame(spark, DOCUMENT_SCHEMA, []))) == []
    )
