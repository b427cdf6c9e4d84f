"""Test token counts against the tokenizer library, and piece sampling against exact probabilities and round trips."""

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crossdock.llm import queries
from crossdock.llm.arrays import splitmix64
from crossdock.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from crossdock.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    sort_rows,
    generate_edge_case_documents,
    read_table_rows,
    get_tokenizer_path,
    create_df_with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

BYTE_BPE = get_tokenizer_path(queries.BYTE_TOKENIZER)
PIECES = get_tokenizer_path(queries.PIECE_MODEL)
TEXT_STRATEGY = st.lists(
    st.text()
    | st.sampled_from([" ", "  ", "\n", "'s", "'ll", "the", "▁", "<|endoftext|>"])
).map("".join)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(BYTE_BPE)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(PIECES, alpha=0.2)


@pytest.fixture(scope="module")
def library_model():
    return SentencePieceProcessor(model_file=PIECES)


@given(text=TEXT_STRATEGY)
def test_token_counts_match_library(counter, library_count, text):
    assert counter.count(text) == library_count(text)


@settings(max_examples=300)
@given(texts=st.lists(st.text(" \n\u2003'stremvld1é!", max_size=9), max_size=8))
def test_pre_tokens_do_not_cross_text_boundaries(counter, library_count, texts):
    assert counter.count_each(texts).tolist() == list(map(library_count, texts))


def test_token_counts_match_library_across_unicode_scripts(counter, library_count):
    for block_start in (
        *range(0, 0xD800, 2048),
        *range(0xE000, 0x20000, 2048),
        0x32000,
        0xE0000,
    ):
        text = "".join(
            f"{chr(code_point)}'s"
            for code_point in range(block_start, block_start + 2048)
        )
        assert counter.count(text) == library_count(text), hex(block_start)


def test_vocab_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    tokenizer_config = json.loads(Tokenizer.from_file(BYTE_BPE).to_str()) | {
        "added_tokens": []
    }
    vocab = ["a", "b", "c", "bc", "ab", "abc"]
    tokenizer_config["model"] |= {
        "vocab": dict(zip(vocab, range(6))),
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    assert find_single_token_strings(Tokenizer.from_file(str(path))) == set(vocab[:-1])
    assert TokenCounter(str(path)).count("abc") == 2


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(get_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_for_edge_case_documents(spark, library_count):
    docs = generate_edge_case_documents()
    counts_df = count_tokens(
        create_df_with_conflicting_columns(spark, docs, "n_tokens"), BYTE_BPE
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sort_rows(
        [(doc_id, library_count(text)) for doc_id, text in docs]
    )


def test_count_query_on_sample_documents(spark, tiny_data, library_count):
    docs = read_table_rows(tiny_data, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), library_count(text), library_count(text) > 1024)
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(queries.token_counts(spark, tiny_data)) == sort_rows(
        expected
    )


@settings(deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_pieces_round_trip_through_model_and_library_decoders(
    model, library_model, texts
):
    piece_ids = model.encode(pa.array(texts, pa.string()), np.arange(len(texts)))
    assert model.decode(piece_ids).cast(pa.string()).to_pylist() == texts
    assert [library_model.decode(ids) for ids in piece_ids.to_pylist()] == texts


def test_segmentations_are_sampled_in_proportion_to_weight(model, library_model):
    def enumerate_segmentations(text):
        if not text:
            yield ()
        for length in range(1, len(text) + 1):
            if (
                piece_id := library_model.piece_to_id(text[:length])
            ) != library_model.unk_id():
                yield from (
                    (piece_id, *suffix_ids)
                    for suffix_ids in enumerate_segmentations(text[length:])
                )

    weights = {
        ids: np.exp(model.log_weights[list(ids)].sum())
        for ids in enumerate_segmentations("▁there▁is")
    }
    num_samples = 100_000
    seeds = splitmix64(np.arange(num_samples, dtype=np.uint64)).view(np.int64)
    sample_counts = Counter(
        map(
            tuple, model.encode(pa.array(["there is"] * num_samples), seeds).to_pylist()
        )
    )
    assert len(weights) > 50 and sample_counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(sample_counts[ids] - expected) < 5 * expected**0.5 + 3


def test_edge_case_documents_round_trip_losslessly(spark):
    docs = [*generate_edge_case_documents(), (99, "ab" * 1_000_000)]
    encoded_df = encode_pieces(
        create_df_with_conflicting_columns(spark, docs, "piece_ids", "decoded_text"),
        PIECES,
    )
    decoded_rows = collect_sorted_rows(
        decode_pieces(encoded_df, PIECES), "doc_id", "decoded_text", "lossless"
    )
    assert decoded_rows == sort_rows(
        [(doc_id, text or "", True) for doc_id, text in docs]
    )


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(spark):
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, "the weather in northern countries " * 9) for doc_id in range(12)],
    )

    def sample_pieces(df, seed=0):
        return collect_sorted_rows(
            encode_pieces(df, PIECES, seed=seed, alpha=0.1), "doc_id", "piece_ids"
        )

    baseline = sample_pieces(docs.coalesce(1))
    assert len({tuple(ids) for _, ids in baseline}) == 12
    assert sample_pieces(docs.where("doc_id > 4").repartition(3)) == baseline[5:]
    assert all(
        row != baseline_row
        for row, baseline_row in zip(sample_pieces(docs, seed=1), baseline)
    )


def test_decodes_nulls_control_pieces_and_invalid_bytes(spark, library_model):
    rows = [
        (0, None),
        (1, [1, library_model.piece_to_id("▁the"), None, 2]),
        (2, [library_model.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode_pieces(
        frame(spark, "doc_id long, piece_ids array<int>", rows), PIECES
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded_text") == [
        (0, ""),
        (1, "the"),
        (2, "�"),
    ]


def test_invalid_utf8_and_empty_tables(spark, library_count):
    # Deliberately corrupted for the test.
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61ff62")).cast("string").alias("text"),
    )
    assert collect_sorted_rows(count_tokens(invalid_df, BYTE_BPE), "n_tokens") == [
        (library_count("a�b"),)
    ]
    assert (
        collect_sorted_rows(
            encode_pieces(
                count_tokens(frame(spark, DOCUMENT_SCHEMA, []), BYTE_BPE), PIECES
            )
        )
        == []
    )
