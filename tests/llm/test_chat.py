"""Tests for conversation tree formatting and round-trip decoding. All chat turns are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crossdock.llm.chat import (
    END,
    TEXT,
    TURN,
    escape_control_strings,
    format_chat_trees,
    decode_chat_trees,
    unescape,
)
from crossdock.llm.queries import BYTE_TOKENIZER
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    get_tokenizer_path,
    create_df_with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

TOKENIZER = get_tokenizer_path(BYTE_TOKENIZER)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [
    TURN,
    TEXT,
    END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "<", "|", "\n", "s>", "a"])
).map("".join)


def make_dialogue(conv_id, *texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def collect_parsed_turns(trees_df):
    rows = decode_chat_trees(trees_df, TOKENIZER).collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {
        row.conv_id: ([tuple(turn) for turn in row.turns], row.loss_text)
        for row in rows
    }


@given(ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY)
def test_escaping_removes_control_tokens_and_round_trips_after_concatenation(
    left, right
):
    assert not any(token in escape_control_strings(left) for token in CONTROL_TOKENS)
    assert (
        unescape(escape_control_strings(left) + escape_control_strings(right))
        == left + right
    )


def test_shared_turns_are_emitted_once_with_positions_and_ancestors(spark):
    rows = (
        make_dialogue(1, "a", "b", "c")
        + make_dialogue(2, "a", "d", "e")
        + make_dialogue(3, "a")
        + make_dialogue(4, "a", "b", "c")
    )
    (tree,) = format_chat_trees(frame(spark, TURN_SCHEMA, rows), TOKENIZER).collect()
    # A user turn has three control tokens, its role and one word. The role "assistant" takes two tokens.
    assert [
        (turn.start, turn.stop, [tuple(span) for span in turn.ancestors])
        for turn in tree.turns
    ] == [
        (0, 5, []),
        (5, 11, [(0, 5)]),
        (11, 16, [(0, 11)]),
        (16, 22, [(0, 5)]),
        (22, 27, [(0, 5), (16, 22)]),
    ]
    assert tree.position_ids == [*range(16), *range(5, 16)]
    assert [i for i, in_loss in enumerate(tree.loss_mask) if in_loss] == [9, 20]
    conversation_counts = {
        entry.conv_id: tree.turns[entry.last_turn].n_conversations
        for entry in tree.conversations
    }
    assert conversation_counts == {1: 2, 2: 1, 3: 4, 4: 2}


def test_edge_case_rows_round_trip(spark, any_size):
    texts = [*EDGE_CASE_TEXTS, "".join(CONTROL_TOKENS), generate_text(0, 30_000), "\\"]
    rows = make_dialogue(1, *texts) + make_dialogue(None, "a", "b")
    rows += [
        (2, None, "user", "last"),
        (2, 0, None, "first"),
        (2, 1, END, "y"),
        *[(2, 1, "assistant", "x")] * 2,
    ]
    trees_df = format_chat_trees(
        create_df_with_conflicting_columns(
            spark, rows, "said", "path", "turns", schema=TURN_SCHEMA
        ),
        TOKENIZER,
    )
    assert collect_parsed_turns(trees_df) == {
        1: (
            [(role, text or "") for _, _, role, text in make_dialogue(1, *texts)],
            "".join(texts[1::2]),
        ),
        2: (
            [
                ("", "first"),
                (END, "y"),
                ("assistant", "x"),
                ("assistant", "x"),
                ("user", "last"),
            ],
            "xx",
        ),
        None: ([("user", "a"), ("assistant", "b")], "b"),
    }


def test_conversations_with_common_prefix_are_split_into_bounded_trees(
    spark, as_if_large
):
    answers = {
        conv_id: "same" if conv_id % 3 else generate_text(conv_id, 10)
        for conv_id in range(900)
    }
    turns_df = frame(
        spark,
        TURN_SCHEMA,
        [
            row
            for conv_id, answer in answers.items()
            for row in make_dialogue(conv_id, "Hi", answer)
        ],
    )
    trees_df = format_chat_trees(
        turns_df, TOKENIZER, max_tokens=300, max_conversations=50
    )
    token_counts, conversation_counts = zip(
        *collect_sorted_rows(
            trees_df.selectExpr("size(input_ids)", "size(conversations)")
        )
    )
    assert (
        max(token_counts) <= 300
        and max(conversation_counts) == 50
        and len(token_counts) < 100
    )
    assert {
        conv_id: loss_text
        for conv_id, (_, loss_text) in collect_parsed_turns(trees_df).items()
    } == answers


def test_skewed_conversation_is_split_into_bounded_sections(spark, any_size):
    texts = [generate_text(seed, 5) for seed in range(600)]
    rows = make_dialogue(0, *texts) + [
        row
        for conv_id in range(1, 601)
        for row in make_dialogue(conv_id, "Hi", "Hello")
    ]
    trees_df = format_chat_trees(
        frame(spark, TURN_SCHEMA, rows), TOKENIZER, section_bytes=2000
    )
    sections = (
        decode_chat_trees(trees_df, TOKENIZER)
        .where("NOT is_whole")
        .orderBy("section")
        .collect()
    )
    assert [turn.text for section in sections for turn in section.turns] == texts
    assert max(len(section.formatted) for section in sections) < 2100


def test_position_ids_are_continuous_across_sections(spark, any_size):
    # The first turns differ in length, so identical sections start at different positions.
    first_turns = {1: "Hi", 2: "Hi", 3: generate_text(0, 9), None: "é <s> \\" * 40}
    rows = [
        row
        for conv_id, first_turn in first_turns.items()
        for row in make_dialogue(conv_id, first_turn, *["again"] * 40)
    ]
    turns_df = frame(spark, TURN_SCHEMA, rows + make_dialogue(4, "Hi", "again"))

    def collect_tokens_with_positions(**options):
        trees = format_chat_trees(turns_df, TOKENIZER, **options).collect()
        sections = [(entry, tree) for tree in trees for entry in tree.conversations]
        tokens_by_conv_id = {}
        for entry, tree in sorted(sections, key=lambda pair: pair[0].section):
            last_turn = tree.turns[entry.last_turn]
            tokens = list(zip(tree.input_ids, tree.position_ids))
            for span in [*last_turn.ancestors, last_turn]:
                tokens_by_conv_id.setdefault(entry.conv_id, []).extend(
                    tokens[span.start : span.stop]
                )
        return tokens_by_conv_id

    assert (
        collect_tokens_with_positions(section_bytes=200)
        == collect_tokens_with_positions()
    )


def test_handles_empty_table_and_rejects_lossy_tokenizer(spark):
    assert (
        collect_parsed_turns(
            format_chat_trees(frame(spark, TURN_SCHEMA, []), TOKENIZER)
        )
        == {}
    )
    with pytest.raises(ValueError, match="does not give back"):
        format_chat_trees(
            frame(spark, TURN_SCHEMA, []), get_tokenizer_path("word_bpe_49k.json")
        )
