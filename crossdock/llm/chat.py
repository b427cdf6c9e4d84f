"""Format conversations as prefix trees so that a model processes shared leading turns only once.

A tree is one training sequence with its turns in depth-first order. Each token has the position it would have in its
own conversation, and may attend to the token intervals of its turn's ancestors and to its own turn so far. Every
conversation therefore has the same context as it would on its own, unless it is long enough to be split into sections:
positions continue across sections, but attention stays within each one.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crossdock.llm.arrays import python_values
from crossdock.llm.corpus import text_as_string
from crossdock.llm.tasks import Columns, map_batches, with_arrow_columns
from crossdock.operators.ordered import add_running_aggregates, running_sum

# Each turn is rendered as TURN role TEXT text END.
TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"
# Matches the first character of these markers and of other common templates' control strings, and the escape character.
_NEEDS_ESCAPE = re.compile(r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])|\\")
_ESCAPE_SEQUENCE = re.compile(r"\\(.)")
_TOKENS_PER_BATCH = 1 << 17
# Roughly a few hundred thousand tokens.
SECTION_BYTES = 1 << 20

TREE_SCHEMA = """
    input_ids array<int>, position_ids array<long>, loss_mask array<boolean>,
    turns array<struct<start int, stop int, n_conversations int, ancestors array<struct<start int, stop int>>>>,
    conversations array<struct<conv_id long, section long, is_whole boolean, last_turn int>>
"""


def escape_control_strings(text: str) -> str:
    """Escape each control string with a backslash after its first character, and double all backslashes."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE.sub(r"\1", text)


def _load_chat_tokenizer(tokenizer_path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    sample = " Mixed  Case\né"
    if (
        tokenizer.decode(tokenizer.encode(sample, add_special_tokens=False).ids)
        != sample
    ):
        raise ValueError(
            f"{tokenizer_path} does not give back the text that it encodes"
        )
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


@dataclass(frozen=True)
class _Turn:
    said: dict[str, str]
    ids: list[int]
    loss_mask: list[bool]


@dataclass
class _ChatTreeBuilder:
    """Builds one `TREE_SCHEMA` row. `path` holds the turn indices of the most recently added conversation."""

    first_position: int = 0
    input_ids: list[int] = field(default_factory=list)
    position_ids: list[int] = field(default_factory=list)
    loss_mask: list[bool] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[int] = field(default_factory=list)

    def add(
        self, conversation: dict, n_shared: int, new_turns: Sequence[_Turn]
    ) -> None:
        """Add a conversation that shares its first `n_shared` turns with the previous one."""
        del self.path[n_shared:]
        for turn in new_turns:
            ancestors = (
                _get_attention_intervals(self.turns[self.path[-1]]) if self.path else []
            )
            start = len(self.input_ids)
            position = self.first_position + sum(
                span["stop"] - span["start"] for span in ancestors
            )
            self.input_ids += turn.ids
            self.loss_mask += turn.loss_mask
            self.position_ids += range(position, position + len(turn.ids))
            self.path.append(len(self.turns))
            self.turns.append(
                dict(
                    start=start,
                    stop=len(self.input_ids),
                    n_conversations=0,
                    ancestors=ancestors,
                )
            )
        for turn_idx in self.path:
            self.turns[turn_idx]["n_conversations"] += 1
        self.conversations.append(conversation | {"last_turn": self.path[-1]})

    def row(self) -> tuple:
        return (
            self.input_ids,
            self.position_ids,
            self.loss_mask,
            self.turns,
            self.conversations,
        )


def _get_attention_intervals(turn: dict) -> list[dict[str, int]]:
    """Return the token intervals of a turn's ancestors and of the turn itself, merging adjacent intervals."""
    ancestors = turn["ancestors"]
    start = turn["start"]
    if ancestors and ancestors[-1]["stop"] == start:
        ancestors, start = ancestors[:-1], ancestors[-1]["start"]
    return [*ancestors, {"start": start, "stop": turn["stop"]}]


def _batch_rows(rows: Iterable[tuple], sized_by: int) -> Iterator[Columns]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        if (size := size + len(row[sized_by])) >= _TOKENS_PER_BATCH:
            yield list(zip(*batch))
            batch, size = [], 0
    if batch:
        yield list(zip(*batch))


def format_chat_trees(
    turns: DataFrame,
    tokenizer_path: str,
    *,
    learn_from: str = "assistant",
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one `TREE_SCHEMA` row per tree.

    The loss mask covers only the text of turns with the role `learn_from`. Weight each turn's loss by its
    `n_conversations` to match training on separate conversations. The markers use the three ids after the vocabulary.

    Conversations are sorted by their turns and range-partitioned, so those with a common prefix are adjacent and even
    a very common prefix is spread over many tasks. A tree ends at a partition boundary, at `max_conversations`, or
    before it would exceed `max_tokens`. A longer conversation gets its own tree, shared only with its duplicates. One
    that also exceeds `section_bytes` is split at turn boundaries into sections with separate trees, so that no row or
    task has to hold all of it. Positions continue from one section to the next, but `ancestors` are intervals within
    the section's own tree and never refer to earlier sections.

    Every row is a turn, including duplicate rows. Turns are ordered by `turn` (nulls last), then by role and text.
    A null role or text is treated as empty, and all rows with a null `conv_id` form one conversation.
    """
    tokenizer = _load_chat_tokenizer(tokenizer_path)
    text_marker_id = tokenizer.token_to_id(TEXT)

    def encode_turn(msg: dict[str, str]) -> _Turn:
        rendered = f"{TURN}{escape_control_strings(msg['role'])}{TEXT}{escape_control_strings(msg['text'])}{END}"
        ids = tokenizer.encode(rendered, add_special_tokens=False).ids
        n_header = ids.index(text_marker_id) + 1
        return _Turn(
            msg,
            ids,
            [False] * n_header
            + [msg["role"] == learn_from] * (len(ids) - n_header - 1)
            + [False],
        )

    def count_tokens(texts: pa.Array, roles: pa.Array) -> Columns:
        messages = zip(python_values(roles), python_values(texts))
        return [
            [
                len(encode_turn({"role": role, "text": text}).ids)
                for role, text in messages
            ]
        ]

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tree, current_turns = _ChatTreeBuilder(), []
        for conversation in (row for batch in batches for row in batch.to_pylist()):
            messages, first_position = conversation.pop("said"), conversation.pop(
                "first_position"
            )
            n_shared = [
                *(turn.said == msg for turn, msg in zip(current_turns, messages)),
                False,
            ].index(False)
            current_turns[n_shared:] = map(encode_turn, messages[n_shared:])
            n_new_tokens = sum(len(turn.ids) for turn in current_turns[n_shared:])
            too_long = n_new_tokens and len(tree.input_ids) + n_new_tokens > max_tokens
            shares_prefix = n_shared and first_position == tree.first_position
            if (
                not shares_prefix
                or too_long
                or len(tree.conversations) == max_conversations
            ):
                if tree.conversations:
                    yield tree.row()
                tree, n_shared = _ChatTreeBuilder(first_position), 0
            tree.add(conversation, n_shared, current_turns[n_shared:])
        if tree.conversations:
            yield tree.row()

    turn_hashes = F.transform("said", lambda turn: F.xxhash64(turn))
    sections = _split_into_sections(turns, section_bytes, count_tokens)
    sorted_df = sections.withColumn("path", turn_hashes).orderBy(
        "first_position", "path", "conv_id", "section"
    )
    return map_batches(
        sorted_df.drop("path"),
        lambda batches: _batch_rows(build_trees(batches), sized_by=0),
        TREE_SCHEMA,
    )


def _split_into_sections(
    turns: DataFrame, section_bytes: int, count_tokens: Callable[..., Columns]
) -> DataFrame:
    """Return one row per `conv_id` and `section`, with `is_whole`, the ordered turns (`said`) and `first_position`."""
    df = turns.select(
        turns["conv_id"].cast("long"),
        "turn",
        text_as_string(turns, "role"),
        text_as_string(turns),
    )
    size = F.octet_length("role") + F.octet_length("text") + len(TURN + TEXT + END)
    order = [F.isnull("turn"), "turn", "role", "text"]
    offset_df = add_running_aggregates(
        df,
        ["conv_id"],
        order,
        offset=running_sum(size, "before"),
        total=running_sum(size, "group"),
    )
    offset_df = offset_df.withColumn(
        "section", F.floor(F.col("offset") / section_bytes)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("offset", F.struct("role", "text").alias("said")))
    )
    is_whole = F.sum(size) == F.max("total")
    sections = offset_df.groupBy("conv_id", "section").agg(
        is_whole.alias("is_whole"), sorted_turns["said"].alias("said")
    )
    first_positions = _compute_section_offsets(
        offset_df.where(F.col("total") > section_bytes), count_tokens
    )
    joined = sections.join(
        F.broadcast(first_positions),
        F.struct("conv_id", "section") == F.col("key"),
        "left",
    )
    return joined.drop("key").fillna(0, "first_position")


def _compute_section_offsets(
    turns: DataFrame, count_tokens: Callable[..., Columns]
) -> DataFrame:
    """Return `first_position`, the number of tokens in earlier sections, for each `key` of `conv_id` and `section`."""
    token_counts = with_arrow_columns(
        turns, count_tokens, [turns["text"], turns["role"]], "n_tokens long"
    )
    sizes = token_counts.groupBy("conv_id", "section").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    offset = F.sum("n_tokens").over(
        Window.partitionBy("conv_id").orderBy("section")
    ) - F.col("n_tokens")
    return sizes.select(
        F.struct("conv_id", "section").alias("key"), offset.alias("first_position")
    )


def decode_chat_trees(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each conversation in `trees` from the tokens that its last turn attends to.

    Returns one row per `conv_id` and ascending `section`, with `is_whole`, the `formatted` text, the unescaped `turns`,
    and the unescaped `loss_text` covered by the loss mask.
    """
    tokenizer = _load_chat_tokenizer(tokenizer_path)

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for tree in (row for batch in batches for row in batch.to_struct_array()):
            ids, loss_mask = (
                np.asarray(tree[name].values) for name in ("input_ids", "loss_mask")
            )
            for conversation in tree["conversations"].as_py():
                intervals = _get_attention_intervals(
                    tree["turns"][conversation.pop("last_turn")].as_py()
                )
                attended = np.concatenate(
                    [np.arange(span["start"], span["stop"]) for span in intervals]
                )
                formatted, loss_text = (
                    tokenizer.decode(ids[indices].tolist(), skip_special_tokens=False)
                    for indices in (attended, attended[loss_mask[attended]])
                )
                rendered = formatted.split(END)[:-1]
                turns = [
                    tuple(map(unescape, turn.removeprefix(TURN).split(TEXT)))
                    for turn in rendered
                ]
                yield *conversation.values(), formatted, turns, unescape(loss_text)

    schema = """conv_id long, section long, is_whole boolean,
                formatted string, turns array<struct<role string, text string>>, loss_text string"""
    input_df = trees.select("input_ids", "loss_mask", "turns", "conversations")
    return map_batches(
        input_df, lambda batches: _batch_rows(decode_rows(batches), sized_by=3), schema
    )
