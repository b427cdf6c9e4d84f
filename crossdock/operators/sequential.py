"""Stateful scans for recurrences: values that depend on the previous row's result, which window functions cannot express."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossdock.operators.ordered import SLICE, slice_hot_groups
from crossdock.sources.scratch import materialize

State = dict[str, int]

# Approximate row limit for a piece (the rows of one group within one slice), which is folded as a single array.
ROWS_PER_PIECE = 1 << 18
# Appending to an array copies it, so per-row states are accumulated in chunks of this size.
_CHUNK_ROWS = 64
_MAX_SPECULATIVE_PASSES = 3


def same_end_or_unchanged(start: State, last_start: State, last_end: State) -> State:
    """Predict a piece's end state: `start` if its last fold left the state unchanged, otherwise `last_end`."""
    return start if last_end == last_start else last_end


@dataclass(frozen=True)
class Recurrence:
    """A state transition: `step(state, row)` maps two structs to the next state's fields, all non-null integers.

    Attributes:
        initial: the name of each state field and its value before a group's first row.
        guess_end: predicts a piece's end state from a new start state and the start and end of its last fold. A good
            prediction saves passes; a bad one never affects the result.
    """

    step: Callable[[Column, Column], dict[str, Column]]
    initial: State
    guess_end: Callable[[State, State, State], State] = same_end_or_unchanged

    def state(self, fields: State | dict[str, Column]) -> Column:
        return F.struct(
            *(F.lit(fields[name]).cast("long").alias(name) for name in self.initial)
        )

    def fold(self, rows: Column | str, start: Column | str) -> Column:
        """Return the final state after applying `step` to each element of `rows`, beginning from `start`."""
        return F.aggregate(
            rows, start, lambda state, row: self.state(self.step(state, row))
        )


def scan_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    """Run `recurrence` over each group of `keys` in ascending `order`, and add the state after each row as columns.

    Rows are processed entirely in the JVM. Hot groups are sliced to distribute them across tasks, and each slice
    starts from the end state of the previous one.
    """
    fields = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    sorted_rows = F.sort_array(F.collect_list(F.struct(*fields))).alias("_rows")
    groups = slice_hot_groups(df, keys, order, ROWS_PER_PIECE)
    pieces = (
        groups.whole.groupBy(*keys)
        .agg(sorted_rows)
        .withColumn("_start", recurrence.state(recurrence.initial))
    )
    if groups.sliced is not None:
        hot_pieces = groups.sliced.groupBy(*keys, SLICE).agg(sorted_rows)
        hot_pieces = materialize(
            hot_pieces.withColumn("_piece", F.monotonically_increasing_id())
        )
        initialized_pieces = _with_starts(
            hot_pieces, _resolve_start_states(hot_pieces, keys, recurrence)
        )
        pieces = pieces.unionByName(initialized_pieces.select(pieces.columns))

    chunk_offsets = F.sequence(F.lit(1), F.size("_rows"), F.lit(_CHUNK_ROWS))
    chunks = F.transform(
        chunk_offsets, lambda offset: F.slice("_rows", offset, _CHUNK_ROWS)
    )
    all_but_last = F.slice("_chunks", 1, F.size("_chunks") - 1)
    chunk_start_states = _scan_states(
        all_but_last, lambda state, chunk: recurrence.fold(chunk, state)
    )
    row_states = _scan_states(
        F.col("_rows"), lambda state, row: recurrence.state(recurrence.step(state, row))
    )
    return (
        pieces.withColumn("_chunks", chunks)
        .select(
            *keys,
            F.inline(F.arrays_zip("_chunks", chunk_start_states)).alias(
                "_rows", "_start"
            )
        )
        .select(
            *keys,
            F.inline(F.arrays_zip("_rows", F.slice(row_states, 2, _CHUNK_ROWS))).alias(
                "_row", "_state"
            )
        )
        .select(*keys, "_row.*", "_state.*")
        .select(*df.columns, *recurrence.initial)
    )


def _scan_states(elements: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Return an array of `_start` followed by the state after each of `elements`."""

    def append_next_state(states: Column, element: Column) -> Column:
        return F.array_append(states, step(F.element_at(states, -1), element))

    return F.aggregate(elements, F.array("_start"), append_next_state)


def _with_starts(pieces: DataFrame, starts: dict[int, State]) -> DataFrame:
    """Keep the pieces listed in `starts` and add their `_start` state. There are at most two pieces per slice."""
    states = pa.Table.from_pylist(list(starts.values())).to_struct_array()
    starts_df = pieces.sparkSession.createDataFrame(
        pa.table({"_piece": list(starts), "_start": states})
    )
    return pieces.where(F.col("_piece").between(min(starts), max(starts))).join(
        F.broadcast(starts_df), "_piece"
    )


def _resolve_start_states(
    pieces: DataFrame, keys: Sequence[str], recurrence: Recurrence
) -> dict[int, State]:
    """Compute the start state of each piece, collecting one state per piece to the driver.

    All pieces are folded speculatively in parallel from predicted start states, and refolded on a misprediction. This
    converges when predictions are good. After `_MAX_SPECULATIVE_PASSES`, a piece is folded only once its start state
    is confirmed, so each row is folded a bounded number of times for any recurrence and number of slices.
    """
    previous_id_col = F.lag("_piece").over(Window.partitionBy(*keys).orderBy(SLICE))
    ordered_pieces = sorted(pieces.select(SLICE, "_piece", previous_id_col).collect())
    last_folds: dict[int, tuple[State, State]] = {}
    for pass_index in count():
        starts, ends, confirmed_ids, pending_ids = (
            {},
            {None: recurrence.initial},
            {None},
            [],
        )
        for _, piece_id, previous_id in ordered_pieces:
            start = starts[piece_id] = ends[previous_id]
            last_start, ends[piece_id] = last_folds.get(piece_id, (None, start))
            if start == last_start:
                if previous_id in confirmed_ids:
                    confirmed_ids.add(piece_id)
                continue
            if last_start:
                ends[piece_id] = recurrence.guess_end(start, last_start, ends[piece_id])
            if pass_index < _MAX_SPECULATIVE_PASSES or previous_id in confirmed_ids:
                pending_ids.append(piece_id)
        if not pending_ids:
            return starts
        initialized_pieces = _with_starts(
            pieces, {piece_id: starts[piece_id] for piece_id in pending_ids}
        )
        for piece_id, end in initialized_pieces.select(
            "_piece", recurrence.fold("_rows", "_start")
        ).collect():
            last_folds[piece_id] = starts[piece_id], end.asDict()
