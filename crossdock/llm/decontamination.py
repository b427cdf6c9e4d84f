"""Find and remove benchmark text in training documents using a generalised suffix automaton.

The automaton (Blumer et al., 1985) recognises every word n-gram of every benchmark item. Each document is streamed
through it once, yielding the longest match that ends at each word. The corpus is never shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.llm.arrays import (
    run_start_mask,
    flatten_spans,
    merge_spans,
    get_row_indices,
    python_values,
    nest_spans,
)
from crossdock.llm.corpus import text_as_bytes
from crossdock.llm.symbols import ALPHANUMERIC, WordSequences
from crossdock.llm.tasks import Columns, with_arrow_columns
from crossdock.sources.scratch import materialize

SHARD_BYTES = 1 << 20
_ROOT, _NO_STATE = 0, -1
_SPANS_TYPE = "array<struct<start long, stop long>>"


def _tokenize_normalized(texts: pa.Array) -> WordSequences:
    return WordSequences(texts, ALPHANUMERIC, lower_ascii=True)


class SuffixAutomaton:
    """Recognises all substrings of the given symbol sequences.

    A state represents the substrings with the same end positions: one of `length[state]` symbols and its suffixes, down
    to but excluding the longest substring of its suffix link, `link[state]`. `moves[state]` holds its transitions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves = [{}]
        self.link = [_NO_STATE]
        self.length = [0]
        for sequence in sequences:
            last = _ROOT
            for symbol in sequence:
                last = (
                    self._exact_target(last, symbol)
                    if symbol in self.moves[last]
                    else self._extend(last, symbol)
                )

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        transitions = self.moves
        state = _ROOT
        match_len = 0
        for symbol in symbols:
            while state != _ROOT and symbol not in transitions[state]:
                state = self.link[state]
                match_len = self.length[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                match_len = match_len + 1
            yield state, match_len

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1

    def _extend(self, state: int, symbol: int) -> int:
        new_state = self._add_state({}, _ROOT, self.length[state] + 1)
        while state != _NO_STATE and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state != _NO_STATE:
            self.link[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of `state` plus `symbol`, cloning a longer one if needed."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state != _NO_STATE and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone


class BenchmarkIndex:
    """A suffix automaton over benchmark items that maps each state representing a window to the items containing it."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: pa.Array, window: int
    ) -> None:
        words = _tokenize_normalized(texts)
        items = [item.tolist() for item in np.split(words.codes, words.bounds[1:-1])]
        self._codes = {
            word: code for code, word in enumerate(python_values(words.vocabulary))
        }
        self._automaton = automaton = SuffixAutomaton(items)
        self._shortest = min([window, *(len(item) for item in items if item)])

        # Maps a state to its window length and the items containing that window. No state has two windows, because a
        # shorter window is a whole item and therefore the longest substring of its state.
        self._windows: dict[int, tuple[int, set[str | None]]] = {}
        for item_id, item in zip(item_ids, items):
            size, state = min(window, len(item)), _ROOT
            for prefix_len, symbol in enumerate(item, 1):
                state = automaton.moves[state][symbol]
                while automaton.length[automaton.link[state]] >= size:
                    state = automaton.link[state]
                if prefix_len >= size:
                    self._windows.setdefault(state, (size, set()))[1].add(item_id)

        self._nearest_window = [_NO_STATE] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.length.__getitem__
        ):
            inherited = self._nearest_window[automaton.link[state]]
            self._nearest_window[state] = state if state in self._windows else inherited

    def search(self, words: WordSequences) -> tuple[np.ndarray, list[set[str | None]]]:
        """Return the starts, stops and row indices of all window matches, and the matched item ids for each row."""
        codes = np.array(
            [self._codes.get(word, -1) for word in python_values(words.vocabulary)], int
        )[words.codes]
        rows = get_row_indices(np.diff(words.bounds))
        # An out-of-vocabulary word resets the automaton to the root, so only scan the segments between such words.
        bounds = np.append(np.flatnonzero(run_start_mask(rows, codes < 0)), len(codes))
        segments = np.flatnonzero(
            (codes[bounds[:-1]] >= 0) & (np.diff(bounds) >= self._shortest)
        )

        hits = []
        states_by_row = [set() for _ in words.bounds[1:]]
        for start, end in zip(bounds[segments].tolist(), bounds[segments + 1].tolist()):
            row = int(rows[start])
            for stop, (state, match_len) in enumerate(
                self._automaton.matches(codes[start:end].tolist()), start + 1
            ):
                state = self._nearest_window[state]
                while state != _NO_STATE:
                    if (size := self._windows[state][0]) <= match_len:
                        hits.append((stop - size, stop, row))
                        states_by_row[row].add(state)
                    state = self._nearest_window[self._automaton.link[state]]
        item_ids = [
            set().union(*(self._windows[state][1] for state in states))
            for states in states_by_row
        ]
        return np.array(hits, np.int64).reshape(-1, 3).T, item_ids


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: Fraction = Fraction(1, 20),
    *,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find word windows (n-grams) from the `benchmark` items (`item_id`, `text`) in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A window is `window`
    consecutive words of an item, or all words of a shorter item. A word is a hit if it lies within a matched window.

    Adds `n_words`, `n_hit`, the maximal `hit_spans` (word positions, stop exclusive), the distinct `item_ids` as sorted
    strings, `kept_text` and `contaminated`. `kept_text` is the text with spans of at least `window` words removed.
    `contaminated` is true if hits cover at least `max_coverage` of the words, meaning the document should be dropped.
    A null text has no words and stays null. An item with a null id still matches, but is omitted from `item_ids`.

    The items are collected and sent to the executors in shards of about `shard_bytes`. A larger benchmark takes one
    pass over the documents per shard, with the same result.
    """
    items = benchmark.select(
        benchmark["item_id"].cast("string").alias("item_id"), text_as_bytes(benchmark)
    ).distinct()
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    n_shards = max(
        1, math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / shard_bytes)
    )

    result = docs.withColumns(
        {
            "hit_spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for shard in range(n_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        index = BenchmarkIndex(
            shard_items["item_id"].to_pylist(),
            shard_items["text"].combine_chunks(),
            window,
        )
        result = _add_shard_hits(
            materialize(result.drop("kept_text")) if shard else result, index, window
        )

    meets_threshold = (
        F.col("n_hit") * max_coverage.denominator
        >= F.col("n_words") * max_coverage.numerator
    )
    return result.withColumns(
        {
            "kept_text": F.when(F.isnotnull("text"), F.col("kept_text").cast("string")),
            "contaminated": (F.col("n_hit") > 0) & meets_threshold,
        }
    )


def _add_shard_hits(docs: DataFrame, index: BenchmarkIndex, window: int) -> DataFrame:
    """Merge the hits of one shard into the existing `hit_spans` and `item_ids`."""

    def merge_hits(
        texts: pa.Array, prev_spans: pa.Array, prev_item_ids: pa.Array
    ) -> Columns:
        words = _tokenize_normalized(texts)
        hits, new_item_ids = index.search(words)
        starts, stops, rows = merge_spans(
            *np.concatenate([hits, flatten_spans(prev_spans, words.bounds)], axis=1)
        )
        item_ids = [
            sorted(new.union(old) - {None})
            for new, old in zip(new_item_ids, prev_item_ids.to_pylist())
        ]
        n_hit = np.bincount(rows, stops - starts, len(texts))
        is_long = stops - starts >= window
        spans = nest_spans(starts, stops, rows, words.bounds)
        return (
            np.diff(words.bounds),
            n_hit,
            spans,
            item_ids,
            words.without(starts[is_long], stops[is_long]),
        )

    schema = f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>, kept_text binary"
    return with_arrow_columns(
        docs,
        merge_hits,
        [text_as_bytes(docs), docs["hit_spans"], docs["item_ids"]],
        schema,
    )
