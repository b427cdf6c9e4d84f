"""Encode word shingles as 64-bit integers with a global ordering that puts rare shingles first."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crossdock.llm.arrays import (
    sizes_to_offsets,
    gram_hashes,
    concat_ranges,
    sorted_distinct,
)
from crossdock.llm.symbols import WordSequences
from crossdock.llm.tasks import aggregate_counters

_NUM_COUNTERS = 1 << 20


def _hash_shingles(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the shingle start positions within them, the shingle hashes and their per-text offsets.

    The word hashes of texts shorter than `length` are zero-padded.
    """
    words = WordSequences(texts, lower_ascii=True)
    sizes = np.diff(words.bounds)
    padded_offsets = sizes_to_offsets(np.maximum(sizes, length))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], sizes)] = words.hashes()
    counts = np.maximum(sizes - length + 1, sizes > 0)
    starts = concat_ranges(padded_offsets[:-1], counts)
    return (
        padded_hashes,
        starts,
        gram_hashes(padded_hashes, length)[starts],
        sizes_to_offsets(counts),
    )


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_NUM_COUNTERS - 1)).view(np.int64)


class Shingler:
    """Builds ordered shingle sets. A shingle's top byte encodes its frequency, and the other 56 bits are its hash.

    Frequency is estimated from two fixed-size counter tables over all `texts`. One identifies heavy hitters, such as
    boilerplate shingles. The other ranks the remaining shingles by word frequency, which still works when there are
    far more shingles than counters. The ordering does not affect the join result, but a good one gives fewer candidates.
    """

    def __init__(self, texts: DataFrame, length: int) -> None:
        def update_counts(table: np.ndarray, batch: pa.RecordBatch) -> None:
            words, _, shingles, _ = _hash_shingles(batch["text"], length)
            np.add.at(table[0], _counter_indices(words), 1)
            np.add.at(table[1], _counter_indices(shingles), 1)

        word_counts, shingle_counts = aggregate_counters(
            texts.select("text"), update_counts, (2, _NUM_COUNTERS)
        )
        self._length = length
        self._word_levels = np.log2(
            np.maximum(word_counts / (np.median(word_counts) + 1), 1)
        ).astype(np.uint8)
        relative_counts = np.maximum(
            shingle_counts / (1.5 * np.median(shingle_counts) + 8), 1
        )
        self._shingle_levels = np.minimum(
            np.ceil(np.log2(relative_counts) / 2), 7
        ).astype(np.uint8)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles in ascending order."""
        words, starts, shingles, offsets = _hash_shingles(texts, self._length)
        level_sums = sizes_to_offsets(self._word_levels[_counter_indices(words)])
        word_scores = np.minimum(
            2
            * (level_sums[starts + self._length] - level_sums[starts])
            // self._length,
            31,
        )
        frequency_scores = (
            self._shingle_levels[_counter_indices(shingles)] << 5 | word_scores
        ).view(np.uint64)
        return [
            sorted_distinct(row)
            for row in np.split(frequency_scores << 56 | shingles >> 8, offsets[1:-1])
        ]
