"""Byte-level substring deduplication using suffix arrays sorted by hash comparison.

Polynomial prefix hashes (Karp and Rabin, 1987) compare any two substrings in constant time, so a binary search finds
the longest common prefix (LCP) of two suffixes, and the next byte determines their order. A merge sort uses this
comparator. The result is verified against the raw bytes and re-sorted with a new base after a hash collision. See
`repeats` for how the corpus is partitioned into groups.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from crossdock.llm.arrays import run_start_mask, get_row_indices, concat_ranges
from crossdock.llm.repeats import (
    SEGMENTS_PER_GROUP,
    SegmentGroups,
    RepeatSearchConfig,
    remove_repeats,
)
from crossdock.llm.symbols import ByteSequences

_PRIME = 2**31 - 1
_HEAD_BYTES = 8
_MAX_ATTEMPTS = 64


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, *, group_segments: int = SEGMENTS_PER_GROUP
) -> DataFrame:
    """Remove every span of `window` consecutive UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id` (nulls last), then by start offset. They may overlap, never cross document
    boundaries, and are all matched against the original input. Adds `n_bytes`, `n_removed`, `removed_spans` (byte
    offsets, end exclusive) and `kept_bytes`, which is binary because a removal can split a multi-byte character.
    Null text is treated as empty. `group_segments` controls the suffix array size and does not affect the result.
    """
    if window < _HEAD_BYTES:
        raise ValueError(f"a window has at least {_HEAD_BYTES} bytes")
    config = RepeatSearchConfig(
        ByteSequences,
        _find_repeated_windows,
        window,
        within_document=True,
        group_segments=group_segments,
    )
    return remove_repeats(docs, config, "n_bytes", "kept_bytes")


def merge_sort(
    sizes: np.ndarray, less_than: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the indices that stably sort each consecutive list of the given `sizes`, vectorized across lists."""
    positions = concat_ranges(0, sizes)
    list_sizes = np.repeat(sizes, sizes)
    order, width = np.arange(len(positions)), 1
    active = np.flatnonzero(list_sizes > 1)
    while len(active):
        in_right_run = (positions[active] & width) != 0
        right_idx = active[in_right_run]
        left_items = order[active[~in_right_run]]
        right_items = order[right_idx]
        rank = positions[right_idx] % width
        # Binary search the left run for each right item's insertion point; left items then fill the gaps in order.
        insert_idx = right_idx - rank - width
        for step in (*(width >> shift for shift in range(1, width.bit_length())), 1):
            insert_idx += step * ~less_than(right_items, order[insert_idx + step - 1])
        order[active] = -1
        # The running maximum only matters if comparisons are inconsistent, where it prevents items from being lost.
        order[np.maximum.accumulate(insert_idx) + rank] = right_items
        order[active[order[active] < 0]] = left_items
        width *= 2
        active = active[list_sizes[active] > width]
    return order


class SuffixSorter:
    """Sorts suffixes of `data`, each truncated to a depth of at least 8 bytes."""

    def __init__(self, data: np.ndarray, modulus: int = _PRIME) -> None:
        self._data = np.pad(data, (0, _HEAD_BYTES))
        self._modulus = modulus
        self._heads = np.ndarray(len(data) + 1, ">u8", self._data, strides=1)
        self._bases = np.random.default_rng(0)
        self._hash_prefixes()

    def sort(
        self, starts: np.ndarray, depths: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes within consecutive lists of the given `sizes`. All suffixes in a list have the same depth.

        Returns the sort order and a mask over it that marks the start of each run of equal strings.
        """
        heads = self._heads[starts].astype(np.uint64)

        def less_than(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_less = heads[left] < heads[right]
            ties = np.flatnonzero(heads[left] == heads[right])
            starts_a = starts[left[ties]]
            starts_b = starts[right[ties]]
            depth = depths[left[ties]]
            lcp = self._common_length(starts_a, starts_b, depth)
            is_less[ties] = (lcp < depth) & (
                self._data[starts_a + lcp] < self._data[starts_b + lcp]
            )
            return is_less

        non_first_idx = np.flatnonzero(concat_ranges(0, sizes))
        for _ in range(_MAX_ATTEMPTS):
            order = merge_sort(sizes, less_than)
            # The first 8 bytes are compared without hashing, so only adjacent suffixes that tie on them need verifying.
            ties = non_first_idx[
                heads[order[non_first_idx - 1]] == heads[order[non_first_idx]]
            ]
            starts_a, starts_b, depth = (
                starts[order[ties - 1]],
                starts[order[ties]],
                depths[order[ties]],
            )
            lcp = self._common_length(starts_a, starts_b, depth)
            is_sorted = (lcp == depth) | (
                self._data[starts_a + lcp] < self._data[starts_b + lcp]
            )
            if is_sorted.all() and self._agree(starts_a, starts_b, lcp):
                is_run_start = np.ones(len(starts), bool)
                is_run_start[ties] = lcp < depth
                return order, is_run_start
            self._hash_prefixes()
        raise RuntimeError(f"hashes collided for each of {_MAX_ATTEMPTS} bases")

    def _hash_prefixes(self) -> None:
        base = int(self._bases.integers(2, self._modulus))
        powers = np.ones(1, np.int64)
        while (n_missing := len(self._data) - len(powers)) > 0:
            powers = np.append(
                powers,
                powers[:n_missing]
                * pow(base, len(powers), self._modulus)
                % self._modulus,
            )
        self._powers, self._sums = powers, np.append(0, np.cumsum(powers * self._data))

    def _same_hash(
        self, starts_a: np.ndarray, starts_b: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        hash_a, hash_b = (
            (self._sums[start + length] - self._sums[start]) % self._modulus
            for start in (starts_a, starts_b)
        )
        return (
            hash_a * self._powers[starts_b] - hash_b * self._powers[starts_a]
        ) % self._modulus == 0

    def _common_length(
        self, starts_a: np.ndarray, starts_b: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length of suffixes whose first 8 bytes match. Collisions can only inflate it."""
        lcp = depth.copy()
        mismatches = np.flatnonzero(~self._same_hash(starts_a, starts_b, depth))
        starts_a = starts_a[mismatches]
        starts_b = starts_b[mismatches]
        low = np.full(len(mismatches), _HEAD_BYTES)
        high = depth[mismatches]
        while (high - low > 1).any():
            mid = (low + high) >> 1
            is_match = self._same_hash(starts_a, starts_b, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid)
        lcp[mismatches] = low
        return lcp

    def _agree(
        self, starts_a: np.ndarray, starts_b: np.ndarray, length: np.ndarray
    ) -> bool:
        """Check that the raw bytes match over the given lengths, comparing 8 bytes at a time from the end."""
        while len(length):
            length = np.maximum(length - _HEAD_BYTES, 0)
            if (self._heads[starts_a + length] != self._heads[starts_b + length]).any():
                return False
            starts_a, starts_b, length = [
                array[length > 0] for array in (starts_a, starts_b, length)
            ]
        return True


def _find_repeated_windows(groups: SegmentGroups, window: int) -> np.ndarray:
    data = groups.symbols.codes
    bounds = groups.symbols.bounds
    sorter = SuffixSorter(data)

    def has_earlier_copy(
        starts: np.ndarray,
        depths: np.ndarray,
        bucket_ids: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        bucket_order = np.argsort(bucket_ids, kind="stable")
        sizes = np.diff(
            np.flatnonzero(run_start_mask(bucket_ids[bucket_order])),
            append=len(bucket_ids),
        )
        order, is_run_start = sorter.sort(
            starts[bucket_order], depths[bucket_order], sizes
        )
        suffixes = bucket_order[order]
        is_duplicate = np.zeros(len(starts), bool)
        first_positions = np.minimum.reduceat(
            positions[suffixes], np.flatnonzero(is_run_start)
        )
        is_duplicate[suffixes] = (
            positions[suffixes] > first_positions[np.cumsum(is_run_start) - 1]
        )
        return is_duplicate

    # Sort whole segments first: if a segment is a duplicate, all its windows can be marked at once.
    lengths = np.diff(bounds)
    positions = np.unique(groups.doc_rank, return_inverse=True)[1] << 32 | groups.start
    is_duplicate_segment = has_earlier_copy(
        bounds[:-1], lengths, groups.group * 2 * window + lengths, positions
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[
        concat_ranges(
            bounds[:-1][is_duplicate_segment],
            lengths[is_duplicate_segment] - window + 1,
        )
    ] = True

    # Then sort all windows of the remaining segments. Equal windows have the same offset from their anchor.
    has_candidates = np.bincount(groups.group, ~is_duplicate_segment)[groups.group] > 1
    n_windows = (lengths - window + 1) * (has_candidates & ~is_duplicate_segment)
    segment_idx = get_row_indices(n_windows)
    offsets = concat_ranges(0, n_windows)
    starts = bounds[segment_idx] + offsets
    bucket_ids = (groups.group * window + groups.lead)[segment_idx] - offsets
    is_repeated[starts] = has_earlier_copy(
        starts,
        np.full(len(starts), window),
        bucket_ids,
        positions[segment_idx] + offsets,
    )
    return is_repeated
