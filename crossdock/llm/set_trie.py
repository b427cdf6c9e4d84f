"""A prefix tree of ordered sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from crossdock.llm.arrays import get_row_indices, sorted_distinct

_MEMBERSHIP_CELLS = 1 << 24


def _common_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


class SetTrie:
    """A compressed trie over non-empty sets, given as ascending arrays with rare elements first.

    Paths are stored in reverse, from common to rare elements, so that similar sets share the longest possible prefix.
    A node is a range of the sorted paths, and it branches at the smallest depth where two adjacent paths in it diverge.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._elements = sorted_distinct(np.concatenate(sets))
        paths = [
            len(self._elements) - 1 - np.searchsorted(self._elements, members)[::-1]
            for members in sets
        ]
        self._numbers = sorted(
            range(len(sets)), key=lambda set_idx: paths[set_idx].astype(">u4").tobytes()
        )
        self._paths = [paths[set_idx] for set_idx in self._numbers]
        self._sizes = [len(path) for path in self._paths]
        self._forks = [_common_length(*pair) for pair in pairwise(self._paths)]

    def similar(
        self, probes: Sequence[np.ndarray], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) for matches with a Jaccard similarity of at least `threshold`."""
        batch_size = max(1, _MEMBERSHIP_CELLS // len(self._elements))
        for start in range(0, len(probes), batch_size):
            for set_idx, matches in self._traverse(
                probes[start : start + batch_size], threshold
            ):
                yield set_idx, start + matches

    def _traverse(
        self, probes: Sequence[np.ndarray], threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        n_elements = len(self._elements)
        probe_sizes = np.array([len(probe) for probe in probes])
        elements = np.concatenate([probe[::-1] for probe in probes])
        positions = np.minimum(
            np.searchsorted(self._elements, elements), n_elements - 1
        )
        in_trie = self._elements[positions] == elements
        probe_idx = get_row_indices(probe_sizes)[in_trie]
        rank = n_elements - 1 - positions[in_trie]
        membership = np.zeros((n_elements, len(probes)), np.uint8)
        membership[rank, probe_idx] = 1
        member_keys = probe_idx * n_elements + rank
        probe_ends = np.searchsorted(probe_idx, np.arange(len(probes)), "right")

        # Each entry holds a node's range, its parent's depth, the active probes, and their overlap with the path so far.
        stack = [
            (
                0,
                len(self._paths),
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), np.int64),
            )
        ]
        while stack:
            start, stop, parent_depth, active, overlap = stack.pop()
            path = self._paths[start]
            path_sizes = self._sizes[start:stop]
            depth = min(self._forks[start : stop - 1], default=len(path))
            overlap = (
                overlap
                + membership[path[parent_depth:depth]].sum(axis=0, dtype=np.int32)[
                    active
                ]
            )

            # Prune on an upper bound: at best, the rest of the probe or of the subtree's longest path also matches.
            cursor = np.searchsorted(
                member_keys, active * n_elements + (path[depth - 1] + 1 if depth else 0)
            )
            max_overlap = overlap + np.minimum(
                probe_ends[active] - cursor, max(path_sizes) - depth
            )
            min_union = probe_sizes[active] + np.maximum(
                depth - overlap, min(path_sizes) - max_overlap
            )
            is_candidate = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            if not is_candidate.any():
                continue
            active, overlap = active[is_candidate], overlap[is_candidate]
            if stop - start == 1:
                yield self._numbers[start], active
            else:
                child_offsets = [
                    start,
                    *(i + 1 for i in range(start, stop - 1) if self._forks[i] == depth),
                    stop,
                ]
                stack.extend(
                    (*child, depth, active, overlap)
                    for child in pairwise(child_offsets)
                )
