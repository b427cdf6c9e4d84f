"""Cross-document passage deduplication using suffix trees partitioned by prefix.

As in ERA (Mansour et al., 2011), variable-length prefixes partition the suffixes into groups that fit in memory; see
`repeats`. Each group is one subtree. An internal node at depth `d` is a right-maximal repeat of `d` words. A second
tree, built over the reversed words preceding that node's suffixes, extends the repeat to the left. Its nodes are the
maximal repeats within the bounds of the group's segments.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.llm.arrays import (
    sizes_to_offsets,
    get_row_indices,
    concat_ranges,
    find_true_runs,
)
from crossdock.llm.repeats import (
    SEGMENTS_PER_GROUP,
    SegmentGroups,
    RepeatSearchConfig,
    remove_repeats,
)
from crossdock.llm.symbols import WordSequences


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, *, group_segments: int = SEGMENTS_PER_GROUP
) -> DataFrame:
    """Remove every span of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. All windows are matched against the
    original input. Adds `n_words`, `n_removed`, `removed_spans` (word offsets, end exclusive) and `kept_text`, which
    preserves the spacing of the remaining words. Null text has no words and stays null. Rows with the same id are not
    deduplicated against each other, and null ids sort last. `group_segments` controls the subtree size and does not
    affect the result.
    """
    if window < 2:
        raise ValueError("a window has at least 2 words")
    config = RepeatSearchConfig(
        WordSequences,
        _find_repeated_windows,
        window,
        within_document=False,
        group_segments=group_segments,
    )
    result = remove_repeats(docs, config, "n_words", "kept_text")
    return result.withColumn(
        "kept_text", F.when(F.isnotnull("text"), F.col("kept_text").cast("string"))
    )


def find_internal_nodes(
    subtree_ids: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the branching nodes of the compressed tries over `paths`, with one trie per value of `subtree_ids`.

    Each path is a zero-terminated row of positive symbols. Returns each node's depth, each node's leaf count, and
    the row indices of those leaves, concatenated in node order.
    """
    keys = np.zeros((len(paths), paths.shape[1] + 2), np.uint32)
    keys[:, 0], keys[:, 1:-1] = subtree_ids + 1, paths
    leaves = np.argsort(keys.view(f"S{4 * keys.shape[1]}").ravel(), kind="stable")
    keys = keys[leaves]
    # Longest common prefix (LCP) length of each leaf and the next; -1 at tree boundaries.
    lcp = ((keys[1:] == keys[:-1]) & (keys[1:] != 0)).argmin(axis=1) - 1

    nodes = [np.zeros((3, 0), np.int64)]
    for depth in np.unique(lcp[lcp >= 0]):
        first, last = find_true_runs(lcp >= depth)
        branch_points = np.flatnonzero(lcp == depth)
        is_branching = np.searchsorted(branch_points, last) > np.searchsorted(
            branch_points, first
        )
        nodes.append(
            np.stack([np.full_like(first, depth), first, last - first + 1])[
                :, is_branching
            ]
        )
    depths, starts, leaf_counts = np.concatenate(nodes, axis=1)
    return depths, leaf_counts, leaves[concat_ranges(starts, leaf_counts)]


def _paths(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    width = max(int(lengths.max()), 1)
    rows = sliding_window_view(np.pad(codes + 1, (0, width)), width)[starts]
    return rows * (np.arange(width) < lengths[:, None])


def _find_repeated_windows(groups: SegmentGroups, window: int) -> np.ndarray:
    codes = groups.symbols.codes
    bounds = groups.symbols.bounds
    anchors = bounds[:-1] + groups.lead
    right_paths = _paths(codes, anchors, bounds[1:] - anchors)
    left_paths = _paths(codes[::-1], len(codes) - anchors, groups.lead)

    right_depths, leaf_counts, segment_idx = find_internal_nodes(
        groups.group, right_paths
    )
    node_idx = get_row_indices(leaf_counts)
    is_candidate = right_depths[node_idx] + groups.lead[segment_idx] >= window
    node_idx = node_idx[is_candidate]
    segment_idx = segment_idx[is_candidate]

    left_depths, leaf_counts, leaf_idx = find_internal_nodes(
        node_idx, left_paths[segment_idx]
    )
    repeat_idx = get_row_indices(leaf_counts)
    segment_idx = segment_idx[leaf_idx]
    left_len = left_depths[repeat_idx]
    right_len = right_depths[node_idx[leaf_idx]]
    doc_rank = groups.doc_rank[segment_idx]
    is_duplicate = (left_len + right_len >= window) & (
        doc_rank
        > np.minimum.reduceat(doc_rank, sizes_to_offsets(leaf_counts)[:-1])[repeat_idx]
    )

    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        concat_ranges(
            (anchors[segment_idx] - left_len)[is_duplicate],
            (left_len + right_len - window + 1)[is_duplicate],
        )
    ] = True
    return is_repeated
