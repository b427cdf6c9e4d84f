"""Ragged arrays stored as flat values and offsets. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + sizes[i])` for every `i`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first position and wherever any column differs from its previous value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On integers, sorting is several times faster than hash-based `np.unique`."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row of a flat array. Return sorted starts, stops and rows."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    rows = rows[order]
    is_new_span = run_start_mask(rows)
    is_new_span[1:] |= starts[1:] > max_stops[:-1]
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)], rows[is_new_span]


def iter_chunk_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most `max_values` values in total. A longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers using the shifts and multipliers of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def gram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of `ngram_size` values, in about log2(ngram_size) passes."""
    values = values.astype(np.uint64, copy=False)
    hashes, window_size = values, 1
    for bit in f"{ngram_size:b}"[1:]:
        hashes = (
            hashes[:-window_size] * np.uint64(pow(_ODD_MULTIPLIER, window_size, 2**64))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_ODD_MULTIPLIER) + values[window_size:]
            window_size += 1
    return splitmix64(hashes)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def nest_spans(
    starts: np.ndarray, stops: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group the sorted spans of a flat array into one list of (start, stop) per row, relative to the row's start."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
    )
    return to_list_array(spans, np.searchsorted(rows, np.arange(len(offsets))))


def flatten_spans(
    nested_spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-row spans into starts, stops and rows, treating null lists as empty. Inverse of `nest_spans`."""
    rows = get_row_indices(nested_spans.value_lengths().fill_null(0).to_numpy())
    starts, stops = (
        column.to_numpy() + offsets[rows] for column in nested_spans.flatten().flatten()
    )
    return starts, stops, rows


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove the given spans from each row of bytes. The spans must be sorted, disjoint and non-empty."""
    edges = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return to_binary_array(
        data[keep_mask],
        offsets - sizes_to_offsets(stops - starts)[np.searchsorted(starts, offsets)],
    )


def python_values(column: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy array of Python objects. Much faster than `to_pylist`."""
    return column.to_numpy(zero_copy_only=False)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat Unicode code points and offsets of `texts`."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), sizes_to_offsets([len(text) for text in texts])
