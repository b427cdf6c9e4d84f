"""Word-level and byte-level views of a batch of texts, with a common interface."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from crossdock.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    python_values,
    remove_spans,
)

_BYTES = np.arange(256)
_LOWER_ASCII = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Lookup tables from byte value to character class. A word is a maximal run of one class; class 0 marks separators.
NON_SPACE = np.uint8(~np.isin(_BYTES, list(string.whitespace.encode())))
ALPHANUMERIC = np.uint8(
    np.isin(_BYTES, list((string.ascii_letters + string.digits).encode()))
    | (_BYTES > 127)
)
WORDS_AND_MARKS = NON_SPACE + ALPHANUMERIC + np.uint8(3) * (_BYTES == ord("\n"))


def _slice_bytes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


class ByteSequences:
    """A batch of texts as byte sequences. The bytes of text `i` are `codes[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array) -> None:
        self.codes, self.bounds = flatten_bytes(texts)

    def hashes(self) -> np.ndarray:
        return self.codes

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        return _slice_bytes(self.codes, starts, stops)

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        return remove_spans(self.codes, self.bounds, starts, stops)


class WordSequences:
    """A batch of texts as dictionary-encoded words. Text `i` has `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    def __init__(
        self,
        texts: pa.Array,
        class_table: np.ndarray = NON_SPACE,
        *,
        lower_ascii: bool = False
    ) -> None:
        self._data, self._text_bounds = flatten_bytes(texts)
        byte_classes = class_table.take(self._data)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self._text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        self._starts = boundaries[word_runs]
        self._stops = boundaries[word_runs + 1]
        self.bounds = np.searchsorted(self._starts, self._text_bounds)

        runs = to_binary_array(
            _LOWER_ASCII.take(self._data) if lower_ascii else self._data, boundaries
        )
        encoded = runs.take(word_runs).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, python_values(self.vocabulary)), np.uint64
        )[self.codes]

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the original bytes of each word span."""
        return _slice_bytes(self._data, self._starts[starts], self._stops[stops - 1])

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes of each text with the given sorted word spans and their trailing separators removed."""
        text_ends = self._text_bounds[np.searchsorted(self.bounds, stops)]
        next_word_starts = np.append(self._starts, len(self._data))[stops]
        return remove_spans(
            self._data,
            self._text_bounds,
            self._starts[starts],
            np.minimum(next_word_starts, text_ends),
        )
