"""Text fingerprints whose similarity estimates how well one text would compress given the other.

This is the Lempel-Ziv Jaccard measure of Raff and Nicholas (2017). A text is parsed into its set of LZ78 dictionary
phrases, which is represented by its smallest hashes (a bottom-k MinHash signature).
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from crossdock.llm.arrays import python_values, sorted_distinct
from crossdock.llm.corpus import text_as_string
from crossdock.llm.tasks import Columns, with_arrow_columns

SIGNATURE_SIZE = 256
_HASH_DTYPE = ">u4"


def extract_lz_phrases(text: str) -> set[str]:
    """Parse `text` from left to right into LZ78 phrases, each the shortest string that is not already a phrase."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def compute_signature(text: str, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Return the `size` smallest distinct 32-bit phrase hashes in ascending order."""
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, extract_lz_phrases(text))),
        np.uint32,
    )
    return sorted_distinct(hashes)[:size].astype(_HASH_DTYPE)


def likeness(left: np.ndarray, right: np.ndarray, size: int = SIGNATURE_SIZE) -> float:
    """Estimate the Jaccard similarity of two signatures; exact up to `size` phrases in total, 1 if both are empty."""
    merged = np.sort(np.concatenate([left, right]))
    shared_idx = np.flatnonzero(merged[1:] == merged[:-1])
    sample_size = min(size, len(merged) - len(shared_idx))
    return (
        np.count_nonzero(shared_idx - np.arange(len(shared_idx)) < size) / sample_size
        if sample_size
        else 1.0
    )


def add_fingerprints(
    docs: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add `fingerprint`, the hex-encoded signature of `text`. It is empty for a null or empty text.

    `compare_with` maps names to additional text columns. Each adds `<name>_fingerprint` and `near_<name>`, its
    similarity to `fingerprint`. A text repeated within a batch, in any of these columns, is parsed only once.
    """
    other_cols = dict(compare_with or {})

    def fingerprint_batch(*columns: pa.Array) -> Columns:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        signatures = [
            compute_signature(text, size) for text in python_values(encoded.dictionary)
        ]
        hex_values = pa.array([signature.tobytes().hex() for signature in signatures])
        text_idx, *other_indices = encoded.indices.to_numpy().reshape(len(columns), -1)
        result = [hex_values.take(text_idx)]
        for idx in other_indices:
            result += [
                hex_values.take(idx),
                [
                    likeness(signatures[a], signatures[b], size)
                    for a, b in zip(text_idx, idx)
                ],
            ]
        return result

    inputs = [text_as_string(docs, column) for column in ("text", *other_cols.values())]
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"{name}_fingerprint string, near_{name} double" for name in other_cols),
        ]
    )
    return with_arrow_columns(
        docs, fingerprint_batch, inputs, schema, portion_bytes=1 << 21
    )


def compare_fingerprints(
    df: DataFrame, left_col: str, right_col: str, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add `likeness`, the similarity of two fingerprint columns. Null is treated as the fingerprint of empty text."""

    def compare(*columns: pa.Array) -> Columns:
        pairs = zip(*map(python_values, columns))
        return [
            [
                likeness(
                    *(np.frombuffer(bytes.fromhex(fp), _HASH_DTYPE) for fp in pair),
                    size,
                )
                for pair in pairs
            ]
        ]

    return with_arrow_columns(
        df,
        compare,
        [text_as_string(df, left_col), text_as_string(df, right_col)],
        "likeness double",
    )
