"""Exact token counts for a byte-level BPE vocabulary, without materializing the tokens.

Most pre-tokens match a vocabulary entry exactly. An entry is not guaranteed to encode as itself, since the merge order
may split it differently, so each entry is encoded once before the job starts. Entries verified to produce one token
are counted by lookup, and BPE merges run only on the remaining pre-tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, normalizers
from tokenizers.models import Model

from crossdock.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    to_code_points,
    python_values,
    row_sums,
)
from crossdock.llm.corpus import text_as_string
from crossdock.llm.tasks import Columns, with_arrow_columns

# Byte-level pre-tokenizers split text into these contractions and into runs of a single character class.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE_SPACE: r"\s"}
# Printable bytes, which byte-level vocabularies map to themselves.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_PLACEHOLDERS = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(256)) - _VISIBLE_BYTES))
}
_BYTE_TO_UNICODE = "".join(
    chr(_BYTE_PLACEHOLDERS.get(byte, byte)) for byte in range(256)
)
# Unicode has letters and numbers only in its first four planes.
_LETTER_PLANES = range(0x40000)
_SURROGATES = range(0xD800, 0xE000)
_COUNT_CACHE_SIZE = 400_000
# Larger chunks have a lower proportion of distinct pre-tokens.
_CHUNK_BYTES = 1 << 21


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the decoded vocabulary entries that encode to exactly one token in isolation."""
    model = tokenizer.model
    decoder = tokenizer.decoder
    texts = (
        decoder.decode([entry])
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    )
    return frozenset(text for text in texts if _count_bpe_tokens(model, text) == 1)


def _count_bpe_tokens(model: Model, pre_token: str) -> int:
    return len(
        model.tokenize(pre_token.encode().decode("latin-1").translate(_BYTE_TO_UNICODE))
    )


def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class using `tokenizers`, whose Unicode version may differ from Python's."""
    characters = "".join(
        chr(code_point)
        for code_point in _LETTER_PLANES
        if code_point not in _SURROGATES
    )
    class_table = np.full(len(_LETTER_PLANES) + 1, _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        code_points, _ = to_code_points(
            [normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(characters)]
        )
        class_table[code_points] = char_class
    return class_table


def _pre_tokenize(
    texts: Sequence[str], class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened pre-tokens of `texts` and each text's offsets into them."""
    code_points, bounds = to_code_points(texts)
    char_classes = class_table.take(code_points, mode="clip")
    is_boundary = np.append(run_start_mask(char_classes), True)

    # If text follows a whitespace run, the run's last character is split off. A space then prefixes the next run.
    is_boundary[bounds] = False
    last_whitespace = np.flatnonzero((char_classes == _WHITE_SPACE) & is_boundary[1:])
    is_boundary[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
    is_boundary[last_whitespace] = is_boundary[bounds] = True

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    remaining_chars = (
        bounds[np.searchsorted(bounds, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(contraction)]
        for offset, character in enumerate(contraction):
            matches = matches[code_points[matches + offset] == ord(character)]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True

    data = np.frombuffer("".join(texts).encode(), np.uint8)
    boundaries = np.flatnonzero(is_boundary)
    byte_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
    return to_binary_array(data, byte_offsets[boundaries]), np.searchsorted(
        boundaries, bounds
    )


class TokenCounter:
    """Counts tokens using a `tokenizers` file, without added BOS/EOS tokens, truncation or padding."""

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        config = json.loads(tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or config["model"]["type"] != "BPE"
            or config["model"]["dropout"]
            or [
                pre_tokenizer.get(key)
                for key in ("type", "use_regex", "add_prefix_space")
            ]
            != ["ByteLevel", True, False]
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._kinds = _build_char_class_table()
        self._whole = find_single_token_strings(tokenizer)
        self._model = tokenizer.model
        self._merged = None

    def count(self, text: str) -> int:
        return int(self.count_each([text])[0])

    def count_each(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text. Each distinct pre-token is looked up only once."""
        # The LRU cache cannot be serialized to the executors, so each task creates its own lazily.
        cached_count = self._merged = self._merged or lru_cache(_COUNT_CACHE_SIZE)(
            partial(_count_bpe_tokens, self._model)
        )
        parts = [self._special.split(text) for text in texts]
        pre_tokens, part_bounds = _pre_tokenize(
            list(chain.from_iterable(parts)), self._kinds
        )
        encoded = pre_tokens.dictionary_encode()
        distinct_pre_tokens = python_values(encoded.dictionary.cast(pa.string()))
        token_counts = np.array(
            [
                1 if pre_token in self._whole else cached_count(pre_token)
                for pre_token in distinct_pre_tokens
            ],
            np.int64,
        )
        n_parts = np.fromiter(map(len, parts), np.int64)
        return (
            row_sums(
                token_counts[encoded.indices.to_numpy()],
                part_bounds[sizes_to_offsets(n_parts)],
            )
            + n_parts
            - 1
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, which is 0 for null or empty text. A special token appearing in the text counts as one token."""
    counter = TokenCounter(tokenizer_path)

    def count_batch(texts: pa.Array) -> Columns:
        return [counter.count_each(python_values(texts))]

    return with_arrow_columns(
        docs,
        count_batch,
        [text_as_string(docs)],
        "n_tokens long",
        portion_bytes=_CHUNK_BYTES,
    )
