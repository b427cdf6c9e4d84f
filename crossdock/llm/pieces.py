"""SentencePiece encoding with sampled segmentations (Kudo, "Subword Regularization", 2018), and lossless decoding.

The segmentations of a text form a lattice, which is sampled by forward filtering and backward sampling: the forward
pass sums the path weights up to each position, and the backward pass samples a path in proportion to its weight. The
lattice splits into independent blocks wherever no piece contains a pair of adjacent characters, which happens about
once per word, so the forward pass is vectorized across blocks.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crossdock.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_code_points,
    flatten_bytes,
    to_list_array,
    splitmix64,
    iter_chunk_slices,
    python_values,
    concat_ranges,
)
from crossdock.llm.corpus import text_as_string
from crossdock.llm.tasks import Columns, with_arrow_columns

_SPACE_MARK = "▁"
_CHUNK_CHARACTERS = 1 << 19
# Force a piece boundary at this interval in runs with no natural break, to bound the iteration count and lattice size.
_MAX_BLOCK_LENGTH = 1024
_NO_PIECE = -1


class SentencePieceModel:
    """A SentencePiece model with byte fallback, stored as a trie of weighted pieces.

    Weights are probabilities raised to the power `alpha`. A BPE model has ranks instead of probabilities, so its
    probabilities are estimated with Zipf's law. Texts are not normalized, because normalization is irreversible.
    """

    def __init__(self, model_path: str, alpha: float = 1.0) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._unknown = model.unk_id()
        if self._unknown in self._byte_ids:
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text"
            )
        is_special = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ")
            for i in ids
            if not any(f(i) for f in is_special)
        }
        piece_bytes = {i: piece.encode() for i, piece in pieces.items()}
        piece_bytes |= {int(i): bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        self._spellings = pa.array([piece_bytes.get(i, b"") for i in ids])
        self._prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )

        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights[list(pieces)].sum())
        self.log_weights = np.append(alpha * scores, -np.inf)
        self._index_pieces(pieces)

    def _index_pieces(self, pieces: dict[int, str]) -> None:
        """Build the trie, with edges keyed by parent node and character id.

        Character ids start at 1, and characters that occur in multi-character pieces come first.
        """
        joinable_chars = sorted(
            {char for piece in pieces.values() if len(piece) > 1 for char in piece}
        )
        alphabet = joinable_chars + sorted(
            {piece for piece in pieces.values() if len(piece) == 1}
            - set(joinable_chars)
        )
        char_to_id = {char: char_id for char_id, char in enumerate(alphabet, 1)}
        self._letters = np.zeros(ord(max(alphabet)) + 2, np.int32)
        self._letters[[ord(char) for char in alphabet]] = list(char_to_id.values())
        self._joinable = np.zeros(
            (len(joinable_chars) + 2, len(joinable_chars) + 2), bool
        )
        self._radix, self._longest = len(alphabet) + 1, max(map(len, pieces.values()))

        edges, node_to_piece = {}, {}
        for piece_id, piece in pieces.items():
            node, char_ids = -1, [char_to_id[char] for char in piece]
            for char_id in char_ids:
                node = edges.setdefault((node + 1) * self._radix + char_id, len(edges))
            node_to_piece[node] = piece_id
            self._joinable[char_ids[:-1], char_ids[1:]] = True
        self._edges = pd.Index(list(edges))
        self._piece_at = np.array(
            [node_to_piece.get(node, _NO_PIECE) for node in range(len(edges))], np.int32
        )

    def encode(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        """Sample a list of piece ids for each text. Each sample depends only on the text and its 64-bit seed."""
        code_points, offsets = to_code_points(
            [text and self._prefix + text for text in python_values(texts)]
        )
        char_ids = self._letters.take(code_points, mode="clip")
        joinable_ids = np.minimum(char_ids, len(self._joinable) - 1)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            joinable_ids[:-1] * len(self._joinable) + joinable_ids[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for block in np.flatnonzero(np.diff(boundaries) > _MAX_BLOCK_LENGTH):
            is_boundary[
                boundaries[block] : boundaries[block + 1] : _MAX_BLOCK_LENGTH
            ] = True
        boundaries = np.flatnonzero(is_boundary)

        # Each position has its own RNG counter, so a sample does not depend on the other rows in the batch.
        counters = concat_ranges(seeds, np.diff(offsets)).view(np.uint64)
        piece_ending_at = np.full(len(code_points), _NO_PIECE, np.int32)
        for chunk in iter_chunk_slices(boundaries, _CHUNK_CHARACTERS):
            chunk_boundaries = boundaries[chunk.start : chunk.stop + 1]
            encoded_blocks = to_binary_array(
                char_ids, char_ids.itemsize * chunk_boundaries
            ).dictionary_encode()
            data, byte_offsets = flatten_bytes(encoded_blocks.dictionary)
            block_offsets = byte_offsets // char_ids.itemsize
            lattice = self._lattice(data.view(char_ids.dtype), block_offsets)
            cdf = self._filter_forward(lattice, block_offsets)

            pos = chunk_boundaries[1:] - 1
            lattice_pos = block_offsets[encoded_blocks.indices.to_numpy() + 1] - 1
            starts = chunk_boundaries[:-1]
            while len(pos):
                length_idx = _sample_categorical(
                    cdf,
                    lattice_pos,
                    (splitmix64(counters[pos]) >> 40).astype(np.float32) / 2**24,
                )
                piece_ending_at[pos] = lattice[length_idx, lattice_pos]
                active = np.flatnonzero(pos - length_idx > starts)
                step = length_idx[active] + 1
                pos = pos[active] - step
                lattice_pos = lattice_pos[active] - step
                starts = starts[active]

        ends = np.flatnonzero(piece_ending_at != _NO_PIECE)
        return self._with_byte_fallback(
            piece_ending_at[ends], code_points[ends], np.searchsorted(ends, offsets)
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to UTF-8 bytes."""
        data, piece_offsets = flatten_bytes(
            self._spellings.take(piece_ids.flatten()).fill_null(b"")
        )
        texts = to_binary_array(
            data,
            piece_offsets[
                sizes_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        without_prefix = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(texts, self._prefix), without_prefix, texts)

    def _lattice(self, char_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the lattice, where `[n, i]` is the id of the piece of `n + 1` characters that ends at position `i`.

        A single character with no piece gets the unknown id.
        """
        lattice = np.full((self._longest, len(char_ids)), _NO_PIECE, np.int32)
        next_char_ids = np.append(char_ids, 0)
        next_char_ids[offsets] = 0
        pos = np.arange(len(char_ids))
        keys = char_ids.astype(np.int64)
        for pieces in lattice:
            nodes = self._edges.get_indexer(keys)
            matched = np.flatnonzero(nodes >= 0)
            pos, nodes = pos[matched], nodes[matched]
            pieces[pos] = self._piece_at[nodes]
            pos += 1
            keys = (nodes + 1) * self._radix + next_char_ids[pos]
        lattice[0, lattice[0] == _NO_PIECE] = self._unknown
        return lattice

    def _filter_forward(self, lattice: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the forward pass and return the CDF of the piece length at each position.

        Entry `[n, i]` is the probability that a piece ending at position `i` has at most `n + 1` characters.
        """
        cdf = np.ones(lattice.shape, np.float32)
        pos, stops = offsets[:-1], offsets[1:]
        # Row `n` holds the total log weight of all paths that end `n + 1` characters before `pos`.
        log_forward = np.zeros((1, len(pos)))
        while len(pos):
            scores = (
                log_forward
                + self.log_weights[lattice[: len(log_forward)].take(pos, axis=1)]
            )
            max_scores = scores.max(axis=0)
            sums = np.exp((scores - max_scores).astype(np.float32))
            for prev_row, row in zip(sums, sums[1:]):
                row += prev_row
            cdf[: len(log_forward), pos] = sums / sums[-1]
            active = np.flatnonzero(pos + 1 < stops)
            log_forward = np.vstack(
                [max_scores + np.log(sums[-1]), log_forward[: self._longest - 1]]
            ).take(active, axis=1)
            pos, stops = pos[active] + 1, stops[active]
        return cdf

    def _with_byte_fallback(
        self, ids: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        is_unknown = ids == self._unknown
        if not is_unknown.any():
            return to_list_array(ids, offsets)
        widths = np.ones(len(ids), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        utf8_bytes = np.frombuffer(
            code_points[is_unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids, widths)
        ids[ids == self._unknown] = self._byte_ids[utf8_bytes]
        return to_list_array(ids, sizes_to_offsets(widths)[offsets])


def _sample_categorical(
    cdf: np.ndarray, positions: np.ndarray, uniform: np.ndarray
) -> np.ndarray:
    """Sample by inverse CDF: for each position, return the first row of `cdf` that exceeds its `uniform` value."""
    samples = np.zeros(len(positions), np.int64)
    pending = np.flatnonzero(cdf[0][positions] <= uniform)
    for row in range(1, len(cdf)):
        if not len(pending):
            break
        samples[pending] = row
        pending = pending[cdf[row][positions[pending]] <= uniform[pending]]
    return samples


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    key: str = "doc_id",
    seed: int = 0,
    alpha: float = 0.5,
) -> DataFrame:
    """Add `piece_ids`, a sampled segmentation of the text, and `lossless`, whether it decodes to the original text.

    Sampling depends only on the text, the `key` column and `seed`, so it is deterministic across task retries,
    partitionings and duplicate rows. A null key is treated like any other key. Change `seed` for each epoch.
    An `alpha` of 0 samples segmentations uniformly, while high values always pick the most likely one.
    Out-of-vocabulary characters fall back to byte pieces. A null or empty text has no pieces, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    model = SentencePieceModel(model_path, alpha)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> Columns:
        piece_ids = model.encode(texts, seeds.to_numpy())
        return piece_ids, pc.equal(model.decode(piece_ids), texts.cast(pa.binary()))

    inputs = [text_as_string(docs), F.xxhash64(F.lit(seed), docs[key].cast("string"))]
    schema = "piece_ids array<int>, lossless boolean"
    return with_arrow_columns(
        docs, encode_batch, inputs, schema, portion_bytes=_CHUNK_CHARACTERS
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `piece_ids` into a new `decoded_text` column.

    Nulls and control pieces decode to an empty string, byte pieces that are not valid UTF-8 become U+FFFD, and an id
    outside the model's vocabulary raises an error.
    """
    model = SentencePieceModel(model_path)
    decoded_df = with_arrow_columns(
        df, lambda ids: [model.decode(ids)], [df["piece_ids"]], "decoded_text binary"
    )
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_text").cast("string"))
    )
