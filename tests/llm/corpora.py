"""Small synthetic corpora with edge cases, and pure-Python reference implementations of the operators."""

import os
import random
import re
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string"
Rows = Sequence[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  spaces, a no-break space and a trailing one ",
    "it's we'll THEY'RE 12345 ١٢٣ ½ İstanbul ß",
    "日本語のテキスト 🙂🙂 \x00 \x1c \x85   ﻿ \U0001e6c0 \U00010940",
    "<|endoftext|> a<|endoftext|><s></s><unk><0x41> ▁ low▁block \\ \\\\",
    "\n\n\nlines\n\n",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return all edge-case texts plus a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000), generate_text(2, 80)])
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(3, 80)),
        (None, generate_text(2, 80)),
        (None, None),
        (-(2**63), generate_text(3, 90)),
    ]


def generate_overlapping_documents(
    seed: int, count: int
) -> list[tuple[int | None, str | None]]:
    """Generate documents from shared passages, repeated phrases and noise; a third are duplicates of one text."""
    rng = random.Random(seed)
    passages = [generate_text(seed + i, 130, 40).split() for i in range(3)]

    def generate_fragment() -> list[str]:
        start = rng.randrange(60)
        return rng.choice(
            [
                rng.choice(passages)[start : start + rng.randrange(5, 75)],
                passages[0][:55],
                generate_text(rng.randrange(3), rng.randrange(1, 5), 2).split()
                * rng.randrange(70),
                generate_text(rng.randrange(10**9), rng.randrange(30), 3)
                .replace("w1", "é")
                .split(),
            ]
        )

    texts = [
        rng.choice("  \n").join(sum((generate_fragment() for _ in range(4)), []))
        for _ in range(count)
    ]
    texts[: count // 3] = [texts[0] + " " + generate_text(seed, 60)] * (count // 3)
    return list(zip(rng.sample(range(100, 10 * count + 100), count), texts))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def create_df_with_conflicting_columns(
    spark: SparkSession,
    rows: Sequence[tuple],
    *column_names: str,
    schema: str = DOCUMENT_SCHEMA,
) -> DataFrame:
    """Create a multi-partition DataFrame, adding `column_names`, a null column and a map column with a dotted name."""
    extra_columns = {name: F.lit("extra") for name in column_names}
    extra_columns |= {
        "lang": F.lit(None).cast("string"),
        "odd.name": F.create_map(F.lit(1), F.lit(2)),
    }
    return frame(spark, schema, rows).repartition(3).withColumns(extra_columns)


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def digest(data: bytes | str) -> str:
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def _doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def find_removed_positions(
    sequences: Sequence[tuple], window_size: int, within_document: bool
) -> list[set[int]]:
    """For each (doc_id, symbols) pair, return the positions covered by a window that duplicates an earlier one."""

    def iter_windows(doc_id, symbols):
        for start in range(len(symbols) - window_size + 1):
            yield start, symbols[start : start + window_size], (
                _doc_id_sort_key(doc_id),
                start * within_document,
            )

    first_seen = {}
    for sequence in sequences:
        for _, ngram, sort_key in iter_windows(*sequence):
            first_seen[ngram] = min(sort_key, first_seen.get(ngram, sort_key))
    duplicate_starts = [
        [
            start
            for start, ngram, sort_key in iter_windows(*row)
            if first_seen[ngram] < sort_key
        ]
        for row in sequences
    ]
    return [
        set().union(*(range(start, start + window_size) for start in starts))
        for starts in duplicate_starts
    ]


def find_benchmark_hits(docs: Rows, items: Rows, window_size: int) -> list[tuple]:
    """Return each document's ID, word count, matched word count and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_words) - window_size + 1, bool(item_words))):
            ngram_index[item_words[start : start + window_size]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for doc_id, doc_words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        spans = [
            slice(start, start + size)
            for size in ngram_sizes
            for start in range(len(doc_words) - size + 1)
        ]
        spans = [span for span in spans if doc_words[span] in ngram_index]
        matched_positions = {
            position for span in spans for position in range(span.start, span.stop)
        }
        item_ids = {
            str(item_id)
            for span in spans
            for item_id in ngram_index[doc_words[span]]
            if item_id is not None
        }
        results.append(
            (doc_id, len(doc_words), len(matched_positions), sorted(item_ids))
        )
    return results


def compute_similarity_groups(
    docs: Rows, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    """Compare all pairs and return each document's ID, shingle count, connected component's minimum ID, and degree."""
    shingle_sets = []
    for words in (tuple((text or "").encode().lower().split()) for _, text in docs):
        shingle_sets.append(
            {
                words[start : start + shingle_size]
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = [{i} for i in range(len(docs))]
    degrees = [0] * len(docs)
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            if components[i] is not components[j]:
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    component_ids = [
        min((docs[member][0] for member in component), key=_doc_id_sort_key)
        for component in components
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in docs),
            map(len, shingle_sets),
            component_ids,
            degrees,
        )
    )
