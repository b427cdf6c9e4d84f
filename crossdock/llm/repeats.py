"""Find repeated windows in a corpus, using groups that fit in memory. Shared by both suffix-based operators.

Shuffling every suffix would shuffle the corpus once per symbol in a window, so suffixes are sampled by content.
Each window selects one *anchor*, the position of its smallest n-gram hash (a minimizer; Roberts et al., 2004).
Identical windows select the same anchor, so the suffixes that start there share a *prefix*, and grouping by that
prefix misses no repeats. Consecutive windows with the same anchor are shuffled together as one text *segment*, and
only if its prefix occurs at least twice. Hashes are used only for grouping: repeats are verified on the symbols.

A skewed prefix with too many segments is salted into several groups, each with a copy of its earliest segment. This
resolves exact duplicates in one round, however many there are. Unresolved windows are regrouped by a longer prefix,
and finally by the whole window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    flatten_spans,
    gram_hashes,
    merge_spans,
    get_row_indices,
    iter_chunk_slices,
    concat_ranges,
    nest_spans,
    find_true_runs,
)
from crossdock.llm.corpus import (
    doc_rank,
    select_keyed_texts,
    document_join_condition,
    bloom_filter_join,
    split_by_bloom_filter,
    text_as_bytes,
)
from crossdock.llm.symbols import ByteSequences, WordSequences
from crossdock.llm.tasks import (
    Columns,
    split_batches,
    map_batches,
    stored_step,
    with_arrow_columns,
)
from crossdock.sources.scratch import materialize, materialize_with_summary

SEGMENTS_PER_GROUP = 1024
_SEGMENTS_PER_BATCH = 8192
# Each row covers symbols `start` to `stop` of a document, which occur `copies` times at intervals of `period`. A row
# with a `prefix` is a segment whose anchor is at offset `lead` in `text`. A null `prefix` marks a confirmed repeat.
_SEGMENT_SCHEMA = "doc_rank long, text_key long, start int, stop int, copies int, period int, prefix long, lead int, text binary"


@dataclass(frozen=True)
class SegmentGroups:
    """A batch of complete segment groups. Each array has one entry per segment, and `group` ids ascend from 0."""

    symbols: WordSequences | ByteSequences
    group: np.ndarray
    doc_rank: np.ndarray
    start: np.ndarray
    lead: np.ndarray


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings that define a repeat and how to find repeats within a group.

    Attributes:
        find: returns, for each symbol in the groups, whether the window starting there repeats an earlier one.
        within_document: whether an earlier occurrence in the same document counts.
    """

    symbols: type[WordSequences] | type[ByteSequences]
    find: Callable[[SegmentGroups, int], np.ndarray]
    window: int
    within_document: bool
    group_segments: int

    @property
    def prefix_lengths(self) -> tuple[int, int, int]:
        """Prefix lengths for successive search rounds.

        The first is about a third of a window, which rarely matches by chance but still produces long segments.
        """
        return max(1, self.window * 8 // 25), self.window * 4 // 5, self.window


class _Segments(NamedTuple):
    """Segments of a batch of texts. `first` is the start offset into the batch's flattened symbols."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    prefix: np.ndarray

    def take(self, selection: np.ndarray) -> "_Segments":
        return self._make(column[selection] for column in self)


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig, size_column: str, kept_column: str
) -> DataFrame:
    """Add each text's symbol count, `n_removed`, the merged `removed_spans` and the bytes that remain after removal."""
    spans_df = _find_repeated_spans(select_keyed_texts(docs), search)

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        symbols = search.symbols(texts)
        starts, stops, rows = merge_spans(*flatten_spans(spans, symbols.bounds))
        n_removed = np.bincount(rows, stops - starts, len(texts))
        removed_spans = nest_spans(starts, stops, rows, symbols.bounds)
        return (
            np.diff(symbols.bounds),
            n_removed,
            removed_spans,
            symbols.without(starts, stops),
        )

    candidate_df, unmatched_df = split_by_bloom_filter(docs, doc_rank(docs), spans_df)
    # The Bloom filter already put `spans_df` in the plan, so re-alias its columns to avoid an ambiguous self-join.
    spans_df = spans_df.toDF(*spans_df.columns)
    joined_df = candidate_df.join(
        spans_df, document_join_condition(docs, spans_df), "left"
    )
    schema = f"{size_column} long, n_removed long, removed_spans array<struct<start long, stop long>>"
    schema = f"{schema}, {kept_column} binary"
    null_spans = F.lit(None).cast(spans_df.schema["spans"].dataType)
    cleaned_df = with_arrow_columns(
        joined_df,
        remove_spans,
        [text_as_bytes(docs), spans_df["spans"]],
        schema,
        keep=docs,
    )
    return cleaned_df.union(
        with_arrow_columns(
            unmatched_df, remove_spans, [text_as_bytes(docs), null_spans], schema
        )
    )


@stored_step
def _find_repeated_spans(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the `spans` of repeated symbols for each document that has any. Spans may overlap."""
    pending_df = _extract_candidate_segments(
        texts, _find_candidate_starts(texts, search), search
    )
    span_dfs = []
    for prefix_length, next_length in pairwise(
        chain(search.prefix_lengths, repeat(search.window))
    ):
        search_df = _search_groups(
            _group_segments(pending_df, search.group_segments),
            search,
            prefix_length,
            next_length,
        )
        result_df, n_unresolved = materialize_with_summary(search_df, F.count("prefix"))
        span_dfs.append(result_df.where(F.isnull("prefix")))
        if not n_unresolved:
            break
        pending_df = result_df.where(F.isnotnull("prefix"))
    spans_df = reduce(lambda acc, df: acc.union(df), span_dfs)
    return spans_df.groupBy("doc_rank", "text_key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )


@stored_step
def _find_candidate_starts(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return each document's `starts` of segments whose prefix also occurs elsewhere, without shuffling any text."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            symbols = search.symbols(batch["text"])
            segments, copies = _run_length_encode_segments(symbols, search)
            if search.within_document:
                segments = segments.take(get_row_indices(np.minimum(copies, 2)))
            yield segments.prefix, batch["doc_rank"].take(
                segments.row
            ), segments.first - symbols.bounds[segments.row]

    anchors_df = materialize(
        map_batches(
            texts.drop("text_key"),
            extract_prefixes,
            "prefix long, doc_rank long, start int",
        )
    )
    is_repeated = (
        F.count("*") > 1
        if search.within_document
        else F.min("doc_rank") < F.max("doc_rank")
    )
    # Materialize both sides of the join so that adaptive query execution can split a skewed prefix across tasks.
    shared_df = materialize(
        anchors_df.groupBy("prefix")
        .agg(is_repeated.alias("recurs"))
        .where("recurs")
        .select("prefix")
    )
    return (
        bloom_filter_join(anchors_df, shared_df, ["prefix"])
        .groupBy("doc_rank")
        .agg(F.collect_set("start").alias("starts"))
    )


@stored_step
def _extract_candidate_segments(
    texts: DataFrame, shared_starts: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            symbols = search.symbols(batch["text"])
            segments, copies = _run_length_encode_segments(symbols, search)
            starts = batch["starts"]
            flat_starts = starts.flatten().to_numpy() + np.repeat(
                symbols.bounds[:-1], starts.value_lengths().to_numpy()
            )
            is_candidate = np.isin(segments.first, flat_starts, kind="table")
            segments = segments.take(is_candidate)
            yield _build_segment_rows(
                batch,
                symbols,
                segments,
                0,
                copies[is_candidate],
                segments.windows,
                search.window,
            )

    return map_batches(
        bloom_filter_join(texts, shared_starts, ["doc_rank"]),
        extract_segments,
        _SEGMENT_SCHEMA,
    )


def _group_segments(segments: DataFrame, max_group_size: int) -> DataFrame:
    """Partition and sort `segments` by `prefix`, salting with `part` to cap groups at roughly `max_group_size` rows.

    Each salted group starts with a `witness` row, a copy of the earliest segment with that prefix.
    """
    part_counts_df = segments.groupBy("prefix").agg(
        F.ceil(F.count("*") / max_group_size).alias("parts")
    )
    skewed_keys_df, n_skewed = materialize_with_summary(
        part_counts_df.where(F.col("parts") > 1), F.count("*")
    )
    assigned_df = segments.withColumns(
        {"part": F.lit(-1).cast("long"), "witness": F.lit(False)}
    )
    if n_skewed:
        skewed_df = materialize(assigned_df.join(skewed_keys_df, "prefix").distinct())
        earliest = F.min(
            F.struct("doc_rank", "start", *skewed_df.drop("doc_rank", "start").columns)
        )
        witness_df = (
            skewed_df.groupBy("prefix")
            .agg(earliest.alias("earliest"))
            .select("earliest.*")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        salt = F.pmod(F.xxhash64("doc_rank", "text_key", "start"), "parts")
        witness_df = witness_df.withColumns({"part": all_salts, "witness": F.lit(True)})
        salted_df = (
            skewed_df.withColumn("part", salt).unionByName(witness_df).drop("parts")
        )
        assigned_df = assigned_df.join(
            skewed_keys_df, "prefix", "left_anti"
        ).unionByName(salted_df)
    return assigned_df.repartition("prefix", "part").sortWithinPartitions(
        "prefix", "part", F.desc("witness")
    )


def _search_groups(
    grouped: DataFrame,
    search: RepeatSearchConfig,
    prefix_length: int,
    longer_prefix: int,
) -> DataFrame:
    """Return the spans that repeat within each group, plus new segments for windows a salted group cannot resolve."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, group_ids in _rebatch_by_group(batches):
            symbols = search.symbols(batch["text"])
            rank, start, lead, copies, period = (
                batch[name].to_numpy()
                for name in ("doc_rank", "start", "lead", "copies", "period")
            )
            is_repeated = search.find(
                SegmentGroups(symbols, group_ids, rank, start, lead), search.window
            )
            yield from _build_span_rows(batch, symbols, is_repeated, search)

            is_unresolved = (batch["part"].to_numpy() >= 0) & ~batch[
                "witness"
            ].to_numpy(zero_copy_only=False)
            if prefix_length == search.window:
                # Each segment is one window, already compared with its earliest occurrence unless hashes collide.
                windows = symbols.codes.reshape(-1, search.window)
                is_unresolved &= (
                    windows != windows[np.searchsorted(group_ids, group_ids)]
                ).any(axis=1)
            if is_unresolved.any():
                segments = _split_into_segments(symbols, search.window, longer_prefix)
                cum_repeats = sizes_to_offsets(is_repeated)
                has_unmatched = (
                    cum_repeats[segments.first + segments.windows]
                    - cum_repeats[segments.first]
                    < segments.windows
                )
                segments = segments.take(is_unresolved[segments.row] & has_unmatched)
                row = segments.row
                n_copies = np.ones_like(row) if search.within_document else copies[row]
                yield _build_segment_rows(
                    batch,
                    symbols,
                    segments,
                    start[row],
                    n_copies,
                    period[row],
                    search.window,
                )

    return map_batches(grouped, search_partition, _SEGMENT_SCHEMA)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no group spans two batches, yielding each batch with the group ids of its rows."""
    remainder = []
    for batch in chain(batches, [None]):
        if not (buffered := remainder if batch is None else [*remainder, batch]):
            return
        rows = pa.concat_batches(buffered)
        is_group_start = run_start_mask(
            rows["prefix"].to_numpy(), rows["part"].to_numpy()
        )
        offsets = np.flatnonzero(np.append(is_group_start, batch is None))
        for group_slice in iter_chunk_slices(offsets, _SEGMENTS_PER_BATCH):
            row_slice = slice(offsets[group_slice.start], offsets[group_slice.stop])
            yield rows[row_slice], np.cumsum(is_group_start[row_slice]) - 1
        remainder = [rows[offsets[-1] :]]


def _split_into_segments(
    symbols: WordSequences | ByteSequences, window: int, prefix_length: int
) -> _Segments:
    """Split each text's windows into runs that share an anchor. Ties between anchors go to the leftmost."""
    prefixes = gram_hashes(symbols.hashes(), prefix_length)
    minimizers = prefixes << 32 | np.arange(len(prefixes), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - prefix_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    window_stops = np.maximum(symbols.bounds[1:] - window + 1, symbols.bounds[:-1])
    is_boundary = np.zeros(len(symbols.codes) + 1, bool)
    is_boundary[: len(minimizers)] = run_start_mask(minimizers)
    is_boundary[symbols.bounds] = is_boundary[window_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    row = np.searchsorted(symbols.bounds, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_stops[row]
    starts = boundaries[:-1][in_bounds]
    anchors = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    return _Segments(
        row[in_bounds],
        starts,
        np.diff(boundaries)[in_bounds],
        anchors - starts,
        prefixes[anchors].view(np.int64),
    )


def _run_length_encode_segments(
    symbols: WordSequences | ByteSequences, search: RepeatSearchConfig
) -> tuple[_Segments, np.ndarray]:
    """Segment by the shortest prefix and return the first segment and length of each run of identical segments.

    Periodic text, such as one repeated word, has an anchor in every period and would otherwise multiply in size.
    """
    segments = _split_into_segments(symbols, search.window, search.prefix_lengths[0])
    is_duplicate = ~run_start_mask(segments.row, segments.prefix, segments.windows)
    for period in np.unique(segments.windows[is_duplicate]):
        candidates = np.flatnonzero(is_duplicate & (segments.windows == period))
        periodic = (
            np.flatnonzero(symbols.codes[period:] == symbols.codes[:-period]) + period
        )
        starts = segments.first[candidates]
        length = period + search.window - 1
        is_duplicate[candidates] = (
            np.searchsorted(periodic, starts + length)
            - np.searchsorted(periodic, starts)
            == length
        )
    run_starts = np.flatnonzero(~is_duplicate)
    return segments.take(run_starts), np.diff(run_starts, append=len(is_duplicate))


def _build_segment_rows(
    batch: pa.RecordBatch,
    symbols: WordSequences | ByteSequences,
    segments: _Segments,
    offset: np.ndarray | int,
    copies: np.ndarray,
    period: np.ndarray,
    window: int,
) -> Columns:
    """Convert `segments` to `_SEGMENT_SCHEMA` rows, for texts that start `offset` symbols into their document."""
    start = offset + segments.first - symbols.bounds[segments.row]
    length = segments.windows + window - 1
    keys = (batch[name].take(segments.row) for name in ("doc_rank", "text_key"))
    texts = symbols.excerpts(segments.first, segments.first + length)
    return (
        *keys,
        start,
        start + length,
        copies,
        period,
        segments.prefix,
        segments.lead,
        texts,
    )


def _build_span_rows(
    batch: pa.RecordBatch,
    symbols: WordSequences | ByteSequences,
    is_repeated: np.ndarray,
    search: RepeatSearchConfig,
) -> Iterator[Columns]:
    """Yield span rows for runs of repeated windows, in both the segments and their run-length encoded copies."""
    start, copies, period = (
        batch[name].to_numpy() for name in ("start", "copies", "period")
    )

    def build_rows(
        segment_idx: np.ndarray, offset: np.ndarray, n_windows: np.ndarray
    ) -> Columns:
        span_starts = start[segment_idx] + offset
        keys = (batch[name].take(segment_idx) for name in ("doc_rank", "text_key"))
        return (
            *keys,
            span_starts,
            span_starts + n_windows + search.window - 1,
            *[pa.nulls(len(segment_idx))] * 5,
        )

    run_starts, run_stops = find_true_runs(is_repeated)
    segment_idx = np.searchsorted(symbols.bounds, run_starts, "right") - 1
    offset = run_starts - symbols.bounds[segment_idx]
    n_windows = run_stops - run_starts
    if search.within_document:
        periodic_idx = np.flatnonzero(copies > 1)
        yield build_rows(segment_idx, offset, n_windows)
        yield build_rows(
            periodic_idx,
            period[periodic_idx],
            (copies[periodic_idx] - 1) * period[periodic_idx],
        )
    else:
        is_contiguous = n_windows == period[segment_idx]
        n_spans = np.where(is_contiguous, 1, copies[segment_idx])
        run_idx = get_row_indices(n_spans)
        copy_offsets = (
            offset[run_idx] + concat_ranges(0, n_spans) * period[segment_idx[run_idx]]
        )
        yield build_rows(
            segment_idx[run_idx],
            copy_offsets,
            np.where(is_contiguous, n_windows * copies[segment_idx], n_windows)[
                run_idx
            ],
        )
