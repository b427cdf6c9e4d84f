"""Exact self-join of documents on the Jaccard similarity of their word shingles, using prefix trees.

1. Documents with the same shingle set are deduplicated into one set, so duplicates add no cost to later steps.
2. Similar sets share several of their rarest shingles (prefix filtering). Each set is indexed in one bucket (`home`),
   keyed by the most frequent of those shingles, and probes the higher-ranked buckets that contain enough of them. Every
   similar pair is then compared in exactly one bucket, and only the texts of candidate sets are fetched.
3. The indexed (`resident`) sets of a bucket are stored in a `SetTrie`, which both they and the probing sets query. An
   oversized bucket is split into blocks of bounded size, and a task compares one pair of blocks (a tile) at a time.
4. A task emits only a spanning forest and counts of the links that it found, never the full list of links.

Words are separated by ASCII whitespace, with A to Z lower-cased. A text with too few words for a shingle uses its whole
word sequence as one. A null text or one without words has no shingles and matches nothing. Shingles are compared by
56-bit hashes. Every row is a separate document regardless of its id, and null ids sort last.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossdock.llm.arrays import sizes_to_offsets, to_list_array
from crossdock.llm.components import connected_components
from crossdock.llm.corpus import (
    NULL_ID_RANK,
    doc_rank,
    select_keyed_texts,
    bloom_filter_join,
    split_by_bloom_filter,
    text_key,
)
from crossdock.llm.set_trie import SetTrie
from crossdock.llm.shingles import Shingler
from crossdock.llm.tasks import (
    Columns,
    split_batches,
    map_batches,
    stored_step,
    with_arrow_columns,
)
from crossdock.sources.scratch import materialize, materialize_with_summary
from crossdock.sources.sizes import get_shuffle_partitions

SETS_PER_BLOCK = 256
# A set with more shingles than this counts as multiple entries towards the block size.
_SHINGLES_PER_BUCKET_ENTRY = 1024
# Prefixes are long enough that similar sets share this many prefix shingles, which rarely happens by chance.
_MIN_PREFIX_OVERLAP = 8
_UNKNOWN_GROUP = -1
_TILES_PER_BATCH = 256


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_sets: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `n_links`, the number of other rows similar to it.

    Two rows are linked if their Jaccard similarity is at least `threshold`, and `component_id` is the smallest id in
    the connected component. Counting requires every link, so the cost is quadratic in the size of a near-duplicate
    group. Use `jaccard_groups` if only the groups are needed.
    """
    result = _run_similarity_join(
        select_keyed_texts(docs), shingle_words, threshold, block_sets, count_links=True
    )
    return result.select(
        _rank_to_id("doc_rank", "doc_id"),
        "n_shingles",
        _rank_to_id("first.doc_rank", "component_id"),
        "n_links",
    )


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_sets: int = SETS_PER_BLOCK
) -> DataFrame:
    """Like `jaccard_join` without `n_links`, which allows skipping blocks already known to be connected."""
    result = _run_similarity_join(
        select_keyed_texts(docs),
        shingle_words,
        threshold,
        block_sets,
        count_links=False,
    )
    return result.select(
        _rank_to_id("doc_rank", "doc_id"),
        "n_shingles",
        _rank_to_id("first.doc_rank", "component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_groups` group, deduplicating rows with equal id and text."""
    result = _run_similarity_join(
        select_keyed_texts(docs),
        shingle_words,
        threshold,
        SETS_PER_BLOCK,
        count_links=False,
    )
    keys = ["doc_rank", "text_key"]
    key_counts = result.groupBy(
        *keys, (F.struct(*keys) != F.col("first")).alias("goes")
    ).count()
    duplicates = materialize(key_counts.where(F.col("goes") | (F.col("count") > 1)))
    keyed_df = docs.select(doc_rank(docs), text_key(docs), F.struct("*")).toDF(
        *keys, "row"
    )
    candidates, unique_df = split_by_bloom_filter(
        keyed_df, keyed_df["doc_rank"], duplicates
    )
    return unique_df.union(
        candidates.dropDuplicates(keys).join(
            duplicates.where("goes"), keys, "left_anti"
        )
    ).select("row.*")


def _rank_to_id(rank_col: str, name: str) -> Column:
    return F.nullif(F.col(rank_col), F.lit(NULL_ID_RANK)).alias(name)


@stored_step
def _run_similarity_join(
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    block_sets: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's keys, `n_shingles`, the keys of its component's `first` row, and the number of links found."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold is above 0 and at most 1"
        )
    shingler = Shingler(texts, shingle_words)
    ratio = Fraction(threshold).limit_denominator(10**6)
    summaries = _summarize_shingle_sets(texts, shingler, ratio)
    grouped = summaries.where(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "evidence"
    )
    sets = materialize(
        grouped.agg(
            F.min(F.struct("doc_rank", "text_key")).alias("first"),
            F.count("*").alias("copies"),
            F.any_value("prefix").alias("prefix"),
        ).withColumn("set_id", F.monotonically_increasing_id())
    )

    edges = _find_similarity_edges(
        _attach_texts(_assign_buckets(sets, ratio, block_sets), texts),
        shingler,
        ratio,
        count_links,
    )

    roots = connected_components(edges).toDF("set_id", "root")
    representatives = materialize(
        sets.join(roots, "set_id").groupBy("root").agg(F.min("first").alias("leader"))
    )
    link_counts = edges.groupBy(F.col("one").alias("set_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    per_set = sets.join(
        roots.join(representatives, "root").select("set_id", "leader"), "set_id", "left"
    )
    return summaries.join(
        per_set.join(link_counts, "set_id", "left").drop("n_shingles"), "digest", "left"
    ).select(
        "doc_rank",
        "text_key",
        "n_shingles",
        F.coalesce("leader", "first", F.struct("doc_rank", "text_key")).alias("first"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
    )


@stored_step
def _summarize_shingle_sets(
    texts: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Compute each set's size, digest, `prefix` and minimum overlap (`evidence`) with the prefix of a similar set."""

    def summarize_batch(batch: pa.Array) -> Columns:
        sets = shingler.sets(batch)
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
        min_prefix_overlaps = np.minimum(min_overlaps, _MIN_PREFIX_OVERLAP)
        lengths = sizes - min_overlaps + min_prefix_overlaps
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, lengths)]
        ).view(np.int64)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            sizes,
            digests,
            to_list_array(prefixes, sizes_to_offsets(lengths)),
            min_prefix_overlaps,
        )

    schema = "n_shingles long, digest binary, prefix array<long>, evidence int"
    return with_arrow_columns(texts, summarize_batch, [texts["text"]], schema).drop(
        "text"
    )


@stored_step
def _assign_buckets(sets: DataFrame, threshold: Fraction, block_sets: int) -> DataFrame:
    """Return each set's candidate buckets (`home`), whether it is indexed there (`resident`) and `size` in blocks."""
    postings = sets.select("set_id", F.explode("prefix").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().where(F.col("count") > 1)
    )
    candidates = (
        bloom_filter_join(postings, shared_shingles, ["shingle"])
        .groupBy("set_id")
        .agg(
            F.collect_list("shingle").alias("shingles"),
            F.max(F.struct("count", "shingle")).alias("own"),
        )
        .join(sets.select("set_id", "n_shingles", "evidence"), "set_id")
        .where(F.size("shingles") >= F.col("evidence"))
    )
    postings = (
        materialize(candidates)
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )

    # Join sets to buckets rather than to each other. The more frequent a shingle, the fewer buckets rank above it.
    bucket_stats = postings.groupBy("shingle", F.col("own").alias("home")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.count("*").alias("holders"),
    )
    bucket_matches = (
        postings.join(materialize(bucket_stats), "shingle")
        .where((F.col("home") != F.col("own")) | (F.col("holders") > 1))
        .where(
            F.col("largest") * threshold.denominator
            >= F.col("n_shingles") * threshold.numerator
        )
        .where(
            F.col("n_shingles") * threshold.denominator
            >= F.col("smallest") * threshold.numerator
        )
        .groupBy("set_id", "own", "home", "evidence")
        .count()
        .where(F.col("count") >= F.col("evidence"))
    )
    bucket = F.greatest("home", "own")["shingle"]
    is_indexed = F.col("home") <= F.col("own")
    entries = bucket_matches.select(
        "set_id", bucket.alias("home"), is_indexed.alias("resident")
    ).distinct()
    size = F.least(
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_BUCKET_ENTRY, F.lit(1))
        / block_sets,
        F.lit(1),
    )
    return entries.join(
        sets.select("set_id", "first.*", "copies", size.alias("size")), "set_id"
    )


@stored_step
def _attach_texts(seats: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each bucket entry in `seats` to its set's text, which is smaller than the shingle set itself."""
    keys = ["doc_rank", "text_key"]
    return (
        bloom_filter_join(texts, seats, keys)
        .drop(*keys)
        .dropDuplicates(["home", "set_id"])
    )


@stored_step
def _find_similarity_edges(
    seats: DataFrame, shingler: Shingler, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return edges (`one`, `other`) that span the similarity graph's components, with the `n_links` found for `one`."""
    bucket_sizes = seats.groupBy("home").agg(F.ceil(F.sum("size")).alias("blocks"))
    oversized_buckets, n_oversized = materialize_with_summary(
        bucket_sizes.where(F.col("blocks") > 1), F.count("*")
    )
    block_zero = F.lit(0).cast("long")
    small_df = seats.join(oversized_buckets, "home", "left_anti").withColumns(
        {"block": block_zero, "partner": block_zero}
    )
    if not n_oversized:
        return _compare(small_df, shingler, threshold)

    oversized_df = seats.join(oversized_buckets, "home")
    if count_links:
        tiles = _assign_tiles(oversized_df.withColumn("group", F.lit(_UNKNOWN_GROUP)))
        return _compare(
            small_df.unionByName(tiles.select(small_df.columns)), shingler, threshold
        )

    # Comparing within the blocks of two differently salted partitionings is linear work and connects any dense cluster.
    salted_df = oversized_df.withColumn("deal", F.explode(F.array(F.lit(0), F.lit(1))))
    block = F.col("deal") * F.col("blocks") + F.pmod(
        F.xxhash64("set_id", "deal"), "blocks"
    )
    initial_edges = materialize(
        _compare(
            salted_df.withColumns({"block": block, "partner": block}),
            shingler,
            threshold,
        )
    )
    members = materialize(
        oversized_df.join(
            connected_components(initial_edges).toDF("set_id", "root"), "set_id", "left"
        )
    )
    group_sizes = (
        members.dropna(subset="root")
        .groupBy("home", "root")
        .agg(F.sum("size").alias("size"))
    )
    large_groups = materialize(
        group_sizes.where(F.col("size") > 1).select(
            "home", "root", F.col("root").alias("group")
        )
    )
    tiles = _assign_tiles(
        members.join(large_groups, ["home", "root"], "left").fillna(
            _UNKNOWN_GROUP, "group"
        )
    )
    return initial_edges.union(
        _compare(
            small_df.unionByName(tiles.select(small_df.columns)), shingler, threshold
        )
    )


def _assign_tiles(seats: DataFrame) -> DataFrame:
    """Hash each `group` of a bucket into blocks, and replicate each entry for every `partner` block to compare with.

    The partners are all blocks of the bucket, excluding those of the entry's own group if it is known to be connected.
    """
    bucket_window = Window.partitionBy("home")
    layout = (
        seats.groupBy("home", "group")
        .agg(F.ceil(F.sum("size")).alias("width"))
        .withColumn(
            "offset",
            F.sum("width").over(bucket_window.orderBy("group")) - F.col("width"),
        )
        .withColumn(
            "skipped",
            F.when(F.col("group") == _UNKNOWN_GROUP, 0).otherwise(F.col("width")),
        )
        .withColumn("partners", F.sum("width").over(bucket_window) - F.col("skipped"))
        .where(F.col("partners") > 0)
    )
    skip_offset = F.when(
        F.col("partner") >= F.col("offset"), F.col("skipped")
    ).otherwise(0)
    return (
        seats.join(materialize(layout), ["home", "group"])
        .withColumn("block", F.col("offset") + F.pmod(F.xxhash64("set_id"), "width"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumn("partner", F.col("partner") + skip_offset)
    )


def _compare(seats: DataFrame, shingler: Shingler, threshold: Fraction) -> DataFrame:
    """Compare each `block` of a bucket with its `partner`, which may be the block itself."""
    tile = F.struct(
        "home", F.least("block", "partner"), F.greatest("block", "partner")
    ).alias("tile")
    side = F.signum(F.col("block") - F.col("partner")).alias("side")
    tiles = seats.select(tile, side, "resident", "set_id", "copies", "text")

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches):
            yield from zip(
                *batch.drop_columns("text").to_pydict().values(),
                shingler.sets(batch["text"])
            )

    def build_spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        forests = []
        for _, rows in groupby(iter_shingled_rows(batches), key=lambda row: row[0]):
            _, *columns, sets = zip(*rows)
            forests.append(_compare_tile(*map(np.array, columns), sets, threshold))
            if len(forests) == _TILES_PER_BATCH:
                yield np.concatenate(forests, axis=1)
                forests = []
        if forests:
            yield np.concatenate(forests, axis=1)

    sorted_tiles = tiles.repartition(
        get_shuffle_partitions(seats), "tile"
    ).sortWithinPartitions("tile", "set_id")
    return map_batches(
        sorted_tiles, build_spanning_forests, "one long, other long, n_links long"
    )


def _compare_tile(
    side: np.ndarray,
    is_indexed: np.ndarray,
    set_ids: np.ndarray,
    row_counts: np.ndarray,
    sets: tuple[np.ndarray, ...],
    threshold: Fraction,
) -> np.ndarray:
    """Return a tile's linked sets, the smallest set id in each one's component, and the number of rows linked to each.

    `side` is -1 and 1 for the two blocks, or 0 if there is only one. A pair must include an indexed set and is counted
    once.
    """
    roots = np.arange(len(sets))
    n_links = np.zeros(len(sets), np.int64)
    for build_side, is_probe in (
        (0, side == 0),
        (-1, side == 1),
        (1, (side == -1) & ~is_indexed),
    ):
        indexed, probes = np.flatnonzero(
            is_indexed & (side == build_side)
        ), np.flatnonzero(is_probe)
        if not len(indexed) or not len(probes) or len(sets) == 1:
            continue
        for idx, matches in SetTrie([sets[i] for i in indexed]).similar(
            [sets[i] for i in probes], threshold
        ):
            node, neighbours = indexed[idx], probes[matches]
            if build_side == 0:
                neighbours = neighbours[(neighbours > node) | ~is_indexed[neighbours]]
            n_links[node] += row_counts[neighbours].sum()
            n_links[neighbours] += row_counts[node]
            if (roots[neighbours] != roots[node]).any():
                roots_to_merge = np.append(roots[neighbours], roots[node])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.stack([set_ids, set_ids[roots], n_links])[:, n_links > 0]
