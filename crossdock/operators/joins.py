"""Skew-resistant joins for data in which a single key can hold a large share of the rows."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from crossdock.sources.scratch import materialize
from crossdock.sources.sizes import (
    get_broadcast_threshold,
    is_small,
    get_shuffle_partitions,
)

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
UNIFORM_SALT_COUNT = 16
SAMPLE_FRACTION = 0.01
# Keys outside the top 1000 each hold under 0.1% of the rows and are left to adaptive query execution (AQE).
MAX_SALTED_KEYS = 1000
FREQUENT_KEY_SAMPLE_FRACTION = 0.05
_FREQUENT_KEY_BYTES = 40
# A decimal up to this precision takes 8 bytes in a shuffled row; a wider one takes 24.
_COMPACT_PRECISION = 18


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str] | None = None,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, without sending all rows of a key to a single task.

    The lookup table is broadcast if it passes `is_small`. Otherwise the join is salted: each key's rows are
    distributed over several partitions, and the matching lookup rows are replicated to each. Both sides then
    have their own shuffle, so AQE can split any remaining skew.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        spread: columns hashed to compute the salt, which should vary within a key. Defaults to all columns.
        hot_in: a cheap-to-scan DataFrame with some or all of the `on` columns, sampled to detect hot keys. Use it
            when the lookup table is too large to replicate, so that only hot keys are salted. If omitted, every
            key gets `UNIFORM_SALT_COUNT` salts.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"a {how} join would return the copied table rows")
    if is_small(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    salt_count = (
        F.lit(UNIFORM_SALT_COUNT)
        if hot_in is None
        else _compute_salt_counts(hot_in, on)
    )
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(*(spread or rows.columns)), salt_count)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def partial_broadcast_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread: Sequence[str],
    hot_in: DataFrame,
) -> DataFrame:
    """Variant of `lookup_join` for a `key` where a minority of values covers many of the rows, as is typical of items.

    If the lookup table is too large to broadcast, its rows for the most frequent keys are broadcast, up to the
    threshold, and only the remaining keys are shuffled. This scans `rows` twice, so it should be cheap to read.
    """
    max_keys = get_broadcast_threshold(rows) // _FREQUENT_KEY_BYTES
    if (
        max_keys <= 0
        or is_small(lookup_df)
        or is_small(hot_in)
        or (frequent_keys := _find_frequent_keys(hot_in, key, max_keys)) is None
    ):
        return lookup_join(rows, lookup_df, [key], how, spread=spread, hot_in=hot_in)
    frequent_keys = F.broadcast(frequent_keys)
    frequent_df = rows.join(frequent_keys, key, "left_semi").join(
        F.broadcast(lookup_df.join(frequent_keys, key, "left_semi")), key, how
    )
    remaining_df, restore_exprs = _compact_decimals(
        rows.join(frequent_keys, key, "left_anti"), keep=[*spread, *lookup_df.columns]
    )
    infrequent_df = lookup_join(
        remaining_df, lookup_df, [key], how, spread=spread, hot_in=hot_in
    ).withColumns(restore_exprs)
    return frequent_df.union(
        infrequent_df.drop(*set(remaining_df.columns) - set(rows.columns))
    )


def _compact_decimals(
    rows: DataFrame, keep: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Downcast wide decimal columns not in `keep`, and return the result with the expressions that restore them.

    A value that does not fit the narrower type goes into an overflow column that is otherwise null. Overflow columns
    come first, where their bytes are identical in nearly every row and so compress to almost nothing.
    """
    downcast_exprs = {}
    overflow_cols = []
    restore_exprs = {}
    for field in rows.schema:
        name, dtype = field.name, field.dataType
        if (
            name not in keep
            and isinstance(dtype, DecimalType)
            and dtype.scale <= _COMPACT_PRECISION < dtype.precision
        ):
            downcast_exprs[name] = F.col(name).try_cast(
                DecimalType(_COMPACT_PRECISION, dtype.scale)
            )
            overflow_cols.append(
                F.when(downcast_exprs[name].isNull(), F.col(name)).alias(
                    f"_wide_{name}"
                )
            )
            restore_exprs[name] = F.coalesce(F.col(name).cast(dtype), f"_wide_{name}")
    return rows.select(*overflow_cols, "*").withColumns(downcast_exprs), restore_exprs


def _find_frequent_keys(rows: DataFrame, key: str, capacity: int) -> DataFrame | None:
    """Return up to `capacity` keys strictly more frequent than all others in a sample of `rows`, or None if none are."""
    counts = materialize(
        rows.select(key)
        .dropna()
        .sample(FREQUENT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
    )
    # Safe to collect: a sample of n rows has fewer than sqrt(2n) distinct counts.
    keys_per_count = dict(counts.groupBy("count").agg(F.count("*")).collect())
    min_count = None
    for count in sorted(keys_per_count, reverse=True):
        capacity -= keys_per_count[count]
        if capacity < 0:
            break
        min_count = count
    return (
        None
        if min_count is None
        else counts.where(F.col("count") >= min_count).select(key)
    )


def clustered(
    rows: DataFrame, keys: Sequence[str], spread: Sequence[str], hot_in: DataFrame
) -> DataFrame:
    """Repartition `rows` by `keys` and a new `salt` column, which splits hot keys by the hash of `spread`.

    Grouping by these plus further columns then needs no shuffle. Adjacent rows of a key stay adjacent, so they
    compress far better than when partitioned by the full grouping key. For `hot_in`, see `lookup_join`.
    """
    salt = F.pmod(F.hash(*spread), _compute_salt_counts(hot_in, keys))
    return rows.withColumn("salt", salt).repartition(*keys, "salt")


def _compute_salt_counts(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return the salt count per key: 1, or more in proportion to the key's share of a sample of `rows`."""
    key_hash = F.xxhash64(*(name for name in on if name in rows.columns))
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    top_key_counts = dict(counts.orderBy(F.desc("count")).take(MAX_SALTED_KEYS + 1))
    sample_size = top_key_counts.pop(None, 0)
    num_partitions = get_shuffle_partitions(rows)

    keys_by_salt_count = defaultdict(list)
    for hot_key, count in top_key_counts.items():
        partitions_filled = num_partitions * count / sample_size
        if partitions_filled > 0.25:
            keys_by_salt_count[
                4 * 2 ** math.ceil(math.log2(4 * partitions_filled))
            ].append(hot_key)
    return F.coalesce(
        *(
            F.when(key_hash.isin(keys), salt_count)
            for salt_count, keys in keys_by_salt_count.items()
        ),
        F.lit(1),
    )
