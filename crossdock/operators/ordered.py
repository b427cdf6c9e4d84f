"""Skew-resistant running aggregates over ordered groups of any size.

A plain window sorts each group in a single task, and one request, job or item can hold a large share of all
rows. Such hot groups are therefore range-partitioned into *slices*: consecutive ranges of the sort order, of
roughly equal size. Each slice is aggregated independently, then combined with a *carry* from the other slices.

In every function, `order` should leave few ties within a group, because tied rows cannot be split across slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crossdock.sources.scratch import materialize, materialize_with_summary
from crossdock.sources.sizes import (
    get_broadcast_threshold,
    is_small,
    get_shuffle_partitions,
)

SLICE, WEIGHT = "_slice", "_rows"
_TYPICAL_ROW_BYTES = 100

Order = Sequence[Column | str]
Frame = Literal["before", "so_far", "group"]

_FRAME_END = {
    "before": -1,
    "so_far": Window.currentRow,
    "group": Window.unboundedFollowing,
}


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over preceding rows (`before`), those plus the current row (`so_far`), or the whole `group`."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    frame: Frame


def running_sum(value: Column | str, frame: Frame = "so_far") -> RunningAggregate:
    """Define a running sum, which is 0 when the frame has no values."""
    return RunningAggregate(
        F.sum,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
        value,
        frame,
    )


def running_max(value: Column | str, frame: Frame = "so_far") -> RunningAggregate:
    """Define a running maximum, which is null when the frame has no values."""
    return RunningAggregate(F.max, F.greatest, value, frame)


@dataclass(frozen=True)
class SlicedGroups:
    """Rows split into regular groups (`whole`) and hot groups, if any (`sliced`, with a `SLICE` column)."""

    whole: DataFrame
    sliced: DataFrame | None = None

    def with_links(self, keys: Sequence[str], links: DataFrame) -> DataFrame:
        """Return all rows with `SLICE`, left-joined to `links`, whose `_piece` column holds the group keys and slice.

        Only the first and last group of a slice can cross its boundaries, so `links` has at most two rows per
        task and can be broadcast.
        """
        df = self.whole.unionByName(self.sliced, allowMissingColumns=True)
        return df.join(
            F.broadcast(links), F.struct(*keys, SLICE) == F.col("_piece"), "left"
        ).drop("_piece")


def slice_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    max_rows: float = math.inf,
    *,
    hot_in: DataFrame | None = None,
) -> SlicedGroups:
    """Slice the groups larger than an average shuffle partition or `max_rows`. `SLICE` ascends with `keys` and `order`.

    Group sizes are counted from the key columns alone, and `df` is materialized only if a group is hot. A group or
    input that is small enough to broadcast is never considered too large for a task.

    Counting evaluates `df` an extra time. If that is expensive, pass as `hot_in` a cheaper DataFrame with the same
    `keys` and similar group sizes, weighted by its `WEIGHT` column if present. It only affects which groups are sliced.
    """
    num_partitions = get_shuffle_partitions(df)

    def assign_slices(hot_df: DataFrame, num_slices: int) -> DataFrame:
        # Range boundaries are sampled and vary between runs, so materialize the result to keep them stable.
        return materialize(
            hot_df.repartitionByRange(num_slices, *keys, *order).withColumn(
                SLICE, F.spark_partition_id()
            )
        )

    if not keys:
        return SlicedGroups(df.limit(0), assign_slices(df, num_partitions))
    if (hot_groups := find_hot_groups(df, keys, max_rows, hot_in=hot_in)) is None:
        return SlicedGroups(df)

    # Each hot group fills at least one task, so there are few enough to broadcast.
    df, is_hot = materialize(df), F.struct(*keys) == F.col("_hot")
    regular_df, hot_df = (
        df.join(F.broadcast(hot_groups), is_hot, how)
        for how in ("left_anti", "left_semi")
    )
    return SlicedGroups(
        regular_df,
        assign_slices(
            hot_df,
            max(
                num_partitions,
                math.ceil(hot_groups.agg(F.sum(WEIGHT)).first()[0] / max_rows),
            ),
        ),
    )


def find_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: float = math.inf,
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame | None:
    """Return the key struct (`_hot`) and size (`WEIGHT`) of each group that `slice_hot_groups` slices, or None."""
    if is_small(df):
        return None
    sizing_df = df if hot_in is None else hot_in
    size = F.sum(WEIGHT) if WEIGHT in sizing_df.columns else F.count("*")
    sizes = (
        sizing_df.groupBy(*keys)
        .agg(size.alias(WEIGHT))
        .select(F.struct(*keys).alias("_hot"), WEIGHT)
    )
    sizes, (total, max_size) = materialize_with_summary(
        sizes, F.struct(F.sum(WEIGHT), F.max(WEIGHT))
    )
    threshold = min(
        max(
            (total or 0) / get_shuffle_partitions(df),
            get_broadcast_threshold(df) / _TYPICAL_ROW_BYTES,
        ),
        max_rows,
    )
    return (
        sizes.where(F.col(WEIGHT) > threshold)
        if total and max_size > threshold
        else None
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    hot_in: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per entry in `aggregates`, partitioned by `keys` and ordered by `order`.

    If `keys` is empty, all rows form one group. For `hot_in`, see `slice_hot_groups`.
    """
    groups = slice_hot_groups(df, keys, order, hot_in=hot_in)
    if groups.sliced is None:
        input_df, window = groups.whole, Window.partitionBy(*keys).orderBy(*order)
        carry = {name: F.lit(None) for name in aggregates}
    else:
        input_df = groups.with_links(
            keys, _compute_slice_carries(groups.sliced, keys, aggregates)
        )
        window, carry = Window.partitionBy(*keys, SLICE).orderBy(*order), F.col(
            "_carry"
        )
    agg_cols = (
        spec.combine(_aggregate_over_window(spec, window), carry[name]).alias(name)
        for name, spec in aggregates.items()
    )
    return input_df.select(*df.columns, *agg_cols)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group."""
    return add_running_aggregates(
        df, keys, order, hot_in=hot_in, **{name: running_sum(F.lit(1), "before")}
    )


def lower_median(
    counts: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Compute the exact lower median of each group from one row per distinct `value` with its `count`.

    Returns `keys`, the value at position ceil(n/2) as `value`, and n as `count`.
    """
    cumulative_df = add_running_aggregates(
        counts,
        keys,
        [value],
        _below=running_sum(count, "before"),
        _all=running_sum(count, "group"),
    )
    count_below = F.col("_below")
    total = F.col("_all")
    is_median = (2 * count_below < total) & (2 * (count_below + F.col(count)) >= total)
    return cumulative_df.where(is_median).select(*keys, value, total.alias(count))


def _aggregate_over_window(spec: RunningAggregate, window: WindowSpec) -> Column:
    return spec.aggregate(spec.value).over(
        window.rowsBetween(Window.unboundedPreceding, _FRAME_END[spec.frame])
    )


def _compute_slice_carries(
    sliced_df: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a multi-slice group, compute what the group's other slices contribute to each aggregate."""
    partials_df = sliced_df.groupBy(*keys, SLICE).agg(
        *(spec.aggregate(spec.value).alias(n) for n, spec in aggregates.items())
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_carry(name: str, spec: RunningAggregate) -> Column:
        preceding_agg = spec.aggregate(name).over(preceding_window)
        return (
            spec.combine(preceding_agg, spec.aggregate(name).over(following_window))
            if spec.frame == "group"
            else preceding_agg
        )

    return partials_df.select(
        F.struct(*keys, SLICE).alias("_piece"),
        F.struct(
            *(build_carry(name, spec).alias(name) for name, spec in aggregates.items())
        ).alias("_carry"),
        F.coalesce(
            F.lag(SLICE).over(slice_window), F.lead(SLICE).over(slice_window)
        ).alias("_neighbour"),
    ).where(F.col("_neighbour").isNotNull())
