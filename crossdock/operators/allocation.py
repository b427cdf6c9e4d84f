"""Resolve allocation percentages and apply them to received quantities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.quantities import (
    MEASURE_TYPE,
    apply_percentage,
    reduce_scale,
    compute_allocated_units,
)
from crossdock.operators.joins import lookup_join
from crossdock.rules import Rounding, ZeroOverride

# Whether nulls are replaced with 0 in each measure column. A null item percentage falls back to the group's.
_NULL_IS_ZERO = {"quantity": True, "group_pct": True, "item_pct": False}


def join_item_groups(
    items: DataFrame, groups: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join items to their groups. The default inner join drops unmatched items, even those with a percentage override."""
    return lookup_join(items, groups, ["group_id"], how, spread=["item_code"])


def normalize_measures(rows: DataFrame, rounding: Rounding = "truncate") -> DataFrame:
    """Normalize `quantity`, `group_pct` and `item_pct`, where present, to six decimal places."""

    def normalize_column(name: str) -> Column:
        value = F.col(name)
        if rows.schema[name].dataType != MEASURE_TYPE:
            value = reduce_scale(value, MEASURE_TYPE.scale, rounding).cast(MEASURE_TYPE)
        return (
            F.coalesce(value, F.lit(0).cast(MEASURE_TYPE))
            if _NULL_IS_ZERO[name]
            else value
        )

    return rows.withColumns(
        {name: normalize_column(name) for name in rows.columns if name in _NULL_IS_ZERO}
    )


def resolve_pct(rows: DataFrame, zero_override: ZeroOverride = "fallback") -> DataFrame:
    """Add `pct_used`: the item percentage if it is positive, otherwise the group percentage.

    With `zero_override="exclude"`, an item percentage of exactly 0 also overrides the group's, excluding the item.
    """
    item_pct = F.col("item_pct")
    has_override = item_pct >= 0 if zero_override == "exclude" else item_pct > 0
    return rows.withColumn(
        "pct_used", F.when(has_override, item_pct).otherwise(F.col("group_pct"))
    )


def filter_positive_pct(rows: DataFrame) -> DataFrame:
    """Drop rows whose `pct_used` is null, zero or negative."""
    return rows.where(F.col("pct_used") > 0)


def allocate_quantity(rows: DataFrame, rounding: Rounding = "truncate") -> DataFrame:
    """Add `allocated_qty` (`pct_used` percent of `received_qty`) and the `allocated_units` needed to cover it.

    Percentages are not capped at 100. A non-positive allocation yields 0 units.
    """
    allocation_args = F.col("received_qty"), F.col("pct_used"), rounding
    return rows.withColumns(
        {
            "allocated_qty": apply_percentage(*allocation_args),
            "allocated_units": compute_allocated_units(*allocation_args),
        }
    )
