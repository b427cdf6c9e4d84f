"""Resolve each item's pack sizes and round allocations up to whole packs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.quantities import (
    reduce_scale,
    round_up_to_multiple,
    requires_outer_pack,
)
from crossdock.operators.joins import lookup_join
from crossdock.rules import DEFAULT_RULES, Rounding
from crossdock.sources.sizes import broadcast_if_small


def filter_by_unit_type(
    item_units: DataFrame, unit_type: str = DEFAULT_RULES.unit_type
) -> DataFrame:
    """Keep the unit assignments that exactly match `unit_type`."""
    return item_units.where(F.col("unit_type") == unit_type)


def classify_units(
    units: DataFrame,
    inner_marker: str = DEFAULT_RULES.inner_mark,
    outer_marker: str = DEFAULT_RULES.outer_mark,
) -> DataFrame:
    """Add `is_inner` and `is_outer`, true when `unit_code` contains the respective marker. A unit can be both."""
    unit_code = F.coalesce("unit_code", F.lit(""))
    return units.withColumns(
        {
            "is_inner": unit_code.contains(inner_marker),
            "is_outer": unit_code.contains(outer_marker),
        }
    )


def join_units(item_units: DataFrame, units: DataFrame) -> DataFrame:
    """Join unit assignments to the classified `units`, keeping only inner and outer pack units."""
    return lookup_join(
        item_units,
        units.where(F.col("is_inner") | F.col("is_outer")),
        ["unit_id"],
        spread=["item_code"],
    )


def join_conversions(
    assignments: DataFrame, conversions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each assignment to its unit's conversion rows. Conversions do not depend on the item."""
    return lookup_join(assignments, conversions, ["unit_id"], how, spread=["item_code"])


def inner_pack_size() -> Column:
    """Return an aggregate expression for the largest `base_qty` among inner units."""
    return F.max(F.when(F.col("is_inner"), F.col("base_qty"))).alias("inner_size")


def outer_pack_size() -> Column:
    """Return an aggregate expression for the largest `base_qty` among outer units."""
    return F.max(F.when(F.col("is_outer"), F.col("base_qty"))).alias("outer_size")


def attach_pack_sizes(items: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `inner_size` and `outer_size` to `items` (one row per item), null where the item has no such unit."""
    return items.join(broadcast_if_small(sizes), "item_code", "left")


def size_to_integer(size: Column, rounding: Rounding = "truncate") -> Column:
    """Convert a unit size to an integer using the given rounding mode."""
    return reduce_scale(size, 0, rounding).cast("int")


def normalize_pack_size(size: Column, rounding: Rounding = "truncate") -> Column:
    """Convert a unit size to an integer of at least 1. A size of 1 means the item has no such pack."""
    return size_to_integer(F.greatest(size, F.lit(1)), rounding)


def fill_default_pack_sizes(
    rows: DataFrame, rounding: Rounding = "truncate"
) -> DataFrame:
    """Add `inner_pack` and `outer_pack`: the sizes as integers, defaulting to 1 where null or below 1."""
    return rows.withColumns(
        {
            "inner_pack": normalize_pack_size(F.col("inner_size"), rounding),
            "outer_pack": normalize_pack_size(F.col("outer_size"), rounding),
        }
    )


def round_to_inner_pack(rows: DataFrame) -> DataFrame:
    """Add `quantity`: `allocated_units` rounded up to a whole multiple of the inner pack size."""
    return rows.withColumn(
        "quantity", round_up_to_multiple(F.col("allocated_units"), F.col("inner_pack"))
    )


def promote_to_outer_pack(
    rows: DataFrame, threshold: Decimal = DEFAULT_RULES.outer_threshold
) -> DataFrame:
    """Round the `quantity` of loose goods up to whole outer packs when they fill more than `threshold` of one pack.

    The threshold applies to the total, not the remainder: with packs of 10, 7 stays 7, 8 becomes 10 and 11 becomes 20.
    """
    units = F.col("allocated_units")
    outer_pack = F.col("outer_pack")
    should_promote = requires_outer_pack(
        units, F.col("inner_pack"), outer_pack, threshold
    )
    return rows.withColumn(
        "quantity",
        F.when(should_promote, round_up_to_multiple(units, outer_pack)).otherwise(
            F.col("quantity")
        ),
    )


def keep_positive_quantity(rows: DataFrame, quantity: str = "quantity") -> DataFrame:
    """Drop rows whose `quantity` is null, zero or negative."""
    return rows.where(F.col(quantity) > 0)
