"""Exact quantity arithmetic.

Rounding up to a pack size can turn an error in the last digit into an extra carton: in floating point, 7% of 100
is slightly above 7, so 8 would be shipped. All calculations here therefore use decimals and integers.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from crossdock.rules import Rounding

MEASURE_TYPE = DecimalType(19, 6)
MEASURE_TOTAL_TYPE = DecimalType(38, 6)
QUANTITY_TYPE = DecimalType(19, 2)
QUANTITY_TOTAL_TYPE = DecimalType(38, 2)


def reduce_scale(value: Column, scale: int, rounding: Rounding = "truncate") -> Column:
    """Reduce a decimal to `scale` places, either truncating toward zero or rounding half away from zero."""
    if rounding == "half_up":
        return F.round(value, scale)
    return F.when(value < 0, F.ceil(value, scale)).otherwise(F.floor(value, scale))


def apply_percentage(
    quantity: Column, pct: Column, rounding: Rounding = "truncate"
) -> Column:
    """Compute `quantity` * `pct` / 100 exactly, then reduce the result to six decimal places."""
    # The product of two 19-digit decimals needs precision 39, and Spark would round it to fit 38. A percentage that
    # uses its full precision is therefore split into integer and fractional parts, which are multiplied separately.
    integer_part = F.floor(pct)
    split_product = (quantity * integer_part).cast(DecimalType(31, 6)) + quantity * (
        pct - integer_part
    ).cast(DecimalType(6, 6))
    product = F.coalesce(quantity * pct.try_cast(DecimalType(18, 6)), split_product)
    return (reduce_scale(product, 4, rounding) * F.lit(Decimal("0.01"))).cast(
        MEASURE_TYPE
    )


def ceil_to_units(amount: Column) -> Column:
    """Round `amount` up to a non-negative integer. Pack sizes are integers, so this is enough for pack rounding."""
    return F.greatest(F.ceil(amount).cast("long"), F.lit(0))


def compute_allocated_units(
    quantity: Column, pct: Column, rounding: Rounding = "truncate"
) -> Column:
    """Compute `ceil_to_units(apply_percentage(...))`, using integer millionths when they fit in 64 bits.

    This runs once per receipt line and halves the number of slow, high-precision decimal operations.
    """
    exact_millionths = quantity * (pct * 10_000).try_cast(DecimalType(18, 2))
    millionths = (
        F.round(exact_millionths) if rounding == "half_up" else exact_millionths
    ).try_cast("long")
    units = F.call_function(
        "div", F.try_add(millionths, F.lit(999_999)), F.lit(1_000_000)
    )
    return F.greatest(
        F.coalesce(
            units, F.ceil(apply_percentage(quantity, pct, rounding)).cast("long")
        ),
        F.lit(0),
    )


def round_up_to_multiple(units: Column, pack_size: Column) -> Column:
    """Round `units` up to the nearest multiple of `pack_size`."""
    return units + F.pmod(-units, pack_size)


def max_loose_units(outer_size: Column, threshold: Decimal) -> Column:
    """Return the largest number of units that does not exceed `threshold` times the outer pack size."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.call_function(
        "div", outer_size.cast("long") * numerator, F.lit(denominator)
    )


def requires_outer_pack(
    units: Column, inner_size: Column, outer_size: Column, threshold: Decimal
) -> Column:
    """Check whether an item has no inner pack and `units` fills more than `threshold` of an outer pack."""
    return (
        (inner_size == 1)
        & (outer_size > 1)
        & (units > max_loose_units(outer_size, threshold))
    )


def round_to_packs(
    units: Column, inner_size: Column, outer_size: Column, threshold: Decimal
) -> Column:
    """Round `units` up to whole outer packs where required, and to whole inner packs otherwise."""
    return round_up_to_multiple(
        units,
        F.when(
            requires_outer_pack(units, inner_size, outer_size, threshold), outer_size
        ).otherwise(inner_size),
    )


def sum_quantity(quantity: Column | str = "quantity") -> Column:
    """Return an aggregate expression that sums planned quantities, defaulting to 0 if there are none."""
    return F.coalesce(F.sum(quantity), F.lit(0)).cast(QUANTITY_TOTAL_TYPE)
