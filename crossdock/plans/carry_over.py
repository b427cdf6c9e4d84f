"""A transfer plan that credits the excess from pack rounding against an item's later allocations.

Row by row, the rule is: subtract the credit from the allocation, round the remainder to packs, and carry
the excess forward as the next credit. Expressed as running totals, it needs almost no sequential work. The
cumulative units shipped are always the smallest value that covers the cumulative units due and lies on the
item's *grid*: the multiples of its pack size, shifted by an offset. The offset changes only when loose units
are shipped instead of an outer pack, so for all other items it stays 0 and a running sum is sufficient.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.quantities import (
    MEASURE_TYPE,
    QUANTITY_TYPE,
    max_loose_units,
    round_up_to_multiple,
    ceil_to_units,
)
from crossdock.operators.documents import REQUEST_KEY
from crossdock.operators.ordered import add_running_aggregates, running_sum
from crossdock.operators.receipts import LINE_KEY
from crossdock.operators.sequential import Recurrence, scan_groups
from crossdock.plans.transfers import expand_by_route, planned_lines
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.scratch import materialize
from crossdock.sources.tables import Tables

# All routes from a source accumulate the same credit. The pack sizes are determined by the item.
_CREDIT_KEY = ("from_warehouse", "item_code", "inner_pack", "outer_pack")
_ORDER_COLUMNS = ("business_date", *LINE_KEY)


def _update_offset(state: Column, line: Column) -> dict[str, Column]:
    offset, grid = state["offset"], line["grid"]
    shipped_before = line["due_before"] + F.pmod(offset - line["due_before"], grid)
    units_needed = line["due"] - shipped_before
    ships_loose = (units_needed > 0) & (units_needed <= line["most_loose"])
    return {
        "offset_before": offset,
        "offset": F.when(ships_loose, line["due"] % grid).otherwise(offset),
    }


_OFFSET_RECURRENCE = Recurrence(_update_offset, {"offset_before": 0, "offset": 0})


def plan_with_credit(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every plan row with its `quantity` net of earlier excess (possibly 0) and the remaining `credit_after`."""
    lines = planned_lines(tables, rules).select(
        *_CREDIT_KEY, *_ORDER_COLUMNS, "allocated_qty"
    )
    cumulative_allocated = F.col("allocated_so_far")
    has_outer_pack_only = (F.col("inner_pack") == 1) & (F.col("outer_pack") > 1)
    demand_df = add_running_aggregates(
        lines,
        _CREDIT_KEY,
        _ORDER_COLUMNS,
        allocated_so_far=running_sum("allocated_qty"),
    ).select(
        *_CREDIT_KEY,
        *_ORDER_COLUMNS,
        cumulative_allocated,
        ceil_to_units(cumulative_allocated - F.col("allocated_qty")).alias(
            "due_before"
        ),
        ceil_to_units(cumulative_allocated).alias("due"),
        max_loose_units(F.col("outer_pack"), rules.outer_threshold).alias("most_loose"),
        F.when(has_outer_pack_only, F.col("outer_pack"))
        .otherwise(F.col("inner_pack"))
        .alias("grid"),
    )

    demand_df = materialize(demand_df)
    zero_offset_df = demand_df.where(~has_outer_pack_only).withColumns(
        {name: F.lit(0) for name in _OFFSET_RECURRENCE.initial}
    )
    variable_offset_df = scan_groups(
        demand_df.where(has_outer_pack_only),
        _CREDIT_KEY,
        _ORDER_COLUMNS,
        _OFFSET_RECURRENCE,
    )

    def round_up_to_grid(units_col: str, offset_col: str) -> Column:
        return round_up_to_multiple(
            F.col(units_col) - F.col(offset_col), F.col("grid")
        ) + F.col(offset_col)

    credited_df = zero_offset_df.unionByName(variable_offset_df).withColumns(
        {
            "quantity": (
                round_up_to_grid("due", "offset")
                - round_up_to_grid("due_before", "offset_before")
            ).cast(QUANTITY_TYPE),
            "credit_after": (
                round_up_to_grid("due", "offset") - cumulative_allocated
            ).cast(MEASURE_TYPE),
        }
    )
    routed_df = expand_by_route(credited_df, tables)
    return routed_df.select(
        *REQUEST_KEY, *LINE_KEY, "item_code", "quantity", "credit_after"
    )
