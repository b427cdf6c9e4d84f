"""Projected stock balances after applying the planned transfers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossdock.functions.quantities import QUANTITY_TOTAL_TYPE
from crossdock.operators.receipts import join_items, join_receipt_lines
from crossdock.plans.transfers import expand_by_route, planned_lines, get_receipt_dates
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.tables import Tables

_STOCK_DAY_KEY = ("warehouse_code", "item_code", "business_date")
_BALANCE_TYPE = "decimal(38, 6)"
_MOVEMENT_COLUMN_TYPES = {
    "received_qty": _BALANCE_TYPE,
    "inbound_qty": QUANTITY_TOTAL_TYPE,
    "outbound_qty": QUANTITY_TOTAL_TYPE,
}


def compute_stock_balances(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute received, inbound, outbound and closing quantities per warehouse, item and day with a movement.

    Includes every line of a known item, planned or not, and treats null quantities as 0. Inbound transfers are
    not forwarded. The balance starts at 0, excludes sales, and goes negative if the plan sends more than was received.
    """
    movements = _get_receipt_movements(tables).unionByName(
        _get_transfer_movements(tables, rules), allowMissingColumns=True
    )
    agg_exprs = (
        F.zeroifnull(F.sum(F.col(name).cast(dtype))).cast(dtype).alias(name)
        for name, dtype in _MOVEMENT_COLUMN_TYPES.items()
    )
    # Repartition up front so the daily aggregation and the window share one shuffle.
    daily_totals = (
        movements.repartition("warehouse_code", "item_code")
        .groupBy(*_STOCK_DAY_KEY)
        .agg(*agg_exprs)
    )
    # After aggregation, each window partition has at most one row per day, even for hot keys.
    running_window = Window.partitionBy("warehouse_code", "item_code").orderBy(
        "business_date"
    )
    net_change = F.col("received_qty") + F.col("inbound_qty") - F.col("outbound_qty")
    return daily_totals.withColumn(
        "closing_qty", F.sum(net_change).over(running_window).cast(_BALANCE_TYPE)
    )


def _get_receipt_movements(tables: Tables) -> DataFrame:
    lines = tables.receipt_lines
    dated_lines = join_receipt_lines(
        get_receipt_dates(tables), lines.dropna(subset="warehouse_code"), hot_in=lines
    )
    matched_lines = join_items(
        dated_lines, tables.item_master.select("item_code"), hot_in=lines
    )
    return matched_lines.select(
        *_STOCK_DAY_KEY, F.col("quantity").alias("received_qty")
    )


def _get_transfer_movements(tables: Tables, rules: Rules) -> DataFrame:
    """Return two rows per planned line and route: outbound at the source and inbound at the destination."""

    def build_movement(warehouse_col: str, inbound: Column, outbound: Column) -> Column:
        warehouse_code = F.col(warehouse_col).alias("warehouse_code")
        return F.struct(
            warehouse_code, inbound.alias("inbound_qty"), outbound.alias("outbound_qty")
        )

    routed_lines = expand_by_route(planned_lines(tables, rules), tables)
    quantity = F.col("quantity")
    zero = F.lit(0).cast("long")
    movements = F.array(
        build_movement("from_warehouse", zero, quantity),
        build_movement("to_warehouse", quantity, zero),
    )
    return routed_lines.select("item_code", "business_date", F.inline(movements))
