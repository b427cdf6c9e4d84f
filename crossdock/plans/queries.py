"""Queries for the transfer plan, its documents and its variants, across all dates and routes in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.operators.documents import build_requests, to_wire_records
from crossdock.operators.ordered import number_rows
from crossdock.operators.receipts import LINE_KEY
from crossdock.operators.routes import SOURCE_DAY_KEY
from crossdock.plans import what_if
from crossdock.plans.carry_over import plan_with_credit
from crossdock.plans.incremental import StoredPlan
from crossdock.plans.items import get_percentage_sources, add_pack_sizes
from crossdock.plans.network import (
    compute_multi_hop_transfers,
    find_reachable_warehouses,
)
from crossdock.plans.scope import filter_by_date_range
from crossdock.plans.transfers import (
    PLAN_SCHEMA,
    allocations,
    get_line_source_days,
    expand_by_route,
    planned_lines,
    get_formatted_lines,
    build_transfer_plan,
)
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.schemas import SOURCE_SCHEMAS
from crossdock.sources.scratch import create_scratch_dir
from crossdock.sources.tables import PLAN_INPUTS, read_tables


def plan_transfers(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    routes: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one pack-rounded transfer row per receipt line and route, by default for all dates and configured routes."""
    tables = filter_by_date_range(
        read_tables(spark, data_dir, verify=SOURCE_SCHEMAS), first_day, last_day
    )
    return build_transfer_plan(
        tables if routes is None else tables.replace(routes=routes), rules
    )


def item_pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's inner and outer pack size, defaulting to 1 if it has no such pack."""
    tables = read_tables(spark, data_dir)
    return add_pack_sizes(tables.item_master, tables).select(
        "item_code", "inner_pack", "outer_pack"
    )


def item_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's effective percentage and whether it comes from the item or its group."""
    return get_percentage_sources(read_tables(spark, data_dir))


def allocate_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt line's exact allocation before pack rounding, for all warehouses."""
    return allocations(read_tables(spark, data_dir)).select(
        *LINE_KEY,
        "business_date",
        "warehouse_code",
        "item_code",
        "received_qty",
        "pct_used",
        "allocated_qty"
    )


def export_transfer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan as flat records with downstream field names, numbered in receipt order within each request."""
    tables = read_tables(spark, data_dir, verify=PLAN_INPUTS)
    lines = get_formatted_lines(tables).select(
        [name for name in PLAN_SCHEMA.names if name != "to_warehouse"]
    )
    plan = expand_by_route(
        number_rows(
            lines,
            SOURCE_DAY_KEY,
            LINE_KEY,
            "row_no",
            hot_in=get_line_source_days(tables),
        ),
        tables,
    )
    records = to_wire_records(plan, "business_date", F.col("row_no").cast("int"))
    key_columns = ("business_date", "FromWarehouseCode", "WarehouseCode", "row_no")
    return records.select(
        *key_columns, "ItemCode", "Quantity", "ReceivedQty", "FactorUsed"
    )


def build_request_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested request per business date and route, with its lines in order."""
    tables = read_tables(spark, data_dir, verify=PLAN_INPUTS)
    return build_requests(
        planned_lines(tables), tables.routes, hot_in=get_line_source_days(tables)
    )


def refresh_plan_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the plan incrementally by load, replay the latest load and return the totals per request."""
    tables = read_tables(spark, data_dir, verify=PLAN_INPUTS)
    stored_plan = StoredPlan(spark, create_scratch_dir(spark, "plan"))
    loads = stored_plan.refresh(tables)
    stored_plan.refresh(tables, again=loads[-1:])
    return stored_plan.request_totals()


def carry_over_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan with each line's rounding excess credited against the item's later lines on the same route."""
    return plan_with_credit(read_tables(spark, data_dir))


def cascade_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume per date, hop and route when each inbound transfer is forwarded like a receipt."""
    return compute_multi_hop_transfers(read_tables(spark, data_dir))


def route_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouses reachable from each source, with the minimum hop count and a cycle flag."""
    return find_reachable_warehouses(read_tables(spark, data_dir).routes)


def consolidated_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock saved by rounding each item once per request instead of once per receipt line."""
    return what_if.consolidate_lines(read_tables(spark, data_dir))


def zero_percent_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact on each route of excluding items whose item percentage is zero."""
    return what_if.compare_zero_percent_exclusion(read_tables(spark, data_dir))


def half_up_rounding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer rows that change if conversions round half up instead of truncating."""
    return what_if.compare_half_up_rounding(read_tables(spark, data_dir))


def outer_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's shipment totals for outer pack thresholds from 0.5 to 1.0."""
    return what_if.compare_thresholds(read_tables(spark, data_dir))
