"""Intermediate results of each planning step, for tracing where a line was dropped or a quantity changed.

The full plan applies the same operators, but precomputes as much as possible per item before joining the lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.operators import allocation, documents, packs, receipts, routes
from crossdock.operators.documents import PART_KEY, REQUEST_KEY
from crossdock.operators.receipts import LINE_KEY
from crossdock.plans.items import (
    build_item_terms,
    get_max_conversions,
    get_max_pack_sizes,
    get_pack_units,
)
from crossdock.plans.transfers import (
    allocations,
    get_line_source_days,
    expand_by_route,
    planned_lines,
    get_receipt_dates,
    get_routed_lines,
    get_formatted_lines,
    build_transfer_plan,
)
from crossdock.sources.tables import Tables, read_tables


def receipts_of_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 15),
    last_day: date | None = None,
) -> DataFrame:
    """Return the headers created on business date `first_day`, or from then through `last_day` inclusive."""
    return receipts.filter_receipts_by_date(
        read_tables(spark, data_dir).receipts, first_day, last_day or first_day
    )


def lines_at_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines received at a warehouse with an outbound route."""
    tables = read_tables(spark, data_dir)
    lines = tables.receipt_lines
    return receipts.filter_lines_by_warehouse(
        lines, tables.routes.select("from_warehouse")
    ).select(lines.columns)


def lines_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that match a header, with the header's business date."""
    tables = read_tables(spark, data_dir)
    return receipts.join_receipt_lines(get_receipt_dates(tables), tables.receipt_lines)


def lines_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that match the item master, with the item's group and percentage."""
    tables = read_tables(spark, data_dir)
    matched_lines = receipts.join_items(tables.receipt_lines, tables.item_master)
    return matched_lines.select(*LINE_KEY, "item_code", "group_id", "item_pct")


def items_with_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that match a group, with the item and group percentages."""
    tables = read_tables(spark, data_dir)
    matched_items = allocation.join_item_groups(tables.item_master, tables.item_groups)
    return matched_items.select("item_code", "group_id", "item_pct", "group_pct")


def normalized_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's quantity and percentages, defaulting a null quantity or group percentage to 0."""
    lines = receipts.join_items(
        read_tables(spark, data_dir).receipt_lines, items_with_groups(spark, data_dir)
    )
    return allocation.normalize_measures(lines).select(
        *LINE_KEY, "quantity", "item_pct", "group_pct"
    )


def resolved_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's resolved percentage, before non-positive percentages are filtered out."""
    return allocation.resolve_pct(items_with_groups(spark, data_dir))


def positive_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and resolved percentage of each item whose percentage is positive."""
    return allocation.filter_positive_pct(resolved_percentages(spark, data_dir)).select(
        "item_code", "pct_used"
    )


def purchasing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit assignments that can define a pack."""
    return packs.filter_by_unit_type(read_tables(spark, data_dir).item_units)


def classified_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assigned unit with its pack classification and assignment count."""
    tables = read_tables(spark, data_dir)
    assignment_counts = tables.item_units.groupBy("unit_id").agg(
        F.count("*").alias("assignment_count")
    )
    return packs.classify_units(tables.units).join(assignment_counts, "unit_id")


def assigned_pack_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's purchasing units that are inner or outer packs."""
    return get_pack_units(read_tables(spark, data_dir)).select(
        "item_code", "unit_id", "unit_code", "is_inner", "is_outer"
    )


def pack_size_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct candidate sizes for each item's inner and outer packs."""
    conversions = read_tables(spark, data_dir).unit_conversions.distinct()
    candidates = packs.join_conversions(
        assigned_pack_units(spark, data_dir).distinct(), conversions
    )
    return candidates.select("item_code", "unit_id", "is_inner", "is_outer", "base_qty")


def _get_integer_pack_sizes(
    tables: Tables, pack_type: str, size_expr: Column
) -> DataFrame:
    candidates = packs.join_conversions(
        get_pack_units(tables).where(f"is_{pack_type}"), get_max_conversions(tables)
    )
    return candidates.groupBy("item_code").agg(
        packs.size_to_integer(size_expr).alias(f"{pack_type}_size")
    )


def whole_inner_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's maximum inner unit size as an integer, defaulting null to 0."""
    return _get_integer_pack_sizes(
        read_tables(spark, data_dir), "inner", packs.inner_pack_size()
    )


def whole_outer_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's maximum outer unit size as an integer, defaulting null to 0."""
    return _get_integer_pack_sizes(
        read_tables(spark, data_dir), "outer", packs.outer_pack_size()
    )


def items_with_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item with its maximum pack sizes, or null where it has none."""
    tables = read_tables(spark, data_dir)
    return packs.attach_pack_sizes(
        tables.item_master.select("item_code"), get_max_pack_sizes(tables)
    )


def defaulted_pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw sizes alongside the integer pack sizes used by the plan."""
    return packs.fill_default_pack_sizes(items_with_sizes(spark, data_dir))


_ROUNDING_COLUMNS = (*LINE_KEY, "allocated_qty", "inner_pack", "outer_pack", "quantity")


def _round_to_inner_packs(tables: Tables) -> DataFrame:
    return packs.round_to_inner_pack(
        allocations(tables, terms=build_item_terms(tables))
    )


def _round_to_final_packs(tables: Tables) -> DataFrame:
    return packs.promote_to_outer_pack(_round_to_inner_packs(tables)).select(
        *_ROUNDING_COLUMNS
    )


def lines_in_inner_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allocation rounded up to inner packs, or 0 if it is not positive."""
    return _round_to_inner_packs(read_tables(spark, data_dir)).select(
        *_ROUNDING_COLUMNS
    )


def lines_in_final_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allocation after promoting loose units to outer packs."""
    return _round_to_final_packs(read_tables(spark, data_dir))


def lines_with_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded lines with a positive transfer quantity, for all warehouses."""
    tables = read_tables(spark, data_dir)
    # Percentages are positive, so lines without a positive quantity transfer nothing. Drop them before the item join.
    filtered_tables = tables.replace(
        receipt_lines=packs.keep_positive_quantity(tables.receipt_lines)
    )
    return packs.keep_positive_quantity(
        _round_to_final_packs(filtered_tables), "allocated_units"
    )


def lines_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transferred line and route: item, quantity, both warehouses, received quantity and percentage."""
    routed_lines = get_routed_lines(read_tables(spark, data_dir))
    return routed_lines.select(
        "item_code",
        "quantity",
        *routes.ROUTE_KEY,
        "received_qty",
        "pct_used",
        *LINE_KEY,
    )


def wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan row in the downstream wire format, with the key of its receipt line."""
    return documents.to_wire_records(
        build_transfer_plan(read_tables(spark, data_dir)), *LINE_KEY
    )


def plan_in_receipt_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full plan sorted by receipt and line."""
    return documents.order_by_receipt(build_transfer_plan(read_tables(spark, data_dir)))


def plan_in_item_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full plan sorted by destination and item."""
    return documents.order_by_item(build_transfer_plan(read_tables(spark, data_dir)))


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt line with its line number within the request."""
    tables = read_tables(spark, data_dir)
    lines = get_formatted_lines(tables).select(
        *routes.SOURCE_DAY_KEY, *LINE_KEY, "item_code", "quantity"
    )
    numbered = expand_by_route(
        documents.number_lines(
            lines, routes.SOURCE_DAY_KEY, hot_in=get_line_source_days(tables)
        ),
        tables,
    )
    return numbered.select(
        *REQUEST_KEY, F.col("line_num").cast("int"), *LINE_KEY, "item_code", "quantity"
    )


def request_texts(
    spark: SparkSession, data_dir: str, part_lines: int = documents.LINES_PER_PART
) -> DataFrame:
    """Return the JSON body of each request, split into parts of at most `part_lines` lines."""
    tables = read_tables(spark, data_dir)
    lines = planned_lines(tables)
    parts = documents.nest_lines(
        lines,
        routes.SOURCE_DAY_KEY,
        part_lines=part_lines,
        hot_in=get_line_source_days(tables),
    )
    return documents.requests_to_json(
        documents.addressed(routes.attach_route(parts, tables.routes, PART_KEY))
    )
