"""Tests for physical plan properties that determine performance on large inputs."""

import re

import pytest

from crossdock.plans import steps
from crossdock.plans.queries import plan_transfers
from crossdock.reports.queries import top_items_per_destination
from crossdock.sync.queries import preview_requests
from tests.support import day, get_physical_plan


def find_table_scan(plan, table):
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    )
    return scan


def test_transfer_plan_runs_in_jvm_and_scans_each_large_table_once(
    spark, any_size, tiny_data
):
    plan = get_physical_plan(plan_transfers(spark, tiny_data))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert "GreaterThan(quantity,0" in find_table_scan(plan, "receipt_lines")
    assert "EqualTo(unit_type,P)" in find_table_scan(plan, "item_units")
    assert "loaded_at" not in find_table_scan(plan, "receipts")


def test_positive_quantity_filter_is_pushed_down_to_scan(
    spark, as_if_large, midsize_data
):
    assert "GreaterThan(quantity,0" in find_table_scan(
        get_physical_plan(steps.lines_with_quantity(spark, midsize_data)),
        "receipt_lines",
    )


def test_small_lookup_tables_avoid_sort_merge_join(spark, tiny_data):
    assert "SortMergeJoin" not in get_physical_plan(plan_transfers(spark, tiny_data))


def test_large_tables_are_never_broadcast(spark, as_if_large, tiny_data):
    assert "Broadcast" not in get_physical_plan(plan_transfers(spark, tiny_data))


def test_single_day_plan_pushes_down_receipt_id_range(spark, as_if_large, tiny_data):
    scan = find_table_scan(
        get_physical_plan(
            plan_transfers(spark, tiny_data, day("2024-01-15"), day("2024-01-15"))
        ),
        "receipt_lines",
    )
    assert (
        "GreaterThanOrEqual(receipt_id" in scan and "LessThanOrEqual(receipt_id" in scan
    )


def test_preview_avoids_window_and_prunes_line_no_column(spark, tiny_data):
    plan = get_physical_plan(preview_requests(spark, tiny_data))
    assert "Window" not in plan and "line_no" not in find_table_scan(
        plan, "receipt_lines"
    )


def test_top_items_limit_is_applied_before_shuffle(spark, tiny_data):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(top_items_per_destination(spark, tiny_data)),
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (steps.plan_in_receipt_order, lambda row: (row.receipt_id, row.line_no)),
        (
            steps.plan_in_item_order,
            lambda r: (
                r.to_warehouse.upper(),
                r.item_code.upper(),
                r.receipt_id,
                r.line_no,
            ),
        ),
    ],
)
def test_sorted_plans_return_rows_in_key_order(spark, awkward_data, query, key):
    rows = query(spark, awkward_data).collect()
    assert rows == sorted(rows, key=key)
