"""Shuffle counts for receipt lines in each query when the header and item tables are too large to broadcast."""

import pytest

from crossdock.cli import discover_queries
from crossdock.definitions import load_sql_definition
from crossdock.plans import steps
from tests.midsize import (
    HEADER_SHUFFLE_PATTERN,
    ITEM_SHUFFLE_PATTERN,
    MIDSIZE_SETTINGS,
    SOURCE_DAY_SHUFFLE_PATTERN,
    verify_and_capture_plans,
    count,
    written_plans,
)
from tests.support import get_physical_plan, collect_sorted_rows, session_settings


def get_query_plans(spark, query_name, data_dir):
    return verify_and_capture_plans(
        spark, discover_queries()[query_name], load_sql_definition(query_name), data_dir
    )


def test_daily_sums_and_balances_share_a_shuffle(spark, midsize_data):
    plans = get_query_plans(spark, "projected_stock_balances", midsize_data)
    assert (
        count(HEADER_SHUFFLE_PATTERN, plans),
        count(r"Exchange hashpartitioning\(warehouse_code", plans),
    ) == (0, 1)


def test_request_texts_shuffle_by_item_once(spark, midsize_data):
    expected = collect_sorted_rows(
        steps.request_texts(spark, midsize_data, part_lines=40)
    )
    with session_settings(spark, MIDSIZE_SETTINGS), written_plans(spark) as plans:
        texts_df = steps.request_texts(spark, midsize_data, part_lines=40)
        assert (
            count(ITEM_SHUFFLE_PATTERN, "".join([*plans, get_physical_plan(texts_df)]))
            == 1
        )
        assert collect_sorted_rows(texts_df) == expected


def test_run_queue_avoids_extra_shuffle_by_source_and_day(spark, midsize_data):
    assert (
        count(
            SOURCE_DAY_SHUFFLE_PATTERN,
            get_query_plans(spark, "process_run_queue", midsize_data),
        )
        == 0
    )
