"""Test queries against the results DuckDB computes from their SQL definitions."""

from pathlib import Path

import pytest

import crossdock
from crossdock.cli import discover_queries
from crossdock.definitions import load_sql_definition
from crossdock.plans import steps
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    session_settings,
    run_checks_in_parallel,
)

QUERIES = discover_queries()
SQL_DEFINITION_NAMES = {
    path.stem for path in Path(crossdock.__file__).parent.glob("*/sql/*.sql")
}
EQUIVALENT_QUERIES = {
    "plan_in_item_order": "plan_transfers",
    "plan_in_receipt_order": "plan_transfers",
    "sync_all_days": "preview_requests",
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if EQUIVALENT_QUERIES.get(name, name) in SQL_DEFINITION_NAMES
]
MAIN_QUERIES = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__ != steps.__name__
]


def compare_all(spark, query_names, data_dir):
    def compare(name):
        return assert_matches_sql(
            QUERIES[name](spark, data_dir),
            load_sql_definition(EQUIVALENT_QUERIES.get(name, name)),
            data_dir,
        )

    return run_checks_in_parallel(compare, query_names)


@pytest.fixture(scope="module")
def on_awkward_rows(spark, awkward_data):
    return compare_all(spark, QUERIES_WITH_SQL, awkward_data)


@pytest.fixture(scope="module")
def without_shortcuts(spark, awkward_data):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        return compare_all(spark, MAIN_QUERIES, awkward_data)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_data):
    return run_checks_in_parallel(
        lambda name: QUERIES[name](spark, empty_data).collect(), QUERIES
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_empty_results(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


def test_plan_transfers_matches_sql_on_largest_sample(spark, larger_data):
    assert assert_matches_sql(
        QUERIES["plan_transfers"](spark, larger_data),
        load_sql_definition("plan_transfers"),
        larger_data,
    )
