"""Test that the approximate reports stay within their documented error bounds."""

import pytest

from crossdock.definitions import load_sql_definition
from crossdock.reports.queries import (
    approx_assortment_width,
    approx_frequent_items,
    approx_transfer_quantiles,
)
from tests.support import connect_duckdb, collect_sorted_rows, write_tables


@pytest.fixture(params=["awkward_data", "sample_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exactly(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH plan AS ({load_sql_definition('plan_rows')}) {sql}"
        ).fetchall()


def test_assortment_width_is_within_error_bounds(spark, data_dir):
    exact_rows = exactly(
        data_dir,
        """SELECT to_warehouse, date_trunc('month', business_date)::DATE AS month, count(*), count(DISTINCT item_code)
           FROM plan GROUP BY GROUPING SETS ((to_warehouse, month), (to_warehouse)) ORDER BY 1, 2 NULLS FIRST""",
    )
    estimates = collect_sorted_rows(approx_assortment_width(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    errors = [
        (abs(estimate[3] - item_count), item_count)
        for estimate, (*_, item_count) in zip(estimates, exact_rows)
    ]
    assert min(estimate[3] for estimate in estimates) >= 1
    assert all(error <= max(3, 0.15 * item_count) for error, item_count in errors)
    assert sum(
        error <= max(2, 0.05 * item_count) for error, item_count in errors
    ) >= 0.95 * len(errors)


def test_quantiles_are_within_rank_error_bounds(spark, data_dir):
    values_by_group = dict(
        exactly(data_dir, "SELECT group_id, list(quantity) FROM plan GROUP BY ALL")
    )
    estimates = collect_sorted_rows(approx_transfer_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (group, len(values)) for group, values in values_by_group.items()
    )
    for group, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values_by_group[group]
            assert (
                sum(value < quantile for value in values_by_group[group])
                <= (probability + 0.002) * count + 1
            )
            assert (
                sum(value <= quantile for value in values_by_group[group])
                >= (probability - 0.002) * count - 1
            )


def assert_frequent_items_are_found(spark, data_dir):
    exact_rows = exactly(
        data_dir,
        """SELECT date_trunc('month', created_date)::DATE AS month, item_code, count(*),
                  sum(count(*)) OVER (PARTITION BY month)
           FROM receipt_lines JOIN receipts USING (receipt_id) WHERE item_code IS NOT NULL GROUP BY 1, 2""",
    )
    reported = {
        (month, item): counts
        for month, item, *counts in collect_sorted_rows(
            approx_frequent_items(spark, data_dir)
        )
    }
    assert reported.keys() >= {
        (month, item)
        for month, item, line_count, total in exact_rows
        if line_count >= 0.002 * total
    }
    assert reported.keys() <= {
        (month, item)
        for month, item, line_count, total in exact_rows
        if line_count >= 0.001 * total
    }
    for month, item, line_count, total in exact_rows:
        reported_total, estimate = reported.get((month, item), (total, line_count))
        assert reported_total == total and abs(estimate - line_count) <= 0.001 * total


def test_frequent_items_are_within_error_bounds(spark, data_dir):
    assert_frequent_items_are_found(spark, data_dir)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    codes = ["just frequent"] * 200 + ["just rare"] * 99 + [""] * 30_000
    codes += [f"one-off {n}" for n in range(100_000 - len(codes))]
    lines = [(1, n, code, None, None) for n, code in enumerate(codes)]
    input_dir = write_tables(
        tmp_path, receipts=[(1, "2024-01-15", "2024-01-15")], receipt_lines=lines
    )
    assert_frequent_items_are_found(spark, input_dir)
