"""Tests for writing the outbox when the receipt lines exceed the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from crossdock.sources.tables import read_tables
from crossdock.sync.job import ALL_DATES, Run, SyncState, create_requests
from tests.midsize import MIDSIZE_SETTINGS, count, written_plans
from tests.support import collect_sorted_rows, session_settings

PART_SHUFFLE_PATTERN = r"Exchange hashpartitioning\(business_date#\d+, part_no"


@pytest.mark.parametrize(
    ("source", "shuffles"),
    [
        pytest.param("warehouse_code", 0, id="even sources"),
        pytest.param("'w0'", 1, id="one source"),
    ],
)
def test_nested_parts_are_shuffled_only_when_a_day_is_too_large_for_one_task(
    spark, midsize_data, tmp_path, source, shuffles
):
    tables = read_tables(spark, midsize_data)
    config = Run(prod=True, days=ALL_DATES, max_lines=50)
    tables = tables.replace(
        receipt_lines=tables.receipt_lines.withColumn("warehouse_code", F.expr(source))
    )
    small_state, large_state = (
        SyncState(spark, str(tmp_path / name)) for name in ("small", "large")
    )
    expected_commits = create_requests(tables, small_state, config)
    with session_settings(spark, MIDSIZE_SETTINGS), written_plans(spark) as plans:
        (commit,) = create_requests(tables, large_state, config)
    assert count(PART_SHUFFLE_PATTERN, "".join(plans)) == shuffles
    assert collect_sorted_rows(large_state.outbox.texts()) == collect_sorted_rows(
        small_state.outbox.texts()
    )
    assert collect_sorted_rows(
        large_state.outbox.keys([commit])
    ) == collect_sorted_rows(small_state.outbox.keys(expected_commits))
    files = list(tmp_path.glob("large/outbox/*/*/*.json.gz"))
    assert 0 < len(files) < len(commit.parts) + spark.sparkContext.defaultParallelism
