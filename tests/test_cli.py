"""End-to-end tests for the command-line interface."""

import json
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from crossdock.cli import main, discover_queries
from crossdock.definitions import load_sql_definition
from crossdock.sources.tables import read_tables
from crossdock.streaming.monitoring import LiveMarkers
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    frame,
    collect_sorted_rows,
    write_table,
    write_tables,
)


def run(*args):
    main([str(arg) for arg in args])


def test_sync_logs_error_when_input_tables_are_missing(spark, tmp_path):
    path_args = ("--ingested", tmp_path / "nothing", "--state", tmp_path / "state")
    with pytest.raises(FileNotFoundError, match="not ingested"):
        run("sync", "--prod", *path_args, "--run-log", tmp_path / "run_logs.parquet")
    assert collect_sorted_rows(read_tables(spark, str(tmp_path)).run_logs, "level") == [
        ("ERROR",)
    ]


def test_backfill_excludes_current_day(spark, tmp_path, capsys):
    today = datetime.now(ZoneInfo("Europe/Oslo")).date()
    data_dir = write_tables(
        tmp_path,
        receipts=[(1, "2024-01-15", "2024-01-15"), (2, today, "2024-01-15")],
        receipt_lines=[(receipt_id, 0, "item", 1, "999") for receipt_id in (1, 2)],
        item_master=[("item", 1, 100)],
        item_groups=[(1, None)],
    )
    run(
        "backfill",
        "--data",
        data_dir,
        "--state",
        tmp_path / "state",
        "--route",
        "999",
        "221",
    )
    stdout = capsys.readouterr().out
    assert "2024-01-15" in stdout and str(today) not in stdout


def test_stream_markers_matches_sql_definition(spark, awkward_data, tmp_path):
    write_table(
        tmp_path / "sync_runs" / "first.parquet",
        "sync_runs",
        generate_edge_case_tables()["sync_runs"],
    )
    run(
        "stream",
        "markers",
        "--landing",
        tmp_path,
        "--state",
        tmp_path / "job",
        "--finish",
    )
    markers_df = LiveMarkers(spark, str(tmp_path / "job")).result()
    assert assert_matches_sql(
        markers_df, load_sql_definition("last_syncs"), awkward_data
    )


def test_query_writes_output_and_fails_if_path_exists(spark, awkward_data, tmp_path):
    query_args = (
        "query",
        "failure_streaks",
        "--data",
        awkward_data,
        "--output",
        tmp_path / "streaks",
    )
    run(*query_args)
    output_df = spark.read.parquet(str(tmp_path / "streaks"))
    assert assert_matches_sql(
        output_df, load_sql_definition("failure_streaks"), awkward_data
    )
    with pytest.raises(Exception, match="already exists"):
        run(*query_args)


def test_query_accepts_command_line_parameters(spark, awkward_data, tmp_path):
    date_range_args = (
        "--set",
        "first_day",
        "2030-01-01",
        "--set",
        "last_day",
        "2030-01-03",
    )
    run(
        "query",
        "missed_business_days",
        "--data",
        awkward_data,
        *date_range_args,
        "--output",
        tmp_path / "missed"
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "missed")), "day_count")
    ) == {(3,)}
    clock_args = ("--set", "clock", "2020-01-01T12:00")
    run(
        "query",
        "stale_sync_markers",
        "--data",
        awkward_data,
        *clock_args,
        "--output",
        tmp_path / "stale"
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "stale")), "status")
    ) == {("missing",)}
    with pytest.raises(ValueError, match="no number, date or time parameter"):
        run("query", "failure_streaks", "--data", awkward_data, *clock_args)


def test_list_prints_all_queries(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
