"""Test that streaming jobs match their batch results regardless of micro-batch boundaries and failure points."""

from contextlib import suppress
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crossdock.definitions import load_sql_definition
from crossdock.sources.store import StoredTable
from crossdock.sources.tables import read_tables
from crossdock.streaming.job import read_stream
from crossdock.streaming.monitoring import ErrorAlerts, LiveMarkers, UnfinishedRunAlerts
from crossdock.streaming.receipts import DayCloser, LivePlan, LiveTotals, ReceiptMatcher
from tests.awkward import generate_edge_case_tables
from tests.support import (
    day,
    frame,
    assert_matches_sql,
    collect_sorted_rows,
    utc,
    write_table,
    write_tables,
)

ROWS = generate_edge_case_tables()


class StreamJobHarness:
    """Run a streaming job one micro-batch at a time, recreating it for each batch to simulate a restart."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark = spark
        self.folder = base_dir
        self.monkeypatch = monkeypatch
        self.deliveries = 0

    def of(self, job_cls, *args):
        self.create = lambda: job_cls(self.spark, str(self.folder / "job"), *args)
        return self

    def deliver(self, stop_after_writes=None, **tables):
        """Write and process the input rows, first crashing once per commit count in ``stop_after_writes``, if given."""
        self.deliveries += 1
        for table, rows in tables.items():
            write_table(self.folder / table / f"{self.deliveries}.parquet", table, rows)
        for fail_after in stop_after_writes or ():
            with self.monkeypatch.context() as patch, suppress(StreamingQueryException):
                patch.setattr(StoredTable, "_commit", self._dying_commit(fail_after))
                self._drain()
                pytest.fail("the job was not stopped")
        return self._drain()

    def _drain(self):
        job = self.create()
        job.drain(
            *(
                read_stream(self.spark, table, str(self.folder / table))
                for table in job.inputs
            )
        )
        return job

    @staticmethod
    def _dying_commit(fail_after):
        original_commit, commits = StoredTable._commit, []

        def commit_with_failure(*args):
            commits.append(original_commit(*args))
            if len(commits) == fail_after:
                raise InterruptedError
            return commits[-1]

        return commit_with_failure


@pytest.fixture
def stream(spark, tmp_path, monkeypatch):
    return StreamJobHarness(spark, tmp_path, monkeypatch)


def test_lines_are_planned_exactly_once(spark, any_size, stream, awkward_data):
    stream.of(LivePlan, read_tables(spark, awkward_data)).deliver(
        receipt_lines=ROWS["receipt_lines"][::2]
    )
    job = stream.deliver(
        stop_after_writes=[1], receipt_lines=ROWS["receipt_lines"][1::2]
    )
    assert assert_matches_sql(
        job.result(), load_sql_definition("plan_transfers"), awkward_data
    )


def test_totals_are_idempotent_on_batch_replay(spark, stream, awkward_data):
    stream.of(LiveTotals, read_tables(spark, awkward_data)).deliver(
        receipts=ROWS["receipts"][::2]
    )
    job = stream.deliver(stop_after_writes=[1], receipts=ROWS["receipts"][1::2])
    totals_sql = f"""SELECT business_date, from_warehouse, to_warehouse, count(DISTINCT receipt_id) AS receipt_count,
                        count(*) AS line_count, sum(quantity) AS total_quantity, max(loaded_at) AS last_loaded_at
                 FROM ({load_sql_definition("plan_rows")}) GROUP BY ALL"""
    assert assert_matches_sql(job.result(), totals_sql, awkward_data)


def test_day_closes_at_4am_and_its_request_is_immutable(spark, stream, tmp_path):
    static_dir = write_tables(
        tmp_path / "static",
        receipt_lines=[(n, 0, "item", 10**n, "999") for n in range(6)],
        item_master=[("item", 1, 100)],
        item_groups=[(1, None)],
        routes=[("job", "999", "221")],
    )
    saturday = day("2024-03-30")
    sunday = day("2024-03-31")
    columns = ("business_date", "total_quantity", "late_quantity")
    stream.of(DayCloser, read_tables(spark, static_dir))

    # Daylight saving time starts that night, so Saturday closes at 02:00 UTC.
    job = stream.deliver(receipts=[(0, saturday, "2024-03-30T12:00")])
    assert collect_sorted_rows(job.result()) == []
    receipts_near_cutoff = [
        (3, sunday, "2024-03-31T00:00"),
        (1, saturday, "2024-03-31T01:59:59.999999"),
        (2, saturday, "2024-03-31T02:00"),
    ]
    job = stream.deliver(stop_after_writes=[1, 1, 1], receipts=receipts_near_cutoff)
    assert collect_sorted_rows(job.result(), *columns) == [(saturday, 11, 100)]

    job = stream.deliver(
        receipts=[(4, saturday, "2024-03-30T13:00"), (5, sunday, "2024-03-31T12:00")]
    )
    job.finish()
    job.finish()
    assert collect_sorted_rows(job.result(), *columns) == [
        (saturday, 11, 10_100),
        (sunday, 101_000, 0),
    ]


def test_unmatched_lines_are_buffered_across_restarts(stream):
    def make_header(receipt_id):
        return receipt_id, "2024-01-15", "2024-01-15"

    def make_line(receipt_id, line_no):
        return receipt_id, line_no, None, None, None

    stream.of(ReceiptMatcher)
    job = stream.deliver(
        receipts=[make_header(1), make_header(4)],
        receipt_lines=[make_line(1, 0), make_line(2, 0), make_line(3, 0)],
    )
    assert collect_sorted_rows(job.result(), "receipt_id", "line_no", "status") == [
        (1, 0, "matched")
    ]
    job = stream.deliver(
        stop_after_writes=[1, 1, 1],
        receipts=[make_header(2)],
        receipt_lines=[make_line(1, 1)],
    )
    job.finish()
    monday = day("2024-01-15")
    assert collect_sorted_rows(
        job.result(), "receipt_id", "line_no", "status", "business_date"
    ) == [
        (1, 0, "matched", monday),
        (1, 1, "matched", monday),
        (2, 0, "matched", monday),
        (3, 0, "orphan", None),
    ]


def test_late_arriving_run_does_not_rewind_sync_marker(stream, awkward_data):
    newest_first = sorted(ROWS["sync_runs"], key=lambda run: run[2], reverse=True)
    stream.of(LiveMarkers).deliver(sync_runs=newest_first[:60:2])
    job = stream.deliver(
        stop_after_writes=[1], sync_runs=newest_first[1:60:2] + newest_first[60:]
    )
    assert assert_matches_sql(
        job.result(), load_sql_definition("last_syncs"), awkward_data
    )


def test_late_and_duplicate_errors_count_once_in_their_hourly_window(stream):
    def make_error(seq, run_id, ts, level="ERROR"):
        return seq, "job", run_id, level, "", f"2024-02-0{ts}"

    first_batch = [
        make_error(1, "a", "1T10:30"),
        make_error(2, "a", "2T09:00"),
        make_error(3, "a", "1T10:00", "error"),
    ]
    stream.of(ErrorAlerts).deliver(run_logs=first_batch)
    second_batch = [
        first_batch[0],
        make_error(4, "a", "1T10:00", "CRITICAL"),
        make_error(5, "b", "1T10:59:59.999999"),
        make_error(6, "b", "1T11:00"),
    ]
    assert collect_sorted_rows(
        stream.deliver(stop_after_writes=[1, 1], run_logs=second_batch).result()
    ) == [
        ("job", utc("2024-02-01T10:00"), 3, 1, 2, utc("2024-02-01T10:00")),
        ("job", utc("2024-02-01T11:00"), 1, 0, 1, utc("2024-02-01T11:00")),
        ("job", utc("2024-02-02T09:00"), 1, 0, 1, utc("2024-02-02T09:00")),
    ]


def test_alert_is_retracted_when_late_event_shows_run_closed_within_timeout(stream):
    start = utc("2024-02-01T10:00")

    def make_event(seq, run_id, message, offset_seconds, job="job"):
        return (
            seq,
            job,
            run_id,
            "INFO",
            f"run {message}",
            start + timedelta(seconds=offset_seconds),
        )

    open_events = [
        make_event(n + 1, run_id, "opened", 0)
        for n, run_id in enumerate(["timely", "slow", "killed"])
    ]
    job = stream.of(UnfinishedRunAlerts).deliver(
        run_logs=[*open_events, make_event(4, "backwards", "closed", 5)]
    )
    assert collect_sorted_rows(job.result(), "run_id") == [
        ("killed",),
        ("slow",),
        ("timely",),
    ]
    assert job.result(clock=start + timedelta(minutes=10)).isEmpty()

    late_events = [
        make_event(5, "timely", "closed", 600),
        make_event(6, "slow", "closed", 600.000001),
        make_event(7, "backwards", "opened", 0),
        make_event(8, "never opened", "closed", 0),
        make_event(0, "killed", "opened", 0, job="true job"),
    ]
    job = stream.deliver(stop_after_writes=[1, 1], run_logs=late_events + open_events)
    alerts = collect_sorted_rows(job.result(), "run_id", "job", "status")
    assert alerts == [("killed", "true job", "unfinished"), ("slow", "job", "slow")]
