"""Entry points that run the sync jobs against a data directory.

Each function uses a new, empty state in the shared scratch directory and returns the results read back from
it. This demonstrates a job's output and failure recovery without touching a live outbox.
"""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.operators.documents import REQUEST_KEY
from crossdock.operators.routes import create_single_route
from crossdock.operators.runs import failed_runs, resolve_business_date
from crossdock.sources.schemas import SOURCE_SCHEMAS
from crossdock.sources.scratch import create_scratch_dir
from crossdock.sources.tables import PLAN_INPUTS, read_tables
from crossdock.sync.job import (
    ALL_DATES,
    Days,
    Run,
    SyncState,
    catch_up,
    create_requests,
    sync_transfers,
)
from crossdock.sync.markers import last_syncs, parse_markers
from crossdock.sync.run_queue import process_runs

_LINE_COLUMNS = (*REQUEST_KEY, "line_num", "item_code", "quantity")


def _create_empty_state(spark: SparkSession) -> SyncState:
    return SyncState(spark, create_scratch_dir(spark, "sync"))


def nightly_sync(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2024, 1, 15, 23, 30, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the request lines that a production run at `run_time` creates for the previous day."""
    state = _create_empty_state(spark)
    sync_transfers(
        read_tables(spark, data_dir, verify=PLAN_INPUTS),
        state,
        Run(prod=True, clock=run_time),
    )
    return state.outbox.lines().select(*_LINE_COLUMNS)


def preview_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count of each request from a dry run over all dates. Nothing is written."""
    return sync_transfers(
        read_tables(spark, data_dir), _create_empty_state(spark), Run(days=ALL_DATES)
    )


def sync_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a production sync over all dates and routes and return the line count of each created request."""
    tables = read_tables(spark, data_dir, verify=PLAN_INPUTS)
    return sync_transfers(
        tables, _create_empty_state(spark), Run(prod=True, days=ALL_DATES)
    )


def rerun_chosen_day(
    spark: SparkSession,
    data_dir: str,
    date_arguments: Sequence[tuple[str, str | None]] = (
        ("2024-01-15", None),
        ("2024-01-15T23:30:00-05:00", "2024-01-20"),
        ("15.01.2024", None),
    ),
    run_time: datetime = datetime(2024, 1, 17, 9, tzinfo=timezone.utc),
) -> DataFrame:
    """Force one run on the default route per (`date_from`, `date_to`) pair and return the resulting request lines.

    Runs are numbered from 1. A forced run appends a request even if the date has one, and never modifies earlier ones.
    """
    tables = read_tables(spark, data_dir, verify=SOURCE_SCHEMAS).replace(
        routes=create_single_route(spark)
    )
    state = _create_empty_state(spark)
    for run_no, (date_from, date_to) in enumerate(date_arguments, start=1):
        run = Run(
            prod=True,
            force=True,
            date_from=date_from,
            date_to=date_to,
            clock=run_time,
            run_id=str(run_no),
        )
        sync_transfers(tables, state, run)
    return state.outbox.lines().select(
        F.col("run_id").cast("int").alias("run_no"), *_LINE_COLUMNS
    )


def backfill_sync(
    spark: SparkSession, data_dir: str, first_stage_end_date: date = date(2023, 12, 31)
) -> DataFrame:
    """Return all request lines after a two-stage backfill whose second stage is interrupted and rerun.

    This simulates the worst-case failure: the requests have been written but are not yet recorded in the ledger.
    """
    tables = read_tables(spark, data_dir, verify=PLAN_INPUTS)
    state = _create_empty_state(spark)
    sync_transfers(tables, state, Run(prod=True, days=Days(last=first_stage_end_date)))
    create_requests(tables, state, Run(prod=True, days=ALL_DATES))
    sync_transfers(tables, state, Run(prod=True, days=ALL_DATES))
    return state.outbox.lines().select(*_LINE_COLUMNS)


def catch_up_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests created to catch up on missed or failed nightly runs, with the failed run count for each."""
    tables = read_tables(spark, data_dir, verify=[*PLAN_INPUTS, "sync_runs"])
    state = _create_empty_state(spark)
    catch_up(tables, state, Run(prod=True))
    failure_counts = (
        failed_runs(tables.sync_runs, tables.routes).groupBy(*REQUEST_KEY).count()
    )
    summaries = state.outbox.summaries().join(failure_counts, list(REQUEST_KEY), "left")
    return summaries.select(
        *REQUEST_KEY,
        "line_count",
        "total_quantity",
        F.zeroifnull("count").alias("failed_runs")
    )


def split_large_requests(
    spark: SparkSession, data_dir: str, max_lines: int = 100
) -> DataFrame:
    """Split all requests into documents within the receiver's `max_lines` limit and return a summary of each."""
    state = _create_empty_state(spark)
    run = Run(prod=True, days=ALL_DATES, max_lines=max_lines)
    create_requests(read_tables(spark, data_dir, verify=PLAN_INPUTS), state, run)
    return state.outbox.summaries().drop("run_id")


def write_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all requests to an outbox and return the line count, total quantity, and first and last item of each."""
    state = _create_empty_state(spark)
    create_requests(
        read_tables(spark, data_dir, verify=PLAN_INPUTS),
        state,
        Run(prod=True, days=ALL_DATES),
    )
    return state.outbox.summaries().drop("run_id", "document_no")


def process_run_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded sync run against the receipts loaded as of its start time and return its outcome."""
    return process_runs(
        read_tables(spark, data_dir, verify=[*PLAN_INPUTS, "sync_runs"]),
        _create_empty_state(spark).outbox,
    )


def resolve_business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mode and business date, and whether the date fell back to the previous day."""
    runs = resolve_business_date(read_tables(spark, data_dir).sync_runs)
    return runs.select("run_id", "job", "mode", "business_date", "used_fallback")


def read_sync_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sync time in each marker copy, or null if the file is missing or unreadable."""
    copies = read_tables(spark, data_dir).sync_markers
    return parse_markers(copies).select("job", "copied_at", "last_sync").distinct()


def advance_sync_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return each job's marker from its latest successful production run."""
    markers = _create_empty_state(spark).markers
    markers.put(last_syncs(read_tables(spark, data_dir).sync_runs))
    return markers.read().select("job", F.col("last_sync_text").alias("last_sync"))


def merge_sync_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest marker copies with the run history, repairing unreadable markers and never moving one back."""
    tables = read_tables(spark, data_dir, verify=["sync_markers", "sync_runs"])
    markers = _create_empty_state(spark).markers
    markers.restore(tables.sync_markers)
    markers.advance(last_syncs(tables.sync_runs))
    return markers.read().select("job", "last_sync", "action")
