"""Run the log jobs on a data directory. Any files they write go to a new directory in the shared scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crossdock.functions.dates import to_local_date
from crossdock.logs.analysis import aggregate_error_patterns, summarize_runs
from crossdock.logs.archive import LogArchive
from crossdock.logs.buffering import compute_buffer_flushes
from crossdock.logs.events import to_monitor_events
from crossdock.logs.shipping import LogShipper
from crossdock.sources.scratch import create_scratch_dir
from crossdock.sources.tables import read_tables


def shape_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events at INFO or above, with `seq` and the monitor's five fields."""
    return to_monitor_events(read_tables(spark, data_dir).run_logs).drop("ts")


def batch_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flushes of each run's log buffer: at 50 events, two seconds after the last flush, or on close."""
    return compute_buffer_flushes(read_tables(spark, data_dir).run_logs)


def archive_logs(
    spark: SparkSession, data_dir: str, split_date: date = date(2024, 4, 1)
) -> DataFrame:
    """Archive the logs in two incremental loads and return the retained lines: each job's latest 15 days."""
    logs = read_tables(spark, data_dir).run_logs
    archive_dir = create_scratch_dir(spark, "log-archive")
    is_before_split = to_local_date("ts") < split_date
    for load_filter in (is_before_split, ~is_before_split):
        LogArchive(spark, archive_dir).add(logs.where(load_filter))
    return (
        LogArchive(spark, archive_dir)
        .events.read()
        .select("seq", "job", "log_date", "line")
    )


def run_log_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logs to one row per run, joined with the run's recorded outcome."""
    tables = read_tables(spark, data_dir)
    return summarize_runs(tables.run_logs, tables.sync_runs)


def error_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group warnings and errors by day and message pattern to show which failures affect many jobs."""
    return aggregate_error_patterns(read_tables(spark, data_dir).run_logs)
