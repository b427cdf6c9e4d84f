"""Run summaries and error aggregations derived from log events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.functions.dates import BUSINESS_TIMEZONE, to_local_date
from crossdock.logs.events import RUN_CLOSED, deduplicate_events, level_at_least


def summarize_runs(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per logged run with its time range, event counts, first error, `closed` flag and `outcome`."""
    events = deduplicate_events(
        logs,
        "run_id",
        "job",
        "ts",
        "level",
        F.when(level_at_least("ERROR"), F.col("message")).alias("error"),
        (F.col("message") == RUN_CLOSED).alias("closes"),
    )
    summaries = events.groupBy("run_id").agg(
        F.min(F.struct("ts", "seq", "job"))["job"].alias("job"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("event_count"),
        F.count_if(F.col("level") == "WARNING").alias("warning_count"),
        F.count("error").alias("error_count"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("ts", "seq", "error")))[
            "error"
        ].alias("first_error"),
        F.max("closes").alias("closed"),
    )
    return summaries.join(runs.select("run_id", "outcome"), "run_id", "left")


def aggregate_error_patterns(
    logs: DataFrame, timezone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Count warnings and errors by date, level and pattern (the message's first line with numbers masked as `#`)."""
    pattern = F.regexp_replace(
        F.substring_index("message", "\n", 1), "[0-9]+", "#"
    ).alias("message_pattern")
    error_events = deduplicate_events(
        logs.where(level_at_least("WARNING")), "ts", "level", "job", "run_id", pattern
    )
    return error_events.groupBy(
        to_local_date("ts", timezone).alias("log_date"), "level", "message_pattern"
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("run_id").alias("run_count"),
        F.count_distinct("job").alias("job_count"),
        F.min(F.struct("ts", "seq"))["seq"].alias("example_seq"),
    )
