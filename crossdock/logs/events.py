"""Filter, deduplicate and convert log events to the monitor's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known log levels in ascending order of severity. Unknown levels rank below all of them.
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
# Event field names in the monitor's schema.
MONITOR_FIELDS = ("integration_name", "level", "message", "run_id", "timestamp")
# The first and last messages logged by a run.
RUN_OPENED = "run opened"
RUN_CLOSED = "run closed"


def level_at_least(level: str) -> Column:
    """Return a predicate matching events at `level` or above. Level names must match exactly."""
    return F.col("level").isin(*LEVELS[LEVELS.index(level) :])


def deduplicate_events(logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per `seq` with `columns`. Rows sharing a `seq` are duplicates, so only these columns are shuffled."""
    return logs.select("seq", *columns).distinct()


def to_monitor_events(logs: DataFrame, min_level: str = "INFO") -> DataFrame:
    """Return deduplicated events at `min_level` or above, with `MONITOR_FIELDS` and the sort keys `seq` and `ts`."""
    return deduplicate_events(
        logs.where(level_at_least(min_level)), "job", "level", "message", "run_id", "ts"
    ).select(
        "seq",
        F.col("job").alias("integration_name"),
        F.lower("level").alias("level"),
        "message",
        "run_id",
        F.unix_millis("ts").alias("timestamp"),
        "ts",
    )
