"""Reliability reports for the sync jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.functions.dates import BUSINESS_TIMEZONE, to_local_date
from crossdock.operators.ordered import (
    lower_median,
    running_max,
    add_running_aggregates,
    running_sum,
)
from crossdock.operators.routes import ROUTE_KEY
from crossdock.operators.runs import (
    filter_production_runs,
    is_successful_run,
    join_job_routes,
)
from crossdock.sync.markers import get_latest_marker_copies, parse_markers

OUTCOMES = ("ok", "empty", "failed")


def compute_weekly_health(
    runs: DataFrame, time_zone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Compute outcome counts and the exact median and maximum duration of production runs per job and week."""
    keys = ["job", "week_start"]
    duration_micros = F.unix_micros("finished_at") - F.unix_micros("requested_at")
    run_durations = filter_production_runs(runs).withColumns(
        {
            "week_start": F.trunc(to_local_date("requested_at", time_zone), "week"),
            "ms": F.when(
                duration_micros >= 0,
                F.call_function("div", duration_micros, F.lit(1000)),
            ),
        }
    )
    outcome = F.col("outcome")
    weekly_stats = run_durations.groupBy(*keys).agg(
        F.count("*").alias("run_count"),
        *(F.count_if(outcome == name).alias(f"{name}_runs") for name in OUTCOMES),
        (F.count("*") - F.count_if(outcome.isin(*OUTCOMES))).alias("unfinished_runs"),
        F.max("ms").alias("max_ms"),
    )
    medians = lower_median(
        run_durations.dropna(subset="ms").groupBy(*keys, "ms").count(),
        keys,
        "ms",
        "count",
    )
    return weekly_stats.join(medians, keys, "left").select(
        *weekly_stats.columns[:-1], F.col("ms").alias("median_ms"), "max_ms"
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each job's maximal streaks of unsuccessful production runs, with the start of the next successful run."""
    is_success = F.col("good")
    flagged_runs = filter_production_runs(runs).select(
        "job", "run_id", "requested_at", is_successful_run().alias("good")
    )
    # Gaps and islands: a streak and the successful run that ends it have the same count of preceding successes.
    runs_with_streak_id = add_running_aggregates(
        flagged_runs,
        ["job"],
        ["requested_at", "run_id"],
        streak=running_sum(is_success.cast("int"), "before"),
    )
    streaks = runs_with_streak_id.groupBy("job", "streak").agg(
        F.min(F.struct("requested_at", "run_id")).alias("first"),
        F.count_if(~is_success).alias("run_count"),
        F.max(F.when(is_success, F.col("requested_at"))).alias("recovered_at"),
    )
    return streaks.where(F.col("run_count") > 0).select(
        "job",
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.requested_at").alias("started_at"),
        "run_count",
        "recovered_at",
    )


def find_overlapping_runs(runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Find production runs that started while earlier runs on the same route were still in progress.

    Uses a sweep line over start and end events with a running count, which avoids a self-join.
    """
    start = F.col("requested_at")
    end = F.col("finished_at")
    has_duration = F.coalesce(end > start, F.lit(False))
    events = F.array(
        F.struct(
            start.alias("at"),
            F.lit(True).alias("is_start"),
            has_duration.cast("int").alias("change"),
        ),
        F.when(
            has_duration,
            F.struct(
                end.alias("at"),
                F.lit(False).alias("is_start"),
                F.lit(-1).alias("change"),
            ),
        ),
    )
    events_with_counts = add_running_aggregates(
        join_job_routes(filter_production_runs(runs), routes).select(
            *ROUTE_KEY, "run_id", end, F.inline(F.array_compact(events))
        ),
        ROUTE_KEY,
        ["at", "is_start", "run_id"],
        overlap_count=running_sum("change", "before"),
        busy_until=running_max(end, "before"),
    )
    overlaps = events_with_counts.where(
        F.col("is_start") & (F.col("overlap_count") > 0)
    )
    return overlaps.select(
        "run_id",
        *ROUTE_KEY,
        F.col("at").alias("requested_at"),
        "overlap_count",
        "busy_until",
    )


def get_marker_status(
    routes: DataFrame,
    marker_copies: DataFrame,
    as_of: datetime,
    grace_days: int = 1,
    time_zone: str = BUSINESS_TIMEZONE,
) -> DataFrame:
    """Classify each configured job's marker as `fresh`, `stale`, `unreadable` or `missing` at time `as_of`."""
    markers = parse_markers(
        get_latest_marker_copies(marker_copies.where(F.col("copied_at") <= as_of))
    )
    days_behind = F.datediff(
        to_local_date(F.lit(as_of), time_zone), F.col("last_sync").cast("date")
    )
    status = (
        F.when(F.col("body").isNull(), "missing")
        .when(F.col("last_sync").isNull(), "unreadable")
        .when(days_behind > grace_days, "stale")
        .otherwise("fresh")
    )
    jobs = routes.join(markers, "job", "left")
    return jobs.select(
        "job", status.alias("status"), "last_sync", days_behind.alias("days_behind")
    )
