"""Reconciliation of sync runs against the plan: coverage gaps, late-arriving receipts and duplicate postings."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossdock.functions.dates import to_local_timestamp
from crossdock.functions.quantities import sum_quantity
from crossdock.operators.documents import REQUEST_KEY
from crossdock.operators.joins import lookup_join
from crossdock.operators.routes import ROUTE_KEY, SOURCE_DAY_KEY
from crossdock.operators.runs import (
    get_successful_sync_runs,
    resolve_production_runs,
    add_totals_as_of_run,
)
from crossdock.plans.scope import prune_to_receipt_superset
from crossdock.plans.transfers import (
    get_line_sources,
    planned_lines,
    get_receipt_sources,
    compute_receipt_totals,
)
from crossdock.sources.scratch import materialize_if_large
from crossdock.sources.tables import Tables

CLOSING_HOURS = (0, 2, 4, 8, 24, 72)


def find_coverage_gaps(
    runs: DataFrame, routes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find each route's maximal date ranges within the period that no production run has synced."""
    day = F.col("business_date")
    synced_days = (
        get_successful_sync_runs(runs, routes)
        .where(day.between(first_day, last_day))
        .select(*ROUTE_KEY, day)
    )
    # A sentinel day after the period closes the last gap. Deduplication leaves at most one row per route and day.
    boundaries = synced_days.union(
        routes.select(*ROUTE_KEY, F.lit(last_day + timedelta(days=1)))
    ).distinct()
    previous_day = F.lag(day).over(Window.partitionBy(*ROUTE_KEY).orderBy(day))
    gap_start = F.coalesce(F.date_add(previous_day, 1), F.lit(first_day))
    gaps = boundaries.select(
        *ROUTE_KEY,
        gap_start.alias("first_day"),
        F.date_sub(day, 1).alias("last_day"),
        F.datediff(day, gap_start).alias("day_count"),
    )
    return gaps.where(F.col("day_count") > 0)


def compute_late_shortfall(tables: Tables) -> DataFrame:
    """Aggregate the plan rows whose receipt arrived after the last run for each synced date and route."""
    runs = get_successful_sync_runs(tables.sync_runs, tables.routes)
    last_runs = materialize_if_large(
        runs.groupBy(*REQUEST_KEY).agg(F.max("requested_at").alias("last_run_at"))
    )

    def filter_late(receipts: DataFrame) -> DataFrame:
        joined = lookup_join(
            receipts,
            last_runs,
            SOURCE_DAY_KEY,
            spread=["receipt_id"],
            hot_in=get_line_sources(tables),
        )
        return joined.where(F.col("loaded_at") > F.col("last_run_at"))

    # Only receipts that were late for at least one route need to be planned.
    late_receipts = filter_late(
        compute_receipt_totals(
            prune_to_receipt_superset(tables, filter_late(get_receipt_sources(tables)))
        )
    )
    return late_receipts.groupBy(*REQUEST_KEY, "last_run_at").agg(
        F.count("*").alias("missed_receipts"),
        F.sum("lines").alias("missed_lines"),
        sum_quantity().alias("missed_quantity"),
    )


def find_duplicate_postings(tables: Tables) -> DataFrame:
    """Find dates and routes posted by multiple runs, with the quantity requested in excess of the largest posting."""
    posted_runs = resolve_production_runs(
        tables.sync_runs.where(F.col("outcome") == "ok"), tables.routes
    )
    posted_runs = posted_runs.select(*REQUEST_KEY, "run_id", "requested_at")
    # Only sources and days with duplicate postings need to be planned.
    duplicate_keys = materialize_if_large(
        posted_runs.groupBy(*REQUEST_KEY)
        .count()
        .where("count > 1")
        .select(_source_day_key())
        .distinct()
    )

    def filter_to_duplicate_keys(df: DataFrame, salt_col: str) -> DataFrame:
        return lookup_join(
            df.select("*", _source_day_key()),
            duplicate_keys,
            ["source_day"],
            "left_semi",
            spread=[salt_col],
        )

    receipt_totals = compute_receipt_totals(
        prune_to_receipt_superset(
            tables, filter_to_duplicate_keys(get_receipt_sources(tables), "receipt_id")
        )
    )
    postings = add_totals_as_of_run(
        filter_to_duplicate_keys(posted_runs, "run_id").drop("source_day"),
        receipt_totals,
        "lines",
    )
    posted_quantity = sum_quantity("total_quantity")
    requests = postings.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("run_count"),
        F.min(F.struct("requested_at", "run_id"))["run_id"].alias("first_run_id"),
        posted_quantity.alias("posted_quantity"),
        (posted_quantity - F.max("total_quantity")).alias("excess_quantity"),
    )
    return requests.where(F.col("run_count") > 1)


def _source_day_key() -> Column:
    """Pack the source and day into a struct for use as a null-safe join key."""
    return F.struct(*SOURCE_DAY_KEY).alias("source_day")


def find_inconsistent_outcomes(tables: Tables) -> DataFrame:
    """Find production runs that reported `empty` although lines had arrived, or `ok` although none had.

    A mismatch means either that the run failed silently or that receipts or item data changed afterwards.
    """
    columns = ("run_id", "job", *REQUEST_KEY, "requested_at", "outcome")
    runs = get_successful_sync_runs(tables.sync_runs, tables.routes).select(*columns)
    runs_with_totals = add_totals_as_of_run(
        runs, compute_receipt_totals(tables), "lines"
    )
    return runs_with_totals.where(
        (F.col("outcome") == "ok") != (F.col("line_count") > 0)
    )


def compute_lateness_by_closing_hour(
    tables: Tables, hours: Sequence[int] = CLOSING_HOURS
) -> DataFrame:
    """Compute each source's late lines and quantity for each cutoff, given in `hours` after the end of the day.

    Hours are measured in local wall-clock time. Each line counts once, regardless of its number of routes.
    """
    next_midnight = F.date_add("created_date", 1).cast("timestamp_ntz")
    delay_micros = F.timestamp_diff(
        "MICROSECOND", next_midnight, to_local_timestamp("loaded_at")
    )

    def aggregate_late_lines(hour: int) -> Column:
        is_late = F.col("delay") >= hour * 3_600_000_000
        late_quantity = sum_quantity(F.when(is_late, F.col("quantity"))).alias(
            "late_quantity"
        )
        return F.struct(
            F.lit(hour).alias("closing_hour"),
            F.count_if(is_late).alias("late_lines"),
            late_quantity,
        )

    return (
        planned_lines(
            tables.replace(receipts=tables.receipts.withColumn("delay", delay_micros))
        )
        .groupBy("from_warehouse")
        .agg(
            F.count("*").alias("line_count"),
            F.array(*map(aggregate_late_lines, hours)).alias("outcomes"),
        )
        .select("from_warehouse", "line_count", F.inline("outcomes"))
    )
