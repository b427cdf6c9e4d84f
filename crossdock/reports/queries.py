"""Entry points for running reports against a data directory."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crossdock.reports import balances, coverage, health, sketches, volume
from crossdock.sources.scratch import create_scratch_dir
from crossdock.sources.tables import read_tables


def transfer_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up planned volume by month, source, destination and item group, with subtotals."""
    return volume.compute_volume_rollup(read_tables(spark, data_dir))


def rounding_surplus_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra stock transferred due to pack rounding, by month, item group and rounding rule."""
    return volume.compute_rounding_surplus(read_tables(spark, data_dir))


def top_items_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by planned quantity for each destination and month."""
    return volume.get_top_items(read_tables(spark, data_dir))


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify transferred items as A, B or C by volume, to show whose percentages and pack sizes matter most."""
    return volume.compute_abc_classes(read_tables(spark, data_dir))


def rolling_inbound_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each destination's daily and rolling seven-day inbound quantity, for capacity planning."""
    return volume.compute_inbound_load(read_tables(spark, data_dir))


def projected_stock_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance per warehouse and item from receipts and planned inbound and outbound transfers."""
    return balances.compute_stock_balances(read_tables(spark, data_dir))


def request_pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outer packs, inner packs and loose units to pick for each item of each request."""
    return volume.build_pick_lists(read_tables(spark, data_dir))


def approx_assortment_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct item count per destination, monthly and overall, from persisted sketches."""
    sketch_store = sketches.AssortmentSketches(
        spark, create_scratch_dir(spark, "assortment")
    )
    sketch_store.rebuild(read_tables(spark, data_dir))
    return sketch_store.widths()


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of transfer line quantities for each item group."""
    return sketches.estimate_line_size_quantiles(read_tables(spark, data_dir))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent items in each month's receipt lines, with estimated counts."""
    return sketches.find_frequent_items(read_tables(spark, data_dir))


def missed_business_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 10, 2),
    last_day: date = date(2024, 4, 7),
) -> DataFrame:
    """Find each route's date ranges within the period that no production run has synced."""
    tables = read_tables(spark, data_dir)
    return coverage.find_coverage_gaps(
        tables.sync_runs, tables.routes, first_day, last_day
    )


def late_receipt_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report goods that were never transferred because their receipt arrived after the day had been synced."""
    return coverage.compute_late_shortfall(read_tables(spark, data_dir))


def duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days posted more than once due to reruns, with the excess quantity requested."""
    return coverage.find_duplicate_postings(read_tables(spark, data_dir))


def contradicted_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production runs whose reported outcome is inconsistent with the receipts loaded by their start time."""
    return coverage.find_inconsistent_outcomes(read_tables(spark, data_dir))


def closing_hour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what each source would miss with sync cutoffs 0 to 72 hours after midnight, for choosing a schedule."""
    return coverage.compute_lateness_by_closing_hour(read_tables(spark, data_dir))


def weekly_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes and durations of production runs by job and week."""
    return health.compute_weekly_health(read_tables(spark, data_dir).sync_runs)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job's streaks of consecutive unsuccessful production runs, and when it recovered."""
    return health.find_failure_streaks(read_tables(spark, data_dir).sync_runs)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production runs that started while another run on the same route was still in progress."""
    tables = read_tables(spark, data_dir)
    return health.find_overlapping_runs(tables.sync_runs, tables.routes)


def stale_sync_markers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 4, 8, 10, tzinfo=timezone.utc),
) -> DataFrame:
    """Report whether each configured job's marker was fresh, stale, unreadable or missing at time `as_of`."""
    tables = read_tables(spark, data_dir)
    return health.get_marker_status(tables.routes, tables.sync_markers, as_of)
