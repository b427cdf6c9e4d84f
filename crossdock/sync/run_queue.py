"""Batch processing of recorded sync runs, each with its own mode, business date and start time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.operators.documents import LINES, REQUEST_KEY, addressed, nest_lines
from crossdock.operators.joins import lookup_join
from crossdock.operators.ordered import WEIGHT, find_hot_groups, number_rows
from crossdock.operators.receipts import LINE_KEY
from crossdock.operators.routes import SOURCE_DAY_KEY
from crossdock.operators.runs import (
    resolve_business_date,
    join_job_routes,
    add_totals_as_of_run,
)
from crossdock.plans.transfers import planned_lines
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.scratch import materialize, materialize_if_large
from crossdock.sources.tables import Tables
from crossdock.sync.outbox import Outbox

# Receipts are append-only, so runs with the same date, route and line count see the same lines.
_SNAPSHOT_KEY = (*REQUEST_KEY, "line_count")
# Maximum runs per batch (the `team` column), which limits how many copies of a part one task produces.
_TEAM_SIZE = 50


def process_runs(
    tables: Tables, outbox: Outbox, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Process each run in `sync_runs` against the receipts loaded as of its start time and return its outcome.

    Runs are independent: two production runs for the same date and route each create a request. A run whose
    request is already in the outbox does not create it again.
    """
    lines = planned_lines(tables, rules, arrivals=True)
    lines = materialize(
        lines.select(*SOURCE_DAY_KEY, *LINE_KEY, "item_code", "quantity", "loaded_at")
    )
    runs = join_job_routes(
        resolve_business_date(tables.sync_runs), tables.routes, "left"
    )
    runs = add_totals_as_of_run(
        runs.select("run_id", "job", "mode", "requested_at", *REQUEST_KEY), lines
    )
    action = (
        F.when(F.col("from_warehouse").isNull(), "unknown_job")
        .when(F.col("line_count") == 0, "empty")
        .when(F.col("mode") == "test", "previewed")
        .otherwise("created")
    )
    runs = materialize(runs.withColumn("action", action))
    existing_run_ids = outbox.table.read().select("run_id").distinct()
    pending_runs = runs.where(F.col("action") == "created").join(
        existing_run_ids, "run_id", "left_anti"
    )
    outbox.write_requests(_build_run_requests(pending_runs, lines), expand=addressed)

    report = runs.select(
        "run_id",
        "job",
        "mode",
        "business_date",
        "line_count",
        "total_quantity",
        "action",
    )
    return report.withColumn(
        "marker_advanced",
        (F.col("mode") == "prod") & (F.col("action") != "unknown_job"),
    )


def _build_run_requests(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the nested parts for each run. Runs with the same lines are batched to share the sorting and nesting."""
    batch_key = (*_SNAPSHOT_KEY, "team")
    numbered_runs = number_rows(
        runs.select(*_SNAPSHOT_KEY, "run_id", "requested_at"),
        _SNAPSHOT_KEY,
        ["run_id"],
        "turn",
    )
    run_batches = numbered_runs.groupBy(
        *_SNAPSHOT_KEY, F.floor(F.col("turn") / _TEAM_SIZE).alias("team")
    ).agg(
        F.min("requested_at").alias("requested_at"),
        F.collect_list("run_id").alias("run_ids"),
    )
    run_batches = materialize_if_large(run_batches)
    is_loaded = F.col("loaded_at") <= F.col("requested_at")
    batch_weights = run_batches.withColumn(WEIGHT, F.col("line_count"))
    if (
        find_hot_groups(
            lines,
            SOURCE_DAY_KEY,
            hot_in=_compute_source_day_weights(lines, run_batches),
        )
        is None
    ):
        # Every (date, source) group fits in one task, so the join, row numbering and nesting share one shuffle.
        batch_lines = lines.join(run_batches, list(SOURCE_DAY_KEY))
        batch_parts = nest_lines(
            batch_lines.where(is_loaded), (*batch_key, "run_ids"), hot_in=batch_weights
        )
    else:
        batch_lines = lookup_join(
            lines,
            run_batches.drop("run_ids"),
            SOURCE_DAY_KEY,
            spread=LINE_KEY,
            hot_in=lines,
        )
        parts = nest_lines(
            batch_lines.where(is_loaded), batch_key, hot_in=batch_weights
        )
        batch_parts = lookup_join(
            parts, run_batches, batch_key, spread=["part_no"], hot_in=lines
        )
    return batch_parts.select(
        *REQUEST_KEY,
        "document_no",
        "part_no",
        LINES,
        F.explode("run_ids").alias("run_id")
    )


def _compute_source_day_weights(lines: DataFrame, run_batches: DataFrame) -> DataFrame:
    """Compute `WEIGHT` for each date and source as its line count times its number of run batches (at least 1)."""
    batch_counts = run_batches.groupBy(*SOURCE_DAY_KEY).agg(F.count("*").alias("teams"))
    counts = (
        lines.groupBy(*SOURCE_DAY_KEY)
        .count()
        .join(batch_counts, list(SOURCE_DAY_KEY), "left")
    )
    return counts.withColumn(WEIGHT, F.col("count") * F.coalesce("teams", F.lit(1)))
