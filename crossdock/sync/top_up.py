"""Supplementary requests for dates whose planned quantities have increased since they were synced.

Requests are immutable, and a forced rerun would request the whole day again. When receipts arrive late or a
mistyped item code is corrected, only the delta is requested.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.operators.documents import REQUEST_KEY, build_request_parts
from crossdock.operators.joins import clustered, lookup_join
from crossdock.operators.routes import SOURCE_DAY_KEY
from crossdock.plans.scope import filter_by_date_range
from crossdock.plans.transfers import get_line_sources, expand_by_route, planned_lines
from crossdock.sources.scratch import materialize
from crossdock.sources.tables import Tables
from crossdock.sync.job import ALL_DATES, Run, SyncState, logged
from crossdock.sync.outbox import KEY_SCHEMA

_ITEM_KEY = (*REQUEST_KEY, "item_code")


def top_up(tables: Tables, state: SyncState, run: Run) -> DataFrame:
    """Return the `quantity` of each item that is planned for `run.days` but not yet requested in the outbox.

    A production run also appends one request per date and route to cover the shortfall. Dates and routes that have
    never been planned are left to the regular sync, and requested quantities are never reduced.
    """
    with logged(run):
        missing_quantities = _compute_missing_quantities(tables, state, run)
        if run.prod:
            lines = missing_quantities.withColumn("run_id", F.lit(run.run_id))
            parts = build_request_parts(
                lines,
                (*REQUEST_KEY, "run_id"),
                ties=["item_code"],
                max_lines=run.max_lines,
            )
            keys = (
                lines.groupBy(*REQUEST_KEY, "run_id")
                .agg(F.count("*").alias("line_count"))
                .to(KEY_SCHEMA)
            )
            state.outbox.write_requests(parts, run.comment, "top-up", keys)
            state.ledger.record()
        return missing_quantities


def _compute_missing_quantities(
    tables: Tables, state: SyncState, run: Run
) -> DataFrame:
    date_range = run.days or ALL_DATES
    tables = filter_by_date_range(tables, date_range.first, date_range.last)
    planned_quantities = expand_by_route(
        planned_lines(tables, run.rules), tables
    ).select(*_ITEM_KEY, "quantity")
    requested_lines = state.outbox.lines().where(date_range.contain("business_date"))
    negated_quantities = requested_lines.select(
        *_ITEM_KEY, (-F.col("quantity").cast("long")).alias("quantity")
    )

    deltas = (
        planned_quantities.unionByName(negated_quantities)
        .transform(clustered, SOURCE_DAY_KEY, ["item_code"], get_line_sources(tables))
        .groupBy(*_ITEM_KEY, "salt")
        .agg(F.sum("quantity").alias("quantity"))
    )
    synced_keys = state.ledger.planned().where(date_range.contain("business_date"))
    shortfalls = deltas.select(*_ITEM_KEY, "quantity").where("quantity > 0")
    missing_quantities = lookup_join(
        shortfalls,
        synced_keys,
        REQUEST_KEY,
        "left_semi",
        spread=["item_code"],
        hot_in=get_line_sources(tables),
    )
    return materialize(missing_quantities)
