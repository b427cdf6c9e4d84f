"""The sync job: plan transfers for a range of business dates, then preview them or create their requests."""

import logging
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.dates import BUSINESS_TIMEZONE, is_between
from crossdock.functions.markers import format_marker_timestamp
from crossdock.logs.events import RUN_CLOSED, RUN_OPENED
from crossdock.operators.documents import (
    DEFAULT_COMMENT,
    PART_KEY,
    REQUEST_KEY,
    addressed,
    nest_lines,
)
from crossdock.operators.joins import lookup_join
from crossdock.operators.ordered import WEIGHT, find_hot_groups
from crossdock.operators.receipts import (
    LINE_KEY,
    receipts_digest,
    filter_receipts_by_date,
)
from crossdock.operators.routes import SOURCE_DAY_KEY, distinct_routes
from crossdock.operators.runs import get_successful_sync_runs, resolve_business_date
from crossdock.plans.scope import filter_by_date_range, filter_by_receipts
from crossdock.plans.transfers import (
    get_line_source_days,
    get_line_sources,
    planned_lines,
    count_request_lines,
)
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.scratch import materialize, materialize_with_summary
from crossdock.sources.sizes import is_small
from crossdock.sources.store import Commit
from crossdock.sources.tables import Tables
from crossdock.sync.ledger import Ledger
from crossdock.sync.markers import MarkerStore
from crossdock.sync.outbox import Outbox

log = logging.getLogger(__name__)

# Small enough for a task to sort and nest its lines in memory.
_LINES_PER_TASK = 500_000


class SyncState:
    """State persisted between sync runs: the outbox, ledger and markers, stored under one directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.outbox = Outbox(spark, f"{path}/outbox")
        self.ledger = Ledger(spark, f"{path}/ledger", self.outbox)
        self.markers = MarkerStore(spark, f"{path}/markers")


@dataclass(frozen=True)
class Days:
    """An inclusive range of business dates. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    def contain(self, day: str) -> Column:
        return is_between(F.col(day), self.first, self.last)


ALL_DATES = Days()


@dataclass(frozen=True)
class Run:
    """Configuration for a single sync run.

    Attributes:
        prod: whether to create requests. If false, the run is a preview. Takes precedence over `test`.
        date_from: the business date to sync, as a raw string. Defaults to yesterday if missing or invalid.
        date_to: logged but ignored, so it cannot extend a run by accident. Use `days` for a range.
        days: a range of dates to sync instead of a single date.
        clock: the current time, as a timezone-aware datetime.
        force: create requests even for dates and routes that the ledger records as completed.
        max_lines: split requests into documents of at most this many lines.
    """

    prod: bool = False
    test: bool = False
    date_from: str | None = None
    date_to: str | None = None
    days: Days | None = None
    clock: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    force: bool = False
    max_lines: int | None = None
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    comment: str = DEFAULT_COMMENT
    zone: str = BUSINESS_TIMEZONE
    rules: Rules = DEFAULT_RULES

    def __post_init__(self) -> None:
        if self.clock.tzinfo is None:
            raise ValueError("the clock needs a time zone")


@contextmanager
def logged(run: Run) -> Iterator[None]:
    """Log the start and end of `run`, its mode, any ignored arguments and any exception."""
    log.info(RUN_OPENED)
    if run.prod and run.test:
        log.warning("production and test mode were both asked for; production wins")
    log.info("mode: %s", "production" if run.prod else "test")
    if run.date_to:
        log.info("date_to %r has no effect", run.date_to)
    try:
        yield
    except Exception:
        log.exception("run %s failed", run.run_id)
        raise
    finally:
        log.info(RUN_CLOSED)


def sync_transfers(
    tables: Tables,
    state: SyncState,
    run: Run,
    deliver: Callable[[], object] | None = None,
) -> DataFrame:
    """Execute `run` for every route in `tables` and return the `line_count` of each request.

    A preview does not modify state. A production run writes the requests, then the ledger, then the markers, so a
    failure at any point never leaves a marker for an incomplete sync, and a rerun completes the remaining work.
    `deliver` is called right after the requests are written; when it is given, a marker also implies delivery.
    """
    with logged(run):
        run = replace(run, days=run.days or resolve_run_date(state.spark, run))
        log.info(
            "business dates: %s to %s",
            run.days.first or "the first",
            run.days.last or "the last",
        )
        if not run.prod:
            return _preview_requests(tables, state, run)

        commits = create_requests(tables, state, run)
        if deliver:
            deliver()
        state.ledger.record()
        last_sync = format_marker_timestamp(F.lit(run.clock), run.zone)
        state.markers.put(
            tables.routes.select(
                "job", F.lit(run.run_id).alias("run_id"), last_sync.alias("last_sync")
            )
        )
        for commit in commits:
            log.info(
                "requests for %d business dates written to %s",
                len(commit.parts),
                commit.folder.path,
            )
        return (
            state.outbox.keys(commits)
            .where(F.col("line_count") > 0)
            .select(*REQUEST_KEY, "line_count")
        )


def catch_up(tables: Tables, state: SyncState, run: Run) -> DataFrame:
    """Sync every date and route within `run.days` that has no successful run in the run history."""
    successful_runs = get_successful_sync_runs(tables.sync_runs, tables.routes)
    run = replace(run, days=run.days or ALL_DATES, force=False)
    if not run.prod:
        synced_keys = successful_runs.select(*REQUEST_KEY).distinct()
        return sync_transfers(tables, state, run).join(
            synced_keys, list(REQUEST_KEY), "left_anti"
        )
    state.ledger.adopt(successful_runs)
    return sync_transfers(tables, state, run)


def resolve_run_date(spark: SparkSession, run: Run) -> Days:
    """Resolve the business date of `run` to a single-day range, using the same logic as for recorded runs."""
    run_args = spark.range(1, numPartitions=1).select(
        F.lit(run.prod).alias("prod_flag"),
        F.lit(run.date_from).cast("string").alias("date_from"),
        F.lit(run.clock).alias("requested_at"),
    )
    resolved = resolve_business_date(run_args, run.zone).first()
    if run.date_from and resolved.used_fallback:
        log.warning(
            "date_from %r is not an ISO date; syncing yesterday, %s",
            run.date_from,
            resolved.business_date,
        )
    return Days(resolved.business_date, resolved.business_date)


def create_requests(tables: Tables, state: SyncState, run: Run) -> list[Commit]:
    """Write any pending requests for `run.days` to the outbox. This is the first step of a production run."""
    state.ledger.record()
    if not (pending_work := _get_pending_work(tables, state, run)):
        return []
    pending_keys, tables = pending_work
    lines = planned_lines(tables, run.rules)
    # The tables only contain pending dates. If every route is pending on each date, lines and parts need no lookup join.
    all_pending = (
        run.force
        or state.ledger.is_blank()
        or _covers_all_routes(pending_keys, tables.routes)
    )
    if not all_pending:
        source_days = pending_keys.select(*SOURCE_DAY_KEY)
        lines = lookup_join(
            lines,
            source_days,
            SOURCE_DAY_KEY,
            "left_semi",
            spread=LINE_KEY,
            hot_in=get_line_sources(tables),
        )
    pending_keys = pending_keys.withColumn("run_id", F.lit(run.run_id))
    if all_pending and is_small(tables.routes) and not is_small(lines):
        return [
            _write_requests_by_date_range(
                lines, pending_keys, tables.routes, state.outbox, run
            )
        ]

    # All routes from a source share the same lines, so sort and nest them only once.
    parts = materialize(
        nest_lines(
            lines,
            SOURCE_DAY_KEY,
            max_lines=run.max_lines,
            hot_in=get_line_source_days(tables),
        )
    )
    keys = _add_line_counts(
        pending_keys,
        parts.groupBy(*SOURCE_DAY_KEY).agg(F.sum("part_size").alias("line_count")),
    )
    if all_pending:
        parts = parts.withColumn("run_id", F.lit(run.run_id))
        return [
            state.outbox.write_for_routes(
                parts, tables.routes, comment=run.comment, keys=keys
            )
        ]
    requests = lookup_join(
        parts, pending_keys, SOURCE_DAY_KEY, spread=PART_KEY, hot_in=parts
    )
    return [
        state.outbox.write_requests(requests, run.comment, keys=keys, expand=addressed)
    ]


def _write_requests_by_date_range(
    lines: DataFrame,
    pending_keys: DataFrame,
    routes: DataFrame,
    outbox: Outbox,
    run: Run,
) -> Commit:
    """Write the requests for all `routes` directly from the tasks that nest their lines.

    Range partitioning by date and source keeps the file count low without shuffling the parts again. Only when a
    (date, source) group is too large for one task are its lines split across tasks and the parts shuffled afterwards.
    """
    lines, total_lines = materialize_with_summary(
        lines.select(*SOURCE_DAY_KEY, *LINE_KEY, "item_code", "quantity"), F.count("*")
    )
    line_counts = materialize(
        lines.groupBy(*SOURCE_DAY_KEY).agg(F.count("*").alias(WEIGHT))
    )
    is_skewed = find_hot_groups(lines, SOURCE_DAY_KEY, hot_in=line_counts) is not None
    if not is_skewed:
        num_partitions = max(
            lines.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_lines / _LINES_PER_TASK),
        )
        lines = lines.repartitionByRange(num_partitions, *SOURCE_DAY_KEY)
    parts = nest_lines(
        lines, SOURCE_DAY_KEY, max_lines=run.max_lines, hot_in=line_counts
    ).withColumn("run_id", F.lit(run.run_id))
    keys = _add_line_counts(
        pending_keys, line_counts.withColumnRenamed(WEIGHT, "line_count")
    )
    return outbox.write_for_routes(
        parts, routes, comment=run.comment, keys=keys, gather=is_skewed
    )


def _add_line_counts(pending_keys: DataFrame, line_counts: DataFrame) -> DataFrame:
    return pending_keys.join(line_counts, list(SOURCE_DAY_KEY), "left").fillna(
        0, "line_count"
    )


def _covers_all_routes(pending_keys: DataFrame, routes: DataFrame) -> bool:
    return (
        pending_keys.groupBy("business_date")
        .count()
        .where(F.col("count") < distinct_routes(routes).count())
        .isEmpty()
    )


def _get_pending_work(
    tables: Tables, state: SyncState, run: Run
) -> tuple[DataFrame, Tables] | None:
    """Return the pending (date, route) keys and the tables filtered to them, or None. Does not read receipt lines."""
    headers = filter_receipts_by_date(
        tables.receipts, run.days.first, run.days.last
    ).dropna(subset="created_date")
    # Safe to collect: there is only one row per date with receipts.
    digests = dict(headers.groupBy("created_date").agg(receipts_digest()).collect())
    if not digests:
        return None
    digest_map = F.str_to_map(
        F.lit(",".join(f"{day}:{digest}" for day, digest in digests.items()))
    )
    pending_keys = distinct_routes(tables.routes).select(
        "*", F.explode(digest_map).alias("business_date", "receipts")
    )
    pending_keys = pending_keys.withColumn(
        "business_date", F.col("business_date").cast("date")
    )
    if not run.force:
        pending_keys = state.ledger.still_due(pending_keys, min(digests), max(digests))
    pending_keys, pending_dates = materialize_with_summary(
        pending_keys, F.collect_set("business_date")
    )
    if not pending_dates:
        return None
    if len(pending_dates) < len(digests):
        headers = headers.where(F.col("created_date").isin(pending_dates))
    return pending_keys, filter_by_receipts(tables, headers)


def _preview_requests(tables: Tables, state: SyncState, run: Run) -> DataFrame:
    if run.force or state.ledger.is_blank():
        return count_request_lines(
            filter_by_date_range(tables, run.days.first, run.days.last), run.rules
        )
    if not (pending_work := _get_pending_work(tables, state, run)):
        return state.outbox.keys([]).select(*REQUEST_KEY, "line_count")
    pending_keys, tables = pending_work
    return count_request_lines(tables, run.rules).join(
        pending_keys, list(REQUEST_KEY), "left_semi"
    )
