"""Turn goods receipts into stock-transfer requests, and keep watch over the jobs that do so."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from pathlib import Path
from types import UnionType
from typing import get_args, get_type_hints
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from crossdock.functions.dates import BUSINESS_TIMEZONE
from crossdock.logs.archive import JOB_BUCKETS, RETENTION_DAYS, LogArchive
from crossdock.logs.events import to_monitor_events
from crossdock.logs.recorder import recorded
from crossdock.logs.shipping import LogShipper
from crossdock.operators.documents import DEFAULT_COMMENT
from crossdock.operators.routes import create_single_route
from crossdock.plans.incremental import StoredPlan
from crossdock.rules import DEFAULT_RULES, Rounding, Rules, ZeroOverride
from crossdock.session import build_session
from crossdock.sources.database import (
    Database,
    DatabaseTable,
    extract_tables,
    read_database,
)
from crossdock.sources.folders import Folder
from crossdock.sources.ingest import SourceStore
from crossdock.sources.schemas import SOURCE_SCHEMAS
from crossdock.sources.tables import Tables, read_tables
from crossdock.streaming.job import StreamJob, read_stream
from crossdock.streaming.monitoring import (
    ErrorAlerts,
    LiveMarkers,
    LogForwarder,
    UnfinishedRunAlerts,
)
from crossdock.streaming.receipts import (
    DayCloser,
    LivePlan,
    LiveTotals,
    PlanningJob,
    ReceiptMatcher,
)
from crossdock.sync.delivery import DAYS_PER_STEP, Courier
from crossdock.sync.job import (
    Days,
    Run,
    SyncState,
    catch_up,
    resolve_run_date,
    sync_transfers,
)
from crossdock.sync.markers import read_marker_files
from crossdock.sync.top_up import top_up
from crossdock.sync.transports import HttpService, SignIn, SpoolFolder, Transport

log = logging.getLogger(__name__)

QUERY_MODULES = (
    "plans.queries",
    "plans.steps",
    "sync.queries",
    "sources.queries",
    "logs.queries",
    "reports.queries",
    "quality.queries",
    "models.queries",
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "plan": LivePlan,
    "request-totals": LiveTotals,
    "close-days": DayCloser,
    "match-receipts": ReceiptMatcher,
    "markers": LiveMarkers,
    "ship-logs": LogForwarder,
    "error-alerts": ErrorAlerts,
    "unfinished-runs": UnfinishedRunAlerts,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions by name. Each takes a session and a data directory and returns a DataFrame."""
    modules = [import_module(f"crossdock.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s [%(name)s] %(message)s",
        datefmt="%Y-%m-%d %H:%M:%S",
    )
    logging.getLogger("crossdock").setLevel(args.log_level)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"crossdock {args.command}"),
            args,
        )


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "sync":
        date_options = {
            "date_from": args.date_from,
            "date_to": args.date_to,
            "force": args.force,
        }
    else:
        # End at yesterday by default: the current day would be marked complete before all its receipts arrive.
        date_options = {
            "days": Days(
                args.first_day,
                args.last_day or resolve_run_date(spark, Run(zone=args.zone)).last,
            )
        }
    options = {
        "max_lines": args.max_lines,
        "comment": args.comment,
        "zone": args.zone,
        "rules": _build_rules(args),
    }
    config = Run(prod=args.prod, test=args.test, **date_options, **options)
    job = {"catch-up": catch_up, "top-up": top_up}.get(args.command, sync_transfers)
    with (
        recorded(spark, args.run_log, args.command, config.run_id)
        if args.run_log
        else nullcontext()
    ):
        tables = _load_plan_inputs(
            spark, args, ["sync_runs"] if job is catch_up else []
        )
        job(tables, SyncState(spark, args.state), config).show(truncate=False)


def _create_outbox_dispatcher(spark: SparkSession, args: argparse.Namespace) -> Courier:
    return Courier(
        spark, SyncState(spark, args.state).outbox, f"{args.state}/deliveries"
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    delivered_count = _create_outbox_dispatcher(spark, args).deliver(
        _create_transport(spark, args), args.connections, args.days_per_step
    )
    log.info("%d requests delivered", delivered_count)


def _backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    _create_outbox_dispatcher(spark, args).backlog().where(
        "pending_requests > 0"
    ).orderBy("oldest_pending_date").show(truncate=False)


def _import_markers(spark: SparkSession, args: argparse.Namespace) -> None:
    SyncState(spark, args.state).markers.restore(read_marker_files(spark, args.files))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    store = SourceStore(spark, args.state)
    if args.database:
        store.ingest(extract_tables(spark, _load_database(args.database)))
    else:
        store.ingest(read_tables(spark, args.data, verify=SOURCE_SCHEMAS))
    store.row_counts().show(truncate=False)


def _refresh_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    merged_loads = StoredPlan(spark, args.state, _build_rules(args)).refresh(
        _load_plan_inputs(spark, args)
    )
    log.info("merged loads: %s", ", ".join(map(str, merged_loads)) or "none")


def _archive_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    LogArchive(spark, args.state, args.keep, buckets=args.buckets).add(
        read_tables(spark, args.data).run_logs
    )


def _ship_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    events_df = to_monitor_events(read_tables(spark, args.data).run_logs)
    LogShipper(spark, args.state, _create_transport(spark, args)).ship(events_df)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_cls = STREAM_JOBS[args.job]
    if issubclass(job_cls, PlanningJob):
        job = job_cls(
            spark,
            args.state,
            _load_plan_inputs(spark, args, streamed=job_cls.inputs),
            _build_rules(args),
        )
    elif job_cls is LogForwarder:
        job = job_cls(spark, args.state, _create_transport(spark, args))
    else:
        job = job_cls(spark, args.state)
    streams = [
        read_stream(spark, name, f"{args.landing}/{name}", args.files_per_batch)
        for name in job.inputs
    ]
    job.start(
        *streams, interval=args.interval, partitions=args.partitions
    ).awaitTermination()
    if args.finish:
        job.finish()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    result_df = query(
        spark,
        args.data,
        **{name: _parse_query_argument(query, name, text) for name, text in args.set},
    )
    if args.output:
        result_df.write.format(args.format).save(args.output)
    else:
        result_df.show(truncate=60)


def _parse_query_argument(query: Callable, name: str, text: str) -> object:
    """Parse `text` according to the type hint of the query's `name` parameter."""
    type_hint = get_type_hints(query).get(name)
    for target_type, parse in (
        (int, int),
        (date, date.fromisoformat),
        (datetime, _instant),
    ):
        if target_type is type_hint or (
            isinstance(type_hint, UnionType) and target_type in get_args(type_hint)
        ):
            return parse(text)
    raise ValueError(
        f"{query.__name__} has no number, date or time parameter called {name!r}"
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo(BUSINESS_TIMEZONE))
    )


def _load_plan_inputs(
    spark: SparkSession,
    args: argparse.Namespace,
    extra_tables: Collection[str] = (),
    streamed: Collection[str] = (),
) -> Tables:
    source_names = [name for name in SOURCE_SCHEMAS if name not in streamed]
    overrides = {}
    if args.ingested:
        ingested_tables = SourceStore(spark, args.ingested).tables()
        overrides = {name: ingested_tables[name] for name in source_names}
    if args.database:
        db_tables = read_database(
            spark,
            _load_database(args.database),
            args.rounding,
            args.route and args.route[:1],
        )
        overrides = {name: db_tables[name] for name in source_names}
    if args.route:
        overrides["routes"] = create_single_route(spark, *args.route)
    file_table_names = [
        name
        for name in (*source_names, "routes", *extra_tables)
        if name not in overrides
    ]
    if file_table_names and not args.data:
        raise ValueError(f"--data is needed for {', '.join(file_table_names)}")
    return read_tables(spark, args.data, verify=file_table_names).replace(**overrides)


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(args.zero_override, args.rounding, args.outer_threshold)


def _load_database(settings_file: Path) -> Database:
    settings = json.loads(settings_file.read_text(encoding="utf-8"))
    tables = {
        name: DatabaseTable(**table) for name, table in settings.pop("tables").items()
    }
    return Database(tables=tables, **settings)


def _create_transport(spark: SparkSession, args: argparse.Namespace) -> Transport:
    if args.spool:
        return SpoolFolder(Folder(spark, args.spool).qualified())
    settings = json.loads(args.service.read_text(encoding="utf-8"))
    auth_settings = settings.pop("sign_in", None)
    return HttpService(
        sign_in=SignIn(**auth_settings) if auth_settings else None, **settings
    )


def _build_parser() -> argparse.ArgumentParser:
    (
        data_opts,
        state_opts,
        plan_opts,
        sync_opts,
        transport_opts,
        date_range_opts,
        stream_opts,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    data_opts.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    state_opts.add_argument(
        "--state",
        required=True,
        help="folder in which the job keeps its tables between runs",
    )

    plan_opts.add_argument(
        "--data",
        help="folder that holds <table>.parquet for the tables not given otherwise",
    )
    plan_source_group = plan_opts.add_mutually_exclusive_group()
    plan_source_group.add_argument(
        "--ingested", help="take the source tables from this state folder of `ingest`"
    )
    plan_source_group.add_argument(
        "--database",
        type=Path,
        help="take them from the database that this JSON file describes",
    )
    plan_opts.add_argument(
        "--route",
        nargs=2,
        metavar=("FROM", "TO"),
        help="this route instead of the routes table",
    )
    plan_opts.add_argument(
        "--zero-override",
        choices=get_args(ZeroOverride),
        default=DEFAULT_RULES.zero_override,
    )
    plan_opts.add_argument(
        "--rounding", choices=get_args(Rounding), default=DEFAULT_RULES.rounding
    )
    plan_opts.add_argument(
        "--outer-threshold", type=Decimal, default=DEFAULT_RULES.outer_threshold
    )

    sync_opts.add_argument("--prod", action="store_true", help="create the requests")
    sync_opts.add_argument(
        "--test", action="store_true", help="only preview them; this is the default"
    )
    sync_opts.add_argument(
        "--max-lines", type=int, help="cut requests into documents of this many lines"
    )
    sync_opts.add_argument(
        "--comment", default=DEFAULT_COMMENT, help="the comment on each request"
    )
    sync_opts.add_argument(
        "--zone", default=BUSINESS_TIMEZONE, help="the business time zone"
    )
    sync_opts.add_argument(
        "--run-log", help="Parquet table to which this run's log events are added"
    )

    transport_group = transport_opts.add_mutually_exclusive_group(required=True)
    transport_group.add_argument(
        "--service",
        type=Path,
        help="JSON file with the receiver's url, headers and sign_in",
    )
    transport_group.add_argument(
        "--spool", help="leave the bodies in this folder instead"
    )

    date_range_opts.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="first business date; open by default",
    )
    date_range_opts.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="last business date; yesterday by default",
    )

    stream_opts.add_argument(
        "--landing",
        required=True,
        help="folder under which <table>/ receives Parquet files",
    )
    stream_opts.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    stream_opts.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )
    stream_opts.add_argument(
        "--partitions",
        type=int,
        help="shuffle and state partitions; the session's by default",
    )
    stream_opts.add_argument(
        "--finish",
        action="store_true",
        help="the input has ended: settle what is still open",
    )

    parser = argparse.ArgumentParser(prog="crossdock", description=__doc__)
    parser.add_argument("--log-level", default="INFO", type=str.upper)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable | None,
        summary: str,
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    sync_parser = add_command(
        "sync",
        _sync,
        "sync one day, by default yesterday",
        state_opts,
        plan_opts,
        sync_opts,
    )
    sync_parser.add_argument(
        "--date-from",
        "--date_from",
        help="the ISO date to sync; if invalid, yesterday is synced",
    )
    sync_parser.add_argument(
        "--date-to",
        "--date_to",
        help="logged and otherwise ignored; see backfill for a range",
    )
    sync_parser.add_argument(
        "--force",
        action="store_true",
        help="create requests even where the day already has one",
    )
    range_sync_parents = (state_opts, plan_opts, sync_opts, date_range_opts)
    add_command(
        "backfill", _sync, "sync every unfinished day in a range", *range_sync_parents
    )
    add_command(
        "catch-up",
        _sync,
        "sync the days that no recorded run covers",
        *range_sync_parents,
    )
    add_command(
        "top-up",
        _sync,
        "request what synced days have gained since",
        *range_sync_parents,
    )

    deliver_parser = add_command(
        "deliver",
        _deliver,
        "offer the outbox's pending requests to their receiver",
        state_opts,
        transport_opts,
    )
    deliver_parser.add_argument(
        "--connections", type=int, help="the most tasks that send at once"
    )
    deliver_parser.add_argument(
        "--days-per-step",
        type=int,
        default=DAYS_PER_STEP,
        help="dates between recording replies",
    )
    add_command(
        "backlog",
        _backlog,
        "show each route's undelivered requests, oldest first",
        state_opts,
    )
    markers_parser = add_command(
        "import-markers",
        _import_markers,
        "start the markers over from marker files",
        state_opts,
    )
    markers_parser.add_argument(
        "--files", required=True, help="folder that holds <job>/<any name>.json"
    )

    ingest_parser = add_command(
        "ingest", _ingest, "validate the source tables and store them", state_opts
    )
    ingest_source_group = ingest_parser.add_mutually_exclusive_group(required=True)
    ingest_source_group.add_argument("--data", help="folder that holds <table>.parquet")
    ingest_source_group.add_argument(
        "--database",
        type=Path,
        help="JSON file with the JDBC url, options and table names",
    )

    add_command(
        "refresh-plan",
        _refresh_plan,
        "merge newly arrived receipts into the stored plan",
        state_opts,
        plan_opts,
    )
    archive_parser = add_command(
        "archive-logs",
        _archive_logs,
        "add log events to the text archive",
        data_opts,
        state_opts,
    )
    archive_parser.add_argument(
        "--keep",
        type=int,
        default=RETENTION_DAYS,
        help="days that a job keeps besides its current one",
    )
    archive_parser.add_argument(
        "--buckets",
        type=int,
        default=JOB_BUCKETS,
        help="folders into which a day is split by job",
    )
    add_command(
        "ship-logs",
        _ship_logs,
        "send log events to the monitor, best effort",
        data_opts,
        state_opts,
        transport_opts,
    )

    job_subparsers = add_command(
        "stream", _stream, "run a streaming job"
    ).add_subparsers(dest="job", required=True)
    for name, job_cls in STREAM_JOBS.items():
        extra_parents = (
            [plan_opts]
            if issubclass(job_cls, PlanningJob)
            else [transport_opts] if job_cls is LogForwarder else []
        )
        job_subparsers.add_parser(
            name,
            help=inspect.getdoc(job_cls).splitlines()[0],
            parents=[state_opts, stream_opts, *extra_parents],
        )

    query_parser = add_command(
        "query", _query, "run a report or any other named query", data_opts
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a date, clock or limit it takes",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result; by default its first rows are shown",
    )
    query_parser.add_argument(
        "--format", default="parquet", help="file format of --output"
    )
    add_command("list", None, "list the named queries")
    return parser
