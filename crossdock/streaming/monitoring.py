"""Streaming jobs that monitor the sync jobs through their run reports and log events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.dates import to_local_date, window_start
from crossdock.logs.events import (
    RUN_CLOSED,
    RUN_OPENED,
    deduplicate_events,
    level_at_least,
    to_monitor_events,
)
from crossdock.logs.shipping import LogShipper, batch_events_by_window
from crossdock.sources.schemas import DATE, INSTANT, INT, LONG, TEXT, build_schema
from crossdock.sources.scratch import materialize_with_summary
from crossdock.sources.sizes import broadcast_if_small
from crossdock.sources.store import PartitionedTable
from crossdock.streaming.job import StreamJob
from crossdock.sync.markers import MarkerStore, last_syncs
from crossdock.sync.transports import Transport

RUN_TIMEOUT_SECONDS = 600


def _utc_date(timestamp_col: str) -> Column:
    """Return an event's UTC partition date. Null timestamps map to 1970-01-01."""
    return F.coalesce(
        to_local_date(timestamp_col, "UTC"), F.date_from_unix_date(F.lit(0))
    )


def _get_partition_values(batch_df: DataFrame, partition_col: Column | str) -> list:
    """Return the distinct partition values (dates or buckets) in `batch_df`."""
    return batch_df.agg(F.collect_set(partition_col)).first()[0]


class LiveMarkers(StreamJob):
    """Updates each job's sync marker from run reports, which may arrive out of order. State is one entry per job."""

    inputs = ("sync_runs",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.markers = MarkerStore(spark, f"{path}/markers")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return last_syncs(*streams)

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        self.markers.table.discard_superseded()
        self.markers.put(batch_df)

    def result(self) -> DataFrame:
        return self.markers.read().select(
            "job", "run_id", F.col("last_sync_text").alias("last_sync")
        )


class LogForwarder(StreamJob):
    """Forwards a log stream to the monitor, deduplicating events no matter how late a duplicate arrives.

    Sequence numbers of written events are stored partitioned by date. A duplicate has the same timestamp as the
    original, so only the batch's date partitions are read and the cost per batch does not grow with the log.
    """

    inputs = ("run_logs",)

    def __init__(self, spark: SparkSession, path: str, transport: Transport) -> None:
        super().__init__(spark, path)
        self.shipper = LogShipper(spark, f"{path}/batches", transport)
        self.sent = PartitionedTable(
            spark, f"{path}/sent", build_schema(seq=LONG, utc_date=DATE), "utc_date"
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        commit = self.shipper.table.latest(label)
        if not commit:
            sent_df = self.sent.read(_get_partition_values(batch_df, _utc_date("ts")))
            unsent_df = to_monitor_events(batch_df).join(sent_df, "seq", "left_anti")
            commit = self.shipper.write_log_batches(
                batch_events_by_window(unsent_df), label
            )
        if not self.sent.has(label):
            events_df = self.shipper.table.read([commit]).select(
                F.explode("seqs"), _utc_date("window_start")
            )
            self.sent.discard_superseded()
            self.sent.update(events_df.toDF("seq", "utc_date"), label)
        self.shipper.offer(commit)

    def result(self) -> DataFrame:
        return self.shipper.events()


class ErrorAlerts(StreamJob):
    """Maintains one alert for each job and UTC hour with logged errors.

    Distinct counts of events and runs are not additive, so the error events are stored, without their messages,
    and alerts are recomputed for each date that receives a new error.
    """

    inputs = ("run_logs",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        error_schema = build_schema(
            seq=LONG, job=TEXT, run_id=TEXT, level=TEXT, ts=INSTANT, utc_date=DATE
        )
        alert_schema = build_schema(
            job=TEXT,
            hour_start=INSTANT,
            error_count=LONG,
            critical_count=LONG,
            run_count=LONG,
            first_error_at=INSTANT,
            utc_date=DATE,
        )
        self.errors = PartitionedTable(
            spark, f"{path}/errors", error_schema, "utc_date"
        )
        self.alerts = PartitionedTable(
            spark, f"{path}/alerts", alert_schema, "utc_date"
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (logs_df,) = streams
        errors_df = logs_df.where(level_at_least("ERROR")).withColumn(
            "utc_date", _utc_date("ts")
        )
        return errors_df.select(self.errors.schema.names)

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        if not self.errors.has(label):
            self.errors.discard_superseded()
            self.errors.update(batch_df, label)
        batch_dates = _get_partition_values(batch_df, "utc_date")
        errors_df = deduplicate_events(
            self.errors.read(batch_dates), "utc_date", "job", "run_id", "level", "ts"
        )
        alerts_df = errors_df.groupBy(
            "utc_date", "job", window_start("ts", 3600).alias("hour_start")
        ).agg(
            F.count("*").alias("error_count"),
            F.count_if(F.col("level") == "CRITICAL").alias("critical_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.min("ts").alias("first_error_at"),
        )
        self.alerts.discard_superseded()
        self.alerts.update(alerts_df, label, replacing=batch_dates)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("utc_date")


class UnfinishedRunAlerts(StreamJob):
    """Maintains an alert for each run that did not close within the timeout; a late-arriving close event can clear it.

    The query is stateless. Open and close events are appended to a table hash-partitioned by run ID into `buckets`
    buckets, a number that must not change across restarts. Only the runs in a batch are re-evaluated, and only the
    buckets in which an alert is inserted, updated or deleted are rewritten.
    """

    inputs = ("run_logs",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limit_seconds: int = RUN_TIMEOUT_SECONDS,
        buckets: int = 16,
    ) -> None:
        super().__init__(spark, path)
        event_schema = build_schema(
            seq=LONG, job=TEXT, run_id=TEXT, message=TEXT, ts=INSTANT, bucket=INT
        )
        alert_schema = build_schema(
            run_id=TEXT,
            job=TEXT,
            status=TEXT,
            opened_at=INSTANT,
            closed_at=INSTANT,
            bucket=INT,
        )
        self.events = PartitionedTable(spark, f"{path}/events", event_schema, "bucket")
        self.alerts = PartitionedTable(spark, f"{path}/alerts", alert_schema, "bucket")
        self.limit_seconds = limit_seconds
        self.buckets = buckets

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (logs_df,) = streams
        events_df = logs_df.where(F.col("message").isin(RUN_OPENED, RUN_CLOSED))
        return events_df.withColumn(
            "bucket", F.pmod(F.hash("run_id"), F.lit(self.buckets))
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        if not self.events.has(label):
            self.events.discard_superseded()
            self.events.update(batch_df, label)
        batch_buckets = _get_partition_values(batch_df, "bucket")
        run_ids_df = broadcast_if_small(batch_df.select("run_id"))
        old_alerts_df = (
            self.alerts.read(batch_buckets)
            .join(run_ids_df, "run_id", "left_semi")
            .withColumn("status", F.lit(None))
        )
        new_alerts_df = self._alerts(
            self.events.read(batch_buckets).join(run_ids_df, "run_id", "left_semi")
        )
        changes_df, changed_buckets = materialize_with_summary(
            new_alerts_df.unionByName(old_alerts_df), F.collect_set("bucket")
        )
        unchanged_df = self.alerts.read(changed_buckets).join(
            run_ids_df, "run_id", "left_anti"
        )
        self.alerts.discard_superseded()
        self.alerts.update(
            unchanged_df.unionByName(changes_df.dropna(subset="status")),
            label,
            replacing=changed_buckets,
        )

    def result(self, clock: datetime | None = None) -> DataFrame:
        """Return the alerts. If `clock` is given, exclude runs that have not timed out as of that time."""
        alerts_df = self.alerts.read().drop("bucket")
        return alerts_df.where(self._overdue(F.lit(clock))) if clock else alerts_df

    def _alerts(self, events_df: DataFrame) -> DataFrame:
        message = F.col("message")
        runs_df = events_df.groupBy("run_id", "bucket").agg(
            F.min(F.when(message == RUN_OPENED, F.struct("ts", "seq", "job"))).alias(
                "opening"
            ),
            F.min(F.when(message == RUN_CLOSED, F.col("ts"))).alias("closed_at"),
        )
        runs_df = runs_df.select(
            "run_id",
            "bucket",
            "opening.job",
            F.col("opening.ts").alias("opened_at"),
            "closed_at",
        )
        status = F.when(F.col("closed_at").isNull(), "unfinished").when(
            self._overdue(F.col("closed_at")), "slow"
        )
        return runs_df.withColumn("status", status).dropna(
            subset=["opened_at", "status"]
        )

    def _overdue(self, timestamp_col: Column) -> Column:
        return (
            F.unix_micros(timestamp_col) - F.unix_micros("opened_at")
            > self.limit_seconds * 1_000_000
        )
