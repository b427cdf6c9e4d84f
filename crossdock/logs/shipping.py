"""Send log events to the monitor in small batches serialized as JSON arrays."""

import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crossdock.functions.dates import window_start
from crossdock.logs.events import MONITOR_FIELDS
from crossdock.operators.ordered import number_rows
from crossdock.sources.schemas import INSTANT, INT, LONG, TEXT, build_schema
from crossdock.sources.store import AppendTable, Commit
from crossdock.sync.transports import Transport, send_all

log = logging.getLogger(__name__)

# The monitor's batch size limit, and the longest that an event should stay buffered.
MAX_BATCH_EVENTS = 50
BATCH_WINDOW_SECONDS = 2

_OFFERED = "_OFFERED"

BATCH_SCHEMA = build_schema(
    run_id=TEXT, window_start=INSTANT, batch_no=INT, seqs=ArrayType(LONG), body=TEXT
)
_BODY_TYPE = ArrayType(
    build_schema(
        integration_name=TEXT, level=TEXT, message=TEXT, run_id=TEXT, timestamp=LONG
    )
)


def batch_events_by_window(
    events: DataFrame,
    max_events: int = MAX_BATCH_EVENTS,
    seconds: int = BATCH_WINDOW_SECONDS,
) -> DataFrame:
    """Group `to_monitor_events` output by run and window into ordered `BATCH_SCHEMA` batches of up to `max_events`."""
    keys = ("run_id", "window_start")
    numbered = number_rows(
        events.withColumn("window_start", window_start("ts", seconds)),
        keys,
        ["ts", "seq"],
        "n",
    )
    entry = F.struct("n", "seq", F.struct(*MONITOR_FIELDS).alias("event"))
    return (
        numbered.groupBy(*keys, (F.col("n") / max_events).cast("int").alias("batch_no"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            *keys,
            "batch_no",
            F.col("entries.seq").alias("seqs"),
            F.to_json("entries.event").alias("body")
        )
    )


def _batch_id() -> Column:
    """Build a batch ID from the run ID and first `seq`. It is unique because each event belongs to only one batch."""
    return F.concat_ws("/", F.url_encode("run_id"), F.col("seqs")[0])


class LogShipper:
    """Persists batches under `path`, then sends each to the monitor once. Best effort: logging must never fail a job."""

    def __init__(self, spark: SparkSession, path: str, transport: Transport) -> None:
        self.table = AppendTable(spark, path, BATCH_SCHEMA)
        self.transport = transport

    def ship(self, events: DataFrame, label: str = "batches") -> int:
        """Batch, write and send `to_monitor_events` output. Return the number of failed batches, which are not retried.

        Batches that an interrupted run wrote but did not send are sent first.
        """
        previous_commit = self.table.latest()
        failed_count = self.offer(previous_commit) if previous_commit else 0
        return failed_count + self.offer(
            self.write_log_batches(batch_events_by_window(events), label)
        )

    def write_log_batches(self, batches: DataFrame, label: str = "batches") -> Commit:
        return self.table.append(batches, label)

    def offer(self, commit: Commit) -> int:
        """Send a commit's batches unless delivery was already attempted, and return the number that failed."""
        if commit.folder.has(_OFFERED):
            return 0
        transport = self.transport

        def send_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            payloads = (
                (row["batch_id"], [row["body"]])
                for chunk in chunks
                for row in chunk.to_pylist()
            )
            yield pa.record_batch(
                {
                    "lost": [
                        sum(
                            not response.accepted
                            for _, response in send_all(transport, payloads)
                        )
                    ]
                }
            )

        batches = self.table.read([commit]).select(
            _batch_id().alias("batch_id"), "body"
        )
        failed_count = (
            batches.mapInArrow(send_partition, "lost long")
            .agg(F.zeroifnull(F.sum("lost")))
            .first()[0]
        )
        commit.folder.mark(_OFFERED)
        if failed_count:
            log.warning(
                "%d log batches did not reach the monitor; they are kept in %s",
                failed_count,
                commit.folder.path,
            )
        return failed_count

    def summaries(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return one row per written batch with its event count, first and last `seq`, and total message length."""
        messages = F.col("messages")
        batches = self.table.read(commits).withColumn(
            "messages", F.from_json("body", _BODY_TYPE)["message"]
        )
        return batches.select(
            "run_id",
            "window_start",
            "batch_no",
            F.size(messages).alias("event_count"),
            F.element_at("seqs", 1).alias("first_seq"),
            F.element_at("seqs", -1).alias("last_seq"),
            F.length(F.array_join(messages, "")).cast("long").alias("message_chars"),
        )

    def events(self) -> DataFrame:
        """Return one row per written event, parsed from the JSON body, with its `seq` and `batch_id`."""
        entries = F.arrays_zip(
            F.col("seqs").alias("seq"), F.from_json("body", _BODY_TYPE).alias("event")
        )
        events = self.table.read().select(
            _batch_id().alias("batch_id"), F.inline(entries)
        )
        return events.select("seq", "event.*", "batch_id")
