"""Sync markers: one small JSON document per job that records its last sync time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.dates import BUSINESS_TIMEZONE, parse_iso_local_timestamp
from crossdock.functions.markers import (
    decode_marker,
    encode_marker,
    format_marker_timestamp,
    extract_last_sync,
)
from crossdock.operators.runs import filter_production_runs, is_successful_run
from crossdock.sources.schemas import TEXT, build_schema
from crossdock.sources.scratch import materialize
from crossdock.sources.store import SnapshotTable

MARKER_SCHEMA = build_schema(job=TEXT, body=TEXT, run_id=TEXT, action=TEXT)


def read_marker_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `<path>/<job>/*.json` as `sync_markers` rows, using each file's modification time as `copied_at`.

    Empty files produce no rows, so they are indistinguishable from missing files.
    """
    files = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    job_dir = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return files.select(
        F.url_decode(F.replace(job_dir, F.lit("+"), F.lit("%2B"))).alias("job"),
        F.col("_metadata.file_modification_time").alias("copied_at"),
        F.col("value").alias("body"),
    )


def parse_markers(markers: DataFrame) -> DataFrame:
    """Parse `body` into the raw `last_sync_text` and the local timestamp `last_sync`; null where parsing fails."""
    return (
        markers.withColumn("_decoded", decode_marker("body"))
        .withColumn("last_sync_text", extract_last_sync(F.col("_decoded")))
        .withColumn("last_sync", parse_iso_local_timestamp("last_sync_text"))
        .drop("_decoded")
    )


def get_latest_marker_copies(copies: DataFrame) -> DataFrame:
    """Return the `body` of each job's latest marker copy, even if it is null."""
    return copies.groupBy("job").agg(F.max_by("body", "copied_at").alias("body"))


def last_syncs(runs: DataFrame, timezone: str = BUSINESS_TIMEZONE) -> DataFrame:
    """Return the `run_id` and formatted `last_sync` time of each job's latest successful production run.

    Runs are compared as instants because local times repeat when DST ends. `runs` may be a streaming DataFrame.
    """
    successful_runs = filter_production_runs(runs).where(
        is_successful_run() & F.col("finished_at").isNotNull()
    )
    latest_runs = successful_runs.groupBy("job").agg(
        F.max(F.struct("finished_at", "run_id")).alias("latest")
    )
    return latest_runs.select(
        "job",
        "latest.run_id",
        format_marker_timestamp("latest.finished_at", timezone).alias("last_sync"),
    )


class MarkerStore:
    """Stores one marker per job, with the `run_id` that set it and the `action` applied by the latest write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, MARKER_SCHEMA, file_format="json")

    def read(self) -> DataFrame:
        return parse_markers(self.table.read())

    def restore(self, copies: DataFrame) -> None:
        """Overwrite the store with each job's latest marker copy, even if it is unreadable."""
        columns = {"run_id": F.lit(None).cast(TEXT), "action": F.lit("restored")}
        self.table.replace(
            get_latest_marker_copies(copies).withColumns(columns), "restored"
        )

    def recover(self, copies: DataFrame) -> DataFrame:
        """Overwrite the store with each job's latest readable copy, even if an older copy has a later `last_sync`.

        Returns each job's `file_count` and `unreadable_files`, plus the restored copy's timestamp (`restored_from`) and
        `last_sync`. If a job has no readable copy, the last two are null and its stored marker is unreadable.
        """
        is_readable = F.col("last_sync").isNotNull()
        counts = F.count("*").alias("file_count"), F.count_if(~is_readable).alias(
            "unreadable_files"
        )
        latest_readable = F.max(
            F.when(is_readable, F.struct("copied_at", "last_sync", "body"))
        ).alias("newest")
        summary = materialize(
            parse_markers(copies).groupBy("job").agg(*counts, latest_readable)
        )
        self.restore(summary.select("job", "newest.copied_at", "newest.body"))
        restored_from = F.col("newest.copied_at").alias("restored_from")
        return summary.select(
            "job", "file_count", "unreadable_files", restored_from, "newest.last_sync"
        )

    def put(self, syncs: DataFrame) -> None:
        """Upsert the markers for the jobs in `syncs`, which must have the columns returned by `last_syncs`."""
        self._upsert(syncs, replaces=F.lit(True))

    def advance(self, syncs: DataFrame) -> None:
        """Upsert like `put`, but only replace a readable marker if the new sync time is later."""
        stored_sync = F.col("last_sync")
        new_sync = F.col("new_sync").cast("timestamp_ntz")
        self._upsert(syncs, replaces=F.coalesce(stored_sync < new_sync, F.lit(True)))

    def _upsert(self, syncs: DataFrame, replaces: Column) -> None:
        updates = syncs.select(
            "job",
            F.col("run_id").alias("new_run_id"),
            F.col("last_sync").alias("new_sync"),
        )
        action = (
            F.when(F.col("action").isNull(), "inserted")
            .when(F.col("new_sync").isNotNull() & replaces, "updated")
            .otherwise("kept")
        )
        is_unchanged = F.col("action") == "kept"
        merged = self.read().join(updates, "job", "full").withColumn("action", action)
        columns = {
            "body": F.when(is_unchanged, F.col("body")).otherwise(
                encode_marker("new_sync")
            ),
            "run_id": F.when(is_unchanged, F.col("run_id")).otherwise(
                F.col("new_run_id")
            ),
        }
        self.table.replace(merged.withColumns(columns), "markers")
