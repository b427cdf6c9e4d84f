"""An archive of formatted log text, partitioned by day, that retains each job's most recent days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossdock.functions.dates import BUSINESS_TIMEZONE
from crossdock.logs.text import (
    format_events,
    sort_for_log_files,
    parse_records,
    read_log_lines,
)
from crossdock.operators.joins import lookup_join
from crossdock.sources.schemas import DATE, INSTANT, LONG, TEXT, build_schema
from crossdock.sources.scratch import materialize_with_summary
from crossdock.sources.store import PartitionedTable

# Number of days retained per job, in addition to its latest day.
RETENTION_DAYS = 14
JOB_BUCKETS = 4

_JOB_DAY_KEY = ("job", "log_date")
_INDEX_SCHEMA = build_schema(job=TEXT, log_date=DATE, part=TEXT)


class _TextTable(PartitionedTable):
    def _lay_out(self, df: DataFrame) -> DataFrame:
        return sort_for_log_files(df, "part")


class LogArchive:
    """Stores log lines in two tables: `text` for people and text tools, and `events` with the metadata for merges.

    Retention counts only days on which a job logged, so infrequent jobs retain a longer time range. Each day is
    hash-partitioned by job into `buckets` directories named `part=<day>.<bucket>`. The archive consists of the
    directories listed in the latest commit's `_CURRENT` file. A run never deletes data written by another run; it
    lists the data to be deleted in `_EXPIRED`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep: int = RETENTION_DAYS,
        zone: str = BUSINESS_TIMEZONE,
        buckets: int = JOB_BUCKETS,
    ) -> None:
        event_schema = build_schema(
            seq=LONG, job=TEXT, ts=INSTANT, log_date=DATE, line=TEXT, part=TEXT
        )
        self.events = PartitionedTable(spark, f"{path}/events", event_schema, "part")
        self.text = _TextTable(
            spark, f"{path}/text", build_schema(line=TEXT, part=TEXT), "part", "text"
        )
        self.keep = keep
        self.zone = zone
        self.buckets = buckets

    def add(self, logs: DataFrame) -> None:
        """Merge events, including late arrivals, into the archive and expire days outside the retention window.

        Only affected partitions are read and rewritten. Adding an event is idempotent.
        """
        incoming_df = format_events(logs, self.zone)
        needs_rewrite = F.when(F.col("is_kept"), F.col("is_new")).otherwise(
            F.col("is_held")
        )
        job_days, changed_partitions = materialize_with_summary(
            self._job_days(incoming_df),
            F.collect_set(F.when(needs_rewrite, F.col("part"))),
        )
        index_df = job_days.where("is_kept").select(_INDEX_SCHEMA.names)

        combined_df = incoming_df.unionByName(
            self.events.read(changed_partitions).drop("part")
        )
        retained_df = lookup_join(
            combined_df, index_df, _JOB_DAY_KEY, spread=["seq"], hot_in=logs
        )
        self.events.update(
            retained_df.dropDuplicates(["seq"]),
            replacing=changed_partitions,
            index=index_df,
        )
        self._write_text()
        self.events.discard_superseded()
        self.text.discard_superseded()

    def parse_text(self) -> DataFrame:
        """Parse the archive's current text files into log records."""
        paths = [
            folder.path
            for folders in self.text.folders().values()
            for folder in folders
        ]
        return parse_records(read_log_lines(self.text.spark, *paths))

    def _job_days(self, incoming_df: DataFrame) -> DataFrame:
        """Return one row per job and day with its partition (`part`) and status flags.

        The flags are `is_held` (already archived), `is_new` (has incoming events) and `is_kept` (within retention).
        """
        latest_commit = self.events.latest()
        existing_df = self.events.read_index(
            [latest_commit] if latest_commit else [], _INDEX_SCHEMA
        )
        combined_df = existing_df.unionByName(
            incoming_df.select(*_JOB_DAY_KEY).distinct(), allowMissingColumns=True
        )
        job_days = combined_df.groupBy(*_JOB_DAY_KEY).agg(
            F.max("part").alias("held_in"), F.max(F.isnull("part")).alias("is_new")
        )
        new_partition = F.concat_ws(
            ".", "log_date", F.pmod(F.hash("job"), F.lit(self.buckets))
        )
        recency_rank = (
            F.row_number().over(Window.partitionBy("job").orderBy(F.desc("log_date")))
            - 1
        )
        return job_days.withColumns(
            {
                "part": F.coalesce("held_in", new_partition),
                "is_held": F.isnotnull("held_in"),
                "is_kept": recency_rank <= self.keep,
            }
        )

    def _write_text(self) -> None:
        """Rewrite the text of partitions changed since the last text commit, whether by this or an interrupted run."""
        last_text_commit = self.text.latest()
        changed_partitions = self.events.changed_after(
            int(last_text_commit.label.removeprefix("events-"))
            if last_text_commit
            else 0
        )
        self.text.update(
            self.events.read(changed_partitions),
            f"events-{self.events.latest().number}",
            replacing=changed_partitions,
        )
