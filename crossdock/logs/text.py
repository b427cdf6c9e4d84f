"""Format and parse text logs of the form `2024-02-01 03:10:00 INFO [job] message`. Messages may be multiline."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.dates import (
    BUSINESS_TIMEZONE,
    to_local_date,
    format_local_timestamp,
)
from crossdock.operators.ordered import add_running_aggregates, running_sum
from crossdock.sources.scratch import materialize_if_large

# Matches the start of a record, capturing the timestamp, level and job.
RECORD_START_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([^ ]+) \[([^\[\]]*)\] "
)


def format_events(logs: DataFrame, timezone: str = BUSINESS_TIMEZONE) -> DataFrame:
    """Return each event's `seq`, `job`, `ts`, local `log_date` and formatted `line`."""
    line = F.concat_ws(
        " ",
        format_local_timestamp("ts", timezone),
        "level",
        F.concat(F.lit("["), "job", F.lit("]")),
        "message",
    )
    return logs.select(
        "seq",
        "job",
        "ts",
        to_local_date("ts", timezone).alias("log_date"),
        line.alias("line"),
    )


def sort_for_log_files(lines: DataFrame, partition_col: str = "log_date") -> DataFrame:
    """Sort formatted events by `partition_col`, job and time. A high-volume job's day may span consecutive files."""
    return lines.orderBy(partition_col, "job", "ts", "seq")


def read_log_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read each line as `text`, with its `file`, `split` and a `row` ID that increases within the split.

    Large files are read in multiple splits. The only line separator is a line feed.
    """
    lines = spark.read.schema("text string").text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        "text",
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse `read_log_lines` output into `logged_at`, `level`, `job` and `message`.

    A continuation line is appended to the previous record in its file, or dropped if there is none.
    Records are assembled map-side. Only fragments at Arrow batch boundaries, which may belong to a record
    in another task, are shuffled.
    """
    flagged_lines = lines.withColumn(
        "starts_record", F.col("text").rlike(RECORD_START_PATTERN)
    )
    fragments = materialize_if_large(
        flagged_lines.mapInArrow(
            _merge_continuation_lines,
            f"{flagged_lines.schema.toDDL()}, is_whole boolean",
        )
    )

    boundary_fragments = add_running_aggregates(
        fragments.where("NOT is_whole"),
        ["file"],
        ["split", "row"],
        record_no=running_sum(F.col("starts_record").cast("int")),
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("split", "row", "text")))[
        "text"
    ]
    merged = (
        boundary_fragments.where("record_no > 0")
        .groupBy("file", "record_no")
        .agg(F.array_join(sorted_texts, "\n").alias("text"))
    )

    records = fragments.where("is_whole").select("text").union(merged.select("text"))
    return records.select(
        F.regexp_extract("text", RECORD_START_PATTERN, 1)
        .try_cast("timestamp_ntz")
        .alias("logged_at"),
        F.regexp_extract("text", RECORD_START_PATTERN, 2).alias("level"),
        F.regexp_extract("text", RECORD_START_PATTERN, 3).alias("job"),
        F.regexp_replace("text", RECORD_START_PATTERN, "").alias("message"),
    )


def _merge_continuation_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each line with its continuation lines. A record `is_whole` if the next starts in the same batch and split."""
    for batch in batches:
        starts_record = batch["starts_record"].to_numpy(zero_copy_only=False)
        file_ids = batch["file"].dictionary_encode().indices
        is_adjacent = (
            (np.diff(file_ids) == 0)
            & (np.diff(batch["split"]) == 0)
            & (np.diff(batch["row"]) == 1)
        )
        follows_previous = np.concatenate([[False], is_adjacent, [False]])

        start_indices = np.flatnonzero(starts_record | ~follows_previous[:-1])
        offsets = np.append(start_indices, len(batch))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"]),
            pa.scalar("\n", batch["text"].type),
        )
        fragments = batch.take(start_indices).set_column(
            batch.schema.get_field_index("text"), "text", texts
        )
        yield fragments.append_column(
            "is_whole",
            pa.array(starts_record[start_indices] & follows_previous[offsets[1:]]),
        )
