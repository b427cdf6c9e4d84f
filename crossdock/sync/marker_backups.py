"""Marker file backups, stored as one file per job and copy: `<shard>/<job>/<epoch microseconds>.json`.

Job names are percent-encoded and split into directory names prefixed with `job=`, so any name of any length is valid.
There are at most 256 shards, which are listed and read on the executors. Spark's built-in readers would skip empty
files, which are typically left behind when a job is killed mid-write.
"""

import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.sources.folders import Folder

_JOB, _NAME_LENGTH = "job=", 200
_FILES_PER_BATCH = 1000
_FILE_SCHEMA = pa.schema(
    [("job", pa.string()), ("micros", pa.int64()), ("content", pa.binary())]
)


def build_backup_name(job: str, copied_at_micros: int) -> str:
    """Return the path of a marker backup for `job`, relative to the backup directory."""
    encoded_job = quote(job, safe="")
    job_dirs = (
        _JOB + encoded_job[start : start + _NAME_LENGTH]
        for start in range(0, len(encoded_job) or 1, _NAME_LENGTH)
    )
    return "/".join(
        [f"{zlib.crc32(job.encode()) % 256:02x}", *job_dirs, f"{copied_at_micros}.json"]
    )


def read_marker_backups(spark: SparkSession, path: str) -> DataFrame:
    """Read the backups under `path` as `sync_markers` rows. `body` is null for files that are not valid UTF-8.

    Files whose paths do not match the `build_backup_name` format are skipped.
    """
    folder = Folder(spark, path)
    root = folder.qualified().removeprefix("file:")
    shards = [name for name in folder.names() if len(name) == 2]

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for idx in batch["id"].to_pylist()
            for file in _read_backup_subdir(root, shards[idx])
        )
        while chunk := list(islice(files, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _FILE_SCHEMA)

    files = spark.range(len(shards)).mapInArrow(
        read_shards, "job string, micros long, content binary"
    )
    body = F.try_validate_utf8(F.col("content").cast("string"))
    return files.select(
        "job", F.timestamp_micros("micros").alias("copied_at"), body.alias("body")
    )


def _read_backup_subdir(root: str, shard: str) -> Iterator[dict]:
    file_system, base_path = FileSystem.from_uri(root)
    for entry in file_system.get_file_info(
        FileSelector(f"{base_path}/{shard}", recursive=True)
    ):
        relative_path = entry.path.removeprefix(f"{base_path}/")
        job = unquote(
            "".join(part.removeprefix(_JOB) for part in relative_path.split("/")[1:-1])
        )
        micros = entry.base_name.removesuffix(".json")
        if (
            entry.is_file
            and micros.removeprefix("-").isdecimal()
            and relative_path == build_backup_name(job, int(micros))
        ):
            with file_system.open_input_file(entry.path) as file:
                yield {"job": job, "micros": int(micros), "content": file.read()}
