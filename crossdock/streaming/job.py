"""Base class and helpers for streaming jobs.

Receipts and log events can arrive weeks late and must still be processed, so no job drops rows with a watermark.
Spark replays an interrupted micro-batch on restart. Each write is therefore either idempotent or labelled
with its batch ID and skipped if that label is already committed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crossdock.session import briefly_set
from crossdock.sources.schemas import SCHEMAS
from crossdock.sources.scratch import scratch_scope


def read_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories, using the declared schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `path` and resumes from there on restart."""

    # Names of the streaming input tables, in the order `start` expects them.
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the single input stream unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        """Update the job's tables with one micro-batch of the output of `prepare`."""

    def finish(self) -> None:
        """Flush pending state once the input has permanently ended. Most jobs have none, so the default is a no-op."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query with one stream per entry in `inputs`.

        Args:
            interval: the trigger interval, such as `"1 minute"`. If omitted, process all available input and stop.
            partitions: shuffle partitions for this job, since micro-batches are much smaller than the workloads the
                session is tuned for. The number of state store partitions is fixed on the first run.
        """
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with briefly_set(self.spark, "spark.sql.shuffle.partitions", partitions):
            return writer.option("checkpointLocation", f"{self.path}/progress").start()

    def drain(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(*streams, partitions=partitions).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply_batch(batch_df, f"batch-{batch_id}")
