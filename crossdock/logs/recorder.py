"""Record this library's own logs as `run_logs` rows so that the log jobs can ship, archive and monitor them."""

import hashlib
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from crossdock.sources.schemas import SCHEMAS


class _EventCollector(logging.Handler):
    def __init__(self, job: str, run_id: str) -> None:
        super().__init__()
        self.job, self.run_id = job, run_id
        self.events: list[tuple] = []
        self.has_error = False
        # Events are deduplicated by `seq`, so each run starts at an offset hashed from its ID to avoid collisions.
        self.first_seq = (
            int.from_bytes(hashlib.sha256(run_id.encode()).digest()[:8], "big") >> 2
        )

    def emit(self, record: logging.LogRecord) -> None:
        logged_at = datetime.fromtimestamp(record.created, timezone.utc)
        seq = self.first_seq + len(self.events)
        self.events.append(
            (
                seq,
                self.job,
                self.run_id,
                record.levelname,
                self.format(record),
                logged_at,
            )
        )
        self.has_error |= record.levelno >= logging.ERROR


@contextmanager
def recorded(spark: SparkSession, path: str, job: str, run_id: str) -> Iterator[None]:
    """Capture the library's logs within the block and append them to the Parquet table at `path`, even on failure."""
    logger = logging.getLogger("crossdock")
    handler = _EventCollector(job, run_id)
    original_level = logger.level
    logger.setLevel(logging.DEBUG)
    logger.addHandler(handler)
    try:
        yield
    except Exception:
        if not handler.has_error:
            logger.exception("run %s failed", run_id)
        raise
    finally:
        logger.removeHandler(handler)
        logger.setLevel(original_level)
        try:
            spark.createDataFrame(handler.events, SCHEMAS["run_logs"]).repartition(
                1
            ).write.parquet(path, "append")
        except Exception:
            logger.exception("the log of run %s could not be saved", run_id)
