"""Spark session creation and configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # A quantity or pack size that overflows its type must fail the job rather than become null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when a lookup table's partitions are this small, to avoid sorting the receipt lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Speculative execution of a delivery task would send duplicate requests.
    "spark.speculation": "false",
    # Use RocksDB because streaming state has one entry per run and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs run the same plan repeatedly, so cache its generated code and disable unused debugging and UI overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "crossdock", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and `spark.checkpoint.dir` come from the cluster or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def briefly_set(spark: SparkSession, setting: str, value: int | None) -> Iterator[None]:
    """Temporarily override a session-level setting that has no per-call option. None leaves it unchanged."""
    with _settings_lock:
        original_value = spark.conf.get(setting)
        spark.conf.set(setting, original_value if value is None else value)
        try:
            yield
        finally:
            spark.conf.set(setting, original_value)
