"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crossdock.sources.folders import Folder, OwnFolder
from crossdock.sources.sizes import is_small

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crossdock-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty checkpoint subdirectory that is deleted when its `scratch_scope` or the application ends."""
    folder = Folder(spark, get_checkpoint_dir(spark)).create_child(
        f"{prefix}-{uuid.uuid4().hex}"
    )
    scoped_folders = _scoped_folders.get()
    if scoped_folders is None:
        folder.remove_on_exit()
    else:
        scoped_folders.append(folder)
    return folder.qualified()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to a scratch directory.

    Unlike a checkpoint, Parquet supports downstream column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    df.write.partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_summary(
    df: DataFrame, agg_expr: Column, *partition_cols: str
) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with the value of one small aggregate computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, agg_expr.alias("summary")), *partition_cols
    )
    return materialized_df, observation.get["summary"]


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse unless it is small, in which case recomputing is cheaper than writing it."""
    return df if is_small(df) else materialize(df)
