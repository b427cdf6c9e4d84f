"""Size estimates used to choose broadcast joins and fast paths for small inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the sources of `df`. A source of unknown size is treated as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast threshold, which also serves as the size limit for a single task."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the session's broadcast threshold.

    Spark's own estimate multiplies the sizes of join inputs, so it greatly overestimates joined lookup tables.
    The sum of the input sizes is the appropriate bound when the result has no more rows than its inputs.
    """
    return estimate_input_bytes(df) <= get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small. Intended for joins without key skew, which can fall back to a shuffle."""
    return F.broadcast(df) if is_small(df) else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for `df`."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
