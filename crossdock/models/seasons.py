"""Groups of items that are received at the same time of year."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from crossdock.operators.receipts import join_receipt_lines
from crossdock.sources.scratch import materialize_with_summary
from crossdock.sources.tables import Tables

_SHARE_COLUMNS = [f"share_{month}" for month in range(1, 13)]


def cluster_by_seasonality(
    tables: Tables, clusters: int = 4, min_lines: int = 10
) -> DataFrame:
    """Each item's `cluster_id` by k-means on its share of lines per calendar month, and its `centre_distance`."""
    assigned = _assign_clusters(_build_monthly_profiles(tables, min_lines), clusters)
    # Shares are averaged as decimals, because a sum of floats depends on the order of its terms.
    means = (
        F.avg(F.col(name).cast(DecimalType(16, 15)))
        .cast("double")
        .alias(f"mean_{name}")
        for name in _SHARE_COLUMNS
    )
    # One row per cluster, so it can be broadcast.
    centres = F.broadcast(assigned.groupBy("cluster_id").agg(*means))
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in _SHARE_COLUMNS)
    ).alias("centre_distance")
    return assigned.join(centres, "cluster_id").select(
        "item_code", "line_count", "cluster_id", distance
    )


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    differ = F.min(F.array(_SHARE_COLUMNS)) != F.max(F.array(_SHARE_COLUMNS))
    profiles, (item_count, any_differ) = materialize_with_summary(
        profiles, F.struct(F.count("*"), differ)
    )
    if not any_differ:
        return profiles.withColumn("cluster_id", F.lit(0))

    points = VectorAssembler(inputCols=_SHARE_COLUMNS, outputCol="features").transform(
        profiles
    )
    # The seed picks starting points by position, so the layout must depend on the rows alone, not on the cluster.
    partitions = 1 + math.isqrt(item_count) // 25
    laid_out = points.repartition(partitions, "item_code").sortWithinPartitions(
        "item_code"
    )
    return (
        KMeans(k=clusters, seed=0, tol=1e-3, predictionCol="cluster_id")
        .fit(laid_out)
        .transform(points)
    )


def _build_monthly_profiles(tables: Tables, min_lines: int) -> DataFrame:
    headers = tables.receipts.withColumn("month", F.month("created_date"))
    lines = join_receipt_lines(headers, tables.receipt_lines)
    profiles = lines.groupBy("item_code").agg(
        F.count("*").alias("line_count"),
        *(
            (F.count_if(F.col("month") == month) / F.count("*")).alias(name)
            for month, name in enumerate(_SHARE_COLUMNS, 1)
        ),
    )
    return profiles.where(F.col("line_count") >= min_lines).join(
        tables.item_master, "item_code", "left_semi"
    )
