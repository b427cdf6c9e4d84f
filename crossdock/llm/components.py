"""Distributed connected components, computed without collecting the graph to the driver."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.llm.tasks import Columns, map_batches, stored_step
from crossdock.sources.scratch import materialize, materialize_with_summary

# 16 MB of node ids.
EDGES_PER_TASK = 1 << 20


@stored_step
def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` that is connected to another, with the smallest node of its component as `root`.

    `edges` has the columns `one` and `other`, and should be materialized. It is first contracted to star graphs in
    chunks of at most `task_edges`, which needs no shuffle. If there are several chunks, iterative joins then merge
    their stars.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = np.zeros((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            while buffer.shape[1] > task_edges:
                yield _find_local_components(buffer[:, :task_edges])
                buffer = buffer[:, task_edges:]
        yield _find_local_components(buffer)

    non_loop_edges = edges.select("one", "other").where(F.col("one") != F.col("other"))
    n_partitions = max(1, math.ceil(non_loop_edges.count() / task_edges))
    stars = map_batches(
        non_loop_edges.coalesce(n_partitions),
        contract_partition,
        "node long, root long",
    )
    return stars if n_partitions == 1 else _merge_components(stars)


def _find_local_components(endpoints: np.ndarray) -> Columns:
    """Return the nodes of a (2, n_edges) array of `endpoints` and the smallest node in each one's component."""
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    (src, dst), parent = node_indices.reshape(endpoints.shape), np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return nodes, nodes[parent]


def _merge_components(stars: DataFrame) -> DataFrame:
    """Merge star graphs that share a node.

    Every edge points from a node to a smaller parent. In each iteration a node shortcuts to its smallest grandparent
    and hooks its other parents onto its smallest parent, until only stars remain (Liu and Tarjan, 2019). Path lengths
    roughly halve per iteration and the edge count never grows. Both sides of every join are materialized, so adaptive
    query execution can split the skewed partition of a large star.
    """
    endpoints = F.greatest("one", "other").alias("node"), F.least("one", "other").alias(
        "parent"
    )
    edges = materialize(
        stars.where(F.col("node") != F.col("root")).toDF("node", "parent").distinct()
    )
    changed = True
    while changed:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        is_min_parent = F.col("parent") == F.col("least")
        rewired = joined.select(
            F.when(is_min_parent, F.col("node")).otherwise(F.col("least")).alias("one"),
            F.coalesce("above", "parent").alias("other"),
            (~is_min_parent | F.isnotnull("above")).alias("moved"),
        )
        deduped = (
            rewired.where(F.col("one") != F.col("other"))
            .groupBy(*endpoints)
            .agg(F.max("moved").alias("moved"))
        )
        edges, changed = materialize_with_summary(deduped, F.max("moved"))
        edges = edges.drop("moved")
    return edges.union(edges.select("parent", "parent").distinct()).toDF("node", "root")
