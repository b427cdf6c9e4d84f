"""Route graph analysis: warehouse reachability and multi-hop transfer volumes."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.quantities import (
    MEASURE_TYPE,
    round_to_packs,
    sum_quantity,
    compute_allocated_units,
)
from crossdock.operators.joins import lookup_join
from crossdock.operators.receipts import LINE_KEY
from crossdock.operators.routes import ROUTE_KEY, distinct_routes
from crossdock.plans.transfers import planned_lines
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.scratch import materialize, materialize_with_summary
from crossdock.sources.tables import Tables


def find_reachable_warehouses(routes: DataFrame) -> DataFrame:
    """Return every connected warehouse pair with its minimum `hops` and whether it lies on a cycle.

    Computes the transitive closure by path doubling, so a chain of a thousand warehouses takes ten iterations.
    Any shortest path longer than `max_hops` starts with a shortest path of exactly that length, so only those
    are extended.
    """
    reachable = distinct_routes(routes).withColumn("hops", F.lit(1))
    max_hops = 1
    while True:
        frontier = reachable.where(F.col("hops") == max_hops).select(
            "from_warehouse", F.col("to_warehouse").alias("via")
        )
        next_paths = reachable.withColumnRenamed("from_warehouse", "via")
        extended = lookup_join(frontier, next_paths, ["via"], hot_in=frontier).select(
            *ROUTE_KEY, F.col("hops") + max_hops
        )
        shortest = (
            reachable.union(extended)
            .groupBy(*ROUTE_KEY)
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
        reachable, frontier_count = materialize_with_summary(
            shortest, F.count_if(F.col("hops") == max_hops)
        )
        if not frontier_count:
            break
    reversed_pairs = reachable.select(
        "to_warehouse", "from_warehouse", F.lit(True)
    ).toDF(*ROUTE_KEY, "on_cycle")
    return reachable.join(reversed_pairs, list(ROUTE_KEY), "left").fillna(
        {"on_cycle": False}
    )


def count_route_paths(routes: DataFrame) -> DataFrame:
    """Count the paths from each `source` that use a given route at a given `hop`, as `path_count`.

    A path starts with any route and only extends to unvisited warehouses. Paths with the same last edge and
    visited set have the same extensions, so they are aggregated into a count instead of tracked individually.
    """
    edges = materialize(distinct_routes(routes))
    paths = edges.select(
        F.col("from_warehouse").alias("source"),
        *ROUTE_KEY,
        F.array(*ROUTE_KEY).alias("visited"),
        F.lit(1).alias("path_count")
    )
    paths_by_hop = []
    for hop in count(1):
        paths_by_hop.append(
            paths.select("source", F.lit(hop).alias("hop"), *ROUTE_KEY, "path_count")
        )
        frontier = paths.drop("from_warehouse").withColumnRenamed(
            "to_warehouse", "from_warehouse"
        )
        extended = lookup_join(frontier, edges, ["from_warehouse"]).where(
            ~F.array_contains("visited", F.col("to_warehouse"))
        )
        visited = F.sort_array(F.array_append("visited", F.col("to_warehouse"))).alias(
            "visited"
        )
        merged = extended.groupBy("source", *ROUTE_KEY, visited).agg(
            F.sum("path_count").alias("path_count")
        )
        paths, row_count = materialize_with_summary(merged, F.count("*"))
        if not row_count:
            break
    return (
        reduce(DataFrame.union, paths_by_hop)
        .groupBy("source", "hop", *ROUTE_KEY)
        .agg(F.sum("path_count").alias("path_count"))
    )


def compute_multi_hop_transfers(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return line counts and quantities per business date, hop and route when every transfer is forwarded.

    A line's quantity at each hop depends on the item and the hop count, not on the path taken.
    Lines are therefore read once and pre-aggregated by source and hop before the join to the paths.
    """
    paths = materialize(count_route_paths(tables.routes))
    depths = paths.groupBy("source").agg(F.max("hop").alias("depth"))
    lines = planned_lines(tables, rules).withColumnRenamed("from_warehouse", "source")
    per_source = (
        lookup_join(lines, depths, ["source"], spread=LINE_KEY)
        .select(
            "business_date",
            "source",
            F.posexplode(_quantity_per_hop(rules)).alias("hops_before", "units"),
        )
        .where(F.col("units") > 0)
        .groupBy("business_date", "source", (F.col("hops_before") + 1).alias("hop"))
        .agg(F.count("*").alias("lines"), sum_quantity("units").alias("units"))
    )
    return (
        lookup_join(per_source, paths, ["source", "hop"], spread=["business_date"])
        .groupBy("business_date", "hop", *ROUTE_KEY)
        .agg(
            F.sum(F.col("lines") * F.col("path_count")).alias("line_count"),
            sum_quantity(F.col("units") * F.col("path_count")).alias("total_quantity"),
        )
    )


def _quantity_per_hop(rules: Rules) -> Column:
    """Build an array of a line's planned quantity at each of `depth` hops; it stays 0 once the allocation is 0."""

    def round_units(units: Column) -> Column:
        return round_to_packs(
            units, F.col("inner_pack"), F.col("outer_pack"), rules.outer_threshold
        )

    def add_hop(quantities: Column, _: Column) -> Column:
        units = compute_allocated_units(
            F.element_at(quantities, -1).cast(MEASURE_TYPE),
            F.col("pct_used"),
            rules.rounding,
        )
        return F.concat(quantities, F.transform(F.array(units), round_units))

    return F.aggregate(
        F.array_repeat(F.lit(0), F.col("depth") - 1), F.array("quantity"), add_hop
    )
