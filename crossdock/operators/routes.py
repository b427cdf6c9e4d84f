"""Routes: the source and destination warehouse pairs between which jobs transfer goods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.operators.joins import lookup_join

ROUTE_KEY = ("from_warehouse", "to_warehouse")
SOURCE_DAY_KEY = ("business_date", "from_warehouse")
DEFAULT_SOURCE, DEFAULT_DESTINATION = "999", "221"


def create_single_route(
    spark: SparkSession,
    from_warehouse: str = DEFAULT_SOURCE,
    to_warehouse: str = DEFAULT_DESTINATION,
) -> DataFrame:
    """Create a routes table with a single job, for a run whose route is specified directly."""
    return spark.range(1, numPartitions=1).select(
        F.lit(f"sync-{from_warehouse}-{to_warehouse}").alias("job"),
        F.lit(from_warehouse).alias("from_warehouse"),
        F.lit(to_warehouse).alias("to_warehouse"),
    )


def distinct_routes(routes: DataFrame) -> DataFrame:
    """Deduplicate to one row per route, since several jobs can serve the same route."""
    return routes.select(*ROUTE_KEY).distinct()


def count_routes_by_source(routes: DataFrame) -> DataFrame:
    """Count the distinct routes per `from_warehouse` as `route_count`."""
    return (
        distinct_routes(routes)
        .groupBy("from_warehouse")
        .agg(F.count("*").alias("route_count"))
    )


def attach_route(
    df: DataFrame,
    routes: DataFrame,
    spread: Sequence[str] | None = None,
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Fan out each row to every route from its `from_warehouse`, adding `to_warehouse`.

    All routes from a warehouse receive the same goods, so callers should aggregate by source first where possible.
    Otherwise they should pass `hot_in` to detect hot source warehouses; see `lookup_join`.
    """
    return lookup_join(
        df, distinct_routes(routes), ["from_warehouse"], spread=spread, hot_in=hot_in
    )


def attach_route_count(
    df: DataFrame,
    routes: DataFrame,
    spread: Sequence[str] | None = None,
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Add `route_count`, which weights a row in totals across all routes without fanning it out."""
    return lookup_join(
        df,
        count_routes_by_source(routes),
        ["from_warehouse"],
        spread=spread,
        hot_in=hot_in,
    )
