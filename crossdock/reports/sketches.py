"""Approximate reports. Each task pre-aggregates into fixed-size sketches, so counting does not shuffle raw lines."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from crossdock.functions.dates import month_start
from crossdock.functions.quantities import QUANTITY_TYPE
from crossdock.operators.receipts import join_receipt_lines
from crossdock.operators.routes import attach_route
from crossdock.plans.transfers import planned_lines, get_receipt_dates, get_routed_lines
from crossdock.sources.schemas import DATE, LONG, TEXT, build_schema
from crossdock.sources.store import SnapshotTable
from crossdock.sources.tables import Tables

# 2^13 HyperLogLog registers: a standard error of about 1.2 percent in at most 8 kB.
SKETCH_BITS = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


class AssortmentSketches:
    """Persisted, mergeable HyperLogLog sketches of the items sent to each destination per month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(
            to_warehouse=TEXT, month_start=DATE, line_count=LONG, sketch=BinaryType()
        )
        self.table = SnapshotTable(spark, path, schema)

    def rebuild(self, tables: Tables) -> None:
        # Hash the codes first: HLL sketches ignore the empty string, which is a valid item code.
        sketch = F.hll_sketch_agg(F.xxhash64("item_code"), SKETCH_BITS).alias("sketch")
        source_sketches = (
            planned_lines(tables)
            .groupBy(
                "from_warehouse", month_start("business_date").alias("month_start")
            )
            .agg(F.count("*").alias("line_count"), sketch)
        )
        route_sketches = attach_route(
            source_sketches, tables.routes, spread=["month_start"]
        )
        self.table.replace(_merge(route_sketches, "to_warehouse", "month_start"))

    def widths(self) -> DataFrame:
        """Estimate the distinct item count per destination and month. Rows with a null month are overall counts."""
        monthly = self.table.read()
        combined = monthly.unionByName(
            _merge(monthly, "to_warehouse"), allowMissingColumns=True
        )
        return combined.withColumn(
            "item_estimate", F.hll_sketch_estimate("sketch")
        ).drop("sketch")


def _merge(sketches: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = F.sum("line_count").alias("line_count"), F.hll_union_agg(
        "sketch"
    ).alias("sketch")
    return sketches.groupBy(*keys).agg(*agg_exprs)


def estimate_line_size_quantiles(
    tables: Tables, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the `QUANTILES` of planned quantity per item group. Each is an observed value within `rank_error`."""
    estimates = F.percentile_approx(
        "quantity", list(QUANTILES.values()), math.ceil(1 / rank_error)
    ).alias("estimates")
    group_stats = (
        get_routed_lines(tables)
        .groupBy("group_id")
        .agg(F.count("*").alias("line_count"), estimates)
    )
    quantile_cols = (
        F.col("estimates")[index].cast(QUANTITY_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return group_stats.select("group_id", "line_count", *quantile_cols)


def find_frequent_items(tables: Tables, min_share: float = 0.002) -> DataFrame:
    """Find, per month, every item on at least `min_share` of the receipt lines and none on less than half of that.

    With 20 / `min_share` counters the estimation error is below a quarter of `min_share`, so a threshold of
    three quarters of `min_share` satisfies both guarantees.
    """
    lines = join_receipt_lines(
        get_receipt_dates(tables),
        tables.receipt_lines.where(F.col("item_code").isNotNull()),
    )
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(20 / min_share)
    monthly_top_k = lines.groupBy(
        month_start("business_date").alias("month_start")
    ).agg(
        F.count("*").alias("month_lines"),
        F.call_function(
            "approx_top_k", F.col("item_code"), F.lit(top_k), F.lit(num_counters)
        ).alias("top"),
    )
    candidates = monthly_top_k.select(
        "month_start",
        "month_lines",
        F.inline("top").alias("item_code", "line_estimate"),
    )
    frequent_items = candidates.where(
        F.col("line_estimate") >= 0.75 * min_share * F.col("month_lines")
    )
    return frequent_items.select(
        "month_start", "item_code", "month_lines", "line_estimate"
    )
