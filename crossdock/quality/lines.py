"""Data quality checks for receipt lines that the plan drops or that inflate its quantities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.functions.quantities import (
    MEASURE_TOTAL_TYPE,
    QUANTITY_TOTAL_TYPE,
    sum_quantity,
)
from crossdock.operators.allocation import allocate_quantity
from crossdock.operators.joins import lookup_join
from crossdock.operators.ordered import lower_median
from crossdock.operators.packs import (
    keep_positive_quantity,
    promote_to_outer_pack,
    round_to_inner_pack,
)
from crossdock.operators.receipts import LINE_KEY, join_items, join_receipt_lines
from crossdock.operators.routes import (
    SOURCE_DAY_KEY,
    attach_route_count,
    count_routes_by_source,
)
from crossdock.plans.items import build_item_terms, get_percentage_sources
from crossdock.plans.transfers import (
    PLAN_COLUMN_RENAMES,
    get_line_sources,
    get_receipt_dates,
)
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.tables import Tables


def classify_line_dispositions(tables: Tables) -> DataFrame:
    """Label each line as `planned` or with the first rule that drops it, and count the routes it is planned on."""
    source_lines = tables.receipt_lines.withColumnsRenamed(PLAN_COLUMN_RENAMES)
    lines = join_receipt_lines(get_receipt_dates(tables), source_lines, "left")
    lines = lookup_join(
        lines,
        count_routes_by_source(tables.routes),
        ["from_warehouse"],
        "left",
        spread=LINE_KEY,
    )
    lines = allocate_quantity(
        join_items(lines, get_percentage_sources(tables), "left", hot_in=source_lines)
    )
    disposition = (
        F.when(F.col("business_date").isNull(), "no_header")
        .when(F.col("route_count").isNull(), "no_route")
        .when(F.col("pct_source").isNull(), "no_item")
        .when(F.col("pct_source") == "no_group", "no_group")
        .when(F.col("pct_source") == "none", "no_percentage")
        .when(F.zeroifnull("received_qty") <= 0, "no_quantity")
        .when(F.col("allocated_units") == 0, "too_small")
        .otherwise("planned")
    )
    route_count = (
        F.when(F.col("disposition") == "planned", F.col("route_count"))
        .otherwise(0)
        .cast("int")
    )
    classified = lines.withColumn("disposition", disposition)
    return classified.select(
        *LINE_KEY, "business_date", "disposition", route_count.alias("route_count")
    )


def find_overcommitments(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find days when an item's planned quantity across a warehouse's routes exceeds the net quantity received."""
    source_lines = tables.receipt_lines.withColumnsRenamed(PLAN_COLUMN_RENAMES)
    dated_lines = join_receipt_lines(get_receipt_dates(tables), source_lines)
    routed_lines = attach_route_count(
        dated_lines, tables.routes, LINE_KEY, hot_in=get_line_sources(tables)
    )
    # Keep returns, with a planned quantity of 0, so both totals can be computed in a single pass.
    lines = (
        join_items(routed_lines, build_item_terms(tables, rules), hot_in=source_lines)
        .transform(allocate_quantity, rules.rounding)
        .transform(round_to_inner_pack)
        .transform(promote_to_outer_pack, rules.outer_threshold)
    )
    daily_totals = lines.groupBy(*SOURCE_DAY_KEY, "item_code", "route_count").agg(
        (sum_quantity() * F.col("route_count"))
        .cast(QUANTITY_TOTAL_TYPE)
        .alias("planned_qty"),
        F.sum("received_qty").cast(MEASURE_TOTAL_TYPE).alias("received_qty"),
    )
    # Cast to a common type; otherwise Spark compares two max-precision decimals at the smaller scale.
    planned_qty = F.col("planned_qty").cast(MEASURE_TOTAL_TYPE)
    received_qty = F.col("received_qty")
    overcommitted = daily_totals.where(
        (planned_qty > 0) & (planned_qty > received_qty)
    ).drop("route_count")
    return overcommitted.withColumn(
        "excess_qty", (planned_qty - received_qty).cast(MEASURE_TOTAL_TYPE)
    )


def find_quantity_outliers(
    lines: DataFrame, factor: int = 20, min_lines: int = 10
) -> DataFrame:
    """Find lines above `factor` times `usual_qty`, the exact lower median of the item's received quantities."""
    valid_lines = keep_positive_quantity(lines).dropna(subset="item_code")
    medians = lower_median(
        valid_lines.groupBy("item_code", "quantity").count(),
        ["item_code"],
        "quantity",
        "count",
    )
    thresholds = medians.where(F.col("count") >= min_lines).select(
        "item_code",
        F.col("quantity").alias("usual_qty"),
        (F.col("quantity") * factor).alias("limit"),
    )
    outliers = join_items(valid_lines, thresholds).where(
        F.col("quantity") > F.col("limit")
    )
    return outliers.select(*LINE_KEY, "item_code", "quantity", "usual_qty")
