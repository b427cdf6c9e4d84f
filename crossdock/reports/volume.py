"""Reports on planned transfer volume by item and destination."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossdock.functions.dates import month_start
from crossdock.functions.quantities import (
    MEASURE_TOTAL_TYPE,
    QUANTITY_TOTAL_TYPE,
    sum_quantity,
    requires_outer_pack,
)
from crossdock.operators.documents import REQUEST_KEY
from crossdock.operators.ordered import add_running_aggregates, running_sum
from crossdock.operators.receipts import LINE_KEY
from crossdock.operators.routes import ROUTE_KEY, attach_route, attach_route_count
from crossdock.plans.transfers import get_line_sources, planned_lines
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.tables import Tables

# An item gets the first class whose threshold exceeds the cumulative share of higher-ranked items, otherwise C.
ABC_SHARES = {"A": Decimal("0.80"), "B": Decimal("0.95")}


def _compute_route_totals(
    tables: Tables, rules: Rules, *keys: Column | str
) -> DataFrame:
    """Compute planned `lines` and `quantity` per route and `keys`, aggregating per source before the route fan-out."""
    lines = planned_lines(tables, rules)
    agg_exprs = F.count("*").alias("lines"), F.sum("quantity").alias("quantity")
    return attach_route(
        lines.groupBy("from_warehouse", *keys).agg(*agg_exprs), tables.routes
    )


def compute_volume_rollup(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up lines, quantity and requests by month, source, destination and item group, with subtotals."""
    # A route has at most one request per day, so a month's requests fit in an integer bitmask with one bit per day.
    day_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), F.day("business_date") - 1)
    ).alias("days")
    source_totals = (
        planned_lines(tables, rules)
        .groupBy(
            month_start("business_date").alias("month_start"),
            "from_warehouse",
            "group_id",
        )
        .agg(
            F.count("*").alias("line_count"),
            sum_quantity().alias("total_quantity"),
            day_bitmask,
        )
    )
    group_totals = attach_route(source_totals, tables.routes)

    rollup_keys = ("month_start", *ROUTE_KEY)
    agg_exprs = F.sum("line_count").alias("line_count"), sum_quantity(
        "total_quantity"
    ).alias("total_quantity")
    depth = (len(rollup_keys) - F.bit_count(F.grouping_id())).alias("depth")
    subtotals = (
        group_totals.groupBy(*rollup_keys)
        .agg(*agg_exprs, F.bit_count(F.bit_or("days")).alias("requests"))
        .rollup(*rollup_keys)
        .agg(depth, *agg_exprs, F.sum("requests").alias("request_count"))
    )
    details = group_totals.select(
        F.lit(len(rollup_keys) + 1).alias("depth"),
        *rollup_keys,
        "group_id",
        "line_count",
        "total_quantity",
        F.bit_count("days").cast("long").alias("request_count"),
    )
    return details.unionByName(subtotals, allowMissingColumns=True)


def compute_rounding_surplus(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the quantity transferred in excess of the allocation, by month, item group and rounding rule."""
    inner_pack = F.col("inner_pack")
    outer_pack = F.col("outer_pack")
    route_count = F.col("route_count")
    is_promoted = requires_outer_pack(
        F.col("allocated_units"), inner_pack, outer_pack, rules.outer_threshold
    )
    rounding_rule = (
        F.when(inner_pack > 1, "inner")
        .when(is_promoted, "outer")
        .otherwise("piece")
        .alias("rounding_rule")
    )
    lines = attach_route_count(
        planned_lines(tables, rules),
        tables.routes,
        LINE_KEY,
        hot_in=get_line_sources(tables),
    )
    totals_by_route_count = lines.groupBy(
        month_start("business_date").alias("month_start"),
        "group_id",
        rounding_rule,
        route_count,
    ).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("allocated_qty").alias("allocated"),
    )
    totals = totals_by_route_count.groupBy(
        "month_start", "group_id", "rounding_rule"
    ).agg(
        F.sum(F.col("lines") * route_count).alias("line_count"),
        sum_quantity(F.col("quantity") * route_count).alias("total_quantity"),
        F.sum(F.col("allocated") * route_count)
        .cast(MEASURE_TOTAL_TYPE)
        .alias("allocated_qty"),
    )
    return totals.withColumn(
        "surplus_qty",
        (F.col("total_quantity") - F.col("allocated_qty")).cast(MEASURE_TOTAL_TYPE),
    )


def get_top_items(
    tables: Tables, top_n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the `top_n` items by quantity for each destination and month, with their share of its total."""
    route_totals = _compute_route_totals(
        tables, rules, month_start("business_date").alias("month_start"), "item_code"
    )
    keys = ["to_warehouse", "month_start"]
    # The row with a null item code is the monthly total. It always ranks first, so it passes the top-N filter.
    grouping_sets = route_totals.groupingSets(
        [[*keys, "item_code"], keys], *keys, "item_code"
    )
    totals = grouping_sets.agg(sum_quantity().alias("total_quantity"))
    # Spark applies the rank limit in each task before the shuffle, so a hot destination does not cause skew.
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("total_quantity"), F.asc_nulls_first("item_code")
    )
    top_rows = totals.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top_n + 1
    )
    quantity = F.col("total_quantity").cast("double")
    ranked = top_rows.select(
        *keys,
        (F.col("place") - 1).alias("item_rank"),
        "item_code",
        "total_quantity",
        (quantity / F.first(quantity).over(rank_window)).alias("quantity_share"),
    )
    return ranked.where(F.col("item_rank") > 0)


def compute_abc_classes(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank every transferred item by planned volume and assign its cumulative share and ABC class."""
    lines = attach_route_count(
        planned_lines(tables, rules),
        tables.routes,
        LINE_KEY,
        hot_in=get_line_sources(tables),
    )
    weighted_quantity = F.col("quantity") * F.col("route_count")
    item_totals = lines.groupBy("item_code").agg(
        sum_quantity(weighted_quantity).alias("total_quantity")
    )
    ranked = add_running_aggregates(
        item_totals,
        [],
        [F.desc("total_quantity"), "item_code"],
        item_rank=running_sum(F.lit(1)),
        before=running_sum("total_quantity", "before"),
        overall=running_sum("total_quantity", "group"),
    )
    preceding_total = F.col("before")
    grand_total = F.col("overall")
    abc_class = F.coalesce(
        *(
            F.when(preceding_total < grand_total * threshold, name)
            for name, threshold in ABC_SHARES.items()
        ),
        F.lit("C"),
    )
    cumulative_share = (preceding_total + F.col("total_quantity")).cast(
        "double"
    ) / grand_total.cast("double")
    return ranked.select(
        *item_totals.columns,
        "item_rank",
        cumulative_share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_inbound_load(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each destination's inbound quantity per calendar day, the trailing seven days and the seven before."""
    daily_totals = (
        _compute_route_totals(tables, rules, F.col("business_date").alias("planned_on"))
        .groupBy("to_warehouse", "planned_on")
        .agg(F.sum("quantity").alias("quantity"))
    )

    # From here on there is at most one row per destination and day.
    planned_on = F.col("planned_on")
    next_planned_on = F.lead(planned_on).over(
        Window.partitionBy("to_warehouse").orderBy(planned_on)
    )
    date_ranges = daily_totals.withColumn(
        "until", F.coalesce(F.date_sub(next_planned_on, 1), planned_on)
    )
    date_spine = date_ranges.withColumn(
        "business_date", F.explode(F.sequence(planned_on, "until"))
    )
    inbound_qty = F.when(F.col("business_date") == planned_on, F.col("quantity"))
    day_window = Window.partitionBy("to_warehouse").orderBy("business_date")

    def rolling_sum(start: int, end: int) -> Column:
        return F.zeroifnull(
            F.sum(inbound_qty).over(day_window.rowsBetween(start, end))
        ).cast(QUANTITY_TOTAL_TYPE)

    return date_spine.select(
        "to_warehouse",
        "business_date",
        rolling_sum(0, 0).alias("day_quantity"),
        rolling_sum(-6, 0).alias("week_quantity"),
        rolling_sum(-13, -7).alias("previous_week_quantity"),
    )


def build_pick_lists(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Split each request's item quantities into whole outer packs, then whole inner packs, then loose units."""

    def split_into_packs(units: Column, pack_size: Column) -> tuple[Column, Column]:
        pack_count = F.when(
            pack_size > 1, F.call_function("div", units, pack_size)
        ).otherwise(0)
        return pack_count, units - pack_count * pack_size

    outer_packs, remainder = split_into_packs(F.col("quantity"), F.col("outer_pack"))
    inner_packs, loose_units = split_into_packs(remainder, F.col("inner_pack"))
    return _compute_route_totals(
        tables, rules, "business_date", "item_code", "inner_pack", "outer_pack"
    ).select(
        *REQUEST_KEY,
        "item_code",
        F.col("quantity").cast(QUANTITY_TOTAL_TYPE).alias("total_quantity"),
        outer_packs.alias("outer_packs"),
        inner_packs.alias("inner_packs"),
        loose_units.alias("loose_units"),
    )
