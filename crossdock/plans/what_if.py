"""What-if analyses of the plan under alternative rules. Each comparison reads the receipt lines once."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.quantities import (
    MEASURE_TOTAL_TYPE,
    QUANTITY_TYPE,
    QUANTITY_TOTAL_TYPE,
    round_to_packs,
    sum_quantity,
    requires_outer_pack,
    compute_allocated_units,
    ceil_to_units,
)
from crossdock.operators.documents import REQUEST_KEY
from crossdock.operators.packs import normalize_pack_size
from crossdock.operators.receipts import LINE_KEY
from crossdock.operators.routes import (
    ROUTE_KEY,
    SOURCE_DAY_KEY,
    attach_route,
    attach_route_count,
)
from crossdock.plans.items import build_item_terms
from crossdock.plans.transfers import (
    get_candidate_lines,
    expand_by_route,
    planned_lines,
)
from crossdock.rules import DEFAULT_RULES, Rounding, Rules
from crossdock.sources.tables import Tables

THRESHOLDS = tuple(map(Decimal, ("0.5", "0.6", "0.7", "0.8", "0.9", "1.0")))


def compare_zero_percent_exclusion(tables: Tables) -> DataFrame:
    """Compare per-route totals with a `strict` plan that excludes items whose item percentage is exactly 0."""
    is_included = ~F.col("excluded")
    per_source = (
        planned_lines(tables)
        .groupBy(
            "from_warehouse",
            "item_code",
            F.col("item_pct").eqNullSafe(0).alias("excluded"),
        )
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
        .groupBy("from_warehouse")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_quantity().alias("total_quantity"),
            F.sum(F.when(is_included, F.col("lines")).otherwise(0)).alias(
                "strict_line_count"
            ),
            sum_quantity(F.when(is_included, F.col("quantity"))).alias(
                "strict_quantity"
            ),
            F.count_if("excluded").alias("excluded_items"),
        )
    )
    return attach_route(per_source, tables.routes).select(
        *ROUTE_KEY, *per_source.columns[1:]
    )


def compare_half_up_rounding(tables: Tables) -> DataFrame:
    """Return the plan rows whose quantity changes if allocations and pack sizes round half up instead of truncating."""
    terms = build_item_terms(tables).withColumns(
        {
            f"{pack_type}_half_up": normalize_pack_size(
                F.col(f"{pack_type}_size"), "half_up"
            )
            for pack_type in ("inner", "outer")
        }
    )

    def allocate_units(rounding: Rounding) -> Column:
        return compute_allocated_units(
            F.col("received_qty"), F.col("pct_used"), rounding
        )

    def round_quantity(*column_names: str) -> Column:
        return round_to_packs(
            *map(F.col, column_names), DEFAULT_RULES.outer_threshold
        ).cast(QUANTITY_TYPE)

    # Use a generator so the allocations are evaluated once. The optimizer would inline plain columns at every
    # reference in the filter below, then push that filter into the join condition.
    unit_columns = F.inline(
        F.array(
            F.struct(
                allocate_units("truncate").alias("units"),
                allocate_units("half_up").alias("units_half_up"),
            )
        )
    )
    lines = get_candidate_lines(tables, terms).select("*", unit_columns)
    compared = lines.withColumns(
        {
            "truncated_qty": round_quantity("units", "inner_pack", "outer_pack"),
            "half_up_qty": round_quantity(
                "units_half_up", "inner_half_up", "outer_half_up"
            ),
        }
    )
    changed = expand_by_route(
        compared.where(F.col("truncated_qty") != F.col("half_up_qty")), tables
    )
    return changed.select(
        *REQUEST_KEY, *LINE_KEY, "item_code", "truncated_qty", "half_up_qty"
    )


def compare_thresholds(
    tables: Tables, thresholds: Sequence[Decimal] = THRESHOLDS
) -> DataFrame:
    """Return each source's shipment totals across all its routes for each outer pack rounding threshold."""
    rounding_columns = (
        F.col("allocated_units"),
        F.col("inner_pack"),
        F.col("outer_pack"),
    )
    threshold_aggs = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.sum(round_to_packs(*rounding_columns, threshold)).alias("units"),
            F.count_if(requires_outer_pack(*rounding_columns, threshold)).alias(
                "promoted"
            ),
        )
        for threshold in thresholds
    ]
    lines = planned_lines(tables)
    per_source = lines.groupBy("from_warehouse").agg(
        F.count("*").alias("lines"), F.array(*threshold_aggs).alias("outcomes")
    )
    per_threshold = attach_route_count(per_source, tables.routes).select(
        "*", F.inline("outcomes")
    )
    route_count = F.col("route_count")
    return per_threshold.select(
        "threshold",
        "from_warehouse",
        (F.col("lines") * route_count).alias("line_count"),
        (F.col("units").cast(QUANTITY_TYPE) * route_count)
        .cast(QUANTITY_TOTAL_TYPE)
        .alias("total_quantity"),
        (F.col("promoted") * route_count).alias("promoted_lines"),
    )


def consolidate_lines(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate to one line per request and item, round the total allocation once and report the stock saved.

    `saved_qty` is negative when the total passes the outer pack threshold but the individual lines do not.
    """
    lines = planned_lines(tables, rules)
    per_item = lines.groupBy(
        *SOURCE_DAY_KEY, "item_code", "inner_pack", "outer_pack"
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("allocated_qty").cast(MEASURE_TOTAL_TYPE).alias("allocated_qty"),
        sum_quantity().alias("separate_qty"),
    )
    units = ceil_to_units(F.col("allocated_qty"))
    consolidated_qty = round_to_packs(
        units, F.col("inner_pack"), F.col("outer_pack"), rules.outer_threshold
    )
    per_item = per_item.withColumn(
        "consolidated_qty", consolidated_qty.cast(QUANTITY_TOTAL_TYPE)
    )
    return attach_route(per_item, tables.routes).select(
        *REQUEST_KEY,
        "item_code",
        "line_count",
        "allocated_qty",
        "separate_qty",
        "consolidated_qty",
        (F.col("separate_qty") - F.col("consolidated_qty")).alias("saved_qty"),
    )
