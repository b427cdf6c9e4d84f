"""Item attributes used by the plan: allocation percentage and pack sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.operators.allocation import (
    join_item_groups,
    filter_positive_pct,
    resolve_pct,
)
from crossdock.operators.packs import (
    attach_pack_sizes,
    classify_units,
    fill_default_pack_sizes,
    inner_pack_size,
    join_conversions,
    join_units,
    outer_pack_size,
    filter_by_unit_type,
)
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.tables import Tables


def get_pack_units(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each item's purchasing units that are inner or outer packs."""
    units = classify_units(tables.units, rules.inner_mark, rules.outer_mark)
    return join_units(filter_by_unit_type(tables.item_units, rules.unit_type), units)


def get_max_conversions(tables: Tables) -> DataFrame:
    """Return each unit's largest `base_qty`, with null as 0. Only the maximum is used, so this avoids join fan-out."""
    return tables.unit_conversions.groupBy("unit_id").agg(
        F.max(F.zeroifnull("base_qty")).alias("base_qty")
    )


def get_max_pack_sizes(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the largest `inner_size` and `outer_size` of each item that has a pack unit with a conversion."""
    candidates = join_conversions(
        get_pack_units(tables, rules), get_max_conversions(tables)
    )
    return candidates.groupBy("item_code").agg(inner_pack_size(), outer_pack_size())


def add_pack_sizes(
    items: DataFrame, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `inner_pack`, `outer_pack` and the raw sizes they are derived from to `items` (one row per item)."""
    return fill_default_pack_sizes(
        attach_pack_sizes(items, get_max_pack_sizes(tables, rules)), rules.rounding
    )


def get_allocated_items(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the items that have a positive allocation percentage, with that percentage as `pct_used`."""
    items = join_item_groups(tables.item_master, tables.item_groups)
    return filter_positive_pct(resolve_pct(items, rules.zero_override))


def build_item_terms(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Denormalize each allocated item's percentage and pack sizes, so receipt lines need one join instead of five."""
    return add_pack_sizes(get_allocated_items(tables, rules), tables, rules)


def get_percentage_sources(tables: Tables) -> DataFrame:
    """Return every item's `pct_used` and its `pct_source`: `item`, `group`, `none` or `no_group`."""
    groups = tables.item_groups.withColumn("has_group", F.lit(True))
    items = resolve_pct(join_item_groups(tables.item_master, groups, "left"))
    pct_source = (
        F.when(F.col("has_group").isNull(), "no_group")
        .when(F.col("item_pct") > 0, "item")
        .when(F.col("group_pct") > 0, "group")
        .otherwise("none")
    )
    pct_used = F.when(pct_source.isin("item", "group"), F.col("pct_used"))
    return items.select(
        "item_code",
        "group_id",
        pct_source.alias("pct_source"),
        pct_used.alias("pct_used"),
    )
