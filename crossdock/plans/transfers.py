"""Build the transfer plan: the quantity of each receipt line to transfer along each route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.functions.quantities import MEASURE_TYPE, QUANTITY_TYPE, reduce_scale
from crossdock.operators.allocation import (
    allocate_quantity,
    join_item_groups,
    normalize_measures,
)
from crossdock.operators.documents import REQUEST_KEY
from crossdock.operators.packs import (
    keep_positive_quantity,
    promote_to_outer_pack,
    round_to_inner_pack,
)
from crossdock.operators.receipts import (
    LINE_KEY,
    join_items,
    join_receipt_lines,
    filter_lines_by_warehouse,
)
from crossdock.operators.routes import SOURCE_DAY_KEY, attach_route
from crossdock.plans.items import get_allocated_items, build_item_terms
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.schemas import DATE, INT, LONG, TEXT, build_schema
from crossdock.sources.sizes import broadcast_if_small
from crossdock.sources.tables import Tables

PLAN_SCHEMA = build_schema(
    business_date=DATE,
    from_warehouse=TEXT,
    to_warehouse=TEXT,
    receipt_id=LONG,
    line_no=INT,
    item_code=TEXT,
    quantity=QUANTITY_TYPE,
    received_qty=QUANTITY_TYPE,
    pct_used=MEASURE_TYPE,
)

# Maps receipt line column names to their names in the plan.
PLAN_COLUMN_RENAMES = {"quantity": "received_qty", "warehouse_code": "from_warehouse"}


def get_receipt_dates(tables: Tables) -> DataFrame:
    """Return the headers without `loaded_at`, which makes them much cheaper to join; see `join_receipt_lines`."""
    return tables.receipts.drop("loaded_at")


def get_source_lines(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the plan's input: lines at source warehouses, with business date and item and group percentages."""
    source_lines = filter_lines_by_warehouse(
        tables.receipt_lines, tables.routes.select("from_warehouse")
    )
    dated_lines = join_receipt_lines(
        get_receipt_dates(tables), source_lines, hot_in=tables.receipt_lines
    )
    items = join_item_groups(tables.item_master, tables.item_groups)
    lines = normalize_measures(
        join_items(dated_lines, items, hot_in=tables.receipt_lines), rules.rounding
    )
    received_qty = F.col("quantity").alias("received_qty")
    return lines.select(
        *LINE_KEY,
        "business_date",
        "warehouse_code",
        "item_code",
        received_qty,
        "item_pct",
        "group_pct"
    )


def allocations(
    tables: Tables, rules: Rules = DEFAULT_RULES, terms: DataFrame | None = None
) -> DataFrame:
    """Compute each line's exact `allocated_qty` for all warehouses, including zero and negative allocations.

    Pass the result of `build_item_terms` as `terms` to add pack sizes in the same join.
    """
    lines = normalize_measures(tables.receipt_lines, rules.rounding).withColumnRenamed(
        "quantity", "received_qty"
    )
    dated_lines = join_receipt_lines(get_receipt_dates(tables), lines)
    items = get_allocated_items(tables, rules) if terms is None else terms
    return allocate_quantity(
        join_items(dated_lines, items, hot_in=lines), rules.rounding
    )


def get_candidate_lines(
    tables: Tables, terms: DataFrame, *, arrivals: bool = False
) -> DataFrame:
    """Return positive-quantity lines at source warehouses, joined to their headers and to `terms`."""
    lines = tables.receipt_lines
    headers = tables.receipts if arrivals else get_receipt_dates(tables)
    dated_lines = join_receipt_lines(
        headers, keep_positive_quantity(lines), hot_in=lines
    )
    source_lines = filter_lines_by_warehouse(
        dated_lines, tables.routes.select("from_warehouse"), hot_in=lines
    )
    return join_items(source_lines, terms, hot_in=lines).withColumnsRenamed(
        PLAN_COLUMN_RENAMES
    )


def planned_lines(
    tables: Tables,
    rules: Rules = DEFAULT_RULES,
    terms: DataFrame | None = None,
    *,
    arrivals: bool = False
) -> DataFrame:
    """Return one row per transferred receipt line, before expansion by route.

    Each row has the pack-rounded `quantity` and the columns used to derive it, such as `allocated_qty`,
    `inner_pack`, `outer_pack` and `group_id`. Spark prunes unused columns. Setting `arrivals` adds the
    receipt's `loaded_at`, which requires shuffling the lines on large inputs.
    Jobs that plan repeatedly can call `build_item_terms` once and pass the result as `terms`.
    """
    return (
        get_candidate_lines(
            tables,
            build_item_terms(tables, rules) if terms is None else terms,
            arrivals=arrivals,
        )
        .transform(allocate_quantity, rules.rounding)
        .transform(keep_positive_quantity, "allocated_units")
        .transform(round_to_inner_pack)
        .transform(promote_to_outer_pack, rules.outer_threshold)
    )


def get_formatted_lines(
    tables: Tables, rules: Rules = DEFAULT_RULES, terms: DataFrame | None = None
) -> DataFrame:
    """Return `planned_lines` with quantities cast to the two decimal places used in transfers."""
    received_qty = reduce_scale(
        F.col("received_qty"), QUANTITY_TYPE.scale, rules.rounding
    ).cast(QUANTITY_TYPE)
    formatted_columns = {
        "quantity": F.col("quantity").cast(QUANTITY_TYPE),
        "received_qty": received_qty,
    }
    return planned_lines(tables, rules, terms).withColumns(formatted_columns)


def expand_by_route(lines: DataFrame, tables: Tables) -> DataFrame:
    """Expand planned `lines` to one row per outbound route of their source warehouse."""
    return attach_route(lines, tables.routes, LINE_KEY, hot_in=get_line_sources(tables))


def get_routed_lines(
    tables: Tables, rules: Rules = DEFAULT_RULES, terms: DataFrame | None = None
) -> DataFrame:
    """Return the result of `get_formatted_lines` expanded to one row per line and route."""
    return expand_by_route(get_formatted_lines(tables, rules, terms), tables)


def build_transfer_plan(
    tables: Tables, rules: Rules = DEFAULT_RULES, terms: DataFrame | None = None
) -> DataFrame:
    """Build the plan with one `PLAN_SCHEMA` row per transferred receipt line and route.

    Lines are rounded individually and never aggregated, every route gets the full allocation, and the transfer
    quantity may exceed the received quantity.
    """
    return get_routed_lines(tables, rules, terms).select(PLAN_SCHEMA.names)


def count_request_lines(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the `line_count` for each business date and route with at least one planned line."""
    per_source = (
        planned_lines(tables, rules)
        .groupBy(*SOURCE_DAY_KEY)
        .agg(F.count("*").alias("line_count"))
    )
    return attach_route(per_source, tables.routes).select(*REQUEST_KEY, "line_count")


def compute_receipt_totals(
    tables: Tables, rules: Rules = DEFAULT_RULES, terms: DataFrame | None = None
) -> DataFrame:
    """Return the count of planned `lines` and their total `quantity` per receipt and source, with header columns.

    Lines are aggregated before the header join to avoid carrying `loaded_at` on every line.
    """
    lines = planned_lines(
        tables.replace(receipts=tables.receipts.select("receipt_id").distinct()),
        rules,
        terms,
    )
    per_receipt = lines.groupBy("receipt_id", "from_warehouse")
    return _join_headers(
        per_receipt.agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("quantity")
        ),
        tables,
    )


def get_receipt_sources(tables: Tables) -> DataFrame:
    """Return one row per header and `from_warehouse` in its lines, whether or not those lines are planned."""
    receipt_warehouses = tables.receipt_lines.withColumnsRenamed(
        PLAN_COLUMN_RENAMES
    ).select("receipt_id", "from_warehouse")
    return _join_headers(receipt_warehouses.distinct(), tables)


def _join_headers(df: DataFrame, tables: Tables) -> DataFrame:
    """Join receipt headers to `df`. It has at most one row per receipt and warehouse, so the join key is not skewed."""
    headers = tables.receipts.withColumnRenamed("created_date", "business_date")
    return df.join(broadcast_if_small(headers), "receipt_id")


def get_line_source_days(tables: Tables) -> DataFrame:
    """Return the date and source of each line at a source warehouse, to detect large requests without planning."""
    lines = tables.receipt_lines
    dated_lines = join_receipt_lines(get_receipt_dates(tables), lines)
    source_lines = filter_lines_by_warehouse(
        dated_lines, tables.routes.select("from_warehouse"), hot_in=lines
    )
    return source_lines.withColumnsRenamed(PLAN_COLUMN_RENAMES).select(*SOURCE_DAY_KEY)


def get_line_sources(tables: Tables) -> DataFrame:
    """Return each receipt line's `from_warehouse`, as a single-column scan for detecting skewed join keys."""
    return tables.receipt_lines.select(F.col("warehouse_code").alias("from_warehouse"))
