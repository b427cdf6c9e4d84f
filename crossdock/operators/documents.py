"""Build stock-transfer requests from plan rows, with one request per business date and route."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from crossdock.operators.ordered import number_rows
from crossdock.operators.receipts import LINE_KEY
from crossdock.operators.routes import ROUTE_KEY, SOURCE_DAY_KEY, attach_route
from crossdock.sources.schemas import INT, TEXT, build_schema

REQUEST_KEY = ("business_date", *ROUTE_KEY)
# Uniquely identifies a part within a source or route.
PART_KEY = ("business_date", "document_no", "part_no")
DEFAULT_COMMENT = "replenishment_sync"

# Maximum number of lines that a task nests at a time (about 6 MB of JSON).
LINES_PER_PART = 50_000

# Request and line field names required by the downstream system.
LINES = "StockTransferLines"
LINE_SCHEMA = build_schema(
    LineNum=INT,
    ItemCode=TEXT,
    Quantity=DoubleType(),
    FromWarehouseCode=TEXT,
    WarehouseCode=TEXT,
)
BODY_SCHEMA = build_schema(
    Comments=TEXT,
    FromWarehouse=TEXT,
    ToWarehouse=TEXT,
    StockTransferLines=ArrayType(LINE_SCHEMA),
)


def _case_insensitive_key(col_name: str) -> Column:
    return F.upper(F.coalesce(col_name, F.lit("")))


def order_by_receipt(plan: DataFrame) -> DataFrame:
    """Sort all rows by receipt line, then by destination."""
    return plan.orderBy(*LINE_KEY, "to_warehouse")


def order_by_item(plan: DataFrame) -> DataFrame:
    """Sort all rows case-insensitively by destination and item, breaking ties by receipt order."""
    return plan.orderBy(
        _case_insensitive_key("to_warehouse"),
        _case_insensitive_key("item_code"),
        *LINE_KEY,
        "to_warehouse",
    )


def number_lines(
    plan: DataFrame,
    keys: Sequence[str] = REQUEST_KEY,
    ties: Sequence[str] = LINE_KEY,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based `line_num` within each request, ordered case-insensitively by item, then by `ties`."""
    return number_rows(
        plan,
        keys,
        [_case_insensitive_key("item_code"), *ties],
        "line_num",
        hot_in=hot_in,
    )


def to_wire_records(plan: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `extra_cols` and the six fields that consumers read. Numbers are cast to double only at this output stage."""

    def to_double(name: str) -> Column:
        return F.zeroifnull(name).cast("double")

    return plan.select(
        *extra_cols,
        F.col("item_code").alias("ItemCode"),
        to_double("quantity").alias("Quantity"),
        F.col("from_warehouse").alias("FromWarehouseCode"),
        F.col("to_warehouse").alias("WarehouseCode"),
        to_double("received_qty").alias("ReceivedQty"),
        to_double("pct_used").alias("FactorUsed"),
    )


def nest_lines(
    plan: DataFrame,
    keys: Sequence[str],
    ties: Sequence[str] = LINE_KEY,
    max_lines: int | None = None,
    part_lines: int = LINES_PER_PART,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Number lines and nest them into a `LINES` array of length `part_size` per `keys`, `document_no` and `part_no`.

    The lines have no warehouse codes yet, so all routes from a source can reuse them; see `addressed`.

    Args:
        ties: Tiebreaker columns for lines whose item codes match case-insensitively. Defaults to receipt order.
        max_lines: Maximum lines per document, each numbered from 0. By default a request is a single document.
        part_lines: Maximum lines per part. Longer documents are split so that no row or task holds one in full.
        hot_in: DataFrame used to detect skewed keys when `plan` is expensive to compute; see `slice_hot_groups`.
    """
    if max_lines is not None and max_lines < 1:
        raise ValueError("a document needs room for at least one line")
    position = F.col("line_num")
    document_no, line_num = (
        (F.lit(0), position)
        if max_lines is None
        else (position / max_lines, position % max_lines)
    )
    line = F.struct(
        line_num.cast("int").alias("LineNum"),
        F.col("item_code").alias("ItemCode"),
        F.col("quantity").alias("Quantity"),
    )
    part_cols = (
        document_no.cast("int").alias("document_no"),
        (line_num / part_lines).cast("int").alias("part_no"),
    )
    required_cols = dict.fromkeys([*keys, *ties, "item_code"])
    numbered = number_lines(
        plan.select(*required_cols, F.col("quantity").cast("double")),
        keys,
        ties,
        hot_in,
    )
    lines = F.sort_array(F.collect_list(line)).alias(LINES)
    return numbered.groupBy(*keys, *part_cols).agg(
        lines, F.count("*").alias("part_size")
    )


def addressed(parts: DataFrame) -> DataFrame:
    """Add the row's source and destination warehouse codes to each element of `LINES`."""
    route_cols = F.col("from_warehouse").alias("FromWarehouseCode"), F.col(
        "to_warehouse"
    ).alias("WarehouseCode")

    def add_warehouse_codes(line: Column) -> Column:
        return F.struct(
            *(line[name].alias(name) for name in ("LineNum", "ItemCode", "Quantity")),
            *route_cols,
        )

    return parts.withColumn(LINES, F.transform(LINES, add_warehouse_codes))


def build_request_parts(
    plan: DataFrame, keys: Sequence[str] = REQUEST_KEY, **options
) -> DataFrame:
    """Nest plan rows that already have a route into parts with warehouse codes. `options` are passed to `nest_lines`."""
    return addressed(
        nest_lines(plan, keys, **options).select(*keys, "document_no", "part_no", LINES)
    )


def build_request_body(comment: str = DEFAULT_COMMENT) -> Column:
    """Build a `BODY_SCHEMA` struct from the route columns and `LINES`."""
    return F.struct(
        F.lit(comment).alias("Comments"),
        F.col("from_warehouse").alias("FromWarehouse"),
        F.col("to_warehouse").alias("ToWarehouse"),
        F.col(LINES),
    )


def build_requests(
    lines: DataFrame,
    routes: DataFrame,
    comment: str = DEFAULT_COMMENT,
    part_lines: int = LINES_PER_PART,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Build one row per request, with `business_date` and the `BODY_SCHEMA` fields, from each source's planned `lines`.

    Sorting and nesting are distributed across parts, but each request ends up in a single row, which must
    fit in a task's memory. The outbox avoids this limit by storing and delivering the parts instead. For `hot_in`,
    see `nest_lines`.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("part_no", LINES)))
    parts = nest_lines(lines, SOURCE_DAY_KEY, part_lines=part_lines, hot_in=hot_in)
    lines_by_source = parts.groupBy(*SOURCE_DAY_KEY).agg(
        F.flatten(sorted_parts[LINES]).alias(LINES)
    )
    requests = addressed(attach_route(lines_by_source, routes, ["business_date"]))
    return requests.select(
        "business_date", build_request_body(comment).alias("body")
    ).select("business_date", "body.*")


def requests_to_json(parts: DataFrame, comment: str = DEFAULT_COMMENT) -> DataFrame:
    """Serialize `addressed` output to the request key, `part_no` and a JSON `body` with the header and the part's lines."""
    body = F.to_json(build_request_body(comment), {"ignoreNullFields": "false"})
    return parts.select(*REQUEST_KEY, "part_no", body.alias("body"))
