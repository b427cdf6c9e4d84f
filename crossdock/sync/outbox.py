"""The outbox stores every created request as JSON Lines, partitioned by business date.

Each record holds a request's key and its `body`. A request with more than `LINES_PER_PART` lines is split
into several records (`part_no` 0, 1, ...), which are reassembled into one body on delivery.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from crossdock.functions.quantities import (
    QUANTITY_TYPE,
    QUANTITY_TOTAL_TYPE,
    sum_quantity,
)
from crossdock.operators.documents import (
    BODY_SCHEMA,
    DEFAULT_COMMENT,
    LINES,
    PART_KEY,
    REQUEST_KEY,
    addressed,
    build_request_body,
)
from crossdock.operators.routes import attach_route
from crossdock.sources.schemas import DATE, INT, LONG, TEXT, build_schema
from crossdock.sources.sizes import is_small
from crossdock.sources.store import INDEX, AppendTable, Commit

DOCUMENT_KEY = (*REQUEST_KEY, "run_id", "document_no")
# One row per date and route planned by a run, with that date's `receipts` digest and the line count (possibly zero).
KEY_SCHEMA = build_schema(
    business_date=DATE,
    from_warehouse=TEXT,
    to_warehouse=TEXT,
    run_id=TEXT,
    receipts=TEXT,
    line_count=LONG,
)


def _build_record_schema(body_type: DataType) -> StructType:
    return build_schema(
        business_date=DATE,
        from_warehouse=TEXT,
        to_warehouse=TEXT,
        run_id=TEXT,
        document_no=INT,
        part_no=INT,
        body=body_type,
    )


def sum_line_quantities(lines: Column) -> Column:
    """Sum `Quantity` over an array of request lines. Quantities are whole numbers, so the cast is lossless."""
    zero = F.lit(0).cast(QUANTITY_TOTAL_TYPE)
    return F.aggregate(
        lines["Quantity"],
        zero,
        lambda total, quantity: total + quantity.cast("long").cast(QUANTITY_TYPE),
    )


class Outbox:
    """An append-only store of requests. Disabling compression makes the files about ten times larger."""

    def __init__(
        self, spark: SparkSession, path: str, compression: str | None = "gzip"
    ) -> None:
        self.table = AppendTable(
            spark,
            path,
            _build_record_schema(BODY_SCHEMA),
            split_by="business_date",
            file_format="json",
            gather_by=("business_date", "part_no"),
            compression=compression,
        )

    def write_requests(
        self,
        parts: DataFrame,
        comment: str = DEFAULT_COMMENT,
        label: str = "requests",
        keys: DataFrame | None = None,
        expand: Callable[[DataFrame], DataFrame] | None = None,
        gather: bool = True,
    ) -> Commit:
        """Atomically append rows from `build_request_parts`, each with the `run_id` of the run that creates it.

        `keys` (rows of `KEY_SCHEMA`) is stored as an index so that `keys()` does not have to scan the requests. Parts
        are shuffled by date before writing. To reduce the shuffle size, pass the output of `nest_lines` and let `expand`
        complete it afterwards. Set `gather=False` to skip the shuffle if the parts are already range-partitioned by date.
        """

        def build_records(df: DataFrame) -> DataFrame:
            return (expand(df) if expand else df).withColumn(
                "body", build_request_body(comment)
            )

        index = None if keys is None else keys.select(KEY_SCHEMA.names)
        return self.table.append(parts, label, index, build_records, gather)

    def write_for_routes(
        self, parts: DataFrame, routes: DataFrame, **options
    ) -> Commit:
        """Append each source's nested `parts` once per outbound route. `options` are passed to `write_requests`."""

        def join_routes(df: DataFrame) -> DataFrame:
            return attach_route(df, routes, PART_KEY)

        if is_small(routes):
            return self.write_requests(
                parts, expand=lambda df: addressed(join_routes(df)), **options
            )
        return self.write_requests(join_routes(parts), expand=addressed, **options)

    def keys(self, commits: Sequence[Commit]) -> DataFrame:
        """Return a `KEY_SCHEMA` row for each date and route processed in `commits`."""
        indexed_commits = [commit for commit in commits if commit.folder.has(INDEX)]
        keys = self.table.read_index(indexed_commits, KEY_SCHEMA)
        if unindexed_commits := [
            commit for commit in commits if commit not in indexed_commits
        ]:
            line_counts = (
                self.summaries(unindexed_commits)
                .groupBy(*REQUEST_KEY, "run_id")
                .agg(F.sum("line_count").alias("line_count"))
            )
            keys = keys.unionByName(line_counts, allowMissingColumns=True)
        return keys

    def lines(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return one row per stored request line, with the values read from its JSON body."""
        lines = self.table.read(commits).select(
            "run_id", "document_no", "business_date", F.inline(f"body.{LINES}")
        )
        return lines.select(
            "run_id",
            "document_no",
            "business_date",
            F.col("FromWarehouseCode").alias("from_warehouse"),
            F.col("WarehouseCode").alias("to_warehouse"),
            F.col("LineNum").alias("line_num"),
            F.col("ItemCode").alias("item_code"),
            F.col("Quantity").alias("quantity"),
        )

    def summaries(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return the `line_count`, `total_quantity`, `first_item` and `last_item` of each stored document."""
        lines = F.col("body")[LINES]
        parts = self.table.read(commits).withColumns(
            {
                "line_count": F.size(lines["Quantity"]),
                "quantity": sum_line_quantities(lines),
                "first_item": F.element_at(lines["ItemCode"], 1),
                "last_item": F.element_at(lines["ItemCode"], -1),
            }
        )
        return parts.groupBy(*DOCUMENT_KEY).agg(
            F.sum("line_count").alias("line_count"),
            sum_quantity().alias("total_quantity"),
            F.min_by("first_item", "part_no").alias("first_item"),
            F.max_by("last_item", "part_no").alias("last_item"),
        )

    def texts(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return one row per stored part: `request_id`, date, route, `part_no` and `body` as a raw JSON string.

        `request_id` is `<date>/<from>/<to>/<run>/<document>/<commit number>`, URL-encoded to ASCII. The commit number
        keeps it unique even if a caller reuses a run ID.
        """
        return self._identified(commits, TEXT)

    def part_sizes(self) -> DataFrame:
        """Return the same rows as `texts`, with each part's `line_count` and `quantity` instead of its body."""
        lines = F.col("body")[LINES]
        size_columns = {
            "line_count": F.size(lines["Quantity"]),
            "quantity": sum_line_quantities(lines),
        }
        return (
            self._identified(None, BODY_SCHEMA).withColumns(size_columns).drop("body")
        )

    def _identified(
        self, commits: Sequence[Commit] | None, body_type: DataType
    ) -> DataFrame:
        records = self.table.read(
            commits, _build_record_schema(body_type).add("commit", TEXT)
        )
        encoded_key = (
            F.url_encode(F.col(name).cast("string")) for name in DOCUMENT_KEY
        )
        request_id = F.concat_ws(
            "/", *encoded_key, F.substring_index("commit", "-", 1).cast(INT)
        )
        return records.select(
            request_id.alias("request_id"), *REQUEST_KEY, "part_no", "body"
        )
