"""Streaming jobs that build transfer plans from receipts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crossdock.functions.dates import (
    BUSINESS_TIMEZONE,
    timestamp_at_local_hour,
    to_local_date,
)
from crossdock.functions.quantities import (
    MEASURE_TYPE,
    QUANTITY_TOTAL_TYPE,
    sum_quantity,
)
from crossdock.operators.documents import REQUEST_KEY, nest_lines
from crossdock.operators.receipts import LINE_KEY, join_receipt_lines
from crossdock.operators.routes import SOURCE_DAY_KEY, attach_route
from crossdock.plans.items import build_item_terms
from crossdock.plans.scope import filter_by_receipts, prune_headers_for_lines
from crossdock.plans.transfers import (
    PLAN_SCHEMA,
    get_line_source_days,
    planned_lines,
    compute_receipt_totals,
    build_transfer_plan,
)
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.schemas import (
    DATE,
    INSTANT,
    INT,
    LONG,
    SCHEMAS,
    TEXT,
    build_schema,
)
from crossdock.sources.scratch import materialize
from crossdock.sources.store import AppendTable, SnapshotTable, PartitionedTable
from crossdock.sources.tables import Tables
from crossdock.streaming.job import StreamJob
from crossdock.sync.outbox import Outbox

# Cutoff for a business date, as a local hour on the following day.
CLOSING_HOUR = 4


class PlanningJob(StreamJob):
    """Base class for jobs that plan each batch against static `tables`. Item terms are computed once, on creation."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Tables,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, path)
        self.tables = tables
        self.rules = rules
        self.terms = materialize(build_item_terms(tables, rules))

    def plan(self, receipts_df: DataFrame) -> DataFrame:
        return build_transfer_plan(
            filter_by_receipts(self.tables, receipts_df), self.rules, self.terms
        )


class LivePlan(PlanningJob):
    """Builds the transfer plan for a stream of receipt lines and appends its rows to a table exactly once."""

    inputs = ("receipt_lines",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Tables,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, path, tables, rules)
        self.rows = AppendTable(spark, f"{path}/plan", PLAN_SCHEMA)

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        if not self.rows.has(label):
            tables = self.tables.replace(
                receipts=prune_headers_for_lines(self.tables.receipts, batch_df),
                receipt_lines=batch_df,
            )
            self.rows.append(build_transfer_plan(tables, self.rules, self.terms), label)

    def result(self) -> DataFrame:
        return self.rows.read()


class LiveTotals(PlanningJob):
    """Maintains running totals per request from a header stream. Late receipts update their original business date."""

    inputs = ("receipts",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Tables,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, path, tables, rules)
        schema = build_schema(
            business_date=DATE,
            from_warehouse=TEXT,
            to_warehouse=TEXT,
            receipt_count=LONG,
            line_count=LONG,
            total_quantity=QUANTITY_TOTAL_TYPE,
            last_loaded_at=INSTANT,
        )
        self.totals = PartitionedTable(spark, f"{path}/totals", schema, "business_date")

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        if self.totals.has(label):
            return
        receipt_totals_df = compute_receipt_totals(
            filter_by_receipts(self.tables, batch_df), self.rules, self.terms
        )
        # Each header arrives once and joins to all its lines, so distinct receipt counts are additive across batches.
        batch_totals_df = receipt_totals_df.groupBy(*SOURCE_DAY_KEY).agg(
            F.count_distinct("receipt_id").alias("receipt_count"),
            F.sum("lines").alias("line_count"),
            sum_quantity().alias("total_quantity"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        self.totals.discard_superseded()
        self.totals.merge(
            attach_route(batch_totals_df, self.tables.routes), _merge_totals, label
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _merge_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    combined_df = stored.unionByName(added)
    return combined_df.groupBy(*REQUEST_KEY).agg(
        F.sum("receipt_count").alias("receipt_count"),
        F.sum("line_count").alias("line_count"),
        sum_quantity("total_quantity").alias("total_quantity"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


class DayCloser(PlanningJob):
    """Creates a business date's requests once the header stream, ordered by `loaded_at`, passes that date's cutoff.

    Requests are immutable. If a receipt is loaded after the cutoff, or reaches the job after its date was closed,
    its plan rows are written to a separate table of late rows instead.
    """

    inputs = ("receipts",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Tables,
        rules: Rules = DEFAULT_RULES,
        zone: str = BUSINESS_TIMEZONE,
    ) -> None:
        super().__init__(spark, path, tables, rules)
        self.zone = zone
        self.outbox = Outbox(spark, f"{path}/outbox")
        self.late_rows = AppendTable(spark, f"{path}/late", PLAN_SCHEMA)
        self.waiting = SnapshotTable(spark, f"{path}/waiting", SCHEMAS["receipts"])

    def closed_through(self) -> date | None:
        """Return the latest closed date. The commit that writes a date's requests also marks it as closed."""
        date_strings = (
            commit.label.removeprefix("through-")
            for commit in self.outbox.table.commits()
        )
        return max(map(date.fromisoformat, date_strings), default=None)

    def _is_open(self) -> Column:
        last_closed_date = self.closed_through()
        return (
            F.col("created_date") > last_closed_date
            if last_closed_date
            else F.lit(True)
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        if self.waiting.has(label):
            return
        load_date = to_local_date("loaded_at", self.zone)
        is_before_cutoff = F.col("loaded_at") < timestamp_at_local_hour(
            load_date, CLOSING_HOUR, self.zone
        )
        closed_date_at_load = F.date_sub(
            load_date, F.when(is_before_cutoff, 2).otherwise(1)
        )
        is_late = (F.col("created_date") <= closed_date_at_load) | ~self._is_open()

        if not self.late_rows.has(label):
            self.late_rows.append(self.plan(batch_df.where(is_late)), label)
        pending_df = (
            self.waiting.read()
            .where(self._is_open())
            .unionByName(batch_df.where(~is_late))
        )
        self._close(pending_df, batch_df.agg(F.max(closed_date_at_load)).first()[0])
        self.waiting.discard_superseded()
        self.waiting.replace(pending_df.where(self._is_open()), label)

    def finish(self) -> None:
        """Close all remaining open dates once the input has ended."""
        pending_df = self.waiting.read().where(self._is_open())
        self._close(pending_df, pending_df.agg(F.max("created_date")).first()[0])

    def _close(self, pending_df: DataFrame, through_date: date | None) -> None:
        if through_date and through_date > (self.closed_through() or date.min):
            label = f"through-{through_date}"
            tables = filter_by_receipts(
                self.tables, pending_df.where(F.col("created_date") <= through_date)
            )
            lines_df = planned_lines(tables, self.rules, self.terms)
            nested_df = nest_lines(
                lines_df, SOURCE_DAY_KEY, hot_in=get_line_source_days(tables)
            )
            self.outbox.write_for_routes(
                nested_df.withColumn("run_id", F.lit(label)), tables.routes, label=label
            )

    def result(self) -> DataFrame:
        """Return requested and late line counts and quantities per business date and route."""
        late_totals = self.late_rows.read().groupBy(*REQUEST_KEY)
        late_totals = late_totals.agg(
            F.count("*").alias("late_lines"), sum_quantity().alias("late_quantity")
        )
        request_totals = self.outbox.summaries().select(
            *REQUEST_KEY, "line_count", "total_quantity"
        )
        return request_totals.join(late_totals, list(REQUEST_KEY), "full").fillna(0)


class ReceiptMatcher(StreamJob):
    """Joins receipt headers and lines that arrive on separate streams, in either order and with unbounded delay.

    Without a watermark, Spark's stream-stream join would keep every line in state indefinitely. This job stores only
    header dates and unmatched lines, in tables with `num_partitions` partitions assigned by ranges of `ids_per_range`
    receipt IDs. Neither setting may change across restarts. IDs increase over time, so a batch reads few partitions
    and skips old orphan lines.
    """

    inputs = ("receipts", "receipt_lines")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids_per_range: int = 1 << 14,
        num_partitions: int = 1024,
    ) -> None:
        super().__init__(spark, path)
        self.part = F.pmod(
            F.call_function("div", "receipt_id", F.lit(ids_per_range)),
            F.lit(num_partitions),
        )
        matched_schema = build_schema(
            receipt_id=LONG,
            line_no=INT,
            business_date=DATE,
            item_code=TEXT,
            quantity=MEASURE_TYPE,
            warehouse_code=TEXT,
        )
        header_schema = build_schema(receipt_id=LONG, created_date=DATE, part=LONG)
        pending_schema = StructType(
            [*SCHEMAS["receipt_lines"], StructField("part", LONG)]
        )
        self.headers = PartitionedTable(spark, f"{path}/headers", header_schema, "part")
        self.matched = AppendTable(spark, f"{path}/matched", matched_schema)
        self.waiting = PartitionedTable(
            spark, f"{path}/waiting", pending_schema, "part"
        )
        self.orphans = SnapshotTable(spark, f"{path}/orphans", SCHEMAS["receipt_lines"])

    def prepare(self, *streams: DataFrame) -> DataFrame:
        headers_df, lines_df = streams
        return headers_df.unionByName(lines_df, allowMissingColumns=True).withColumn(
            "part", self.part
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        if self.waiting.has(label):
            return
        is_line = F.col("line_no").isNotNull()
        new_headers_df = batch_df.where(~is_line)
        new_lines_df = batch_df.where(is_line).select(self.waiting.schema.names)
        partition_aggs = (
            F.collect_set(F.when(condition, F.col("part")))
            for condition in (~is_line, is_line)
        )
        header_partitions, line_partitions = batch_df.agg(*partition_aggs).first()
        if not self.headers.has(label):
            self.headers.discard_superseded()
            self.headers.update(new_headers_df, label)

        # Pending lines were already checked against all earlier headers, so only new lines join to the stored ones.
        joined_pending_df = _left_join_headers(
            self.waiting.read(header_partitions), new_headers_df
        )
        joined_new_df = _left_join_headers(
            new_lines_df,
            prune_headers_for_lines(self.headers.read(line_partitions), new_lines_df),
        )
        lines_df = materialize(
            joined_pending_df.unionByName(joined_new_df), "has_header"
        )
        if not self.matched.has(label):
            self.matched.append(lines_df.where("has_header"), label)
        self.waiting.discard_superseded()
        self.waiting.update(
            lines_df.where("NOT has_header"), label, replacing=header_partitions
        )

    def finish(self) -> None:
        """Write the remaining unmatched lines to the orphans table once the input has ended."""
        self.orphans.replace(self.waiting.read())

    def result(self) -> DataFrame:
        """Return each line with its `status`: `matched`, with the header's date, or `orphan`."""
        lines_df = self.matched.read().unionByName(
            self.orphans.read(), allowMissingColumns=True
        )
        status = (
            F.when(F.col("business_date").isNull(), "orphan")
            .otherwise("matched")
            .alias("status")
        )
        return lines_df.select(
            *LINE_KEY,
            status,
            "business_date",
            "item_code",
            "quantity",
            "warehouse_code",
        )


def _left_join_headers(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    header_lookup_df = headers_df.select(
        "receipt_id", "created_date", F.lit(True).alias("has_header")
    )
    return join_receipt_lines(header_lookup_df, lines_df, "left").fillna(
        False, "has_header"
    )
