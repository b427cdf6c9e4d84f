"""A stored transfer plan that is refreshed incrementally as receipts arrive."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crossdock.functions.dates import to_local_date, month_start
from crossdock.functions.quantities import sum_quantity
from crossdock.operators.documents import REQUEST_KEY
from crossdock.operators.receipts import LINE_KEY, join_receipt_lines, receipts_digest
from crossdock.plans.scope import filter_by_receipts
from crossdock.plans.transfers import PLAN_SCHEMA, get_routed_lines
from crossdock.rules import DEFAULT_RULES, Rules
from crossdock.sources.schemas import DATE
from crossdock.sources.scratch import materialize, materialize_with_summary
from crossdock.sources.sizes import broadcast_if_small, is_small
from crossdock.sources.store import AppendTable
from crossdock.sources.tables import Tables


class StoredPlan:
    """The plan as a table partitioned by business date. A *load* is the batch of receipts that arrived in one UTC month."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.table = AppendTable(
            spark,
            path,
            StructType([*PLAN_SCHEMA, StructField("load", DATE)]),
            "business_date",
        )
        self.rules = rules

    def finished_loads(self) -> dict[date, str]:
        """Map each merged load to its receipts digest at merge time. Both are recorded in the commit that wrote its rows."""
        labels = (
            commit.label.removeprefix("load-").partition("_")
            for commit in self.table.commits()
        )
        return {date.fromisoformat(load): digest for load, _, digest in labels}

    def refresh(self, tables: Tables, again: Collection[date] = ()) -> list[date]:
        """Merge new and changed loads, reprocess those listed in `again`, and return the loads that were merged.

        Loads may arrive in any order. A receipt with a null `loaded_at` is treated as loaded on its business date.
        """
        load_month = month_start(
            F.coalesce(to_local_date("loaded_at", "UTC"), "created_date")
        )
        receipts = tables.receipts.withColumn("load", load_month)
        committed_digests = self.finished_loads()
        digests = dict(receipts.groupBy("load").agg(receipts_digest()).collect())
        pending_loads = sorted(
            load
            for load, digest in digests.items()
            if committed_digests.get(load) != digest or load in again
        )
        if not pending_loads:
            return []

        # Lines have no load timestamp, so plan all pending loads in a single scan rather than one scan per load.
        plan = get_routed_lines(
            filter_by_receipts(
                tables, receipts.where(F.col("load").isin(pending_loads))
            ),
            self.rules,
        )
        affected_partitions = F.collect_set(F.struct("load", "business_date"))
        plan, affected_partitions = materialize_with_summary(
            plan.select(self.table.schema.names), affected_partitions, "load"
        )
        for load in pending_loads:
            business_dates = [
                business_date
                for partition_load, business_date in affected_partitions
                if partition_load == load
            ]
            in_load = F.col("load") == load
            self._merge(
                plan.where(in_load),
                receipts.where(in_load),
                business_dates,
                f"load-{load}_{digests[load]}",
            )
        return pending_loads

    def _merge(
        self,
        load_df: DataFrame,
        receipts: DataFrame,
        business_dates: Collection[date],
        label: str,
    ) -> None:
        """Append the rows of `load_df` whose line and destination are not yet stored in the `business_dates` partitions.

        The merge is insert-only, so a late-arriving receipt adds a file to its partition instead of rewriting it.
        """
        merge_key = [*LINE_KEY, "to_warehouse"]
        existing_df = self.table.read_days(business_dates)
        if not is_small(existing_df):
            # Only rows from this load's receipts can be duplicates, and a new load has none stored.
            existing_df = materialize(
                join_receipt_lines(
                    receipts.select("receipt_id"), existing_df, "left_semi"
                )
            )
        self.table.append(
            load_df.join(
                broadcast_if_small(existing_df.select(merge_key)),
                merge_key,
                "left_anti",
            ),
            label,
        )

    def request_totals(self) -> DataFrame:
        """Return the stored line count, total quantity, load count and latest load per business date and route."""
        return (
            self.table.read()
            .groupBy(*REQUEST_KEY)
            .agg(
                F.count("*").alias("line_count"),
                sum_quantity().alias("total_quantity"),
                F.count_distinct("load").cast("int").alias("load_count"),
                F.max("load").alias("last_load"),
            )
        )
