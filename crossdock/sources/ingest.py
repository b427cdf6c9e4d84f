"""Source table ingestion, with quarantine for rows that fail referential integrity checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crossdock.operators.joins import lookup_join
from crossdock.sources.schemas import SOURCE_SCHEMAS, TEXT
from crossdock.sources.store import SnapshotTable
from crossdock.sources.tables import Tables
from crossdock.sources.threads import parallel_map

OK = "ok"

# Foreign key checks per table, in order of precedence: (failure status, column, referenced table).
# If the referenced table is None, the column only has to be non-null.
CHECKS = {
    "receipt_lines": [
        ("no_header", "receipt_id", "receipts"),
        ("no_item", "item_code", "item_master"),
        ("no_warehouse", "warehouse_code", None),
    ],
    "item_master": [("no_group", "group_id", "item_groups")],
    "item_units": [
        ("no_item", "item_code", "item_master"),
        ("no_unit", "unit_id", "units"),
    ],
    "unit_conversions": [("no_unit", "unit_id", "units")],
}


def add_validation_status(tables: Tables, table_name: str) -> DataFrame:
    """Add a `status` column to a table, holding the first check that each row fails, or `ok`."""
    source_df = df = tables[table_name]
    failure_exprs = []
    for status, column, ref_table in CHECKS.get(table_name, []):
        check_col = column
        if ref_table:
            check_col = f"in_{ref_table}"
            ref_keys = tables[ref_table].select(column, F.lit(True).alias(check_col))
            df = lookup_join(df, ref_keys, [column], "left", hot_in=source_df)
        failure_exprs.append(F.when(F.col(check_col).isNull(), status))
    return df.select(
        *source_df.columns, F.coalesce(*failure_exprs, F.lit(OK)).alias("status")
    )


class SourceStore:
    """Ingested tables, partitioned by status. `status=ok` holds the valid rows; other partitions are the quarantine."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._stored = {}
        for name, schema in SOURCE_SCHEMAS.items():
            schema_with_status = StructType([*schema, StructField("status", TEXT)])
            # Skip the shuffle: status has low cardinality, so few files are written, and the lines keep their id order.
            self._stored[name] = SnapshotTable(
                spark, f"{path}/{name}", schema_with_status, "status", gather_by=()
            )

    def ingest(self, tables: Tables) -> None:
        """Overwrite the stored tables. All inputs are opened first, so a schema mismatch fails before any write."""
        validated = {name: add_validation_status(tables, name) for name in self._stored}
        parallel_map(
            self.spark,
            lambda name: self._stored[name].replace(validated[name]),
            validated,
        )

    def tables(self) -> Tables:
        """Return the valid rows of each table, as input for planning."""
        if missing := [
            name for name, table in self._stored.items() if not table.commits()
        ]:
            raise FileNotFoundError(f"not ingested yet: {', '.join(missing)}")
        return Tables(
            lambda name: self._stored[name]
            .read()
            .where(F.col("status") == OK)
            .drop("status")
        )

    def quarantine(self, table_name: str) -> DataFrame:
        """Return a table's quarantined rows with their `status`."""
        return self._stored[table_name].read().where(F.col("status") != OK)

    def row_counts(self) -> DataFrame:
        """Return the `row_count` per `table_name` and `status`."""
        status_dfs = [
            table.read().select(F.lit(name).alias("table_name"), "status")
            for name, table in self._stored.items()
        ]
        return (
            reduce(DataFrame.union, status_dfs)
            .groupBy("table_name", "status")
            .agg(F.count("*").alias("row_count"))
        )
