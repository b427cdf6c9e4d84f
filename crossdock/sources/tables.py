"""Access to the input tables as a collection of named DataFrames."""

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from crossdock.sources.schemas import SCHEMAS, SOURCE_SCHEMAS, check_schema
from crossdock.sources.threads import parallel_map

PLAN_INPUTS = (*SOURCE_SCHEMAS, "routes")


class Tables:
    """The input tables by name. Tables are loaded lazily, so a job requires only those it reads."""

    receipts: DataFrame
    receipt_lines: DataFrame
    item_master: DataFrame
    item_groups: DataFrame
    item_units: DataFrame
    units: DataFrame
    unit_conversions: DataFrame
    routes: DataFrame
    sync_runs: DataFrame
    sync_markers: DataFrame
    run_logs: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **tables: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden, for example with a streaming micro-batch."""
        if unknown_names := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown_names)}")
        return Tables(lambda name: tables[name] if name in tables else self[name])


def read_tables(
    spark: SparkSession, data_dir: str, *, verify: Collection[str] = ()
) -> Tables:
    """Read tables from `<data_dir>/<table>.parquet`, resolving columns by name.

    A missing column would silently produce wrong results, so each table is validated against its declared schema
    when it is loaded. The tables in `verify` are loaded eagerly and in parallel, which is faster and lets a job fail
    before it has any side effects.
    """

    def read_and_validate(name: str) -> DataFrame:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        check_schema(name, df.schema)
        return df.selectExpr(*SCHEMAS[name].names)

    tables = Tables(read_and_validate)
    parallel_map(spark, tables.__getitem__, verify)
    return tables
