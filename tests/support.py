"""Helpers for building small input tables and comparing results with their SQL definitions."""

import io
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossdock.sources.schemas import SCHEMAS

# Disable auto-broadcast and partition coalescing so that small test inputs exercise the large-input code paths.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_checks_in_parallel(
    check: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run `check` for each name in a thread pool and return the futures by name.

    Small queries spend most of their time in planning, which is slow on a single thread.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(text: str) -> date:
    return date.fromisoformat(text)


def _coerce_value(value: object, arrow_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return utc(value)
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return day(value)
    return value


def _build_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    records = [
        {
            f.name: _coerce_value(value, f.type)
            for f, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, where `schema` is an input table name or a DDL string.

    Decimals, dates and UTC timestamps may be given as strings.
    """
    spark_schema = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(_build_arrow_table(spark_schema, rows), spark_schema)


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.pop(table_name, []),
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating paths or pushed filters."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


def read_all_files(directory: Path | str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> int:
    """Assert that `result` matches `sql` in columns, types and rows, ignoring row order. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        connection.register(
            "actual", result if isinstance(result, pa.Table) else result.toArrow()
        )
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual, expected = (
            connection.sql(f"FROM {name}") for name in ("actual", "expected")
        )
        assert (
            actual.columns == expected.columns
        ), f"{actual.columns} are not {expected.columns}"
        assert (
            actual.types == expected.types
        ), f"{actual.types} are not {expected.types}"

        columns = ", ".join(
            f'round("{name}", 10)' if str(column_type) == "DOUBLE" else f'"{name}"'
            for name, column_type in zip(expected.columns, expected.types)
        )
        unexpected, missing = (
            connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} ORDER BY ALL"
            )
            .limit(5)
            .fetchall()
            for left, right in (("actual", "expected"), ("expected", "actual"))
        )
        assert (
            not unexpected and not missing
        ), f"unexpected rows: {unexpected}\nmissing rows: {missing}"
        return len(expected)
