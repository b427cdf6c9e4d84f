"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from crossdock.functions.quantities import MEASURE_TYPE

BOOLEAN = BooleanType()
DATE = DateType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Receipts and the item reference data that determines transfer quantities.
SOURCE_SCHEMAS = {
    "receipts": build_schema(receipt_id=LONG, created_date=DATE, loaded_at=INSTANT),
    "receipt_lines": build_schema(
        receipt_id=LONG,
        line_no=INT,
        item_code=TEXT,
        quantity=MEASURE_TYPE,
        warehouse_code=TEXT,
    ),
    "item_master": build_schema(item_code=TEXT, group_id=LONG, item_pct=MEASURE_TYPE),
    "item_groups": build_schema(group_id=LONG, group_pct=MEASURE_TYPE),
    "item_units": build_schema(item_code=TEXT, unit_id=LONG, unit_type=TEXT),
    "units": build_schema(unit_id=LONG, unit_code=TEXT),
    "unit_conversions": build_schema(unit_id=LONG, base_qty=MEASURE_TYPE),
}

# Sync job configuration, run history, markers and logs.
JOB_SCHEMAS = {
    "routes": build_schema(job=TEXT, from_warehouse=TEXT, to_warehouse=TEXT),
    "sync_runs": build_schema(
        run_id=TEXT,
        job=TEXT,
        requested_at=INSTANT,
        prod_flag=BOOLEAN,
        test_flag=BOOLEAN,
        date_from=TEXT,
        date_to=TEXT,
        outcome=TEXT,
        finished_at=INSTANT,
    ),
    "sync_markers": build_schema(job=TEXT, copied_at=INSTANT, body=TEXT),
    "run_logs": build_schema(
        seq=LONG, job=TEXT, run_id=TEXT, level=TEXT, message=TEXT, ts=INSTANT
    ),
}

SCHEMAS = SOURCE_SCHEMAS | JOB_SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def check_schema(table_name: str, actual_schema: StructType) -> None:
    """Validate that `actual_schema` has every declared column and type. Column order and extra columns are ignored."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table_name]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")
