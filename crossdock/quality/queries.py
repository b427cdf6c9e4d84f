"""Entry points for running data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crossdock.quality.duplicates import find_duplicate_receipts
from crossdock.quality.items import suggest_item_codes, find_pack_size_issues
from crossdock.quality.lines import (
    classify_line_dispositions,
    find_overcommitments,
    find_quantity_outliers,
)
from crossdock.sources.tables import read_tables


def line_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each receipt line is transferred and, if not, which rule dropped it."""
    return classify_line_dispositions(read_tables(spark, data_dir))


def overcommitted_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a warehouse is planned to transfer more of an item than it received."""
    return find_overcommitments(read_tables(spark, data_dir))


def unusual_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier quantities far enough above the item's median to inflate a transfer."""
    return find_quantity_outliers(read_tables(spark, data_dir).receipt_lines)


def pack_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items whose unit data makes their pack sizes unreliable, with the reason."""
    return find_pack_size_issues(read_tables(spark, data_dir))


def unknown_item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely match for each item code that the plan drops as unknown."""
    tables = read_tables(spark, data_dir)
    return suggest_item_codes(tables.receipt_lines, tables.item_master)


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts whose lines exactly duplicate an earlier receipt from the same day."""
    tables = read_tables(spark, data_dir)
    return find_duplicate_receipts(tables.receipts, tables.receipt_lines)
