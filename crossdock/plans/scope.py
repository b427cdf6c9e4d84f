"""Filters that prune the receipt tables to the rows needed by a single run or batch.

Lines have no date column, so filtering only the headers would still scan and shuffle the full line history.
Receipt ids increase over time, however, so an id range predicate can be pushed down to skip files and row groups
or use a database index. The predicate only removes rows that the join would drop anyway.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.operators.receipts import join_receipt_lines, filter_receipts_by_date
from crossdock.sources.scratch import materialize, materialize_with_summary
from crossdock.sources.sizes import is_small
from crossdock.sources.tables import Tables


def filter_by_date_range(
    tables: Tables, first_day: date | None, last_day: date | None
) -> Tables:
    """Restrict the tables to receipts created from `first_day` to `last_day`. A bound of None is open-ended."""
    if first_day is None and last_day is None:
        return tables
    return filter_by_receipts(
        tables, filter_receipts_by_date(tables.receipts, first_day, last_day)
    )


def filter_by_receipts(tables: Tables, receipts: DataFrame) -> Tables:
    """Restrict the tables to `receipts`. Once materialized, the receipts are broadcast if small enough."""
    lines = tables.receipt_lines
    if not is_small(lines):
        receipts, (min_id, max_id) = materialize_with_summary(
            receipts, _receipt_id_range()
        )
        lines = lines.where(F.col("receipt_id").between(min_id, max_id))
    return tables.replace(receipts=receipts, receipt_lines=lines)


def prune_to_receipt_superset(tables: Tables, required_receipts: DataFrame) -> Tables:
    """Prune the tables to a superset of `required_receipts`, whose ids need not be contiguous.

    Small inputs are returned unchanged, because planning them in full is cheaper than pruning.
    """
    if is_small(tables.receipt_lines):
        return tables
    receipt_ids = materialize(required_receipts.select("receipt_id").distinct())
    lines = materialize(
        join_receipt_lines(receipt_ids, tables.receipt_lines, "left_semi")
    )
    receipts = materialize(tables.receipts.join(receipt_ids, "receipt_id", "left_semi"))
    return tables.replace(receipts=receipts, receipt_lines=lines)


def prune_headers_for_lines(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter `receipts` to the receipt id range of `lines`. Small inputs are returned unchanged."""
    if is_small(receipts):
        return receipts
    return receipts.where(
        F.col("receipt_id").between(*lines.agg(_receipt_id_range()).first()[0])
    )


def _receipt_id_range() -> Column:
    return F.struct(F.min("receipt_id"), F.max("receipt_id"))
