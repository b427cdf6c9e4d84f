"""Filter receipts and join their lines to headers and items."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.dates import is_between
from crossdock.operators.joins import (
    LOOKUP_JOIN_TYPES,
    lookup_join,
    partial_broadcast_join,
)
from crossdock.sources.scratch import materialize_with_summary
from crossdock.sources.sizes import get_broadcast_threshold, is_small

LINE_KEY = ("receipt_id", "line_no")
_MASK_BYTES = 8


def filter_receipts_by_date(
    receipts: DataFrame,
    start_date: date | Column | None,
    end_date: date | Column | None,
) -> DataFrame:
    """Keep the headers created between `start_date` and `end_date`, inclusive. A missing bound is open-ended."""
    return receipts.where(is_between(F.col("created_date"), start_date, end_date))


def receipts_digest() -> Column:
    """Return an aggregate expression for a short digest that changes when a group gains or loses a receipt."""
    return F.concat_ws("x", F.count("*"), F.hex(F.bit_xor(F.xxhash64("receipt_id"))))


def filter_lines_by_warehouse(
    lines: DataFrame,
    warehouses: DataFrame | Sequence[str],
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Keep the lines received at `warehouses`, a list or single-column DataFrame. A receipt can span warehouses.

    If `lines` is expensive to compute, pass `hot_in` to sample for hot warehouses instead; see `lookup_join`.
    """
    if not isinstance(warehouses, DataFrame):
        return lines.where(F.col("warehouse_code").isin(list(warehouses)))
    warehouse_codes = warehouses.toDF("warehouse_code")
    hot_in = lines if hot_in is None else hot_in
    return lookup_join(
        lines,
        warehouse_codes,
        ["warehouse_code"],
        "left_semi",
        spread=LINE_KEY,
        hot_in=hot_in,
    )


def join_receipt_lines(
    receipts: DataFrame,
    lines: DataFrame,
    how: str = "inner",
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join each line to its receipt header, renaming `created_date` to `business_date`.

    Omit `loaded_at` unless it is needed. Without it many headers differ only by ID, so headers too large to broadcast
    may still fit as bitmaps (see `_build_id_bitmaps`), which avoids shuffling the lines.

    If `lines` is expensive to compute, pass `hot_in` to sample for very large receipts instead; see `lookup_join`.
    """
    headers = receipts.withColumnRenamed("created_date", "business_date")
    if how in LOOKUP_JOIN_TYPES and (bitmaps := _build_id_bitmaps(headers)) is not None:
        block, bit = _block_and_bit()
        is_in_bitmap = (block == F.col("_block")) & (
            F.col("_mask").bitwiseAND(bit) != 0
        )
        joined_df = lines.join(F.broadcast(bitmaps), is_in_bitmap, how).drop(
            "_block", "_mask", "_headers"
        )
        return joined_df.select("receipt_id", *joined_df.drop("receipt_id").columns)
    return lookup_join(
        lines,
        headers,
        ["receipt_id"],
        how,
        spread=LINE_KEY,
        hot_in=lines if hot_in is None else hot_in,
    )


def _block_and_bit() -> tuple[Column, Column]:
    return F.shiftright("receipt_id", 6), F.expr("shiftleft(1L, int(receipt_id & 63))")


def _build_id_bitmaps(headers: DataFrame) -> DataFrame | None:
    """Collapse headers that differ only by ID into one row per `_block` of 64 IDs, with one `_mask` bit per header.

    Returns None if the bitmaps are unnecessary, too large to broadcast, or would hide duplicate headers.
    """
    max_bitmaps = get_broadcast_threshold(headers) // _MASK_BYTES
    if "loaded_at" in headers.columns or max_bitmaps <= 0 or is_small(headers):
        return None
    block, bit = _block_and_bit()
    grouped_headers = headers.dropna(subset="receipt_id").groupBy(
        block.alias("_block"), *headers.drop("receipt_id").columns
    )
    bitmaps = grouped_headers.agg(
        F.bit_or(bit).alias("_mask"), F.count("*").alias("_headers")
    )
    counts = F.struct(
        F.count("*"), F.count_if(F.col("_headers") > F.bit_count("_mask"))
    )
    bitmaps, (bitmap_count, duplicate_count) = materialize_with_summary(bitmaps, counts)
    return (
        bitmaps
        if not duplicate_count and bitmap_count <= max_bitmaps and is_small(bitmaps)
        else None
    )


def join_items(
    lines: DataFrame,
    items: DataFrame,
    how: str = "inner",
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join each line to its item on an exact `item_code` match. Null codes never match.

    If `lines` is expensive to compute, pass `hot_in` to sample for frequent items instead; see `lookup_join`.
    """
    hot_in = lines if hot_in is None else hot_in
    return partial_broadcast_join(
        lines, items, "item_code", how, spread=LINE_KEY, hot_in=hot_in
    )
