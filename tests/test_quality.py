"""Edge case tests for the data quality checks and the route network."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from crossdock.definitions import load_sql_definition
from crossdock.plans.network import find_reachable_warehouses
from crossdock.quality.duplicates import find_duplicate_receipts
from crossdock.quality.queries import unknown_item_matches
from tests.support import assert_matches_sql, frame, collect_sorted_rows, write_tables


@pytest.mark.parametrize("every_hash_collides", [False, True])
def test_duplicate_receipts_require_same_multiset_of_lines(spark, every_hash_collides):
    apple = ("apple", 1, "999")
    pear = ("pear", 1, "999")
    null_line = (None, None, None)
    lines_by_receipt = {
        1: [apple, apple, pear],
        2: [apple, pear, pear],
        3: [pear, apple, apple],
        4: [pear, pear, apple],
        5: [apple, pear, apple],
        6: [apple, null_line],
        7: [apple, ("", 0, "")],
        8: [null_line, apple],
        9: [apple],
        10: [apple],
        11: [apple, null_line],
        12: [apple, null_line],
    }
    headers = [
        (n, "2024-01-16" if n == 11 else "2024-01-15", "2024-01-16")
        for n in lines_by_receipt
        if n != 12
    ]
    lines = [
        (n, line_no, *line)
        for n, receipt_lines in lines_by_receipt.items()
        for line_no, line in enumerate(receipt_lines)
    ]
    line_hash = F.lit(0).cast("long") if every_hash_collides else None
    duplicates_df = find_duplicate_receipts(
        frame(spark, "receipts", headers),
        frame(spark, "receipt_lines", lines),
        line_hash,
    )
    assert collect_sorted_rows(
        duplicates_df, "receipt_id", "original_id", "line_count"
    ) == [(3, 1, 3), (4, 2, 3), (5, 1, 3), (8, 6, 2)]


def test_fuzzy_matches_equal_brute_force_on_all_short_codes(spark, tmp_path):
    codes = [
        "".join(chars)
        for length in range(5)
        for chars in product("sSß😀 ", repeat=length)
    ]
    data_dir = write_tables(
        tmp_path,
        item_master=[(code, None, None) for code in codes[3::23]],
        receipt_lines=[(1, n, code, 1, "999") for n, code in enumerate(codes)],
    )
    assert (
        assert_matches_sql(
            unknown_item_matches(spark, data_dir),
            load_sql_definition("unknown_item_matches"),
            data_dir,
        )
        > 700
    )


def test_reachability_traverses_entire_long_cycle(spark):
    size = 37
    routes_df = frame(
        spark,
        "routes",
        [(f"job {n}", str(n), str((n + 1) % size)) for n in range(size)],
    )
    expected = [
        (str(src), str(dst), (dst - src - 1) % size + 1, True)
        for src in range(size)
        for dst in range(size)
    ]
    assert collect_sorted_rows(find_reachable_warehouses(routes_df)) == sorted(expected)
