"""Test the allocation and pack rules against hand-calculated cases and exact rational arithmetic."""

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crossdock.functions.quantities import (
    apply_percentage,
    round_to_packs,
    compute_allocated_units,
)
from crossdock.operators.allocation import normalize_measures
from crossdock.operators.routes import create_single_route
from crossdock.plans.queries import item_pack_sizes, plan_transfers
from crossdock.rules import Rules
from tests.support import day, frame, collect_sorted_rows, write_tables

# quantity, item percentage, group percentage, inner size, outer size, planned quantity (None: no transfer)
CASES = {
    "item percentage wins": (100, 25, 10, None, None, 25),
    "null falls back to the group": (100, None, 10, None, None, 10),
    "zero falls back": (100, 0, 10, None, None, 10),
    "negative falls back": (100, -5, 10, None, None, 10),
    "no percentage": (100, None, None, None, None, None),
    "two negatives make no transfer": (-100, None, -10, None, None, None),
    "null quantity": (None, 25, 10, 6, 24, None),
    "negative receipt": (-40, 25, 10, 6, 24, None),
    "an inner pack rules out the outer": (100, 25, 10, 6, 24, 30),
    "an exact multiple stays": (96, 25, 10, 6, 24, 24),
    "exactly 70 percent is not promoted": (100, 7, 10, 1, 10, 7),
    "the ceiling comes before the threshold": (100, "7.01", 10, 1, 10, 10),
    "exactly one outer pack": (100, 10, 10, 1, 10, 10),
    "the threshold is on the total": (101, 10, 10, 1, 10, 20),
    "a transfer can exceed the receipt": (2, 10, 10, 12, 48, 12),
    "no cap at 100 percent": (10, 150, 10, None, None, 15),
    "an inner size of zero allows promotion": (100, 8, 10, 0, 10, 10),
    "negative sizes count as 1": (100, 8, 10, -3, -3, 8),
    "sizes are truncated": (100, 7, 10, "6.9", 24, 12),
    "allocations are truncated": ("2.000001", 50, 10, None, None, 1),
    "vanishes at six places": ("0.000001", 1, 10, None, None, None),
    "a percentage with all its digits": ("0.000001", 10**12, 10, None, None, 10_000),
    "and with a fraction": (
        "0.0001",
        "1000000000000.999999",
        10,
        None,
        None,
        1_000_000,
    ),
    "beyond 64-bit millionths": (
        "9999999999998.000001",
        100,
        10,
        None,
        None,
        9_999_999_999_999,
    ),
}
EXPECTED_QUANTITIES = {name: case[-1] for name, case in CASES.items() if case[-1]}


def write_case_tables(data_dir, cases):
    """Write source tables with one item, one group and two units per case, using the case name as the item code."""
    indexed_cases = [
        (n, name, *case[:5]) for n, (name, case) in enumerate(cases.items())
    ]
    return write_tables(
        data_dir,
        receipts=[(1, "2024-01-15", "2024-01-15T10:00")],
        receipt_lines=[
            (1, n, name, quantity, "999") for n, name, quantity, *_ in indexed_cases
        ],
        item_master=[(name, n, item_pct) for n, name, _, item_pct, *_ in indexed_cases],
        item_groups=[(n, group_pct) for n, _, _, _, group_pct, *_ in indexed_cases],
        item_units=[
            (name, 2 * n + is_outer, "P")
            for n, name, *_ in indexed_cases
            for is_outer in (0, 1)
        ],
        units=[
            (2 * n + is_outer, "IY"[is_outer])
            for n, *_ in indexed_cases
            for is_outer in (0, 1)
        ],
        unit_conversions=[
            (2 * case[0] + is_outer, case[5 + is_outer])
            for case in indexed_cases
            for is_outer in (0, 1)
        ],
        routes=[("job", "999", "221")],
    )


@pytest.mark.parametrize(
    ("rules", "differences"),
    [
        (Rules(), {}),
        (Rules(zero_override="exclude"), {"zero falls back": None}),
        (
            Rules(rounding="half_up"),
            {
                "sizes are truncated": 7,
                "allocations are truncated": 2,
                "and with a fraction": 1_000_001,
            },
        ),
        (
            Rules(outer_threshold=Decimal("0.69")),
            {"exactly 70 percent is not promoted": 10},
        ),
    ],
)
def test_planned_quantities_match_hand_calculated_cases(
    spark, tmp_path, rules, differences
):
    plan_df = plan_transfers(spark, write_case_tables(tmp_path, CASES), rules=rules)
    expected = {
        name: quantity
        for name, quantity in (EXPECTED_QUANTITIES | differences).items()
        if quantity
    }
    assert dict(collect_sorted_rows(plan_df, "item_code", "quantity")) == expected


@pytest.mark.parametrize(
    "case", [("9000000000000", 150, 10, None, None), (1, 10, 10, "3000000000", None)]
)
def test_overflow_fails_the_job(spark, tmp_path, case):
    with pytest.raises(PySparkException, match="OVERFLOW|OUT_OF_RANGE"):
        plan_transfers(
            spark, write_case_tables(tmp_path, {"too large": case})
        ).collect()


def test_plan_filters_by_date_range_and_route(spark, any_size, awkward_data):
    full_plan_df = plan_transfers(spark, awkward_data)
    expected_df = full_plan_df.where(
        "business_date BETWEEN '2024-01-01' AND '2024-01-15' AND from_warehouse = '999'"
    )
    filtered_df = plan_transfers(
        spark,
        awkward_data,
        day("2024-01-01"),
        day("2024-01-15"),
        create_single_route(spark),
    )
    assert (
        collect_sorted_rows(filtered_df)
        == collect_sorted_rows(expected_df.where("to_warehouse = '221'"))
        != []
    )


def test_pack_size_lookup(spark, awkward_data):
    pack_sizes = {
        item: sizes
        for item, *sizes in collect_sorted_rows(item_pack_sizes(spark, awkward_data))
        if sizes != [1, 1]
    }
    assert pack_sizes == {
        "HOT": [1, 10],
        "hot": [6, 10],
        "straße": [6, 24],
        "STRASSE": [1, 10],
        "Åb": [8, 8],
        "øb": [1, 24],
    }


def test_measures_are_normalized_to_six_decimal_places(spark):
    df = frame(
        spark,
        "quantity decimal(30,9), item_pct decimal(30,9)",
        [("-1.0000009", "2.0000005"), (None, None)],
    )
    assert collect_sorted_rows(normalize_measures(df)) == [(-1, 2), (0, None)]
    assert collect_sorted_rows(normalize_measures(df, "half_up")) == [
        (Decimal("-1.000001"), Decimal("2.000001")),
        (0, None),
    ]


def compute_exact_plan(quantity, pct, inner_pack, outer_pack, rounding):
    millionths = abs(Fraction(quantity) * Fraction(pct)) * 10_000
    allocated = Fraction(
        int(millionths + (Fraction(1, 2) if rounding == "half_up" else 0)), 1_000_000
    )
    if quantity < 0:
        return -allocated, 0
    pack_size = (
        outer_pack
        if inner_pack == 1 and math.ceil(allocated) > Fraction(7, 10) * outer_pack
        else inner_pack
    )
    return allocated, math.ceil(allocated / pack_size) * pack_size


LINES = st.tuples(
    st.one_of(
        st.decimals(-(10**12), 10**12, places=6),
        st.decimals(-3, 3, places=6),
        st.decimals(0, 200, places=0),
    ),
    st.one_of(st.decimals("0.000001", 900, places=6), st.decimals(1, 100, places=0)),
    st.sampled_from([1, 1, 1, 6, 2**31 - 1]),
    st.one_of(st.integers(1, 30), st.integers(1, 2**31 - 1)),
)


@pytest.mark.parametrize("rounding", ["truncate", "half_up"])
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(LINES, min_size=50, max_size=150))
def test_arithmetic_matches_exact_fractions(spark, rounding, lines):
    lines = [*lines, (Decimal("100.000001"), Decimal("99.999999"), 1, 1)]
    lines += [
        (Decimal(quantity), Decimal("9999999999999.999999"), 1, 1)
        for quantity in ("99.999999", "-0.500001")
    ]
    df = frame(
        spark,
        "quantity decimal(19,6), pct decimal(19,6), inner_pack int, outer_pack int",
        lines,
    )
    allocation_args = F.col("quantity"), F.col("pct"), rounding
    planned_quantity = round_to_packs(
        compute_allocated_units(*allocation_args),
        F.col("inner_pack"),
        F.col("outer_pack"),
        Decimal("0.7"),
    )
    for *line, allocated, quantity in df.select(
        "*", apply_percentage(*allocation_args), planned_quantity
    ).collect():
        assert (allocated, quantity) == compute_exact_plan(*line, rounding)


@pytest.mark.parametrize(
    "setting", [{"rounding": "up"}, {"zero_override": "drop"}, {"outer_threshold": 0.7}]
)
def test_invalid_rule_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Rules(**setting)
