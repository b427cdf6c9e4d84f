"""Tests for plans, reports and data quality checks on a small, hand-verifiable dataset with ties and boundary cases."""

import math
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from crossdock.cli import discover_queries
from tests.support import day, collect_sorted_rows, utc, write_tables

QUERIES = discover_queries()
JANUARY, FEBRUARY, FIRST_DAY, WEEK_LATER = map(
    day, ("2024-01-01", "2024-02-01", "2024-01-31", "2024-02-07")
)

# Planned quantities per route: 4 + 4 of "loose" and 6 + 30 of "boxed" on FIRST_DAY; 10 of "loose" and 3 of "piece" on WEEK_LATER.
DEPOT_TABLES = {
    "receipts": [
        (1, FIRST_DAY, "2024-01-31T10:00"),
        (2, FIRST_DAY, "2024-02-01T03:00"),
        (3, WEEK_LATER, "2024-02-07T10:00"),
    ],
    "receipt_lines": [
        (1, 0, "loose", 4, "A"),
        (1, 1, "loose", 4, "A"),
        (1, 2, "boxed", 2, "A"),
        (2, 0, "boxed", 50, "A"),
        (2, 1, "loose", -1, "A"),
        (3, 0, "loose", "7.5", "A"),
        (3, 1, "piece", 3, "A"),
    ],
    "item_master": [("loose", 1, 100), ("boxed", 1, 0), ("piece", 2, 100)],
    "item_groups": [(1, 50), (2, None)],
    "item_units": [("loose", 10, "P"), ("boxed", 6, "P"), ("boxed", 24, "P")],
    "units": [(10, "Y"), (6, "I"), (24, "Y")],
    "unit_conversions": [(10, 10), (6, 6), (24, 24)],
    "routes": [("b", "A", "B"), ("twin", "A", "B"), ("c", "A", "C")],
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on DEPOT_TABLES, with optional table overrides, and collects the sorted rows."""
    return lambda query, **overrides: collect_sorted_rows(
        QUERIES[query](spark, write_tables(tmp_path, **DEPOT_TABLES | overrides))
    )


def make_unpacked_item_tables(quantities):
    """Build table overrides that transfer each item from A to B once, at 100% allocation and with no pack sizes."""
    return {
        "receipt_lines": [
            (1, n, item, quantity, "A")
            for n, (item, quantity) in enumerate(quantities.items())
        ],
        "item_master": [(item, 1, 100) for item in quantities],
        "routes": [("b", "A", "B")],
    }


def run(run_id, start, outcome="ok", end=None, job="b", prod=True):
    """Build a sync_runs row for a run on 2024-02-01, which syncs FIRST_DAY."""
    return (
        run_id,
        job,
        f"2024-02-01T{start}",
        prod,
        False,
        None,
        None,
        outcome,
        end and f"2024-02-01T{end}",
    )


def at(time):
    return utc(f"2024-02-01T{time}")


def test_filters_receipt_headers_by_date(ask):
    receipts = [(n, f"2024-01-{n}", "2024-01-15T10:00") for n in (14, 15, 16)]
    assert ask("receipts_of_days", receipts=receipts) == [
        (15, day("2024-01-15"), utc("2024-01-15T10:00"))
    ]


def test_max_pack_size_is_truncated_and_null_defaults_to_zero(ask):
    sizes = [(10, None), (6, "6.9"), (6, 2), (24, -3), (24, None)]
    assert ask("whole_inner_sizes", unit_conversions=sizes) == [("boxed", 6)]
    assert ask("whole_outer_sizes", unit_conversions=sizes) == [
        ("boxed", 0),
        ("loose", 0),
    ]


def test_lines_per_route_returns_expected_fields(ask):
    actual = ask("lines_per_route", receipt_lines=[(1, 0, "boxed", "2.019", "A")])
    assert actual == [
        ("boxed", 6, "A", destination, Decimal("2.01"), 50, 1, 0)
        for destination in "BC"
    ]


def test_item_percentages(ask):
    items = [
        ("a", 1, 150),
        ("b", 1, 0),
        ("c", 1, -1),
        ("d", 2, None),
        ("e", None, 5),
        ("f", 9, 5),
    ]
    assert ask("item_percentages", item_master=items) == [
        ("a", 1, "item", 150),
        ("b", 1, "group", 50),
        ("c", 1, "group", 50),
        ("d", 2, "none", None),
        ("e", None, "no_group", None),
        ("f", 9, "no_group", None),
    ]


def test_consolidation_saves_inner_packs_but_can_round_up_to_outer_pack(ask):
    assert [
        (row[0], *row[3:]) for row in ask("consolidated_plan") if row[2] == "C"
    ] == [
        (FIRST_DAY, "boxed", 2, 26, 36, 30, 6),
        (FIRST_DAY, "loose", 2, 8, 8, 10, -2),
        (WEEK_LATER, "loose", 1, 7.5, 10, 10, 0),
        (WEEK_LATER, "piece", 1, 3, 3, 3, 0),
    ]


def test_zero_percent_exclusion_drops_boxed_item(ask):
    assert ask("zero_percent_rule_impact") == [
        ("A", destination, 6, 57, 4, 21, 1) for destination in "BC"
    ]


def test_half_up_rounding_impact(ask):
    lines = [("piece", "2.000001"), ("piece", "0.000001"), ("piece", 2), ("boxed", 14)]
    actual = ask(
        "half_up_rounding_impact",
        receipt_lines=[(1, n, *line, "A") for n, line in enumerate(lines)],
        item_master=[("piece", 1, None), ("boxed", 1, None)],
        unit_conversions=[(6, "6.5")],
    )
    assert [row[4:] for row in actual] == [
        (0, "piece", 1, 2),
        (1, "piece", 0, 1),
        (3, "boxed", 12, 7),
    ] * 2


def test_outer_pack_threshold_is_exclusive(ask):
    expected = [
        (Decimal(tenths) / 10, "A", 12, *((114, 2) if tenths < 8 else (110, 0)))
        for tenths in range(5, 11)
    ]
    assert ask("outer_threshold_comparison") == expected


def test_volume_rollup(ask):
    expected = {
        (0, None, None, None, None, 12, 114, 4),
        (1, JANUARY, None, None, None, 8, 88, 2),
        (1, FEBRUARY, None, None, None, 4, 26, 2),
        (2, JANUARY, "A", None, None, 8, 88, 2),
        (2, FEBRUARY, "A", None, None, 4, 26, 2),
    }
    for destination in "BC":
        expected |= {
            (3, JANUARY, "A", destination, None, 4, 44, 1),
            (3, FEBRUARY, "A", destination, None, 2, 13, 1),
        }
        expected |= {
            (4, JANUARY, "A", destination, 1, 4, 44, 1),
            (4, FEBRUARY, "A", destination, 1, 1, 10, 1),
        }
        expected |= {(4, FEBRUARY, "A", destination, 2, 1, 3, 1)}
    actual = ask("transfer_volume_rollup")
    assert set(actual) == expected and len(actual) == len(expected)


def test_rounding_surplus(ask):
    assert ask("rounding_surplus_by_group") == [
        (JANUARY, 1, "inner", 4, 72, 52, 20),
        (JANUARY, 1, "piece", 4, 16, 16, 0),
        (FEBRUARY, 1, "outer", 2, 20, 15, 5),
        (FEBRUARY, 2, "piece", 2, 6, 6, 0),
    ]


def test_top_items_break_ties_by_code_point_and_compute_share_over_all_items(ask):
    actual = ask(
        "top_items_per_destination",
        **make_unpacked_item_tables(dict.fromkeys("ÅabcdefghZ", 5) | {"z": 50}),
    )
    tied_rows = [(rank, item, 5, 0.05) for rank, item in enumerate("Zabcdefgh", 2)]
    assert actual == [("B", JANUARY, *row) for row in [(1, "z", 50, 0.5), *tied_rows]]


def test_abc_class_boundaries_are_inclusive_at_80_and_95_percent(ask):
    assert ask(
        "item_abc_classes",
        **make_unpacked_item_tables({"b": 40, "a": 40, "c": 15, "d": 5}),
    ) == [
        ("a", 40, 1, 0.4, "A"),
        ("b", 40, 2, 0.8, "A"),
        ("c", 15, 3, 0.95, "B"),
        ("d", 5, 4, 1.0, "C"),
    ]


def test_rolling_inbound_load_uses_seven_day_window(ask):
    idle_rows = [(day(f"2024-02-0{n}"), 0, 44, 0) for n in range(1, 7)]
    daily_rows = [(FIRST_DAY, 44, 44, 0), *idle_rows, (WEEK_LATER, 13, 13, 44)]
    assert ask("rolling_inbound_load") == [
        (destination, *row) for destination in "BC" for row in daily_rows
    ]


def test_pick_lists(ask):
    assert [row[3:] for row in ask("request_pick_lists") if row[2] == "B"] == [
        ("boxed", 36, 1, 2, 0),
        ("loose", 8, 0, 0, 8),
        ("loose", 10, 1, 0, 0),
        ("piece", 3, 0, 0, 3),
    ]


def test_shortfall_counts_only_receipts_loaded_after_last_successful_run(ask):
    runs = [
        run("1", "01:00"),
        run("2", "02:59", "empty", job="twin"),
        run("3", "05:00", "failed"),
    ]
    actual = ask(
        "late_receipt_shortfall", sync_runs=[*runs, run("4", "03:00", job="c")]
    )
    assert actual == [(FIRST_DAY, "A", "B", at("02:59"), 1, 1, 30)]


def test_duplicate_requests(ask):
    runs = [
        run("y", "01:00"),
        run("x", "01:00", job="twin"),
        run("z", "03:00"),
        run("dry", "04:00", prod=False),
    ]
    runs += [run("once", "01:00", job="c"), run("nothing", "02:00", "empty", job="c")]
    assert ask("duplicate_requests", sync_runs=runs) == [
        (FIRST_DAY, "A", "B", 3, "x", 14 + 14 + 44, 28)
    ]


def test_flags_run_outcomes_inconsistent_with_receipts(ask):
    runs = [
        run("1", "02:59"),
        run("2", "02:59", "empty"),
        run("3", "03:00"),
        run("4", "03:00", "empty"),
    ]
    actual = ask(
        "contradicted_run_outcomes",
        receipts=DEPOT_TABLES["receipts"][1:],
        sync_runs=runs,
    )
    assert [(row[0], *row[-3:]) for row in actual] == [
        ("1", "ok", 0, 0),
        ("4", "empty", 1, 30),
    ]


def test_receipt_loaded_at_or_after_closing_hour_is_late(ask):
    actual = ask("closing_hour_comparison")
    hours = [row[2] for row in actual]
    assert {0, 4, 72} <= set(hours)
    assert actual == [
        ("A", 6, hour, *((1, 30) if hour <= 4 else (0, 0))) for hour in hours
    ]


def test_weekly_job_health_uses_local_time_zone_and_lower_median(ask):
    runs = [
        run("1", "01:00", end="01:00:00.0019"),
        run("2", "02:00", "empty", "02:00:09"),
        run("3", "03:00", None),
    ]
    runs += [
        run("4", "04:00", "failed", "03:59"),
        run("dry", "05:00", end="06:00", prod=False),
    ]
    runs += [
        ("monday in Oslo", "b", "2024-02-04T23:00", True, False, None, None, "OK", None)
    ]
    assert ask("weekly_job_health", sync_runs=runs) == [
        ("b", day("2024-01-29"), 4, 1, 1, 1, 1, 1, 9000),
        ("b", day("2024-02-05"), 1, 0, 0, 0, 1, None, None),
    ]


def test_failure_streaks(ask):
    runs = [
        run("a", "01:00", "failed"),
        run("dry", "02:00", prod=False),
        run("b", "03:00", None),
    ]
    runs += [run("c", "03:00", "empty"), run("d", "03:00", "failed")]
    assert ask("failure_streaks", sync_runs=runs) == [
        ("b", "a", at("01:00"), 2, at("03:00")),
        ("b", "d", at("03:00"), 1, None),
    ]


def test_overlapping_runs(ask):
    runs = [
        run("a", "01:00", end="03:00"),
        run("b", "01:00", end="02:00", job="twin"),
        run("killed", "01:30", None),
    ]
    runs += [
        run("c", "02:00", end="02:10"),
        run("d", "03:00"),
        run("elsewhere", "01:30", job="c"),
    ]
    assert ask("overlapping_runs", sync_runs=runs) == [
        ("b", "A", "B", at("01:00"), 1, at("03:00")),
        ("c", "A", "B", at("02:00"), 1, at("03:00")),
        ("killed", "A", "B", at("01:30"), 2, at("03:00")),
    ]


def test_line_disposition_uses_first_matching_rule(ask):
    lines_by_disposition = {
        "no_header": (9, None, None, None),
        "no_route": (1, None, None, "a"),
        "no_item": (1, "Boxed", None, "A"),
        "no_group": (1, "stray", None, "A"),
        "no_percentage": (1, "kept", None, "A"),
        "no_quantity": (1, "boxed", 0, "A"),
        "too_small": (1, "boxed", "0.000001", "A"),
        "planned": (1, "boxed", "0.000002", "A"),
    }
    actual = ask(
        "line_dispositions",
        receipt_lines=[
            (receipt, n, *rest)
            for n, (receipt, *rest) in enumerate(lines_by_disposition.values())
        ],
        item_master=[("boxed", 1, 0), ("stray", 7, 10), ("kept", 2, 0)],
    )
    expected = [
        (n, FIRST_DAY if n else None, name, 2 * (name == "planned"))
        for n, name in enumerate(lines_by_disposition)
    ]
    assert sorted(row[1:] for row in actual) == expected


def test_overcommitment_requires_planned_quantity_to_exceed_received(ask):
    lines = [
        (1, 0, "boxed", 12, "A"),
        (3, 0, "boxed", 12, "A"),
        (3, 1, "boxed", "-0.5", "A"),
        (3, 2, "boxed", 9, "B"),
    ]
    assert ask("overcommitted_receipts", receipt_lines=lines) == [
        (WEEK_LATER, "A", "boxed", 12, 11.5, 0.5)
    ]


def test_quantity_outliers_require_ten_lines_and_exceed_twenty_times_lower_median(ask):
    quantities = [("ten", q) for q in (1, 1, 1, 1, 2, 9, 9, 9, 40, "40.5")] + [
        ("nine", q) for q in (*[1] * 8, 99, 0)
    ]
    lines = [(7, n, *line, None) for n, line in enumerate(quantities)]
    assert ask("unusual_quantities", receipt_lines=lines) == [(7, 9, "ten", 40.5, 2)]


def test_pack_data_audit(ask):
    units_by_item = {
        "both": [1],
        "unusable": [2],
        "conflict": [3, 4],
        "fraction": [5],
        "misfit": [4, 6],
        "fine": [3, 3, 6],
    }
    actual = ask(
        "pack_data_audit",
        item_master=[(item, 1, None) for item in units_by_item],
        item_units=[
            (item, unit, "P") for item in units_by_item for unit in units_by_item[item]
        ]
        + [("fine", 1, "S")],
        units=[(1, "DISPLAY"), (2, "I"), (3, "I"), (4, "I"), (5, "Y"), (6, "Y")],
        unit_conversions=[
            (1, 8),
            (2, "0.9"),
            (3, 4),
            (3, 4),
            (3, None),
            (4, 5),
            (5, "2.5"),
            (6, 12),
        ],
    )
    assert actual == [
        ("both", "both_classes", 8, 8),
        ("conflict", "conflicting_sizes", 5, 1),
        ("fraction", "fractional_size", 1, 2),
        ("misfit", "outer_not_multiple", 5, 12),
        ("unusable", "no_usable_size", 1, 1),
    ]


def round_up_to_packs(quantity, inner_size, outer_size):
    pack_size = (
        outer_size
        if inner_size == 1 and math.ceil(quantity) > Fraction(7, 10) * outer_size
        else inner_size
    )
    return max(math.ceil(quantity / pack_size), 0) * pack_size


@pytest.fixture(scope="module")
def sample_plan(spark, tiny_data):
    """Return the sample data's positive allocations in receipt order, pack sizes by item, and destinations by source."""
    pack_sizes = {
        item: sizes
        for item, *sizes in collect_sorted_rows(
            QUERIES["item_pack_sizes"](spark, tiny_data)
        )
    }
    routes = defaultdict(set)
    for _, source, destination in collect_sorted_rows(
        spark.read.parquet(f"{tiny_data}/routes.parquet")
    ):
        routes[source].add(destination)
    lines = (
        QUERIES["allocate_receipt_lines"](spark, tiny_data)
        .where("allocated_qty > 0")
        .collect()
    )
    return (
        sorted(
            lines, key=lambda line: (line.business_date, line.receipt_id, line.line_no)
        ),
        pack_sizes,
        routes,
    )


def test_carry_over_matches_running_credit_reference(
    spark, any_size, tiny_data, sample_plan
):
    lines, pack_sizes, routes = sample_plan
    credit, expected = defaultdict(Fraction), []
    for line in lines:
        for destination in routes[line.warehouse_code]:
            credit_key = line.warehouse_code, destination, line.item_code
            net_qty = Fraction(line.allocated_qty) - credit[credit_key]
            quantity = round_up_to_packs(net_qty, *pack_sizes[line.item_code])
            credit[credit_key] = quantity - net_qty
            expected.append(
                (
                    line.receipt_id,
                    line.line_no,
                    destination,
                    quantity,
                    credit[credit_key],
                )
            )
    actual_df = QUERIES["carry_over_plan"](spark, tiny_data)
    assert collect_sorted_rows(
        actual_df, "receipt_id", "line_no", "to_warehouse", "quantity", "credit_after"
    ) == sorted(expected)


def test_cascade_matches_depth_first_traversal_reference(spark, tiny_data, sample_plan):
    lines, pack_sizes, routes = sample_plan
    transfers = defaultdict(list)

    def traverse_routes(line, allocated_qty, path):
        quantity = round_up_to_packs(allocated_qty, *pack_sizes[line.item_code])
        for destination in (
            routes[path[-1]] - set(path if len(path) > 1 else ()) if quantity else ()
        ):
            transfers[line.business_date, len(path), path[-1], destination].append(
                quantity
            )
            next_hop_qty = Fraction(
                int(quantity * Fraction(line.pct_used) * 10**4), 10**6
            )
            traverse_routes(line, next_hop_qty, [*path, destination])

    for line in lines:
        traverse_routes(line, Fraction(line.allocated_qty), [line.warehouse_code])
    assert max(hop for _, hop, _, _ in transfers) > 1
    expected = sorted(
        (*key, len(quantities), sum(quantities))
        for key, quantities in transfers.items()
    )
    assert (
        collect_sorted_rows(QUERIES["cascade_transfers"](spark, tiny_data)) == expected
    )


def test_stock_balances_include_receipts_and_inbound_and_outbound_transfers(ask):
    loose_balances = [
        (warehouse, *rest)
        for warehouse, item, *rest in ask("projected_stock_balances")
        if item == "loose"
    ]
    assert loose_balances == [
        ("A", FIRST_DAY, 7, 0, 16, -9),
        ("A", WEEK_LATER, Decimal("7.5"), 0, 20, Decimal("-21.5")),
        ("B", FIRST_DAY, 0, 8, 0, 8),
        ("B", WEEK_LATER, 0, 10, 0, 18),
        ("C", FIRST_DAY, 0, 8, 0, 8),
        ("C", WEEK_LATER, 0, 10, 0, 18),
    ]


def test_self_loop_route_does_not_change_stock_balance(ask):
    assert ask("projected_stock_balances", routes=[("loop", "A", "A")])[0] == (
        "A",
        "boxed",
        FIRST_DAY,
        52,
        36,
        36,
        52,
    )
