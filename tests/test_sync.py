"""Tests for the sync job's output, idempotency and failure recovery."""

import gzip
import json
import logging
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crossdock.operators.documents import (
    LINES,
    build_requests,
    number_lines,
    build_request_parts,
    requests_to_json,
)
from crossdock.plans.incremental import StoredPlan
from crossdock.plans.transfers import PLAN_SCHEMA, planned_lines, build_transfer_plan
from crossdock.sources.tables import read_tables
from crossdock.sync import job, run_queue
from crossdock.sync.job import (
    ALL_DATES,
    Days,
    Run,
    SyncState,
    catch_up,
    create_requests,
    sync_transfers,
)
from crossdock.sync.top_up import top_up
from tests.support import (
    day,
    read_all_files,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    utc,
    write_tables,
)

CLOCK = utc("2024-01-15T23:30")
MONDAY = day("2024-01-15")
TUESDAY = day("2024-01-16")
MARKER = '{"last_sync": "2024-01-16T00:30:00.000"}'


def request(*lines):
    return {
        "Comments": "replenishment_sync",
        "FromWarehouse": "999",
        "ToWarehouse": "221",
        "StockTransferLines": [
            {
                "LineNum": n,
                "ItemCode": item,
                "Quantity": quantity,
                "FromWarehouseCode": "999",
                "WarehouseCode": "221",
            }
            for n, (item, quantity) in enumerate(lines)
        ],
    }


MONDAY_REQUEST = request(("10", 1), ("9", 2), ("a", 3), ("A", 4), ("b", 5), ("b", 6))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    receipts = {
        1: {"b": 5, "a": 3},
        2: {"A": 4, "a": 0},
        3: {"10": 1, "9": 2},
        4: {"b": 6},
        5: {"a": 7},
    }
    lines = [
        (receipt, n, *line, "999")
        for receipt in receipts
        for n, line in enumerate(receipts[receipt].items())
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("sync"),
        receipts=[
            *((n, MONDAY, f"2024-01-15T1{n}:00") for n in (1, 2, 3, 4)),
            (5, TUESDAY, "2024-01-16T10:00"),
        ],
        receipt_lines=lines,
        item_master=[(code, 1, None) for code in ("a", "A", "b", "9", "10")],
        item_groups=[(1, 100)],
        routes=[("main", "999", "221"), ("twin", "999", "221"), ("idle", "777", "778")],
    )
    return read_tables(spark, data_dir)


@pytest.fixture
def state(spark, tmp_path):
    return SyncState(spark, str(tmp_path))


def read_outbox_records(state_dir):
    files = sorted(state_dir.glob("outbox/*/*/*.json.gz"))
    return [
        json.loads(line)
        for path in files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]


def make_sync_run_row(run_id, requested_at, prod=True, outcome="ok", job="main"):
    return run_id, job, requested_at, prod, False, "2024-01-15", None, outcome, None


def test_prod_run_writes_one_json_request_per_route_and_all_markers(
    tables, state, tmp_path, caplog
):
    report = sync_transfers(tables, state, Run(prod=True, test=True, clock=CLOCK))
    assert collect_sorted_rows(report) == [(MONDAY, "999", "221", 6)]
    assert [record["body"] for record in read_outbox_records(tmp_path)] == [
        MONDAY_REQUEST
    ]
    assert collect_sorted_rows(state.markers.read(), "job", "body") == [
        ("idle", MARKER),
        ("main", MARKER),
        ("twin", MARKER),
    ]
    assert "both asked for" in caplog.text


def test_defaults_to_dry_run(tables, state, tmp_path):
    assert collect_sorted_rows(sync_transfers(tables, state, Run(clock=CLOCK))) == [
        (MONDAY, "999", "221", 6)
    ]
    assert list(tmp_path.iterdir()) == []


def test_date_without_receipts_writes_markers_but_no_requests(
    tables, any_size, state, tmp_path
):
    assert (
        collect_sorted_rows(
            sync_transfers(
                tables, state, Run(prod=True, date_from="0001-01-01", clock=CLOCK)
            )
        )
        == []
    )
    assert read_outbox_records(tmp_path) == []
    assert collect_sorted_rows(state.markers.read(), "body") == [(MARKER,)] * 3


def test_rerun_is_idempotent_unless_forced(tables, state, tmp_path, caplog):
    sync_transfers(tables, state, Run(prod=True, clock=CLOCK))
    initial_files = read_all_files(tmp_path / "outbox")
    assert collect_sorted_rows(sync_transfers(tables, state, Run(clock=CLOCK))) == []
    assert (
        collect_sorted_rows(sync_transfers(tables, state, Run(prod=True, clock=CLOCK)))
        == []
    )

    forced_config = Run(
        prod=True,
        force=True,
        date_from="16.01.2024",
        date_to="2024-01-20",
        clock=utc("2024-01-16T09:00"),
    )
    sync_transfers(tables, state, forced_config)
    assert "'16.01.2024' is not an ISO date" in caplog.text
    assert [record["body"] for record in read_outbox_records(tmp_path)] == [
        MONDAY_REQUEST
    ] * 2
    assert initial_files.items() <= read_all_files(tmp_path / "outbox").items()
    assert (
        collect_sorted_rows(state.markers.read(), "last_sync")
        == [(datetime(2024, 1, 16, 10),)] * 3
    )


def test_rerun_with_no_pending_dates_does_not_read_receipt_lines(tables, state):
    sync_transfers(tables, state, Run(prod=True, days=ALL_DATES))
    for prod in (False, True):
        assert (
            collect_sorted_rows(
                sync_transfers(
                    tables.replace(receipt_lines=None),
                    state,
                    Run(prod=prod, days=ALL_DATES),
                )
            )
            == []
        )


def test_single_day_backfill_pushes_down_receipt_id_range(
    tables, as_if_large, state, monkeypatch
):
    sync_transfers(tables, state, Run(prod=True, clock=CLOCK))
    captured_inputs = []
    monkeypatch.setattr(
        job,
        "planned_lines",
        lambda inputs, rules: captured_inputs.append(inputs)
        or planned_lines(inputs, rules),
    )
    assert collect_sorted_rows(
        sync_transfers(tables, state, Run(prod=True, days=ALL_DATES))
    ) == [(TUESDAY, "999", "221", 1)]
    assert (
        "GreaterThanOrEqual(receipt_id,5), LessThanOrEqual(receipt_id,5)"
        in get_physical_plan(captured_inputs[0].receipt_lines)
    )


def test_date_with_empty_plan_is_reprocessed_after_new_receipt(spark, tables, state):
    receipts_without_lines_df = frame(
        spark, "receipts", [(99, TUESDAY, "2024-01-16T09:00")]
    )
    tuesday_config = Run(prod=True, days=Days(TUESDAY, TUESDAY))
    assert (
        collect_sorted_rows(
            sync_transfers(
                tables.replace(receipts=receipts_without_lines_df),
                state,
                tuesday_config,
            )
        )
        == []
    )
    assert collect_sorted_rows(sync_transfers(tables, state, tuesday_config)) == [
        (TUESDAY, "999", "221", 1)
    ]


def test_top_up_reprocesses_date_with_empty_plan_after_item_master_correction(
    tables, state
):
    sync_transfers(
        tables.replace(item_master=tables.item_master.limit(0)),
        state,
        Run(prod=True, days=Days(TUESDAY)),
    )
    assert collect_sorted_rows(top_up(tables, state, Run(prod=True))) == [
        (TUESDAY, "999", "221", "a", 7)
    ]
    assert collect_sorted_rows(state.ledger.read(), "business_date") == [(TUESDAY,)]


def test_ledger_update_does_not_read_request_files(tables, state, tmp_path):
    create_requests(tables, state, Run(prod=True, days=ALL_DATES))
    for path in tmp_path.glob("outbox/*/*/*.json.gz"):
        path.write_bytes(b"deliberately corrupted for the test")
    state.ledger.record()
    assert collect_sorted_rows(state.ledger.read(), "business_date") == [
        (MONDAY,),
        (TUESDAY,),
    ]


def test_failed_write_is_logged_and_commits_no_state(tables, state, caplog):
    overflow_tables = tables.replace(
        item_groups=tables.item_groups.withColumn(
            "group_pct", F.col("group_pct") * 10**15
        )
    )
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        sync_transfers(
            overflow_tables, state, Run(prod=True, clock=CLOCK, run_id="doomed")
        )
    assert (
        "crossdock.sync.job",
        logging.ERROR,
        "run doomed failed",
    ) in caplog.record_tuples
    assert (
        state.outbox.lines().isEmpty()
        and state.ledger.read().isEmpty()
        and state.markers.read().isEmpty()
    )


def test_requests_are_written_exactly_once_after_crash_between_outbox_and_ledger(
    spark, tables, state, tmp_path
):
    create_requests(
        tables,
        state,
        Run(prod=True, days=Days(last=MONDAY), max_lines=4, run_id="stopped"),
    )
    assert state.ledger.read().isEmpty()

    restarted_state = SyncState(spark, str(tmp_path))
    assert collect_sorted_rows(
        sync_transfers(tables, restarted_state, Run(days=ALL_DATES))
    ) == [(TUESDAY, "999", "221", 1)]
    sync_transfers(
        tables, restarted_state, Run(prod=True, days=ALL_DATES, run_id="restarted")
    )
    assert collect_sorted_rows(
        restarted_state.ledger.read(), "business_date", "run_id"
    ) == [(MONDAY, "stopped"), (TUESDAY, "restarted")]
    lines = collect_sorted_rows(
        restarted_state.outbox.lines(), "business_date", "document_no", "line_num"
    )
    assert lines == [*((MONDAY, n // 4, n % 4) for n in range(6)), (TUESDAY, 0, 0)]


def test_catch_up_is_idempotent_and_backfills_only_unsynced_dates(
    spark, tables, state, tmp_path
):
    tables_with_history = tables.replace(
        sync_runs=frame(
            spark, "sync_runs", [make_sync_run_row("old", CLOCK, job="twin")]
        )
    )
    for config in (Run(), Run(prod=True)):
        assert collect_sorted_rows(catch_up(tables_with_history, state, config)) == [
            (TUESDAY, "999", "221", 1)
        ]
    assert (
        collect_sorted_rows(catch_up(tables_with_history, state, Run(prod=True))) == []
    )
    assert [record["body"] for record in read_outbox_records(tmp_path)] == [
        request(("a", 7))
    ]
    assert collect_sorted_rows(state.ledger.read(), "business_date") == [
        (MONDAY,),
        (TUESDAY,),
    ]


def test_top_up_requests_only_positive_deltas_for_synced_dates(tables, state, tmp_path):
    initial_tables = tables.replace(receipts=tables.receipts.where("receipt_id <= 2"))
    sync_transfers(initial_tables, state, Run(prod=True, clock=CLOCK))
    updated_tables = tables.replace(receipts=tables.receipts.where("receipt_id <> 2"))
    for config in (Run(), Run(prod=True)):
        assert collect_sorted_rows(
            top_up(updated_tables, state, config), "item_code", "quantity"
        ) == [("10", 1), ("9", 2), ("b", 6)]
    assert top_up(updated_tables, state, Run(prod=True)).isEmpty()
    assert [record["body"] for record in read_outbox_records(tmp_path)[1:]] == [
        request(("10", 1), ("9", 2), ("b", 6))
    ]


def test_queued_prod_runs_use_receipts_as_of_request_time(
    spark, any_size, tables, state, tmp_path, monkeypatch
):
    monkeypatch.setattr(run_queue, "_TEAM_SIZE", 2)
    runs = [
        make_sync_run_row("too early", "2024-01-15T10:59"),
        make_sync_run_row("at first arrival", "2024-01-15T11:00", outcome="failed"),
        make_sync_run_row("dry", CLOCK, prod=False),
        make_sync_run_row("retired", CLOCK, job="gone"),
        *(make_sync_run_row(f"night {n}", CLOCK) for n in range(3)),
    ]
    for queue in (runs[:2], runs):
        run_queue.process_runs(
            tables.replace(sync_runs=frame(spark, "sync_runs", queue)), state.outbox
        )
    written = sorted(
        (record["run_id"], record["body"]) for record in read_outbox_records(tmp_path)
    )
    assert written[0] == ("at first arrival", request(("a", 3), ("b", 5)))
    assert written[1:] == [(f"night {n}", MONDAY_REQUEST) for n in range(3)]


def test_documents_do_not_depend_on_partitioning_or_part_size(tables, as_if_large):
    is_monday = F.col("business_date") == MONDAY
    requests_df = build_requests(
        planned_lines(tables).repartition(5), tables.routes, part_lines=2
    )
    (full_request,) = requests_df.where(is_monday).collect()
    assert full_request.asDict(recursive=True) == MONDAY_REQUEST | {
        "business_date": MONDAY
    }
    json_df = requests_to_json(
        build_request_parts(build_transfer_plan(tables).repartition(5), part_lines=4)
    ).where(is_monday)
    parts = [
        json.loads(body) for _, body in collect_sorted_rows(json_df, "part_no", "body")
    ]
    assert parts == [
        MONDAY_REQUEST | {LINES: MONDAY_REQUEST[LINES][offset : offset + 4]}
        for offset in (0, 4)
    ]


def test_lines_are_sorted_by_unicode_uppercase_in_code_point_order(spark):
    codes = [
        "",
        "10",
        "9",
        "sr",
        "ß",
        "SS",
        "ſt",
        "z",
        "_",
        "å",
        "Æ",
        "ø",
        "\uffee",
        "😀",
    ]
    rows = [(MONDAY, 1, line_no, code) for line_no, code in enumerate(codes)]
    plan_df = frame(
        spark,
        "business_date date, receipt_id long, line_no int, item_code string",
        rows[::-1],
    )
    assert collect_sorted_rows(
        number_lines(plan_df, ["business_date"]), "line_num", "item_code"
    ) == list(enumerate(codes))


def test_incremental_refresh_matches_full_recompute(spark, awkward_data, tmp_path):
    tables = read_tables(spark, awkward_data)
    snapshot = tables.replace(
        receipts=tables.receipts.where(F.col("loaded_at") < utc("2024-01-15T13:00"))
    )
    StoredPlan(spark, str(tmp_path)).refresh(snapshot)

    stored_plan = StoredPlan(spark, str(tmp_path))
    initial_files = read_all_files(tmp_path)
    october_files = stored_plan.table.read_days([day("2023-10-28")]).inputFiles()
    load_months = {
        loaded_at.date().replace(day=1)
        for (loaded_at,) in collect_sorted_rows(tables.receipts, "loaded_at")
    }
    assert stored_plan.refresh(tables) == sorted(
        month for month in load_months if month.year == 2024
    )
    assert initial_files.items() <= read_all_files(tmp_path).items()
    assert (
        stored_plan.table.read_days([day("2023-10-28")]).inputFiles()
        == october_files
        != []
    )
    assert collect_sorted_rows(
        stored_plan.table.read(), *PLAN_SCHEMA.names
    ) == collect_sorted_rows(build_transfer_plan(tables))


def test_refresh_handles_out_of_order_future_dated_and_empty_loads(
    spark, tables, tmp_path
):
    arrivals = list(
        enumerate(
            [
                "2031-01-01",
                "2024-03-01",
                "2024-01-20",
                "2024-01-16",
                None,
                "2024-02-01",
            ],
            1,
        )
    )
    stored_plan = StoredPlan(spark, str(tmp_path))
    for receipt_count in (1, 3, 6):
        snapshot = tables.replace(
            receipts=frame(
                spark,
                "receipts",
                [(n, MONDAY, loaded_at) for n, loaded_at in arrivals[:receipt_count]],
            )
        )
        merged_months = stored_plan.refresh(snapshot)
    assert (
        merged_months == [day("2024-01-01"), day("2024-02-01")]
        and len(stored_plan.finished_loads()) == 4
    )
    assert stored_plan.refresh(snapshot) == []
    assert collect_sorted_rows(
        stored_plan.table.read(), *PLAN_SCHEMA.names
    ) == collect_sorted_rows(build_transfer_plan(snapshot))


def test_rejects_naive_clock_and_reversed_date_range():
    with pytest.raises(ValueError, match="time zone"):
        replace(Run(), clock=datetime(2024, 1, 1))
    with pytest.raises(ValueError, match="after its end"):
        Days(TUESDAY, MONDAY)
