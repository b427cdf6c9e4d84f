"""Tests for business dates and sync markers. The malformed marker files are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crossdock.functions.dates import parse_iso_local_timestamp
from crossdock.functions.markers import format_marker_timestamp
from crossdock.operators.runs import resolve_business_date
from crossdock.sync.marker_backups import build_backup_name, read_marker_backups
from crossdock.sync.markers import (
    MarkerStore,
    last_syncs,
    parse_markers,
    read_marker_files,
)
from tests.support import (
    day,
    read_all_files,
    frame,
    collect_sorted_rows,
    session_settings,
    utc,
)

VALID_TIMES = {
    "2026-02-26": "2026-02-26T00:00",
    "20260226": "2026-02-26T00:00",
    "20260226T07:05Z": "2026-02-26T07:05",
    "2024-02-29 23:59:59": "2024-02-29T23:59:59",
    "2026-02-26T23:30:00-05:00": "2026-02-26T23:30",
    "2024-03-31T02:30:00.9999999+23:59": "2024-03-31T02:30:00.999999",
    "2024-03-10T02:30:00.5": "2024-03-10T02:30:00.500",
    "0001-01-01": "0001-01-01T00:00",
    "1582-10-10": "1582-10-10T00:00",
}
INVALID_TIMES = [
    *(
        "",
        "2024",
        "2024-1-5",
        "15.01.2024",
        "2024-0115",
        "2026-W09-4",
        "２０２４-01-15",
    ),
    *("2023-02-29", "2024-13-01", "2024-01-00", "0000-01-01"),
    *(" 2024-01-15", "2024-01-15 ", "2024-01-15\n", "2024-01-15 again", "2024-01-15Z"),
    *(
        "2024-01-15T",
        "2024-01-15T10",
        "2024-01-15t10:00",
        "2024-01-15T24:00",
        "2024-01-15T10:60",
    ),
    *(
        "2024-01-15T10:00:60",
        "2024-01-15T10:00.5",
        "2024-01-15T10:00:00.",
        "2024-01-15T10:00+24:00",
    ),
]


def test_parses_only_fully_valid_iso_strings(spark):
    text_df = frame(
        spark, "text string", [(text,) for text in [*VALID_TIMES, *INVALID_TIMES]]
    )
    expected = {
        text: datetime.fromisoformat(time) for text, time in VALID_TIMES.items()
    } | dict.fromkeys(INVALID_TIMES)
    assert (
        dict(
            collect_sorted_rows(
                text_df.withColumn("time", parse_iso_local_timestamp("text"))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "Pacific/Kiritimati"]
)
def test_business_date_uses_argument_or_falls_back_to_previous_local_day(
    spark, session_zone
):
    cases = [
        (None, "2024-01-15T22:30", "2024-01-14"),
        ("2024-02-30", "2024-01-15T23:30", "2024-01-15"),
        ("", "2024-03-31T22:30", "2024-03-31"),
        (None, "2023-10-29T22:30", "2023-10-28"),
        ("2026-02-26T23:30:00-05:00", "2024-01-15T22:30", "2026-02-26"),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        runs_df = frame(
            spark, "date_from string, requested_at timestamp, expected date", cases
        )
        for run in resolve_business_date(
            runs_df.withColumn("prod_flag", F.lit(False))
        ).collect():
            assert (run.business_date, run.used_fallback) == (
                run.expected,
                run.expected != day("2026-02-26"),
            )


def test_marker_timestamp_is_local_time_truncated_to_milliseconds(spark):
    cases = [
        ("2024-01-15T23:30", "2024-01-16T00:30:00.000"),
        ("2024-03-10T01:30:00.007999", "2024-03-10T02:30:00.007"),
        ("2024-03-31T01:00:00.12", "2024-03-31T03:00:00.120"),
        ("1969-12-31T22:59:59.9995", "1969-12-31T23:59:59.999"),
    ]
    for row in (
        frame(spark, "at timestamp, expected string", cases)
        .withColumn("text", format_marker_timestamp("at"))
        .collect()
    ):
        assert row.text == row.expected


def test_marker_must_be_a_single_strict_json_object(spark):
    member = '"last_sync": "2024-01-16"'
    valid_bodies = [
        f"{{{member}}}",
        f"\ufeff \r\n{{{member}}}\t\n",
        f'{{"last_sync": 5, {member}}}',
        f'{{"last_sync": {{"a": 1, "a": 2}}, {member}}}',
        f'{{"a": {{"b": 1, "b": [2]}}, "a": "}}]", {member}, "seal": 1}}',
        f'{{"note": "{"x" * 100_000}", {member}}}',
        '{"last\\u005fsync": "2024\\u002d01-16"}',
    ]
    invalid_bodies = [
        *(None, "", " ", "null", "{}", '"2024-01-16"', "[" * 5000),
        *(
            f"\ufeff\ufeff{{{member}}}",
            f"{{{member}",
            f"{{{member},}}",
            f"[{{{member}}}]",
            f"/**/{{{member}}}",
        ),
        *(
            f"{{{member}}}{suffix}"
            for suffix in ("x", "]", "}", "{}", ",{}", ',{"seal":""}]', "\0")
        ),
        *(
            f'{{{member}, "other": {value}}}'
            for value in ("NaN", "01", "'a'", '"\t"', '"\\x"', "tru")
        ),
        *(
            f'{{"last_sync": {value}}}'
            for value in ("20240116", "null", '""', '["2024-01-16"]', '"2024-02-30"')
        ),
        *(
            f'{{{member}, "last_sync": null}}',
            '{"Last_Sync": "2024-01-16"}',
            "{'last_sync': '2024-01-16'}",
        ),
        f'{{{member}, "last_sync": {{"a": 1, "a": 2}}}}',
    ]
    parsed_df = parse_markers(
        frame(spark, "body string", [(body,) for body in valid_bodies + invalid_bodies])
    )
    expected = dict.fromkeys(valid_bodies, datetime(2024, 1, 16)) | dict.fromkeys(
        invalid_bodies
    )
    assert dict(collect_sorted_rows(parsed_df, "body", "last_sync")) == expected


def test_last_syncs_selects_latest_instant_when_dst_ends(spark):
    def make_run(run_id, prod, outcome, finished_at):
        return run_id, "job", "2023-10-29", prod, True, None, None, outcome, finished_at

    runs = [
        make_run("summer", True, "ok", "2023-10-29T00:50"),
        make_run("winter", True, "empty", "2023-10-29T01:10"),
        make_run("test", False, "ok", "2023-10-29T05:00"),
        make_run("failed", True, "failed", "2023-10-29T05:00"),
    ]
    assert collect_sorted_rows(last_syncs(frame(spark, "sync_runs", runs))) == [
        ("job", "winter", "2023-10-29T02:10:00.000")
    ]


def test_advance_repairs_markers_and_never_moves_them_backward(spark, tmp_path):
    bodies_by_job = {
        "ahead": '{"last_sync": "2025-01-01"}',
        "behind": '{"last_sync": "2023-01-01"}',
        "broken": "{",
        "idle": None,
    }
    store = MarkerStore(spark, str(tmp_path))
    store.restore(
        frame(
            spark,
            "sync_markers",
            [(job, "2024-01-01", body) for job, body in bodies_by_job.items()],
        )
    )
    updates = [
        (job, "run", "2024-01-01T00:00:00.000")
        for job in ("ahead", "behind", "broken", "new")
    ]
    syncs_df = frame(spark, "job string, run_id string, last_sync string", updates)

    store.advance(syncs_df)
    merged = collect_sorted_rows(store.read(), "job", "last_sync", "action")
    assert merged == [
        ("ahead", datetime(2025, 1, 1), "kept"),
        ("behind", datetime(2024, 1, 1), "updated"),
        ("broken", datetime(2024, 1, 1), "updated"),
        ("idle", None, "kept"),
        ("new", datetime(2024, 1, 1), "inserted"),
    ]
    store.advance(syncs_df)
    assert collect_sorted_rows(store.read(), "job", "last_sync", "action") == [
        (job, time, "kept") for job, time, _ in merged
    ]


def test_reads_multiline_marker_files_with_or_without_bom(spark, tmp_path):
    marker = '{\r\n  "last_sync": "2024-01-16T00:30:00.123"\r\n}'
    for job, body in (
        ("plain", marker),
        ("Bodø 1+2", f"\ufeff{marker}"),
        ("cut off", marker[:20]),
    ):
        (tmp_path / job).mkdir()
        (tmp_path / job / "marker.json").write_bytes(body.encode())
        (tmp_path / job / "notes.txt").write_text("not a marker")
    last_sync = datetime(2024, 1, 16, 0, 30, 0, 123_000)
    actual = collect_sorted_rows(
        parse_markers(read_marker_files(spark, str(tmp_path))), "job", "last_sync"
    )
    assert actual == [("Bodø 1+2", last_sync), ("cut off", None), ("plain", last_sync)]


def test_recovers_markers_from_latest_valid_backup(spark, tmp_path):
    edge_case_job = "../Bodø 1+2%" * 40
    backup_dir = tmp_path / "backups"
    files = {
        build_backup_name(edge_case_job, 1_000_000): b'{"last_sync": "2024-03-01"}',
        build_backup_name(
            edge_case_job, 2_000_000
        ): '\ufeff{\n"last_sync": "2024-01-01"\n}'.encode(),
        build_backup_name(edge_case_job, 3_000_000): b"",
        build_backup_name("", -1): b'{"last_sync": "2024-01-01", "note": "\xff"}',
        "00/notes.json": b"not a marker",
    }
    for name, content in files.items():
        (backup_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (backup_dir / name).write_bytes(content)
    original_files = read_all_files(backup_dir)
    store = MarkerStore(spark, str(tmp_path / "markers"))
    assert collect_sorted_rows(
        store.recover(read_marker_backups(spark, str(backup_dir)))
    ) == [
        ("", 1, 1, None, None),
        (edge_case_job, 3, 1, utc("1970-01-01T00:00:02"), datetime(2024, 1, 1)),
    ]
    assert collect_sorted_rows(store.read(), "job", "last_sync") == [
        ("", None),
        (edge_case_job, datetime(2024, 1, 1)),
    ]
    assert read_all_files(backup_dir) == original_files
