"""Tests for log batching, shipping, archiving and parsing. All events are synthetic."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from crossdock.logs.archive import LogArchive
from crossdock.logs.buffering import compute_buffer_flushes
from crossdock.logs.queries import batch_log_events
from crossdock.logs.text import parse_records, read_log_lines
from crossdock.sources.tables import read_tables
from tests.support import frame, collect_sorted_rows, session_settings, utc

START = utc("2024-02-01T00:00")
TWO_SECONDS = timedelta(seconds=2)


def simulate_flushes(log_rows):
    """Compute the expected buffer flushes by replaying each run's events sequentially."""
    events_by_run = defaultdict(set)
    for seq, _, run_id, level, _, ts in log_rows:
        if level in ("INFO", "WARNING", "ERROR", "CRITICAL"):
            events_by_run[run_id].add((ts, seq))
    return [
        (run_id, batch_no, *flush)
        for run_id in sorted(events_by_run)
        for batch_no, flush in enumerate(
            simulate_run_flushes(sorted(events_by_run[run_id]))
        )
    ]


def simulate_run_flushes(events):
    buffer, deadline = [], events[0][0] + TWO_SECONDS
    for ts, seq in events:
        if buffer and ts >= deadline:
            yield deadline, "timer", len(buffer), buffer[0], buffer[-1]
            buffer, deadline = [], deadline + TWO_SECONDS
        buffer.append(seq)
        if len(buffer) == 50 or ts >= deadline:
            yield ts, "size" if len(buffer) == 50 else "timer", len(buffer), buffer[
                0
            ], buffer[-1]
            buffer, deadline = [], ts + TWO_SECONDS
    if buffer:
        yield events[-1][0], "close", len(buffer), buffer[0], buffer[-1]


def make_events_from_gaps(gaps_ms, run_id="run", first_seq=0):
    rows, ts = [], START
    for seq, gap_ms in enumerate(gaps_ms, first_seq):
        ts += timedelta(milliseconds=gap_ms)
        rows.append((seq, "job", run_id, "INFO", f"event {seq}", ts))
    return rows


def test_burst_flushes_full_batches_and_remainder_on_close(spark):
    debug_events = [(1000 + n, "job", "run", "DEBUG", "", START) for n in range(30)]
    flushes_df = compute_buffer_flushes(
        frame(spark, "run_logs", make_events_from_gaps([1] * 120) + debug_events)
    )
    assert collect_sorted_rows(flushes_df, "batch_no", "reason", "event_count") == [
        (0, "size", 50),
        (1, "size", 50),
        (2, "close", 20),
    ]


def test_flushes_match_simulation_across_event_rates(spark, any_size):
    rng = random.Random(3)
    gaps_by_scenario = {
        "flood": [0, 1, 2],
        "steady": [100, 250, 500],
        "at the limit": [38, 40, 42],
        "on the deadline": [0, 1000, 2000, 4000],
        "bursts": [0] * 80 + [1999, 2001, 3999, 60_000],
    }
    rows = [
        row
        for n, (scenario, gaps_ms) in enumerate(gaps_by_scenario.items())
        for row in make_events_from_gaps(
            rng.choices(gaps_ms, k=700), scenario, first_seq=1000 * n
        )
    ]
    assert collect_sorted_rows(
        compute_buffer_flushes(frame(spark, "run_logs", rows + rows[::9]))
    ) == simulate_flushes(rows)


@pytest.mark.parametrize(("gap", "partitions"), [(1, 16), (137, 8), (137, 64)])
def test_constant_rate_run_takes_bounded_passes_for_any_partition_count(
    spark, as_if_large, folded_rows, gap, partitions
):
    rows = make_events_from_gaps([gap] * 6_011)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert collect_sorted_rows(
            compute_buffer_flushes(frame(spark, "run_logs", rows))
        ) == simulate_flushes(rows)
    assert len(folded_rows) <= 4 and len(rows) < sum(folded_rows) <= 4 * len(rows)


@pytest.mark.parametrize("data", ["awkward_data", "sample_data"])
def test_flushes_match_simulation_on_full_datasets(spark, request, data):
    data_dir = request.getfixturevalue(data)
    log_rows = collect_sorted_rows(read_tables(spark, data_dir).run_logs)
    assert collect_sorted_rows(batch_log_events(spark, data_dir)) == simulate_flushes(
        log_rows
    )


def get_published_dirs(archive_dir, manifest_name="_CURRENT"):
    """Return the directories in the latest text commit's manifest, using only the filesystem as a shell script would."""
    latest_commit_dir = max(Path(archive_dir).glob("text/*/_COMMITTED")).parent
    return [
        Path(archive_dir, "text", line)
        for line in (latest_commit_dir / manifest_name).read_text().splitlines()
    ]


def read_published_text(archive_dir):
    text_by_day = defaultdict(str)
    for partition_dir in get_published_dirs(archive_dir):
        for path in sorted(partition_dir.glob("*.txt")):
            text_by_day[
                partition_dir.stem.removeprefix("part=")
            ] += path.read_bytes().decode()
    return text_by_day


def test_archive_retains_latest_days_per_job_as_sorted_text(spark, any_size, tmp_path):
    first_batch = [
        (1, "busy", "run", "INFO", "expires", "2024-01-31T10:00"),
        (2, "busy", "run", "INFO", "expires too", "2024-02-01T10:00"),
        (3, "rare", "run", "DEBUG", "stays", "2024-02-01T10:00"),
        (5, "busy", "run", "INFO", "third", "2024-02-05T10:00"),
    ]
    second_batch = [
        (4, "busy", "run", "ERROR", "second\n  på linje 2", "2024-02-05T10:00"),
        (9, "busy", "run", "INFO", "", "2024-02-04T23:00:00.9"),
        (6, "busy", "run", "INFO", "newest", "2024-02-09T10:00"),
        (7, "busy", "run", "INFO", "too old already", "2024-01-01T10:00"),
    ]
    for events in (first_batch, second_batch + first_batch[-1:]):
        LogArchive(spark, str(tmp_path), keep=1).add(frame(spark, "run_logs", events))
    assert set(tmp_path.glob("text/*/part=*")) == {
        *get_published_dirs(tmp_path),
        *get_published_dirs(tmp_path, "_EXPIRED"),
    }
    assert read_published_text(tmp_path) == {
        "2024-02-01": "2024-02-01 11:00:00 DEBUG [rare] stays\n",
        "2024-02-05": "2024-02-05 00:00:00 INFO [busy] \n"
        "2024-02-05 11:00:00 ERROR [busy] second\n  på linje 2\n"
        "2024-02-05 11:00:00 INFO [busy] third\n",
        "2024-02-09": "2024-02-09 11:00:00 INFO [busy] newest\n",
    }


def test_new_event_rewrites_only_its_job_bucket(spark, tmp_path):
    events = [
        (n, f"job {n % 40}", "run", "INFO", "", "2024-02-01T10:00") for n in range(41)
    ]
    LogArchive(spark, str(tmp_path)).add(frame(spark, "run_logs", events[:40]))
    dirs_before = set(get_published_dirs(tmp_path))
    LogArchive(spark, str(tmp_path), buckets=7).add(
        frame(spark, "run_logs", events[40:])
    )
    assert (
        len(dirs_before) == 4
        and len(dirs_before & set(get_published_dirs(tmp_path))) == 3
    )
    assert read_published_text(tmp_path)["2024-02-01"].count("\n") == 41


def test_archive_backfills_text_after_interrupted_run(spark, tmp_path, monkeypatch):
    interrupted_archive = LogArchive(spark, str(tmp_path))
    monkeypatch.setattr(interrupted_archive, "_write_text", lambda: None)
    interrupted_archive.add(
        frame(spark, "run_logs", [(1, "job", "run", "INFO", "one", "2024-02-01T10:00")])
    )
    LogArchive(spark, str(tmp_path)).add(frame(spark, "run_logs", []))
    assert read_published_text(tmp_path) == {
        "2024-02-01": "2024-02-01 11:00:00 INFO [job] one\n"
    }


def test_events_round_trip_through_archive(spark, any_size, awkward_data, tmp_path):
    logs_df = read_tables(spark, awkward_data).run_logs
    archive = LogArchive(spark, str(tmp_path), keep=1000)
    archive.add(logs_df)
    columns = ("level", "job", "message")
    assert collect_sorted_rows(archive.parse_text(), *columns) == collect_sorted_rows(
        logs_df.distinct(), *columns
    )


def test_multiline_records_span_input_splits_but_not_files(
    spark, as_if_large, tmp_path
):
    stack_trace = "".join(f"\n  frame {n}" for n in range(60))
    (tmp_path / "a.txt").write_bytes(
        f"stray line\n\n2024-03-10 02:30:00 ERROR [a job]  padded\r{stack_trace}\n\n"
        "2024-02-01 10:00:00 INFO [a] same\n2024-02-01 10:00:00 INFO [a] same\n"
        "2024-02-01 10:00:00 TWO WORDS [a] no record\n2024-02-01 10:00:00 INFO [a[1]] neither\n".encode()
    )
    (tmp_path / "b.txt").write_bytes(
        "continues nothing\n2024-02-30 10:00:00 ? [b] [ ] last".encode()
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        records = collect_sorted_rows(
            parse_records(read_log_lines(spark, str(tmp_path)))
        )
    ts = datetime(2024, 2, 1, 10)
    assert records == [
        (None, "?", "b", "[ ] last"),
        (ts, "INFO", "a", "same"),
        (
            ts,
            "INFO",
            "a",
            f"same\n{ts} TWO WORDS [a] no record\n{ts} INFO [a[1]] neither",
        ),
        (datetime(2024, 3, 10, 2, 30), "ERROR", "a job", f" padded\r{stack_trace}\n"),
    ]
