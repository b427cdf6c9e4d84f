"""Small synthetic test dataset in which nearly every row is an edge case.

The keys are skewed: one item, one warehouse, one job and one run each account for about a third of their table.
The dates span both daylight saving time (DST) transitions and a year boundary.
"""

import random
from datetime import timedelta

from tests.support import utc

DAYS = (
    "2023-10-28",
    "2023-10-29",
    "2023-12-31",
    "2024-01-01",
    "2024-01-15",
    "2024-01-16",
    "2024-03-30",
    "2024-04-07",
)

ITEMS = [
    ("HOT", 1, None),
    ("hot", 1, "0"),
    ("straße", 2, "7"),
    ("STRASSE", 2, "7.01"),
    ("Åb", 2, "-5"),
    ("øb", 3, "150"),
    ("10", 3, None),
    ("9", 1, "99.999999"),
    ('q"\\', 5, "33.333333"),
    ("", 1, "50"),
    ("AAB", 1, "0.00005"),
    ("ABB", 4, None),
    ("lost", 99, "25"),
    ("loose", None, "25"),
]
MISTYPED_CODES = [
    None,
    " HOT ",
    "HO",
    "HOTT",
    "HAT",
    "AB",
    "strase",
    "Strasse",
    " ",
    "0",
    "nothing like it",
]
QUANTITIES = [
    None,
    "0",
    "-40",
    "0.000001",
    "2.000001",
    "100.000001",
    "1",
    "6",
    "12",
    "12",
    "24",
    "70",
    "71",
    "96.125",
]

ROUTES = [
    ("main", "999", "221"),
    ("main-again", "999", "221"),
    ("north", "999", "Bodø/1"),
    ("onward", "221", "Bodø/1"),
    ("back", "Bodø/1", "999"),
    ("last", "Bodø/1", "s 1"),
    ("self", "221", "221"),
    ("idle", "777", "778"),
]

DATE_ARGUMENTS = [
    *DAYS,
    "",
    "20240115",
    "2024-01-15T23:30:00-05:00",
    "2024-01-16 08:00",
    "2024-01-15T24:00",
    "2024-02-30",
    "2024-1-5",
    "2024-01-15 ",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
]

MARKER_BODIES = [
    None,
    "",
    "{}",
    '{"last_sync": "2024-04-08T00:30:00.123"}',
    '{"last_sync": "2024-03-10T02:30:00.123456789+01:00"}',
    '\ufeff{"last_sync": "2024-04-07"}',
    '{"last_sync": "2031-01-01 00:00"}',
    '{"last_sync": 20240116}',
    '{"last_sync": "2024-01-01", "last_sync": "20240406"}',
    '{"last_sync": "2024-04-07"} and more',
    "{'last_sync': '2024-04-07'}",
]

MESSAGES = [
    "run opened",
    "run closed",
    "",
    " padded ",
    "12 of 345",
    'a "b"\\\t😀',
    "failed\n\n  at line 7\n",
    "x\ry",
]
LEVELS = [
    "DEBUG",
    "INFO",
    "INFO",
    "INFO",
    "WARNING",
    "ERROR",
    "CRITICAL",
    "TRACE",
    "info",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    receipts, lines = _generate_receipts(rng)
    runs = _runs(rng)
    return {
        "receipts": receipts,
        "receipt_lines": lines,
        "item_master": ITEMS,
        "item_groups": [(1, "10"), (2, "25"), (3, None), (4, "0"), (5, "-10")],
        **_generate_units(),
        "routes": ROUTES,
        "sync_runs": runs,
        "sync_markers": _generate_marker_copies(rng),
        "run_logs": _generate_log_events(rng, runs),
    }


def _choose_skewed(rng: random.Random, hot_key: object, other_keys: list) -> object:
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _generate_receipts(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    receipts, lines = [], []
    for receipt_id in range(5_000_000_000, 5_000_000_120, 2):
        created_date = rng.choice(DAYS)
        loaded_at = utc(created_date) + timedelta(
            hours=rng.choice([6, 12, 23, 26, 27, 28, 500])
        )
        line_items = [
            (
                _choose_skewed(
                    rng, "HOT", [code for code, _, _ in ITEMS] * 3 + MISTYPED_CODES
                ),
                rng.choice(QUANTITIES * 4 + ["9000"]),
                _choose_skewed(
                    rng, "999", ["999", "221", "221", "Bodø/1", "s 1", "999 ", "", None]
                ),
            )
            for _ in range(rng.choice([0, 1, 2, 5, 9, 40]))
        ]
        copy_ids = [receipt_id, receipt_id + 1] if rng.random() < 0.15 else [receipt_id]
        for copy_id in copy_ids:
            if rng.random() < 0.95:
                receipts.append((copy_id, created_date, loaded_at))
            lines += [
                (copy_id, 3 * i, *line)
                for i, line in enumerate(rng.sample(line_items, len(line_items)))
            ]
    return receipts, rng.sample(lines, len(lines))


def _generate_units() -> dict[str, list[tuple]]:
    sizes_by_unit = {
        "I6": ["6", "6", "4"],
        "Y10": ["10", None],
        "DISPLAY": ["8"],
        "iy": ["5"],
        "LITER": ["6.9"],
        "KY": ["24.5", "-3"],
        "I0": ["0.6"],
        "Y?": [],
        "I1": ["1.5"],
        None: ["3"],
    }
    unit_ids = {code: unit_id for unit_id, code in enumerate(sizes_by_unit)}
    units_by_item = {
        "HOT": ["Y10", "Y10", "iy"],
        "hot": ["I6", "Y10"],
        "straße": ["LITER", "KY"],
        "STRASSE": ["I0", "Y10"],
        "Åb": ["DISPLAY", None],
        "øb": ["Y?", "I1", "KY"],
        "not an item": ["I6"],
    }
    item_units = [
        (item, unit_ids[code], "P")
        for item, codes in units_by_item.items()
        for code in codes
    ]
    return {
        "item_units": item_units
        + [("9", 0, "S"), ("9", 0, "p"), ("9", 0, "P "), ("9", 404, "P")],
        "units": [(unit_id, code) for code, unit_id in unit_ids.items()],
        "unit_conversions": [
            (unit_ids[code], size)
            for code in sizes_by_unit
            for size in sizes_by_unit[code]
        ]
        + [(404, "12")],
    }


def _runs(rng: random.Random) -> list[tuple]:
    runs = []
    for i in range(150):
        midnight = utc(rng.choice(DAYS))
        start = midnight + timedelta(
            hours=rng.choice([12, 22, 23, 26]), seconds=rng.choice([0, 0, 5, 9])
        )
        duration_seconds = rng.choice([None, -1, 0, 0.0015, 5, 7.25, 4000])
        runs.append(
            (
                f"run-{i * 37 % 150}",
                _choose_skewed(
                    rng, "main", [job for job, _, _ in ROUTES[:-1]] + ["retired"]
                ),
                start,
                rng.random() < 0.8,
                rng.random() < 0.3,
                rng.choice(DATE_ARGUMENTS) if rng.random() < 0.4 else None,
                rng.choice([None, "2024-01-20"]),
                rng.choice(["ok", "ok", "ok", "empty", "failed", "failed", "OK", None]),
                (
                    None
                    if duration_seconds is None
                    else start + timedelta(seconds=duration_seconds)
                ),
            )
        )
    return runs


def _generate_marker_copies(rng: random.Random) -> list[tuple]:
    jobs = [job for job, _, _ in ROUTES[1:]] + [
        "gone",
        "long gone",
        "forgotten",
        "unheard of",
    ]
    markers = [
        (job, "2024-04-08T10:00", body)
        for job, body in zip(jobs, MARKER_BODIES, strict=True)
    ]
    markers += [
        (job, rng.choice(["2024-04-01", "2024-04-09"]), rng.choice(MARKER_BODIES))
        for job in jobs
    ]
    return markers + markers[::5]


def _generate_log_events(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    events = []
    for seq in rng.sample(range(1000), 500):
        run_id, job, start, *_ = _choose_skewed(
            rng, runs[0], [*runs[1:20], ("unrecorded", "main", utc("2024-03-10T01:30"))]
        )
        if run_id == runs[0][0]:
            offset = timedelta(milliseconds=rng.randrange(0, 1500, 100))
        else:
            offset = timedelta(
                seconds=rng.choice([0, 0.9995, 2, 3, 600, 600.000001, 3600])
            )
        events.append(
            (seq, job, run_id, rng.choice(LEVELS), rng.choice(MESSAGES), start + offset)
        )
    nightly_start = utc("2024-03-18T23:30")
    nightly_events = [
        (
            1000 + i,
            "main",
            f"night-{i}",
            "INFO",
            "tick",
            nightly_start + timedelta(days=i),
        )
        for i in range(18)
    ]
    return events + nightly_events + events[::20]
