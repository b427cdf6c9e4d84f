"""Test data with header and item tables just above the broadcast threshold, and helpers to capture physical plans."""

import random
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_matches_sql, session_settings, utc

MIDSIZE_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
HEADER_SHUFFLE_PATTERN = r"Join \[receipt_id#\d+L, _salt"
ITEM_SHUFFLE_PATTERN = r"Join \[item_code#\d+, _salt"
SOURCE_DAY_SHUFFLE_PATTERN = r"Join \[business_date#\d+, from_warehouse#\d+, _salt"


def generate_midsize_tables() -> dict[str, list[tuple]]:
    """Generate four days of synthetic receipts for 20 warehouses, including late arrivals and days synced twice."""
    rng = random.Random(3)
    start = utc("2023-12-30T00:00")
    receipts, lines, runs = [], [], []
    for receipt_id in range(4000):
        created_at = start + timedelta(days=receipt_id // 1000)
        delay_hours = rng.uniform(30, 60) if rng.random() < 0.03 else rng.uniform(6, 20)
        if receipt_id % 97:
            receipts.append(
                (
                    receipt_id,
                    created_at.date(),
                    created_at + timedelta(hours=delay_hours),
                )
            )
        for line_no in range(3):
            item_code = (
                f"item-{int(3100 * rng.random() ** 4)}" if rng.random() < 0.99 else None
            )
            lines.append(
                (
                    receipt_id,
                    line_no,
                    item_code,
                    rng.randint(-2, 90),
                    f"w{(receipt_id + line_no // 2) % 21}",
                )
            )
    routes = [(f"job-{n}", f"w{n % 20}", f"shop-{n}") for n in range(25)]
    for job, _, _ in routes:
        for day_offset in range(1, 5):
            for hour in rng.choice([[1], [1], [1, 20]]):
                run_time = start + timedelta(days=day_offset, hours=hour)
                outcome = rng.choice(["ok", "ok", "empty", "failed"])
                runs.append(
                    (
                        f"run-{len(runs)}",
                        job,
                        run_time,
                        True,
                        False,
                        None,
                        None,
                        outcome,
                        run_time,
                    )
                )
    return {
        "receipts": receipts,
        "receipt_lines": lines,
        "item_master": [
            (f"item-{n}", n % 4, rng.choice([None, 0, 7, 50])) for n in range(3000)
        ],
        "item_groups": [(0, 25), (1, 100), (2, None)],
        "item_units": [(f"item-{n}", n % 2, "P") for n in range(0, 3000, 3)],
        "units": [(0, "I6"), (1, "Y10")],
        "unit_conversions": [(0, 6), (1, 10)],
        "routes": routes,
        "sync_runs": runs,
    }


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that collects the physical plan of every DataFrame written inside the block, from any thread."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def write_spy(df: DataFrame):
        plans.append(_get_executed_plan(df))
        return get_writer(df)

    with patch.object(df_class, "write", property(write_spy)):
        yield plans


def verify_and_capture_plans(
    spark: SparkSession, query: Callable[..., DataFrame], sql: str, data_dir: str
) -> str:
    """Assert that the result of `query` is non-empty and matches `sql`, and return the physical plans it runs."""
    with session_settings(spark, MIDSIZE_SETTINGS), written_plans(spark) as plans:
        result = query(spark, data_dir)
        plans.append(_get_executed_plan(result))
        assert assert_matches_sql(result, sql, data_dir) > 0
    return "\n".join(plans)


def count(pattern: str, plans: str) -> int:
    return len(re.findall(pattern, plans))
