"""Test that skew-handling operators return exact results and spread hot keys across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from crossdock.operators import ordered
from crossdock.operators.joins import lookup_join
from crossdock.operators.ordered import (
    SLICE,
    lower_median,
    running_max,
    add_running_aggregates,
    slice_hot_groups,
    running_sum,
)
from crossdock.operators.sequential import Recurrence, scan_groups
from tests.support import (
    LARGE_INPUT_SETTINGS,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

SCHEMA = "key string, turn long, value long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    keys = ["hot"] * 6 + [None] * 3 + list("abcdef")
    return [
        (rng.choice(keys), turn, rng.choice([None, *range(-5, 20)]))
        for turn in rng.sample(range(600), 600)
    ]


def group_rows_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("sampled", [True, False])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, rows, how, sampled):
    facts_df = frame(spark, SCHEMA, rows)
    lookup_df = frame(
        spark,
        "key string, extra int",
        [("hot", 1), ("hot", 2), ("a", None), (None, 3), ("unused", 4)],
    )
    joined_df = lookup_join(
        facts_df, lookup_df, ["key"], how, hot_in=facts_df if sampled else None
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    facts_df = spark.range(300_000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(300_000).toDF("key")
    with session_settings(
        spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = lookup_join(
            facts_df, lookup_df, ["key"], spread=["id"], hot_in=facts_df
        )
        partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"))
        partition_sizes = [
            size for _, size in partition_ids_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 2 * 300_000 / 32


def test_lookup_join_broadcasts_only_below_threshold(spark):
    facts_df = spark.range(10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(facts_df, spark.range(100), ["id"], "left")
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts_df, spark.range(1000), ["id"], "left")
        )


def test_running_aggregates_match_reference_loop(spark, any_size, rows):
    expected = []
    for group in group_rows_by_key(rows):
        for position, row in enumerate(group):
            preceding = [value for _, _, value in group[:position] if value is not None]
            group_total = sum(value or 0 for _, _, value in group)
            expected.append(
                (
                    *row,
                    sum(preceding),
                    sum(preceding) + (row[2] or 0),
                    group_total,
                    max(preceding, default=None),
                )
            )
    aggregates = {
        name: running_sum("value", name) for name in ("before", "so_far", "group")
    }
    result = add_running_aggregates(
        frame(spark, SCHEMA, rows),
        ["key"],
        ["turn"],
        **aggregates,
        peak=running_max("value", "before"),
    )
    assert set(collect_sorted_rows(result)) == set(expected) and result.count() == len(
        rows
    )


def test_global_running_aggregate_ranks_rows_without_single_partition(spark, rows):
    ranked_df = add_running_aggregates(
        frame(spark, SCHEMA, rows), [], [F.desc("turn")], place=running_sum(F.lit(1))
    )
    assert (
        "SinglePartition"
        not in get_physical_plan(ranked_df).split("BroadcastExchange")[0]
    )
    assert collect_sorted_rows(ranked_df, "turn", "place") == [
        (turn, 600 - turn) for turn in range(600)
    ]


def test_only_hot_groups_are_sliced(spark, as_if_large, rows):
    groups = slice_hot_groups(frame(spark, SCHEMA, rows), ["key"], ["turn"])
    assert collect_sorted_rows(groups.sliced.select("key").distinct()) == [
        (None,),
        ("hot",),
    ]
    assert (
        max(size for _, size in groups.sliced.groupBy(SLICE).count().collect())
        < len(rows) / 8
    )
    assert set(
        collect_sorted_rows(groups.whole)
        + collect_sorted_rows(groups.sliced.drop(SLICE))
    ) == set(rows)


def test_skips_materialization_when_no_group_is_hot(spark, monkeypatch):
    monkeypatch.setattr(
        ordered, "materialize", lambda df: pytest.fail("the rows were stored")
    )
    df = spark.range(100_000).selectExpr("id", "id % 200 AS key")
    # Each group exceeds the average partition size but still fits easily in a single task.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "100k",
        "spark.sql.shuffle.partitions": "1000",
    }
    with session_settings(spark, settings):
        assert slice_hot_groups(df, ["key"], ["id"]).whole is df


def test_lower_median(spark, any_size):
    counts = [
        ("even", 1, 2),
        ("even", 9, 2),
        ("odd", 1, 1),
        ("odd", 5, 1),
        ("odd", 9, 1),
        ("top", 1, 2),
        ("top", 7, 3),
    ]
    medians_df = lower_median(
        frame(spark, "key string, value int, n long", counts), ["key"], "value", "n"
    )
    assert collect_sorted_rows(medians_df) == [
        ("even", 1, 4),
        ("odd", 5, 3),
        ("top", 7, 5),
    ]


def reference_scan(rows, step, initial_state):
    expected = set()
    for group in group_rows_by_key(rows):
        state = initial_state
        for row in group:
            state = step(state, row[1])
            expected.add((*row, state))
    return expected


def test_scan_is_exact_when_state_depends_on_full_history(
    spark, any_size, rows, folded_rows
):
    def step(checksum, turn):
        return (checksum * 31 + turn) % 1_000_003

    recurrence = Recurrence(
        lambda state, row: {"checksum": step(state["checksum"], row["turn"])},
        {"checksum": 7},
    )
    result = scan_groups(frame(spark, SCHEMA, rows), ["key"], ["turn"], recurrence)
    assert "Arrow" not in get_physical_plan(
        result
    ) and "Python" not in get_physical_plan(result)
    assert set(collect_sorted_rows(result)) == reference_scan(rows, step, 7)
    assert sum(folded_rows) <= 5 * len(rows)


@pytest.mark.parametrize("every", [3, 550])
def test_scan_needs_few_passes_when_state_resets_or_rarely_changes(
    spark, as_if_large, folded_rows, every
):
    def step(state, row):
        return {
            "mark": F.when(row["turn"] % every == 1, row["turn"]).otherwise(
                state["mark"]
            )
        }

    rows = [("hot", turn, 0) for turn in range(600)]
    result = scan_groups(
        frame(spark, SCHEMA, rows), ["key"], ["turn"], Recurrence(step, {"mark": 0})
    )
    assert set(collect_sorted_rows(result)) == reference_scan(
        rows, lambda mark, turn: turn if turn % every == 1 else mark, 0
    )
    assert len(folded_rows) <= 3
