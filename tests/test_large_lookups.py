"""Test joins that avoid shuffling receipt lines when the lookup table is too large to broadcast.

Their results must match those of plain joins.
"""

import pytest
from pyspark.sql import functions as F

from crossdock.operators.joins import _find_frequent_keys, clustered
from crossdock.operators.ordered import WEIGHT, number_rows
from crossdock.operators.receipts import join_items, join_receipt_lines
from tests.midsize import HEADER_SHUFFLE_PATTERN, MIDSIZE_SETTINGS, count
from tests.support import get_physical_plan, collect_sorted_rows, session_settings

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.mark.parametrize(
    ("receipt_id", "how", "shuffles"),
    [
        *(("id * 2 - 3000", how, 0) for how in JOIN_TYPES),
        pytest.param("id * 1000", "inner", 1, id="scattered ids"),
        pytest.param("id DIV 2", "left", 1, id="repeated headers"),
        pytest.param("nullif(id % 1500, 7)", "left", 0, id="one id on two dates"),
    ],
)
def test_header_join_avoids_shuffle_when_receipt_ids_are_dense(
    spark, receipt_id, how, shuffles
):
    date_expr = "date_from_unix_date(int(id DIV 500)) AS created_date"
    receipts_df = spark.range(3000).selectExpr(f"{receipt_id} AS receipt_id", date_expr)
    lines_df = spark.range(-3100, 3100).selectExpr(
        "0 AS line_no", "nullif(id, 4) AS receipt_id"
    )
    with session_settings(spark, MIDSIZE_SETTINGS):
        joined_df = join_receipt_lines(receipts_df, lines_df, how)
        assert count(HEADER_SHUFFLE_PATTERN, get_physical_plan(joined_df)) == shuffles
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            lines_df.join(receipts_df, "receipt_id", how)
        )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_item_join_broadcasts_frequent_items(spark, how):
    item_code_expr = "string(nullif(IF(id % 2 = 0, id % 20, id), 4)) AS item_code"
    lines_df = spark.range(6000).selectExpr(
        "id AS receipt_id", "0 AS line_no", item_code_expr
    )
    items_df = spark.range(3000).selectExpr(
        "id AS group_id", "string(nullif(id % 2000, 6)) AS item_code"
    )
    with session_settings(spark, MIDSIZE_SETTINGS):
        joined_df = join_items(lines_df, items_df, how)
        assert count(
            r"BroadcastHashJoin \[item_code#\d+\], \[item_code#\d+\]",
            get_physical_plan(joined_df),
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            lines_df.join(items_df, "item_code", how)
        )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_quantities_are_downcast_for_shuffle_without_precision_loss(spark, how):
    item_code_expr = "string(IF(id % 2 = 0, id % 20, id)) AS item_code"
    quantity_literals = "'0.000001', '999999999999.999999', '1000000000000', '-9999999999999.999999', NULL"
    quantity_expr = (
        f"CAST(array({quantity_literals})[int(id % 5)] AS decimal(19, 6)) AS quantity"
    )
    lines_df = spark.range(6000).selectExpr(
        "id AS receipt_id", "0 AS line_no", item_code_expr, quantity_expr
    )
    items_df = spark.range(3000).selectExpr("id AS group_id", "string(id) AS item_code")
    with session_settings(spark, MIDSIZE_SETTINGS):
        joined_df = join_items(lines_df, items_df, how)
        expected_df = lines_df.join(items_df, "item_code", how)
        assert (
            count(
                r"try_cast\(quantity#\d+ as decimal\(18,6\)\) AS quantity",
                get_physical_plan(joined_df),
            )
            == 1
        )
        assert (joined_df.dtypes, collect_sorted_rows(joined_df)) == (
            expected_df.dtypes,
            collect_sorted_rows(expected_df),
        )


def test_find_frequent_keys_respects_size_limit(spark):
    df = spark.range(20_000).selectExpr("IF(id % 2 = 0, id % 10, id) AS key")
    assert collect_sorted_rows(_find_frequent_keys(df, "key", 50)) == [
        (0,),
        (2,),
        (4,),
        (6,),
        (8,),
    ]
    assert _find_frequent_keys(df.where("key > 10"), "key", 50) is None


@pytest.mark.parametrize("said_to_be_hot", [0, 9])
def test_row_numbers_are_independent_of_hot_key_estimate(
    spark, as_if_large, said_to_be_hot
):
    df = spark.range(90).selectExpr("id", "id % 3 AS key")
    weights_df = (
        spark.range(10)
        .toDF("key")
        .withColumn(WEIGHT, F.when(F.col("key") == said_to_be_hot, 500).otherwise(1))
    )
    numbered_df = number_rows(df, ["key"], ["id"], "place", hot_in=weights_df)
    assert collect_sorted_rows(numbered_df, "id", "place") == [
        (n, n // 3) for n in range(90)
    ]


def test_clustering_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(60_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    partition_ids_df = clustered(df, ["key"], ["id"], df).select(
        F.spark_partition_id().alias("task")
    )
    assert (
        max(size for _, size in partition_ids_df.groupBy("task").count().collect())
        < 60_000 / 4
    )
