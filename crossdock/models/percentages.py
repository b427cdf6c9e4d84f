"""Suggest an allocation percentage for every item, using a model trained on items that have an override."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from crossdock.operators.allocation import join_item_groups
from crossdock.operators.joins import lookup_join
from crossdock.operators.packs import keep_positive_quantity
from crossdock.plans.items import add_pack_sizes
from crossdock.sources.scratch import materialize, materialize_with_summary
from crossdock.sources.tables import Tables

NUM_FOLDS = 5
# Factors in fitting order, each mapped to a smoothing pseudo-count that
# shrinks the effects of rare values toward zero.
FACTORS = {"overall": 0, "item_group": 1, "packing": 10, "quantity_band": 20}

# Sum logarithms as decimals for determinism, because floating-point sums depend on row order.
_LOG_DECIMAL_TYPE = DecimalType(8, 6)


def suggest_percentages(tables: Tables) -> DataFrame:
    """Return each item's `own_pct`, if any, and a `suggested_pct`, which is null unless at least two items have overrides.

    The model is multiplicative: the group percentage, or the geometric mean as a fallback, times one learned
    effect per factor. Predictions are out-of-fold to prevent target leakage, so a suggestion that differs
    widely from an item's override is independent evidence about that item.
    """
    label = F.col("label")
    items, (label_count, label_sum) = materialize_with_summary(
        _build_features(tables), F.struct(F.count(label), F.sum(label))
    )
    if label_count < 2:
        return items.select(
            "item_code", "own_pct", F.lit(None).cast("double").alias("suggested_pct")
        )

    fitted = materialize(_fit(items.where(label.isNotNull())))
    scored = lookup_join(
        items,
        fitted.select("fold", "typical").distinct(),
        ["fold"],
        "left",
        spread=["item_code"],
    )
    for factor in FACTORS:
        effects = fitted.select("fold", factor, f"{factor}_effect").distinct()
        scored = lookup_join(
            scored, effects, ["fold", factor], "left", spread=["item_code"]
        )

    # Fallback for a fold without a model, which only happens when it contains all the labeled items.
    leave_one_out_mean = (F.lit(label_sum) - F.zeroifnull(label)) / (
        label_count - label.isNotNull().cast("int")
    )
    baseline = F.coalesce("group_log", "typical", leave_one_out_mean)
    log_estimate = sum(
        (F.zeroifnull(f"{factor}_effect") for factor in FACTORS), baseline
    )
    return scored.select(
        "item_code", "own_pct", F.exp(log_estimate).alias("suggested_pct")
    )


def _log_if_positive(col_name: str) -> Column:
    return F.when(F.col(col_name) > 0, F.log(col_name)).cast(_LOG_DECIMAL_TYPE)


def _build_features(tables: Tables) -> DataFrame:
    # Bucket items by typical received quantity, in powers of four.
    band = F.floor(F.avg(F.floor(F.log2("quantity"))) / 2).alias("band")
    bands = keep_positive_quantity(tables.receipt_lines).groupBy("item_code").agg(band)
    groups = tables.item_groups.withColumn("known_group", F.col("group_id"))
    items = add_pack_sizes(
        join_item_groups(tables.item_master, groups, "left"), tables
    ).join(bands, "item_code", "left")
    return items.select(
        "item_code",
        F.when(F.col("item_pct") > 0, F.col("item_pct")).alias("own_pct"),
        _log_if_positive("item_pct").alias("label"),
        _log_if_positive("group_pct").alias("group_log"),
        F.pmod(F.xxhash64("item_code"), F.lit(NUM_FOLDS)).alias("fold"),
        F.lit("all").alias("overall"),
        F.coalesce(F.col("known_group").cast("string"), F.lit("none")).alias(
            "item_group"
        ),
        F.concat_ws("/", F.col("inner_pack") > 1, F.col("outer_pack") > 1).alias(
            "packing"
        ),
        F.coalesce(F.col("band").cast("string"), F.lit("none")).alias("quantity_band"),
    )


def _fit(training_df: DataFrame) -> DataFrame:
    """For each `fold`, fit the mean label (`typical`) and the effect of every factor value on the other folds.

    Rows are pre-aggregated by feature values, so the window functions run over groups rather than items.
    """
    example_count = F.col("examples")
    label_sum = F.col("labels")

    def smoothed_mean(total: Column, *keys: str, pseudo_count: int = 0) -> Column:
        window = Window.partitionBy("fold", *keys)
        return (
            F.sum(total).over(window)
            / (F.sum(example_count).over(window) + pseudo_count)
        ).cast(_LOG_DECIMAL_TYPE)

    group_stats = (
        training_df.groupBy(F.col("fold").alias("own_fold"), "group_log", *FACTORS)
        .agg(F.count("*").alias("examples"), F.sum("label").alias("labels"))
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1))))
        .where(F.col("fold") != F.col("own_fold"))
        .withColumn("typical", smoothed_mean(label_sum))
        .withColumn(
            "unexplained",
            label_sum - example_count * F.coalesce("group_log", "typical"),
        )
    )
    for factor, pseudo_count in FACTORS.items():
        effect_col = f"{factor}_effect"
        group_stats = group_stats.withColumn(
            effect_col,
            smoothed_mean(F.col("unexplained"), factor, pseudo_count=pseudo_count),
        )
        group_stats = group_stats.withColumn(
            "unexplained", F.col("unexplained") - example_count * F.col(effect_col)
        )
    return group_stats
