"""Forecast the daily transfer line count per route for staff planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.operators.documents import REQUEST_KEY
from crossdock.operators.routes import SOURCE_DAY_KEY, attach_route
from crossdock.plans.transfers import planned_lines
from crossdock.sources.scratch import materialize_with_summary
from crossdock.sources.tables import Tables

RECENT_WEEKS = 8


def forecast_lines(
    tables: Tables, last_training_day: date, days_ahead: int = 14
) -> DataFrame:
    """Return `predicted_lines` per route for the days after `last_training_day`, with a mean baseline and actuals.

    Volume depends mostly on the weekday, and outlier receipts skew the mean. The forecast averages two
    medians: the source's median for that weekday, which is noisy for low-volume sources, and the recent
    network-wide median for that weekday, scaled by the source's share of volume.
    """
    daily_counts = (
        planned_lines(tables).groupBy(*SOURCE_DAY_KEY).agg(F.count("*").alias("lines"))
    )
    is_training = F.col("business_date") <= last_training_day
    daily_counts, (first_day, total_training_lines) = materialize_with_summary(
        daily_counts,
        F.struct(F.min("business_date"), F.sum(F.when(is_training, F.col("lines")))),
    )
    first_day = min(first_day or last_training_day, last_training_day)
    training_df = daily_counts.where(is_training).withColumn(
        "weekday", F.weekday("business_date")
    )

    recent_start = max(
        first_day, last_training_day - timedelta(weeks=RECENT_WEEKS, days=-1)
    )
    recent_df = training_df.where(F.col("business_date") >= recent_start)
    network_daily_counts = recent_df.groupBy("business_date", "weekday").agg(
        F.sum("lines").alias("lines")
    )
    # At most seven rows, so it is safe to broadcast.
    network_medians = network_daily_counts.groupBy("weekday").agg(
        _weekday_median(recent_start, last_training_day).alias("network")
    )
    source_medians = training_df.groupBy("from_warehouse", "weekday").agg(
        _weekday_median(first_day, last_training_day).alias("own")
    )

    forecast_dates = F.sequence(
        F.date_add(F.lit(last_training_day), 1),
        F.date_add(F.lit(last_training_day), days_ahead),
    )
    forecast_df = (
        training_df.groupBy("from_warehouse")
        .agg(F.sum("lines").alias("total"))
        .withColumn("business_date", F.explode(forecast_dates))
        .withColumn("weekday", F.weekday("business_date"))
        .join(F.broadcast(network_medians), "weekday", "left")
        .join(source_medians, ["from_warehouse", "weekday"], "left")
        .join(daily_counts.where(~is_training), list(SOURCE_DAY_KEY), "left")
    )
    scaled_network_median = (
        F.zeroifnull("network") * F.col("total") / total_training_lines
    )
    return attach_route(forecast_df, tables.routes).select(
        *REQUEST_KEY,
        ((F.zeroifnull("own") + scaled_network_median) / 2).alias("predicted_lines"),
        (F.col("total") / ((last_training_day - first_day).days + 1)).alias(
            "baseline_lines"
        ),
        F.zeroifnull("lines").alias("actual_lines"),
    )


def _weekday_median(first_day: date, last_day: date) -> Column:
    """Return an aggregate for the median `lines` of one `weekday` in a date range, counting missing days as 0.

    Each group has at most one row per week.
    """
    days_until_first = F.pmod(F.col("weekday") - first_day.weekday(), F.lit(7))
    day_count = (
        F.floor(((last_day - first_day).days - days_until_first) / 7) + 1
    ).cast("int")
    counts_desc = F.sort_array(F.collect_list("lines"), asc=False)
    upper, lower = (
        F.zeroifnull(F.get(counts_desc, F.shiftright(day_count - offset, 1)))
        for offset in (1, 0)
    )
    return (upper + lower) / 2
