"""Run the models on a data directory. Models with a training cutoff also return actuals for evaluation."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crossdock.models.failures import predict_failure_risk
from crossdock.models.forecast import forecast_lines
from crossdock.models.percentages import suggest_percentages
from crossdock.models.seasons import cluster_by_seasonality
from crossdock.sources.tables import read_tables


def forecast_route_volume(
    spark: SparkSession, data_dir: str, last_training_day: date = date(2024, 3, 24)
) -> DataFrame:
    """Forecast each route's daily transfer line count for the 14 days after `last_training_day`."""
    return forecast_lines(read_tables(spark, data_dir), last_training_day)


def suggest_item_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an allocation percentage for every item based on its group, pack sizes and received quantities."""
    return suggest_percentages(read_tables(spark, data_dir))


def predict_run_failures(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Predict the failure probability of each production run from `cutoff` onward, as of its start time."""
    return predict_failure_risk(read_tables(spark, data_dir).sync_runs, cutoff)


def cluster_item_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into four clusters by receipt seasonality, as a basis for seasonal percentages."""
    return cluster_by_seasonality(read_tables(spark, data_dir))
