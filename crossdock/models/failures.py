"""Predict the probability that a production run fails, using features available at its start."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.dates import to_local_date
from crossdock.operators.ordered import running_max, add_running_aggregates, running_sum
from crossdock.operators.runs import filter_production_runs, is_successful_run
from crossdock.sources.scratch import materialize_with_summary

# Each job's failure rate is smoothed with a prior of one failure in this many runs.
PRIOR_RUNS = 15
RECENT_DAYS = 3


def predict_failure_risk(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the predicted `failure_risk` and the `failed` label for each production run from `cutoff` onward.

    Trains a logistic regression on runs that finished before `cutoff`. The features are the run's weekday
    and arguments, and its job's history as of the run's start.
    """
    failed = F.col("outcome") == "failed"
    labeled_runs = (
        filter_production_runs(runs)
        .where(is_successful_run() | failed)
        .withColumn("failed", failed)
    )
    features = _build_features()
    is_before_cutoff = F.col("requested_at") < cutoff
    is_training = F.coalesce(
        is_before_cutoff & (F.col("finished_at") < cutoff), F.lit(False)
    ).alias("trains")
    features_df = _add_job_history(labeled_runs).select(
        "run_id",
        "job",
        "failed",
        "requested_at",
        is_training,
        *(value.alias(name) for name, value in features.items()),
    )
    features_df, (training_count, failure_count) = materialize_with_summary(
        features_df,
        F.struct(F.count_if("trains"), F.count_if(F.col("trains") & F.col("failed"))),
    )
    if 0 < failure_count < training_count:
        risk = _fit(features_df.where("trains"), list(features))
    else:
        risk = F.lit((failure_count + 1) / (training_count + 2))
    return features_df.where(~is_before_cutoff).select(
        "run_id", "job", "failed", risk.alias("failure_risk")
    )


def _add_job_history(runs: DataFrame) -> DataFrame:
    """Add point-in-time counts and latest results from the job's runs that finished strictly before each run started."""
    # Clamp the finish time to the start time so that clock skew cannot leak a run's result into its own features.
    known_at = F.when(
        F.col("finished_at").isNotNull(), F.greatest("finished_at", "requested_at")
    )
    events = runs.select(
        "*", F.posexplode(F.array("requested_at", known_at)).alias("is_result", "at")
    )
    is_result = F.col("is_result") == 1
    is_failure = is_result & F.col("failed")
    result = F.struct("at", "failed")
    timeline = add_running_aggregates(
        events.dropna(subset="at"),
        ["job"],
        ["at", "is_result", "run_id"],
        results=running_sum("is_result"),
        failures=running_sum(is_failure.cast("int")),
        last=running_max(F.when(is_result, result)),
        last_scheduled=running_max(F.when(is_result & _is_scheduled(), result)),
        last_failure_at=running_max(F.when(is_failure, F.col("at"))),
    )
    return timeline.where(~is_result)


def _is_scheduled() -> Column:
    return F.col("date_from").isNull()


def _build_features() -> dict[str, Column]:
    odds = (F.col("failures") + 1) / (
        F.col("results") - F.col("failures") + PRIOR_RUNS - 1
    )
    days_since_failure = (
        F.unix_seconds("requested_at") - F.unix_seconds("last_failure_at")
    ) / 86_400
    weekday = F.weekday(to_local_date("requested_at"))
    flags = {
        "last_failed": F.col("last.failed"),
        # A successful manual rerun during the day is weak evidence that the nightly failure is resolved.
        "last_night_failed": _is_scheduled() & F.col("last_scheduled.failed"),
        "failed_recently": days_since_failure < RECENT_DAYS,
        "is_scheduled": _is_scheduled(),
        **{f"weekday_{day}": weekday == day for day in range(6)},
    }
    indicators = {
        name: F.when(flag, 1.0).otherwise(0.0) for name, flag in flags.items()
    }
    return {"job_log_odds": F.round(F.log(odds), 1), **indicators}


def _fit(training_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return its risk expression. Features have low cardinality, so it trains on count-weighted rows."""
    weighted_df = training_df.groupBy(
        *feature_cols, F.col("failed").cast("double").alias("label")
    ).count()
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(weightCol="count", regParam=1e-3).fit(assembled_df)
    # Round for determinism: the trailing digits depend on the order in which partitions were summed.
    weights = [round(float(weight), 6) for weight in model.coefficients]
    log_odds = sum(
        (weight * F.col(name) for weight, name in zip(weights, feature_cols)),
        F.lit(round(model.intercept, 6)),
    )
    return 1 / (1 + F.exp(-log_odds))
