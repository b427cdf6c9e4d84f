"""Resolve the parameters of recorded sync runs and the data available when each one started."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.functions.dates import BUSINESS_TIMEZONE, to_local_date, parse_iso_date
from crossdock.functions.quantities import QUANTITY_TOTAL_TYPE
from crossdock.operators.joins import lookup_join
from crossdock.operators.ordered import add_running_aggregates, running_sum
from crossdock.operators.routes import SOURCE_DAY_KEY
from crossdock.sources.scratch import materialize_if_large


def is_successful_run() -> Column:
    """Return true for a run that created its request or had nothing to transfer. Never null."""
    return F.coalesce(F.col("outcome").isin("ok", "empty"), F.lit(False))


def filter_production_runs(runs: DataFrame) -> DataFrame:
    """Keep the runs started in production mode, which takes precedence when both mode flags are set."""
    return runs.where("prod_flag")


def resolve_business_date(
    runs: DataFrame, timezone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Add `mode`, `business_date` and `used_fallback`.

    A valid `date_from` supplies the date as written. Anything else falls back to the calendar day before the
    run's local date, which can differ from 24 hours earlier around a daylight saving transition.
    """
    requested_date = F.col("_chosen")
    resolved_df = runs.withColumn("_chosen", parse_iso_date("date_from")).withColumns(
        {
            "mode": F.when(F.col("prod_flag"), "prod").otherwise("test"),
            "business_date": F.coalesce(
                requested_date, F.date_sub(to_local_date("requested_at", timezone), 1)
            ),
            "used_fallback": requested_date.isNull(),
        }
    )
    return resolved_df.drop("_chosen")


def join_job_routes(
    runs: DataFrame, routes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each run to its job's route. An inner join drops the runs of jobs that are not configured."""
    return lookup_join(runs, routes, ["job"], how, spread=["run_id"], hot_in=runs)


def resolve_production_runs(runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the production runs of configured jobs, with the business date and route that each one processed."""
    return join_job_routes(resolve_business_date(filter_production_runs(runs)), routes)


def get_successful_sync_runs(runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the successful production runs, which mark their business date and route as synced."""
    return resolve_production_runs(runs.where(is_successful_run()), routes)


def failed_runs(runs: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the production runs that reported a failure, with their business date and route."""
    return resolve_production_runs(runs.where(F.col("outcome") == "failed"), routes)


def add_totals_as_of_run(
    runs: DataFrame, lines: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Add the `line_count` and `total_quantity` of the planned `lines` that had been loaded when each run started.

    `runs` must have `run_id`, `requested_at`, `business_date` and `from_warehouse`. Arrivals and runs are unioned into
    one timeline per date and source and summed cumulatively, which avoids joining runs to lines. If `lines` is
    pre-aggregated, `weight_col` names the column that holds each row's line count.
    """
    arrivals = lines.groupBy(
        *SOURCE_DAY_KEY, F.col("loaded_at").alias("requested_at")
    ).agg(
        F.sum(weight_col or F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_quantity"),
    )
    # Arrivals have a null run_id, so they sort before runs with the same timestamp.
    timeline = add_running_aggregates(
        materialize_if_large(runs.unionByName(arrivals, allowMissingColumns=True)),
        SOURCE_DAY_KEY,
        ["requested_at", "run_id"],
        line_count=running_sum("_lines"),
        total_quantity=running_sum("_quantity"),
    )
    total_quantity = F.col("total_quantity").cast(QUANTITY_TOTAL_TYPE)
    return timeline.where(F.col("run_id").isNotNull()).select(
        *runs.columns, "line_count", total_quantity
    )
