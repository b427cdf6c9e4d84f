"""Test that each model beats a naive baseline on held-out rows, has no data leakage and is deterministic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossdock.definitions import load_sql_definition
from crossdock.models import queries
from crossdock.models.failures import predict_failure_risk
from crossdock.models.forecast import forecast_lines
from crossdock.models.percentages import suggest_percentages
from crossdock.models.seasons import cluster_by_seasonality
from crossdock.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    day,
    collect_sorted_rows,
    utc,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(spark, sample_data):
    return read_tables(spark, sample_data)


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_forecast_beats_mean_baseline_without_lookahead(spark, tables, sample_data):
    forecast_df = queries.forecast_route_volume(spark, sample_data)
    forecast_pdf = to_pandas(forecast_df)
    assert (forecast_pdf.predicted_lines >= 0).all()
    abs_errors = (
        forecast_pdf[["predicted_lines", "baseline_lines"]]
        .sub(forecast_pdf.actual_lines, axis=0)
        .abs()
        .sum()
    )
    assert abs_errors.predicted_lines <= 0.9 * abs_errors.baseline_lines

    history_tables = tables.replace(
        receipts=tables.receipts.where("created_date <= '2024-03-24'").repartition(3)
    )
    history_forecast_df = forecast_lines(history_tables, day("2024-03-24"))
    assert collect_sorted_rows(
        history_forecast_df.drop("actual_lines")
    ) == collect_sorted_rows(forecast_df.drop("actual_lines"))


def test_forecast_baseline_and_actuals_match_sql(spark, awkward_data):
    expected_sql = f"""
        WITH volume AS ({load_sql_definition("preview_requests")}), means AS (
            SELECT from_warehouse, to_warehouse, unnest(generate_series(1, 14))::INT AS ahead,
                   sum(line_count) / (DATE '2024-03-25' - (SELECT min(business_date) FROM volume)) AS baseline_lines
            FROM volume WHERE business_date <= DATE '2024-03-24' GROUP BY 1, 2)
        SELECT business_date, from_warehouse, to_warehouse, baseline_lines, coalesce(line_count, 0) AS actual_lines
        FROM (SELECT *, DATE '2024-03-24' + ahead AS business_date FROM means)
        LEFT JOIN volume USING (business_date, from_warehouse, to_warehouse)"""
    forecast_df = queries.forecast_route_volume(spark, awkward_data)
    assert assert_matches_sql(
        forecast_df.drop("predicted_lines"), expected_sql, awkward_data
    )


def test_suggestions_beat_median_baseline_without_target_leakage(
    spark, tables, sample_data
):
    suggestions_pdf = to_pandas(
        queries.suggest_item_percentages(spark, sample_data)
    ).set_index("item_code")
    assert (
        len(suggestions_pdf) == tables.item_master.count()
        and suggestions_pdf.index.is_unique
    )
    assert (
        np.isfinite(suggestions_pdf.suggested_pct) & (suggestions_pdf.suggested_pct > 0)
    ).all()
    actual_pct = suggestions_pdf.own_pct.dropna().astype(float)
    assert (suggestions_pdf.suggested_pct - actual_pct).abs().mean() <= 0.6 * (
        actual_pct - actual_pct.median()
    ).abs().mean()

    item_code = actual_pct.index[0]
    perturbed_pct = F.when(F.col("item_code") == item_code, 9000).otherwise(
        F.col("item_pct")
    )
    items_df = tables.item_master.withColumn("item_pct", perturbed_pct).repartition(3)
    perturbed_pdf = to_pandas(
        suggest_percentages(tables.replace(item_master=items_df))
    ).set_index("item_code")
    assert (
        perturbed_pdf.suggested_pct[item_code]
        == suggestions_pdf.suggested_pct[item_code]
    )


@pytest.mark.parametrize(
    ("own", "expected"),
    [([10, None, 0], [None, None]), ([10, 40, None], [40, 10])],
)
def test_suggestions_require_two_training_examples(spark, tmp_path, own, expected):
    data_dir = write_tables(
        tmp_path, item_master=[(code, None, pct) for code, pct in zip("abc", own)]
    )
    first, second, third = (
        pct
        for _, _, pct in collect_sorted_rows(
            queries.suggest_item_percentages(spark, data_dir)
        )
    )
    assert [first, second] == pytest.approx(expected)
    assert third is None if first is None else 9.99 < third < 40.01


@pytest.mark.parametrize("data", ["sample_data", "larger_data"])
def test_failure_risk_meets_auc_threshold(spark, request, data):
    risks_pdf = to_pandas(
        queries.predict_run_failures(spark, request.getfixturevalue(data))
    )
    assert risks_pdf.failure_risk.between(0, 1).all()
    positive_scores, negative_scores = (
        risks_pdf.failure_risk[risks_pdf.failed == label].to_numpy()
        for label in (True, False)
    )
    assert np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2 >= 0.72


def test_failure_risk_uses_only_data_known_at_request_time(
    spark, any_size, awkward_data
):
    runs_df = read_tables(spark, awkward_data).sync_runs
    cutoff = utc("2024-03-01")
    labelled_df = runs_df.where(
        F.col("prod_flag") & F.col("outcome").isin("ok", "empty", "failed")
    )
    scored_df = labelled_df.where(F.col("requested_at") >= cutoff)
    risk_by_run = dict(
        collect_sorted_rows(
            predict_failure_risk(runs_df, cutoff), "run_id", "failure_risk"
        )
    )
    assert sorted(risk_by_run) == [
        run_id for (run_id,) in collect_sorted_rows(scored_df, "run_id")
    ]

    run = scored_df.where("finished_at < requested_at").first()
    is_future_outcome = (F.col("run_id") == run.run_id) | (
        F.col("finished_at") >= run.requested_at
    )
    flipped_outcome = F.when(F.col("outcome") == "failed", "ok").otherwise("failed")
    perturbed_df = labelled_df.withColumn(
        "outcome",
        F.when(is_future_outcome, flipped_outcome).otherwise(F.col("outcome")),
    ).repartition(3)
    assert (
        dict(
            collect_sorted_rows(
                predict_failure_risk(perturbed_df, cutoff), "run_id", "failure_risk"
            )
        )[run.run_id]
        == risk_by_run[run.run_id]
    )


def test_runs_are_scored_without_training_data(spark, awkward_data):
    risks_df = predict_failure_risk(
        read_tables(spark, awkward_data).sync_runs, utc("2000-01-01")
    )
    assert collect_sorted_rows(risks_df.select("failure_risk").distinct()) == [(0.5,)]


def test_clusters_are_compact_and_deterministic_with_correct_distances(
    spark, tables, sample_data
):
    clusters_df = queries.cluster_item_seasons(spark, sample_data)
    clusters_pdf = to_pandas(clusters_df).set_index("item_code").sort_index()
    with connect_duckdb(sample_data) as connection:
        lines_pdf = connection.sql(
            """SELECT item_code, month(created_date) AS month
               FROM receipt_lines JOIN receipts USING (receipt_id) JOIN item_master USING (item_code)"""
        ).df()
    monthly_counts = (
        lines_pdf.value_counts()
        .unstack(fill_value=0)
        .loc[lambda pdf: pdf.sum(axis=1) >= 10]
    )
    profiles = monthly_counts.div(monthly_counts.sum(axis=1), axis=0)

    assert clusters_pdf.line_count.to_dict() == monthly_counts.sum(
        axis=1
    ).to_dict() and set(clusters_pdf.cluster_id) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        profiles - profiles.groupby(clusters_pdf.cluster_id).transform("mean"), axis=1
    )
    assert clusters_pdf.centre_distance.to_numpy() == pytest.approx(
        distances, abs=1e-12
    )
    assert (distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    repartitioned_tables = tables.replace(
        receipt_lines=tables.receipt_lines.repartition(5)
    )
    assert collect_sorted_rows(
        cluster_by_seasonality(repartitioned_tables)
    ) == collect_sorted_rows(clusters_df)


def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        receipts=[(1, "2024-01-15", "2024-01-15")],
        receipt_lines=[(1, n, "ab"[n % 2], None, None) for n in range(21)],
        item_master=[("a", None, None), ("b", None, None)],
    )
    assert collect_sorted_rows(queries.cluster_item_seasons(spark, data_dir)) == [
        ("a", 11, 0, 0.0),
        ("b", 10, 0, 0.0),
    ]
