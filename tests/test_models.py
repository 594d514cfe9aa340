"""Tests for model invariants, accuracy on held-out data, and edge cases."""

from datetime import timedelta
from decimal import Decimal
from shutil import copyfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from dayloom import Span
from dayloom.jobs import JOBS
from dayloom.operators.factors import fit_two_factors
from dayloom.plans.models.demand import forecast_visits
from dayloom.plans.models.quality import quality_table
from tests.support import (
    day,
    date_range,
    make_df,
    query,
    collect_sorted_rows,
    write_tables,
)

MODELS = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("dayloom.plans.models")
]


def write_modified_dataset(data_dir, output_dir, table_name, replace_expr):
    """Copy offices and `table_name` to `output_dir`, replacing one column of `table_name`."""
    copyfile(f"{data_dir}/offices.parquet", output_dir / "offices.parquet")
    modified = duckdb.sql(
        f"SELECT * REPLACE ({replace_expr}) FROM '{data_dir}/{table_name}.parquet'"
    )
    modified.write_parquet(str(output_dir / f"{table_name}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).count() == 0


def test_two_factor_fit_recovers_rates_with_uneven_exposure(spark):
    rates = {(a, b): a * b for a in (0, 1, 3) for b in (2, 5, 7)}
    exposure = {cell: 1 + 9 * (i % 4) for i, cell in enumerate(rates)} | {(3, 7): 0}
    rows = [
        (*cell, exposure[cell], exposure[cell] * rate) for cell, rate in rates.items()
    ]
    cells_df = make_df(spark, "a int, b int, days int, n int", rows)
    fitted = collect_sorted_rows(
        fit_two_factors(cells_df, [], ("a", "b"), "days", "n"), "a", "b", "fitted_rate"
    )
    assert {row[:2]: row[2] for row in fitted} == pytest.approx(rates, rel=1e-10, abs=0)


def test_fit_handles_slow_convergence_and_raises_on_non_convergence(spark):
    def fit_rates(first_cell_count):
        rows = [
            (1, 1, 1, first_cell_count),
            (1, 2, 1, 1000),
            (2, 1, 1, 1000),
            (2, 2, 0, 0),
        ]
        cells_df = make_df(spark, "a int, b int, days int, n int", rows)
        return [
            row[-1]
            for row in collect_sorted_rows(
                fit_two_factors(cells_df, [], ("a", "b"), "days", "n")
            )
        ]

    assert fit_rates(first_cell_count=1) == pytest.approx(
        [1, 1000, 1000, 1e6], rel=1e-9
    )
    with pytest.raises(SparkRuntimeException, match="did not settle"):
        fit_rates(first_cell_count=0)


def test_seasonal_fit_is_multiplicative_and_preserves_marginal_totals(
    spark, awkward_data
):
    key_cols = ["office_id", "month", "day_class"]
    fit = (
        JOBS["seasonal_profile_fit"](spark, awkward_data)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    expected_cells = query(
        """
        SELECT office_id, month, day_class, count(DISTINCT dt) AS days, count(visit_id) AS visits
        FROM (
            SELECT *
            FROM (SELECT DISTINCT office_id FROM unique_visits JOIN reporting_days USING (dt)),
                reporting_days
        )
        LEFT JOIN unique_visits USING (office_id, dt)
        WHERE office_id IS NOT NULL
        GROUP BY ALL
        ORDER BY ALL
        """,
        awkward_data,
        uses="unique_visits, reporting_days",
    )
    actual_cells = [
        (*row.Index, row.day_count, row.visit_count) for row in fit.itertuples()
    ]
    assert actual_cells == [tuple(cell.values()) for cell in expected_cells]

    fit["expected"] = fit.day_count * fit.expected_per_day
    for factor in ("month", "day_class"):
        marginals = fit.groupby(["office_id", factor]).sum()
        np.testing.assert_allclose(
            marginals.expected, marginals.visit_count, rtol=1e-10
        )
    for _, rates in fit.expected_per_day.groupby("office_id"):
        assert np.linalg.matrix_rank(rates.unstack()) == 1


def test_forecast_beats_baselines_without_data_leakage(spark, sample_data, tmp_path):
    def run_forecast(data_dir, warehouse=None):
        forecast = JOBS["daily_visit_forecast"](spark, data_dir, warehouse).toPandas()
        return forecast.set_index(["office_id", "dt"]).sort_index()

    forecast = run_forecast(sample_data, str(tmp_path))
    grid = pd.DataFrame(
        query("SELECT * FROM calendar_grid", sample_data, uses="calendar_grid")
    )
    is_training = grid["dt"] < day("2024-04-01")
    actual = grid[~is_training].set_index(["office_id", "dt"]).visit_count.sort_index()
    assert forecast.actual_visits.equals(actual)

    errors = forecast.forecast_visits - actual
    baseline_errors = actual.rsub(
        grid[is_training].groupby("office_id").visit_count.mean(), level=0
    )
    metrics = {
        "office_mse": (errors**2).mean(),
        "office_baseline_mse": (baseline_errors**2).mean(),
        "network_mse": (errors.groupby("dt").sum() ** 2).mean(),
        "network_baseline_mse": (baseline_errors.groupby("dt").sum() ** 2).mean(),
    }
    assert metrics["office_mse"] < metrics["office_baseline_mse"]
    assert metrics["network_mse"] < metrics["network_baseline_mse"] / 2
    reported_metrics = (
        quality_table(spark, str(tmp_path), "visit_forecast").read().first()
    )
    assert reported_metrics.asDict() == pytest.approx(metrics)

    mask_holdout_expr = (
        "if(arrived_at < DATE '2024-04-01', arrived_at, NULL) AS arrived_at"
    )
    masked_forecast = run_forecast(
        write_modified_dataset(sample_data, tmp_path, "visits", mask_holdout_expr)
    )
    assert masked_forecast.actual_visits.sum() == 0
    assert masked_forecast.forecast_visits.equals(forecast.forecast_visits)


def test_forecast_dampens_outliers_and_learns_seasonal_peaks(spark):
    span = Span(day("2021-01-01"), day("2023-12-31"))
    forecast_from = day("2023-01-01")
    baseline = {
        dt: 10 if dt.isoweekday() <= 5 else 2
        for dt in date_range(span.first, span.last)
    }

    def forecast_june(overrides):
        counts = [(1, dt, count) for dt, count in (baseline | overrides).items()]
        daily_df = make_df(spark, "office_id int, dt date, visit_count bigint", counts)
        forecast_df = forecast_visits(
            daily_df, daily_df.select("office_id").distinct(), span, forecast_from
        )
        return dict(
            collect_sorted_rows(
                forecast_df.where("month(dt) = 6 AND day(dt) < 28"),
                "dt",
                "forecast_visits",
            )
        )

    outlier_forecast = forecast_june({day("2022-06-15"): 4000})
    assert all(
        1.01 < visits / baseline[dt] < 1.05 for dt, visits in outlier_forecast.items()
    )
    seasonal_forecast = forecast_june(
        {dt: 9 * count for dt, count in baseline.items() if dt.month == 6}
    )
    assert seasonal_forecast == pytest.approx(
        {dt: 9 * baseline[dt] for dt in seasonal_forecast}, rel=0.01
    )


def test_forecast_covers_every_office_on_edge_case_data(spark, awkward_data):
    forecast = JOBS["daily_visit_forecast"](spark, awkward_data).toPandas()
    assert len(forecast) == 11 * 365
    assert (
        np.isfinite(forecast.forecast_visits).all()
        and (forecast.forecast_visits >= 0).all()
    )


def test_delay_model_meets_auc_threshold_without_label_leakage(
    spark, sample_data, tmp_path
):
    def score_cases(data_dir, warehouse=None):
        return (
            JOBS["case_delay_model"](spark, data_dir, warehouse)
            .toPandas()
            .set_index("case_id")
        )

    scores = score_cases(sample_data, str(tmp_path))
    probabilities = scores.late_probability.to_numpy()
    late_probs = probabilities[scores.is_late]
    on_time_probs = probabilities[~scores.is_late]
    auc = (np.sign(late_probs[:, None] - on_time_probs).mean() + 1) / 2
    assert auc >= 0.72
    reported_metrics = quality_table(spark, str(tmp_path), "case_delays").read().first()
    assert reported_metrics.scored_cases == len(scores)
    assert reported_metrics.estimated_auc == pytest.approx(auc, abs=1e-3)

    mask_holdout_expr = (
        "if(opened_at < DATE '2023-04-01', closed_at, opened_at) AS closed_at"
    )
    masked_scores = score_cases(
        write_modified_dataset(
            sample_data, tmp_path, "service_cases", mask_holdout_expr
        )
    )
    assert not masked_scores.is_late.any()
    np.testing.assert_allclose(
        masked_scores.late_probability[scores.index], scores.late_probability, atol=1e-9
    )


def test_delay_model_labels_and_scores_edge_case_data(spark, awkward_data):
    labels = query(
        """
        SELECT case_id, coalesce(closed_on > due_on, false)
        FROM plausible_cases JOIN business_day_offset USING (case_id, opened_on, target_days)
        WHERE target_days >= 1 AND year(closed_on) <= 2034 AND opened_on >= DATE '2023-04-01'
        ORDER BY case_id
        """,
        awkward_data,
        uses="plausible_cases, business_day_offset",
    )
    rows = collect_sorted_rows(JOBS["case_delay_model"](spark, awkward_data))
    assert [row[:2] for row in rows] == [tuple(label.values()) for label in labels]
    assert all(0 <= row[2] <= 1 for row in rows)


def test_work_pattern_clusters_explain_most_variance(spark, sample_data):
    entries = query(
        """
        SELECT employee_id, isodow(work_date) AS weekday, hours_worked::DOUBLE AS hours
        FROM current_entries
        WHERE hours_worked > 0
        QUALIFY count(*) OVER (PARTITION BY employee_id) >= 20
        """,
        sample_data,
        uses="current_entries",
    )
    hours = (
        pd.DataFrame(entries)
        .pivot_table("hours", "employee_id", "weekday", "sum")
        .fillna(0)
    )
    profiles = hours.div(hours.sum(axis=1), axis=0)
    clusters = JOBS["work_pattern_clusters"](spark, sample_data).toPandas()
    clusters = clusters.set_index("employee_id").sort_index()

    np.testing.assert_allclose(clusters.total_hours.astype(float), hours.sum(axis=1))
    np.testing.assert_allclose(clusters.weekend_share, profiles[6] + profiles[7])
    assert set(clusters.cluster_id) == {0, 1, 2, 3}
    residuals = (
        profiles - profiles.groupby(clusters.cluster_id).transform("mean")
    ).to_numpy()
    assert (residuals**2).sum() <= 0.25 * (
        (profiles - profiles.mean()).to_numpy() ** 2
    ).sum()


def test_fewer_patterns_than_clusters(spark, tmp_path):
    # (employee ID, start date, weekly entry count). Employee 4 has too few entries to cluster.
    schedules = [
        (1, "2024-01-01", 20),
        (2, "2024-01-08", 30),
        (3, "2024-01-06", 20),
        (4, "2024-01-02", 19),
    ]
    entries = [
        {
            "entry_id": 100 * employee_id + week,
            "revision": 1,
            "employee_id": employee_id,
            "work_date": day(start_date) + timedelta(weeks=week),
            "hours_worked": Decimal(employee_id),
            "is_void": False,
        }
        for employee_id, start_date, num_weeks in schedules
        for week in range(num_weeks)
    ]
    result = JOBS["work_pattern_clusters"](
        spark, write_tables(tmp_path, {"timesheets": entries})
    )
    clusters = dict(collect_sorted_rows(result, "employee_id", "cluster_id"))
    assert clusters.keys() == {1, 2, 3}
    assert clusters[1] == clusters[2] != clusters[3]
