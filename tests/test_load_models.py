"""Tests for hourly load models: accuracy on held-out dates and look-ahead leakage."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridtally.models import (
    ConvergenceError,
    NoTrainingDataError,
    hourly,
    recurrent,
    robust,
    sequence,
)
from gridtally.operators.messages import get_latest_meter_hours
from gridtally.operators.quality import clean_readings
from gridtally.plans import load_models
from gridtally.plans.reports_sql import HOURLY_GRID_LOAD
from gridtally.plans.shared_sql import LOAD_SHAPE, METERED, USABLE_HOURS
from gridtally.sources.tables import load_feed, load_table
from tests.builders import feed, table
from tests.compare import assert_same_rows, run_sql


def triple_consumption_from(readings, start_date: str):
    factor = F.when(F.to_date("timestamp") >= start_date, 3).otherwise(1)
    return readings.withColumn("consumption_kwh", F.col("consumption_kwh") * factor)


def mean_absolute_error(rows: pd.DataFrame, column: str) -> float:
    return (rows.actual_kwh - rows[column]).abs().mean()


def test_meter_forecast_covers_every_usable_hour_and_beats_naive_baseline(
    spark, fleet_dir
):
    forecast = load_models.meter_hourly_forecast(spark, fleet_dir).toArrow()
    query = f"""
        WITH hours AS ({USABLE_HOURS})
        SELECT h.meter_id, h.hour_start, h.consumption_kwh AS actual_kwh,
               w.consumption_kwh AS last_week_kwh
        FROM hours h
        LEFT JOIN hours w
          ON w.meter_id = h.meter_id AND w.hour_start + INTERVAL 7 DAY = h.hour_start
        WHERE h.date >= '2025-06-01'
    """
    assert_same_rows(forecast.drop("predicted_kwh"), run_sql(fleet_dir, query))
    rows = forecast.to_pandas()
    assert np.isfinite(rows.predicted_kwh).all()
    rows = rows.dropna()
    assert mean_absolute_error(rows, "predicted_kwh") <= 0.85 * mean_absolute_error(
        rows, "last_week_kwh"
    )


def test_meter_forecast_has_no_lookahead_and_handles_new_meters(spark, awkward_dir):
    def predict(readings):
        forecast = hourly.meter_hourly_forecast(
            get_latest_meter_hours(readings), "2025-04-06"
        )
        return forecast.where("hour_start < '2025-04-10'").drop("actual_kwh").toArrow()

    new_meter_reading = {
        "meter_id": "new",
        "timestamp": datetime(2025, 4, 9),
        "message_id": 10**9,
    }
    readings = load_feed(spark, awkward_dir).union(feed(spark, new_meter_reading))
    forecast = predict(readings)
    assert (
        "new" in forecast["meter_id"].to_pylist()
        and not forecast["predicted_kwh"].null_count
    )
    assert_same_rows(
        predict(triple_consumption_from(readings, "2025-04-09")), forecast, tolerance=0
    )


def test_meter_forecast_raises_without_training_data(spark):
    with pytest.raises(NoTrainingDataError):
        hourly.meter_hourly_forecast(
            get_latest_meter_hours(feed(spark, {})), "2020-01-01"
        )


@pytest.mark.parametrize("tables", ["fleet_dir", "large_fleet_dir"])
def test_week_ahead_beats_mean_profile_and_has_calibrated_intervals(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT region, hour_start, avg(consumption_kwh) AS load,
               avg(load) FILTER (hour_start < '2025-06-01')
                   OVER (PARTITION BY region, hour) AS naive
        FROM ({METERED}) JOIN service_regions USING (region) GROUP BY region, hour_start, hour
    """
    forecast = (
        load_models.week_ahead_regional_forecast(spark, data_dir).toArrow().to_pandas()
    )
    assert (forecast.groupby("region").hour_start.nunique() == 168).all()
    assert forecast.predicted_kwh.between(forecast.lower_kwh, forecast.upper_kwh).all()
    rows = forecast.merge(run_sql(data_dir, query).to_pandas())
    assert len(rows) == forecast.actual_kwh.count() and np.allclose(
        rows.actual_kwh, rows.load
    )
    assert mean_absolute_error(rows, "predicted_kwh") <= 0.6 * mean_absolute_error(
        rows, "naive"
    )
    assert 0.8 <= rows.actual_kwh.between(rows.lower_kwh, rows.upper_kwh).mean() <= 0.98


def test_week_ahead_ignores_readings_on_or_after_cutoff(spark, awkward_dir):
    def predict(readings):
        regions = load_table(spark, awkward_dir, "service_regions")
        forecast = hourly.week_ahead_regional_forecast(readings, regions, "2025-04-12")
        return forecast.drop("actual_kwh").toArrow()

    clean_df = clean_readings(load_feed(spark, awkward_dir))
    forecast = predict(clean_df)
    assert forecast.drop_null().num_rows == 3 * 168
    assert_same_rows(predict(triple_consumption_from(clean_df, "2025-04-12")), forecast)


def _huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 0.5, abs_residuals**2 / 2, 0.5 * (abs_residuals - 0.25)
    ).mean()


def _fit_irls(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    weights = np.ones(len(y))
    for _ in range(300):
        coefficients = np.linalg.lstsq(
            (x.T * weights) @ x, (x.T * weights) @ y, rcond=None
        )[0]
        weights = 0.5 / np.abs(y - x @ coefficients).clip(0.5)
    return coefficients


@pytest.mark.parametrize("tables", ["awkward_dir", "fleet_dir"])
def test_robust_fit_minimizes_huber_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT region, consumption_kwh, 1, {LOAD_SHAPE}, greatest(0, 10 - temperature_c), is_weekend
        FROM ({METERED}) JOIN service_regions USING (region)
        WHERE temperature_c BETWEEN -40 AND 50 QUALIFY count(*) OVER (PARTITION BY region) >= 1000
    """
    rows_by_region = dict(list(run_sql(data_dir, query).to_pandas().groupby("region")))
    fits = load_models.robust_regional_load_model(spark, data_dir).collect()
    assert rows_by_region and {fit.region for fit in fits} == rows_by_region.keys()
    for fit in fits:
        y, *features = (
            rows_by_region[fit.region].drop(columns="region").to_numpy(float).T
        )
        x = np.column_stack(features)
        assert fit.readings == len(y)
        assert fit.mean_loss == pytest.approx(_huber_loss(y - x @ fit[2:6]), rel=1e-10)
        assert fit.mean_loss == pytest.approx(
            _huber_loss(y - x @ _fit_irls(x, y)), rel=1e-9
        )


def test_robust_fit_handles_outlier_with_constant_features(spark):
    readings = feed(spark, *[{}] * 49, {"consumption_kwh": 9999.0})
    regions = table(spark, "service_regions", [{"region": "North"}])
    fit = robust.robust_regional_load_model(readings, regions, min_readings=50).first()
    assert fit.mean_loss == pytest.approx(
        _huber_loss(np.r_[[1.0] * 49, 9999.0] - (1 + 0.5 / 49))
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    history = np.where(rng.random((6, 168)) < 0.1, np.nan, rng.random((6, 168)))
    rows = pd.DataFrame(
        {"history": list(history), "conditions": list(rng.random((6, 21)))}
    )
    examples = recurrent.encode(rows)
    targets = rng.random((6, 24))
    targets[rng.random(targets.shape) < 0.2] = np.nan
    weights = rng.normal(0, 0.3, recurrent.initial_weights(0).shape)

    def compute_loss(params: np.ndarray) -> float:
        errors = recurrent.predict(params, examples) / examples.scale - targets
        return np.nansum(np.square(errors)) / targets.size / 2

    gradient = recurrent.compute_gradient(
        weights, examples.steps, examples.usual, targets
    )
    for perturbation in rng.normal(0, 1e-6, (5, len(weights))):
        loss_diff = compute_loss(weights + perturbation) - compute_loss(
            weights - perturbation
        )
        assert loss_diff == pytest.approx(2 * gradient @ perturbation, 1e-4)


def test_sequence_history_contains_only_prior_days_and_preserves_gaps(spark):
    kwh_by_day = {1: 1.0, 2: 2.0, 5: 5.0}
    readings = [
        {"timestamp": datetime(2025, 1, day, 3), "consumption_kwh": kwh}
        for day, kwh in kwh_by_day.items()
    ]
    empty_forecasts = table(spark, "weather_forecasts", [])
    examples = sequence.build_sequence_examples(feed(spark, *readings), empty_forecasts)
    rows = examples.orderBy("date").collect()
    assert [row.date.day for row in rows] == list(range(1, 13))
    for row in rows:
        assert row.history[3::24] == [
            kwh_by_day.get(row.date.day - lag) for lag in range(7, 0, -1)
        ]
        assert row.actual[3] == kwh_by_day.get(row.date.day)
        assert np.isfinite(row.conditions).all()


def test_sequence_forecast_handles_edge_case_rows_and_has_no_lookahead(
    spark, awkward_dir
):
    def build_examples(readings):
        forecasts = load_table(spark, awkward_dir, "weather_forecasts")
        return sequence.build_sequence_examples(readings, forecasts)

    def predict(readings):
        target_examples = build_examples(readings).where("date = '2025-04-10'")
        return (
            sequence.forecast_grid_load(weights, target_examples)
            .drop("actual_kwh")
            .toArrow()
        )

    clean_df = clean_readings(load_feed(spark, awkward_dir))
    weights = sequence.fit_sequence_model(
        build_examples(clean_df).where("date < '2025-04-10'")
    )
    forecast = predict(clean_df)
    assert forecast.num_rows == 24 and np.isfinite(forecast["predicted_kwh"]).all()
    assert_same_rows(predict(triple_consumption_from(clean_df, "2025-04-10")), forecast)


def test_sequence_forecast_includes_new_meters_and_continues_after_missing_day(spark):
    meter_days = [("old", day) for day in (1, 2, 3, 5)] + [("new", 5)]
    readings = [
        {"meter_id": meter, "timestamp": datetime(2025, 1, day)}
        for meter, day in meter_days
    ]
    empty_forecasts = table(spark, "weather_forecasts", [])
    examples = sequence.build_sequence_examples(feed(spark, *readings), empty_forecasts)
    forecast = sequence.forecast_grid_load(
        sequence.fit_sequence_model(examples), examples
    )
    midnight_rows = (
        forecast.where("hour(hour_start) = 0").orderBy("hour_start").collect()
    )
    assert [row.actual_kwh for row in midnight_rows] == [1.0, 1.0, 1.0, None, 2.0, None]
    assert midnight_rows[4].meters == 1 and midnight_rows[4].predicted_kwh > 0


def test_robust_fit_raises_if_not_converged_within_max_steps(
    spark, fleet_dir, monkeypatch
):
    monkeypatch.setattr(robust, "MAX_STEPS", 1)
    with pytest.raises(ConvergenceError):
        load_models.robust_regional_load_model(spark, fleet_dir)


def test_sequence_model_beats_daily_and_weekly_naive_baselines(spark, large_fleet_dir):
    forecast = load_models.sequence_model_load_forecast(
        spark, large_fleet_dir
    ).toPandas()
    query = (
        f"SELECT hour_start, sum(consumption_kwh) AS load FROM ({METERED}) GROUP BY ALL"
    )
    hourly_load = (
        run_sql(large_fleet_dir, query).to_pandas().set_index("hour_start").load
    )
    assert len(forecast) == 31 * 24 and forecast.actual_kwh.count() == 30 * 24
    rows = forecast.dropna().copy()
    reported = (
        f"FROM ({HOURLY_GRID_LOAD}) WHERE date >= '2025-06-01' ORDER BY date, hour"
    )
    reported = run_sql(large_fleet_dir, reported)["total_grid_load_kwh"].to_pylist()
    assert rows.sort_values("hour_start").actual_kwh.tolist() == reported
    for lag_days in (1, 7):
        rows["naive"] = hourly_load[
            rows.hour_start - timedelta(days=lag_days)
        ].to_numpy()
        assert mean_absolute_error(rows, "predicted_kwh") < 0.8 * mean_absolute_error(
            rows, "naive"
        )
