"""DuckDB reference queries for the peak model jobs."""

from gridtally.plans.reports_sql import PEAK_DEMAND_PER_DAY
from gridtally.plans.shared_sql import (
    CLEAN,
    SAME_DAY_FEATURES,
    IS_TRAIN_BY_HASH,
    daily_features_sql,
    is_weekend,
    least_squares_sql,
    total,
)

_IS_COMPLETE_DAY = "peak IS NOT NULL AND temperature_c IS NOT NULL"
_COMPLETE_DAYS = f"SELECT * FROM ({daily_features_sql(CLEAN)}) WHERE {_IS_COMPLETE_DAY}"
_RMSE = "sqrt(avg(pow(peak - prediction, 2)) FILTER (NOT trains))"
_R2 = f"1 - pow({_RMSE}, 2) / nullif(var_pop(peak) FILTER (NOT trains), 0)"
_SPLIT_SIZES = (
    "count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS test_rows"
)


def _hash_split_sql(clean_sql: str, group_by: str = "1") -> str:
    return f"SELECT *, {IS_TRAIN_BY_HASH} AS trains FROM ({daily_features_sql(clean_sql, group_by)}) WHERE {_IS_COMPLETE_DAY}"


def holdout_predictions_sql(clean_sql: str) -> str:
    """Build SQL for the peak model's test set predictions from a clean readings query."""
    return f"""
    SELECT date, peak AS peak_grid_demand_kwh, prediction
    FROM ({least_squares_sql(_hash_split_sql(clean_sql), SAME_DAY_FEATURES)}) WHERE NOT trains
    """


DAILY_STATS = f"""
    SELECT date, {total("consumption_kwh", 2)} AS total_daily_kwh,
           max(consumption_kwh) AS peak_reading_kwh, avg(temperature_c) AS temperature_c,
           day_of_week, month, is_weekend
    FROM ({CLEAN}) WHERE date IS NOT NULL GROUP BY ALL
"""

DAILY_FEATURES = f"""
    SELECT * EXCLUDE (part, peak), peak AS peak_grid_demand_kwh FROM ({daily_features_sql(CLEAN)})
"""

MODEL_INPUT_SPLIT = f"""
    SELECT date, temperature_c AS feature_0, day_of_week::DOUBLE AS feature_1,
           month::DOUBLE AS feature_2, is_weekend::DOUBLE AS feature_3,
           total_daily_kwh AS feature_4, peak AS peak_grid_demand_kwh,
           if(trains, 'train', 'test') AS split
    FROM ({_hash_split_sql(CLEAN)})
"""

PEAK_DEMAND_PREDICTIONS = holdout_predictions_sql(CLEAN)

# Recover the intercept and coefficients by predicting at the origin and at each unit vector.
_WITH_PROBES = f"""
    {_hash_split_sql(CLEAN)}
    UNION ALL BY NAME
    SELECT probe, 0 AS peak, {", ".join(f"(probe = '{f}')::INT AS {f}" for f in SAME_DAY_FEATURES)}
    FROM unnest({["origin", *SAME_DAY_FEATURES]}) AS probes(probe)
"""
_INTERCEPT = "max(prediction) FILTER (probe = 'origin')"
_COEFFICIENTS = ", ".join(
    f"max(prediction) FILTER (probe = '{f}') - {_INTERCEPT} AS coef_{f}"
    for f in SAME_DAY_FEATURES
)

PEAK_MODEL_REPORT = f"""
    SELECT metric, value
    FROM (SELECT COLUMNS(*)::DOUBLE
          FROM (SELECT {_SPLIT_SIZES}, round({_RMSE}, 4) AS rmse, round({_R2}, 4) AS r2,
                       round({_INTERCEPT}, 4) AS intercept, {_COEFFICIENTS}
                FROM ({least_squares_sql(_WITH_PROBES, SAME_DAY_FEATURES)})))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
"""

_TIME_BASED_SPLIT = (
    f"SELECT *, date < DATE '2025-05-01' AS trains FROM ({_COMPLETE_DAYS})"
)

SCORE_WITH_SAVED_PEAK_MODEL = f"""
    SELECT date, peak AS peak_grid_demand_kwh, prediction
    FROM ({least_squares_sql(_TIME_BASED_SPLIT, SAME_DAY_FEATURES)}) WHERE NOT trains
"""

_MONTHLY_BACKTEST_FOLDS = f"""
    SELECT *, date < month_start AS trains
    FROM ({_COMPLETE_DAYS})
    JOIN (SELECT DISTINCT date_trunc('month', date)::DATE AS month_start FROM ({_COMPLETE_DAYS}))
      ON date <= last_day(month_start)
"""

PEAK_MODEL_BACKTEST = f"""
    SELECT month_start, {_SPLIT_SIZES}, {_RMSE} AS rmse,
           avg(abs(peak - prediction)) FILTER (NOT trains) AS mae, {_R2} AS r2
    FROM ({least_squares_sql(_MONTHLY_BACKTEST_FOLDS, SAME_DAY_FEATURES, "month_start")})
    GROUP BY month_start HAVING train_rows >= 20
"""

REGIONAL_PEAK_MODELS = f"""
    SELECT part AS region, {_SPLIT_SIZES}, {_RMSE} AS rmse, {_R2} AS r2
    FROM ({least_squares_sql(_hash_split_sql(CLEAN, "region"), SAME_DAY_FEATURES, "part")})
    WHERE part IN (SELECT region FROM service_regions)
    GROUP BY part HAVING train_rows >= 20 AND test_rows >= 1
"""

_DAY_AHEAD = f"""
    SELECT date, today.total_grid_load_kwh AS peak, previous, forecast_temperature_c,
           dayofweek(date) + 1 AS day_of_week, month(date) AS month,
           {is_weekend("date")} AS is_weekend, date < DATE '2025-05-01' AS trains
    FROM ({PEAK_DEMAND_PER_DAY}) today
    JOIN (SELECT date + 1 AS date, total_grid_load_kwh AS previous
          FROM ({PEAK_DEMAND_PER_DAY})) USING (date)
    JOIN (SELECT forecast_date AS date, avg(latest) AS forecast_temperature_c
          FROM (SELECT forecast_date, region,
                       last(temperature_c ORDER BY issued_at, forecast_id) AS latest
                FROM weather_forecasts
                WHERE temperature_c IS NOT NULL AND issued_at < forecast_date GROUP BY ALL)
          GROUP BY ALL) USING (date)
    WHERE peak IS NOT NULL AND previous IS NOT NULL
"""
_DAY_AHEAD_FEATURES = (
    "forecast_temperature_c",
    "day_of_week",
    "month",
    "is_weekend",
    "previous",
)

DAY_AHEAD_PEAK_FORECAST = f"""
    SELECT date, forecast_temperature_c, peak AS peak_grid_demand_kwh, prediction
    FROM ({least_squares_sql(_DAY_AHEAD, _DAY_AHEAD_FEATURES)}) WHERE NOT trains
"""

WEATHER_FORECAST_ERRORS = f"""
    SELECT region, (forecast_date - issued_at::DATE)::INT AS lead_days, count(*) AS forecasts,
           avg(temperature_c - measured) AS bias_c, avg(abs(temperature_c - measured)) AS mae_c
    FROM (SELECT DISTINCT * FROM weather_forecasts WHERE temperature_c IS NOT NULL)
    JOIN (SELECT region, date AS forecast_date, avg(temperature_c) AS measured
          FROM ({CLEAN}) WHERE temperature_c BETWEEN -40 AND 50 GROUP BY ALL)
        USING (region, forecast_date)
    GROUP BY ALL
"""
