"""DuckDB reference queries for the end-to-end batch pipelines."""

from gridtally.plans import faults_sql, households_sql, reports_sql
from gridtally.plans.peak_model_sql import holdout_predictions_sql
from gridtally.plans.shared_sql import CALENDAR_SELECT_LIST, CLEAN, DATA_LINES, total

_CLEAN_AFTER_CSV = f"""
    SELECT * REPLACE (nullif(meter_id, '') AS meter_id, nullif(region, '') AS region) FROM ({CLEAN})
"""
_CLEAN_LINES = (
    f"SELECT *, {CALENDAR_SELECT_LIST} FROM ({DATA_LINES}) WHERE fault_flag = 0"
)

BATCH_RUN_END_TO_END = f"""
    SELECT date, total_consumption_kwh, rolling_30d, hour AS peak_hour,
           total_grid_load_kwh AS peak_grid_demand_kwh, prediction
    FROM ({reports_sql.consumption_trend_sql(_CLEAN_AFTER_CSV)})
    JOIN ({reports_sql.daily_peaks_sql(_CLEAN_AFTER_CSV)}) USING (date)
    LEFT JOIN ({holdout_predictions_sql(_CLEAN_AFTER_CSV)}) USING (date)
"""


def _union_reports_sql(clean_query: str) -> str:
    return f"""
    SELECT 'daily_region_summary' AS report, date, region, NULL::INT AS hour,
           total_consumption_kwh AS kwh
    FROM ({reports_sql.daily_region_summary_sql(clean_query)})
    UNION ALL
    SELECT 'hourly_load_profile', NULL, region, hour, avg_consumption_kwh
    FROM ({reports_sql.hourly_load_profile_sql(clean_query)})
    UNION ALL
    SELECT 'peak_demand_per_day', date, NULL, hour, total_grid_load_kwh
    FROM ({reports_sql.daily_peaks_sql(clean_query)})
    """


CSV_REPORTING_BATCH = _union_reports_sql(_CLEAN_LINES)

_RANGES = [f"{CLEAN} AND date {comparison} '2025-06-01'" for comparison in "<=>"]

DATE_RANGE_REPORTS = " UNION ALL ".join(
    f"SELECT {range_no} AS range_no, * FROM ({_union_reports_sql(clean_query)})"
    for range_no, clean_query in enumerate(_RANGES, start=1)
)


def _control_totals_sql(**datasets: tuple[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS dataset, count(*) AS row_count, {total(metric_col)} AS kwh_sum
        FROM ({query})"""
        for name, (query, metric_col) in datasets.items()
    )


PUBLISH_REPORTS = _control_totals_sql(
    quarantine=("SELECT * FROM meter_readings WHERE fault_flag = 1", "consumption_kwh"),
    daily_region_summary=(reports_sql.DAILY_REGION_SUMMARY, "total_consumption_kwh"),
    hourly_load_profile=(reports_sql.HOURLY_LOAD_PROFILE, "avg_consumption_kwh"),
    peak_demand_per_day=(reports_sql.PEAK_DEMAND_PER_DAY, "total_grid_load_kwh"),
)

PUBLISH_METER_SERIES = _control_totals_sql(
    monthly_bills=(households_sql.MONTHLY_BILLS, "drawn_kwh"),
    meter_load_factor=(households_sql.METER_LOAD_FACTOR, "total_kwh"),
    meter_consumption_trend=(households_sql.METER_CONSUMPTION_TREND, "total_kwh"),
    ev_charging_sessions=(households_sql.EV_CHARGING_SESSIONS, "energy_kwh"),
    solar_self_consumption=(households_sql.SOLAR_SELF_CONSUMPTION, "generated_kwh"),
    stuck_meter_runs=(faults_sql.STUCK_METER_RUNS, "consumption_kwh"),
)
