"""DuckDB reference queries for the report jobs."""

from gridtally.plans.shared_sql import CLEAN, mean, total


def daily_region_summary_sql(clean_sql: str, extra_aggregates: str = "") -> str:
    """Build SQL summarizing clean readings by date and region, with optional extra aggregates."""
    return f"""
    SELECT date, region, {total("consumption_kwh", 2)} AS total_consumption_kwh,
           {mean("consumption_kwh", 4)} AS avg_consumption_kwh,
           max(consumption_kwh) AS peak_meter_consumption_kwh,
           {total("solar_generation_kwh", 2)} AS total_solar_kwh,
           {total("ev_charging_kwh", 2)} AS total_ev_kwh,
           {mean("temperature_c", 2)} AS avg_temperature_c, {extra_aggregates}
    FROM ({clean_sql}) GROUP BY ALL
    """


def hourly_load_profile_sql(clean_sql: str) -> str:
    """Build SQL for the hourly load profile from a clean readings query."""
    return f"""
    SELECT region, hour, {mean("consumption_kwh", 4)} AS avg_consumption_kwh
    FROM ({clean_sql}) GROUP BY ALL
    """


def hourly_grid_load_sql(clean_sql: str) -> str:
    """Build SQL for the hourly grid load from a clean readings query."""
    return f"""
    SELECT date, hour, {total("consumption_kwh", 2)} AS total_grid_load_kwh
    FROM ({clean_sql}) GROUP BY ALL
    """


def daily_peaks_sql(clean_sql: str) -> str:
    """Build SQL for the daily peaks from a clean readings query."""
    return f"""
    SELECT * FROM ({hourly_grid_load_sql(clean_sql)})
    QUALIFY row_number() OVER (
        PARTITION BY date ORDER BY total_grid_load_kwh DESC NULLS LAST, hour) = 1
    """


def consumption_trend_sql(clean_sql: str) -> str:
    """Build SQL for the daily totals and their rolling mean from a clean readings query."""
    return f"""
    SELECT *, avg(total_consumption_kwh) OVER (ORDER BY date ROWS 29 PRECEDING) AS rolling_30d
    FROM (SELECT date, coalesce({total("total_consumption_kwh")}, 0) AS total_consumption_kwh
          FROM ({daily_region_summary_sql(clean_sql)}) WHERE date IS NOT NULL GROUP BY ALL)
    """


DAILY_REGION_SUMMARY = daily_region_summary_sql(CLEAN)
HOURLY_LOAD_PROFILE = hourly_load_profile_sql(CLEAN)
HOURLY_GRID_LOAD = hourly_grid_load_sql(CLEAN)
PEAK_DEMAND_PER_DAY = daily_peaks_sql(CLEAN)
DAILY_CONSUMPTION_TREND = consumption_trend_sql(CLEAN)
DAILY_SYSTEM_TOTALS = (
    f"SELECT date, total_consumption_kwh FROM ({DAILY_CONSUMPTION_TREND})"
)

REGION_PROFILE_SERIES = f"""
    SELECT hour,
           max(avg_consumption_kwh) FILTER (region = 'Aldervane') AS aldervane,
           max(avg_consumption_kwh) FILTER (region = 'Brunmarsh') AS brunmarsh,
           max(avg_consumption_kwh) FILTER (region = 'Corvenna') AS corvenna,
           max(avg_consumption_kwh) FILTER (region = 'Dunwerth') AS dunwerth,
           max(avg_consumption_kwh) FILTER (region = 'Eskerholt') AS eskerholt
    FROM ({HOURLY_LOAD_PROFILE})
    WHERE hour IS NOT NULL
      AND region IN ('Aldervane', 'Brunmarsh', 'Corvenna', 'Dunwerth', 'Eskerholt')
    GROUP BY hour
"""
