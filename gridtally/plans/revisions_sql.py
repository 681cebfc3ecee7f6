"""DuckDB SQL equivalents of the jobs for revised and late-arriving readings."""

from gridtally.plans.households_sql import MONTHLY_BILLS, monthly_bills_sql
from gridtally.plans.reports_sql import daily_peaks_sql, daily_region_summary_sql
from gridtally.plans.shared_sql import (
    KEYED_MESSAGES,
    CALENDAR_SELECT_LIST,
    CLEAN,
    LATEST_READING_VERSIONS,
    READING_SELECT_LIST,
    total,
)

_CORRECTIONS = """
    SELECT DISTINCT * FROM reading_corrections
    WHERE meter_id IS NOT NULL AND timestamp IS NOT NULL AND change_type IN ('upsert', 'delete')
"""
_LATEST_CORRECTIONS = f"""
    SELECT * FROM ({_CORRECTIONS})
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, timestamp ORDER BY issued_at DESC, correction_id DESC) = 1
"""

LATEST_READINGS = f"SELECT message_id, {READING_SELECT_LIST}, versions FROM ({LATEST_READING_VERSIONS})"

MERGE_CORRECTIONS = f"""
    WITH sent AS ({LATEST_READING_VERSIONS}),
    issued AS ({_LATEST_CORRECTIONS})
    SELECT {READING_SELECT_LIST}, 'original' AS origin FROM sent ANTI JOIN issued USING (meter_id, timestamp)
    UNION ALL
    SELECT {READING_SELECT_LIST}, 'updated' FROM issued SEMI JOIN sent USING (meter_id, timestamp)
    WHERE change_type = 'upsert'
    UNION ALL
    SELECT {READING_SELECT_LIST}, 'inserted' FROM issued ANTI JOIN sent USING (meter_id, timestamp)
    WHERE change_type = 'upsert'
"""


def _daily_metrics_sql(readings_sql: str) -> str:
    valid_readings_sql = f"""
    SELECT consumption_kwh, {CALENDAR_SELECT_LIST} FROM ({readings_sql})
    WHERE fault_flag = 0 AND consumption_kwh IS NOT NULL
    """
    return f"""
    SELECT date, total, hour, total_grid_load_kwh AS peak
    FROM (SELECT date, {total("consumption_kwh", 2)} AS total FROM ({valid_readings_sql}) GROUP BY date)
    JOIN ({daily_peaks_sql(valid_readings_sql)}) USING (date)
    """


RESTATED_DAILY_PEAKS = f"""
    SELECT date, o.total AS old_total_kwh, n.total AS new_total_kwh,
           o.hour AS old_peak_hour, n.hour AS new_peak_hour,
           o.peak AS old_peak_kwh, n.peak AS new_peak_kwh,
           (o.hour IS DISTINCT FROM n.hour) OR (o.peak IS DISTINCT FROM n.peak) AS peak_changed
    FROM ({_daily_metrics_sql(LATEST_READING_VERSIONS)}) o
    FULL JOIN ({_daily_metrics_sql(MERGE_CORRECTIONS)}) n USING (date)
"""

INCREMENTAL_DAILY_SUMMARY = daily_region_summary_sql(
    CLEAN, "date_trunc('month', max(received_at))::DATE AS last_delivery"
)

_CORRECTED_HOURS = f"""
    WITH issued AS ({_LATEST_CORRECTIONS})
    SELECT *, {CALENDAR_SELECT_LIST}, date_trunc('hour', timestamp) AS hour_start,
           date_trunc('month', timestamp)::DATE AS month_start
    FROM (SELECT {READING_SELECT_LIST}, 0 AS rank, received_at AS since, message_id AS id
          FROM ({LATEST_READING_VERSIONS}) ANTI JOIN issued USING (meter_id, timestamp)
          UNION ALL
          SELECT {READING_SELECT_LIST}, 1, issued_at, correction_id FROM issued WHERE change_type = 'upsert')
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, hour_start ORDER BY rank DESC, since DESC, id DESC) = 1
        AND fault_flag = 0 AND consumption_kwh IS NOT NULL
"""

REBILLED_MONTHS = f"""
    SELECT meter_id, month_start, coalesce(o.amount, 0) AS old_amount,
           coalesce(n.amount, 0) AS new_amount, round(new_amount - old_amount, 2) AS difference
    FROM ({MONTHLY_BILLS}) o FULL JOIN ({monthly_bills_sql(_CORRECTED_HOURS)}) n
    USING (meter_id, month_start)
    WHERE old_amount <> new_amount
"""

READING_VERSION_HISTORY = f"""
    WITH issued AS ({_CORRECTIONS}),
    events AS (
        SELECT {READING_SELECT_LIST}, 'feed' AS source, message_id AS source_id, received_at AS valid_from,
               false AS deleted
        FROM ({KEYED_MESSAGES}) m ANTI JOIN issued c
          ON m.meter_id = c.meter_id AND m.timestamp = c.timestamp AND issued_at <= received_at
        UNION ALL
        SELECT {READING_SELECT_LIST}, 'correction', correction_id, issued_at, change_type = 'delete' FROM issued
    ), kept AS (
        SELECT * FROM events
        QUALIFY source_id = max(source_id) OVER (PARTITION BY meter_id, timestamp, valid_from)
    )
    SELECT * EXCLUDE (deleted),
           lead(valid_from) OVER (PARTITION BY meter_id, timestamp ORDER BY valid_from) AS valid_to
    FROM kept QUALIFY NOT deleted
"""

EXPIRE_HOURLY_READINGS = f"""
    SELECT if(date < '2025-06-01', 'daily', 'hourly') AS tier, meter_id, date,
           count(*) AS readings, count(*) FILTER (fault_flag = 1) AS faults,
           {total("if(fault_flag = 0, consumption_kwh, NULL)")} AS consumption_kwh,
           {total("if(fault_flag = 0, solar_generation_kwh, NULL)")} AS solar_kwh,
           {total("if(fault_flag = 0, ev_charging_kwh, NULL)")} AS ev_kwh,
           max(consumption_kwh) FILTER (fault_flag = 0) AS peak_kwh
    FROM (SELECT *, coalesce(timestamp, received_at)::DATE AS date FROM meter_readings)
    GROUP BY meter_id, date
"""
