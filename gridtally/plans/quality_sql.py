"""DuckDB reference queries for the data quality jobs."""

from gridtally.plans.shared_sql import (
    KEYED_MESSAGES,
    CALENDAR_SELECT_LIST,
    FEED,
    MESSAGES,
    METER_HOURS,
    READING_SELECT_LIST,
    USABLE_HOURS,
)
from gridtally.schema import READING_COLUMNS

READING_COUNT = "SELECT count(*) AS total_rows FROM meter_readings"

FAULT_SUMMARY = """
    SELECT count(*) AS total_rows, count(*) FILTER (fault_flag = 0) AS clean_rows,
           count(*) FILTER (fault_flag = 1) AS faulty_rows,
           count(*) FILTER (fault_flag IS NULL OR fault_flag NOT IN (0, 1)) AS unclassified_rows,
           ((200000 * faulty_rows + total_rows) // nullif(2 * total_rows, 0)) / 1e3 AS fault_pct
    FROM meter_readings
"""

CLEAN_READINGS_WITH_CALENDAR = f"""
    SELECT message_id, {READING_SELECT_LIST}, {CALENDAR_SELECT_LIST} FROM meter_readings WHERE fault_flag = 0
"""

QUARANTINE_FAULTY_READINGS = f"""
    SELECT message_id, {READING_SELECT_LIST}, {CALENDAR_SELECT_LIST} FROM meter_readings WHERE fault_flag = 1
"""

INVALID_SENSOR_READINGS = f"""
    SELECT message_id, meter_id, rule
    FROM (SELECT DISTINCT message_id, meter_id,
                 {" OR ".join(f"{name} IS NULL" for name in READING_COLUMNS)}
                     OR meter_id = '' OR region = '' AS missing_value,
                 consumption_kwh < 0 OR solar_generation_kwh < 0 OR ev_charging_kwh < 0
                     AS negative_energy,
                 voltage_v < 100 OR voltage_v > 400 AS voltage_range,
                 temperature_c < -40 OR temperature_c > 50 AS temperature_range,
                 fault_flag NOT IN (0, 1) AS unknown_flag,
                 timestamp <> date_trunc('hour', timestamp) AS off_hour,
                 timestamp > received_at AS future_time
          FROM meter_readings)
    UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (message_id, meter_id))))
    WHERE broken
"""

METER_ID_AUDIT = """
    SELECT meter_id, region, readings,
           upper(left(region, 3)) || '-' || repeat('0', 4 - length(number)) || number
               AS standard_id,
           meter_id IS NOT DISTINCT FROM standard_id AS conforms
    FROM (SELECT meter_id, region, count(*) AS readings,
                 ltrim(regexp_extract_all(meter_id, '[0-9]+')[-1], '0') AS number
          FROM meter_readings WHERE meter_id IS NOT NULL AND region IS NOT NULL GROUP BY ALL)
"""

REGISTER_RECONCILIATION = f"""
    SELECT meter_id,
           CASE WHEN NOT registered THEN 'unregistered' WHEN readings = 0 THEN 'silent'
                WHEN out_of_service > 0 OR wrong_region > 0 THEN 'conflict' ELSE 'ok' END AS status,
           readings, out_of_service, wrong_region, last_reading_at
    FROM (SELECT coalesce(m.meter_id, r.meter_id) AS meter_id, count(r.meter_id) > 0 AS registered,
                 count(message_id) AS readings, max(timestamp) AS last_reading_at,
                 count(*) FILTER (date < installed_on OR date >= removed_on) AS out_of_service,
                 count(*) FILTER (m.region <> r.region) AS wrong_region
          FROM ({MESSAGES} WHERE meter_id IS NOT NULL) m
          FULL JOIN meter_register r ON m.meter_id = r.meter_id GROUP BY 1)
"""

LATE_ARRIVAL_REPORT = """
    SELECT received_at::DATE AS received_date, count(*) AS messages,
           sum(copies - 1)::BIGINT AS redeliveries, count(*) FILTER (delay IS NULL) AS undated,
           count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 48) AS late,
           count(DISTINCT timestamp::DATE) FILTER (delay > 48) AS dates_reopened,
           median(delay) AS median_delay_hours
    FROM (SELECT message_id, received_at, timestamp, count(*) AS copies,
                 (epoch_us(received_at) - epoch_us(timestamp)) / 3600e6 AS delay
          FROM meter_readings GROUP BY ALL)
    GROUP BY ALL
"""

READING_GAPS = f"""
    SELECT meter_id, previous + INTERVAL 1 HOUR AS first_missing,
           hour_start - INTERVAL 1 HOUR AS last_missing,
           date_diff('hour', previous, hour_start) - 1 AS missing_hours
    FROM (SELECT *, lag(hour_start) OVER (PARTITION BY meter_id ORDER BY hour_start) AS previous
          FROM ({KEYED_MESSAGES}))
    WHERE missing_hours > 0
"""

FILL_MISSING_HOURS = f"""
    WITH pairs AS (
        SELECT meter_id, hour_start AS start, consumption_kwh AS start_kwh,
               date_diff('hour', hour_start, lead(hour_start) OVER in_time) AS steps,
               lead(consumption_kwh) OVER in_time AS end_kwh
        FROM ({USABLE_HOURS}) WINDOW in_time AS (PARTITION BY meter_id ORDER BY hour_start)
    ),
    filled AS (
        SELECT meter_id, start + to_hours(step) AS hour_start,
               start_kwh + (end_kwh - start_kwh) * step / steps AS estimated_kwh
        FROM (SELECT *, unnest(range(1, steps)) AS step FROM pairs WHERE steps BETWEEN 2 AND 7)
    )
    SELECT meter_id, hour_start, estimated_kwh,
           if(message_id IS NULL, 'missing', 'unusable') AS cause
    FROM filled LEFT JOIN ({METER_HOURS}) USING (meter_id, hour_start)
"""

DAILY_COMPLETENESS = f"""
    SELECT date, region, count(*) AS meters, coalesce(sum(received), 0)::BIGINT AS received_hours,
           coalesce(sum(clean), 0)::BIGINT AS clean_hours,
           count(*) FILTER (received IS NULL) AS silent_meters,
           clean_hours / (24 * meters) AS completeness
    FROM (SELECT *, DATE '2025-01-01' + unnest(range(181))::INT AS date FROM meter_register)
    LEFT JOIN (SELECT meter_id, date, count(DISTINCT hour) AS received,
                      count(DISTINCT hour) FILTER (fault_flag = 0) AS clean
               FROM ({FEED}) GROUP BY ALL) USING (meter_id, date)
    WHERE coalesce(date >= installed_on, true) AND coalesce(date < removed_on, true)
    GROUP BY date, region
"""
