"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from gridtally.plans.reports_sql import daily_peaks_sql
from gridtally.plans.shared_sql import (
    KEYED_MESSAGES,
    CLEAN,
    DATA_LINES,
    METERED,
    NET_LOAD,
    LATEST_READING_VERSIONS,
    READING_SELECT_LIST,
    decimal_sql,
    total,
)

_FAULTS = f"SELECT * FROM ({KEYED_MESSAGES}) WHERE fault_flag = 1"

STREAM_INGEST_CSV = (
    f"SELECT {READING_SELECT_LIST}, file_name FROM ({DATA_LINES}) WHERE well_formed"
)

STREAM_FAULT_ROUTING = f"""
    SELECT CASE fault_flag WHEN 0 THEN 'clean' WHEN 1 THEN 'quarantine' ELSE 'unclassified' END
               AS destination,
           timestamp::DATE AS date, count(*) AS readings,
           {total("consumption_kwh")} AS consumption_kwh
    FROM meter_readings GROUP BY ALL
"""

STREAM_DROP_REDELIVERIES = "SELECT DISTINCT * FROM meter_readings"

STREAM_HOURLY_GRID_LOAD = f"""
    SELECT hour_start, count(*) FILTER (NOT late) AS readings,
           count(*) FILTER (late) AS late_readings,
           {total("if(late, NULL, consumption_kwh)", 2)} AS total_grid_load_kwh
    FROM (SELECT *, received_at > timestamp + INTERVAL 48 HOUR AS late FROM ({CLEAN}))
    WHERE timestamp IS NOT NULL GROUP BY hour_start
"""

_STANDING = f"""
    SELECT * FROM ({LATEST_READING_VERSIONS}) WHERE fault_flag = 0 AND consumption_kwh IS NOT NULL
"""

STREAM_DAILY_PEAK = f"""
    SELECT * FROM ({daily_peaks_sql(_STANDING)})
    JOIN (SELECT date, count(*) AS readings FROM ({_STANDING}) GROUP BY date) USING (date)
"""

STREAM_OVERLOAD_ALERTS = f"""
    SELECT region, window_start, count(*) AS readings,
           sum({NET_LOAD})::DOUBLE / count(*) AS mean_draw_kwh, limit_kwh
    FROM (SELECT *, hour_start - to_hours(unnest([0, 1, 2])) AS window_start FROM ({METERED}))
    JOIN service_regions USING (region)
    GROUP BY region, window_start, limit_kwh
    HAVING sum({NET_LOAD}) > count(*) * {decimal_sql("limit_kwh")}
"""

STREAM_METER_STATUS = f"""
    SELECT meter_id, count(*) AS messages, count(*) FILTER (fault_flag = 1) AS faults,
           max(received_at) AS last_seen_at, max(timestamp) AS last_timestamp,
           max(consumption_kwh) FILTER (age = 1) AS last_consumption_kwh,
           max(fault_flag) FILTER (age = 1) AS last_fault_flag,
           count(*) FILTER (fault_flag = 1 AND good_since = 0) AS open_faults
    FROM (SELECT *, row_number() OVER backwards AS age,
                 count(*) FILTER (fault_flag = 0) OVER backwards AS good_since
          FROM ({KEYED_MESSAGES})
          WINDOW backwards AS (
              PARTITION BY meter_id ORDER BY timestamp DESC, received_at DESC, message_id DESC))
    GROUP BY meter_id
"""

STREAM_FAULT_BURSTS = f"""
    SELECT meter_id, min(timestamp) AS first_fault_at, max(timestamp) AS last_fault_at,
           count(*) AS faults
    FROM (SELECT *, count(*) FILTER (timestamp > previous + INTERVAL 24 HOUR)
                        OVER (PARTITION BY meter_id ORDER BY timestamp) AS burst
          FROM (SELECT *, lag(timestamp) OVER (PARTITION BY meter_id ORDER BY timestamp) AS previous
                FROM ({_FAULTS})))
    GROUP BY meter_id, burst HAVING faults >= 3
"""

STREAM_FAULT_FOLLOWUP = f"""
    SELECT message_id, f.meter_id, timestamp AS fault_at,
           first(visit_id ORDER BY visited_at, visit_id) AS visit_id,
           min(epoch_us(visited_at) - epoch_us(timestamp)) / 3600e6 AS wait_hours
    FROM ({_FAULTS}) f
    LEFT JOIN maintenance_visits v ON v.meter_id = f.meter_id
     AND visited_at BETWEEN timestamp AND timestamp + INTERVAL 7 DAY
    GROUP BY message_id, f.meter_id, timestamp
"""
