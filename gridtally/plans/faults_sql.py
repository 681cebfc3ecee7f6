"""DuckDB reference queries for the maintenance jobs."""

from gridtally.plans.shared_sql import (
    KEYED_MESSAGES,
    MESSAGES,
    USABLE_HOURS,
    consecutive_runs_sql,
)

METER_FAULT_RANKING = f"""
    SELECT meter_id, region, readings, faults, dropouts, spikes, fault_rate, last_fault_at,
           (row_number() OVER (PARTITION BY region ORDER BY fault_rate DESC, meter_id))::INT
               AS region_rank
    FROM (SELECT meter_id, count(*) AS readings, count(*) FILTER (fault_flag = 1) AS faults,
                 count(*) FILTER (fault_flag = 1 AND consumption_kwh = 0) AS dropouts,
                 count(*) FILTER (fault_flag = 1 AND consumption_kwh > 0) AS spikes,
                 faults / readings AS fault_rate,
                 max(timestamp) FILTER (fault_flag = 1) AS last_fault_at
          FROM ({MESSAGES}) WHERE meter_id IS NOT NULL GROUP BY meter_id HAVING faults > 0)
    LEFT JOIN meter_register USING (meter_id)
"""

_FAULTY_HOURS = f"""
    SELECT meter_id, hour_start, count(*) AS messages,
           count(*) FILTER (consumption_kwh = 0) AS zeros
    FROM ({KEYED_MESSAGES}) WHERE fault_flag = 1 GROUP BY ALL
"""

FAULT_EPISODES = f"""
    SELECT *, date_diff('hour', lag(last_hour) OVER (PARTITION BY meter_id ORDER BY first_hour),
                        first_hour) AS hours_since_previous
    FROM (SELECT meter_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
                 count(*) AS hours, sum(messages)::BIGINT AS readings,
                 sum(zeros)::BIGINT AS dropouts
          FROM ({consecutive_runs_sql(_FAULTY_HOURS, "meter_id")}) GROUP BY meter_id, run)
"""

DETECT_DROPOUTS_AND_SPIKES = f"""
    SELECT message_id, meter_id, timestamp, consumption_kwh, baseline::DOUBLE AS baseline_kwh,
           if(value = 0, 'dropout', 'spike') AS kind, coalesce(fault_flag = 1, false) AS flagged
    FROM (SELECT *, median(value) OVER peers AS baseline, count(*) OVER peers AS messages
          FROM (SELECT *, consumption_kwh::DECIMAL(18, 5) AS value FROM ({KEYED_MESSAGES}))
          WHERE value IS NOT NULL WINDOW peers AS (PARTITION BY meter_id, month_start, hour))
    WHERE messages >= 5 AND baseline > 0 AND (value = 0 OR value >= 3 * baseline)
"""

STUCK_METER_RUNS = f"""
    SELECT meter_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
           consumption_kwh
    FROM ({consecutive_runs_sql(USABLE_HOURS, "meter_id, consumption_kwh")})
    GROUP BY meter_id, consumption_kwh, run HAVING hours >= 6
"""

_VOLTAGES = (
    f"SELECT * FROM ({KEYED_MESSAGES}) WHERE fault_flag = 0 AND voltage_v IS NOT NULL"
)

WEEKLY_VOLTAGE_QUALITY = f"""
    SELECT meter_id, date_trunc('week', timestamp)::DATE AS week_start, count(*) AS readings,
           count(*) FILTER (voltage_v < 207) AS under_band,
           count(*) FILTER (voltage_v > 253) AS over_band,
           min(voltage_v) AS min_v, max(voltage_v) AS max_v, avg(voltage_v) AS mean_v,
           20 * (under_band + over_band) <= readings AS compliant
    FROM ({_VOLTAGES}) GROUP BY meter_id, week_start
"""

_EVENT_HOURS = f"""
    SELECT region, hour_start,
           CASE WHEN 2 * count(*) FILTER (voltage_v < 207) > count(*) THEN 'sag'
                WHEN 2 * count(*) FILTER (voltage_v > 253) > count(*) THEN 'swell' END AS kind
    FROM ({_VOLTAGES}) GROUP BY region, hour_start HAVING kind IS NOT NULL
"""

REGIONAL_VOLTAGE_EVENTS = f"""
    SELECT region, min(hour_start) AS first_hour, kind, count(DISTINCT hour_start) AS hours,
           count(DISTINCT meter_id) FILTER (if(kind = 'sag', voltage_v < 207, voltage_v > 253))
               AS meters_affected,
           if(kind = 'sag', min(voltage_v), max(voltage_v)) AS extreme_v
    FROM ({consecutive_runs_sql(_EVENT_HOURS, "region, kind")}) JOIN ({_VOLTAGES}) USING (region, hour_start)
    GROUP BY region, kind, run
"""

MAINTENANCE_EFFECT = f"""
    SELECT visit_id, v.meter_id, outcome,
           count(*) FILTER (timestamp < visited_at) AS readings_before,
           count(*) FILTER (timestamp < visited_at AND fault_flag = 1) AS faults_before,
           faults_before / nullif(readings_before, 0) AS rate_before,
           count(*) FILTER (timestamp >= visited_at) AS readings_after,
           count(*) FILTER (timestamp >= visited_at AND fault_flag = 1) AS faults_after,
           faults_after / nullif(readings_after, 0) AS rate_after
    FROM (SELECT DISTINCT * FROM maintenance_visits
          WHERE meter_id IS NOT NULL AND visited_at IS NOT NULL) v
    LEFT JOIN ({MESSAGES}) m ON m.meter_id = v.meter_id
     AND timestamp >= visited_at - INTERVAL 14 DAY AND timestamp < visited_at + INTERVAL 14 DAY
    GROUP BY visit_id, v.meter_id, outcome
"""
