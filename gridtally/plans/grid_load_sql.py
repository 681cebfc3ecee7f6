"""DuckDB reference queries for the grid planning jobs."""

from gridtally.plans.reports_sql import daily_peaks_sql
from gridtally.plans.shared_sql import (
    CLEAN,
    METERED,
    NET_LOAD,
    USABLE_HOURS,
    decimal_sql,
    total,
)

_LOAD = f"sum({decimal_sql('consumption_kwh')})"
_PEAK_HOURS = f"SELECT date, hour AS peak_hour FROM ({daily_peaks_sql(METERED)})"

NET_LOAD_EXTREMES = f"""
    SELECT date, first(hour ORDER BY net DESC, hour) AS peak_hour, max(net)::DOUBLE AS peak_net_kwh,
           first(ev ORDER BY net DESC, hour) AS ev_at_peak_kwh,
           first(hour ORDER BY net, hour) AS trough_hour, min(net)::DOUBLE AS trough_net_kwh,
           first(solar ORDER BY net, hour) AS solar_at_trough_kwh
    FROM (SELECT date, hour, sum({NET_LOAD}) AS net, coalesce({total("ev_charging_kwh")}, 0) AS ev,
                 coalesce({total("solar_generation_kwh")}, 0) AS solar
          FROM ({CLEAN}) WHERE timestamp IS NOT NULL GROUP BY ALL)
    GROUP BY date
"""

REGIONAL_PEAK_SHARES = f"""
    SELECT date, region, peak_hour AS system_peak_hour, coincident::DOUBLE AS coincident_kwh,
           coincident::DOUBLE / nullif(sum(coincident) OVER (PARTITION BY date), 0) AS peak_share,
           own_peak_hour, own_peak_kwh
    FROM (SELECT date, region, peak_hour,
                 coalesce(sum(load) FILTER (hour = peak_hour), 0) AS coincident,
                 first(hour ORDER BY load DESC, hour) AS own_peak_hour,
                 max(load)::DOUBLE AS own_peak_kwh
          FROM (SELECT date, region, hour, {_LOAD} AS load FROM ({METERED}) GROUP BY ALL)
          JOIN ({_PEAK_HOURS}) USING (date) GROUP BY ALL)
"""

TOP_PEAK_CONTRIBUTORS = f"""
    WITH in_peak AS (
        SELECT * FROM ({METERED}) JOIN ({_PEAK_HOURS}) USING (date) WHERE hour = peak_hour
    )
    SELECT date, (row_number() OVER (PARTITION BY date ORDER BY load DESC, meter_id))::INT AS place,
           peak_hour, meter_id, load::DOUBLE AS meter_kwh,
           load::DOUBLE / nullif(system_load, 0) AS peak_share
    FROM (SELECT date, peak_hour, meter_id, {_LOAD} AS load
          FROM in_peak WHERE meter_id IS NOT NULL GROUP BY ALL)
    JOIN (SELECT date, {_LOAD} AS system_load FROM in_peak GROUP BY ALL) USING (date)
    QUALIFY place <= 10
"""

LOAD_DURATION_CURVE = f"""
    SELECT region, hour_start, load::DOUBLE AS load_kwh,
           count(*) OVER (PARTITION BY region ORDER BY load DESC) AS hours_at_or_above,
           cume_dist() OVER (PARTITION BY region ORDER BY load DESC) AS share_of_hours,
           coalesce(sum(load) OVER higher - load * count(*) OVER higher, 0)::DOUBLE
               AS energy_above_kwh
    FROM (SELECT region, hour_start, {_LOAD} AS load FROM ({METERED}) GROUP BY ALL)
    WINDOW higher AS (PARTITION BY region ORDER BY load DESC
                      GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

DAILY_GRID_RAMPS = f"""
    WITH loads AS (SELECT hour_start, date, hour, {_LOAD} AS load FROM ({METERED}) GROUP BY ALL)
    SELECT date, count(*) AS ramps,
           first(hour ORDER BY ramp DESC, hour) AS max_ramp_hour, max(ramp)::DOUBLE AS max_ramp_kwh,
           first(hour ORDER BY ramp, hour) AS min_ramp_hour, min(ramp)::DOUBLE AS min_ramp_kwh
    FROM (SELECT later.date, later.hour, later.load - earlier.load AS ramp
          FROM loads later
          JOIN loads earlier ON earlier.hour_start + INTERVAL 1 HOUR = later.hour_start)
    GROUP BY date
"""

DEMAND_DIVERSITY = f"""
    WITH hours AS (
        SELECT r.region, month_start, meter_id, hour_start, consumption_kwh
        FROM ({USABLE_HOURS}) JOIN meter_register r USING (meter_id)
    )
    SELECT region, month_start, meters, joint_peak_kwh, own_peaks_kwh,
           joint_peak_kwh / meters AS peak_per_meter_kwh,
           if(own_peaks_kwh > 0, joint_peak_kwh / own_peaks_kwh, NULL) AS coincidence
    FROM (SELECT region, month_start, max(load)::DOUBLE AS joint_peak_kwh
          FROM (SELECT region, month_start, hour_start, {_LOAD} AS load FROM hours GROUP BY ALL)
          GROUP BY ALL)
    JOIN (SELECT region AS area, month_start AS first_day, count(*) AS meters,
                 {total("peak")} AS own_peaks_kwh
          FROM (SELECT region, month_start, meter_id, max(consumption_kwh) AS peak
                FROM hours GROUP BY ALL)
          GROUP BY ALL) ON area IS NOT DISTINCT FROM region AND first_day = month_start
"""

MONTHLY_ENERGY_ROLLUP = f"""
    SELECT CASE grouping(month_start, region, meter_id)
                WHEN 0 THEN 'meter' WHEN 1 THEN 'region' WHEN 3 THEN 'system' ELSE 'total'
           END AS level,
           month_start, region, meter_id, count(*) AS readings, count(DISTINCT meter_id) AS meters,
           {total("consumption_kwh")} AS consumption_kwh,
           {total("solar_generation_kwh")} AS solar_kwh, {total("ev_charging_kwh")} AS ev_kwh
    FROM ({CLEAN}) WHERE timestamp IS NOT NULL GROUP BY ROLLUP (month_start, region, meter_id)
"""

TEMPERATURE_LOAD_CURVE = f"""
    SELECT region, is_weekend, (2 * floor(temperature_c / 2))::INT AS band_c, count(*) AS readings,
           avg(consumption_kwh) AS mean_kwh,
           list_sort(list(consumption_kwh))[(95 * count(*) + 99) // 100] AS p95_kwh
    FROM ({METERED}) WHERE temperature_c IS NOT NULL GROUP BY ALL
"""

OVERNIGHT_CHARGING_PLAN = f"""
    WITH hours AS (
        SELECT region, hour_start,
               if(hour >= 18, date, if(hour < 6, date - 1, NULL)) AS night,
               sum(coalesce({decimal_sql("consumption_kwh")}, 0)
                   - coalesce({decimal_sql("solar_generation_kwh")}, 0)) AS base,
               sum(greatest({decimal_sql("ev_charging_kwh")}, 0)) AS ev
        FROM ({CLEAN}) WHERE timestamp IS NOT NULL GROUP BY ALL
    ), flooded AS (
        SELECT a.region, a.night, a.hour_start, a.base, sum(b.ev) AS charged
        FROM hours a JOIN hours b ON a.region IS NOT DISTINCT FROM b.region AND a.night = b.night
        GROUP BY ALL HAVING sum(greatest(a.base - b.base, 0)) <= sum(b.ev)
    ), levels AS (
        SELECT region, night, (max(charged) + sum(base)) / count(*) AS level
        FROM flooded GROUP BY ALL
    )
    SELECT h.region, hour_start, base::DOUBLE AS base_kwh, ev::DOUBLE AS ev_kwh,
           if(h.night IS NULL, ev, greatest(level - base, 0))::DOUBLE AS planned_ev_kwh,
           base_kwh + planned_ev_kwh AS planned_load_kwh
    FROM hours h
    LEFT JOIN levels l ON h.region IS NOT DISTINCT FROM l.region AND h.night = l.night
"""
