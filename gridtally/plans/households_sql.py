"""DuckDB reference queries for the household jobs."""

from gridtally.plans.shared_sql import (
    KEYED_MESSAGES,
    DEMAND_FACTOR,
    LOAD_SHAPE,
    METER_HOURS,
    NET_LOAD,
    USABLE_HOURS,
    decimal_sql,
    consecutive_runs_sql,
    total,
)


def monthly_bills_sql(usable_hours_query: str) -> str:
    """Build the SQL that computes monthly bills from a query of usable meter hours."""
    return f"""
    SELECT meter_id, month_start, count(*) AS hours, sum(draw)::DOUBLE AS drawn_kwh,
           coalesce(sum(draw) FILTER (price IS NULL), 0)::DOUBLE AS unpriced_kwh,
           round(coalesce(sum(draw::DECIMAL(28, 4) * price), 0), 2)::DOUBLE AS amount
    FROM (SELECT meter_id, month_start, hour_start, greatest({NET_LOAD}, 0) AS draw,
                 last(price_per_kwh ORDER BY valid_from, rate_id)::DECIMAL(10, 4) AS price
          FROM ({usable_hours_query})
          LEFT JOIN meter_register r USING (meter_id)
          LEFT JOIN tariff_rates t ON t.tariff_code = r.tariff_code
           AND valid_from <= date AND hour_from <= hour AND hour < hour_to
          GROUP BY ALL)
    GROUP BY ALL
    """


MONTHLY_BILLS = monthly_bills_sql(USABLE_HOURS)

CHEAPEST_TARIFFS = f"""
    WITH offers AS (
        SELECT meter_id, offer, round(sum(draw::DECIMAL(28, 4) * price), 2) AS cost,
               count(*) AS hours
        FROM (SELECT meter_id, hour_start, tariff_code AS offer, greatest({NET_LOAD}, 0) AS draw,
                     last(price_per_kwh ORDER BY valid_from, rate_id)::DECIMAL(10, 4) AS price
              FROM ({USABLE_HOURS})
              JOIN tariff_rates ON valid_from <= date AND hour_from <= hour AND hour < hour_to
              GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT meter_id, tariff_code, (max(cost) FILTER (offer = tariff_code))::DOUBLE AS amount,
           first(offer ORDER BY cost, offer) AS cheapest_tariff,
           min(cost)::DOUBLE AS cheapest_amount, round(amount - cheapest_amount, 2) AS saving
    FROM offers
    JOIN (SELECT meter_id, count(*) AS hours FROM ({USABLE_HOURS}) GROUP BY ALL)
        USING (meter_id, hours)
    JOIN meter_register USING (meter_id)
    GROUP BY meter_id, tariff_code
"""

METER_LOAD_FACTOR = f"""
    SELECT meter_id, month_start, count(*) AS hours, {total("consumption_kwh")} AS total_kwh,
           max(consumption_kwh) AS peak_kwh,
           first(hour_start ORDER BY consumption_kwh DESC, hour_start) AS peak_at,
           if(peak_kwh > 0, total_kwh / hours / peak_kwh, NULL) AS load_factor
    FROM ({USABLE_HOURS}) GROUP BY meter_id, month_start
"""

METER_CONSUMPTION_TREND = f"""
    WITH days AS (
        SELECT meter_id, date, count(*) AS hours, {total("consumption_kwh")} AS total_kwh
        FROM ({USABLE_HOURS}) GROUP BY ALL
    )
    SELECT *, if(trailing_mean_kwh > 0, total_kwh / hours / trailing_mean_kwh, NULL) AS ratio
    FROM (SELECT d.*, {total("p.total_kwh")} / sum(p.hours) AS trailing_mean_kwh
          FROM days d
          JOIN days p ON p.meter_id = d.meter_id AND p.date BETWEEN d.date - 29 AND d.date
          GROUP BY ALL)
"""

SMOOTHED_METER_BASELINES = f"""
    SELECT meter_id, hour, count(*) AS observations, max(date) AS last_date,
           list_reduce(list(consumption_kwh ORDER BY date),
                       lambda level, value: level + 0.2 * greatest(-1, least(1, value - level)))
               AS baseline_kwh
    FROM ({USABLE_HOURS}) GROUP BY meter_id, hour
"""

STANDARD_PROFILE_DEVIATION = f"""
    SELECT meter_id, month_start, count(*) AS readings, {total("consumption_kwh")} AS actual_kwh,
           sum(expected) AS expected_kwh, sqrt(avg(pow(consumption_kwh - expected, 2))) AS rmse_kwh
    FROM (SELECT m.*, base_load_kwh * household_scale * {LOAD_SHAPE} * {DEMAND_FACTOR} AS expected
          FROM ({KEYED_MESSAGES}) m
          JOIN meter_register r USING (meter_id)
          JOIN service_regions s ON s.region = r.region
          WHERE fault_flag = 0 AND consumption_kwh IS NOT NULL AND temperature_c IS NOT NULL
            AND household_scale IS NOT NULL)
    GROUP BY ALL
"""

METER_HEATING_SENSITIVITY = f"""
    WITH days AS (
        SELECT meter_id, avg(consumption_kwh) AS y,
               greatest(0, 10 - (sum({decimal_sql("temperature_c")}) * 10000)::BIGINT / count(*) / 1e4)
                   AS x
        FROM ({KEYED_MESSAGES})
        WHERE fault_flag = 0 AND consumption_kwh IS NOT NULL AND temperature_c BETWEEN -40 AND 50
        GROUP BY meter_id, date HAVING count(*) >= 20
    ),
    lines AS (
        SELECT meter_id, count(*) AS days, regr_intercept(y, x) AS base_kwh,
               regr_slope(y, x) AS kwh_per_degree
        FROM days GROUP BY meter_id HAVING count(*) >= 14 AND min(x) < max(x)
    )
    SELECT lines.*, sqrt(avg(pow(y - base_kwh - kwh_per_degree * x, 2))) AS rmse_kwh
    FROM lines JOIN days USING (meter_id) GROUP BY ALL
"""

_CHARGING_HOURS = (
    f"SELECT * FROM ({METER_HOURS}) WHERE fault_flag = 0 AND ev_charging_kwh > 0"
)

EV_CHARGING_SESSIONS = f"""
    SELECT meter_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
           {total("ev_charging_kwh")} AS energy_kwh, max(ev_charging_kwh) AS max_hour_kwh
    FROM ({consecutive_runs_sql(_CHARGING_HOURS, "meter_id")}) GROUP BY meter_id, run
"""

SOLAR_SELF_CONSUMPTION = f"""
    SELECT meter_id, month_start, sum(solar)::DOUBLE AS generated_kwh,
           sum(own)::DOUBLE AS self_used_kwh, sum(solar - own)::DOUBLE AS exported_kwh,
           sum(demand - own)::DOUBLE AS imported_kwh,
           self_used_kwh / generated_kwh AS self_use_share
    FROM (SELECT meter_id, month_start, greatest({decimal_sql("solar_generation_kwh")}, 0) AS solar,
                 greatest({decimal_sql("consumption_kwh")}, 0) + greatest({decimal_sql("ev_charging_kwh")}, 0)
                     AS demand,
                 least(solar, demand) AS own
          FROM ({USABLE_HOURS}))
    GROUP BY meter_id, month_start HAVING sum(solar) > 0
"""

METER_REPLACEMENT_CHAINS = f"""
    WITH RECURSIVE chains AS (
        SELECT meter_id, meter_id AS first_meter_id, 0 AS exchanges FROM meter_register r
        WHERE NOT EXISTS (SELECT 1 FROM meter_register p WHERE p.meter_id = r.replaces_meter_id)
        UNION ALL
        SELECT r.meter_id, first_meter_id, exchanges + 1
        FROM chains JOIN meter_register r ON r.replaces_meter_id = chains.meter_id
    ),
    sites AS (
        SELECT first_meter_id, coalesce({total("consumption_kwh")}, 0) AS site_kwh
        FROM chains LEFT JOIN (SELECT * FROM meter_readings WHERE fault_flag = 0) USING (meter_id)
        GROUP BY ALL
    )
    SELECT meter_id, first_meter_id, exchanges, exchanges IS NULL AS circular, site_kwh
    FROM meter_register LEFT JOIN chains USING (meter_id) LEFT JOIN sites USING (first_meter_id)
"""

_MEETS_PRIVACY_THRESHOLDS = (
    "count(*) OVER pool >= 3 AND 2 * max(kwh) OVER pool <= sum(kwh) OVER pool"
)

SHAREABLE_LOAD_AGGREGATES = f"""
    WITH used AS (
        SELECT hour_start, r.region, tariff_code, {decimal_sql("consumption_kwh")} AS kwh
        FROM ({USABLE_HOURS}) JOIN meter_register r USING (meter_id) WHERE consumption_kwh >= 0
    ), by_tariff AS (
        SELECT *, {_MEETS_PRIVACY_THRESHOLDS} AS safe FROM used
        WINDOW pool AS (PARTITION BY hour_start, region, tariff_code)
    ), by_region AS (
        SELECT hour_start, region, kwh, {_MEETS_PRIVACY_THRESHOLDS} AS safe FROM by_tariff WHERE NOT by_tariff.safe
        WINDOW pool AS (PARTITION BY hour_start, region)
    ), by_system AS (
        SELECT hour_start, kwh, {_MEETS_PRIVACY_THRESHOLDS} AS safe FROM by_region WHERE NOT by_region.safe
        WINDOW pool AS (PARTITION BY hour_start)
    )
    SELECT hour_start, level, region, tariff_code, count(*) AS meters,
           sum(kwh)::DOUBLE AS consumption_kwh
    FROM (SELECT *, 'tariff' AS level FROM by_tariff
          UNION ALL BY NAME SELECT *, 'region_rest' AS level FROM by_region
          UNION ALL BY NAME SELECT *, 'system_rest' AS level FROM by_system)
    WHERE safe GROUP BY ALL
"""
