"""DuckDB SQL equivalents of the jobs for expected readings."""

from gridtally.plans.shared_sql import DEMAND_FACTOR, FEED, LOAD_SHAPE

READING_GRID = """
    SELECT meter_id, region, timestamp
    FROM (SELECT *, TIMESTAMP '2025-01-01' + to_hours(unnest(range(8760))) AS timestamp
          FROM meter_register)
    WHERE coalesce(timestamp::DATE >= installed_on, true)
      AND coalesce(timestamp::DATE < removed_on, true)
"""

STANDARD_PROFILES = f"""
    SELECT message_id, timestamp, {LOAD_SHAPE} AS load_shape,
           9 - 9 * cos(2 * pi() * (day - 15) / 365) AS seasonal_temperature_c,
           if(timestamp IS NULL OR temperature_c IS NULL, NULL, {DEMAND_FACTOR}) AS demand_factor,
           CASE WHEN hour < 7 OR hour > 17 THEN 0
                ELSE 1.8 * sin(pi() * (hour - 6) / 12)
                         * (0.5 + 0.5 * cos(2 * pi() * (day - 172) / 365)) END AS solar_profile_kwh
    FROM (SELECT *, dayofyear(timestamp) - 1 AS day FROM ({FEED}))
"""
