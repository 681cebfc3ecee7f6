"""DuckDB reference queries for the loading jobs."""

from gridtally.plans.shared_sql import (
    CALENDAR_SELECT_LIST,
    DATA_LINES,
    PARSED_LINES,
    READING_SELECT_LIST,
    total,
)
from gridtally.schema import READING_COLUMNS

LAND_RAW_READINGS = f"""
    SELECT * REPLACE (nullif(meter_id, '') AS meter_id, nullif(region, '') AS region)
    FROM (SELECT {READING_SELECT_LIST} FROM meter_readings)
"""

INGEST_READINGS_CSV = (
    f"SELECT {READING_SELECT_LIST}, {CALENDAR_SELECT_LIST} FROM ({DATA_LINES})"
)

VALIDATE_LANDED_LINES = f"""
    SELECT line_id, file_name, line_no, raw_line,
           CASE WHEN line_no = 1 THEN 'bad_header'
                WHEN len(fields) <> 9 THEN 'field_count'
                WHEN list_contains(fields, '') THEN 'missing_value'
                ELSE 'bad_type' END AS reason,
           CASE reason
                WHEN 'missing_value' THEN {list(READING_COLUMNS)}[list_position(fields, '')]
                WHEN 'bad_type' THEN {list(READING_COLUMNS)}[list_position(parsed, false)]
           END AS column_name
    FROM ({PARSED_LINES}) WHERE NOT if(line_no = 1, is_header, well_formed)
"""

STRICT_FILE_LOAD = f"""
    SELECT file_name, header_ok, data_lines, bad_lines, header_ok AND bad_lines = 0 AS accepted,
           if(accepted, data_lines, 0) AS loaded_rows,
           if(accepted, coalesce(kwh, 0), 0) AS loaded_kwh
    FROM (SELECT file_name, coalesce(bool_and(is_header) FILTER (line_no = 1), false) AS header_ok,
                 count(*) FILTER (line_no <> 1) AS data_lines,
                 count(*) FILTER (line_no <> 1 AND NOT well_formed) AS bad_lines,
                 {total("consumption_kwh")} AS kwh
          FROM ({PARSED_LINES}) GROUP BY file_name)
"""

PARTITIONED_LAKE_LOAD = f"""
    SELECT timestamp::DATE AS date, count(*) AS row_count,
           count(*) FILTER (received_at < TIMESTAMP '2025-04-01') AS first_load_rows,
           count(DISTINCT meter_id) AS meters, {total("consumption_kwh")} AS consumption_kwh
    FROM meter_readings GROUP BY ALL
"""

BACKFILL_FROM_FILES = f"""
    SELECT {READING_SELECT_LIST}, file_name
    FROM ({DATA_LINES}) ANTI JOIN meter_readings USING (meter_id, timestamp)
    WHERE well_formed
      AND file_name IN (SELECT file_name FROM ({PARSED_LINES}) WHERE line_no = 1 AND is_header)
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, timestamp ORDER BY file_name DESC, line_no DESC) = 1
"""
