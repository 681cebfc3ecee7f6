"""DuckDB SQL fragments shared by the queries of several jobs."""

from collections.abc import Sequence

from gridtally.schema import READING_COLUMNS

READING_SELECT_LIST = ", ".join(READING_COLUMNS)


def decimal_sql(expr: str) -> str:
    """Return SQL that casts a measurement to an exact decimal."""
    return f"CAST({expr} AS DECIMAL(18, 4))"


def total(expr: str, scale: int = 4) -> str:
    """Return a SQL aggregate for the exact sum, rounded half away from zero."""
    return f"round(sum({decimal_sql(expr)}), {scale})::DOUBLE"


def mean(expr: str, scale: int) -> str:
    """Return a SQL aggregate for the exact mean, rounded half away from zero using integer math."""
    scaled_sum = f"(sum({decimal_sql(expr)}) * 10000)::HUGEINT"
    divisor = f"(count({expr}) * {10 ** (4 - scale)})"
    return f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})) / 1e{scale}"


def is_weekend(time_expr: str) -> str:
    """Return SQL that evaluates to 1 on Saturday and Sunday, and 0 otherwise."""
    return f"CASE WHEN isodow({time_expr}) >= 6 THEN 1 ELSE 0 END"


def least_squares_sql(
    source_sql: str, features: Sequence[str], group: str = "1"
) -> str:
    """Return SQL that adds a ``prediction`` of ``peak``, fitted per group on the ``trains`` rows.

    Each step orthogonalizes the later features and the peak against one feature (Gram-Schmidt).
    After the last step, only the peak's residual remains.
    """
    work_columns = [*(f"x{i}" for i in range(len(features))), "residual"]
    casts = ", ".join(
        f"{column}::DOUBLE AS {alias}"
        for column, alias in zip([*features, "peak"], work_columns)
    )
    query = f"SELECT *, {casts} FROM ({source_sql})"
    train_window = f"FILTER (trains) OVER (PARTITION BY {group})"
    for step, x in enumerate(work_columns[:-1], start=1):
        variance = f"var_pop({x}) {train_window}"
        residual_exprs = ", ".join(
            f"{z} - if({variance} > 1e-18, {x} * covar_pop({z}, {x}) {train_window} / {variance}, 0) AS {z}"
            for z in work_columns[step:]
        )
        query = f"SELECT * REPLACE ({residual_exprs}) FROM ({query})"
    return f"SELECT *, peak - residual + avg(residual) {train_window} AS prediction FROM ({query})"


def daily_features_sql(readings_sql: str, group: str = "1") -> str:
    """Return SQL for the peak model's training table, with ``group`` aliased as ``part``."""
    return f"""
    SELECT part, date, total_daily_kwh, peak_reading_kwh, temperature_c,
           (dayofweek(date) + 1)::INT AS day_of_week, month(date)::INT AS month,
           {is_weekend("date")} AS is_weekend, peak
    FROM (SELECT {group} AS part, date, {total("consumption_kwh", 2)} AS total_daily_kwh,
                 max(consumption_kwh) AS peak_reading_kwh,
                 first(temperature_c ORDER BY meter_id NULLS LAST, timestamp, temperature_c)
                     FILTER (temperature_c IS NOT NULL) AS temperature_c
          FROM ({readings_sql}) GROUP BY ALL)
    JOIN (SELECT part, date, max(load) AS peak
          FROM (SELECT {group} AS part, date, hour, {total("consumption_kwh", 2)} AS load
                FROM ({readings_sql}) GROUP BY ALL)
          GROUP BY ALL) USING (part, date)
    """


CALENDAR_SELECT_LIST = f"""
    hour(timestamp)::INT AS hour, (dayofweek(timestamp) + 1)::INT AS day_of_week,
    month(timestamp)::INT AS month, timestamp::DATE AS date, {is_weekend("timestamp")} AS is_weekend
"""

FEED = f"""
    SELECT *, {CALENDAR_SELECT_LIST}, date_trunc('hour', timestamp) AS hour_start,
           date_trunc('month', timestamp)::DATE AS month_start
    FROM meter_readings
"""
CLEAN = f"SELECT * FROM ({FEED}) WHERE fault_flag = 0"
METERED = f"{CLEAN} AND timestamp IS NOT NULL AND consumption_kwh IS NOT NULL"
MESSAGES = f"SELECT DISTINCT * FROM ({FEED})"
KEYED_MESSAGES = f"{MESSAGES} WHERE meter_id IS NOT NULL AND timestamp IS NOT NULL"

_ORDER_BY_LATEST = "ORDER BY received_at DESC, message_id DESC"

LATEST_READING_VERSIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY meter_id, timestamp) AS versions
    FROM ({KEYED_MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY meter_id, timestamp {_ORDER_BY_LATEST}) = 1
"""
METER_HOURS = f"""
    SELECT * FROM ({KEYED_MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY meter_id, hour_start {_ORDER_BY_LATEST}) = 1
"""
USABLE_HOURS = f"SELECT * FROM ({METER_HOURS}) WHERE fault_flag = 0 AND consumption_kwh IS NOT NULL"

NET_LOAD = f"""(
    coalesce({decimal_sql("consumption_kwh")}, 0) + coalesce({decimal_sql("ev_charging_kwh")}, 0)
    - coalesce({decimal_sql("solar_generation_kwh")}, 0)
)"""
LOAD_SHAPE = (
    "(0.25 + 0.35 * exp(-pow(hour - 8, 2) / 8) + 0.55 * exp(-pow(hour - 19, 2) / 12.5))"
)
DEMAND_FACTOR = """(
    (1 + 0.02 * greatest(0, 10 - temperature_c) + 0.015 * greatest(0, temperature_c - 24))
    * if(is_weekend = 1, 0.85, 1)
)"""

IS_TRAIN_BY_HASH = "md5('42|' || strftime(date, '%Y-%m-%d')) < 'cccccccd'"
SAME_DAY_FEATURES = (
    "temperature_c",
    "day_of_week",
    "month",
    "is_weekend",
    "total_daily_kwh",
)


def consecutive_runs_sql(hours_sql: str, keys: str) -> str:
    """Return SQL that adds a ``run`` ID shared by consecutive hours per key (gaps and islands)."""
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY hour_start)"
    return f"SELECT *, hour_start - to_hours({row_number}) AS run FROM ({hours_sql})"


def _parse_number_sql(position: int) -> str:
    field = f"fields[{position}]"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    value = f"TRY_CAST({field} AS DOUBLE)"
    return f"if(regexp_full_match({field}, '{pattern}') AND isfinite({value}), {value}, NULL)"


_CSV_FIELD_PATTERN = ',("(?:[^"]|"")*"|[^,]*)'

PARSED_LINES = rf"""
    SELECT *, len(fields) = 9 AND list_position(parsed, false) IS NULL AS well_formed
    FROM (
        SELECT *, [{", ".join(f"{name} IS NOT NULL" for name in READING_COLUMNS)}] AS parsed
        FROM (
            SELECT *, [lower(f) FOR f IN fields] = {list(READING_COLUMNS)} AS is_header,
                   if(regexp_full_match(fields[1], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d'),
                      try_strptime(fields[1], '%Y-%m-%d %H:%M:%S'), NULL) AS timestamp,
                   nullif(fields[2], '') AS meter_id, nullif(fields[3], '') AS region,
                   {_parse_number_sql(4)} AS consumption_kwh, {_parse_number_sql(5)} AS solar_generation_kwh,
                   {_parse_number_sql(6)} AS ev_charging_kwh, {_parse_number_sql(7)} AS voltage_v,
                   {_parse_number_sql(8)} AS temperature_c,
                   if(regexp_full_match(fields[9], '[+-]?\d+'), TRY_CAST(fields[9] AS INT), NULL)
                       AS fault_flag
            FROM (
                SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                           FOR f IN regexp_extract_all(',' || raw_line, '{_CSV_FIELD_PATTERN}', 1)] AS fields
                FROM landed_lines WHERE line_no = 1 OR trim(raw_line, ' ') <> ''
            )
        )
    )
"""
DATA_LINES = f"SELECT * FROM ({PARSED_LINES}) WHERE line_no <> 1"
