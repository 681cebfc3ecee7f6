"""Explicit schemas for the supplier's tables. Schema inference is never used.

All timestamps are wall-clock values without a time zone, so every day has 24 hours and no result
depends on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_READING_TYPES = {
    "timestamp": TimestampNTZType(),
    "meter_id": StringType(),
    "region": StringType(),
    "consumption_kwh": DoubleType(),
    "solar_generation_kwh": DoubleType(),
    "ev_charging_kwh": DoubleType(),
    "voltage_v": DoubleType(),
    "temperature_c": DoubleType(),
    "fault_flag": IntegerType(),
}

READING_SCHEMA = _schema(**_READING_TYPES)
READING_COLUMNS = tuple(_READING_TYPES)
ENERGY_COLUMNS = ("consumption_kwh", "solar_generation_kwh", "ev_charging_kwh")
READING_KEY = ("meter_id", "timestamp")

FEED_SCHEMA = _schema(
    message_id=LongType(), **_READING_TYPES, received_at=TimestampNTZType()
)

TABLE_SCHEMAS = {
    "meter_readings": FEED_SCHEMA,
    "landed_lines": _schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=IntegerType(),
        raw_line=StringType(),
    ),
    "reading_corrections": _schema(
        correction_id=LongType(),
        issued_at=TimestampNTZType(),
        change_type=StringType(),
        **_READING_TYPES,
    ),
    "meter_register": _schema(
        meter_id=StringType(),
        region=StringType(),
        tariff_code=StringType(),
        household_scale=DoubleType(),
        has_solar=BooleanType(),
        has_ev=BooleanType(),
        installed_on=DateType(),
        removed_on=DateType(),
        replaces_meter_id=StringType(),
    ),
    "maintenance_visits": _schema(
        visit_id=LongType(),
        meter_id=StringType(),
        visited_at=TimestampNTZType(),
        outcome=StringType(),
        notes=StringType(),
    ),
    "service_regions": _schema(
        region=StringType(),
        base_load_kwh=DoubleType(),
        limit_kwh=DoubleType(),
    ),
    "weather_forecasts": _schema(
        forecast_id=LongType(),
        region=StringType(),
        forecast_date=DateType(),
        issued_at=TimestampNTZType(),
        temperature_c=DoubleType(),
    ),
    "tariff_rates": _schema(
        rate_id=LongType(),
        tariff_code=StringType(),
        valid_from=DateType(),
        hour_from=IntegerType(),
        hour_to=IntegerType(),
        price_per_kwh=DoubleType(),
    ),
}
