"""Test data builders and a helper for injecting failures into jobs."""

from contextlib import contextmanager
from datetime import datetime
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from gridtally.schema import TABLE_SCHEMAS

DEFAULT_READING = {
    "timestamp": datetime(2025, 1, 6, 12),
    "meter_id": "NOR-0001",
    "region": "North",
    "consumption_kwh": 1.0,
    "solar_generation_kwh": 0.0,
    "ev_charging_kwh": 0.0,
    "voltage_v": 230.0,
    "temperature_c": 10.0,
    "fault_flag": 0,
    "received_at": datetime(2025, 12, 31),
}


def _from_arrow(spark: SparkSession, data: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        data, from_arrow_schema(data.schema, prefer_timestamp_ntz=True)
    )


def messages(*overrides: dict) -> list[dict]:
    """Build one default message per dict of column overrides, with sequential IDs."""
    return [
        DEFAULT_READING | {"message_id": n} | override
        for n, override in enumerate(overrides)
    ]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named source table's schema. Missing columns are null."""
    return _from_arrow(
        spark, pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
    )


def feed(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a ``meter_readings`` DataFrame from ``messages(*overrides)``."""
    return table(spark, "meter_readings", messages(*overrides))


def make_df(spark: SparkSession, **columns) -> DataFrame:
    """Build a DataFrame from lists of column values."""
    return _from_arrow(spark, pa.table(columns))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


@contextmanager
def stopped_at(owner, name: str, call: int = 1, after: bool = False):
    """Make the given call to ``owner.name`` raise before or after it runs, and expect the error."""
    original, calls = getattr(owner, name), []

    def inject_failure(*args, **kwargs):
        calls.append(None)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield
