"""Tests for column expression helpers."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.functions import clock, draws, exact, meter_ids
from gridtally.operators.quality import with_calendar_columns
from tests.builders import make_df, values


@pytest.mark.parametrize("zone", ["Europe/Berlin", "UTC", "Asia/Kathmandu"])
def test_wall_clock_functions_ignore_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    df = make_df(
        session,
        timestamp=[datetime(1969, 12, 31, 23, 59), datetime(2025, 3, 30, 2, 30)],
    )
    hour = clock.clock_hour()
    result = df.select(
        clock.hour_start(hour).alias("start"),
        clock.date_of(hour).alias("date"),
        clock.hour_of_day(hour).alias("hour"),
        clock.seconds_between(
            "timestamp", clock.add_hours("timestamp", F.lit(1))
        ).alias("step"),
    )
    assert values(result, *result.columns) == [
        (datetime(1969, 12, 31, 23), date(1969, 12, 31), 23, 3600),
        (datetime(2025, 3, 30, 2), date(2025, 3, 30), 2, 3600),
    ]


def test_week_starts_on_sunday_and_null_timestamp_is_not_weekend(spark):
    df = make_df(
        spark, timestamp=[None, *(datetime(2025, 1, day) for day in (3, 4, 5))]
    )
    calendar_rows = values(
        with_calendar_columns(df), "timestamp", "day_of_week", "is_weekend"
    )
    assert [row[1:] for row in calendar_rows] == [(None, 0), (6, 0), (7, 1), (1, 1)]


_AMOUNTS = st.integers(-(10**9), 10**9) | st.sampled_from([50, -50, 10050, 26750, 1])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(_AMOUNTS, min_size=1, max_size=6), min_size=20, max_size=40))
def test_sums_and_means_match_decimal_half_up_rounding(spark, groups):
    def round_half_up(amount: Decimal, precision: str) -> float:
        return float((amount / 10_000).quantize(Decimal(precision), ROUND_HALF_UP))

    df = make_df(
        spark,
        group=[group_id for group_id, group in enumerate(groups) for _ in group],
        value=[amount / 10_000 for group in groups for amount in group],
    )
    total = F.sum(exact.to_units("value"))
    aggregates = df.groupBy("group").agg(
        exact.round_units(total, 2).alias("total"),
        exact.round_mean(total, F.count("*"), 4).alias("mean"),
    )
    assert values(aggregates, "group", "total", "mean") == [
        (
            n,
            round_half_up(Decimal(sum(g)), "0.01"),
            round_half_up(Decimal(sum(g)) / len(g), "0.0001"),
        )
        for n, g in enumerate(groups)
    ]


def test_exact_sum_handles_extreme_values_without_truncation_or_overflow(spark):
    df = make_df(spark, fine=[0.00004] * 5, huge=[1e30] * 5)
    small_sum, large_sum = df.agg(
        exact.exact_sum("fine"), exact.exact_sum("huge")
    ).first()
    assert (small_sum, large_sum) == pytest.approx((0.0002, 5e30))


def test_random_draws_match_expected_distributions_and_are_uncorrelated(spark):
    samples = spark.range(200_000).select(
        draws.uniform(1, "a", "id").alias("a"),
        draws.uniform(1, "b", "id").alias("b"),
        draws.normal(1, "a", "id").alias("normal"),
        draws.in_training_set("id").cast("int").alias("trains"),
    )
    moments = [
        F.avg("a"),
        F.var_pop("a"),
        F.corr("a", "b"),
        F.avg("normal"),
        F.stddev("normal"),
    ]
    stats = samples.agg(*moments, F.avg("trains")).first()
    assert tuple(stats) == pytest.approx((0.5, 1 / 12, 0, 0, 1, 0.8), abs=0.01)


def test_format_meter_id_pads_without_truncating(spark):
    df = make_df(
        spark,
        region=["North", "north", "Ob", "Östra", "North", "North"],
        meter_id=["7", "x12y0000", "N-0000123456", "9" * 25, "none", "٣"],
    )
    formatted_id = meter_ids.format_meter_id(
        "region", meter_ids.extract_meter_number("meter_id")
    )
    assert [row[0] for row in df.select(formatted_id).collect()] == [
        "NOR-0007",
        "NOR-0000",
        "OB-123456",
        "ÖST-" + "9" * 25,
        None,
        None,
    ]
