"""Test the standard reports against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from gridtally.models import daily
from gridtally.operators import quality, reports
from gridtally.operators.tallies import aggregate_hourly, to_partial_aggregates
from gridtally.sources.tables import load_feed
from tests.builders import feed, make_df, values
from tests.compare import assert_same_rows


def make_partial_aggregates(spark, *overrides):
    return to_partial_aggregates(quality.clean_readings(feed(spark, *overrides)))


def test_invalid_flags_are_neither_clean_nor_faulty(spark):
    readings = feed(spark, *[{"fault_flag": flag} for flag in (0, 0, 1, 2, None)])
    assert tuple(quality.fault_summary(readings).first()) == (5, 2, 1, 2, 20.0)
    assert quality.clean_readings(readings).count() == 2
    assert quality.quarantined_readings(readings).count() == 1


def test_empty_input_returns_zero_counts_and_null_fault_rate(spark):
    assert tuple(quality.fault_summary(feed(spark)).first()) == (0, 0, 0, 0, None)


def test_summary_excludes_flagged_spike(spark):
    spike = {"consumption_kwh": 50.0, "fault_flag": 1}
    summary = reports.daily_region_summary(
        make_partial_aggregates(spark, {}, {"consumption_kwh": 3.0}, spike)
    )
    assert tuple(summary.first())[2:5] == (4.0, 2.0, 3.0)


def test_grid_load_includes_only_consumption_and_rounds_half_up(spark):
    reading = {
        "consumption_kwh": 1.005,
        "solar_generation_kwh": 0.5,
        "ev_charging_kwh": 7.0,
    }
    assert (
        reports.hourly_grid_load(make_partial_aggregates(spark, reading))
        .first()
        .total_grid_load_kwh
        == 1.01
    )


def test_peak_is_ranked_after_rounding_with_ties_broken_by_earliest_hour(spark):
    morning = {"timestamp": datetime(2025, 1, 6, 8), "consumption_kwh": 5.001}
    evening = {"timestamp": datetime(2025, 1, 6, 19), "consumption_kwh": 5.004}
    peaks = reports.peak_demand_per_day(
        reports.hourly_grid_load(make_partial_aggregates(spark, evening, morning))
    )
    assert values(peaks, "hour", "total_grid_load_kwh") == [(8, 5.0)]


def test_system_total_sums_rounded_regional_totals(spark):
    regions = [
        {"region": name, "consumption_kwh": 1.004} for name in ("North", "South")
    ]
    totals = reports.daily_system_totals(
        reports.daily_region_summary(make_partial_aggregates(spark, *regions))
    )
    assert totals.first().total_consumption_kwh == 2.0


def test_trend_window_spans_rows_not_calendar_days(spark):
    dates = [date(2025, 1, 1) + timedelta(days=n + 10 * (n > 20)) for n in range(35)]
    totals = make_df(
        spark, date=dates, total_consumption_kwh=[float(n) for n in range(1, 36)]
    )
    trend = values(reports.daily_consumption_trend(totals), "date", "rolling_30d")
    assert [trend[n][1] for n in (0, 29, 34)] == [1.0, 15.5, 20.5]


@pytest.mark.parametrize(("rule", "expected"), [("first", 3.0), ("mean", 5.0)])
def test_daily_temperature(spark, rule, expected):
    readings = make_partial_aggregates(
        spark,
        {
            "meter_id": "AAA-0001",
            "timestamp": datetime(2025, 1, 6, 0),
            "temperature_c": 9.0,
        },
        {
            "meter_id": "AAA-0000",
            "timestamp": datetime(2025, 1, 6, 1),
            "temperature_c": None,
        },
        {
            "meter_id": "AAA-0000",
            "timestamp": datetime(2025, 1, 6, 5),
            "temperature_c": 3.0,
        },
        {
            "meter_id": "AAA-0000",
            "timestamp": datetime(2025, 1, 6, 5),
            "temperature_c": 7.0,
        },
        {"meter_id": None, "timestamp": datetime(2025, 1, 6, 0), "temperature_c": 1.0},
    )
    assert daily.compute_daily_stats(readings, rule).first().temperature_c == expected


def test_unknown_temperature_rule_raises(spark):
    with pytest.raises(ValueError, match="median"):
        daily.compute_daily_stats(make_partial_aggregates(spark), "median")


@pytest.mark.parametrize(
    "report",
    [reports.daily_region_summary, reports.hourly_load_profile, daily.daily_features],
)
def test_results_are_identical_across_grain_and_partitioning(
    spark, awkward_dir, report
):
    clean_df = quality.clean_readings(load_feed(spark, awkward_dir))
    hourly_df = aggregate_hourly(
        to_partial_aggregates(clean_df.repartition(5)), "region"
    )
    extra_args = [daily.get_first_temperatures(clean_df.repartition(3))] * (
        report is daily.daily_features
    )
    assert_same_rows(
        report(hourly_df, *extra_args),
        report(to_partial_aggregates(clean_df)),
        tolerance=0,
    )
