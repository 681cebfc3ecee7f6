"""Boundary tests with hand-computed expected values on both sides of each threshold."""

from datetime import date, datetime, timedelta

import pytest

from gridtally.cli import jobs
from gridtally.schema import TABLE_SCHEMAS
from tests.awkward import write_table
from tests.builders import DEFAULT_READING, messages, values

MONDAY = datetime(2025, 1, 6)
ONE_MICROSECOND = timedelta(microseconds=1)


def at_hour(hours: float) -> datetime:
    return MONDAY + timedelta(hours=hours)


def used(hour: float, kwh: float | None = 1.0, meter: str = "A", **overrides) -> dict:
    return {
        "timestamp": at_hour(hour),
        "consumption_kwh": kwh,
        "meter_id": meter,
    } | overrides


def make_corrections(*changes: dict) -> list[dict]:
    defaults = DEFAULT_READING | {"issued_at": at_hour(500), "change_type": "upsert"}
    return [
        defaults | {"correction_id": n} | change for n, change in enumerate(changes)
    ]


def make_tariff_rates(*bands: tuple) -> list[dict]:
    columns = ("tariff_code", "valid_from", "hour_from", "hour_to", "price_per_kwh")
    return [dict(zip(columns, band), rate_id=n) for n, band in enumerate(bands)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, readings: list[dict], **tables: list[dict]):
        tables["meter_readings"] = messages(*readings)
        for table in TABLE_SCHEMAS:
            write_table(tmp_path, table, tables.get(table, []))
        return jobs()[name](spark, str(tmp_path))

    return run_job


def test_latest_readings_deduplicates_and_ranks_by_arrival_then_message_id(run):
    readings = [
        used(0, 1.0, received_at=at_hour(9), fault_flag=1),
        used(0, 2.0, received_at=at_hour(8)),
        used(1, 3.0),
        used(1, None),
        used(2, 5.0),
        used(2, 5.0, message_id=4),
        used(2.5, 6.0),
    ]
    latest = values(
        run("latest_readings", readings), "message_id", "consumption_kwh", "versions"
    )
    assert latest == [(0, 1.0, 2), (3, None, 2), (4, 5.0, 1), (6, 6.0, 1)]


def test_fills_gaps_of_at_most_six_hours(run):
    readings = [used(0, 0.0), used(2, 9.0, fault_flag=1), used(7, 7.0), used(15)]
    filled = values(
        run("fill_missing_hours", readings), "hour_start", "estimated_kwh", "cause"
    )
    assert filled == [
        (at_hour(n), n, "unusable" if n == 2 else "missing") for n in range(1, 7)
    ]


def test_stuck_run_requires_six_consecutive_equal_readings(run):
    readings = [used(hour) for hour in (*range(15, 20), *range(21, 27))]
    readings += [used(hour, meter="B", fault_flag=int(hour == 3)) for hour in range(9)]
    stuck_runs = run("stuck_meter_runs", readings)
    assert values(stuck_runs, *stuck_runs.columns) == [
        ("A", at_hour(21), at_hour(26), 6, 1.0)
    ]


@pytest.mark.parametrize("crowd", [0, 5001])
def test_spike_requires_three_times_median_and_at_least_five_readings(run, crowd):
    kwh_by_meter = {
        "A": [0.1, 0.1, 0.1, 0.3, 0.2999],
        "B": [0.0, 0.1, 0.1, 0.2, 0.45, 0.4499],
        "C": [0.0, 0.1, 0.1, 9.0],
        "D": [0.0, 0.0, 0.0, 0.0, 9.0],
    }
    readings = [
        used(24 * day, kwh, meter)
        for meter, series in kwh_by_meter.items()
        for day, kwh in enumerate(series)
    ]
    readings += [readings[12] | {"message_id": 12}]
    readings += [used(1, 1.0, meter) for meter in kwh_by_meter] * crowd
    anomalies = run("detect_dropouts_and_spikes", readings)
    assert values(anomalies, "meter_id", "consumption_kwh", "baseline_kwh", "kind") == [
        ("A", 0.3, 0.1, "spike"),
        ("B", 0.0, 0.15, "dropout"),
        ("B", 0.45, 0.15, "spike"),
    ]


def test_maintenance_windows_include_start_and_exclude_end(run):
    visited_at = at_hour(10) + 5 * ONE_MICROSECOND
    window = timedelta(days=14)
    boundaries = (visited_at - window, visited_at, visited_at + window)
    readings = [used(0, timestamp=ts, fault_flag=1) for ts in boundaries]
    readings += [
        used(0, timestamp=ts - ONE_MICROSECOND) for ts in (*boundaries, visited_at)
    ]
    visits = [{"visit_id": 1, "meter_id": "A", "visited_at": visited_at}]
    effect = run("maintenance_effect", readings, maintenance_visits=visits)
    count_columns = (
        "readings_before",
        "faults_before",
        "readings_after",
        "faults_after",
    )
    assert values(effect, *count_columns) == [(3, 1, 2, 1)]


def test_flags_replacement_chains_that_reach_a_cycle(run):
    predecessors = {
        "A": "gone",
        "B": "A",
        "C": "B",
        "D": "B",
        "S": "S",
        "X": "Y",
        "Y": "X",
        "Z": "X",
    }
    register = [
        {"meter_id": new, "replaces_meter_id": old} for new, old in predecessors.items()
    ]
    readings = [used(0, 1.0, "A"), used(0, 2.0, "C"), used(0, 4.0, "Z")]
    chains = run("meter_replacement_chains", readings, meter_register=register)
    assert values(chains, *chains.columns) == [
        *[
            (meter, "A", depth, False, 3.0)
            for meter, depth in zip("ABCD", (0, 1, 2, 2))
        ],
        *[(meter, None, None, True, None) for meter in "SXYZ"],
    ]


def test_one_fault_free_hour_ends_an_episode(run):
    faults = {23: 0.0, 24: 9.0, 24.5: 0.0, 26: 9.0}
    readings = [used(hour, kwh, fault_flag=1) for hour, kwh in faults.items()]
    episodes = run("fault_episodes", [*readings, used(24), used(25)]).drop("meter_id")
    assert values(episodes, *episodes.columns) == [
        (at_hour(23), at_hour(24), 2, 3, 2, None),
        (at_hour(26), at_hour(26), 1, 1, 0, 2),
    ]


def test_smoothed_baseline_updates_by_one_fifth_of_clipped_residual(run):
    readings = [
        used(24 * day, kwh) for day, kwh in ((0, 2.0), (1, 9.0), (5, 2.7), (6, 0.0))
    ]
    baseline = run("smoothed_meter_baselines", readings).first()
    assert (baseline.observations, baseline.baseline_kwh) == (
        4,
        pytest.approx(2 + 0.2 + 0.1 - 0.2),
    )


def test_voltage_event_requires_majority_of_readings_out_of_band(run):
    hourly_voltages = [
        (206.99, 200, 230),
        (206, 206, 207),
        (206, 207, 207),
        (254, 230),
        (253.01, 260, 253),
    ]
    readings = [
        used(hour, meter=f"M{n}", voltage_v=float(voltage))
        for hour, voltages in enumerate(hourly_voltages)
        for n, voltage in enumerate(voltages)
    ]
    events = run("regional_voltage_events", readings).drop("region")
    sag, swell = values(events, *events.columns)
    assert sag == (at_hour(0), "sag", 2, 2, 200) and swell == (
        at_hour(4),
        "swell",
        1,
        2,
        260,
    )


def test_weekly_voltage_compliance_requires_95_percent_within_band(run):
    readings = [
        used(n, voltage_v=v)
        for n, v in enumerate([207.0] * 10 + [253.0] * 9 + [206.99])
    ]
    readings += [
        used(n, meter="B", voltage_v=v) for n, v in enumerate([230.0] * 18 + [253.01])
    ]
    weekly_quality = run("weekly_voltage_quality", readings)
    assert values(
        weekly_quality, "meter_id", "under_band", "over_band", "compliant"
    ) == [
        ("A", 1, 0, True),
        ("B", 0, 1, False),
    ]


def test_message_is_late_when_delay_exceeds_48_hours(run):
    timestamps = (
        at_hour(0),
        at_hour(0) - ONE_MICROSECOND,
        at_hour(48) + ONE_MICROSECOND,
        None,
    )
    report = run(
        "late_arrival_report",
        [used(0, timestamp=t, received_at=at_hour(48)) for t in timestamps],
    )
    metric_columns = (
        "undated",
        "early",
        "late",
        "dates_reopened",
        "median_delay_hours",
    )
    assert values(report, *metric_columns) == [(1, 1, 1, 1, 48.0)]


def test_trailing_mean_window_includes_29_preceding_days(run):
    trend = run(
        "meter_consumption_trend",
        [used(0, 9.0), used(24 * 29, 1.0), used(24 * 30, 3.0)],
    )
    assert values(trend, "total_kwh", "trailing_mean_kwh") == [
        (1.0, 5.0),
        (3.0, 2.0),
        (9.0, 9.0),
    ]


def test_corrections_update_clear_and_create_daily_peaks(run):
    corrections = make_corrections(
        used(19, 9.0),
        used(19, 2.004),
        used(24, change_type="delete"),
        used(48, 1.005),
        used(72, 9.0, change_type="UPSERT"),
    )
    readings = [used(8, 2.0), used(19, 5.0), used(24), used(72)]
    peaks = run("restated_daily_peaks", readings, reading_corrections=corrections)
    assert [row[1:] for row in values(peaks, *peaks.columns)] == [
        (7.0, 4.0, 19, 8, 5.0, 2.0, True),
        (1.0, None, 0, None, 1.0, None, True),
        (None, 1.01, None, 0, None, 1.01, True),
        (1.0, 1.0, 0, 0, 1.0, 1.0, False),
    ]


def test_rebilling_reflects_updates_inserts_and_deletes(run):
    corrections = make_corrections(
        used(0, 3.0, "update"),
        used(1, 2.0, "insert"),
        used(0, None, "delete", change_type="delete"),
        used(0.5, None, "uncover", change_type="delete"),
        used(0.5, 4.0, "outrank"),
        used(0, 1.0099, "rounds away"),
    )
    meters = [row["meter_id"] for row in corrections]
    readings = [used(0, 1.0, meter) for meter in meters if meter != "insert"]
    rebilled = run(
        "rebilled_months",
        [*readings, used(0.5, 5.0, "uncover")],
        reading_corrections=corrections,
        meter_register=[{"meter_id": meter, "tariff_code": "T"} for meter in meters],
        tariff_rates=make_tariff_rates(("T", date(2025, 1, 1), 0, 24, 0.5)),
    )
    assert values(rebilled, "meter_id", "old_amount", "new_amount", "difference") == [
        ("delete", 0.5, 0.0, -0.5),
        ("insert", 0.0, 1.0, 1.0),
        ("outrank", 0.5, 2.0, 1.5),
        ("uncover", 2.5, 0.5, -2.0),
        ("update", 0.5, 1.5, 1.0),
    ]


def test_versions_are_valid_until_superseded_and_corrections_override_feed(run):
    readings = [used(0, received_at=at_hour(hour)) for hour in (1, 1, 1.5, 4, 6, 7)]
    corrections = make_corrections(
        used(0, issued_at=at_hour(6)),
        used(0, issued_at=at_hour(8), change_type="delete"),
        used(0, issued_at=at_hour(9)),
    )
    history = run(
        "reading_version_history", readings, reading_corrections=corrections * 2
    )
    assert values(history, "valid_from", "valid_to", "source", "source_id") == [
        (at_hour(1), at_hour(1.5), "feed", 1),
        (at_hour(1.5), at_hour(4), "feed", 2),
        (at_hour(4), at_hour(6), "feed", 3),
        (at_hour(6), at_hour(8), "correction", 0),
        (at_hour(9), None, "correction", 2),
    ]


def test_cheapest_tariff_excludes_tariffs_with_unpriced_hours(run):
    start = date(2025, 1, 1)
    tuesday = date(2025, 1, 7)
    rates = make_tariff_rates(
        ("flat", start, 0, 24, 0.3),
        ("gappy", start, 0, 6, 0.01),
        ("late", tuesday, 0, 24, 0.01),
        ("night", start, 0, 24, 0.4),
        ("night", start, 0, 6, 0.2),
        ("night", tuesday, 0, 6, 0.1),
    )
    register = [{"meter_id": "A", "tariff_code": "flat"}]
    readings = [used(5), used(6), used(29)]
    cheapest = run(
        "cheapest_tariffs", readings, meter_register=register, tariff_rates=rates
    )
    assert values(cheapest, *cheapest.columns) == [
        ("A", "flat", 0.9, "night", 0.7, 0.2)
    ]


def test_staggered_household_peaks_lower_coincidence_factor(run):
    readings = [
        used(0, 3.0),
        used(1, 1.0),
        used(0, 1.0, "B"),
        used(1, 5.0, "B"),
        used(1, 9.0, "X"),
    ]
    register = [{"meter_id": meter, "region": "North"} for meter in "AB"]
    diversity = run("demand_diversity", readings, meter_register=register)
    assert values(diversity, *diversity.columns[2:]) == [(2, 6.0, 8.0, 3.0, 0.75)]


def make_forecast(
    forecast_id: int, day: datetime, issued_at: datetime, temp_c: float
) -> dict:
    dates = {"forecast_date": day.date(), "issued_at": issued_at}
    return {
        "forecast_id": forecast_id,
        "region": "North",
        "temperature_c": temp_c,
    } | dates


def test_forecast_errors_exclude_out_of_range_temperature_readings(run):
    readings = [used(0, temperature_c=temp_c) for temp_c in (-40.0, 50.0, 50.01)]
    specs = [(0, -1, 8.0), (0, -1, 8.0), (1, -24, 4.0), (2, 0, 5.5)]
    forecasts = [
        make_forecast(forecast_id, MONDAY, at_hour(hour), temp_c)
        for forecast_id, hour, temp_c in specs
    ]
    errors = run("weather_forecast_errors", readings, weather_forecasts=forecasts)
    assert values(errors, *errors.columns[1:]) == [(0, 1, 0.5, 0.5), (1, 2, 1.0, 2.0)]


def test_day_ahead_peak_uses_only_forecasts_issued_before_target_date(run):
    temp_by_day = {
        datetime(2025, 5, 1) - timedelta(n): float(n * n % 11) for n in range(50)
    }
    readings = [
        used(0, 40 - 2 * temp_c, timestamp=day) for day, temp_c in temp_by_day.items()
    ]
    readings[0]["consumption_kwh"] = 99.0
    forecasts = [
        make_forecast(0, day, day - ONE_MICROSECOND, temp_c)
        for day, temp_c in temp_by_day.items()
    ]
    forecasts += [make_forecast(1, day, day, 30.0) for day in temp_by_day]
    (prediction,) = run(
        "day_ahead_peak_forecast", readings, weather_forecasts=forecasts
    ).collect()
    assert tuple(prediction) == (date(2025, 5, 1), 0.0, 99.0, pytest.approx(40.0))


def test_charging_plan_fills_lowest_load_hours_between_6pm_and_6am(run):
    load_by_hour = {
        17: (0.0, 2.0),
        18: (9.0, 5.0),
        23: (2.0, -1.0),
        29: (1.0, None),
        30: (0.0, 1.0),
    }
    readings = [
        used(hour, kwh, ev_charging_kwh=ev) for hour, (kwh, ev) in load_by_hour.items()
    ]
    plan = run("overnight_charging_plan", readings)
    plan_rows = values(plan, "hour_start", "planned_ev_kwh", "planned_load_kwh")
    assert [row[1:] for row in plan_rows] == [(2, 2), (0, 9), (2, 4), (3, 4), (1, 1)]


def test_shareable_group_requires_three_meters_and_none_above_half_of_total(run):
    kwh_by_group = {
        ("N", "T"): [1.0, 1.0, 2.0],
        ("N", "U"): [1.0, 1.0, 2.0001],
        ("N", None): [1.0, 1.0],
        ("S", "T"): [1.0, 1.0, -1.0],
        (None, "T"): [2.0],
    }
    meters = [(*group, kwh) for group, loads in kwh_by_group.items() for kwh in loads]
    register = [
        {"meter_id": str(n), "region": region, "tariff_code": tariff}
        for n, (region, tariff, _) in enumerate(meters)
    ]
    readings = [used(0, kwh, str(n)) for n, (_, _, kwh) in enumerate(meters)] + [
        used(1, meter="0")
    ]
    aggregates = run("shareable_load_aggregates", readings, meter_register=register)
    assert values(aggregates, *aggregates.columns[1:]) == [
        ("region_rest", "N", None, 5, 6.0001),
        ("system_rest", None, None, 3, 4.0),
        ("tariff", "N", "T", 3, 4.0),
    ]


def test_rollup_returns_grand_total_for_empty_input(run):
    rollup = run("monthly_energy_rollup", [])
    assert values(rollup, "level", "readings", "meters", "ev_kwh") == [
        ("total", 0, 0, None)
    ]
