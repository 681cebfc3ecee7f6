"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from gridtally.cli import jobs

# Jobs that materialise no intermediate results, so the final plan covers the whole computation.
LAZY_JOBS = (
    "approx_active_meters",
    "approx_heavy_senders",
    "approx_load_profile_bands",
    "cheapest_tariffs",
    "daily_completeness",
    "daily_features",
    "daily_grid_ramps",
    "demand_diversity",
    "ev_charging_sessions",
    "fault_episodes",
    "fill_missing_hours",
    "hourly_grid_load",
    "inject_faults",
    "load_duration_curve",
    "maintenance_effect",
    "meter_consumption_trend",
    "meter_heating_sensitivity",
    "meter_id_audit",
    "meter_load_factor",
    "monthly_energy_rollup",
    "net_load_extremes",
    "reading_gaps",
    "regional_peak_shares",
    "regional_voltage_events",
    "register_reconciliation",
    "restated_daily_peaks",
    "smoothed_meter_baselines",
    "solar_self_consumption",
    "standard_profile_deviation",
    "stuck_meter_runs",
    "temperature_load_curve",
    "weather_forecast_errors",
    "weekly_voltage_quality",
)


@pytest.fixture
def plan_of(spark, fleet_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain_job(name: str) -> str:
        jobs()[name](session, fleet_dir).explain()
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_readings_are_aggregated_in_jvm_before_first_shuffle(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    scan_positions = [
        match.start() for match in re.finditer(r"FileScan.*meter_readings", plan)
    ]
    assert scan_positions
    for scan_pos in scan_positions:
        assert (
            "Aggregate("
            in plan[plan.rindex("Exchange hashpartitioning", 0, scan_pos) : scan_pos]
        )


def test_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("hourly_grid_load")
    assert "EqualTo(fault_flag,0)" in plan
    assert (
        "struct<timestamp:timestamp_ntz,consumption_kwh:double,fault_flag:int>" in plan
    )
    assert plan.count("Exchange") == 1 and "Sort" not in plan


def test_daily_features_hash_aggregates_readings_without_sorting(plan_of):
    plan = plan_of("daily_features")
    for scan in re.finditer("FileScan", plan):
        agg_pos = plan.rindex("Aggregate(", 0, scan.start())
        assert (
            plan[:agg_pos].endswith(" Hash")
            and "Sort" not in plan[agg_pos : scan.start()]
        )


def test_readings_without_duplicates_bypass_shuffle(plan_of):
    plan = plan_of("latest_readings")
    first_scan_pos = plan.index("FileScan")
    assert "meter_readings" in plan[first_scan_pos:].partition("\n")[0]
    assert "Exchange" not in plan[:first_scan_pos]


def test_only_detected_dropouts_and_spikes_are_shuffled_as_full_rows(plan_of):
    plan = plan_of("detect_dropouts_and_spikes")
    assert plan.count("Exchange hashpartitioning") == 1 and "meter_readings" not in plan
    assert (
        plan.index("Exchange hashpartitioning") < plan.index("Join")
        and "lowest" in plan
    )


def test_readings_are_aggregated_before_tariff_join(plan_of):
    plan = plan_of("cheapest_tariffs")
    subplan = plan[plan.index("Window") : plan.index("meter_readings")]
    assert subplan.count("Exchange") == 3
    assert subplan.index("partial_sum(") < subplan.rindex("Exchange")


def test_region_filter_is_pushed_down_to_scan(plan_of):
    assert "In(region" in plan_of("region_profile_series")


@pytest.mark.parametrize("name", ["clean_readings_with_calendar", "standard_profiles"])
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["reading_grid", "synthetic_readings"])
def test_meters_are_exploded_after_last_shuffle_without_cross_join(plan_of, name):
    plan = plan_of(name)
    assert plan.rindex("Generate") < plan.index("Exchange")
    assert not re.search("CartesianProduct|NestedLoop", plan)
