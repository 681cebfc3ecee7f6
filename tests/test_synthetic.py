"""Test fault injection and synthetic reading generation."""

import math

import pytest
from pyspark.sql import functions as F

from gridtally.operators import synthetic
from gridtally.plans import batch
from gridtally.plans import synthetic as jobs
from gridtally.sources.tables import load_feed
from tests.builders import make_df, values
from tests.compare import assert_same_rows


def test_injected_faults_have_expected_rates_and_values(spark, fleet_dir):
    pdf = jobs.inject_faults(spark, fleet_dir).toArrow().to_pandas()
    assert (
        len(pdf) == load_feed(spark, fleet_dir).select("message_id").distinct().count()
    )
    unchanged, dropouts, spikes = (
        pdf[pdf.injected == fault_type] for fault_type in ("none", "dropout", "spike")
    )
    for faults, rate in ((dropouts, 0.002), (spikes, 0.001)):
        assert abs(len(faults) - len(pdf) * rate) < 4 * math.sqrt(len(pdf) * rate)
        assert (faults.fault_flag == 1).all()
    assert (dropouts.consumption_kwh == 0).all()
    assert spikes.consumption_kwh.isna().equals(spikes.original_kwh.isna())
    factors = (spikes.consumption_kwh / spikes.original_kwh).dropna()
    assert factors.between(2.999, 5.001).all() and factors.mean() == pytest.approx(
        4, abs=0.2
    )
    assert unchanged.consumption_kwh.equals(unchanged.original_kwh)
    assert unchanged.fault_flag.equals(unchanged.original_flag)


def test_fault_injection_is_deterministic_regardless_of_partitioning(
    spark, awkward_dir
):
    def run_injection(n_partitions: int):
        readings = load_feed(spark, awkward_dir).repartition(n_partitions)
        return synthetic.inject_faults(readings, dropout=0.2, spike=0.2)

    assert_same_rows(run_injection(1), run_injection(6), tolerance=0)


def test_generated_year_has_realistic_demand_profile(spark, tmp_path):
    readings = jobs.generate_raw_readings(
        spark, str(tmp_path / "raw"), file_format="parquet"
    )
    n_rows, n_keys, fault_rate, avg_voltage = readings.agg(
        F.count("*"),
        F.count_distinct("meter_id", "timestamp"),
        F.avg("fault_flag"),
        F.avg("voltage_v"),
    ).first()
    assert n_rows == n_keys == 5 * 40 * 365 * 24
    assert (fault_rate, avg_voltage) == pytest.approx(
        (0.003, 230), abs=0.0003, rel=0.001
    )
    day_type_means = readings.groupBy(F.dayofweek("timestamp").isin(1, 7)).agg(
        F.avg("consumption_kwh")
    )
    avg_kwh_by_weekend = dict(day_type_means.collect())
    assert avg_kwh_by_weekend[True] / avg_kwh_by_weekend[False] == pytest.approx(
        0.85, abs=0.02
    )

    outputs = batch.publish_batch(readings, str(tmp_path / "out"))
    for _, profile in outputs["hourly_load_profile"].toPandas().groupby("region"):
        load = profile.set_index("hour").avg_consumption_kwh.sort_index()
        assert (load.idxmax(), load[:13].idxmax()) == (19, 8)
        assert load[19] / load[0] == pytest.approx(3.2, abs=0.1)
    assert outputs["peak_demand_per_day"].where("hour = 19").count() >= 362
    assert dict(outputs["model_metrics"].collect())["r2"] > 0.99


def test_generated_readings_match_meter_register(spark, awkward_dir):
    date_range = {"first_date": "2025-03-20", "last_date": "2025-04-10"}
    readings = jobs.synthetic_readings(spark, awkward_dir, **date_range)
    grid = jobs.reading_grid(spark, awkward_dir, **date_range)
    assert_same_rows(readings.select(grid.columns), grid)
    pdf = readings.toArrow().to_pandas()
    hour = pdf.timestamp.dt.hour
    has_ev_and_solar = pdf.meter_id == "ÖST-123456"
    assert set(hour[has_ev_and_solar & (pdf.ev_charging_kwh > 0)]) == set(
        synthetic.EV_HOURS
    )
    assert set(hour[has_ev_and_solar & (pdf.solar_generation_kwh > 0)]) == set(
        range(6, 19)
    )
    no_ev_or_solar_pdf = pdf[pdf.meter_id == "ALD-0000"]
    assert (
        not no_ev_or_solar_pdf[["ev_charging_kwh", "solar_generation_kwh"]]
        .to_numpy()
        .any()
    )
    assert (
        pdf.groupby(["meter_id", pdf.timestamp.dt.date]).temperature_c.nunique() == 1
    ).all()
    assert not pdf.drop(columns="region").isna().to_numpy().any()


def test_generated_readings_do_not_overwrite_existing_files(spark, awkward_dir):
    with pytest.raises(FileExistsError):
        jobs.generate_raw_readings(spark, awkward_dir)


def test_generated_meter_ids_are_consecutive(spark):
    meters = synthetic.generate_meters(make_df(spark, region=["North"]), 20_001)
    assert {row[0] for row in values(meters, "meter_id")} == {
        f"NOR-{n:04d}" for n in range(20_001)
    }


def test_region_prefix_collision_raises(spark):
    with pytest.raises(ValueError, match="same three letters"):
        synthetic.generate_meters(make_df(spark, region=["North", "Norfolk"]))
