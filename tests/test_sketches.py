"""Test that approximate and sampled results stay within their documented error bounds."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.operators import register, sketches
from gridtally.plans import grid_load, households, quality
from gridtally.plans.shared_sql import FEED, METERED
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["awkward_dir", "large_fleet_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, *keys) -> dict[tuple, dict]:
    return {tuple(row[key] for key in keys): row for row in table.to_pylist()}


def test_percentile_bands_are_within_rank_error_bound(spark, data_dir):
    bands = index_by_key(
        grid_load.approx_load_profile_bands(spark, data_dir).toArrow(), "region", "hour"
    )
    query = f"SELECT region, hour, list(consumption_kwh) AS kwh FROM ({METERED}) GROUP BY ALL"
    groups = index_by_key(run_sql(data_dir, query), "region", "hour")
    assert bands.keys() == groups.keys()
    for key, band in bands.items():
        sorted_kwh = np.sort(groups[key]["kwh"])
        assert band["readings"] == len(sorted_kwh)
        for percentile in sketches.BAND_PERCENTS:
            ranks = np.flatnonzero(sorted_kwh == band[f"p{percentile}_kwh"]) + 1
            assert (
                np.abs(ranks - len(sorted_kwh) * percentile / 100).min()
                <= 0.001 * len(sorted_kwh) + 1
            )


def test_active_meter_counts_are_within_five_percent(spark, data_dir):
    actual = index_by_key(
        quality.approx_active_meters(spark, data_dir).toArrow(), "region", "date"
    )
    query = f"""
        WITH days AS (
            SELECT region, date, meter_id, count(*) AS n, bool_or(fault_flag = 1) AS faulty
            FROM ({FEED}) WHERE meter_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
        SELECT d.region, d.date, sum(n) FILTER (p.date = d.date) AS readings,
               count(*) FILTER (p.date = d.date) AS meters_1d,
               count(DISTINCT meter_id) AS meters_7d,
               count(DISTINCT meter_id) FILTER (faulty) AS faulty_meters_7d
        FROM (SELECT DISTINCT region, date FROM days) d
        JOIN days p
          ON p.region IS NOT DISTINCT FROM d.region AND p.date BETWEEN d.date - 6 AND d.date
        GROUP BY d.region, d.date
    """
    expected = index_by_key(run_sql(data_dir, query), "region", "date")
    assert actual.keys() == expected.keys()
    for key, expected_row in expected.items():
        assert actual[key]["readings"] == expected_row["readings"]
        for column in ("meters_1d", "meters_7d", "faulty_meters_7d"):
            assert actual[key][column] == pytest.approx(expected_row[column], rel=0.05)


def crowd(spark, n_rows: int, meter_id_expr: str):
    start_time = F.lit(datetime(2025, 1, 6).isoformat()).cast("timestamp_ntz")
    return spark.range(0, n_rows, 1, 8).select(
        F.expr(f"string({meter_id_expr})").alias("meter_id"),
        F.lit("North").alias("region"),
        (start_time + F.lit(timedelta(days=1)) * (F.col("id") % 2)).alias("timestamp"),
        start_time.alias("received_at"),
        F.lit(0).alias("fault_flag"),
    )


def test_active_meter_counts_stay_accurate_at_high_cardinality(spark):
    second_day = (
        sketches.active_meters(crowd(spark, 400_000, "id")).orderBy("date").tail(1)[0]
    )
    assert tuple(second_day)[2:] == pytest.approx(
        (200_000, 200_000, 400_000, 0), rel=0.03
    )


def test_heavy_senders_excludes_meters_below_threshold_at_high_cardinality(spark):
    meter_id_expr = (
        "CASE WHEN id % 1000 < 50 THEN -1 WHEN id % 1000 < 89 THEN -2 ELSE id END"
    )
    (sender,) = sketches.heavy_senders(crowd(spark, 400_000, meter_id_expr)).collect()
    assert (sender.meter_id, sender.day_rows) == ("-1", 400_000)
    assert sender.estimated_rows == pytest.approx(20_000, abs=2_000)


def test_heavy_senders_match_exact_counts_within_error_bounds(spark, data_dir):
    key = ("received_date", "meter_id")
    actual = index_by_key(quality.approx_heavy_senders(spark, data_dir).toArrow(), *key)
    query = """
        SELECT *, sum(n) OVER (PARTITION BY received_date)::BIGINT AS day_rows
        FROM (SELECT received_at::DATE AS received_date, meter_id, count(*) AS n
              FROM meter_readings WHERE meter_id IS NOT NULL GROUP BY ALL)
    """
    expected = index_by_key(run_sql(data_dir, query), *key)
    assert {
        key for key, row in expected.items() if row["n"] >= 0.05 * row["day_rows"]
    } <= actual.keys()
    for key, row in actual.items():
        assert row["day_rows"] == expected[key]["day_rows"]
        assert expected[key]["n"] >= 0.04 * row["day_rows"]
        assert abs(row["estimated_rows"] - expected[key]["n"]) <= 0.01 * row["day_rows"]


def test_research_sample_is_weighted_ten_percent_per_region_with_all_readings(
    spark, data_dir, tmp_path
):
    sample = households.load_research_sample(spark, data_dir, str(tmp_path)).toPandas()
    query = """
        SELECT meter_id, r.region, count(*) AS readings
        FROM meter_readings JOIN meter_register r USING (meter_id) WHERE fault_flag = 0 GROUP BY ALL
    """
    population = (
        run_sql(data_dir, query).to_pandas().fillna("none").set_index("meter_id")
    )
    assert set(sample.region.fillna("none")) == set(population.region)
    for region, region_sample in (
        sample.fillna("none").sort_values("meter_id").groupby("region")
    ):
        stratum = population[population.region == region]
        assert list(region_sample.draw_no) == list(
            range(1, (len(stratum) + 9) // 10 + 1)
        )
        assert set(region_sample.population) == {len(stratum)}
        assert region_sample.weight.sum() == pytest.approx(len(stratum))
        assert list(region_sample.readings) == list(
            stratum.readings[region_sample.meter_id]
        )
    extract = spark.read.parquet(str(tmp_path / "research_readings"))
    assert "weight" in extract.columns and extract.count() == sample.readings.sum()


def test_research_sample_depends_on_seed_not_partitioning(spark):
    def draw_sample(n_partitions: int, seed: int):
        meters = crowd(spark, 300, "id").repartition(n_partitions)
        return (
            register.research_sample(meters, meters, seed=seed)
            .orderBy("draw_no")
            .toArrow()
        )

    baseline = draw_sample(1, seed=42)
    assert_same_rows(draw_sample(7, seed=42), baseline)
    assert draw_sample(1, seed=43)["meter_id"] != baseline["meter_id"]
