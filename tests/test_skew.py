"""Test hot key handling with automatic broadcast joins and AQE skew joins disabled."""

import pytest
from pyspark.sql import functions as F

from gridtally.cli import jobs
from gridtally.operators import joins
from tests.compare import assert_same_rows, run_sql
from tests.test_jobs_match_sql import SQL_STATEMENTS


@pytest.fixture(scope="module")
def plain(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    return session


@pytest.mark.parametrize("hot", [7, None])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot)).otherwise(F.col("id"))
    skewed_df = session.range(40_000).withColumn("key", join_key)
    lookup_df = skewed_df.groupBy("key").count().filter("key IS DISTINCT FROM 9")
    for weight_col in ("count", None):
        joined_df = joins.salted_join(
            skewed_df, lookup_df, ["key"], ["id"], "left", weight_col
        )
        assert_same_rows(
            joined_df, joins.null_safe_join(skewed_df, lookup_df, ["key"], "left")
        )
        partition_counts = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("count").alias("rows")
        )
        assert partition_counts.agg(F.max("rows")).first()[0] < 4 * 1000


def test_hot_key_hash_collision_does_not_duplicate_rows(plain):
    # Spark's hash skips nulls, so these two keys collide.
    join_keys = {
        name: F.when(F.col("id") % 2 == parity, "x") for parity, name in enumerate("ab")
    }
    df = plain.range(1000).withColumns(join_keys)
    joined_df = joins.salted_join(
        df, df.groupBy(*join_keys).count(), [*join_keys], ["id"], weight="count"
    )
    assert joined_df.count() == 1000


@pytest.mark.parametrize(
    "name",
    [
        "latest_readings",
        "maintenance_effect",
        "meter_replacement_chains",
        "reading_version_history",
        "regional_voltage_events",
        "stream_meter_status",
    ],
)
def test_jobs_salt_hot_keys_and_match_reference_sql(
    plain, awkward_dir, monkeypatch, name
):
    hot_key_results = []
    find_hot_keys = joins._hot_keys
    monkeypatch.setattr(joins, "SMALLEST_SLICE", 1)
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 1000)
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda counts: hot_key_results.append(find_hot_keys(counts))
        or hot_key_results[-1],
    )
    assert_same_rows(
        jobs()[name](plain, awkward_dir), run_sql(awkward_dir, SQL_STATEMENTS[name])
    )
    assert any(hot_key_results)
