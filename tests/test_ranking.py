"""Test that row numbers, quantiles and counts stay exact when groups span partitions."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridtally.operators import ranking
from gridtally.operators.messages import count_messages
from tests.builders import feed, make_df, values


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).select(
        "id",
        F.expr(
            "CASE WHEN id % 10 < 8 THEN 'large' WHEN id % 10 = 8 THEN 'small' END AS region"
        ),
        (F.hash("id") % 3).alias("score"),
    )
    order_by = [F.desc("score"), "id"]
    window = Window.partitionBy("region")
    checks_df = ranking.with_row_number(df, ["region"], order_by, "position").select(
        (F.col("position") == F.row_number().over(window.orderBy(*order_by))).alias(
            "placed"
        ),
        (F.col("group_rows") == F.count("*").over(window)).alias("sized"),
    )
    assert values(checks_df, "placed", "sized") == [(True, True)] * 5000


@pytest.mark.parametrize("bucket_width", [0.5, 7, 1000])
def test_bucketed_medians_are_exact(spark, bucket_width):
    rng = random.Random(3)
    rows = [
        (group, rng.randint(-20, 20) / 2, rng.randint(1, 3))
        for group in [None, *range(200)]
        for _ in range(rng.randint(1, 12))
    ]
    counts = make_df(spark, **dict(zip(["group", "value", "count"], zip(*rows))))
    medians = ranking.bucketed_medians(counts, ["group"], "value", bucket_width)
    assert dict(values(medians, "group", "median")) == {
        group: statistics.median(v for g, v, n in rows if g == group for _ in range(n))
        for group in [None, *range(200)]
    }


def test_count_messages_deduplicates_ids_at_bitmask_boundaries(spark):
    ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]
    duplicates_df = feed(spark, *[{"message_id": message_id} for message_id in ids * 3])
    assert count_messages(
        duplicates_df.repartition(4), "meter_id"
    ).first().messages == len(ids)
