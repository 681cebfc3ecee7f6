"""Approximate fleet statistics that shuffle fixed-size sketches instead of raw rows."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.readings import is_faulty, all_not_null
from gridtally.schema import READING_KEY

BAND_PERCENTS = (10, 50, 90, 99)


def load_profile_bands(clean_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate consumption percentiles by region and hour of day, to within ``rank_error``."""
    quantiles = [percent / 100 for percent in BAND_PERCENTS]
    bands = F.percentile_approx("consumption_kwh", quantiles, math.ceil(1 / rank_error))
    band_cols = [
        F.col("bands")[i].alias(f"p{band}_kwh") for i, band in enumerate(BAND_PERCENTS)
    ]
    return (
        clean_df.filter(all_not_null("timestamp", "consumption_kwh"))
        .groupBy("region", F.hour("timestamp").alias("hour"))
        .agg(F.count("*").alias("readings"), bands.alias("bands"))
        .select("region", "hour", "readings", *band_cols)
    )


def active_meters(feed: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate daily active, 7-day active and 7-day faulty meter counts by region and date.

    Daily HyperLogLog sketches are merged over a trailing window, so the readings are scanned once.
    With 14 bits the standard error is 0.8 %.
    """
    # Hash the id because the sketch ignores empty strings.
    meter_hash = F.xxhash64("meter_id")
    daily_sketches = (
        feed.filter(all_not_null(*READING_KEY))
        .groupBy("region", F.to_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(meter_hash, precision_bits).alias("meters"),
            F.hll_sketch_agg(F.when(is_faulty(), meter_hash), precision_bits).alias(
                "faulty"
            ),
        )
    )
    weekly_window = (
        Window.partitionBy("region").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )

    def estimate_weekly_count(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col).over(weekly_window))

    return daily_sketches.select(
        "region",
        "date",
        "readings",
        F.hll_sketch_estimate("meters").alias("meters_1d"),
        estimate_weekly_count("meters").alias("meters_7d"),
        estimate_weekly_count("faulty").alias("faulty_meters_7d"),
    )


def heavy_senders(
    feed: DataFrame, min_share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Find heavy hitters: meter ids with at least ``min_share`` of the rows received on a date.

    Ids below ``min_share - tolerance`` are never returned. A frequent-items sketch tracking n ids
    has a count error below 4/n of the rows. It is sized to keep that error under half the
    tolerance, and the threshold is the midpoint of the tolerance range.
    """
    threshold = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    max_tracked_ids = math.ceil(8 / tolerance)
    daily_top_k = (
        feed.filter(all_not_null("meter_id"))
        .groupBy(F.to_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("day_rows"),
            F.expr(f"approx_top_k(meter_id, {top_k}, {max_tracked_ids})").alias(
                "senders"
            ),
        )
    )
    senders = F.inline("senders").alias("meter_id", "estimated_rows")
    return daily_top_k.select("received_date", senders, "day_rows").filter(
        F.col("estimated_rows") >= F.col("day_rows") * threshold
    )
