"""Deduplicate the raw feed to one row per message, per reading or per meter and hour.

Redelivered messages appear as duplicates, while revised readings arrive as new messages. Each
reduction here uses map-side partial aggregation, so a heavily duplicated message or a hot id
reaches the next stage as one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.readings import is_usable, all_not_null
from gridtally.operators.joins import split_candidate_duplicates, split_duplicates
from gridtally.schema import READING_COLUMNS, READING_KEY

ARRIVAL_ORDER = ("received_at", "message_id")


def distinct_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``message_id`` and ``columns``, deduplicated to one row per message.

    Duplicates are identical in every column, so a plain ``distinct`` removes them. Unlike
    ``dropDuplicates`` on the id, it needs no sort when string columns are selected.
    """
    return feed.select("message_id", *columns).distinct()


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, shuffling only rows whose ``message_id`` may be duplicated."""
    candidates, unique = split_candidate_duplicates(feed, ["message_id"])
    return unique.unionByName(candidates.distinct())


def id_block() -> Column:
    """Return the index of the block of 64 consecutive ids that contains the message."""
    return F.shiftright("message_id", 6)


def id_bit() -> Column:
    """Return the message's bit in the bitmask of its ``id_block``."""
    return F.expr("shiftleft(1L, int(message_id & 63))")


def count_messages(feed: DataFrame, *keys: str) -> DataFrame:
    """Return the exact count of distinct ``messages`` and their ``latest`` timestamp per key.

    Ids are packed into bitmasks before the shuffle. Messages in an upload have consecutive ids, so
    this shuffles about one row per upload, whereas a distinct count would shuffle every message.
    """
    block_counts = feed.groupBy(*keys, id_block()).agg(
        F.bit_count(F.bit_or(id_bit())).alias("messages"),
        F.max("timestamp").alias("latest"),
    )
    return block_counts.groupBy(*keys).agg(
        F.sum("messages").alias("messages"), F.max("latest").alias("latest")
    )


def count_messages_where(condition: Column) -> Column:
    """Sum ``messages`` over the rows of ``count_messages`` output that match ``condition``."""
    return F.sum(F.when(condition, F.col("messages")).otherwise(0))


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return ``columns`` of each key's last row by ``order``, plus per-key ``aggregates``."""
    value_columns = [name for name in columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return latest.select(*keys, "winner.*", *aggregates)


def last_in_place(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``last_per_key``, shuffling only candidate duplicates at the cost of three scans."""
    candidates, unique = split_candidate_duplicates(rows, keys)
    deduplicated = last_per_key(candidates, keys, order, columns)
    return unique.select(deduplicated.columns).unionByName(deduplicated)


def latest_readings(feed: DataFrame) -> DataFrame:
    """Return the latest message per meter and exact timestamp in full, even if it is faulty."""
    columns = ["message_id", *READING_COLUMNS]
    keyed_feed = feed.filter(all_not_null(*READING_KEY))
    return last_per_key(keyed_feed, READING_KEY, ARRIVAL_ORDER, columns).select(columns)


def latest_readings_with_versions(feed: DataFrame) -> DataFrame:
    """Return ``latest_readings`` plus ``versions``, the distinct message count per reading."""
    columns = ["message_id", *READING_COLUMNS]
    keyed_feed = feed.filter(all_not_null(*READING_KEY))
    unique, duplicates = split_duplicates(keyed_feed, READING_KEY, ["message_id"])
    messages = distinct_messages(duplicates, *READING_COLUMNS, "received_at")
    latest = last_per_key(
        messages, READING_KEY, ARRIVAL_ORDER, columns, versions=F.count("*")
    )
    return unique.select(*columns, F.lit(1).cast("long").alias("versions")).unionByName(
        latest
    )


def get_latest_meter_hours(
    feed: DataFrame,
    measures: Sequence[str] = ("consumption_kwh",),
    in_place: bool = False,
) -> DataFrame:
    """Return ``fault_flag`` and ``measures`` of the latest message per meter and ``clock_hour``.

    The result has at most 8,784 rows per meter per year, so windows can safely partition by meter.
    This is the expensive step in every per-meter series; persist the result when building several.
    ``in_place`` uses ``last_in_place``, which is cheaper when the hours are only summed downstream.
    """
    keyed_feed = feed.filter(all_not_null(*READING_KEY)).withColumn(
        "clock_hour", clock.clock_hour()
    )
    deduplicate = last_in_place if in_place else last_per_key
    return deduplicate(
        keyed_feed, ["meter_id", "clock_hour"], ARRIVAL_ORDER, ["fault_flag", *measures]
    )


def filter_usable_hours(meter_hours: DataFrame) -> DataFrame:
    """Filter ``get_latest_meter_hours`` output to clean rows with a consumption value."""
    return meter_hours.filter(is_usable()).drop("fault_flag")
