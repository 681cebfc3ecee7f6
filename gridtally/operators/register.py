"""Meter register transformations and reconciliation against the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions import clock, draws
from gridtally.functions.exact import from_units, to_units
from gridtally.functions.meter_ids import extract_meter_number, format_meter_id
from gridtally.functions.readings import is_out_of_service, all_not_null
from gridtally.operators.joins import salted_join
from gridtally.operators.messages import count_messages, count_messages_where
from gridtally.operators.ranking import with_row_number
from gridtally.session import shuffle_partitions
from gridtally.sources.workspace import materialize


def explode_service_dates(
    meters: DataFrame, first_date: str, last_date: str
) -> DataFrame:
    """Explode each row into one row per in-service ``date`` in the given range.

    A meter is in service from ``installed_on`` (inclusive) to ``removed_on`` (exclusive). A null
    value or missing column leaves that end unbounded.
    """
    start = F.lit(first_date).cast("date")
    end = F.lit(last_date).cast("date")
    if "installed_on" in meters.columns:
        start = F.greatest(start, "installed_on")
    if "removed_on" in meters.columns:
        end = F.least(end, F.date_sub("removed_on", 1))
    return meters.withColumn(
        "date", F.explode(F.when(start <= end, F.sequence(start, end)))
    )


def reading_grid(meters: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """Return one row per meter and in-service hour, with ``date``, ``hour`` and ``timestamp``.

    Each meter explodes into 8,760 rows per year, so the meters are repartitioned first.
    """
    num_partitions = shuffle_partitions(meters.sparkSession)
    return (
        explode_service_dates(
            meters.repartition(num_partitions, "meter_id"), first_date, last_date
        )
        .withColumn("hour", F.explode(clock.all_hours_of_day()))
        .withColumn("timestamp", clock.add_hours("date", "hour"))
    )


def meter_id_audit(feed: DataFrame) -> DataFrame:
    """Check each distinct meter id and region in the feed against the standard id format."""
    standard_id = format_meter_id("region", extract_meter_number("meter_id"))
    return (
        feed.filter(all_not_null("meter_id", "region"))
        .groupBy("meter_id", "region")
        .agg(F.count("*").alias("readings"))
        .withColumn("standard_id", standard_id)
        .withColumn("conforms", F.col("meter_id").eqNullSafe(F.col("standard_id")))
    )


def register_reconciliation(feed: DataFrame, register: DataFrame) -> DataFrame:
    """Classify every meter id in either table as unregistered, silent, conflict or ok.

    A message conflicts if it falls outside the meter's service period or its region does not match.
    """
    messages = feed.filter(all_not_null("meter_id")).withColumns(
        {"sent_region": F.col("region"), "date": F.to_date("timestamp")}
    )
    daily_counts = count_messages(messages, "meter_id", "sent_region", "date")
    meter_stats = (
        daily_counts.join(
            register.withColumn("registered", F.lit(True)), "meter_id", "full"
        )
        .groupBy("meter_id", "registered")
        .agg(
            count_messages_where(all_not_null("messages")).alias("readings"),
            count_messages_where(is_out_of_service("date")).alias("out_of_service"),
            count_messages_where(F.col("sent_region") != F.col("region")).alias(
                "wrong_region"
            ),
            F.max("latest").alias("last_reading_at"),
        )
    )
    status = (
        F.when(F.isnull("registered"), "unregistered")
        .when(F.col("readings") == 0, "silent")
        .when(F.col("out_of_service") + F.col("wrong_region") > 0, "conflict")
        .otherwise("ok")
    )
    return meter_stats.withColumn("status", status).select(
        "meter_id",
        "status",
        "readings",
        "out_of_service",
        "wrong_region",
        "last_reading_at",
    )


def resolve_first_meters(register: DataFrame) -> DataFrame:
    """Follow ``replaces_meter_id`` to each site's ``first_meter_id``, counting the ``exchanges``.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of n exchanges
    takes about log2(n) joins. Every iteration resolves at least one meter while any acyclic chain
    is unresolved. Once an iteration makes no progress, the remaining meters lead into cycles and
    are dropped.
    """
    predecessors = register.select("meter_id", "meter_id").toDF(
        "replaces_meter_id", "previous"
    )
    linked = salted_join(
        register, predecessors, ["replaces_meter_id"], ["meter_id"], "left"
    )
    chains = materialize(
        linked.select(
            "meter_id",
            F.coalesce("previous", "meter_id").alias("ancestor"),
            F.isnotnull("previous").cast("long").alias("exchanges"),
            F.isnull("previous").alias("finished"),
        )
    )
    previous_count = None
    unresolved_count = chains.filter(~F.col("finished")).count()
    while unresolved_count and unresolved_count != previous_count:
        chains = materialize(_jump_pointers(chains))
        previous_count = unresolved_count
        unresolved_count = chains.filter(~F.col("finished")).count()
    return chains.filter("finished").select(
        "meter_id",
        F.col("ancestor").alias("first_meter_id"),
        F.col("exchanges").cast("int"),
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    unresolved = chains.filter(~F.col("finished")).drop("finished")
    ancestors = chains.toDF("ancestor", "beyond", "further", "finished")
    updated = salted_join(unresolved, ancestors, ["ancestor"], ["meter_id"]).select(
        "meter_id",
        F.col("beyond").alias("ancestor"),
        (F.col("exchanges") + F.col("further")).alias("exchanges"),
        "finished",
    )
    return chains.filter("finished").unionByName(updated)


def meter_replacement_chains(clean_df: DataFrame, register: DataFrame) -> DataFrame:
    """Return each registered meter with its site's first meter and total consumption."""
    chains = resolve_first_meters(register)
    meter_totals = clean_df.groupBy("meter_id").agg(
        F.sum(to_units("consumption_kwh")).alias("used")
    )
    site_totals = (
        chains.join(meter_totals, "meter_id", "left")
        .groupBy("first_meter_id")
        .agg(F.coalesce(from_units(F.sum("used")), F.lit(0.0)).alias("site_kwh"))
    )
    is_circular = F.isnull("first_meter_id").alias("circular")
    chains_with_totals = salted_join(
        chains, site_totals, ["first_meter_id"], ["meter_id"]
    )
    return register.join(chains_with_totals, "meter_id", "left").select(
        "meter_id", "first_meter_id", "exchanges", is_circular, "site_kwh"
    )


def research_sample(
    clean_df: DataFrame,
    register: DataFrame,
    percent: int = 10,
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Take a stratified random sample of ``percent`` % of each region's reporting meters.

    Sample sizes are rounded up. ``weight`` is the number of meters each sampled meter represents.
    """
    reading_counts = clean_df.groupBy("meter_id").agg(F.count("*").alias("readings"))
    meters = reading_counts.join(
        register.select("meter_id", "region"), "meter_id"
    ).withColumn("lot", draws.uniform(seed, "research sample", "meter_id"))
    sampled = (
        with_row_number(meters, ["region"], ["lot", "meter_id"], "turn")
        .withColumnRenamed("group_rows", "population")
        .filter((F.col("turn") - 1) * 100 < F.col("population") * percent)
    )
    return with_row_number(sampled, ["region"], ["meter_id"], "draw_no").select(
        "region",
        F.col("draw_no").cast("int"),
        "meter_id",
        "population",
        (F.col("population") / F.col("group_rows")).alias("weight"),
        "readings",
    )
