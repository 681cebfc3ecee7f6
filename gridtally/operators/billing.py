"""Time-of-use billing, based on ``messages.get_latest_meter_hours`` with all 3 energy columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.exact import (
    UNITS_PER_ONE,
    from_units,
    round_mean,
    to_units_or_zero,
)
from gridtally.functions.readings import net_load_units
from gridtally.operators.messages import last_per_key, filter_usable_hours
from gridtally.sources.lake import collect_distinct_dates


def build_price_schedule(rates_df: DataFrame) -> DataFrame:
    """Resolve the effective price per tariff and hour of day, from ``valid_from`` to ``valid_to``.

    Where rates overlap, the latest ``valid_from`` takes precedence, with ties broken by the highest
    ``rate_id``. ``valid_to`` is exclusive, and null for the current price.
    """
    hour = F.col("hour")
    in_band = (hour >= F.col("hour_from")) & (hour < F.col("hour_to"))
    hourly_df = rates_df.withColumn("hour", F.explode(clock.all_hours_of_day())).filter(
        in_band
    )
    prices_df = last_per_key(
        hourly_df, ["tariff_code", "hour", "valid_from"], ["rate_id"], ["price_per_kwh"]
    )
    price_window = Window.partitionBy("tariff_code", "hour").orderBy("valid_from")
    return prices_df.withColumn("valid_to", F.lead("valid_from").over(price_window))


def _aggregate_grid_imports(hours_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Sum each meter's grid imports over usable hours, in fixed-point units. Exports count as zero.

    Imports are summed by hour of day and period, where a period starts on each ``date`` that begins
    a month or a price. This reduces the input to the tariff and price joins about 30-fold. The 24
    sums are shuffled as one row, which keeps the row count low even when a task sees only a single
    day per meter.
    """
    day = clock.date_of()
    price_starts = [
        F.when(day >= start, start)
        for start in collect_distinct_dates(rates_df, "valid_from")
    ]
    period_start = F.array_max(F.array(clock.month_start(day), *price_starts))
    hourly_cols = {
        "hour": clock.hour_of_day(),
        "draw": F.greatest(net_load_units(), F.lit(0.0)),
    }

    def aggregate_hour(hour: int) -> Column:
        grid_import = F.when(F.col("hour") == hour, F.col("draw"))
        agg_exprs = F.sum(grid_import).alias("draw"), F.count(grid_import).alias(
            "hours"
        )
        return F.struct(F.lit(hour).alias("hour"), *agg_exprs)

    return (
        filter_usable_hours(hours_df)
        .withColumns(hourly_cols)
        .groupBy("meter_id", period_start.alias("date"))
        .agg(
            F.array(
                [aggregate_hour(hour) for hour in range(clock.HOURS_PER_DAY)]
            ).alias("sums")
        )
        .select("meter_id", "date", F.inline("sums"))
        .filter(F.col("hours") > 0)
    )


def _price_join_condition(prices_df: DataFrame, imports_df: DataFrame) -> Column:
    is_expired = F.coalesce(imports_df["date"] >= prices_df["valid_to"], F.lit(False))
    return (
        (imports_df["hour"] == prices_df["hour"])
        & (imports_df["date"] >= prices_df["valid_from"])
        & ~is_expired
    )


def _bill_amount() -> Column:
    """Return an aggregate expression for the exact cost of priced imports, rounded once to cents."""
    cost = F.sum(F.col("draw") * to_units_or_zero("price_per_kwh"))
    # Energy and price are both fixed-point, so their product includes the scale factor twice.
    return round_mean(cost, F.lit(UNITS_PER_ONE), 2)


def monthly_bills(
    hours_df: DataFrame, register_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Compute the energy imported in usable hours and its cost, per meter and month.

    Imports with no matching price, such as those of an unregistered meter or an unknown tariff, are
    reported as ``unpriced_kwh`` rather than dropped.
    """
    tariffs_df = register_df.select("meter_id", "tariff_code")
    imports_df = _aggregate_grid_imports(hours_df, rates_df).join(
        tariffs_df, "meter_id", "left"
    )
    prices_df = build_price_schedule(rates_df)
    join_condition = (
        imports_df["tariff_code"] == prices_df["tariff_code"]
    ) & _price_join_condition(prices_df, imports_df)
    unpriced = F.when(F.isnull("price_per_kwh"), F.col("draw")).otherwise(0.0)
    return (
        imports_df.join(prices_df, join_condition, "left")
        .groupBy("meter_id", clock.month_start("date").alias("month_start"))
        .agg(
            F.sum("hours").alias("hours"),
            from_units(F.sum("draw")).alias("drawn_kwh"),
            from_units(F.sum(unpriced)).alias("unpriced_kwh"),
            _bill_amount().alias("amount"),
        )
    )


def find_changed_bills(
    old_hours_df: DataFrame,
    new_hours_df: DataFrame,
    register_df: DataFrame,
    rates_df: DataFrame,
) -> DataFrame:
    """Return ``monthly_bills`` whose amount differs between snapshots. Missing bills count as 0."""
    join_keys = ["meter_id", "month_start"]
    old_bills_df, new_bills_df = (
        monthly_bills(hours_df, register_df, rates_df).select(
            *join_keys, F.col("amount").alias(name)
        )
        for name, hours_df in {
            "old_amount": old_hours_df,
            "new_amount": new_hours_df,
        }.items()
    )
    difference = F.round(F.col("new_amount") - F.col("old_amount"), 2)
    joined_df = old_bills_df.join(new_bills_df, join_keys, "full").fillna(0.0)
    return joined_df.withColumn("difference", difference).filter(difference != 0)


def cheapest_tariffs(
    hours_df: DataFrame, register_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Compare the cost of each registered meter's usable hours on its own and the cheapest tariff.

    A tariff is eligible only if it has a price for all of those hours; ties are broken by the lowest
    tariff code. ``amount`` and ``saving`` are null if the meter's own tariff is not eligible.
    """
    all_hours = F.sum("hours").over(Window.partitionBy("meter_id"))
    imports_df = _aggregate_grid_imports(hours_df, rates_df).withColumn(
        "all_hours", all_hours
    )
    prices_df = build_price_schedule(rates_df)
    offers_df = (
        imports_df.join(prices_df, _price_join_condition(prices_df, imports_df))
        .groupBy("meter_id", F.col("tariff_code").alias("offer"))
        .agg(
            _bill_amount().alias("cost"),
            (F.sum("hours") == F.max("all_hours")).alias("prices_all"),
        )
        .filter("prices_all")
    )
    current_cost = F.max(F.when(F.col("offer") == F.col("tariff_code"), F.col("cost")))
    return (
        offers_df.join(register_df, "meter_id")
        .groupBy("meter_id", "tariff_code")
        .agg(
            current_cost.alias("amount"),
            F.min_by("offer", F.struct("cost", "offer")).alias("cheapest_tariff"),
            F.min("cost").alias("cheapest_amount"),
            F.round(current_cost - F.min("cost"), 2).alias("saving"),
        )
    )
