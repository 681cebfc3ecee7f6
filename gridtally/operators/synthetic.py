"""Expected profiles and synthetic readings for fault-handling tests and load tests.

Every random value is derived from its row's key, so the same seed produces the same table
regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import draws, profiles
from gridtally.functions.meter_ids import format_meter_id
from gridtally.functions.readings import CLEAN_FLAG, FAULT_FLAG
from gridtally.operators.register import reading_grid
from gridtally.schema import READING_COLUMNS, READING_KEY
from gridtally.session import shuffle_partitions

# Faults: per-reading probability of each fault type, and the spike multiplier range.
DROPOUT_RATE = 0.002
SPIKE_RATE = 0.001
SPIKE_FACTOR = (3.0, 5.0)

# Households: ranges and probabilities used to sample missing attributes.
BASE_LOAD_KWH = (1.4, 2.2)
HOUSEHOLD_SCALE = (0.7, 1.5)
SOLAR_SHARE = 0.35
EV_SHARE = 0.25

# EV charging: eligible hours, hourly charging probability and energy range.
EV_HOURS = (18, 19, 20, 21, 22, 23, 0, 1)
EV_CHARGING_PROBABILITY = 0.4
EV_KWH = (2.0, 7.0)

# Measurements: nominal voltage, and the noise standard deviation for each measure.
NOMINAL_V = 230.0
NOISE = {"consumption": 0.08, "solar": 0.05, "voltage": 2.5, "temperature": 2.0}


def with_standard_profiles(readings: DataFrame) -> DataFrame:
    """Add the standard load shape, seasonal temperature, demand factor and solar yield."""
    return readings.withColumns(
        {
            "load_shape": profiles.load_shape(F.hour("timestamp")),
            "seasonal_temperature_c": profiles.seasonal_temperature("timestamp"),
            "demand_factor": profiles.demand_factor("timestamp", "temperature_c"),
            "solar_profile_kwh": profiles.solar_profile(
                "timestamp", F.hour("timestamp")
            ),
        }
    )


def inject_faults(
    readings: DataFrame,
    keys: tuple[str, ...] = READING_KEY,
    seed: int = draws.DEFAULT_SEED,
    dropout: float = DROPOUT_RATE,
    spike: float = SPIKE_RATE,
) -> DataFrame:
    """Inject random flagged dropouts and spikes, recording the fault type in ``injected``.

    Only ``consumption_kwh`` and ``fault_flag`` change. Rows with equal ``keys`` get the same fault.
    """
    draw = draws.uniform(seed, "fault", *keys)
    fault_type = F.col("injected")
    label = F.when(draw < dropout, "dropout").when(draw < dropout + spike, "spike")
    consumption = F.col("consumption_kwh")
    spike_kwh = F.round(
        consumption * draws.between(SPIKE_FACTOR, seed, "spike", *keys), 4
    )
    faulty_kwh = F.when(fault_type == "dropout", 0.0).when(
        fault_type == "spike", spike_kwh
    )
    return readings.withColumn("injected", label.otherwise("none")).withColumns(
        {
            "consumption_kwh": faulty_kwh.otherwise(consumption),
            "fault_flag": F.when(fault_type == "none", F.col("fault_flag")).otherwise(
                FAULT_FLAG
            ),
        }
    )


def generate_meters(regions: DataFrame, meters_per_region: int = 40) -> DataFrame:
    """Generate ``meters_per_region`` meters for each region, with standard ids numbered from 0."""
    first_id_counts = regions.groupBy(format_meter_id("region", F.lit(0))).count()
    if not first_id_counts.filter(F.col("count") > 1).isEmpty():
        raise ValueError(
            "Regions that begin with the same three letters would share meter ids."
        )
    # Explode in two stages so that no task holds a region's entire number range in memory.
    chunk_size = 10_000
    last = F.lit(meters_per_region - 1)
    num_partitions = shuffle_partitions(regions.sparkSession)
    start = F.col("start")
    return (
        regions.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last, F.lit(chunk_size)))
        )
        .repartition(num_partitions, "region", "start")
        .withColumn(
            "number",
            F.explode(F.sequence(start, F.least(start + chunk_size - 1, last))),
        )
        .withColumn("meter_id", format_meter_id("region", "number"))
        .drop("start", "number")
    )


def _round_measurement(value: Column, decimals: int) -> Column:
    """Round with ``rint``, since random values have no ties and ``round`` would dominate runtime."""
    return F.rint(value * 10**decimals) / 10**decimals


def _with_household_attributes(meters: DataFrame, seed: int) -> DataFrame:
    sampled = {
        "base_load_kwh": draws.between(BASE_LOAD_KWH, seed, "base load", "region"),
        "household_scale": draws.between(HOUSEHOLD_SCALE, seed, "scale", "meter_id"),
        "has_solar": draws.uniform(seed, "has solar", "meter_id") < SOLAR_SHARE,
        "has_ev": draws.uniform(seed, "has ev", "meter_id") < EV_SHARE,
    }
    provided = {
        name: F.coalesce(name, sampled[name])
        for name in sampled
        if name in meters.columns
    }
    return meters.withColumns(sampled | provided)


def synthetic_readings(
    meters: DataFrame, first_date: str, last_date: str, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Generate realistic hourly readings, with faults, for a table of ``meter_id`` and ``region``.

    ``base_load_kwh``, ``household_scale``, ``has_solar``, ``has_ev`` and the service dates are
    read from ``meters`` if present. The first four are randomly sampled when missing or null.
    """

    def add_noise(value: Column, measure: str, key: Column | str = "reading") -> Column:
        return value + NOISE[measure] * draws.normal(seed, measure, key)

    def to_energy(value: Column, condition: Column | None = None) -> Column:
        value = value if condition is None else F.when(condition, value)
        return _round_measurement(F.greatest(value, F.lit(0.0)), 4)

    hour = F.col("hour")
    meter_day = F.xxhash64("meter_id", "date")
    shared_cols = {
        "reading": F.xxhash64(*READING_KEY),
        "temperature_c": add_noise(
            profiles.seasonal_temperature("date"), "temperature", meter_day
        ),
    }
    household_load = F.col("base_load_kwh") * F.col("household_scale")
    consumption = household_load * profiles.standard_load("date", hour, "temperature_c")
    solar = add_noise(profiles.solar_profile("date", hour), "solar")
    is_generating = F.col("has_solar") & hour.between(
        profiles.SUNRISE_HOUR, profiles.SUNSET_HOUR
    )
    is_plugged_in = (
        draws.uniform(seed, "plugged in", "reading") < EV_CHARGING_PROBABILITY
    )
    is_charging = F.col("has_ev") & hour.isin(*EV_HOURS) & is_plugged_in
    measures = {
        "consumption_kwh": to_energy(add_noise(consumption, "consumption")),
        "solar_generation_kwh": to_energy(solar, is_generating),
        "ev_charging_kwh": to_energy(
            draws.between(EV_KWH, seed, "charge", "reading"), is_charging
        ),
        "voltage_v": _round_measurement(add_noise(F.lit(NOMINAL_V), "voltage"), 2),
        "temperature_c": _round_measurement(F.col("temperature_c"), 2),
        "fault_flag": F.lit(CLEAN_FLAG),
    }
    grid = reading_grid(_with_household_attributes(meters, seed), first_date, last_date)
    readings = grid.withColumns(shared_cols).withColumns(measures)
    return inject_faults(readings, ("reading",), seed).select(*READING_COLUMNS)
