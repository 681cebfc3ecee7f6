"""Jobs that generate expected and synthetic readings for the registered meters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.draws import DEFAULT_SEED
from gridtally.operators import register, synthetic
from gridtally.operators.messages import distinct_messages
from gridtally.sources import files
from gridtally.sources.csv_files import read_readings, write_readings
from gridtally.sources.tables import load_feed, load_table

FIRST_DATE, LAST_DATE = "2025-01-01", "2025-12-31"


def reading_grid(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_DATE,
    last_date: str = LAST_DATE,
) -> DataFrame:
    """Return one expected reading per registered meter and hour in service."""
    meters = load_table(spark, data_dir, "meter_register")
    grid = register.reading_grid(meters, first_date, last_date)
    return grid.select("meter_id", "region", "timestamp")


def standard_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard load shape, temperature, demand factor and solar yield per reading."""
    readings = load_feed(spark, data_dir).select(
        "message_id", "timestamp", "temperature_c"
    )
    return synthetic.with_standard_profiles(readings).drop("temperature_c")


def inject_faults(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject labelled dropouts and spikes into the messages, keeping the original values too."""
    messages = distinct_messages(
        load_feed(spark, data_dir), "consumption_kwh", "fault_flag"
    )
    original_columns = {
        "original_kwh": F.col("consumption_kwh"),
        "original_flag": F.col("fault_flag"),
    }
    injected = synthetic.inject_faults(
        messages.withColumns(original_columns), ("message_id",), seed
    )
    return injected.select(
        "message_id", *original_columns, "injected", "consumption_kwh", "fault_flag"
    )


def synthetic_readings(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_DATE,
    last_date: str = LAST_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic readings for the registered meters, without any real customer usage."""
    regions = load_table(spark, data_dir, "service_regions")
    meters = load_table(spark, data_dir, "meter_register").join(
        regions, "region", "left"
    )
    return synthetic.synthetic_readings(meters, first_date, last_date, seed)


def generate_raw_readings(
    spark: SparkSession,
    raw: str,
    regions: tuple[str, ...] = ("North", "South", "East", "West", "Centre"),
    meters_per_region: int = 40,
    first_date: str = FIRST_DATE,
    last_date: str = LAST_DATE,
    file_format: str = "csv",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic readings at any scale to ``raw``, to try out or load-test the batch job."""
    if files.list_dir(spark, raw):
        raise FileExistsError(
            f"{raw} is not empty; artificial readings never replace other data."
        )
    regions_df = spark.range(1).select(F.explode(F.lit(list(regions))).alias("region"))
    meters = synthetic.generate_meters(regions_df, meters_per_region)
    readings = synthetic.synthetic_readings(meters, first_date, last_date, seed)
    write_readings(readings, raw, file_format)
    return read_readings(spark, raw, file_format, own_files=True)
