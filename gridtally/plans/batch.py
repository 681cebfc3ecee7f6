"""End-to-end batch pipelines, from raw readings to published datasets."""

import logging
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.functions.exact import exact_sum
from gridtally.models import peak
from gridtally.models.daily import PEAK_LABEL, daily_features, get_first_temperatures
from gridtally.operators import billing, faults, households, quality, reports
from gridtally.operators.messages import get_latest_meter_hours
from gridtally.operators.tallies import (
    aggregate_hourly,
    aggregate_hourly_with_faults,
    to_partial_aggregates,
)
from gridtally.schema import ENERGY_COLUMNS
from gridtally.session import setting, run_concurrently
from gridtally.sources import files
from gridtally.sources.archive import bundle_landed_files
from gridtally.sources.csv_files import read_readings, write_readings
from gridtally.sources.exports import Dataset, publish
from gridtally.sources.lake import (
    LakeTable,
    collect_distinct_dates,
    in_range,
    open_readings_table,
)
from gridtally.sources.tables import (
    load_feed,
    load_table,
    repartition_if_small,
    estimate_num_partitions,
)
from gridtally.sources.workspace import (
    materialize,
    resolve_output_location,
    new_scratch_location,
)

log = logging.getLogger(__name__)

_MAIN_FIGURES = {
    "daily_region_summary": "total_consumption_kwh",
    "hourly_load_profile": "avg_consumption_kwh",
    "peak_demand_per_day": "total_grid_load_kwh",
}


def _build_single_file_report(df: DataFrame, key: str) -> Dataset:
    """Build a single-file dataset for a small report (at most one row per day)."""
    return Dataset(df, [key], single_file=True)


def _build_report_datasets(hourly_df: DataFrame) -> dict[str, Dataset]:
    clean_df = quality.clean_readings(hourly_df)
    peaks_df = reports.peak_demand_per_day(reports.hourly_grid_load(clean_df))
    faulty_df = quality.quarantined_readings(hourly_df).select("fault.*")
    return {
        "quarantine": Dataset(quality.with_calendar_columns(faulty_df)),
        "load_summary": _build_single_file_report(
            quality.fault_summary(hourly_df, "readings"), "total_rows"
        ),
        "daily_region_summary": Dataset(
            reports.daily_region_summary(clean_df), ["date", "region"]
        ),
        "hourly_load_profile": Dataset(
            reports.hourly_load_profile(clean_df), ["region", "hour"]
        ),
        "peak_demand_per_day": _build_single_file_report(peaks_df, "date"),
    }


def _build_model_datasets(
    hourly_df: DataFrame, temperatures_df: DataFrame
) -> dict[str, Dataset]:
    clean_df = quality.clean_readings(hourly_df)
    totals_df = reports.daily_system_totals(reports.daily_region_summary(clean_df))
    train_df, test_df = peak.train_test_split(
        materialize(daily_features(clean_df, temperatures_df))
    )
    model = peak.PeakModel.fit(train_df)
    return {
        "daily_consumption_trend": _build_single_file_report(
            reports.daily_consumption_trend(totals_df), "date"
        ),
        "peak_demand_predictions": _build_single_file_report(
            peak.peak_demand_predictions(model, test_df), "date"
        ),
        "model_metrics": _build_single_file_report(
            peak.build_model_report(model, train_df, test_df), "metric"
        ),
    }


def publish_batch(
    readings: DataFrame, output: str, with_model: bool = True
) -> dict[str, DataFrame]:
    """Publish quarantined readings, reports and, optionally, the trend and peak model results.

    A single scan materializes the hourly aggregates and faulty readings that all outputs derive
    from. The model adds a column-pruned scan for temperatures. Returns DataFrames that read the
    published datasets, keyed by name.
    """
    staging_dfs = [aggregate_hourly_with_faults(readings)]
    if with_model:
        staging_dfs.append(get_first_temperatures(quality.clean_readings(readings)))
    materialized_dfs = run_concurrently(
        readings.sparkSession, *[partial(materialize, df) for df in staging_dfs]
    )
    datasets = _build_report_datasets(materialized_dfs[0])
    if with_model:
        datasets |= _build_model_datasets(*materialized_dfs)
    published = publish(readings.sparkSession, datasets, output)
    log.info(quality.LOAD_MESSAGE, published["load_summary"].first().asDict())
    return published


def run_batch(
    spark: SparkSession,
    raw: str,
    output: str,
    file_format: str = "csv",
    own_files: bool = False,
) -> DataFrame:
    """Run the full batch on the raw readings at ``raw`` and publish the results under ``output``.

    Returns an overview with one row per date, read from the published files.
    """
    published = publish_batch(
        read_readings(spark, raw, file_format, own_files=own_files), output
    )
    peaks_df = published["peak_demand_per_day"].withColumnsRenamed(
        {"hour": "peak_hour", "total_grid_load_kwh": PEAK_LABEL}
    )
    predictions_df = published["peak_demand_predictions"].select("date", "prediction")
    trend_df = published["daily_consumption_trend"]
    return trend_df.join(peaks_df, "date").join(predictions_df, "date", "left")


def batch_run_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the feed as raw CSV, then run the full batch on those files."""
    output = resolve_output_location(spark, output)
    raw_path = files.join(output, "raw_readings")
    write_readings(repartition_if_small(load_feed(spark, data_dir)), raw_path)
    return run_batch(spark, raw_path, output, own_files=True)


def csv_reporting_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish reports from the landed CSV files and return the union of their main metrics."""
    landing_path = new_scratch_location(spark)
    bundle_landed_files(load_table(spark, data_dir, "landed_lines"), landing_path)
    readings = read_readings(spark, landing_path, header=False)
    return _union_reports(
        publish_batch(
            readings, resolve_output_location(spark, output), with_model=False
        )
    )


def _union_reports(published: dict[str, DataFrame]) -> DataFrame:
    report_dfs = [
        published[name]
        .withColumnRenamed(metric_col, "kwh")
        .withColumn("report", F.lit(name))
        for name, metric_col in _MAIN_FIGURES.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    ).select("report", "date", "region", "hour", "kwh")


class _RangeReports:
    """Computes, writes and reads back the report rows for one date range."""

    def __init__(
        self, lake: LakeTable, output: str, first: str | None, last: str | None
    ):
        self.spark, self.output = lake.spark, output
        self.bounds = {
            "first_date": F.to_date(F.lit(first)),
            "last_date": F.to_date(F.lit(last)),
        }
        self.in_range = in_range("date", first, last)
        clean_df = quality.clean_readings(lake.between(first, last))
        hourly_df = materialize(
            aggregate_hourly(to_partial_aggregates(clean_df), "region")
        )
        self.reports = {
            "daily_region_summary": reports.daily_region_summary(hourly_df),
            "hourly_load_profile": reports.hourly_load_profile(hourly_df).withColumns(
                self.bounds
            ),
            "peak_demand_per_day": reports.peak_demand_per_day(
                reports.hourly_grid_load(hourly_df)
            ),
        }

    def store(self) -> "_RangeReports":
        run_concurrently(
            self.spark, *[partial(self._replace, name) for name in self.reports]
        )
        return self

    def stored(self) -> DataFrame:
        tables = {name: self._table(name) for name in self.reports}
        return _union_reports(
            {
                name: table.read().filter(predicate)
                for name, (table, predicate) in tables.items()
            }
        )

    def _table(self, name: str) -> tuple[LakeTable, Column]:
        """Return a report's table (partitioned by month if dated) and this range's row filter."""
        report_df = self.reports[name]
        location = files.join(self.output, name)
        if "date" not in report_df.columns:
            matches_first, matches_last = (
                F.col(col_name).eqNullSafe(bound)
                for col_name, bound in self.bounds.items()
            )
            return (
                LakeTable(self.spark, location, report_df.schema),
                matches_first & matches_last,
            )
        schema_ddl = f"{report_df.schema.toDDL()}, month_start date"
        return LakeTable(self.spark, location, schema_ddl, "month_start"), self.in_range

    def _replace(self, name: str) -> None:
        (table, predicate), report_df, months = (
            self._table(name),
            self.reports[name],
            None,
        )
        table.recover()
        if table.dated_by:
            report_df = report_df.withColumn("month_start", clock.month_start("date"))
            months = collect_distinct_dates(
                table.read().filter(predicate).unionByName(report_df), "month_start"
            )
        table.rewrite(
            lambda existing_df: existing_df.filter(~predicate).unionByName(report_df),
            months,
        )


def report_date_range(
    spark: SparkSession,
    lake: str,
    output: str,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Refresh reports for dates ``first`` to ``last`` from a lake (see ``partitioned_lake_load``).

    Only those dates are read, and only their rows in the stored reports are replaced. The load
    profile is stored per range. Returns the union of the reports' main metrics for the range.
    """
    return (
        _RangeReports(open_readings_table(spark, lake), output, first, last)
        .store()
        .stored()
    )


def date_range_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: str = "2025-06-01",
) -> DataFrame:
    """Write the feed partitioned by date, then report on the dates before, on and after ``day``."""
    output = resolve_output_location(spark, output, "range_reports")
    lake = open_readings_table(spark, files.join(output, "readings_by_date"))
    feed_df = load_feed(spark, data_dir)
    lake.append_delivery("feed", feed_df.withColumn("date", F.to_date("timestamp")))
    previous_day, next_day = (
        str(date.fromisoformat(day) + timedelta(offset)) for offset in (-1, 1)
    )
    date_ranges = [(None, previous_day), (day, day), (next_day, None)]
    runs = [_RangeReports(lake, output, *bounds).store() for bounds in date_ranges]
    range_dfs = [
        run.stored().select(F.lit(range_no).alias("range_no"), "*")
        for range_no, run in enumerate(runs, start=1)
    ]
    return reduce(DataFrame.unionByName, range_dfs)


def _compute_control_totals(
    published: dict[str, DataFrame], metric_cols: dict[str, str]
) -> DataFrame:
    """Compute each dataset's row count and metric column sum from its published files."""
    totals_dfs = [
        published[name].select(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            exact_sum(metric_col).alias("kwh_sum"),
        )
        for name, metric_col in metric_cols.items()
    ]
    return reduce(DataFrame.unionByName, totals_dfs)


def publish_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the feed's reports and quarantined readings, and return their control totals."""
    feed_df = load_feed(spark, data_dir)
    published = publish_batch(
        feed_df, resolve_output_location(spark, output), with_model=False
    )
    return _compute_control_totals(
        published, {"quarantine": "consumption_kwh", **_MAIN_FIGURES}
    )


def publish_meter_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish six per-meter tables from one scan of the feed and return their control totals.

    Running these jobs separately would deduplicate the feed once per job.
    """
    feed_df = load_feed(spark, data_dir)
    num_partitions = estimate_num_partitions(feed_df)
    # Spark sizes scan partitions by compressed bytes, but a reading is 20x larger during a sort.
    min_partitions_setting = spark, "spark.sql.files.minPartitionNum", num_partitions
    hourly_df = get_latest_meter_hours(feed_df, ENERGY_COLUMNS)
    with setting(*min_partitions_setting):
        # Sort by meter so partial aggregation reduces the data before each downstream shuffle.
        hourly_df = materialize(
            hourly_df.repartition(num_partitions, "meter_id").sortWithinPartitions(
                "meter_id"
            )
        )
    register_df = load_table(spark, data_dir, "meter_register")
    rates_df = load_table(spark, data_dir, "tariff_rates")
    series = {
        "monthly_bills": (
            billing.monthly_bills(hourly_df, register_df, rates_df),
            "drawn_kwh",
        ),
        "meter_load_factor": (households.meter_load_factor(hourly_df), "total_kwh"),
        "meter_consumption_trend": (
            households.meter_consumption_trend(hourly_df),
            "total_kwh",
        ),
        "ev_charging_sessions": (
            households.ev_charging_sessions(hourly_df),
            "energy_kwh",
        ),
        "solar_self_consumption": (
            households.solar_self_consumption(hourly_df),
            "generated_kwh",
        ),
        "stuck_meter_runs": (
            faults.stuck_meter_runs(hourly_df, tasks=num_partitions),
            "consumption_kwh",
        ),
    }
    datasets = {name: Dataset(df) for name, (df, _) in series.items()}
    with setting(*min_partitions_setting):
        published = publish(
            spark, datasets, resolve_output_location(spark, output, "meter_series")
        )
    return _compute_control_totals(
        published, {name: metric_col for name, (_, metric_col) in series.items()}
    )
