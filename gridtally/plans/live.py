"""Streaming jobs that replay stored tables as streaming sources.

Each job processes its input in several micro-batches and returns its result table once all
available data is processed. When rerun with the same ``output``, it resumes from its checkpoint and
processes only the rows added since. Replaying copies the rows once. To read a real source without
that copy, pass any stream with the table's schema to the job's ``start`` method.
"""

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources import archive
from gridtally.sources.csv_files import stream_data_lines
from gridtally.sources.tables import load_table
from gridtally.sources.workspace import resolve_output_location
from gridtally.streaming import grid_load, ingest, meters
from gridtally.streaming.base import StreamingJob


def _replay(
    job: StreamingJob, data_dir: str, table_name: str = "meter_readings"
) -> DataFrame:
    return archive.replay_table(job.spark, data_dir, table_name, job.location("spool"))


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest landing CSV files into a typed table exactly once, quarantining malformed lines."""
    job = ingest.CsvIngest(spark, resolve_output_location(spark, output, "csv_ingest"))
    return job.catch_up(
        archive.replay_landed_files(spark, data_dir, job.location("spool"))
    )


def ingest_new_files(spark: SparkSession, landing_dir: str, output: str) -> DataFrame:
    """Ingest the CSV files added to a real landing directory since the last run."""
    job = ingest.CsvIngest(spark, resolve_output_location(spark, output, "csv_ingest"))
    return job.catch_up(stream_data_lines(spark, landing_dir))


def stream_fault_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route readings to the clean, quarantine and unclassified tables as they arrive."""
    job = ingest.FaultRouting(
        spark, resolve_output_location(spark, output, "fault_routing")
    )
    return job.catch_up(_replay(job, data_dir))


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the feed so that redelivered messages are stored only once."""
    job = ingest.MessageDeduplicator(
        spark, resolve_output_location(spark, output, "redelivery_filter")
    )
    return job.catch_up(_replay(job, data_dir))


def stream_hourly_grid_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update hourly grid load incrementally, tracking readings over 48 hours late separately."""
    job = grid_load.HourlyGridLoad(
        spark, resolve_output_location(spark, output, "live_grid_load")
    )
    return job.catch_up(_replay(job, data_dir))


def stream_daily_peak(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each day's peak incrementally as revised readings replace earlier versions."""
    job = grid_load.DailyPeak(
        spark, resolve_output_location(spark, output, "live_daily_peak")
    )
    return job.catch_up(_replay(job, data_dir))


def stream_overload_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a region's mean net load over a three-hour sliding window exceeds its limit."""
    regions = load_table(spark, data_dir, "service_regions")
    job = grid_load.OverloadAlerts(
        spark, resolve_output_location(spark, output, "overloads"), regions
    )
    return job.catch_up(_replay(job, data_dir))


def stream_meter_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each meter's last-seen time, latest reading and current consecutive fault count."""
    job = meters.MeterStatus(
        spark, resolve_output_location(spark, output, "meter_status")
    )
    return job.catch_up(_replay(job, data_dir))


def stream_fault_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on bursts of faults from one meter."""
    job = meters.FaultBursts(
        spark, resolve_output_location(spark, output, "fault_bursts")
    )
    return job.catch_up(_replay(job, data_dir))


def stream_fault_followup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match faults with maintenance visits to report response times and unattended faults."""
    job = meters.FaultFollowUp(
        spark, resolve_output_location(spark, output, "fault_follow_up")
    )
    feed = _replay(job, data_dir)
    visits = _replay(job, data_dir, "maintenance_visits")
    return job.catch_up(meters.union_faults_and_visits(feed, visits))
