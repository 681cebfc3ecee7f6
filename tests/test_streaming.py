"""Test streaming jobs for exactly-once output across restarts and retraction of outdated results."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridtally.functions.csv_fields import HEADER_LINE
from gridtally.plans import live, live_sql
from gridtally.schema import TABLE_SCHEMAS
from gridtally.sources import archive
from gridtally.sources.csv_files import stream_data_lines
from gridtally.sources.lake import LakeTable
from gridtally.streaming import base, grid_load, ingest, meters
from gridtally.streaming.base import BatchLog, StateLog
from tests.awkward import write_table
from tests.builders import make_df, messages, stopped_at, table, values
from tests.compare import assert_same_rows, run_sql

START = datetime(2025, 1, 31)

# Synthetic CSV content with one valid reading and one deliberately malformed line.
LANDED_FILE = (
    f"{HEADER_LINE}\n2025-01-06 00:00:00,NOR-0001,North,1,0,0,230,4,0\n\nnoise\n"
)


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


class LandingFolder:
    """A streaming source directory that tests write successive input batches to."""

    def __init__(self, spark, base_dir: Path, name: str = "meter_readings"):
        self.folder = base_dir / name
        self.name = name
        self.rows = 0
        self.folder.mkdir()
        reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(str(self.folder))

    def deliver(self, *rows: dict):
        batch_dir = self.folder / str(self.rows)
        batch_dir.mkdir()
        if self.name == "meter_readings":
            rows = messages(
                *[{"message_id": self.rows + n} | row for n, row in enumerate(rows)]
            )
        write_table(batch_dir, self.name, list(rows))
        self.rows += len(rows)
        return self.stream


@pytest.mark.parametrize(
    ("name", "owner", "step", "call"),
    [
        ("stream_ingest_csv", BatchLog, "write", 3),
        ("stream_fault_routing", BatchLog, "write", 2),
        ("stream_drop_redeliveries", BatchLog, "write", 2),
        ("stream_hourly_grid_load", LakeTable, "_overwrite", 2),
        ("stream_daily_peak", LakeTable, "_overwrite", 2),
        ("stream_daily_peak", StateLog, "write", 2),
        ("stream_overload_alerts", LakeTable, "_overwrite", 2),
        ("stream_meter_status", StateLog, "write", 5),
        ("stream_meter_status", StateLog, "write", 6),
        ("stream_fault_bursts", LakeTable, "_overwrite", 3),
        ("stream_fault_followup", StateLog, "write", 3),
    ],
)
def test_job_recovers_from_failure_in_second_batch(
    spark, awkward_dir, tmp_path, name, owner, step, call, monkeypatch
):
    monkeypatch.setattr(base, "BATCHES_PER_COMPACTION", 2)
    job = getattr(live, name)
    with stopped_at(owner, step, call, after=True):
        job(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 1
    result = job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(result, run_sql(awkward_dir, getattr(live_sql, name.upper())))
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) >= 3


@pytest.mark.parametrize("name", ["stream_fault_routing", "stream_hourly_grid_load"])
def test_reruns_process_new_source_files(spark, awkward_dir, tmp_path, name):
    readings = pq.read_table(f"{awkward_dir}/meter_readings.parquet")
    source_dir = tmp_path / "meter_readings.parquet"
    chunk_size = readings.num_rows // 4 + 1
    source_dir.mkdir()
    for chunk_ids in ([0], [1], [2, 3]):
        for chunk_id in chunk_ids:
            pq.write_table(
                readings.slice(chunk_id * chunk_size, chunk_size),
                source_dir / f"[{chunk_id}].parquet",
            )
        result = getattr(live, name)(spark, str(tmp_path), str(tmp_path / "out"))
        assert_same_rows(
            result, run_sql(str(tmp_path), getattr(live_sql, name.upper()))
        )


def test_reruns_process_rewritten_source_file_after_failure(spark, tmp_path):
    def route_and_count() -> int:
        return (
            live.stream_fault_routing(spark, str(tmp_path), f"{tmp_path}/out")
            .first()
            .readings
        )

    write_table(tmp_path, "meter_readings", messages(*[{}] * 10))
    assert route_and_count() == 10
    write_table(tmp_path, "meter_readings", messages(*[{}] * 15) + messages(*[{}] * 5))
    with stopped_at(archive.Spool, "_write", after=True):
        route_and_count()
    assert route_and_count() == route_and_count() == 20


def test_reruns_process_archive_growing_to_many_files(spark, tmp_path):
    raw_lines = [*LANDED_FILE.split("\n"), "\t", "ends in\r"]
    for n_files in (3, 6, 1001):
        rows = [
            {"file_name": f"a,{file_no} +%.csv", "line_no": line_no, "raw_line": line}
            for file_no in range(n_files)
            for line_no, line in enumerate(raw_lines, start=1)
        ]
        write_table(tmp_path, "landed_lines", rows)
        result = live.stream_ingest_csv(spark, str(tmp_path), str(tmp_path))
        assert_same_rows(result, run_sql(str(tmp_path), live_sql.STREAM_INGEST_CSV))
        reject_counts = (
            spark.read.parquet(f"{tmp_path}/csv_ingest/rejects")
            .groupBy("raw_line")
            .count()
        )
        assert dict(reject_counts.collect()) == dict.fromkeys(
            ["noise", "\t", "ends in\r"], n_files
        )


def test_state_log_compacts_files_and_supports_lookup_by_date_and_key(spark, tmp_path):
    state_log = StateLog(spark, str(tmp_path), "key bigint, date date", "key", "date")
    dates = [at_hour(0).date(), at_hour(24).date()]
    for batch_id in range(base.BATCHES_PER_COMPACTION):
        state_log.begin(batch_id)
        state_log.write(
            make_df(spark, key=list(range(50)) * 2, date=sorted(dates * 50)), batch_id
        )
    assert len(list(tmp_path.glob("rows/*/part-*"))) == 2 * len(dates)
    matched_df = state_log.near(make_df(spark, key=[7], date=dates[:1]), before=10)
    assert values(matched_df, "key", "date", "batch_id") == [
        (7, dates[0], n) for n in range(10)
    ]


@pytest.mark.parametrize(
    "kind",
    [
        grid_load.HourlyGridLoad,
        grid_load.DailyPeak,
        grid_load.OverloadAlerts,
        meters.MeterStatus,
        meters.FaultFollowUp,
    ],
)
def test_incremental_batch_prunes_old_partitions_and_writes_few_rows(
    spark, tmp_path, kind
):
    def list_output_files() -> set[Path]:
        return set(tmp_path.glob("out/**/part-*.parquet"))

    def process_batch(*rows: dict) -> None:
        stream = source.deliver(*rows)
        if kind is meters.FaultFollowUp:
            stream = meters.union_faults_and_visits(stream, visits.stream)
        job.start(stream).awaitTermination()

    source = LandingFolder(spark, tmp_path)
    visits = LandingFolder(spark, tmp_path, "maintenance_visits")
    regions = table(spark, "service_regions", [{"region": "North", "limit_kwh": 0.5}])
    job = kind(
        spark, f"{tmp_path}/out", *[regions] * (kind is grid_load.OverloadAlerts)
    )
    history = [
        {
            "meter_id": f"M{n}",
            "timestamp": at_hour(n),
            "received_at": at_hour(n),
            "fault_flag": n % 2,
        }
        for n in range(-8760, -720, 7)
    ]
    process_batch(*history)
    existing_files = list_output_files()
    # Deliberately corrupt the previous year's partitions so that any read of them fails.
    for path in existing_files:
        if "=2024-" in path.parent.name:
            path.write_bytes(b"unreadable")
    process_batch({}, {"fault_flag": 1, "timestamp": at_hour(0)})
    assert existing_files <= list_output_files()
    assert (
        0
        < sum(
            pq.read_metadata(path).num_rows
            for path in list_output_files() - existing_files
        )
        <= 5
    )


def test_each_run_ingests_only_new_files_regardless_of_mtime(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for n_runs, file_name in enumerate(["a.csv", "b.csv"], start=1):
        (tmp_path / "landing" / file_name).write_text(LANDED_FILE)
        os.utime(tmp_path / "landing" / file_name, (0, time.time() / n_runs))
        assert (
            live.ingest_new_files(spark, f"{tmp_path}/landing", str(tmp_path)).count()
            == n_runs
        )


def test_running_query_ingests_new_csv_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = ingest.CsvIngest(spark, str(tmp_path / "out"))
    landing_dir.mkdir()
    query = job.start(
        stream_data_lines(spark, str(landing_dir)), every="200 milliseconds"
    )
    try:
        for file_name in ("first.csv", "sec ond+%.csv"):
            (tmp_path / file_name).write_text(LANDED_FILE)
            (tmp_path / file_name).rename(landing_dir / file_name)
            time.sleep(0.3)
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "file_name") == [("first.csv",), ("sec ond+%.csv",)]
    assert (
        values(job.rejects.read(), "raw_line", "reason")
        == [("noise", "field_count")] * 2
    )


def test_future_timestamp_does_not_mark_other_readings_late(spark, tmp_path):
    source = LandingFolder(spark, tmp_path)
    job = grid_load.HourlyGridLoad(spark, str(tmp_path / "out"))
    job.catch_up(
        source.deliver({"timestamp": at_hour(9000), "received_at": at_hour(1)})
    )
    on_time, late = (
        {"timestamp": at_hour(0), "received_at": at_hour(hours)}
        for hours in (48, 48.01)
    )
    hourly_df = job.catch_up(source.deliver(on_time, late))
    assert values(hourly_df, *hourly_df.columns) == [
        (at_hour(0), 1, 1, 1.0),
        (at_hour(9000), 1, 0, 1.0),
    ]
    assert values(job.late.read(), "received_at") == [(at_hour(48.01),)]


def test_daily_peak_applies_newer_revisions_and_ignores_stale_ones(spark, tmp_path):
    source = LandingFolder(spark, tmp_path)
    job = grid_load.DailyPeak(spark, str(tmp_path / "out"))

    def ingest_and_get_peak(*versions: tuple) -> list[tuple]:
        rows = [
            {
                "timestamp": at_hour(hour),
                "consumption_kwh": kwh,
                "received_at": at_hour(received_hour),
            }
            for hour, kwh, received_hour in versions
        ]
        return values(
            job.catch_up(source.deliver(*rows)),
            "hour",
            "total_grid_load_kwh",
            "readings",
        )

    assert ingest_and_get_peak((8, 2.0, 30), (19, 9.0, 30)) == [(19, 9.0, 2)]
    assert ingest_and_get_peak((19, 1.0, 50), (8, 7.0, 29)) == [(8, 2.0, 2)]
    assert ingest_and_get_peak((19, None, 60), (8, None, 60)) == []


def test_overload_alert_is_retracted_when_invalidated_by_later_reading(spark, tmp_path):
    regions = table(spark, "service_regions", [{"region": "North", "limit_kwh": 2.0}])
    source = LandingFolder(spark, tmp_path)
    job = grid_load.OverloadAlerts(spark, f"{tmp_path}/out", regions)
    assert job.catch_up(source.deliver({"consumption_kwh": 3.9})).count() == 3
    assert job.catch_up(source.deliver({"consumption_kwh": 0.1})).count() == 0


def test_late_clean_reading_closes_earlier_faults(spark, tmp_path):
    source = LandingFolder(spark, tmp_path)
    job = meters.MeterStatus(spark, str(tmp_path / "out"))
    faults = [{"timestamp": at_hour(hour), "fault_flag": 1} for hour in (1, 2, 4)]
    assert job.catch_up(source.deliver(*faults)).first().open_faults == 3
    status = job.catch_up(
        source.deliver({"timestamp": at_hour(3)}, faults[2] | {"message_id": 2})
    )
    assert values(status, "messages", "faults", "open_faults") == [(4, 3, 1)]
    assert status.first().last_timestamp == at_hour(4)


def test_late_fault_merges_two_bursts(spark, tmp_path):
    source = LandingFolder(spark, tmp_path)
    job = meters.FaultBursts(spark, str(tmp_path / "out"))

    def ingest_and_get_bursts(*hours: int) -> list[tuple]:
        faults = [{"timestamp": at_hour(hour), "fault_flag": 1} for hour in hours]
        return values(job.catch_up(source.deliver(*faults)), "first_fault_at", "faults")

    assert ingest_and_get_bursts(0, 1, 2, 50, 51, 52) == [
        (at_hour(0), 3),
        (at_hour(50), 3),
    ]
    assert ingest_and_get_bursts(26) == [(at_hour(0), 7)]


def test_late_visit_matches_fault_from_previous_month(spark, tmp_path):
    source = LandingFolder(spark, tmp_path)
    visits = LandingFolder(spark, tmp_path, "maintenance_visits")
    job = meters.FaultFollowUp(spark, str(tmp_path / "out"))

    def run_follow_up() -> list[tuple]:
        events = meters.union_faults_and_visits(source.stream, visits.stream)
        return values(job.catch_up(events), "visit_id", "wait_hours")

    source.deliver({"timestamp": at_hour(0), "fault_flag": 1})
    assert run_follow_up() == [(None, None)]
    visits.deliver({"visit_id": 1, "meter_id": "NOR-0001", "visited_at": at_hour(168)})
    assert run_follow_up() == [(1, 168.0)]
    visits.deliver({"visit_id": 2, "meter_id": "NOR-0001", "visited_at": at_hour(30.5)})
    assert run_follow_up() == [(2, 30.5)]
