"""Tests for raw file I/O, exports and report publishing."""

import csv
import json
import logging
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from gridtally.functions.csv_fields import HEADER_LINE
from gridtally.plans import batch, batch_sql, quality
from gridtally.schema import READING_COLUMNS
from gridtally.sources import exports, workspace
from gridtally.sources.csv_files import read_readings, write_readings
from gridtally.sources.tables import load_feed, load_table
from gridtally.streaming.ingest import CsvIngest
from tests.builders import feed, make_df, stopped_at, values
from tests.compare import assert_same_rows, run_sql

SWAPPED_HEADER = HEADER_LINE.replace("meter_id,region", "region,meter_id")
VALID_LINE = "2025-03-30 02:00:00,NOR-0001,North,1.5,0.0,0.0,230.0,4.0,0"


def read_csv_rows(directory: Path) -> list[list[str]]:
    rows = []
    for part_path in sorted(directory.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *body = csv.reader(csv_file)
        rows += body if rows else [header, *body]
    return rows


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_write_readings_round_trips_values_and_overwrites_output(
    spark, tmp_path, file_format
):
    texts = [
        " a ",
        'say "hi", ok',
        "back\\",
        "line\nbreak",
        "\r\n",
        "#1",
        "null",
        "\\N",
        "日本",
    ]
    readings = feed(
        spark,
        *[{"region": text, "meter_id": text} for text in texts],
        {"timestamp": datetime(2025, 3, 30, 2, 0, 0, 1), "consumption_kwh": 0.0001},
        {"consumption_kwh": 12345678901.2345, "fault_flag": -1},
        dict.fromkeys(READING_COLUMNS),
    )
    write_readings(feed(spark, {}), str(tmp_path), file_format)
    write_readings(readings, str(tmp_path), file_format)
    reloaded = read_readings(spark, str(tmp_path), file_format, own_files=True)
    assert_same_rows(reloaded, readings.select(*READING_COLUMNS), tolerance=0)


def test_rejects_unknown_format(spark):
    with pytest.raises(ValueError, match="xlsx"):
        read_readings(spark, "anywhere", "xlsx")


def test_malformed_values_become_null_and_columns_map_by_position(spark, tmp_path):
    # Synthetic, deliberately malformed input.
    lines = ["any,header", VALID_LINE, "", "soon,NOR-0002,North,NaN,0.0,0.0,230.0,4.0,"]
    (tmp_path / "raw.csv").write_text("\r\n".join(lines))
    readings = read_readings(spark, str(tmp_path / "raw.csv"))
    assert values(
        readings, "meter_id", "timestamp", "consumption_kwh", "fault_flag"
    ) == [
        ("NOR-0001", datetime(2025, 3, 30, 2), 1.5, 0),
        ("NOR-0002", None, None, None),
    ]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ([HEADER_LINE, VALID_LINE.replace("230.0", "n/a")], "Invalid voltage_v: n/a"),
        ([HEADER_LINE, VALID_LINE.removesuffix("0")], "Invalid fault_flag"),
        ([HEADER_LINE, VALID_LINE + ",extra"], "Invalid number of fields"),
        ([SWAPPED_HEADER, VALID_LINE], "Invalid header"),
    ],
)
def test_strict_read_fails_even_if_invalid_column_is_unused(
    spark, tmp_path, lines, complaint
):
    (tmp_path / "good.csv").write_text(f"{HEADER_LINE}\n{VALID_LINE}\n")
    assert read_readings(spark, str(tmp_path), strict=True).count() == 1
    (tmp_path / "bad.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match=complaint):
        read_readings(spark, str(tmp_path), strict=True).count()


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_sorted_and_distinguishes_empty_string_from_null(
    spark, tmp_path, single_file
):
    report = make_df(
        spark, region=["b", "", None, "a, c"], kwh=[1.0, 2.0, None, 0.5]
    ).repartition(3)
    exported = exports.write_report(report, str(tmp_path), ["region"], single_file)
    assert_same_rows(exported, report)
    header, *rows = read_csv_rows(tmp_path)
    assert header == ["region", "kwh"]
    assert rows == [["", ""], ["", "2.0"], ["a, c", "0.5"], ["b", "1.0"]]


def test_interrupted_publish_replaces_stale_outputs_on_retry(
    spark, awkward_dir, tmp_path
):
    def is_complete() -> bool:
        return json.loads((tmp_path / exports.MANIFEST).read_text())["complete"]

    prefix = tmp_path.as_uri()
    (tmp_path / "notes.txt").write_text("someone else's")
    batch.publish_batch(
        feed(spark, {"region": "Stale"}, {"fault_flag": 1}), prefix, False
    )
    assert is_complete()
    with stopped_at(exports, "write_report", call=2):
        batch.publish_reports(spark, awkward_dir, prefix)
    assert not is_complete()
    totals = batch.publish_reports(spark, awkward_dir, prefix)
    assert_same_rows(totals, run_sql(awkward_dir, batch_sql.PUBLISH_REPORTS))
    assert is_complete() and (tmp_path / "notes.txt").exists()


def test_batch_run_publishes_all_outputs_and_logs_row_counts(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "gridtally"):
        batch.batch_run_end_to_end(spark, awkward_dir, str(tmp_path))
    rows = load_feed(spark, awkward_dir)
    fault_count = rows.filter("fault_flag = 1").count()
    assert f"Loaded {rows.count()} rows and quarantined {fault_count}" in caplog.text
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == fault_count
    for name in (
        "daily_region_summary",
        "peak_demand_per_day",
        "peak_demand_predictions",
    ):
        header, *dates = [row[0] for row in read_csv_rows(tmp_path / name)]
        assert header == "date" and dates and dates == sorted(dates)
    header, *_ = read_csv_rows(tmp_path / "hourly_load_profile")
    assert header == ["region", "hour", "avg_consumption_kwh"]
    assert len(read_csv_rows(tmp_path / "model_metrics")) == 11


def test_union_of_valid_and_invalid_rows_equals_deduplicated_feed(
    spark, awkward_dir, tmp_path
):
    quality.invalid_sensor_readings(spark, awkward_dir, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / "validated_readings"))
    invalid_df = spark.read.parquet(str(tmp_path / "invalid_readings")).drop("rules")
    assert_same_rows(
        valid_df.union(invalid_df), load_feed(spark, awkward_dir).distinct()
    )


def _fake_cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_directory_without_local_fallback():
    configured_session = _fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(_fake_cluster_session({}))


def test_cleanup_removes_only_current_application_scratch_tables(spark):
    scratch_file = Path(
        workspace.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
    )
    unrelated_file = Path(
        workspace.get_shared_folder(spark).removeprefix("file:"), "foreign"
    )
    unrelated_file.write_text("kept")
    workspace.cleanup_scratch(spark)
    assert unrelated_file.exists() and not scratch_file.exists()
