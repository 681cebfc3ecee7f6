"""Check that lake tables apply each change exactly once, wherever a run is interrupted."""

import re
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gridtally.operators import corrections
from gridtally.plans import (
    households,
    households_sql,
    revisions,
    revisions_sql,
)
from gridtally.sources.lake import LakeTable
from gridtally.sources.tables import load_feed, load_table
from tests.awkward import write_table
from tests.builders import make_df, messages, stopped_at, values
from tests.compare import assert_same_rows, run_sql

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def add_one(stored):
    return stored.withColumn("n", F.col("n") + 1)


@pytest.fixture
def counters(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path), "date date, n bigint", "date")
    table.create(make_df(spark, date=[MONDAY, TUESDAY, None], n=[1, 10, 100]))
    return table


def test_named_change_is_idempotent_and_rewrites_only_target_partitions(
    counters, tmp_path
):
    untouched_files = list_data_files(tmp_path / "rows" / f"date={TUESDAY}")
    for _ in range(2):
        counters.rewrite(add_one, [MONDAY, None], "increment")
    assert values(counters.read(), "date", "n") == [
        (None, 101),
        (MONDAY, 2),
        (TUESDAY, 10),
    ]
    assert untouched_files <= list_data_files(tmp_path) and not list_data_files(
        tmp_path / "pending"
    )


@pytest.mark.parametrize("dates", [None, [MONDAY, None]])
def test_recovery_completes_interrupted_rewrite_that_empties_partitions(
    counters, dates
):
    with stopped_at(LakeTable, "_adopt"):
        counters.rewrite(lambda stored: stored.filter("n = 10"), dates)
    counters.recover()
    assert values(counters.read(), "date", "n") == [(TUESDAY, 10)]


def test_retry_restores_partition_lost_during_overwrite(counters, tmp_path):
    with stopped_at(LakeTable, "_overwrite"):
        counters.rewrite(add_one, [MONDAY, TUESDAY], "increment")
    shutil.rmtree(tmp_path / "rows" / f"date={MONDAY}")
    counters.rewrite(add_one, [MONDAY, TUESDAY], "increment")
    counters.rewrite(add_one, [MONDAY], "another")
    assert values(counters.read(), "n") == [(3,), (11,), (100,)]


def test_retry_recomputes_partially_staged_change(counters, tmp_path):
    with stopped_at(LakeTable, "_overwrite"):
        counters.rewrite(add_one, [MONDAY], "increment")
    for staged_file in [
        *tmp_path.glob("pending/*/ready"),
        *list_data_files(tmp_path / "pending"),
    ]:
        staged_file.unlink()
    counters.rewrite(add_one, [MONDAY], "increment")
    assert values(counters.read(), "n") == [(2,), (10,), (100,)]


def test_append_does_not_commit_orphaned_task_files(spark, counters, tmp_path):
    rows_dir = tmp_path / "rows"
    orphan_dir = (
        rows_dir
        / "_temporary"
        / "0"
        / "task_202501060000_0001_m_000000"
        / f"date={MONDAY}"
    )
    shutil.copytree(rows_dir / f"date={TUESDAY}", orphan_dir)
    counters.append(make_df(spark, date=[MONDAY], n=[5]))
    assert values(counters.read([MONDAY]), "n") == [(1,), (5,)]


def test_redelivery_preserves_unchanged_partitions_and_other_deliveries(
    spark, tmp_path
):
    table = LakeTable(
        spark, str(tmp_path), "date date, n bigint, delivery string", "date"
    )
    table.append_delivery(
        "a", make_df(spark, date=[MONDAY, TUESDAY, None], n=[1, 2, 3])
    )
    table.append_delivery("b", make_df(spark, date=[MONDAY, TUESDAY], n=[10, 20]))
    untouched_files = list_data_files(tmp_path / "rows" / f"date={MONDAY}")
    table.append_delivery("b", make_df(spark, date=[MONDAY, None], n=[10, 30]))
    assert values(table.read(), "n") == [(1,), (2,), (3,), (10,), (30,)]
    assert untouched_files == list_data_files(tmp_path / "rows" / f"date={MONDAY}")


def test_rejects_path_traversal_in_change_name(counters):
    with pytest.raises(ValueError, match="letters"):
        counters.rewrite(add_one, change="../elsewhere")


def test_merge_is_idempotent_after_interruption(spark, awkward_dir, tmp_path):
    with stopped_at(LakeTable, "_overwrite", call=2, after=True):
        revisions.merge_corrections(spark, awkward_dir, str(tmp_path))
    merged = revisions.merge_corrections(spark, awkward_dir, str(tmp_path))
    assert_same_rows(merged, run_sql(awkward_dir, revisions_sql.MERGE_CORRECTIONS))


def test_merge_result_is_independent_of_correction_order_and_batching(
    spark, awkward_dir
):
    corrections_df = load_table(spark, awkward_dir, "reading_corrections")
    table = corrections.init_corrected_table(load_feed(spark, awkward_dir))
    for batch_filter in (
        "day(issued_at) = 2",
        "correction_id > 100",
        "correction_id <= 120",
    ):
        latest = corrections.get_latest_corrections(corrections_df.filter(batch_filter))
        table = corrections.apply_corrections(table, latest)
    expected = run_sql(awkward_dir, revisions_sql.MERGE_CORRECTIONS)
    assert_same_rows(corrections.get_active_readings(table), expected)


def test_summary_resumes_without_double_counting_a_delivery(
    spark, awkward_dir, tmp_path
):
    with stopped_at(LakeTable, "_overwrite", call=4, after=True):
        revisions.incremental_daily_summary(spark, awkward_dir, str(tmp_path))
    summary = revisions.incremental_daily_summary(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        summary, run_sql(awkward_dir, revisions_sql.INCREMENTAL_DAILY_SUMMARY)
    )


def test_late_delivery_rewrites_only_affected_partitions(spark, tmp_path):
    def run_summary(*readings: dict, since: str | None = None) -> list[tuple]:
        write_table(tmp_path, "meter_readings", messages(*readings))
        base_dir = str(tmp_path)
        summary = revisions.incremental_daily_summary(spark, base_dir, base_dir, since)
        return values(summary, "date", "avg_consumption_kwh", "last_delivery")

    january = [
        {"timestamp": datetime(2025, 1, day), "received_at": datetime(2025, 1, 8)}
        for day in (6, 6, 7)
    ]
    run_summary(*january, {"received_at": datetime(2025, 2, 1)})
    untouched_files = list_data_files(
        tmp_path / "running_summary" / "rows" / f"date={TUESDAY}"
    )
    assert run_summary(
        *january, {"consumption_kwh": 4.0, "received_at": datetime(2025, 2, 9)}
    ) == [
        (MONDAY, 2.0, date(2025, 2, 1)),
        (TUESDAY, 1.0, date(2025, 1, 1)),
    ]
    assert untouched_files and untouched_files <= list_data_files(tmp_path)
    february = {"consumption_kwh": 7.0, "received_at": datetime(2025, 2, 9)}
    assert run_summary(february, since="2025-02") == [
        (MONDAY, 3.0, date(2025, 2, 1)),
        (TUESDAY, 1.0, date(2025, 1, 1)),
    ]


@pytest.mark.parametrize("call", [1, 3])
def test_expiry_resumes_and_purges_expired_rows(spark, awkward_dir, tmp_path, call):
    with stopped_at(LakeTable, "_overwrite", call, after=True):
        revisions.expire_hourly_readings(spark, awkward_dir, str(tmp_path))
    tiers = revisions.expire_hourly_readings(spark, awkward_dir, str(tmp_path))
    assert_same_rows(tiers, run_sql(awkward_dir, revisions_sql.EXPIRE_HOURLY_READINGS))
    footers = [pq.read_metadata(path) for path in list_data_files(tmp_path)]
    hourly_count = sum(
        footer.num_rows for footer in footers if "message_id" in footer.schema.names
    )
    assert hourly_count == sum(
        row.readings for row in tiers.filter("tier = 'hourly'").collect()
    )


def test_rebilling_a_month_overwrites_only_its_partition(spark, awkward_dir, tmp_path):
    households.monthly_bills(spark, awkward_dir, str(tmp_path))
    original_files = list_data_files(tmp_path)
    bills = households.monthly_bills(spark, awkward_dir, str(tmp_path), month="2025-04")
    assert_same_rows(bills, run_sql(awkward_dir, households_sql.MONTHLY_BILLS))
    replaced_files = original_files - list_data_files(tmp_path)
    assert {path.parent.name for path in replaced_files} == {"month_start=2025-04-01"}
