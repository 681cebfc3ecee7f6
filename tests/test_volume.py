"""Tests that rows needing no deduplication skip the shuffle and that task size stays bounded."""

import io
import math
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from gridtally.cli import jobs
from gridtally.models import sequence
from gridtally.operators import joins, messages
from gridtally.schema import READING_KEY
from gridtally.sources import tables
from gridtally.streaming.ingest import SeenMessages
from tests.builders import feed, values
from tests.compare import assert_same_rows, run_sql
from tests.test_jobs_match_sql import SQL_STATEMENTS


def at_hour(hours: float) -> datetime:
    return datetime(2025, 1, 6) + timedelta(hours=hours)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def extract_main_path(plan: str) -> str:
    """Return the part of the query plan between its root and its first scan."""
    return plan[: plan.index("Scan")]


@pytest.fixture
def plans_written(spark, awkward_dir, monkeypatch):
    """Provide a job runner, with auto-broadcast off, that returns write plans for matching paths."""
    session = spark.newSession()
    writes = []
    original_parquet = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def record_write(writer, path, **options):
        writes.append((path, writer._df))
        original_parquet(writer, path, **options)

    def run_job(job_name: str, path_pattern: str) -> list[str]:
        assert_same_rows(
            jobs()[job_name](session, awkward_dir),
            run_sql(awkward_dir, SQL_STATEMENTS[job_name]),
        )
        plans = [
            get_query_plan(df) for path, df in writes if re.search(path_pattern, path)
        ]
        assert plans
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return run_job


@pytest.mark.parametrize("words", [1, 2**20])
def test_finds_all_duplicate_keys_regardless_of_count_or_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    hours = [*range(200), 3, 70, 70, 140, 140, 140, 5.5, 5.5, -500_000.5, -500_000.5]
    overrides = [{"timestamp": at_hour(hour)} for hour in hours]
    df = feed(spark, *overrides, *[{"timestamp": None}, {"meter_id": None}] * 2)
    args = df, READING_KEY, messages.ARRIVAL_ORDER, df.columns
    assert_same_rows(messages.last_in_place(*args), messages.last_per_key(*args))


def test_candidate_duplicates_exclude_neighbours_of_revised_reading(spark):
    df = feed(spark, *[{"timestamp": at_hour(hour)} for hour in [*range(200), 3, 4.25]])
    assert values(
        joins.split_candidate_duplicates(df, READING_KEY)[0], "message_id"
    ) == [(3,), (200,)]


def test_merge_shuffles_uncorrected_readings_only_to_partition_by_date(plans_written):
    create_plan, staging_plan, commit_plan = plans_written(
        "merge_corrections", r"corrected/(pending/.*/)?rows$"
    )
    shuffle_counts = [
        extract_main_path(plan).count("Exchange")
        for plan in (create_plan, staging_plan, commit_plan)
    ]
    assert shuffle_counts == [1, 0, 0]


def test_rebilling_partially_aggregates_by_month_before_shuffle(plans_written):
    (plan,) = plans_written("rebilled_months", "rebilled/rows$")
    first_shuffle = extract_main_path(plan).rpartition("Exchange")[2]
    assert re.match(r" hashpartitioning\(meter_id#\d+, \w+#\d+, \d+\)", first_shuffle)
    assert "partial_sum(" in first_shuffle and "Sort" not in first_shuffle


def test_single_version_readings_are_written_to_history_without_shuffle(plans_written):
    (plan,) = plans_written("reading_version_history", "reading_history$")
    assert "Exchange" not in extract_main_path(plan)


def test_unique_messages_are_validated_without_shuffle(plans_written):
    plans = plans_written("invalid_sensor_readings", "(validated|invalid)_readings$")
    assert ["Exchange" in extract_main_path(plan) for plan in plans] == [False, False]


def test_deduplicate_feed_removes_only_exact_duplicates(spark):
    message_ids = [
        *range(-70, 200),
        -1,
        5,
        70,
        70,
        140,
        140,
        140,
        None,
        None,
        2**63 - 1,
        2**63 - 1,
    ]
    df = feed(
        spark,
        *[{"message_id": n} for n in message_ids],
        {"message_id": 6, "region": "South"},
    )
    assert_same_rows(messages.deduplicate_feed(df), df.distinct())


@pytest.fixture
def dealt_by_meter(spark, awkward_dir, monkeypatch) -> str:
    """Lower ROWS_PER_TASK so tasks outnumber cores; return a regex for the expected repartition."""
    row_count = tables.load_feed(spark, awkward_dir).count()
    rows_per_task = max(1, row_count // (spark.sparkContext.defaultParallelism + 9))
    monkeypatch.setattr(tables, "ROWS_PER_TASK", rows_per_task)
    return rf"hashpartitioning\(meter_id#\d+, {math.ceil(row_count / rows_per_task)}\), REPARTITION_BY_NUM"


def test_publish_partition_count_scales_with_feed_size(plans_written, dealt_by_meter):
    hourly_plan, stuck_runs_plan = plans_written(
        "publish_meter_series", r"(scratch\.\w+|stuck_meter_runs)$"
    )
    assert re.search(dealt_by_meter, hourly_plan) and re.search(
        dealt_by_meter, stuck_runs_plan
    )


def test_stuck_runs_filters_out_single_hour_runs_before_aggregation(
    spark, awkward_dir, dealt_by_meter
):
    plan = get_query_plan(jobs()["stuck_meter_runs"](spark, awkward_dir))
    after_window = plan[: plan.index("Window")]
    assert "Filter" in after_window[after_window.rindex("HashAggregate") :]
    assert plan[: re.search(dealt_by_meter, plan).start()].count("Sort ") == 1


def test_streaming_peak_shuffles_only_revised_readings_for_comparison(plans_written):
    plans = plans_written(
        "stream_daily_peak", r"(scratch\.\w+|daily_peaks/pending/.*/rows)$"
    )
    for batch_plan, peaks_plan in zip(plans[::2], plans[1::2], strict=True):
        assert (
            "Exchange" not in extract_main_path(batch_plan)
            and "SortMergeJoin" not in peaks_plan
        )


def test_unique_streaming_messages_are_written_without_shuffle(plans_written):
    for plan in plans_written("stream_drop_redeliveries", "messages$"):
        assert "Exchange" not in extract_main_path(plan)


def test_deduplicates_within_and_across_batches(spark, tmp_path):
    seen = SeenMessages(spark, str(tmp_path))

    def admit_batch(batch_id: int, *message_ids: int | None) -> list[int | None]:
        batch_df = feed(spark, *[{"message_id": n} for n in message_ids])
        return [n for (n,) in values(seen.admit(batch_df, batch_id), "message_id")]

    assert admit_batch(0, None, None, -1, -1, 1, 2, 2, 2, 64) == [None, -1, 1, 2, 64]
    assert admit_batch(1, -1, 1, 1, 3, 65, 65, 200) == [3, 65, 200]


def test_streaming_status_sorts_only_latest_messages_per_meter(plans_written):
    plans = plans_written("stream_meter_status", r"scratch\.\w+$")
    sort_aggregate_paths = [
        extract_main_path(plan)
        for plan in plans
        if "SortAggregate" in extract_main_path(plan)
    ]
    assert sort_aggregate_paths and all(
        "BroadcastHashJoin" in path.rpartition("Sort ")[2]
        for path in sort_aggregate_paths
    )


def test_weekly_history_is_exploded_after_final_sort(
    spark, awkward_dir, dealt_by_meter
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    forecasts_df = tables.load_table(session, awkward_dir, "weather_forecasts")
    examples_df = sequence.build_sequence_examples(
        tables.load_feed(session, awkward_dir), forecasts_df
    )
    main_path = extract_main_path(get_query_plan(examples_df))
    assert not re.search("Exchange|Sort", main_path[: main_path.index("Generate")])
    assert re.search(dealt_by_meter, main_path)
