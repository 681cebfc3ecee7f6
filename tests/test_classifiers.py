"""Tests for failure risk and EV detection: accuracy on held-out meters and data leakage."""

from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from gridtally.models import classifiers
from gridtally.plans import faults, households
from gridtally.plans.shared_sql import METERED
from gridtally.sources.tables import load_feed, load_table
from tests.builders import feed, table, values
from tests.compare import assert_same_rows, run_sql


def compute_pairwise_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    score_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    assert min(score_diffs.shape) >= 10
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_failure_risk_is_higher_for_meters_that_later_fail(spark, large_fleet_dir):
    risks = faults.meter_failure_risk(spark, large_fleet_dir).toArrow()
    query = """
        SELECT meter_id, EXISTS (
                   FROM maintenance_visits v
                   WHERE v.meter_id = r.meter_id AND outcome IN ('repaired', 'replaced')
                     AND visited_at >= '2025-06-01' AND visited_at < '2025-06-15') AS failed
        FROM meter_register r
        WHERE meter_id IN (SELECT meter_id FROM meter_readings
                           WHERE received_at >= '2025-05-18' AND received_at < '2025-06-01')
    """
    assert_same_rows(risks.drop("risk"), run_sql(large_fleet_dir, query))
    rows = risks.to_pandas()
    assert rows.risk.between(0, 1).all()
    assert compute_pairwise_auc(rows.risk, rows.failed) >= 0.8


def test_failure_risk_ignores_data_on_or_after_cutoff(spark, fleet_dir):
    readings = load_feed(spark, fleet_dir)
    visits = load_table(spark, fleet_dir, "maintenance_visits")
    register = load_table(spark, fleet_dir, "meter_register")
    full_data_risks = classifiers.meter_failure_risk(
        readings, register, visits, "2025-05-01"
    )
    pre_cutoff_risks = classifiers.meter_failure_risk(
        readings.where("received_at < '2025-05-01'").repartition(3),
        register.select("meter_id"),
        visits.where("visited_at < '2025-05-01'"),
        "2025-05-01",
    )
    assert_same_rows(
        full_data_risks.drop("failed"), pre_cutoff_risks.drop("failed"), tolerance=1e-6
    )


def test_active_meters_get_base_rate_without_failure_history(spark):
    arrival_times = {
        "first": datetime(2025, 5, 18),
        "early": datetime(2025, 5, 17, 23),
        "late": datetime(2025, 6, 1),
    }
    readings = feed(
        spark,
        *[
            {"meter_id": meter, "received_at": ts}
            for meter, ts in arrival_times.items()
        ],
    )
    register = table(
        spark, "meter_register", [{"meter_id": meter} for meter in arrival_times]
    )
    replacement = {
        "meter_id": "first",
        "visited_at": datetime(2025, 6, 1),
        "outcome": "replaced",
    }
    visits = table(spark, "maintenance_visits", [replacement, {"outcome": "repaired"}])
    risks = classifiers.meter_failure_risk(readings, register, visits, "2025-06-01")
    assert values(risks, "meter_id", "risk", "failed") == [("first", 1 / 3, True)]


def test_ev_owners_score_higher_among_held_out_meters(spark, large_fleet_dir):
    scores = households.ev_owner_detection(spark, large_fleet_dir).toArrow()
    query = f"""
        SELECT meter_id, has_ev,
               CASE WHEN has_ev IS NULL THEN 'unlabelled'
                    WHEN md5('42|' || meter_id) < 'cccccccd' THEN 'train' ELSE 'test' END AS split
        FROM ({METERED}) JOIN meter_register USING (meter_id)
        GROUP BY ALL HAVING count(DISTINCT message_id) >= 168
    """
    assert_same_rows(scores.drop("ev_score"), run_sql(large_fleet_dir, query))
    rows = scores.to_pandas()
    assert rows.ev_score.between(0, 1).all()
    test_rows = rows[rows.split == "test"]
    assert (
        compute_pairwise_auc(test_rows.ev_score, test_rows.has_ev.astype(bool)) >= 0.95
    )


def test_ev_score_uses_net_load_without_leaking_charger_readings(spark, awkward_dir):
    readings = load_feed(spark, awkward_dir)
    register = load_table(spark, awkward_dir, "meter_register")
    combined_kwh = F.round(
        F.col("consumption_kwh") + F.coalesce("ev_charging_kwh", F.lit(0.0)), 4
    )
    masked_readings = readings.withColumns(
        {"consumption_kwh": combined_kwh, "ev_charging_kwh": F.lit(0.0)}
    )
    assert_same_rows(
        classifiers.ev_owner_detection(masked_readings, register),
        classifiers.ev_owner_detection(readings, register),
        tolerance=1e-6,
    )
