"""Test the peak model and per-group regression against known values and NumPy."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from gridtally.models import NoTrainingDataError, metrics, peak, validation
from gridtally.models.daily import PEAK_LABEL, SAME_DAY_FEATURES
from gridtally.models.least_squares import fit_per_group
from gridtally.plans import peak_model, peak_model_sql
from tests.builders import make_df, values
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def days(spark):
    """Daily features with a constant month and a peak exactly linear in total kWh and temperature."""
    rng = np.random.default_rng(5)
    total = rng.uniform(3000, 5000, 90)
    temperature = rng.uniform(-5, 25, 90)
    return make_df(
        spark,
        date=[date(2025, 1, 1) + timedelta(days=n) for n in range(90)],
        temperature_c=temperature,
        day_of_week=np.arange(90) % 7 + 1,
        month=[3] * 90,
        is_weekend=(np.arange(90) % 7 % 6 == 0).astype(int),
        total_daily_kwh=total,
        **{PEAK_LABEL: 5 + 0.07 * total - 0.2 * temperature},
    )


def test_fit_recovers_known_coefficients_and_zeroes_constant_feature(days):
    model = peak.PeakModel.fit(days)
    assert list(model.coefficients.values()) == pytest.approx(
        [-0.2, 0, 0, 0, 0.07], abs=1e-9
    )
    assert model.coefficients["month"] == 0 and model.intercept == pytest.approx(5)


def test_fit_on_single_day_predicts_constant(days):
    first_day_df = days.where("date = '2025-01-01'")
    predictions = (
        peak.PeakModel.fit(first_day_df).predict(days).select("prediction").distinct()
    )
    assert [row[0] for row in predictions.collect()] == pytest.approx(
        [first_day_df.first()[PEAK_LABEL]]
    )


def test_fit_raises_without_complete_training_rows(days):
    with pytest.raises(NoTrainingDataError, match="No training date"):
        peak.PeakModel.fit(days.withColumn("temperature_c", F.lit(None).cast("double")))


def test_report_metrics_are_null_for_empty_test_set(days):
    report = dict(
        peak.build_model_report(peak.PeakModel.fit(days), days, days.limit(0)).collect()
    )
    assert (report["train_rows"], report["test_rows"]) == (90, 0)
    assert (report["rmse"], report["r2"]) == (None, None)


def test_train_test_split_is_complete_and_deterministic_per_date(days):
    train_dates, test_dates = (
        set(values(split_df, "date")) for split_df in peak.train_test_split(days)
    )
    assert len(train_dates | test_dates) == len(train_dates) + len(test_dates) == 90
    _, subset_test_df = peak.train_test_split(
        days.where("date >= '2025-02-01'").repartition(5)
    )
    assert set(values(subset_test_df, "date")) == {
        row for row in test_dates if row[0] >= date(2025, 2, 1)
    }


def test_metrics_match_mllib_and_r2_can_be_negative(spark):
    scored_df = make_df(spark, label=[1.0, 2.0, 3.0], prediction=[3.0, 2.0, 1.0])
    metrics_df = scored_df.agg(
        metrics.rmse("label"), metrics.r2("label"), metrics.mae("label")
    )
    actual = tuple(metrics_df.first())
    assert actual == pytest.approx((math.sqrt(8 / 3), -3, 4 / 3))
    expected = [
        RegressionEvaluator(metricName=m).evaluate(scored_df)
        for m in ("rmse", "r2", "mae")
    ]
    assert actual == pytest.approx(expected)
    assert (
        scored_df.withColumn("label", F.lit(0.1)).agg(metrics.r2("label")).first()[0]
        is None
    )


def test_saved_model_scores_without_refitting(
    spark, awkward_dir, tmp_path, monkeypatch
):
    scores = peak_model.score_with_saved_peak_model(spark, awkward_dir, str(tmp_path))
    monkeypatch.delattr(peak.PeakModel, "fit")
    model_path = str(tmp_path / "peak_model")
    assert peak.PeakModel.load(model_path).features == list(SAME_DAY_FEATURES)
    assert_same_rows(
        peak_model.score_peak_days(spark, awkward_dir, model_path, "2025-05-01"),
        scores,
        0,
    )


def test_fit_per_group_drops_constant_and_collinear_features(spark):
    x = np.linspace(0, 1, 20)
    df = make_df(
        spark,
        group=[1] * 20 + [2] * 20,
        constant=[0.1] * 40,
        x=np.r_[x, x],
        twice=np.r_[2 * x + 1, x**2],
        y=np.r_[3 * x + 1, x - 2 * x**2],
    )
    models = fit_per_group(
        df.repartition(7), ["group"], ["constant", "x", "twice"], "y"
    )
    actual = [
        [*row.coefficients, row.intercept] for row in models.orderBy("group").collect()
    ]
    np.testing.assert_allclose(actual, [[0, 3, 0, 1], [0, 1, -2, 0]], atol=1e-9)


def test_regional_coefficients_are_stored_by_name(spark, awkward_dir, tmp_path):
    metrics_df = peak_model.regional_peak_models(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "regional_peak_models"))
    assert values(stored_df, "region", "train_rows") == values(
        metrics_df, "region", "train_rows"
    )
    assert {"intercept", *(f"coef_{name}" for name in SAME_DAY_FEATURES)} <= set(
        stored_df.columns
    )


def _ridge_holdout_residuals(
    x: np.ndarray, y: np.ndarray, test_mask: np.ndarray, penalty: float
) -> np.ndarray:
    x = x[:, np.ptp(x[~test_mask], axis=0) > 0]
    x = (x - x[~test_mask].mean(axis=0)) / x[~test_mask].std(axis=0)
    y = y - y[~test_mask].mean()
    x_train = x[~test_mask]
    n_train = (~test_mask).sum()
    normal_matrix = x_train.T @ x_train / n_train + penalty * np.eye(x.shape[1])
    return y[test_mask] - x[test_mask] @ np.linalg.solve(
        normal_matrix, x_train.T @ y[~test_mask] / n_train
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "fleet_dir"])
def test_cross_validation_matches_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features_pdf = run_sql(data_dir, peak_model_sql.DAILY_FEATURES).to_pandas().dropna()
    x = features_pdf[list(SAME_DAY_FEATURES)].to_numpy(float)
    y = features_pdf[PEAK_LABEL].to_numpy()
    folds = np.array([(day - date(1970, 1, 1)).days % 5 for day in features_pdf.date])
    expected = []
    for penalty in validation.PENALTIES:
        residuals = np.concatenate(
            [
                _ridge_holdout_residuals(x, y, folds == fold, penalty)
                for fold in range(5)
            ]
        )
        expected.append(math.sqrt(np.square(residuals).mean()))
    actual = (
        peak_model.peak_model_cross_validation(spark, data_dir)
        .orderBy("penalty")
        .collect()
    )
    assert [row.cv_rmse for row in actual] == pytest.approx(expected, rel=1e-8)
    assert [row.is_best for row in actual] == [
        rmse == min(expected) for rmse in expected
    ]
