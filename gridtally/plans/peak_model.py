"""Training, evaluation and scoring jobs for the daily peak demand model."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.draws import in_training_set
from gridtally.models import daily, peak, validation
from gridtally.models.daily import DAY_AHEAD_FEATURES, PEAK_LABEL, SAME_DAY_FEATURES
from gridtally.operators import reports, weather
from gridtally.operators.quality import clean_readings
from gridtally.operators.tallies import to_partial_aggregates
from gridtally.sources import files
from gridtally.sources.exports import write_report
from gridtally.sources.tables import load_feed, load_table, save_table
from gridtally.sources.workspace import materialize, resolve_output_location

TRAINING_CUTOFF = "2025-05-01"


def _load_partial_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_partial_aggregates(clean_readings(load_feed(spark, data_dir)))


def _materialize_training_table(
    partial_aggregates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the training table so that fitting and scoring do not rescan the readings."""
    return peak.filter_complete_days(
        materialize(daily.daily_features(partial_aggregates, by=by))
    )


def daily_stats(
    spark: SparkSession, data_dir: str, temperature: str = "mean"
) -> DataFrame:
    """Compute daily total consumption, maximum reading, mean temperature and calendar columns."""
    return daily.compute_daily_stats(
        _load_partial_aggregates(spark, data_dir), temperature
    )


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the peak model's training table: daily statistics with each day's peak as the label."""
    return daily.daily_features(_load_partial_aggregates(spark, data_dir))


def model_input_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, label and train/test assignment for each complete day."""
    feature_array = vector_to_array("features")
    feature_cols = [
        feature_array[i].alias(f"feature_{i}") for i in range(len(SAME_DAY_FEATURES))
    ]
    split_col = (
        F.when(in_training_set("date"), "train").otherwise("test").alias("split")
    )
    features_df = peak.assemble_features(daily_features(spark, data_dir))
    return features_df.select("date", *feature_cols, PEAK_LABEL, split_col)


def peak_demand_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the peak model and export the actual and predicted peaks of the held-out dates."""
    train_df, test_df = peak.train_test_split(
        _materialize_training_table(_load_partial_aggregates(spark, data_dir))
    )
    predictions = peak.peak_demand_predictions(peak.PeakModel.fit(train_df), test_df)
    location = resolve_output_location(spark, output, "peak_demand_predictions")
    return write_report(predictions, location, ["date"], single_file=True)


def peak_model_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the peak model and export its split sizes, test metrics and coefficients."""
    train_df, test_df = peak.train_test_split(
        _materialize_training_table(_load_partial_aggregates(spark, data_dir))
    )
    report = peak.build_model_report(peak.PeakModel.fit(train_df), train_df, test_df)
    location = resolve_output_location(spark, output, "model_metrics")
    return write_report(report, location, ["metric"], single_file=True)


def _score_and_save(days: DataFrame, model: str, output: str) -> DataFrame:
    predictions = peak.peak_demand_predictions(peak.PeakModel.load(model), days)
    return save_table(predictions, files.join(output, "peak_scores"))


def score_peak_days(
    spark: SparkSession,
    data_dir: str,
    model: str,
    first_date: str,
    output: str | None = None,
) -> DataFrame:
    """Score days on or after ``first_date`` with the model saved at ``model``, without training."""
    _, scoring_df = peak.split_by_cutoff(daily_features(spark, data_dir), first_date)
    return _score_and_save(scoring_df, model, resolve_output_location(spark, output))


def score_with_saved_peak_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on days before ``cutoff``, then save and reload the model to score the other days."""
    output = resolve_output_location(spark, output)
    model_path = files.join(output, "peak_model")
    train_df, scoring_df = peak.split_by_cutoff(
        _materialize_training_table(_load_partial_aggregates(spark, data_dir)), cutoff
    )
    peak.PeakModel.fit(train_df).save(model_path)
    return _score_and_save(scoring_df, model_path, output)


def peak_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the peak model month by month, training each fold only on earlier data."""
    return validation.backtest(
        _materialize_training_table(_load_partial_aggregates(spark, data_dir))
    )


def peak_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a ridge penalty for the peak model by five-fold cross-validation."""
    return validation.cross_validate(
        _materialize_training_table(_load_partial_aggregates(spark, data_dir))
    )


def regional_peak_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train one peak model per service region, save its coefficients and return its metrics."""
    regions = load_table(spark, data_dir, "service_regions")
    features_df = _materialize_training_table(
        _load_partial_aggregates(spark, data_dir), ["region"]
    )
    train_df, test_df = peak.train_test_split(
        features_df.join(regions, "region", "left_semi")
    )
    models = materialize(validation.fit_regional_models(train_df))
    location = resolve_output_location(spark, output, "regional_peak_models")
    save_table(validation.coefficient_table(models), location)
    return validation.evaluate_regional_models(models, test_df)


def day_ahead_peak_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast daily peaks starting at ``cutoff``, using only data available before each day."""
    peaks = reports.peak_demand_per_day(
        reports.hourly_grid_load(_load_partial_aggregates(spark, data_dir))
    )
    forecasts = load_table(spark, data_dir, "weather_forecasts")
    features_df = daily.build_day_ahead_features(
        materialize(daily.to_peak_labels(peaks)), forecasts
    )
    features_df = materialize(
        peak.filter_complete_days(features_df, DAY_AHEAD_FEATURES)
    )
    train_df, scoring_df = peak.split_by_cutoff(features_df, cutoff)
    predictions = peak.PeakModel.fit(train_df, DAY_AHEAD_FEATURES).predict(scoring_df)
    return predictions.select(
        "date", "forecast_temperature_c", PEAK_LABEL, "prediction"
    )


def weather_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the temperature forecasts used by the day-ahead model, by region and lead time."""
    forecasts = load_table(spark, data_dir, "weather_forecasts")
    return weather.compute_forecast_errors(
        clean_readings(load_feed(spark, data_dir)), forecasts
    )
