"""Peak model validation: backtesting, ridge cross-validation and per-region evaluation.

All functions expect complete days. Each evaluation fits all of its models in a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import clock
from gridtally.models import metrics
from gridtally.models.daily import PEAK_LABEL, SAME_DAY_FEATURES
from gridtally.models.least_squares import fit_per_group, predict_per_group
from gridtally.sources.lake import collect_distinct_dates

MIN_TRAINING_DAYS = 20
PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)


def backtest(
    daily_df: DataFrame,
    features: Sequence[str] = SAME_DAY_FEATURES,
    min_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Run an expanding-window backtest: score each month with a model fit on all earlier days."""
    keys = ["month_start"]
    daily_df = daily_df.withColumn("month_start", clock.month_start("date"))
    months = F.lit(collect_distinct_dates(daily_df, "month_start")).cast("array<date>")
    later_months = F.filter(months, lambda month: month > F.col("date"))
    train_df = daily_df.withColumn("month_start", F.explode(later_months))
    models_df = fit_per_group(train_df, keys, features, PEAK_LABEL)
    return (
        predict_per_group(
            models_df.filter(F.col("train_rows") >= min_days), daily_df, keys, features
        )
        .groupBy(*keys, "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            metrics.rmse(PEAK_LABEL).alias("rmse"),
            metrics.mae(PEAK_LABEL).alias("mae"),
            metrics.r2(PEAK_LABEL).alias("r2"),
        )
    )


def cross_validate(
    daily_df: DataFrame,
    features: Sequence[str] = SAME_DAY_FEATURES,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = 5,
) -> DataFrame:
    """Compute the out-of-fold RMSE per ridge penalty. Dates are assigned to folds round-robin."""
    keys = ["penalty", "fold"]
    trials_df = daily_df.withColumn(
        "penalty", F.explode(F.lit([float(p) for p in penalties]))
    )
    trials_df = trials_df.withColumn("fold", F.explode(F.lit(list(range(num_folds)))))
    is_held_out = F.pmod(F.unix_date("date"), num_folds) == F.col("fold")
    models_df = fit_per_group(
        trials_df.filter(~is_held_out), keys, features, PEAK_LABEL, "penalty"
    )
    errors_df = (
        predict_per_group(models_df, trials_df.filter(is_held_out), keys, features)
        .groupBy("penalty")
        .agg(metrics.rmse(PEAK_LABEL).alias("cv_rmse"))
    )
    rank = F.row_number().over(Window.orderBy("cv_rmse", "penalty"))
    return errors_df.withColumn("is_best", rank == 1)


def fit_regional_models(
    train_df: DataFrame,
    features: Sequence[str] = SAME_DAY_FEATURES,
    min_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Fit a peak model for each region with at least ``min_days`` training days."""
    models_df = fit_per_group(train_df, ["region"], features, PEAK_LABEL)
    return models_df.filter(F.col("train_rows") >= min_days)


def coefficient_table(
    models_df: DataFrame, features: Sequence[str] = SAME_DAY_FEATURES
) -> DataFrame:
    """Expand each model's ``coefficients`` array into one named column per feature."""
    coef_cols = {
        f"coef_{name}": F.col("coefficients")[i] for i, name in enumerate(features)
    }
    return models_df.withColumns(coef_cols).drop("coefficients")


def evaluate_regional_models(
    models_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str] = SAME_DAY_FEATURES,
) -> DataFrame:
    """Compute test metrics for each region that has a model and at least one test day."""
    return (
        predict_per_group(models_df, test_df, ["region"], features)
        .groupBy("region", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            metrics.rmse(PEAK_LABEL).alias("rmse"),
            metrics.r2(PEAK_LABEL).alias("r2"),
        )
    )
