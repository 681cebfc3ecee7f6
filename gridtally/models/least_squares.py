"""Grouped linear regression: fit one model per group in a single pass.

MLlib fits one model per pass over the data. Here a single aggregation computes the means and
covariances of every group, and each group's small system of normal equations is solved in its row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
_COLLINEAR_SHARE = 1e-12


def _solve_linear_system(
    augmented_matrix: Column, tolerances: Column, size: int
) -> Column:
    """Solve by Gauss-Jordan elimination, zeroing unknowns whose pivot is at or below tolerance."""

    def eliminate(matrix: Column, step: Column) -> Column:
        pivot = matrix[step][step]
        is_valid_pivot = pivot > tolerances[step]
        pivot_row = F.transform(
            matrix[step], lambda x: F.when(is_valid_pivot, x / pivot).otherwise(0.0)
        )

        def reduce_row(row: Column, index: Column) -> Column:
            reduced_row = F.zip_with(row, pivot_row, lambda x, y: x - row[step] * y)
            return F.when(index == step, pivot_row).otherwise(reduced_row)

        return F.transform(matrix, reduce_row)

    reduced_matrix = F.aggregate(F.lit(list(range(size))), augmented_matrix, eliminate)
    return F.transform(reduced_matrix, lambda row: row[size])


def dot(coefficients: Column, values: Sequence[Column | str]) -> Column:
    """Return the dot product of a coefficient array and the ``values`` columns."""
    products = F.zip_with(
        coefficients, F.array(*values), lambda weight, value: weight * value
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label_col: str,
    penalty_col: str | None = None,
) -> DataFrame:
    """Fit a linear model per group, returning ``train_rows``, ``coefficients`` and ``intercept``.

    Coefficients follow the order of ``features``. A feature that is constant within a group, or
    collinear with earlier features, gets a coefficient of 0.

    Args:
        penalty_col: a grouping key column holding the ridge penalty. If set, the fit minimises the
            mean squared error plus the penalty times the sum of squared coefficients, with features
            scaled to unit variance.
    """
    columns = [*features, label_col]

    def matrix_entry(i: int, j: int) -> Column:
        # Use a fixed argument order so that Spark computes each symmetric pair only once.
        covariance = F.covar_pop(columns[min(i, j)], columns[max(i, j)])
        return (
            covariance * (1 + F.col(penalty_col))
            if penalty_col and i == j
            else covariance
        )

    def pivot_tolerance(name: str) -> Column:
        has_variance = F.min(name) < F.max(name)
        return F.when(
            has_variance, F.covar_pop(name, name) * _COLLINEAR_SHARE
        ).otherwise(math.inf)

    size = len(features)
    augmented_matrix = F.array(
        [F.array([matrix_entry(i, j) for j in range(size + 1)]) for i in range(size)]
    )
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("train_rows"),
        augmented_matrix.alias("equations"),
        F.array([pivot_tolerance(name) for name in features]).alias("floors"),
        F.struct([F.avg(name).alias(name) for name in columns]).alias("mean"),
    )
    mean_offset = dot(F.col("coefficients"), [f"mean.{name}" for name in features])
    return (
        moments.withColumn(
            "coefficients",
            _solve_linear_system(F.col("equations"), F.col("floors"), size),
        )
        .withColumn("intercept", F.col(f"mean.{label_col}") - mean_offset)
        .drop("equations", "floors", "mean")
    )


def predict_per_group(
    models: DataFrame, df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Join each row to its group's model and add ``prediction``, dropping rows with no model."""
    prediction = F.col("intercept") + dot(F.col("coefficients"), features)
    return df.join(models, list(keys)).withColumn("prediction", prediction)
