"""Regression metrics as aggregate expressions, so multiple metrics and groups need only one pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _mean_squared_error(label_col: str, prediction_col: str) -> Column:
    return F.avg(F.pow(F.col(label_col) - F.col(prediction_col), 2))


def rmse(label_col: str, prediction_col: str = "prediction") -> Column:
    """Return the root mean squared error."""
    return F.sqrt(_mean_squared_error(label_col, prediction_col))


def mae(label_col: str, prediction_col: str = "prediction") -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(F.col(label_col) - F.col(prediction_col)))


def r2(label_col: str, prediction_col: str = "prediction") -> Column:
    """Return R-squared (1 - SSE/SST), with SST computed around the mean of the evaluated rows.

    The result can be negative, and is null if the label is constant.
    """
    unexplained_fraction = F.try_divide(
        _mean_squared_error(label_col, prediction_col), F.var_pop(label_col)
    )
    return F.when(F.min(label_col) < F.max(label_col), 1 - unexplained_fraction)
