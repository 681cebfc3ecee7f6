"""Per-region regression of hourly household load that is robust to unflagged outliers.

Minimises the Huber loss with a fixed threshold in kWh. MLlib does not support this, because its
implementation also estimates the scale. Each iteration computes the loss, gradient and Hessian for
all regions in one aggregation; only those per-region aggregates are collected to the driver.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridtally.functions import clock, profiles
from gridtally.functions.readings import has_plausible_temperature, all_not_null
from gridtally.models import ConvergenceError
from gridtally.sources.workspace import materialize

TERMS = ("intercept", "coef_shape", "coef_heating", "coef_weekend")
REGIONS_PER_PASS = 256
MAX_STEPS = 1000

_PAIRS = np.triu_indices(len(TERMS))
_RESULT = pa.schema(
    {"region": pa.string(), "readings": pa.int64()}
    | dict.fromkeys([*TERMS, "mean_loss"], pa.float64())
)


def _to_symmetric_matrix(upper_triangle: list[float]) -> np.ndarray:
    matrix = np.zeros((len(TERMS), len(TERMS)))
    matrix[_PAIRS] = matrix.T[_PAIRS] = upper_triangle
    return matrix


@dataclass
class _DampedNewtonSolver:
    """Damped Newton solver for a single region.

    Residuals above the threshold do not contribute to the Hessian, so a pure Newton step can
    overshoot. ``damping`` blends in their iteratively reweighted least squares (IRLS) contribution;
    at a damping of 1 the loss cannot increase.
    """

    best: np.ndarray
    sums: Row
    damping: float = 1e-3

    def step(self) -> np.ndarray:
        hessian = _to_symmetric_matrix(
            self.sums.inner
        ) + self.damping * _to_symmetric_matrix(self.sums.outer)
        return np.linalg.lstsq(hessian, self.sums.pull, rcond=1e-12)[0]

    def is_done(self) -> bool:
        return self.step() @ self.sums.pull <= 1e-11 * self.sums.loss + 1e-20

    def consider(self, trial: np.ndarray, trial_sums: Row) -> None:
        if trial_sums.loss <= self.sums.loss:
            self.best, self.sums, self.damping = trial, trial_sums, self.damping / 10
        else:
            self.damping = min(1.0, self.damping * 30)


def _build_design_matrix(clean_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one count-weighted row per distinct combination of features and consumption."""
    grouped_df = (
        clean_df.filter(
            all_not_null("timestamp", "consumption_kwh") & has_plausible_temperature()
        )
        .groupBy(
            "region",
            "consumption_kwh",
            F.hour("timestamp").alias("hour"),
            profiles.heating_degrees("temperature_c").alias("coef_heating"),
            clock.is_weekend("timestamp").alias("coef_weekend"),
        )
        .count()
        .join(regions, "region", "left_semi")
    )
    terms = {"intercept": F.lit(1.0), "coef_shape": profiles.load_shape("hour")}
    return materialize(grouped_df.withColumns(terms).drop("hour"))


def _huber_aggregates(threshold: float) -> list[Column]:
    residual = F.col("residual")
    weight = F.col("count")
    abs_residual = F.abs(residual)
    clipped = F.least(abs_residual, F.lit(threshold))
    inlier_weight = F.when(abs_residual <= threshold, weight).otherwise(0.0)
    outlier_weight = F.when(
        abs_residual > threshold, weight * threshold / abs_residual
    ).otherwise(0.0)
    influence = weight * F.signum(residual) * clipped
    products = [F.col(TERMS[i]) * F.col(TERMS[j]) for i, j in zip(*_PAIRS)]
    return [
        F.sum(weight).alias("readings"),
        F.sum(weight * clipped * (abs_residual - clipped / 2)).alias("loss"),
        F.array([F.sum(influence * F.col(term)) for term in TERMS]).alias("pull"),
        F.array([F.sum(inlier_weight * product) for product in products]).alias(
            "inner"
        ),
        F.array([F.sum(outlier_weight * product) for product in products]).alias(
            "outer"
        ),
    ]


def _evaluate_trials(
    design_df: DataFrame, trials: Mapping[str, np.ndarray], agg_exprs: list[Column]
) -> dict[str, Row]:
    trial_map = F.map_from_arrays(
        F.lit(list(trials)), F.lit([t.tolist() for t in trials.values()])
    )
    fitted = sum(F.col("trial")[i] * F.col(term) for i, term in enumerate(TERMS))
    sums_df = (
        design_df.filter(F.col("region").isin(*trials))
        .withColumn("trial", trial_map[F.col("region")])
        .withColumn("residual", F.col("consumption_kwh") - fitted)
        .groupBy("region")
        .agg(*agg_exprs)
    )
    return {row.region: row for row in sums_df.collect()}


def _minimise(
    design_df: DataFrame, names: list[str], threshold: float, min_readings: int
) -> dict[str, _DampedNewtonSolver]:
    zero_coefs = np.zeros(len(TERMS))
    # Initialise with ordinary least squares, which takes one Newton step at an infinite threshold.
    ols_sums = _evaluate_trials(
        design_df, dict.fromkeys(names, zero_coefs), _huber_aggregates(math.inf)
    )
    trials = {
        region: _DampedNewtonSolver(zero_coefs, row).step()
        for region, row in ols_sums.items()
        if row.readings >= min_readings
    }
    if not trials:
        return {}
    agg_exprs = _huber_aggregates(threshold)
    solvers = {
        r: _DampedNewtonSolver(trials[r], row)
        for r, row in _evaluate_trials(design_df, trials, agg_exprs).items()
    }
    for _ in range(MAX_STEPS):
        trials = {
            region: s.best + s.step()
            for region, s in solvers.items()
            if not s.is_done()
        }
        if not trials:
            return solvers
        for region, row in _evaluate_trials(design_df, trials, agg_exprs).items():
            solvers[region].consider(trials[region], row)
    raise ConvergenceError(
        f"The robust fit still improves after {MAX_STEPS} steps for {list(trials)}."
    )


def robust_regional_load_model(
    clean_df: DataFrame,
    regions: DataFrame,
    threshold_kwh: float = 0.5,
    min_readings: int = 1000,
) -> DataFrame:
    """Regress consumption on load shape, heating degrees and a weekend flag per service region.

    The Huber loss is half the squared residual up to ``threshold_kwh`` and grows linearly above it.
    The returned coefficients minimise this loss, and ``mean_loss`` is its mean at that minimum.
    Raises ``ConvergenceError`` if a fit does not converge.
    """
    design_df = _build_design_matrix(clean_df, regions)
    names = [row.region for row in regions.select("region").collect()]
    fits = []
    for start in range(0, len(names), REGIONS_PER_PASS):
        batch = names[start : start + REGIONS_PER_PASS]
        for region, solver in _minimise(
            design_df, batch, threshold_kwh, min_readings
        ).items():
            readings = solver.sums.readings
            loss = solver.sums.loss
            fits.append(
                dict(
                    zip(
                        _RESULT.names, [region, readings, *solver.best, loss / readings]
                    )
                )
            )
    return clean_df.sparkSession.createDataFrame(pa.Table.from_pylist(fits, _RESULT))
