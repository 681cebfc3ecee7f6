"""Linear regression model for daily peak demand."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.draws import DEFAULT_SEED, TRAINING_SHARE, in_training_set
from gridtally.functions.readings import all_not_null
from gridtally.models import NoTrainingDataError, metrics
from gridtally.models.daily import PEAK_LABEL, SAME_DAY_FEATURES


def filter_complete_days(
    daily_df: DataFrame, features: Sequence[str] = SAME_DAY_FEATURES
) -> DataFrame:
    """Keep the days where the peak label and all features are non-null."""
    return daily_df.filter(all_not_null(PEAK_LABEL, *features))


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def assemble_features(
    daily_df: DataFrame, features: Sequence[str] = SAME_DAY_FEATURES
) -> DataFrame:
    """Return the complete days with a ``features`` vector, without scaling or encoding."""
    return _build_assembler(features).transform(
        filter_complete_days(daily_df, features)
    )


def train_test_split(
    df: DataFrame,
    key: str = "date",
    train_fraction: float = TRAINING_SHARE,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets by key. Assignments are stable as rows are added or removed."""
    is_train = in_training_set(key, train_fraction, seed)
    return df.filter(is_train), df.filter(~is_train)


def split_by_cutoff(daily_df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split into the days before ``cutoff`` and the days on or after it."""
    is_before_cutoff = F.col("date") < F.lit(cutoff).cast("date")
    return daily_df.filter(is_before_cutoff), daily_df.filter(~is_before_cutoff)


@dataclass(frozen=True)
class PeakModel:
    """A fitted MLlib pipeline: feature assembly, constant feature removal and linear regression."""

    fitted: PipelineModel

    @classmethod
    def fit(
        cls, daily_df: DataFrame, features: Sequence[str] = SAME_DAY_FEATURES
    ) -> "PeakModel":
        """Fit ordinary least squares with an intercept on the complete days.

        Features that are constant in the training set are dropped and get a coefficient of 0. They
        would make the normal equations singular, causing MLlib to fall back to an approximate
        iterative solver.
        """
        daily_df = filter_complete_days(daily_df, features)
        row_count, *has_variance = daily_df.agg(
            F.count("*"), *[F.min(name) < F.max(name) for name in features]
        ).first()
        if not row_count:
            raise NoTrainingDataError(
                "No training date has a peak and all features of the peak model."
            )
        # LinearRegression requires at least one feature, even for an intercept-only model.
        selected_indices = [
            index for index, flag in enumerate(has_variance) if flag
        ] or [0]
        stages = [
            _build_assembler(features),
            VectorSlicer(
                inputCol="features", outputCol="varying", indices=selected_indices
            ),
            LinearRegression(
                featuresCol="varying", labelCol=PEAK_LABEL, solver="normal"
            ),
        ]
        return cls(Pipeline(stages=stages).fit(daily_df))

    @classmethod
    def load(cls, path: str) -> "PeakModel":
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model with its feature names and order, overwriting any existing model."""
        self.fitted.write().overwrite().save(path)

    @property
    def features(self) -> list[str]:
        """The input columns, in the order of the feature vector."""
        return self.fitted.stages[0].getInputCols()

    @property
    def intercept(self) -> float:
        """The intercept of the fitted regression."""
        return self.fitted.stages[-1].intercept

    @property
    def coefficients(self) -> dict[str, float]:
        """The coefficients by feature name, on each feature's original scale."""
        _, slicer, regression = self.fitted.stages
        coef_by_index = dict(
            zip(slicer.getIndices(), regression.coefficients.toArray().tolist())
        )
        return {
            name: coef_by_index.get(index, 0.0)
            for index, name in enumerate(self.features)
        }

    def predict(self, daily_df: DataFrame) -> DataFrame:
        """Add an unrounded ``prediction`` column, dropping days with a null feature."""
        scored = self.fitted.transform(daily_df.filter(all_not_null(*self.features)))
        return scored.drop("features", "varying")


def peak_demand_predictions(model: PeakModel, daily_df: DataFrame) -> DataFrame:
    """Return the actual and predicted peak for each complete day."""
    scored = model.predict(filter_complete_days(daily_df, model.features))
    return scored.select("date", PEAK_LABEL, "prediction")


def build_model_report(
    model: PeakModel, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Report split sizes, test metrics, intercept and coefficients as ``metric``/``value`` rows."""
    metric_exprs = {
        "train_rows": F.lit(filter_complete_days(train_df, model.features).count()),
        "test_rows": F.count("*"),
        "rmse": F.round(metrics.rmse(PEAK_LABEL), 4),
        "r2": F.round(metrics.r2(PEAK_LABEL), 4),
        "intercept": F.round(F.lit(model.intercept), 4),
        **{f"coef_{name}": F.lit(value) for name, value in model.coefficients.items()},
    }
    wide_df = peak_demand_predictions(model, test_df).agg(
        *[expr.cast("double").alias(name) for name, expr in metric_exprs.items()]
    )
    return wide_df.unpivot([], list(metric_exprs), "metric", "value")
