"""Models for forecasting, classification, clustering and peer grouping."""


class NoTrainingDataError(ValueError):
    """Raised when no training data is available to fit a model."""


class ConvergenceError(RuntimeError):
    """Raised when a model fit fails to converge."""
