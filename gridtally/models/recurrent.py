"""A small NumPy recurrent neural network (RNN): the executor-side part of the sequence model.

The network processes a meter's recent days in order. Each time step takes that day's 24 loads,
normalised by the meter's mean, and the next day's weather and calendar features. The final hidden
state scales the meter's baseline daily profile, hour by hour, to produce the forecast. All weights
are stored in a single flat vector.
"""

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOURS, CONDITIONS, HIDDEN = 24, 3, 16

# Inputs per step: loads, fraction of hours observed, exogenous features, bias and hidden state.
_STEP_WIDTH = HOURS + 1 + CONDITIONS + 1 + HIDDEN
_MIN_SCALE_KWH = 0.05


class Examples(NamedTuple):
    """Network inputs, one entry per meter and forecast day."""

    steps: np.ndarray
    usual: np.ndarray
    scale: np.ndarray


def encode(pdf: pd.DataFrame) -> Examples:
    """Encode the ``history`` (null for missing hours) and ``conditions`` columns as RNN inputs."""
    loads = np.stack(pdf["history"]).astype(float).reshape(len(pdf), -1, HOURS)
    conditions = np.stack(pdf["conditions"]).reshape(len(pdf), -1, CONDITIONS)
    observed = ~np.isnan(loads)
    loads = np.nan_to_num(loads)
    scale = np.abs(loads).sum(axis=(1, 2)) / observed.sum(axis=(1, 2)).clip(1)
    scale = scale.clip(_MIN_SCALE_KWH)[:, None]
    loads /= scale[:, None]
    baseline = loads.sum(axis=1) / observed.sum(axis=1).clip(1)
    baseline[~observed.any(axis=1)] = 1.0
    residuals = np.where(observed, loads - baseline[:, None], 0.0).clip(-1, 1)
    coverage = observed.mean(axis=2, keepdims=True)
    steps = np.concatenate(
        [residuals, coverage - 1, conditions, np.ones_like(coverage)], axis=2
    )
    return Examples(steps, baseline, scale)


def initial_weights(seed: int) -> np.ndarray:
    """Initialise the weights with a zero readout layer, so the forecast equals the baseline."""
    recurrent = np.random.default_rng(seed).normal(
        0, _STEP_WIDTH**-0.5, _STEP_WIDTH * HIDDEN
    )
    return np.concatenate([recurrent, np.zeros(HIDDEN * HOURS)])


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    recurrent, readout = np.split(weights, [_STEP_WIDTH * HIDDEN])
    return recurrent.reshape(_STEP_WIDTH, HIDDEN), readout.reshape(HIDDEN, HOURS)


def _forward(
    weights: np.ndarray, steps: np.ndarray, baseline: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    recurrent, readout = _unpack_weights(weights)
    states = [np.zeros((len(steps), HIDDEN))]
    for day in range(steps.shape[1]):
        states.append(np.tanh(np.hstack([steps[:, day], states[-1]]) @ recurrent))
    return baseline * (1 + states[-1] @ readout), states


def predict(weights: np.ndarray, examples: Examples) -> np.ndarray:
    """Predict the 24 hourly loads for each example, in kWh."""
    return _forward(weights, examples.steps, examples.usual)[0] * examples.scale


def compute_gradient(
    weights: np.ndarray, steps: np.ndarray, baseline: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of half the MSE by backpropagation. NaN targets contribute zero."""
    recurrent, readout = _unpack_weights(weights)
    outputs, states = _forward(weights, steps, baseline)
    grad = np.zeros_like(weights)
    recurrent_grad, readout_grad = _unpack_weights(grad)
    error = np.nan_to_num(outputs - targets) * baseline / targets.size
    readout_grad += states[-1].T @ error
    hidden_grad = error @ readout.T
    for day in reversed(range(steps.shape[1])):
        hidden_grad = hidden_grad * (1 - states[day + 1] ** 2)
        recurrent_grad += np.hstack([steps[:, day], states[day]]).T @ hidden_grad
        hidden_grad = hidden_grad @ recurrent[-HIDDEN:].T
    return grad


def train(
    weights: np.ndarray,
    pdf: pd.DataFrame,
    learning_rate: float,
    seed: int,
    batch_size: int = 64,
) -> np.ndarray:
    """Run one epoch of RMSprop over ``pdf``, using the ``actual`` column as the target."""
    examples = encode(pdf)
    targets = np.stack(pdf["actual"]).astype(float) / examples.scale
    indices = np.random.default_rng(seed).permutation(len(pdf))
    weights, mean_sq_grad = weights.copy(), np.zeros_like(weights)
    for batch_num, start in enumerate(range(0, len(pdf), batch_size), start=1):
        batch = indices[start : start + batch_size]
        grad = compute_gradient(
            weights, examples.steps[batch], examples.usual[batch], targets[batch]
        )
        mean_sq_grad += (grad**2 - mean_sq_grad) * max(1 / batch_num, 0.02)
        weights -= learning_rate * grad / (np.sqrt(mean_sq_grad) + 1e-8)
    return weights
