"""Numerical optimization routines shared by the two text classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_MIN_STEP_SIZE = 1e-10
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function. Safe for infinite inputs."""
    return np.exp(-np.logaddexp(0, -values))


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_iterations: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a smooth function with L-BFGS (Nocedal, 1980). ``objective`` must return its value and gradient."""
    point = initial_point
    history = deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(max_iterations):
        if np.abs(gradient).max() <= tolerance:
            break
        step = _descent_direction(gradient, history)
        next_value, next_gradient = objective(point + step)
        while not next_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return point
            next_value, next_gradient = objective(point + step)
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        point = point + step
        value = next_value
        gradient = next_gradient
    return point
