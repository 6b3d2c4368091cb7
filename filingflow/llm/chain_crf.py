"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated in the arrays, and ``starts`` marks the first item of each. See Lafferty,
McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

# Clip log odds to avoid overflow. Probabilities are already saturated at this magnitude.
_MAX_LOG_ODDS = 100.0


def marginals(
    log_odds: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each item's probability of label 1, given log odds and the 2x2 transition scores."""
    forward, backward = _forward_backward(
        _potentials(log_odds, transitions, starts), starts
    )
    joint = forward * backward
    return joint[1] / joint.sum(axis=0)


def fit(
    features: np.ndarray, labels: np.ndarray, starts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by maximum likelihood with an L2 ``penalty``."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(parameters, features, labels, starts)
        loss += penalty / 2 * parameters @ parameters
        return loss / len(labels), (gradient + penalty * parameters) / len(labels)

    parameters = np.zeros(features.shape[1] + 4)
    if len(labels):
        parameters = _minimize(objective, parameters)
    return parameters[:-4], parameters[-4:].reshape(2, 2)


def negative_log_likelihood(
    parameters: np.ndarray, features: np.ndarray, labels: np.ndarray, starts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient.

    ``parameters`` holds the feature weights followed by the four transition scores.
    """
    potentials = _potentials(
        features @ parameters[:-4], parameters[-4:].reshape(2, 2), starts
    )
    forward, backward = _forward_backward(potentials, starts)
    forward_terms = np.roll(forward, 1, axis=1)[:, None] * potentials
    observed = np.roll(labels, 1), labels, np.arange(len(labels))
    loss = (
        np.log(forward_terms.sum(axis=(0, 1))).sum()
        - np.log(potentials[observed]).sum()
    )

    residuals = forward_terms * backward
    residuals /= residuals.sum(axis=(0, 1))
    residuals[observed] -= 1
    weight_gradient = residuals[:, 1].sum(axis=0) @ features
    return loss, np.concatenate([weight_gradient, (residuals @ ~starts).ravel()])


def _potentials(
    log_odds: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the potentials, indexed by previous label, label and item.

    The first item of each sequence ignores the previous label.
    """
    scores = transitions[:, :, None] * ~starts
    scores[:, 1] += np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    return np.exp(scores)


def _forward_backward(
    potentials: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized forward and backward messages, indexed by label and item.

    Both are cumulative products of the potentials, computed with a prefix scan. The stride doubles
    on each pass, so the number of passes is logarithmic in the length of the longest sequence.
    """
    max_length = np.diff(np.flatnonzero(starts), append=len(starts)).max(initial=0)
    prefix = potentials.copy()
    suffix = potentials.copy()
    stride = 1
    while stride < max_length:
        prefix[..., stride:] = _normalized_product(
            prefix[..., :-stride], prefix[..., stride:]
        )
        suffix[..., :-stride] = _normalized_product(
            suffix[..., :-stride], suffix[..., stride:]
        )
        stride *= 2
    forward = prefix.sum(axis=0)
    backward = np.ones((2, len(starts)))
    backward[:, :-1] = suffix[..., 1:].sum(axis=1)
    return forward / forward.sum(axis=0), backward / backward.sum(axis=0)


def _normalized_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    return product / product.sum(axis=(0, 1))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(point + step)
        while not new_value <= value + 1e-4 * gradient @ step:
            step /= 2
            new_value, new_gradient = objective(point + step)
        if value - new_value < tolerance:
            break
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        result += step * (
            alphas.pop() - gradient_delta @ result / (step @ gradient_delta)
        )
    return result
