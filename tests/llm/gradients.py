from collections.abc import Callable

import numpy as np
import pytest

from landfall.llm.adam import Weights


def perturb_weights(weights: Weights) -> Weights:
    """Add Gaussian noise to produce nonzero, double-precision weights."""
    rng = np.random.default_rng(7)
    return {name: rng.normal(value, 0.3) for name, value in weights.items()}


def assert_gradients(
    loss_fn: Callable[[Weights], float], weights: Weights, gradients: Weights
) -> None:
    """Check gradients against central finite differences along a random direction per array."""
    rng, epsilon = np.random.default_rng(8), 1e-6
    for name, value in weights.items():
        direction = rng.standard_normal(value.shape)
        loss_plus, loss_minus = (
            loss_fn(weights | {name: value + sign * epsilon * direction})
            for sign in (1, -1)
        )
        numerical_derivative = (loss_plus - loss_minus) / (2 * epsilon)
        assert (gradients[name] * direction).sum() == pytest.approx(
            numerical_derivative, rel=1e-4
        ), name
