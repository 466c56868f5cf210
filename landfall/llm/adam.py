"""Adam optimiser for the small neural models (Kingma and Ba, "Adam", 2015)."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.99


def minimise(
    weights: Weights,
    grad_fn: Callable[[Weights], Weights],
    num_steps: int,
    learning_rate: float,
    weight_decay: float = 0.0,
) -> Weights:
    """Return the weights after `num_steps` Adam updates, each using a new stochastic gradient.

    The learning rate decays linearly towards zero over the second half of training. Weight decay
    is decoupled, as in AdamW.
    """
    weights = {name: value.copy() for name, value in weights.items()}
    first_moments, second_moments = ({name: 0.0 for name in weights} for _ in range(2))
    for step in range(1, num_steps + 1):
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / num_steps))
        for name, gradient in grad_fn(weights).items():
            first_moments[name] += (1 - _MOMENTUM) * (gradient - first_moments[name])
            second_moments[name] += (1 - _SQUARES_MOMENTUM) * (
                gradient**2 - second_moments[name]
            )
            m_hat = first_moments[name] / (1 - _MOMENTUM**step)
            denom = np.sqrt(second_moments[name] / (1 - _SQUARES_MOMENTUM**step)) + 1e-8
            weights[name] -= step_size * (m_hat / denom + weight_decay * weights[name])
    return weights


def init_weight_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return LeCun normal initial weights, which preserve the variance of their input."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
