"""Numerical utilities shared by the small models."""

from collections.abc import Mapping

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._means = {name: np.zeros_like(param) for name, param in parameters.items()}
        self._squares = {
            name: np.zeros_like(param) for name, param in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean = self._means[name]
            mean_sq = self._squares[name]
            param = self._parameters[name]
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            param -= rate * mean / (np.sqrt(mean_sq) + 1e-8)
