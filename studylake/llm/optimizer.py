"""Gradient-based optimizer used to train the small models in this package."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Run one descent step, changing each parameter by at most about `learning_rate`."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

    def shrink(
        self, penalties: Sequence[np.ndarray | float], learning_rate: float
    ) -> None:
        """Apply L1 (lasso) penalties by soft-thresholding the parameters. Call after `step`."""
        learning_rate *= (1 - 0.999**self._steps) ** 0.5
        for param, penalty, second_moment in zip(
            self._parameters, penalties, self._squares, strict=True
        ):
            threshold = learning_rate * penalty / (np.sqrt(second_moment) + 1e-8)
            param -= param.clip(-threshold, threshold)
