"""Gradient-based optimiser for small models trained on bounded samples."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimiser that updates parameters in place. The learning rate decays linearly to zero over ``steps``."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._taken)
                / (np.sqrt(second_moment / (1 - 0.999**self._taken)) + 1e-8)
            )
