"""Gradient descent optimizers.

Optimizers use only arithmetic operators, so the same code updates both Spark columns in a weight table and NumPy
arrays inside a task. A custom optimizer can be any object with ``state_size`` and ``update``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from clicktable.features import validate_choice


class Optimizer(Protocol):
    state_size: int

    def update(self, weight, gradient, state: Sequence, step: int) -> tuple:
        """Return the updated weight and its ``state_size`` state values. ``step`` is 1-based."""


@dataclass(frozen=True)
class SGD:
    rate: float = 0.01
    state_size = 0

    def update(self, weight, gradient, state, step):
        return weight - self.rate * gradient, ()


@dataclass(frozen=True)
class Adam:
    rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    state_size = 2

    def update(self, weight, gradient, state, step):
        exp_avg = self.beta1 * state[0] + (1 - self.beta1) * gradient
        exp_avg_sq = self.beta2 * state[1] + (1 - self.beta2) * gradient * gradient
        denominator = (exp_avg_sq / (1 - self.beta2**step)) ** 0.5 + self.epsilon
        return weight - self.rate / (1 - self.beta1**step) * exp_avg / denominator, (
            exp_avg,
            exp_avg_sq,
        )


@dataclass(frozen=True)
class Adagrad:
    rate: float = 0.01
    epsilon: float = 1e-10
    state_size = 1

    def update(self, weight, gradient, state, step):
        sum_sq = state[0] + gradient * gradient
        return weight - self.rate * gradient / (sum_sq**0.5 + self.epsilon), (sum_sq,)


@dataclass(frozen=True)
class RMSprop:
    rate: float = 0.01
    smoothing: float = 0.99
    epsilon: float = 1e-8
    state_size = 1

    def update(self, weight, gradient, state, step):
        exp_avg_sq = (
            self.smoothing * state[0] + (1 - self.smoothing) * gradient * gradient
        )
        return weight - self.rate * gradient / (exp_avg_sq**0.5 + self.epsilon), (
            exp_avg_sq,
        )


OPTIMIZERS = {"sgd": SGD, "adam": Adam, "adagrad": Adagrad, "rmsprop": RMSprop}


def optimizer(identifier: str | Optimizer, rate: float | None = None) -> Optimizer:
    """Create an optimizer by name with the given or default learning rate, or return a custom one unchanged."""
    if not isinstance(identifier, str):
        return identifier
    validate_choice("optimizer", identifier, OPTIMIZERS)
    return OPTIMIZERS[identifier]() if rate is None else OPTIMIZERS[identifier](rate)
