"""Scalar activation functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktable.features import validate_choice

# An activation takes the standardized value (z-score) and the raw value.
Activation = Callable[[Column, Column], Column]


def sigmoid(z: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-z))


def relu(z: Column) -> Column:
    return F.when(z < 0, 0.0).otherwise(z)


def prelu(z: Column, slope: float = 0.25) -> Column:
    return F.when(z > 0, z).otherwise(slope * z)


def dice(z: Column, x: Column, alpha: float = 0.25) -> Column:
    """Apply Dice to ``x``: a smooth ``prelu`` with its rectification point at the data mean instead of zero."""
    return x * (alpha + (1 - alpha) * sigmoid(z))


ACTIVATIONS: dict[str, Activation] = {
    "linear": lambda z, x: z,
    "sigmoid": lambda z, x: sigmoid(z),
    "relu": lambda z, x: relu(z),
    "prelu": lambda z, x: prelu(z),
    "dice": dice,
}


def activation(identifier: str | Activation) -> Activation:
    """Look up an activation by case-insensitive name, or return a custom callable unchanged."""
    if callable(identifier):
        return identifier
    validate_choice("activation", identifier.lower(), ACTIVATIONS)
    return ACTIVATIONS[identifier.lower()]
