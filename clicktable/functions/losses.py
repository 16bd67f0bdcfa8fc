"""Per-row loss functions for a prediction ``p`` and a label ``y``."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktable.features import validate_choice

RowMetric = Callable[[Column, Column], Column]

# The log loss metric clips p to [epsilon, 1 - epsilon]; the training loss caps each row's loss instead.
PROBABILITY_EPSILON = 1e-7
MAX_LOSS = 100.0


def is_binary_outcome(y: Column, p: Column) -> Column:
    """Return whether ``y`` is 0 or 1 and ``p`` is a valid probability."""
    return y.isin(0, 1) & p.between(0, 1)


def is_finite_outcome(y: Column, p: Column) -> Column:
    """Return whether ``y`` and ``p`` are finite. Spark orders NaN above infinity, so NaN also fails the check."""
    return (F.abs(y) < math.inf) & (F.abs(p) < math.inf)


def log_loss(y: Column, p: Column) -> Column:
    clipped = F.least(
        F.greatest(p, F.lit(PROBABILITY_EPSILON)), F.lit(1 - PROBABILITY_EPSILON)
    )
    return -F.log(F.when(y == 1, clipped).otherwise(1 - clipped))


def cross_entropy(y: Column, p: Column) -> Column:
    # Spark returns null for log(0). ``least`` skips nulls, so the result is MAX_LOSS.
    return F.least(-F.log(F.when(y == 1, p).otherwise(1 - p)), F.lit(MAX_LOSS))


def cross_entropy_of_logit(y: Column, z: Column) -> Column:
    """Compute the cross entropy of ``sigmoid(z)`` without overflow for large ``z``."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z


def squared_error(y: Column, p: Column) -> Column:
    return (p - y) * (p - y)


def absolute_error(y: Column, p: Column) -> Column:
    return F.abs(p - y)


def is_correct(y: Column, p: Column) -> Column:
    """Return 1 if the predicted class matches the label, else 0. Class 1 requires ``p`` strictly above 0.5."""
    return ((p > 0.5) == (y == 1)).cast("double")


LOSSES: dict[str, RowMetric] = {
    "binary_crossentropy": cross_entropy,
    "binary_crossentropy_with_logits": cross_entropy_of_logit,
    "mse": squared_error,
    "mae": absolute_error,
}


def loss(identifier: str | RowMetric) -> RowMetric:
    """Look up a loss function by name, or return a custom callable unchanged."""
    if callable(identifier):
        return identifier
    validate_choice("loss", identifier, LOSSES)
    return LOSSES[identifier]
