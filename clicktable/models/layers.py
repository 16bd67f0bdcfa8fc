"""Named network parameters and the layers shared across models."""

from collections.abc import Callable, Mapping, Sequence
from itertools import count, takewhile

import numpy as np

from clicktable.features import validate_choice
from clicktable.models.tensor import Tensor

Activation = str | Callable[[Tensor], Tensor]

ACTIVATIONS = ("linear", "relu", "sigmoid", "prelu", "dice")

# Added to a logit to mask that position out of a softmax.
MASKED_LOGIT = -1e9

# Tensors with these suffixes are batch normalization running statistics, not learned parameters.
STATISTIC_SUFFIXES = (".mean", ".variance")
_VARIANCE_EPSILON = 1e-5


class Layers:
    """Provides a model's parameters by name and validates their shapes.

    Every tensor is stored as a matrix; a vector is a single row. If ``create`` is given, missing tensors are
    initialized from that random generator. Passing ``noise`` enables training mode: tensors are trainable,
    dropout masks are sampled from that generator, and batch statistics are recorded in ``observed``.
    """

    def __init__(
        self,
        arrays: Mapping[str, np.ndarray],
        create: np.random.Generator | None = None,
        noise: np.random.Generator | None = None,
    ):
        self.tensors = {
            name: Tensor(array, trainable=noise is not None)
            for name, array in arrays.items()
        }
        self.observed: dict[str, np.ndarray] = {}
        self.asked_for: set[str] = set()
        self._create = create
        self._noise = noise

    def matrix(
        self,
        name: str,
        num_rows: int,
        num_cols: int,
        start: float | None = None,
        gain: float = 1.0,
    ) -> Tensor:
        """Return the named matrix. A new one is filled with ``start`` if given, else fan-in scaled normal values."""
        self.asked_for.add(name)
        if name not in self.tensors:
            if self._create is None:
                raise ValueError(f"the weights lack the tensor {name!r}")
            stddev = gain / max(1, num_cols) ** 0.5 if start is None else 0.0
            self.tensors[name] = Tensor(
                self._create.normal(start or 0.0, stddev, (num_rows, num_cols))
            )
        tensor = self.tensors[name]
        if tensor.shape != (num_rows, num_cols):
            raise ValueError(
                f"tensor {name!r} has the shape {tensor.shape}, but the model needs {num_rows, num_cols}"
            )
        return tensor

    def vector(self, name: str, size: int = 1, start: float = 0.0) -> Tensor:
        return self.matrix(name, 1, size, start).reshape(size)

    def rows_of(self, name: str, default: int) -> int:
        """Return the stored tensor's row count, or ``default``, for sizes that cannot be inferred from the inputs."""
        return self.tensors[name].shape[0] if name in self.tensors else default

    def project(self, name: str, x: Tensor, size: int, gain: float = 1.0) -> Tensor:
        """Apply the named matrix as a linear projection over the last axis of ``x``."""
        return x @ self.matrix(name, size, x.shape[-1], gain=gain).swap()

    def dot(self, name: str, x: Tensor, gain: float = 0.1) -> Tensor:
        """Return the dot product of the named vector and ``x`` over the last axis."""
        return self.project(name, x, 1, gain).reshape(*x.shape[:-1])

    def dropout(self, x: Tensor, rate: float) -> Tensor:
        if self._noise is None or not rate:
            return x
        return x * (
            (self._noise.random(x.shape, np.float32) >= rate) / np.float32(1 - rate)
        )

    def normalize(self, x: Tensor, name_template: str) -> Tensor:
        """Batch-normalize each feature on the last axis. ``name_template`` formats the parameter names.

        Training uses batch statistics and inference uses the stored running statistics. Weights without
        stored statistics are assumed to have them folded into the scale and shift.
        """
        size = x.shape[-1]
        scale_name = name_template.format("scale")
        stat_names = [scale_name + suffix for suffix in STATISTIC_SUFFIXES]
        if self._create is not None or stat_names[0] in self.tensors:
            mean = self.vector(stat_names[0], size)
            variance = self.vector(stat_names[1], size, start=1.0)
            if self._noise is not None:
                samples = x.reshape(-1, size)
                mean = samples.sum(0) / samples.shape[0]
                variance = ((samples - mean) ** 2).sum(0) / samples.shape[0]
                self.observed.update(zip(stat_names, (mean.value, variance.value)))
            x = (x - mean) * (variance + _VARIANCE_EPSILON) ** -0.5
        return x * self.vector(scale_name, size, start=1.0) + self.vector(
            name_template.format("shift"), size
        )

    def activate(
        self, x: Tensor, activation: Activation, name_template: str = "{}"
    ) -> Tensor:
        """Apply an activation. ``name_template`` formats the parameter names for PReLU and Dice."""
        if callable(activation):
            return activation(x)
        kind, size = activation.lower(), x.shape[-1]
        validate_choice("activation", kind, ACTIVATIONS)
        if kind == "prelu":
            return x.relu() - (-x).relu() * self.vector(
                name_template.format("slope"), start=0.25
            )
        if kind == "dice":
            gate = self.normalize(x, name_template).sigmoid()
            return x * (
                gate + (1.0 - gate) * self.vector(name_template.format("alpha"), size)
            )
        return x if kind == "linear" else getattr(x, kind)()

    def network(
        self,
        name: str,
        x: Tensor,
        hidden: Sequence[int],
        activation: Activation = "relu",
        dropout: float = 0.0,
        batch_norm: bool = False,
        activation_prefix: str | None = None,
    ) -> Tensor:
        """Apply an MLP with parameters ``<name>.w1``, ``<name>.b1``, etc. Stored layer sizes override ``hidden``."""
        stored = takewhile(
            self.tensors.__contains__, (f"{name}.w{layer}" for layer in count(1))
        )
        prefix = f"{name}." if activation_prefix is None else activation_prefix
        for layer, size in enumerate(
            [self.tensors[weight_name].shape[0] for weight_name in stored] or hidden, 1
        ):
            x = self.project(f"{name}.w{layer}", x, size) + self.vector(
                f"{name}.b{layer}", size
            )
            if batch_norm:
                x = self.normalize(x, f"{name}.norm_{{}}{layer}")
            x = self.dropout(
                self.activate(x, activation, f"{prefix}{{}}{layer}"), dropout
            )
        return x


def sum_pairwise_products(vectors: Tensor) -> Tensor:
    """Sum the element-wise products of all vector pairs in each row."""
    return (vectors.sum(1) ** 2 - (vectors**2).sum(1)) * 0.5


def gather_field_pairs(
    vectors: Tensor, right_vectors: Tensor | None = None
) -> tuple[Tensor, Tensor]:
    """Return the left and right vectors of the field pairs (1,2), (1,3), ..., (2,3), and so on."""
    num_fields = vectors.shape[1]
    left_selector, right_selector = (
        np.eye(num_fields)[indices] for indices in np.triu_indices(num_fields, 1)
    )
    return left_selector @ vectors, right_selector @ (
        vectors if right_vectors is None else right_vectors
    )


def mix(weights: Tensor, vectors: Tensor) -> Tensor:
    """Return the weighted sum of each row's vectors."""
    return (weights.reshape(weights.shape[0], 1, -1) @ vectors).flatten()


def self_attention(
    layers: Layers,
    suffix: str,
    x: Tensor,
    num_heads: int,
    scaled: bool = False,
    allowed: np.ndarray | None = None,
) -> Tensor:
    """Apply multi-head self-attention per row. Field i attends to field j unless ``allowed[i, j]`` is false."""
    batch_size, num_fields, dim = x.shape
    if num_heads < 1 or dim % num_heads:
        raise ValueError(f"{num_heads} heads do not divide the vector size {dim}")
    query, key, value = (
        layers.project(projection + suffix, x, dim)
        .reshape(batch_size, num_fields, num_heads, -1)
        .swap(1, 2)
        for projection in ("query", "key", "value")
    )
    scores = (query * (num_heads / dim) ** 0.5 if scaled else query) @ key.swap()
    if allowed is not None:
        scores = scores + np.float32(MASKED_LOGIT) * ~allowed
    return (scores.softmax() @ value).swap(1, 2).reshape(batch_size, num_fields, dim)
