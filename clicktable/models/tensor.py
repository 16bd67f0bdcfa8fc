"""Reverse-mode automatic differentiation on NumPy arrays, so scoring and training share one forward pass."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

_UNDERFLOW_THRESHOLD = 1e-12

# Approximate number of pairwise products computed per chunk.
_CACHE_BLOCK_SIZE = 1 << 15


class Tensor:
    """A differentiable array. ``sources`` pairs each operand that requires a gradient with its backward function."""

    __array_ufunc__ = None

    def __init__(
        self, value: np.ndarray, trainable: bool = False, sources: Sequence = ()
    ):
        self.value = value
        self.shape = value.shape
        self.sources = sources
        self.depth = (
            1 + max(source.depth for source, _ in sources)
            if sources
            else int(trainable)
        )

    def __add__(self, other):
        return _record_op(
            self.value + plain(other), (self, _identity), (other, _identity)
        )

    def __mul__(self, other):
        x, y = self.value, plain(other)
        return _record_op(x * y, (self, lambda g: g * y), (other, lambda g: g * x))

    __radd__, __rmul__ = __add__, __mul__

    def __neg__(self):
        return self * -1.0

    def __sub__(self, other):
        return _record_op(
            self.value - plain(other), (self, _identity), (other, np.negative)
        )

    def __rsub__(self, other):
        return _record_op(other - self.value, (self, np.negative))

    def __pow__(self, power: float):
        return _record_op(
            self.value**power, (self, lambda g: g * power * self.value ** (power - 1))
        )

    def __truediv__(self, other):
        return self * other**-1.0

    def __abs__(self):
        return self * np.sign(self.value)

    def __matmul__(self, other):
        x, y = self.value, plain(other)
        if x.ndim > y.ndim == 2:
            return (self.reshape(-1, x.shape[-1]) @ other).reshape(
                *x.shape[:-1], y.shape[-1]
            )
        return _record_op(
            x @ y, (self, lambda g: g @ y.mT), (other, lambda g: x.mT @ g)
        )

    def __rmatmul__(self, other):
        return Tensor(other.astype(self.value.dtype, copy=False)) @ self

    def __getitem__(self, index):
        """Index by slices or index lists. Index lists must not contain duplicates."""

        def backward(g):
            input_grad = np.zeros(self.shape, g.dtype)
            input_grad[index] = g
            return input_grad

        return _record_op(self.value[index], (self, backward))

    def reshape(self, *shape: int):
        return _record_op(
            self.value.reshape(shape), (self, lambda g: g.reshape(self.shape))
        )

    def flatten(self):
        """Flatten all axes except the batch axis."""
        return self.reshape(self.shape[0], -1)

    def swap(self, axis1: int = -2, axis2: int = -1):
        return _record_op(
            self.value.swapaxes(axis1, axis2),
            (self, lambda g: g.swapaxes(axis1, axis2)),
        )

    def sum(self, axis: int = -1):
        total = _sum_over_axes(self.value, [axis % self.value.ndim])
        return _record_op(
            total,
            (self, lambda g: np.broadcast_to(np.expand_dims(g, axis), self.shape)),
        )

    def largest(self, k: int):
        """Return the top ``k`` values along the last axis in descending order."""
        order = np.argsort(-self.value, kind="stable")[..., :k]
        return self[(*np.indices(order.shape, sparse=True)[:-1], order)]

    def at_least(self, min_value: float):
        return _record_op(
            np.maximum(self.value, min_value),
            (self, lambda g: g * (self.value > min_value)),
        )

    def relu(self):
        return self.at_least(0.0)

    def exp(self):
        y = np.exp(self.value)
        return _record_op(y, (self, lambda g: g * y))

    def log(self):
        return _record_op(np.log(self.value), (self, lambda g: g / self.value))

    def tanh(self):
        y = np.tanh(self.value)
        return _record_op(y, (self, lambda g: g * (1 - y * y)))

    def sigmoid(self):
        with np.errstate(over="ignore"):
            y = 1 / (1 + np.exp(-self.value))
        return _record_op(y, (self, lambda g: g * y * (1 - y)))

    def softmax(self):
        """Apply softmax along the last axis."""
        # The global max is much cheaper than a per-row max and nearly always enough; fall back on underflow.
        for axis in (None, -1):
            y = self.value - self.value.max(axis, keepdims=True)
            np.exp(y, out=y)
            totals = _sum_over_axes(y, [y.ndim - 1])
            if totals.min() > _UNDERFLOW_THRESHOLD:
                break
        y /= totals[..., None]

        def backward(g):
            input_grad = g - np.einsum("...i,...i", g, y)[..., None]
            input_grad *= y
            return input_grad

        return _record_op(y, (self, backward))


def plain(operand):
    """Unwrap a tensor to its NumPy value; return constants unchanged."""
    return operand.value if isinstance(operand, Tensor) else operand


def _identity(gradient: np.ndarray) -> np.ndarray:
    return gradient


def _record_op(value: np.ndarray, *operands: tuple[object, Callable]) -> Tensor:
    return Tensor(
        value,
        sources=[
            pair for pair in operands if isinstance(pair[0], Tensor) and pair[0].depth
        ],
    )


def concat(tensors: Sequence[Tensor], axis: int = -1) -> Tensor:
    if len(tensors) == 1:
        return tensors[0]
    end_offsets = np.cumsum([tensor.shape[axis] for tensor in tensors])

    def make_backward(end: int, size: int) -> Callable:
        return lambda g: g.swapaxes(0, axis)[end - size : end].swapaxes(0, axis)

    operands = (
        (tensor, make_backward(end, tensor.shape[axis]))
        for tensor, end in zip(tensors, end_offsets)
    )
    return _record_op(
        np.concatenate([plain(tensor) for tensor in tensors], axis), *operands
    )


def stack(tensors: Sequence[Tensor]) -> Tensor:
    """Stack tensors along a new axis 1."""
    return concat(
        [tensor.reshape(tensor.shape[0], 1, *tensor.shape[1:]) for tensor in tensors],
        axis=1,
    )


def weighted_pair_sums(left: Tensor, right: Tensor, weights: Tensor) -> Tensor:
    """For each row and field pair i < j, sum ``left[:, i] * right[:, j]`` weighted by that pair's ``weights``.

    Rows are processed in chunks, so the products stay in the CPU cache and are never fully materialized.
    """
    inputs, (batch_size, num_fields, _), w = (
        stack([left, right]).swap(0, 1),
        left.shape,
        weights.value,
    )
    pair_indices = np.triu_indices(num_fields, 1)
    chunk_size = 1 + _CACHE_BLOCK_SIZE // max(1, w.size)

    def iter_pair_chunks() -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, batch_size, chunk_size)
        ):
            yield chunk, *(
                side[chunk].take(indices, axis=1)
                for side, indices in zip(inputs.value, pair_indices)
            )

    def backward_inputs(g):
        scatter_left, scatter_right = (
            np.eye(num_fields, dtype=g.dtype)[indices].T for indices in pair_indices
        )
        grads = np.empty(inputs.shape, g.dtype)
        for chunk, x, y in iter_pair_chunks():
            product_grad = np.einsum("rp,pd->rpd", g[chunk], w)
            grads[0, chunk], grads[1, chunk] = scatter_left @ (
                product_grad * y
            ), scatter_right @ (product_grad * x)
        return grads

    def backward_weights(g):
        weight_grad = np.zeros(w.shape, g.dtype)
        for chunk, x, y in iter_pair_chunks():
            for row_grad in np.einsum("rp,rpd->rpd", g[chunk], x * y):
                weight_grad += row_grad
        return weight_grad

    sums = np.concatenate(
        [_sum_over_axes(x * y * w, [2]) for _, x, y in iter_pair_chunks()]
    )
    return _record_op(sums, (inputs, backward_inputs), (weights, backward_weights))


def compute_gradients(output: Tensor, trainable: Sequence[Tensor]) -> list[np.ndarray]:
    """Return the gradient of the sum of ``output`` with respect to each ``trainable`` tensor."""
    pending: list[dict] = [{} for _ in range(output.depth + 2)]
    pending[output.depth][output] = np.ones_like(output.value)
    for depth in range(output.depth, 1, -1):
        while pending[depth]:
            tensor, gradient = pending[depth].popitem()
            for source, backward in tensor.sources:
                source_grad = _sum_to_shape(source.shape, backward(gradient))
                grads = pending[source.depth]
                grads[source] = (
                    grads[source] + source_grad if source in grads else source_grad
                )
    return [
        pending[1][leaf] if leaf in pending[1] else np.zeros_like(leaf.value)
        for leaf in trainable
    ]


def _sum_to_shape(shape: tuple, gradient: np.ndarray) -> np.ndarray:
    """Sum the gradient over the axes along which its operand was broadcast."""
    if gradient.shape == shape:
        return gradient
    padded_shape = (1,) * (gradient.ndim - len(shape)) + shape
    return _sum_over_axes(
        gradient, [axis for axis, size in enumerate(padded_shape) if size == 1]
    ).reshape(shape)


def _sum_over_axes(values: np.ndarray, axes: Sequence[int]) -> np.ndarray:
    # On short axes this is several times faster than ``ndarray.sum``.
    all_axes = list(range(values.ndim))
    return np.einsum(values, all_axes, [axis for axis in all_axes if axis not in axes])
