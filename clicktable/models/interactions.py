"""Models with explicit feature interactions, such as cross layers, pairwise products and attention."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from clicktable.features import (
    DenseFeature,
    EmbeddedFeature,
    filter_by_type,
    validate_choice,
)
from clicktable.models.base import Model, table_widths
from clicktable.models.inputs import WEIGHT_COLUMN, Batch, InputLayout
from clicktable.models.layers import (
    Activation,
    Layers,
    mix,
    gather_field_pairs,
    self_attention,
)
from clicktable.models.tensor import Tensor, concat, stack, weighted_pair_sums


class _ParallelDeepModel(Model):
    """A linear term plus an output layer over the concatenated outputs of ``crosses`` and a deep network."""

    def crosses(self, layers: Layers, batch: Batch) -> Tensor:
        raise NotImplementedError

    def logit(self, layers, batch):
        deep_outputs = (
            [self.deep(layers, batch.flat(self.features))] if self.hidden else []
        )
        return self.linear_term(layers, batch) + layers.dot(
            "out", concat([self.crosses(layers, batch), *deep_outputs])
        )


class _StackedDeepModel(Model):
    """A linear term plus a deep network stacked on the output of ``crosses``."""

    def crosses(self, layers: Layers, batch: Batch) -> Tensor:
        raise NotImplementedError

    def logit(self, layers, batch):
        return self.linear_term(layers, batch) + layers.dot(
            "out", self.deep(layers, self.crosses(layers, batch))
        )


def _require_no_dense_features(model: Model) -> None:
    if filter_by_type(model.features, DenseFeature):
        raise ValueError("this model takes dense features only as linear_features")


def _apply_per_vector_matrices(
    layers: Layers, name: str, vectors: Tensor, num_matrices: int
) -> Tensor:
    """Multiply the n-th vector by the n-th row of the tensor ``name``, reshaped to a square matrix."""
    dim = vectors.shape[2]
    matrices = layers.matrix(name, num_matrices, dim * dim, gain=dim**0.5).reshape(
        num_matrices, dim, dim
    )
    return (vectors.swap(0, 1) @ matrices.swap()).swap(0, 1)


@dataclass(kw_only=True)
class CrossNetwork(_ParallelDeepModel):
    """Deep & Cross Network (DCN): each cross layer multiplies by the input, using ``vector`` or ``matrix`` weights."""

    hidden: Sequence[int] = (128, 128)
    depth: int = 2
    form: str = "vector"

    def crosses(self, layers, batch):
        validate_choice("form", self.form, ("vector", "matrix"))
        z = x = batch.flat(self.features)
        input_dim = x.shape[1]
        for layer in range(1, self.depth + 1):
            bias = layers.vector(f"b{layer}", input_dim)
            if self.form == "vector":
                z = z + x * layers.project(f"k{layer}", z, 1) + bias
            else:
                z = z + x * (layers.project(f"m{layer}", z, input_dim) + bias)
        return z


@dataclass(kw_only=True)
class CrossNetworkMixture(_ParallelDeepModel):
    """DCN-Mix: each cross layer is a gated mixture of low-rank experts."""

    hidden: Sequence[int] = (128, 128)
    depth: int = 2
    experts: int = 4
    rank: int = 32

    def _expert(self, layers: Layers, suffix: str, z: Tensor) -> Tensor:
        low_rank = z
        for name in (f"down{suffix}", f"mid{suffix}"):
            low_rank = layers.project(
                name, low_rank, layers.rows_of(name, self.rank)
            ).tanh()
        return layers.project(f"up{suffix}", low_rank, z.shape[1])

    def crosses(self, layers, batch):
        z = x = batch.flat(self.features)
        for layer in range(1, self.depth + 1):
            expert_outputs = stack(
                [
                    self._expert(layers, f"{layer}{n}", z)
                    for n in range(1, self.experts + 1)
                ]
            )
            gate_weights = layers.project("gate", z, self.experts).softmax()
            # The gate weights sum to 1, so the bias and the product with x can be applied after mixing.
            z = z + x * (
                mix(gate_weights, expert_outputs)
                + layers.vector(f"b{layer}", x.shape[1])
            )
        return z


@dataclass(kw_only=True)
class FieldSelfAttention(_ParallelDeepModel):
    """AutoInt: stacked multi-head self-attention layers over the field embeddings."""

    depth: int = 3
    heads: int = 2
    residual: bool = True

    def crosses(self, layers, batch):
        embeddings = batch.vectors(self.features)
        for layer in range(1, self.depth + 1):
            attended = self_attention(layers, str(layer), embeddings, self.heads)
            if self.residual:
                attended = attended + layers.project(
                    f"skip{layer}", embeddings, embeddings.shape[2]
                )
            embeddings = attended.relu()
        return embeddings.flatten()


@dataclass(kw_only=True)
class CrossAttention(_StackedDeepModel):
    """Masked attention blocks: each field attends to itself and later fields, then is crossed with each later field."""

    blocks: int = 2
    heads: int = 4
    has_linear_term = False

    def crosses(self, layers, batch):
        _require_no_dense_features(self)
        embeddings = batch.vectors(self.features)
        _, num_fields, dim = embeddings.shape
        attention_mask = np.triu(np.ones((num_fields, num_fields), bool))
        products = []
        for block in range(1, self.blocks + 1):
            attended = self_attention(
                layers,
                str(block),
                embeddings,
                self.heads,
                scaled=True,
                allowed=attention_mask,
            )
            weights = layers.matrix(
                f"pair{block}", num_fields * (num_fields - 1) // 2, dim
            )
            products.append(weighted_pair_sums(attended.relu(), embeddings, weights))
        return concat([*products, embeddings.flatten()])


@dataclass(kw_only=True)
class ProductNetwork(_StackedDeepModel):
    """PNN: combines embeddings with their pairwise inner products and ``num``, ``vec`` or ``mat`` kernel products."""

    hidden: Sequence[int] = (128, 128)
    inner: bool = True
    kernel: str | None = None
    has_linear_term = False

    def crosses(self, layers, batch):
        validate_choice("kernel", self.kernel, (None, "num", "vec", "mat"))
        embeddings = batch.vectors(self.features)
        left, right = gather_field_pairs(embeddings)
        _, num_pairs, dim = left.shape
        products = left * right
        outputs = (
            [embeddings.flatten(), products.sum()]
            if self.inner
            else [embeddings.flatten()]
        )
        if self.kernel == "num":
            outputs.append(
                products.sum() * layers.vector("k_num", num_pairs, start=1.0)
            )
        elif self.kernel == "vec":
            outputs.append((products * layers.matrix("k_vec", num_pairs, dim)).sum())
        elif self.kernel == "mat":
            outputs.append(
                (
                    _apply_per_vector_matrices(layers, "k_mat", left, num_pairs) * right
                ).sum()
            )
        return concat([*outputs, batch.dense(self.features)])


@dataclass(kw_only=True)
class FieldAwareNetwork(_StackedDeepModel):
    """Field-aware interactions: each ID has a separate embedding for every other field, stored in ``pair_vec``."""

    hidden: Sequence[int] = (128, 128)

    def layout(self):
        num_other_fields = len(filter_by_type(self.features, EmbeddedFeature)) - 1
        widths = {
            table: dim * num_other_fields
            for table, dim in table_widths(self.features).items()
        }
        column_widths = {
            WEIGHT_COLUMN: table_widths(self.linear_features, 1),
            "pair_vec": widths,
        }
        return InputLayout([*self.features, *self.linear_features], column_widths)

    def crosses(self, layers, batch):
        packed = batch.vectors(self.features, "pair_vec")
        num_fields = packed.shape[1]
        embeddings = packed.reshape(batch.size, num_fields, num_fields - 1, -1)
        i, j = np.triu_indices(num_fields, 1)
        return concat(
            [
                (embeddings[:, i, j - 1] * embeddings[:, j, i]).flatten(),
                batch.dense(self.features),
            ]
        )


@dataclass(kw_only=True)
class LogarithmicNetwork(_StackedDeepModel):
    """Adaptive Factorization Network (AFN): products of fields raised to learned powers, computed in log space."""

    neurons: int = 256
    smallest: float = 1e-7

    def crosses(self, layers, batch):
        logs = layers.normalize(
            abs(batch.vectors(self.features)).at_least(self.smallest).log(), "{}1"
        )
        num_units = layers.rows_of("power", self.neurons)
        products = (
            layers.project("power", logs.swap(), num_units, gain=0.5)
            + layers.vector("lift", num_units)
        ).exp()
        return layers.normalize(products.swap(), "{}2").swap().flatten()


@dataclass(kw_only=True)
class SqueezeExcitationBilinear(_StackedDeepModel):
    """FiBiNET: bilinear interactions over both the SENet-reweighted and the original embeddings.

    ``matrix_per`` selects one bilinear matrix per ``pair``, per ``field``, or for the whole ``model``.
    """

    hidden: Sequence[int] = (128, 128)
    reduction: int = 3
    matrix_per: str = "pair"

    def validate(self):
        super().validate()
        validate_choice("matrix_per", self.matrix_per, ("pair", "field", "model"))

    def _bilinear(self, layers: Layers, embeddings: Tensor) -> Tensor:
        if self.matrix_per == "pair":
            left, right = gather_field_pairs(embeddings)
            left = _apply_per_vector_matrices(layers, "bilinear", left, left.shape[1])
        else:
            name, count = (
                ("per_field", embeddings.shape[1])
                if self.matrix_per == "field"
                else ("shared", 1)
            )
            left, right = gather_field_pairs(
                _apply_per_vector_matrices(layers, name, embeddings, count), embeddings
            )
        return (left * right).flatten()

    def crosses(self, layers, batch):
        embeddings = batch.vectors(self.features)
        _, num_fields, dim = embeddings.shape
        bottleneck_dim = layers.rows_of("squeeze", max(1, num_fields // self.reduction))
        squeezed = layers.project(
            "squeeze", embeddings.sum() / dim, bottleneck_dim
        ).relu()
        gated = embeddings * layers.project(
            "excite", squeezed, num_fields
        ).relu().reshape(batch.size, num_fields, 1)
        return concat(
            [
                self._bilinear(layers, gated),
                self._bilinear(layers, embeddings),
                batch.dense(self.features),
            ]
        )


@dataclass(kw_only=True)
class ConvolutionalNetwork(_StackedDeepModel):
    """CCPM: convolutions along the field axis, each followed by k-max pooling."""

    hidden: Sequence[int] = (256,)
    widths: Sequence[int] = (6, 5)
    filters: Sequence[int] = (4, 4)
    last_kept: int = 3

    def crosses(self, layers, batch):
        _require_no_dense_features(self)
        embeddings = batch.vectors(self.features)
        batch_size, num_fields, dim = embeddings.shape
        channels = embeddings.swap().reshape(batch_size, dim, 1, num_fields)
        depth = len(self.widths)
        for layer, (width, num_filters) in enumerate(
            zip(self.widths, self.filters, strict=True), 1
        ):
            length = channels.shape[3]
            # Extract sliding windows with a 0/1 matrix. Out-of-range indices match nothing, giving zero padding.
            window_indices = np.add.outer(
                np.arange(length), np.arange(width) - (width - 1) // 2
            ).ravel()
            selection_matrix = np.equal.outer(np.arange(length), window_indices).astype(
                embeddings.value.dtype
            )
            windows = (
                (channels @ selection_matrix)
                .reshape(batch_size, dim, -1, length, width)
                .swap(2, 3)
            )
            conv_output = layers.project(
                f"conv{layer}",
                windows.reshape(batch_size, dim, length, -1),
                num_filters,
            )
            pooling_ratio = 1 - (layer / depth) ** (depth - layer)
            top_k = (
                self.last_kept
                if layer == depth
                else max(1, int(pooling_ratio * num_fields))
            )
            channels = (
                (conv_output + layers.vector(f"lift{layer}", num_filters))
                .swap()
                .largest(top_k)
                .tanh()
            )
        return channels.reshape(batch_size, dim, -1).swap().flatten()


@dataclass(kw_only=True)
class AttentionalFM(Model):
    """AFM: attention pooling over pairwise interactions. ``hidden`` sets the attention network's layer sizes."""

    hidden: Sequence[int] = (8,)

    def validate(self):
        super().validate()
        _require_no_dense_features(self)

    def forward(self, layers, batch):
        left, right = gather_field_pairs(batch.vectors(self.features))
        products = left * right
        attention_weights = layers.dot(
            "att_out", layers.network("att", products, self.hidden), gain=1.0
        ).softmax()
        pair_term = layers.dot(
            "out",
            layers.dropout(mix(attention_weights, products), self.dropout),
            gain=1.0,
        )
        logit = self.linear_term(layers, batch) + pair_term + layers.vector("bias")
        return {"pair_term": pair_term, "p": self.tasks[0].predict(logit)}


@dataclass(kw_only=True)
class CompressedInteractionNetwork(Model):
    """xDeepFM: each CIN layer compresses the outer product of the previous feature maps and the field embeddings.

    With ``split_half``, each non-final layer feeds the first half of its maps to the next layer and outputs the rest.
    """

    hidden: Sequence[int] = (256, 256)
    maps: Sequence[int] = (256, 128)
    split_half: bool = True
    map_activation: Activation = "relu"

    def logit(self, layers, batch):
        z = x = batch.vectors(self.features).swap()
        batch_size, dim, num_fields = x.shape
        pooled_outputs = []
        for layer, num_maps in enumerate(self.maps, 1):
            products = (
                z.reshape(batch_size, dim, -1, 1)
                * x.reshape(batch_size, dim, 1, num_fields)
            ).reshape(batch_size, dim, -1)
            feature_maps = layers.project(
                f"map{layer}", products, num_maps
            ) + layers.vector(f"lift{layer}", num_maps)
            z = feature_maps = layers.activate(
                feature_maps, self.map_activation, f"map.{{}}{layer}"
            )
            if self.split_half and layer < len(self.maps):
                z = feature_maps[..., : num_maps // 2]
                feature_maps = feature_maps[..., num_maps // 2 :]
            pooled_outputs.append(feature_maps.sum(1))
        logit = self.linear_term(layers, batch) + layers.dot(
            "map_out", concat(pooled_outputs)
        )
        return (
            logit + layers.dot("out", self.deep(layers, batch.flat(self.features)))
            if self.hidden
            else logit
        )
