"""Base classes for models. To implement a custom model, subclass ``Model`` and define ``logit``."""

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from math import log
from typing import ClassVar

import numpy as np

from clicktable.features import (
    TASK_KINDS,
    DenseFeature,
    EmbeddedFeature,
    Feature,
    deduplicate_features,
    filter_by_type,
    validate_choice,
)
from clicktable.models.inputs import WEIGHT_COLUMN, Batch, InputLayout
from clicktable.models.layers import Activation, Layers
from clicktable.models.tensor import Tensor

_BASE_RATE_EPSILON = 1e-4


@dataclass(frozen=True)
class Task:
    """A label column and its prediction type."""

    label: str = "label"
    kind: str = "binary"

    def __post_init__(self):
        validate_choice("task", self.kind, TASK_KINDS)

    def predict(self, logit: Tensor) -> Tensor:
        return logit.sigmoid() if self.kind == "binary" else logit

    def logit_of(self, mean: float) -> float:
        """Return the logit whose prediction is approximately ``mean``."""
        return (
            log((mean + _BASE_RATE_EPSILON) / (1 - mean + _BASE_RATE_EPSILON))
            if self.kind == "binary"
            else mean
        )


@dataclass
class Model:
    """A model architecture over declared features. Weights are stored separately.

    ``features`` feed the interactions and the deep network. ``linear_features`` feed the linear term,
    if the model has one, and default to ``features``.
    """

    features: Sequence[Feature]
    _: KW_ONLY
    linear_features: Sequence[Feature] | None = None
    tasks: Sequence[Task] = (Task(),)
    hidden: Sequence[int] = (256, 128)
    activation: Activation = "relu"
    dropout: float = 0.0
    batch_norm: bool = False

    has_linear_term: ClassVar[bool] = True

    def __post_init__(self):
        self.features = deduplicate_features(self.features)
        linear_features = (
            self.features if self.linear_features is None else self.linear_features
        )
        self.linear_features = (
            deduplicate_features(linear_features) if self.has_linear_term else []
        )
        if not self.features and not self.linear_features:
            raise ValueError("a model needs sparse or dense features")
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")
        self.validate()

    def validate(self) -> None:
        """Raise ``ValueError`` if the architecture does not support this configuration."""
        if len(self.tasks) != 1:
            raise ValueError("this model predicts exactly one task")

    def logit(self, layers: Layers, batch: Batch) -> Tensor:
        """Compute one logit per row, before the bias and the task's output activation are applied."""
        raise NotImplementedError

    def forward(self, layers: Layers, batch: Batch) -> dict[str, Tensor]:
        """Run the forward pass and return the output columns, each with a scalar or vector per row."""
        return {
            "p": self.tasks[0].predict(
                self.logit(layers, batch) + layers.vector("bias")
            )
        }

    def extra_loss(self, outputs: Mapping[str, Tensor]) -> Tensor | float:
        """Return the auxiliary loss, added once to each batch's summed loss during training."""
        return 0.0

    @property
    def outputs(self) -> list[str]:
        """The prediction column name for each task."""
        return (
            ["p"]
            if len(self.tasks) == 1
            else [f"p_{task.label}" for task in self.tasks]
        )

    def layout(self) -> InputLayout:
        """Return the layout of the model's input features and embedding columns."""
        column_widths = {
            WEIGHT_COLUMN: table_widths(self.linear_features, 1),
            "vec": table_widths(self.features),
        }
        return InputLayout([*self.features, *self.linear_features], column_widths)

    def starting_layers(
        self, seed: int, label_means: Sequence[float] = ()
    ) -> dict[str, np.ndarray]:
        """Initialize all network parameters reproducibly from ``seed``.

        If ``label_means`` is given, each task's bias is initialized to predict its mean training label.
        Otherwise, the first training steps are spent shifting every weight towards that mean.
        """
        layers = Layers({}, create=np.random.default_rng(seed))
        self.forward(layers, Batch.blank(self.layout()))
        params = {name: tensor.value for name, tensor in layers.tensors.items()}
        bias_names = (
            ["bias"]
            if "bias" in params
            else [f"bias{i + 1}" for i in range(len(self.tasks))]
        )
        for name, task, mean in zip(bias_names, self.tasks, label_means):
            if name in params:
                params[name] += task.logit_of(mean)
        return params

    def deep(
        self,
        layers: Layers,
        x: Tensor,
        name: str = "deep",
        hidden: Sequence[int] | None = None,
    ) -> Tensor:
        """Apply an MLP with this model's activation, dropout and batch normalization settings."""
        hidden_sizes = self.hidden if hidden is None else hidden
        return layers.network(
            name, x, hidden_sizes, self.activation, self.dropout, self.batch_norm
        )

    def linear_term(
        self, layers: Layers, batch: Batch, factors: Tensor | float = 1.0
    ) -> Tensor | float:
        """Compute the first-order term: ID weights scaled by ``factors``, plus the weighted dense values."""
        logit = 0.0
        if filter_by_type(self.linear_features, EmbeddedFeature):
            logit = (
                batch.vectors(self.linear_features, WEIGHT_COLUMN).flatten() * factors
            ).sum()
        if filter_by_type(self.linear_features, DenseFeature):
            logit = logit + layers.dot("dense", batch.dense(self.linear_features))
        return logit


def table_widths(
    features: Sequence[Feature], width: int | None = None
) -> dict[str, int]:
    """Map each embedding table to ``width``, defaulting to its features' embedding dimension."""
    widths: dict[str, int] = {}
    for feature in filter_by_type(features, EmbeddedFeature):
        if widths.setdefault(feature.table, width or feature.dim) != (
            width or feature.dim
        ):
            raise ValueError(
                f"the features that share the table {feature.table!r} differ in vector size"
            )
    return widths


@dataclass(kw_only=True)
class ModelVariants(Model):
    """Model variants that share features and weights, scored in one pass with one output column each."""

    variants: Mapping[str, Model] = field(default_factory=dict)

    def layout(self) -> InputLayout:
        return next(iter(self.variants.values())).layout()

    def forward(self, layers, batch):
        return {
            name: model.forward(layers, batch)["p"]
            for name, model in self.variants.items()
        }
