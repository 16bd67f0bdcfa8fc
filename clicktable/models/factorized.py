"""Linear models and factorization machine (FM) variants."""

from collections.abc import Sequence
from dataclasses import dataclass

from clicktable.features import (
    DenseFeature,
    EmbeddedFeature,
    Feature,
    build_display_ad_features,
    filter_by_type,
)
from clicktable.models.base import Model, table_widths
from clicktable.models.inputs import WEIGHT_COLUMN, Batch, InputLayout
from clicktable.models.layers import (
    Activation,
    Layers,
    sum_pairwise_products,
    self_attention,
)
from clicktable.models.tensor import Tensor, concat


class Linear(Model):
    """Linear model with one weight per ID and dense value. Equivalent to logistic regression for a binary task."""

    def layout(self):
        return InputLayout(
            self.linear_features, {WEIGHT_COLUMN: table_widths(self.linear_features, 1)}
        )

    def logit(self, layers, batch):
        return self.linear_term(layers, batch)


class FactorizationMachine(Model):
    """A linear term plus the pairwise dot products of the field embeddings."""

    def logit(self, layers, batch):
        return (
            self.linear_term(layers, batch)
            + sum_pairwise_products(batch.vectors(self.features)).sum()
        )


@dataclass(kw_only=True)
class DeepFM(Model):
    """Linear, FM and deep terms with shared embeddings. Equivalent to Wide & Deep when ``pairwise`` is false."""

    pairwise: bool = True

    def logit(self, layers, batch):
        logit = self.linear_term(layers, batch)
        if self.pairwise and filter_by_type(self.features, EmbeddedFeature):
            logit = logit + sum_pairwise_products(batch.vectors(self.features)).sum()
        if self.hidden and self.features:
            logit = logit + layers.dot(
                "out", self.deep(layers, batch.flat(self.features))
            )
        return logit


@dataclass(kw_only=True)
class ClickModel(Model):
    """Linear, low-rank pairwise and deep terms over the concatenated dense values and embeddings."""

    hidden: Sequence[int] = (1000, 500, 250)
    rank: int = 10
    has_linear_term = False

    def logit(self, layers, batch):
        x = concat(
            [
                batch.dense(self.features),
                batch.flat(filter_by_type(self.features, EmbeddedFeature)),
            ]
        )
        factors = layers.matrix(
            "factors", layers.rows_of("factors", self.rank), x.shape[1], gain=0.1
        ).swap()
        pairwise = ((x @ factors) ** 2 - x**2 @ factors**2).sum() * 0.5
        return (
            layers.dot("lin", x, gain=1.0)
            + pairwise
            + layers.dot("out", self.deep(layers, x))
        )


def build_click_model(dropout: float = 0.0) -> ClickModel:
    """Build a ``ClickModel`` for the display-ad log with 16-dimensional embeddings."""
    return ClickModel(build_display_ad_features(dim=16), dropout=dropout)


@dataclass(kw_only=True)
class IndexValueDeepFM(Model):
    """DeepFM variant that also treats each dense value as a field, with an embedding scaled by that value."""

    hidden: Sequence[int] = (32, 32)
    activation: Activation = "linear"

    def logit(self, layers, batch):
        embeddings = batch.vectors(self.features)
        dense_values = batch.dense(self.features)
        dense_embeddings = layers.matrix(
            "dense_vec", dense_values.shape[1], embeddings.shape[2], gain=0.1
        )
        fields = concat(
            [
                dense_values.reshape(*dense_values.shape, 1) * dense_embeddings,
                embeddings,
            ],
            axis=1,
        )
        return (
            self.linear_term(layers, batch)
            + sum_pairwise_products(fields).sum()
            + self.deep(layers, fields.flatten()).sum()
        )


@dataclass(kw_only=True)
class NeuralFM(Model):
    """Neural FM (NFM): a deep network on top of bi-interaction pooling."""

    hidden: Sequence[int] = (128, 128)
    pooling_dropout: float = 0.0

    def logit(self, layers, batch):
        pooled = layers.dropout(
            sum_pairwise_products(batch.vectors(self.features)), self.pooling_dropout
        )
        deep_output = self.deep(layers, concat([pooled, batch.dense(self.features)]))
        return self.linear_term(layers, batch) + layers.dot("out", deep_output)


class InputAwareFM(Model):
    """Input-aware FM (IFM): reweights the fields with factors estimated from each input row."""

    def validate(self):
        super().validate()
        if not filter_by_type(self.features, EmbeddedFeature):
            raise ValueError("an input-aware model needs sparse features")

    def factors(
        self, layers: Layers, embeddings: Tensor, field_scores: Tensor
    ) -> Tensor:
        return field_scores.softmax() * embeddings.shape[1]

    def logit(self, layers, batch):
        embeddings = batch.vectors(self.features)
        field_scores = layers.project(
            "proj", self.deep(layers, embeddings.flatten()), embeddings.shape[1]
        )
        factors = self.factors(layers, embeddings, field_scores)
        reweighted = embeddings * factors.reshape(*factors.shape, 1)
        return (
            self.linear_term(layers, batch, factors)
            + sum_pairwise_products(reweighted).sum()
        )


@dataclass(kw_only=True)
class DualInputAwareFM(InputAwareFM):
    """Dual input-aware FM (DIFM): sums unnormalized factors from a deep network and self-attention."""

    heads: int = 4
    residual: bool = True

    def factors(self, layers, embeddings, field_scores):
        attended = self_attention(layers, "", embeddings, self.heads, scaled=True)
        if self.residual:
            attended = attended + layers.project(
                "skip", embeddings, embeddings.shape[2]
            )
        return field_scores + layers.project(
            "proj_att", attended.relu().flatten(), embeddings.shape[1]
        )


@dataclass(kw_only=True)
class PiecewiseLinear(Model):
    """Piecewise linear model (LS-PLM): a softmax-gated mixture with one linear model per region.

    With ``shared_scores``, the gate and the per-region predictions use the same linear scores; otherwise
    the predictions use ``linear_features``. ``bias_features`` scale the output by a separate sigmoid factor.
    """

    regions: int = 4
    shared_scores: bool = False
    bias_features: Sequence[Feature] = ()

    def validate(self):
        super().validate()
        if self.regions < 2:
            raise ValueError("a mixture needs at least two regions")

    def layout(self):
        learner_features = [] if self.shared_scores else self.linear_features
        column_widths = {
            "region_vec": table_widths(self.features, self.regions),
            "learner_vec": table_widths(learner_features, self.regions),
            WEIGHT_COLUMN: table_widths(self.bias_features, 1),
        }
        return InputLayout(
            [*self.features, *learner_features, *self.bias_features], column_widths
        )

    def forward(self, layers, batch):
        gate_logits = scores = _linear_scores(
            layers, batch, self.features, "region_vec", "dense", self.regions
        )
        if not self.shared_scores:
            scores = _linear_scores(
                layers,
                batch,
                self.linear_features,
                "learner_vec",
                "learner_dense",
                self.regions,
            )
        gates = gate_logits.softmax()
        learner_predictions = self.tasks[0].predict(scores)
        p = (gates * learner_predictions).sum()
        if self.bias_features:
            p = (
                p
                * _linear_scores(
                    layers, batch, self.bias_features, WEIGHT_COLUMN, "bias_dense", 1
                )
                .sum()
                .sigmoid()
            )
        return {"gates": gates, "learners": learner_predictions, "p": p}


def _linear_scores(
    layers: Layers,
    batch: Batch,
    features: Sequence[Feature],
    column: str,
    tensor_name: str,
    num_outputs: int,
) -> Tensor:
    """Compute ``num_outputs`` linear scores from ID weights in ``column`` and dense weights in ``tensor_name``."""
    scores = (
        batch.vectors(features, column).sum(1)
        if filter_by_type(features, EmbeddedFeature)
        else 0.0
    )
    if filter_by_type(features, DenseFeature):
        scores = scores + layers.project(
            tensor_name, batch.dense(features), num_outputs
        )
    return scores
