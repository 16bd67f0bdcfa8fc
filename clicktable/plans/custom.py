"""Example queries with a user-defined model, activation, loss, optimizer and callback."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clicktable.features import build_display_ad_features
from clicktable.jobs.training import train_with_holdout
from clicktable.models.base import Model
from clicktable.models.layers import sum_pairwise_products
from clicktable.models.scoring import score
from clicktable.models.tensor import Tensor
from clicktable.plans.stored import load_feature_set, display_weights
from clicktable.sources.storage import new_scratch_path
from clicktable.sources.tables import read_table
from clicktable.training.fitting import EpochState
from clicktable.training.settings import TrainingSettings


class GatedFactorizationMachine(Model):
    """A factorization machine whose pairwise interaction term is gated per row by a deep network."""

    def logit(self, layers, batch):
        gate = layers.dot("out", self.deep(layers, batch.flat(self.features))).sigmoid()
        return (
            self.linear_term(layers, batch)
            + gate * sum_pairwise_products(batch.vectors(self.features)).sum()
        )


def swish(x: Tensor) -> Tensor:
    return x * x.sigmoid()


def brier_loss(y: np.ndarray, p: Tensor) -> Tensor:
    """Return the squared error of the predicted probability, summed over both classes."""
    return (p - y) ** 2 * 2.0


@dataclass(frozen=True)
class Momentum:
    """Gradient descent with momentum."""

    rate: float = 0.05
    decay: float = 0.9
    state_size = 1

    def update(self, weight, gradient, state, step):
        velocity = self.decay * state[0] + gradient
        return weight - self.rate * velocity, (velocity,)


def stop_when_flat(epoch: EpochState) -> bool:
    """Stop training early when an epoch improves the training loss by less than 1%."""
    losses = [
        metrics["loss"] for metrics in epoch.history if metrics["loss"] is not None
    ]
    return len(losses) > 1 and losses[-1] > 0.99 * losses[-2]


def score_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row with ``GatedFactorizationMachine``, reusing the hybrid model's stored weights."""
    impressions_df = read_table(spark, data_dir, "encoded_impressions")
    return score(
        impressions_df,
        "row_id",
        GatedFactorizationMachine(build_display_ad_features()),
        display_weights(spark, data_dir, "hybrid"),
    )


def train_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ``GatedFactorizationMachine`` on the catalog's display features and return holdout predictions."""
    model = GatedFactorizationMachine(
        load_feature_set(spark, data_dir, "display"), hidden=(32,), activation=swish
    )
    settings = TrainingSettings(
        epochs=3,
        batch_size=32,
        optimizer=Momentum(),
        loss=brier_loss,
        init_deviation=0.01,
    )
    impressions_df = read_table(spark, data_dir, "encoded_impressions")
    output_dir = new_scratch_path(spark, "training")
    return train_with_holdout(
        model, impressions_df, "row_id", output_dir, settings, [stop_when_flat]
    ).read("predictions")
