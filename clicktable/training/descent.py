"""Full-batch gradient descent on the exact regularized objective, in double precision.

Unlike the mini-batch trainer, every epoch regularizes every embedding, used or not, and adds no new ones.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.models.base import Model
from clicktable.models.blocks import (
    BLOCK_COLUMN,
    KEY_COLUMNS,
    apply_to_blocks,
    plan_blocks,
)
from clicktable.models.weights import Weights, select_used_layers
from clicktable.sources.storage import materialize, drop_size_estimates
from clicktable.training.groups import get_weight_group
from clicktable.training.merging import (
    NETWORK_TABLE_ID,
    concat_network_chunks,
    unpack_network,
    worker_update_schema,
    sum_worker_updates,
)
from clicktable.training.settings import TrainingSettings
from clicktable.training.worker import (
    STEP_COL,
    FlatNetwork,
    Worker,
    add_penalty,
    bind_examples,
    embedding_penalty_rates,
)


class WeightGroupStats(NamedTuple):
    abs_sum: float
    square_sum: float
    penalty: float


class DescentResult(NamedTuple):
    """The weights and statistics after an epoch. ``loss`` and ``objective`` are None for empty input."""

    epoch: int
    weights: Weights
    groups: dict[str, WeightGroupStats]
    loss: float | None
    objective: float | None


def run_gradient_descent(
    model: Model,
    df: DataFrame,
    row_key: str,
    initial_weights: Weights,
    settings: TrainingSettings,
) -> Iterator[DescentResult]:
    """Yield the initial state as epoch 0, then the result of each of ``settings.epochs`` gradient steps.

    The objective is the mean loss plus ``settings.penalties``, counted once per ``batch_size`` rows.
    """
    if (
        settings.rule().state_size
        or settings.l1
        or settings.l2
        or settings.layer_l2
        or settings.weight_decay
    ):
        raise ValueError(
            "full-batch descent takes an optimizer without state, and penalties only by group"
        )
    layout = model.layout()
    flat_network = FlatNetwork(
        select_used_layers(model, initial_weights.layers), np.float64
    )
    row_count = df.count()
    penalty_scale = ceil(row_count / settings.batch_size) / max(1, row_count)
    network_params = flat_network.join(initial_weights.layers)
    embeddings_df = layout.pack(initial_weights.embeddings).withColumn(
        "values", F.col("values").cast("array<double>")
    )
    for epoch in range(settings.epochs + 1):
        embeddings_df = drop_size_estimates(materialize(embeddings_df))
        weights = Weights(
            layout.unpack(embeddings_df), flat_network.split(network_params)
        )
        group_stats = _compute_group_stats(
            model, embeddings_df, weights.layers, settings
        )
        if not row_count:
            yield DescentResult(epoch, weights, group_stats, None, None)
            continue
        gradients_df = _compute_mean_gradients(
            model,
            bind_examples(model, df, row_key),
            row_count,
            embeddings_df,
            flat_network,
            network_params,
            settings,
        )
        (gradient,), loss = unpack_network(
            concat_network_chunks(
                gradients_df.filter(f"table = {NETWORK_TABLE_ID}").toArrow()
            ),
            len(network_params),
            1,
        )
        yield DescentResult(
            epoch,
            weights,
            group_stats,
            loss,
            loss + penalty_scale * sum(stats.penalty for stats in group_stats.values()),
        )

        gradient = gradient.copy()
        add_penalty(
            gradient,
            network_params,
            *(penalty_scale * rates for rates in flat_network.penalty_rates(settings)),
        )
        network_params, _ = flat_network.step(
            network_params, gradient, (), settings, epoch + 1
        )
        updated_values = _apply_gradient_step(
            penalty_scale * embedding_penalty_rates(model, settings),
            settings,
            epoch + 1,
        )
        embeddings_df = embeddings_df.join(gradients_df, KEY_COLUMNS, "left").select(
            *KEY_COLUMNS, updated_values.alias("values")
        )


def _compute_mean_gradients(
    model: Model,
    examples_df: DataFrame,
    row_count: int,
    embeddings_df: DataFrame,
    flat_network: FlatNetwork,
    network_params: np.ndarray,
    settings: TrainingSettings,
) -> DataFrame:
    """Aggregate worker updates into the mean loss and its gradient, without regularization."""
    broadcast_params = examples_df.sparkSession.sparkContext.broadcast(network_params)
    unregularized_settings = replace(settings, penalties={})

    def compute_block_gradients(rows: pa.Table, embeddings: pa.Table) -> pa.Table:
        worker = Worker(model, unregularized_settings, flat_network, rows, embeddings)
        return worker.gradient_report(broadcast_params.value, summed_loss=True).rows()

    num_blocks, block_id = plan_blocks(examples_df.sparkSession, row_count, "_key")
    assigned_df = examples_df.withColumns(
        {BLOCK_COLUMN: block_id, STEP_COL: F.lit(1), "pos": F.lit(0)}
    )
    updates_df = apply_to_blocks(
        assigned_df,
        model.layout(),
        embeddings_df,
        num_blocks,
        compute_block_gradients,
        worker_update_schema("double"),
    )
    return materialize(
        updates_df.groupBy(*KEY_COLUMNS).agg(
            sum_worker_updates(F.lit(row_count)).alias("numbers")
        )
    )


def _apply_gradient_step(
    penalty_rates: np.ndarray, settings: TrainingSettings, step: int
) -> Column:
    l1, l2 = (F.lit(row.tolist()) for row in penalty_rates)

    def update_weight(weight: Column, index: Column) -> Column:
        gradient = (
            F.zeroifnull(F.col("numbers")[index])
            + l1[index] * F.signum(weight)
            + 2 * l2[index] * weight
        )
        return settings.rule().update(weight, gradient, (), step)[0]

    return F.transform("values", update_weight)


def _compute_group_stats(
    model: Model, embeddings_df: DataFrame, layers: dict, settings: TrainingSettings
) -> dict[str, WeightGroupStats]:
    exploded_df = embeddings_df.selectExpr("posexplode(values) AS (place, number)")
    position_sums = exploded_df.groupBy("place").agg(
        F.expr("array(sum(abs(number)), sum(number * number))")
    )
    position_sums, group_sums = dict(position_sums.collect()), defaultdict(
        lambda: np.zeros(2)
    )
    for column, positions in model.layout().columns.items():
        group_sums[get_weight_group(column)] += np.sum(
            [position_sums.get(position, [0, 0]) for position in positions], axis=0
        )
    for name, tensor in layers.items():
        group_sums[get_weight_group(name)] += [
            np.abs(tensor).sum(),
            np.square(tensor).sum(),
        ]
    return {
        group: WeightGroupStats(
            *group_sums[group].tolist(), float(group_sums[group] @ rates)
        )
        for group, rates in settings.penalties.items()
    }
