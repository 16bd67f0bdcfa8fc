"""The epoch loop: train, evaluate, and pass the result to the caller's hooks."""

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from math import inf, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktable.functions import sql
from clicktable.models.base import Model
from clicktable.models.blocks import Block, LocalEmbeddings, plan_blocks
from clicktable.models.layers import Layers
from clicktable.models.scoring import Scorer, infer_output_fields, with_outputs
from clicktable.models.weights import Weights, init_weights
from clicktable.operators.metrics import evaluate, validate_metrics
from clicktable.operators.splits import split_by_hash
from clicktable.session import get_rows_per_block, create_small_df
from clicktable.sources.storage import (
    delete_checkpoint,
    materialize,
    with_shuffle_cleanup,
)
from clicktable.training.packets import ADDRESS_COL, pack_rows
from clicktable.training.settings import TrainingSettings
from clicktable.training.teams import EmbeddingShards
from clicktable.training.trainer import Trainer

log = logging.getLogger(__name__)

VALIDATION_PREFIX = "val_"

# A trial run has converged once an epoch's relative loss improvement falls below this threshold.
_MIN_IMPROVEMENT = 0.005


@dataclass
class EpochState:
    """The training state after an epoch.

    ``history`` holds the metrics of every epoch so far, and ``predictions`` holds the scored validation rows.
    """

    number: int
    weights: Weights
    history: list[dict]
    predictions: DataFrame | None
    model: Model | None = None

    @property
    def values(self) -> dict:
        return self.history[-1]


# A hook is called after each epoch and can stop training by returning True.
Hook = Callable[[EpochState], bool | None]


def compute_label_stats(model: Model, df: DataFrame) -> tuple[int, list[float]]:
    """Return the row count and each task's mean label. Raise ValueError if a label is invalid for its task."""
    labels = [F.col(task.label).cast("double") for task in model.tasks]
    validity_checks = [
        y.between(0, 1) if task.kind == "binary" else F.abs(y) < inf
        for y, task in zip(labels, model.tasks)
    ]
    summary_df = df.agg(
        F.count("*"),
        F.array(*map(F.avg, labels)),
        F.array(*map(F.count_if, validity_checks)),
    )
    row_count, means, valid_counts = summary_df.first()
    for task, valid_count in zip(model.tasks, valid_counts):
        if valid_count < row_count:
            raise ValueError(
                f"{row_count - valid_count} rows have no valid {task.kind} label in {task.label!r}"
            )
    return row_count, means if row_count else []


def compute_task_metrics(
    model: Model,
    predictions_df: DataFrame,
    metrics: Sequence[str],
    group_cols: Sequence[str] = (),
    fits_in_block: bool = False,
) -> DataFrame:
    """Compute the named metrics for each task. Set ``fits_in_block`` only if there is at most one block of rows."""
    task_structs = (
        f"struct({sql.text(task.label)} AS task, {task.kind == 'binary'} AS is_binary, "
        f"DOUBLE({sql.name(task.label)}) AS y, {sql.name(output)} AS p)"
        for task, output in zip(model.tasks, model.outputs)
    )
    unpivoted_df = predictions_df.selectExpr(
        *group_cols, f"inline({sql.array(task_structs)})"
    )
    return evaluate(
        unpivoted_df,
        metrics,
        [*group_cols, "task"],
        binary=F.col("is_binary"),
        small_groups=fits_in_block,
    )


class _Evaluator:
    """Scores several datasets in one pass and prefixes each metric name by dataset."""

    def __init__(
        self,
        model: Model,
        row_key: str,
        metrics: Sequence[str],
        datasets: dict[str, DataFrame],
    ):
        self._model = model
        self._row_key = row_key
        self._metrics = metrics
        self._prefixes = list(datasets)
        tagged_dfs = (
            df.withColumn("_prefix", F.lit(prefix)) for prefix, df in datasets.items()
        )
        self._rows = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )
        self._count = self._rows.count()
        self._packed: DataFrame | None = None
        self._blocks = 0

    def __call__(
        self, weights: Weights, shards: EmbeddingShards | None = None
    ) -> tuple[dict, DataFrame | None]:
        """Return metrics by name and the validation predictions. ``shards`` must match the embeddings in ``weights``."""
        labels = [task.label for task in self._model.tasks]
        if shards is not None and self._count:
            scored_df = self._score_from(
                shards, weights, [self._row_key, *labels, "_prefix"]
            )
        else:
            scorer = Scorer(self._model, weights)
            predictions_df = scorer.score(
                self._rows, self._row_key, [*labels, "_prefix"], self._count
            )
            scored_df = materialize(with_shuffle_cleanup(predictions_df))
        fits_in_block = self._count <= get_rows_per_block(scored_df.sparkSession)
        metric_rows = compute_task_metrics(
            self._model, scored_df, self._metrics, ["_prefix"], fits_in_block
        ).collect()
        metrics_by_key = {
            (row["_prefix"], row.task): row.asDict() for row in metric_rows
        }
        metric_values = {}
        for prefix, label, name in product(self._prefixes, labels, self._metrics):
            metric_prefix = prefix if len(labels) == 1 else f"{prefix}{label}_"
            metric_values[metric_prefix + name] = metrics_by_key.get(
                (prefix, label), {}
            ).get(name)
        validation_df = scored_df.filter(F.col("_prefix") == VALIDATION_PREFIX).drop(
            "_prefix"
        )
        return metric_values, (
            validation_df if VALIDATION_PREFIX in self._prefixes else None
        )

    def _score_from(
        self, shards: EmbeddingShards, weights: Weights, passthrough_cols: list[str]
    ) -> DataFrame:
        """Score against ``shards``. Rows are partitioned once; each epoch shuffles only their ids and embeddings."""
        spark = self._rows.sparkSession
        model = self._model
        layout = self._model.layout()
        if self._packed is None:
            self._blocks, block_id = plan_blocks(spark, self._count, self._row_key)
            packets_df = pack_rows(
                layout.bind(self._rows, passthrough_cols).withColumn(
                    ADDRESS_COL, block_id
                )
            )
            self._packed = materialize(
                with_shuffle_cleanup(
                    packets_df.repartitionById(self._blocks, ADDRESS_COL)
                )
            )
        broadcast_layers = spark.sparkContext.broadcast(weights.layers)

        def predict(rows: pa.Table, embeddings: pa.Table) -> pa.Table:
            block = Block(layout, rows, LocalEmbeddings(layout, embeddings, np.float64))
            return with_outputs(
                rows.select(passthrough_cols),
                model,
                Layers(broadcast_layers.value),
                block,
            )

        schema = StructType(
            [self._rows.schema[name] for name in passthrough_cols]
            + infer_output_fields(model, weights)
        )
        scored_df = shards.apply_to_blocks(self._packed, self._blocks, predict, schema)
        broadcast_layers.destroy()
        return scored_df

    def release(self) -> None:
        """Delete the checkpointed blocks, if any."""
        if self._packed is not None:
            delete_checkpoint(self._packed)
            self._packed = None


def fit(
    model: Model,
    train_df: DataFrame,
    row_key: str,
    settings: TrainingSettings = TrainingSettings(),
    validation: DataFrame | None = None,
    metrics: Sequence[str] = (),
    training_metrics: bool = False,
    hooks: Sequence[Hook] = (),
    resume: EpochState | None = None,
) -> EpochState:
    """Fit ``model`` to ``train_df``, which has the unique key ``row_key``, and return the final epoch's state.

    Every epoch records its mean batch ``loss``, ``samples_per_second`` and, as ``val_<name>``, the
    ``metrics`` on the ``validation`` set. ``training_metrics`` also computes them on ``train_df``, at the cost of
    scoring it. With ``resume``, training continues after that epoch, up to ``settings.epochs`` in total.
    """
    validate_metrics(metrics)
    if settings.trial_share:
        settings = replace(
            settings,
            epochs=estimate_epochs_to_converge(model, train_df, row_key, settings),
        )
    row_count, label_means = compute_label_stats(model, train_df)
    state = resume or EpochState(
        0,
        init_weights(train_df.sparkSession, model, settings.seed, label_means),
        [],
        None,
    )
    trainer = Trainer(model, settings, state.weights)
    examples_df = trainer.bind(train_df, row_key)
    eval_datasets = ({"": train_df} if training_metrics else {}) | (
        {} if validation is None else {VALIDATION_PREFIX: validation}
    )
    evaluator = (
        _Evaluator(model, row_key, metrics, eval_datasets)
        if eval_datasets
        else lambda *_: ({}, None)
    )
    if state.number >= settings.epochs:
        return replace(state, predictions=evaluator(state.weights)[1], model=model)

    with ExitStack() as cleanup:
        cleanup.callback(trainer.release)
        if eval_datasets:
            cleanup.callback(evaluator.release)
        for epoch_number in range(state.number + 1, settings.epochs + 1):
            start_time = time.monotonic()
            loss = trainer.run_epoch(examples_df, row_count, epoch_number)
            epoch_metrics = {
                "epoch": epoch_number,
                "loss": loss,
                "samples_per_second": row_count / (time.monotonic() - start_time),
            }
            weights = trainer.weights
            eval_metrics, predictions_df = evaluator(weights, trainer.whole_shards)
            state = EpochState(
                epoch_number,
                weights,
                [*state.history, epoch_metrics | eval_metrics],
                predictions_df,
                model,
            )
            log.info("finished an epoch: %s", state.values)
            stop_signals = [hook(state) for hook in hooks]
            if any(stop_signals):
                break
    return state


def estimate_epochs_to_converge(
    model: Model, df: DataFrame, row_key: str, settings: TrainingSettings
) -> int:
    """Return how many epochs, up to ``settings.epochs``, reduce the loss on a ``trial_share`` holdout split.

    Per-task losses are multiplied so that each task counts equally regardless of its scale.
    """
    train_df, holdout_df = split_by_hash(
        df, row_key, settings.seed, settings.trial_share
    )
    metric_prefixes = (
        [VALIDATION_PREFIX]
        if len(model.tasks) == 1
        else [f"{VALIDATION_PREFIX}{task.label}_" for task in model.tasks]
    )
    loss_names = [
        prefix + ("logloss" if task.kind == "binary" else "mse")
        for prefix, task in zip(metric_prefixes, model.tasks)
    ]
    best_losses = [inf]

    def has_converged(epoch: EpochState) -> bool:
        losses = [epoch.values[name] for name in loss_names]
        if None in losses or prod(losses) >= (1 - _MIN_IMPROVEMENT) * best_losses[-1]:
            return True
        best_losses.append(prod(losses))
        return False

    fit(
        model,
        train_df,
        row_key,
        replace(settings, trial_share=0.0),
        holdout_df,
        ["logloss", "mse"],
        hooks=[has_converged],
    )
    return max(1, len(best_losses) - 1)


def history_to_df(spark: SparkSession, history: Sequence[dict]) -> DataFrame:
    """Convert a training history to a DataFrame with columns ``epoch, name, value``."""
    rows = [
        (entry["epoch"], name, entry[name])
        for entry in history
        for name in entry
        if name != "epoch"
    ]
    return create_small_df(spark, rows, "epoch int, name string, value double")
