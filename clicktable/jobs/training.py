"""Jobs that train any model on preprocessed data.

Each job saves its model to ``<out>/checkpoints``, then publishes and returns a version in ``<out>/results``
with the tables ``predictions`` (for the holdout rows) and ``history``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.jobs.saved_models import save_model
from clicktable.models.base import Model
from clicktable.models.scoring import score
from clicktable.models.weights import Weights
from clicktable.operators.splits import split_by_hash, split_tail
from clicktable.session import create_small_df
from clicktable.sources.storage import materialize
from clicktable.sources.versions import Version, VersionStore
from clicktable.training.descent import run_gradient_descent
from clicktable.training.fitting import EpochState, Hook, fit, history_to_df
from clicktable.training.hooks import (
    EarlyStopping,
    Monitor,
    SaveCheckpoints,
    restore_epoch,
)
from clicktable.training.settings import TrainingSettings

DEFAULT_SETTINGS = TrainingSettings(l2=0.00001)
EARLY_STOPPING_SETTINGS = TrainingSettings(
    epochs=10, batch_size=256, rate=0.001, l2=0.00001
)
FINE_TUNE_SETTINGS = TrainingSettings(
    epochs=5,
    batch_size=256,
    optimizer="sgd",
    rate=0.01,
    penalties={
        "linear": (0.1, 1.0),
        "embedding": (0.0, 2.0),
        "cross": (0.0, 4.0),
        "network": (0.2, 0.5),
    },
)

_MAX_CHECKPOINTS = 3


def checkpoints(
    spark: SparkSession, out: str, keep: int | None = _MAX_CHECKPOINTS
) -> VersionStore:
    """Return the checkpoint store for a training job's output folder."""
    return VersionStore(spark, f"{out}/checkpoints", keep)


def publish_results(
    predictions: DataFrame, last_epoch: EpochState, out: str
) -> Version:
    """Publish the predictions and training history, with the last epoch's metrics as version metadata."""
    spark = predictions.sparkSession
    tables = {
        "predictions": predictions,
        "history": history_to_df(spark, last_epoch.history),
    }
    return VersionStore(spark, f"{out}/results").save(tables, **last_epoch.values)


def train_with_holdout(
    model: Model,
    rows: DataFrame,
    row_key: str,
    out: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    hooks: Sequence[Hook] = (),
    metrics: Sequence[str] = (),
) -> Version:
    """Train a model on 80% of the preprocessed rows, save it, and score the 20% holdout set.

    ``metrics`` are recorded on the holdout set for each task after every epoch.
    """
    train_df, test_df = split_by_hash(rows, row_key)
    last_epoch = fit(
        model,
        train_df,
        row_key,
        settings,
        test_df if metrics else None,
        metrics,
        hooks=hooks,
    )
    SaveCheckpoints(checkpoints(rows.sparkSession, out))(last_epoch)
    predictions = score(
        test_df,
        row_key,
        model,
        last_epoch.weights,
        [task.label for task in model.tasks],
    )
    return publish_results(predictions, last_epoch, out)


def fit_with_early_stopping(
    model: Model,
    rows: DataFrame,
    row_key: str,
    out: str,
    settings: TrainingSettings = EARLY_STOPPING_SETTINGS,
    metrics: Sequence[str] = ("logloss", "auc"),
    early_stopping: EarlyStopping = EarlyStopping(Monitor("val_logloss")),
    validation_fraction: float = 0.25,
    hooks: Sequence[Hook] = (),
    resume_after: int | None = None,
) -> Version:
    """Train with early stopping, saving a checkpoint whenever the monitored metric improves.

    The last rows in key order form the validation set. ``predictions`` contains those rows for every completed
    ``epoch``, with the best epoch flagged ``is_best``. ``resume_after`` resumes from that epoch's checkpoint
    and reads earlier predictions from ``<out>/epochs``.
    """
    split_df = materialize(split_tail(rows, row_key, validation_fraction).drop("pos"))
    train_df = split_df.filter("split = 'train'")
    validation_df = split_df.filter("split = 'validation'")
    checkpoint_store = checkpoints(rows.sparkSession, out, keep=None)
    prediction_store = VersionStore(rows.sparkSession, f"{out}/epochs")

    def save_predictions(epoch: EpochState) -> None:
        predictions = epoch.predictions.select(F.lit(epoch.number).alias("epoch"), "*")
        prediction_store.save({"predictions": predictions}, epoch=epoch.number)

    last_epoch = fit(
        model,
        train_df,
        row_key,
        settings,
        validation_df,
        metrics,
        training_metrics=True,
        hooks=[
            save_predictions,
            SaveCheckpoints(checkpoint_store, only_best=early_stopping.monitor),
            early_stopping,
            *hooks,
        ],
        resume=(
            None
            if resume_after is None
            else restore_epoch(checkpoint_store, resume_after)
        ),
    )
    epoch_dfs = (
        prediction_store.latest(epoch=entry["epoch"]).read("predictions")
        for entry in last_epoch.history
    )
    predictions = reduce(DataFrame.union, epoch_dfs)
    is_best = F.col("epoch") == early_stopping.monitor.best_epoch(last_epoch.history)
    return publish_results(predictions.withColumn("is_best", is_best), last_epoch, out)


def fine_tune_with_regularization(
    model: Model,
    rows: DataFrame,
    row_key: str,
    initial_weights: Weights,
    out: str,
    settings: TrainingSettings = FINE_TUNE_SETTINGS,
) -> Version:
    """Fine-tune weights using full-batch gradient descent with per-group regularization, and save the model.

    There is no holdout set, so the results contain only ``history``: each weight group's norms and penalty per epoch.
    """
    spark, history = rows.sparkSession, []
    for state in run_gradient_descent(model, rows, row_key, initial_weights, settings):
        history += [
            (state.epoch, group, *stats, state.loss, state.objective)
            for group, stats in state.groups.items()
        ]
    save_model(f"{out}/checkpoints", model, state.weights, epoch=state.epoch)
    metrics_schema = ", ".join(
        f"{name} double"
        for name in ("abs_sum", "square_sum", "penalty", "loss", "objective")
    )
    history_df = create_small_df(
        spark, history, f"epoch int, weight_group string, {metrics_schema}"
    )
    return VersionStore(spark, f"{out}/results").save(
        {"history": history_df}, epoch=state.epoch, objective=state.objective
    )
