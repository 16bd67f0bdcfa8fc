"""Epoch hooks for early stopping and checkpoints."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from clicktable.features import validate_choice
from clicktable.models.description import serialize
from clicktable.models.weights import load_weights, save_weights
from clicktable.sources.versions import VersionStore
from clicktable.training.fitting import EpochState


@dataclass(frozen=True)
class Monitor:
    """The metric used to compare epochs. An improvement must exceed ``margin``.

    Unless ``maximize`` is set, AUC and accuracy are maximized and all other metrics are minimized.
    """

    name: str = "val_logloss"
    maximize: bool | None = None
    margin: float = 0.0

    def best_epoch(self, history: Sequence[dict]) -> int:
        """Return the last epoch that improved on the previous best, skipping epochs where the metric is None."""
        validate_choice("monitored value", self.name, history[0])
        maximize = (
            self.name.endswith(("auc", "acc", "accuracy"))
            if self.maximize is None
            else self.maximize
        )
        best_epoch = history[0]["epoch"]
        best_cost = float("inf")
        for entry in history:
            if entry[self.name] is not None:
                cost = -entry[self.name] if maximize else entry[self.name]
                if cost < best_cost - self.margin:
                    best_epoch, best_cost = entry["epoch"], cost
        return best_epoch


@dataclass(frozen=True)
class EarlyStopping:
    """Stops training after more than ``patience`` consecutive epochs without improvement."""

    monitor: Monitor = Monitor()
    patience: int = 0

    def __call__(self, epoch: EpochState) -> bool:
        return epoch.number - self.monitor.best_epoch(epoch.history) > self.patience


@dataclass(frozen=True)
class SaveCheckpoints:
    """Publishes the model, its optimizer state and the history after ``every`` so many epochs.

    With ``only_best``, an epoch is saved only if it improves that value. ``details`` are recorded with each.
    """

    store: VersionStore
    only_best: Monitor | None = None
    every: int = 1
    details: dict = field(default_factory=dict)

    def __call__(self, epoch: EpochState) -> None:
        eligible_entries = [
            entry for entry in epoch.history if entry["epoch"] % self.every == 0
        ]
        if epoch.values in eligible_entries and (
            self.only_best is None
            or self.only_best.best_epoch(eligible_entries) == epoch.number
        ):
            details = {
                "model": serialize(epoch.model),
                "epoch": epoch.number,
                "history": epoch.history,
            }
            save_weights(self.store, epoch.weights, **details, **self.details)


def restore_epoch(
    store: VersionStore, epoch_number: int | None = None
) -> EpochState | None:
    """Load the given epoch's checkpoint. By default, load the latest one, or return None if the store is empty."""
    version = (
        store.latest() if epoch_number is None else store.latest(epoch=epoch_number)
    )
    if version is None:
        if epoch_number is not None:
            raise ValueError(
                f"{store.folder} holds no checkpoint of epoch {epoch_number}"
            )
        return None
    return EpochState(
        version.details["epoch"],
        load_weights(version),
        version.details["history"],
        None,
    )
