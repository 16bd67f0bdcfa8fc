"""Training hyperparameters and loss functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

from clicktable.features import validate_choice
from clicktable.functions.optimizers import Optimizer, optimizer
from clicktable.models.base import Task
from clicktable.models.layers import STATISTIC_SUFFIXES
from clicktable.models.tensor import Tensor
from clicktable.training.groups import WEIGHT_GROUPS, get_weight_group

# A loss function maps labels and predictions to one value per row.
Loss = Callable[[np.ndarray, Tensor], Tensor]


def _cross_entropy(y: np.ndarray, p: Tensor) -> Tensor:
    """Compute binary cross-entropy, allowing soft labels. The dtype's machine epsilon is added to avoid log(0)."""
    eps = float(np.finfo(p.value.dtype).eps)
    return -((p + eps).log() * y + (1.0 - p + eps).log() * (1 - y))


LOSSES: dict[str, Loss] = {
    "binary_crossentropy": _cross_entropy,
    "mse": lambda y, p: (p - y) ** 2,
    "mae": lambda y, p: abs(p - y),
}


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for a training run. None of them depends on the table or cluster size.

    trial_share: if set, ``epochs`` is only an upper bound. A trial run holds out this fraction of the training rows
        and finds the epoch after which the holdout loss stops improving; all rows are then fitted for that many epochs.
    batch_size: rows per worker per step.
    workers: maximum number of workers per merge. Each is filled to capacity before the next is used.
    sync_every: steps between merges of the worker updates. At 1, the workers' gradients are averaged
        and applied once, so all workers start every step from the same weights. Above 1, each worker
        updates a local replica and the replicas are averaged, which needs far fewer shuffles. A worker holds the
        rows for all these steps in memory at once.
    rate: the learning rate of a named optimizer; defaults to that optimizer's standard rate.
    loss: a name or function, or one per task; defaults to log loss or squared error, depending on the task kind.
    weight_decay: multiplied by the weight and added to the gradient of the mean loss.
    l1, l2: regularization penalties on embeddings and linear weights, added to a batch's summed loss.
    layer_l2: the L2 penalty on the network's other tensors, applied the same way.
    penalties: ``(l1, l2)`` for any of the ``WEIGHT_GROUPS``, overriding the three rates above.
    init_deviation: standard deviation of the normal distribution used to initialize new embeddings.

    Embeddings are decayed and updated lazily, only in the steps that use them. Penalties from skipped steps
    are applied at that point, so that rare ids are regularized as much as frequent ones.
    """

    epochs: int = 1
    batch_size: int = 256
    workers: int = 256
    sync_every: int = 32
    optimizer: str | Optimizer = "adam"
    rate: float | None = None
    loss: str | Loss | Sequence[str | Loss] | None = None
    weight_decay: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    layer_l2: float = 0.0
    penalties: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    init_deviation: float = 0.0001
    shuffle: bool = True
    seed: int = 1024
    trial_share: float = 0.0

    def __post_init__(self):
        for name in ("epochs", "batch_size", "workers", "sync_every"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for group in self.penalties:
            validate_choice("weight group", group, WEIGHT_GROUPS)
        self.rule()

    @property
    def rows_per_worker(self) -> int:
        return self.sync_every * self.batch_size

    @property
    def rows_per_merge(self) -> int:
        return self.workers * self.rows_per_worker

    @property
    def has_penalties(self) -> bool:
        return bool(self.l1 or self.l2 or self.layer_l2 or self.penalties)

    def penalty(self, name: str, is_embedded: bool = False) -> tuple[float, float]:
        """Return the L1 and L2 regularization rates for a tensor or embedding column."""
        if name.endswith(STATISTIC_SUFFIXES):
            return 0.0, 0.0
        default_rates = (
            (self.l1, self.l2)
            if is_embedded or name.endswith("dense")
            else (0.0, self.layer_l2)
        )
        return self.penalties.get(get_weight_group(name), default_rates)

    def rule(self) -> Optimizer:
        return optimizer(self.optimizer, self.rate)

    def losses(self, tasks: Sequence[Task]) -> list[Loss]:
        """Resolve the loss function for each task."""
        loss_specs = self.loss
        if loss_specs is None:
            loss_specs = [
                "binary_crossentropy" if task.kind == "binary" else "mse"
                for task in tasks
            ]
        elif isinstance(loss_specs, str) or callable(loss_specs):
            loss_specs = [loss_specs] * len(tasks)
        if len(loss_specs) != len(tasks):
            raise ValueError(
                f"{len(tasks)} tasks need one loss each, not {len(loss_specs)} losses"
            )
        for loss in loss_specs:
            if not callable(loss):
                validate_choice("loss", loss, LOSSES)
        return [loss if callable(loss) else LOSSES[loss] for loss in loss_specs]
