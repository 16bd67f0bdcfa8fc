"""Local training on one task's partition of the rows between two merges."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicktable.functions import sql
from clicktable.models.base import Model
from clicktable.models.blocks import (
    BLOCK_COLUMN,
    KEY_COLUMNS,
    Block,
    LocalEmbeddings,
    chunk_slices,
    matrix,
)
from clicktable.models.inputs import InputLayout
from clicktable.models.layers import STATISTIC_SUFFIXES, Layers
from clicktable.models.tensor import compute_gradients
from clicktable.models.weights import OPTIMIZER_STATE_COLUMN, list_array
from clicktable.training import merging
from clicktable.training.merging import (
    WorkerUpdate,
    KeyedAccumulator,
    extract_matrix,
    report,
)
from clicktable.training.settings import TrainingSettings

STEP_COL = "_step"

# With regularization enabled, this column holds the step through which each embedding has been penalized.
PENALIZED_TO_COL = "penalized_to"

# This column flags embeddings sent without their optimizer state. A worker may use each in only one step.
DEFERRED = "deferred"

_STATISTICS_UPDATE_RATE = 0.1

# Number of chunks of per-slot gradients to buffer before summing them by embedding.
_MAX_BUFFERED_CHUNKS = 16


def bind_examples(
    model: Model, rows: DataFrame, row_key: str, *extra_columns: str
) -> DataFrame:
    """Project ``rows`` to what a worker reads: model inputs, labels, the unique row key and ``extra_columns``."""
    label_exprs = (f"DOUBLE({sql.name(task.label)})" for task in model.tasks)
    labeled_df = rows.selectExpr(
        "*", f"{sql.name(row_key)} AS _key", f"{sql.array(label_exprs)} AS _labels"
    )
    return model.layout().bind(labeled_df, ["_key", "_labels", *extra_columns])


class FlatNetwork:
    """Converts between a network's weight matrices and a single flat parameter vector."""

    def __init__(self, layers: Mapping[str, np.ndarray], dtype: type = np.float32):
        self.dtype = dtype
        self._shapes = {name: array.shape for name, array in layers.items()}
        self._ends = np.cumsum(
            [array.size for array in layers.values()], dtype=np.int64
        )
        self._statistics = np.flatnonzero(
            self.join({name: name.endswith(STATISTIC_SUFFIXES) for name in layers})
        )

    def join(self, layers: Mapping[str, np.ndarray | float]) -> np.ndarray:
        segments = [
            np.broadcast_to(layers[name], shape).ravel()
            for name, shape in self._shapes.items()
        ]
        return np.concatenate([[], *segments], dtype=self.dtype)

    def split(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        segments = np.split(vector, self._ends)
        return {
            name: segment.reshape(shape)
            for (name, shape), segment in zip(self._shapes.items(), segments)
        }

    def penalty_rates(self, settings: TrainingSettings) -> list[np.ndarray]:
        """Return the L1 and L2 regularization coefficients for each parameter."""
        return [
            self.join(
                {name: settings.penalty(name)[penalty_index] for name in self._shapes}
            )
            for penalty_index in range(2)
        ]

    def step(
        self,
        network: np.ndarray,
        gradient: np.ndarray,
        state: Sequence,
        settings: TrainingSettings,
        step: int,
    ) -> tuple:
        """Apply one optimizer step and return the updated network and optimizer state.

        For running statistics, ``gradient`` holds the value observed in the batch.
        """
        updated_network, state = settings.rule().update(
            network, gradient + settings.weight_decay * network, state, step
        )
        stat_indices = self._statistics
        update_rate = max(_STATISTICS_UPDATE_RATE, 1 / step)
        updated_network[stat_indices] = network[stat_indices] + update_rate * (
            gradient[stat_indices] - network[stat_indices]
        )
        return updated_network, state


def embedding_penalty_rates(model: Model, settings: TrainingSettings) -> np.ndarray:
    """Return the L1 and L2 regularization coefficients for each element of a packed embedding."""
    layout = model.layout()
    rates = np.zeros((layout.width, 2))
    for column, positions in layout.columns.items():
        rates[positions] = settings.penalty(column, is_embedded=True)
    return rates.T


class _GradientAccumulator:
    """Sums a batch's gradients by embedding without keeping all per-slot gradients in memory."""

    def __init__(self, entries: LocalEmbeddings):
        self._entries, self._waiting = entries, []
        self._sums = self._is_used = None

    def add(self, indices: np.ndarray, slot_grads: np.ndarray) -> None:
        if len(self._waiting) == _MAX_BUFFERED_CHUNKS:
            self._fold()
        self._waiting.append((indices, slot_grads))

    def by_embedding(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the used embeddings and their summed gradients."""
        if self._sums is None:
            return self._sum_waiting()
        self._fold()
        return np.flatnonzero(self._is_used), self._sums[self._is_used]

    def _fold(self) -> None:
        if self._sums is None:
            self._sums, self._is_used = np.zeros_like(self._entries.values), np.zeros(
                len(self._entries.values), bool
            )
        used_indices, sums = self._sum_waiting()
        self._sums[used_indices] += sums
        self._is_used[used_indices] = True

    def _sum_waiting(self) -> tuple[np.ndarray, np.ndarray]:
        (indices, slot_grads), self._waiting = (
            map(np.concatenate, zip(*self._waiting)),
            [],
        )
        sort_order = np.argsort(indices, kind="stable")[
            : np.count_nonzero(indices != self._entries.blank)
        ]
        used_indices, group_starts = np.unique(indices[sort_order], return_index=True)
        return used_indices, np.add.reduceat(slot_grads[sort_order], group_starts)


class Worker:
    """Trains on one worker's rows using local copies of the network and the referenced embeddings."""

    def __init__(
        self,
        model: Model,
        settings: TrainingSettings,
        flat_network: FlatNetwork,
        rows: pa.Table,
        embeddings: pa.Table,
    ):
        self._model = model
        self._settings = settings
        self._flat = flat_network
        rows = rows.sort_by([("pos", "ascending"), ("_key", "ascending")])
        self._entries = LocalEmbeddings(model.layout(), embeddings, flat_network.dtype)
        self._block = Block(model.layout(), rows, self._entries)
        self._labels = matrix(rows["_labels"], len(model.tasks), flat_network.dtype)
        self._losses = settings.losses(model.tasks)
        self._number = rows[BLOCK_COLUMN][0].as_py()
        steps, starts = np.unique(rows[STEP_COL].to_numpy(), return_index=True)
        self._batches = list(
            zip(steps.tolist(), starts.tolist(), [*starts[1:].tolist(), rows.num_rows])
        )
        self._losses_of_batches: list[float] = []
        if settings.has_penalties:
            self._network_rates = flat_network.penalty_rates(settings)
            self._embedding_rates = embedding_penalty_rates(model, settings).astype(
                flat_network.dtype
            )
            self._penalized_to = (
                self._entries.others[PENALIZED_TO_COL].fill_null(-1).to_numpy().copy()
            )
            self._last_use = np.zeros(self._entries.blank + 1, np.int64)
            for step, start, stop in self._batches:
                self._last_use[self._block.index[start:stop]] = step

    def gradient_report(
        self, network: np.ndarray, summed_loss: bool = False
    ) -> WorkerUpdate:
        """Return the gradient of the summed loss for the worker's single batch, with the mean or summed loss."""
        ((step, start, stop),) = self._batches
        network_grad, used_indices, embedding_grads = self._gradient(
            network, step, start, stop
        )
        loss = self._losses_of_batches[0] * (stop - start if summed_loss else 1)
        return report(
            [network_grad],
            loss,
            self._entries.others.take(used_indices),
            embedding_grads,
        )

    def weight_report(
        self, network: np.ndarray, network_state: list[np.ndarray]
    ) -> WorkerUpdate:
        """Run one optimizer step per batch and return the resulting weights and optimizer state.

        For deferred embeddings, return the gradient instead, since no later local step reads the updated value.
        """
        settings = self._settings
        values = self._entries.values
        optimizer = self._settings.rule()
        keys = self._entries.others
        state = matrix(
            keys[OPTIMIZER_STATE_COLUMN],
            optimizer.state_size * values.shape[1],
            values.dtype,
        )
        is_deferred = (
            keys[DEFERRED].to_numpy()
            if DEFERRED in keys.column_names
            else np.zeros(len(keys), bool)
        )
        deferred_updates = []
        for step, start, stop in self._batches:
            network_grad, used_indices, embedding_grads = self._gradient(
                network, step, start, stop
            )
            batch_size = stop - start
            current_values = values[used_indices]
            deferred_mask = is_deferred[used_indices]
            network, network_state = self._flat.step(
                network, network_grad / batch_size, network_state, settings, step
            )
            gradient = (
                embedding_grads / batch_size + settings.weight_decay * current_values
            )
            if deferred_mask.any():
                deferred_updates.append(
                    (
                        used_indices[deferred_mask],
                        np.full(deferred_mask.sum(), step),
                        gradient[deferred_mask],
                    )
                )
                used_indices = used_indices[~deferred_mask]
                current_values = current_values[~deferred_mask]
                gradient = gradient[~deferred_mask]
            state_slots = (
                np.hsplit(state[used_indices], optimizer.state_size)
                if optimizer.state_size
                else []
            )
            values[used_indices], state_slots = optimizer.update(
                current_values, gradient, state_slots, step
            )
            state[used_indices] = np.hstack([current_values[:, :0], *state_slots])
        updated_indices = np.flatnonzero(~is_deferred)
        vectors = np.hstack([values[updated_indices], state[updated_indices]])
        update = report(
            [network, *network_state],
            np.mean(self._losses_of_batches),
            keys.take(updated_indices),
            vectors,
        )
        if not deferred_updates:
            return update
        used_indices, steps, gradient = map(np.concatenate, zip(*deferred_updates))
        deferred_keys = (
            keys.select(KEY_COLUMNS)
            .take(used_indices)
            .append_column(STEP_COL, pa.array(steps))
        )
        return update._replace(
            deferred=merging.append_matrix_column(deferred_keys, gradient)
        )

    def _gradient(
        self, network: np.ndarray, step: int, start: int, stop: int
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of a batch's summed loss with respect to the network and the used embeddings."""
        model = self._model
        block = self._block
        settings = self._settings
        rng = np.random.default_rng([settings.seed, step, self._number])
        layers = Layers(self._flat.split(network), noise=rng)
        total_loss = 0.0
        network_grad = np.zeros_like(network)
        accumulator = _GradientAccumulator(self._entries)
        for chunk in chunk_slices(start, stop):
            batch, embedded = block.batch(chunk, trainable=True)
            outputs = model.forward(layers, batch)
            per_task = zip(self._losses, self._labels[chunk].T, model.outputs)
            # Divide the extra loss by the batch size so that summing over rows counts it exactly once.
            extra_loss = model.extra_loss(outputs) / (stop - start)
            loss = (
                sum(loss_fn(y, outputs[name]) for loss_fn, y, name in per_task)
                + extra_loss
            )
            slot_grads, *tensor_grads = compute_gradients(
                loss, [embedded, *layers.tensors.values()]
            )
            for (name, accumulated_grad), gradient in zip(
                self._flat.split(network_grad).items(), tensor_grads
            ):
                accumulated_grad += (
                    layers.observed[name] * batch.size
                    if name in layers.observed
                    else gradient
                )
            accumulator.add(
                block.index[chunk].ravel(), slot_grads.reshape(-1, block.layout.width)
            )
            total_loss += float(loss.value.sum())

        used_indices, embedding_grads = accumulator.by_embedding()

        if settings.has_penalties:
            total_loss += add_penalty(network_grad, network, *self._network_rates)
            rates = (
                self._embedding_rates[:, None]
                * self._steps_to_penalize(used_indices, step)[:, None]
            )
            total_loss += add_penalty(
                embedding_grads, self._entries.values[used_indices], *rates
            )
        self._losses_of_batches.append(total_loss / (stop - start))
        return network_grad, used_indices, embedding_grads

    def _steps_to_penalize(self, used_indices: np.ndarray, step: int) -> np.ndarray:
        """Return how many steps of lazy regularization to apply to each embedding, and mark them as applied.

        This covers the steps since its previous use. Its last use on this worker also covers the rest of the round.
        """
        last_penalized = np.where(
            self._penalized_to[used_indices] < 0,
            step - 1,
            self._penalized_to[used_indices],
        )
        self._penalized_to[used_indices] = np.where(
            self._last_use[used_indices] == step, self._batches[-1][0], step
        )
        return self._penalized_to[used_indices] - last_penalized


@dataclass
class MergeAssignment:
    """Defines how workers train in a merge round of ``count`` rows and how their updates are aggregated.

    If ``step`` is set, training is synchronous: workers return gradients and the optimizer applies their mean.
    Otherwise, workers return their locally updated values and optimizer state. These are averaged over only the
    workers that used each id, so that updates to rare ids are not diluted.
    """

    model: Model
    settings: TrainingSettings
    flat: FlatNetwork
    count: int = 0
    step: int | None = None

    @cached_property
    def layout(self) -> InputLayout:
        return self.model.layout()

    def entries(self, embeddings: pa.Table | None) -> pa.Table:
        """Sort stored embeddings by key and concatenate their values and optimizer state into ``numbers``."""
        width = self.layout.width
        state_size = self.settings.rule().state_size
        keys = merging.union_distinct_keys([])
        vectors = np.zeros((0, width * (1 + state_size)), np.float32)
        penalized_to = pa.array([], pa.int64())
        if embeddings is not None:
            embeddings = merging.sort_by_key(embeddings)
            keys = embeddings.select(KEY_COLUMNS).cast(keys.schema)
            values = embeddings["values"]
            state = embeddings[OPTIMIZER_STATE_COLUMN]
            vectors = np.hstack(
                [
                    matrix(values, width, np.float32),
                    matrix(state, width * state_size, np.float32),
                ]
            )
            penalized_to = (
                embeddings[PENALIZED_TO_COL].fill_null(-1)
                if self.settings.has_penalties
                else None
            )
        entries = merging.append_matrix_column(keys, vectors)
        return (
            entries.append_column(PENALIZED_TO_COL, penalized_to)
            if self.settings.has_penalties
            else entries
        )

    def stored(self, entries: pa.Table) -> pa.Table:
        """Split ``numbers`` back into value and optimizer state columns. This is the inverse of ``entries``."""
        values, state = map(
            list_array, np.hsplit(extract_matrix(entries), [self.layout.width])
        )
        return (
            entries.drop_columns("numbers")
            .append_column("values", values)
            .append_column(OPTIMIZER_STATE_COLUMN, state)
        )

    def report(
        self,
        rows: pa.Table,
        entries: pa.Table,
        network: np.ndarray,
        state: list[np.ndarray],
    ) -> WorkerUpdate:
        """Compute one worker's update. ``entries`` must contain exactly the embeddings that ``rows`` reference."""
        worker = Worker(
            self.model, self.settings, self.flat, rows, self.stored(entries)
        )
        return (
            worker.gradient_report(network)
            if self.step
            else worker.weight_report(network, state)
        )

    def add_deferred(
        self,
        totals: KeyedAccumulator,
        deferred_grads: Sequence[pa.Table],
        entries: pa.Table,
    ) -> None:
        """Apply deferred steps exactly as the workers would have, and add the results to ``totals`` as their updates."""
        optimizer = self.settings.rule()
        current_vectors = extract_matrix(entries)[
            merging.find_key_indices(totals.keys, entries)
        ]
        key_indices = np.concatenate(
            [merging.find_key_indices(table, totals.keys) for table in deferred_grads]
        )
        steps = np.concatenate([table[STEP_COL].to_numpy() for table in deferred_grads])
        gradient = np.concatenate([extract_matrix(table) for table in deferred_grads])
        for step in np.unique(steps).tolist():
            step_indices = np.flatnonzero(steps == step)
            values, *state = map(
                np.ascontiguousarray,
                np.hsplit(
                    current_vectors[key_indices[step_indices]], 1 + optimizer.state_size
                ),
            )
            values, state = optimizer.update(
                values, gradient[step_indices], state, step
            )
            totals.add_repeated(
                key_indices[step_indices], np.hstack([values, *state], dtype=np.float32)
            )

    def merged(self, totals: KeyedAccumulator, entries: pa.Table | None) -> np.ndarray:
        """Return the new values and state for the keys in ``totals``. Only synchronous steps need the current ``entries``."""
        if not self.step:
            return totals.means()
        optimizer = self.settings.rule()
        current_vectors = extract_matrix(entries)[
            merging.find_key_indices(totals.keys, entries)
        ]
        values, *state = np.hsplit(
            current_vectors.astype(np.float64), 1 + optimizer.state_size
        )
        gradient = (totals.sums / self.count).astype(
            np.float32
        ) + self.settings.weight_decay * values
        values, state = optimizer.update(values, gradient, state, self.step)
        return np.hstack([values, *state], dtype=np.float32)


def add_penalty(
    gradient: np.ndarray, weights: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> float:
    """Add the L1 and L2 penalty gradients to ``gradient`` in place and return the total penalty."""
    gradient += l1 * np.sign(weights) + 2 * l2 * weights
    return float(np.sum(l1 * np.abs(weights) + l2 * weights * weights))
