"""Data-parallel training over a table of rows, one pass at a time.

Rows are assigned to merge rounds, steps and workers. In each round, a worker receives its rows and only the
embeddings they reference, and the workers' updates are aggregated by id. Each chunk of consecutive rounds looks up
its embeddings once and writes back those that changed. In between, large rounds keep them in shards (``teams``) and
small rounds in a ``working_set``. If an epoch fits in one chunk, the next epoch reuses its shards, as the ids are
the same.

The worker count is a setting independent of the core count, so a run produces the same model on any cluster.
A round with too few rows leaves workers idle rather than giving each of them fewer steps.
"""

from collections.abc import Iterator
from dataclasses import replace
from math import ceil, isfinite
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.functions.seeded import random_long
from clicktable.models.base import Model
from clicktable.models.blocks import BLOCK_COLUMN, KEY_COLUMNS, fill_null_arrays
from clicktable.models.weights import (
    OPTIMIZER_STATE_COLUMN,
    Weights,
    infer_output_shapes,
)
from clicktable.operators.ordering import add_row_positions, add_shuffled_positions
from clicktable.session import get_broadcast_limit, get_parallelism, get_rows_per_block
from clicktable.sources.changes import UpsertTable, get_latest_records
from clicktable.sources.storage import (
    Location,
    delete_checkpoint,
    materialize,
    with_shuffle_cleanup,
    new_scratch_path,
    drop_size_estimates,
)
from clicktable.training import merging, teams
from clicktable.training.packets import ADDRESS_COL, pack_rows
from clicktable.training.settings import TrainingSettings
from clicktable.training.worker import (
    PENALIZED_TO_COL,
    STEP_COL,
    MergeAssignment,
    FlatNetwork,
    bind_examples,
)
from clicktable.training.working_set import WorkingSet

# Approximate maximum size of the embeddings in one shard.
_SHARD_BYTES = 32 << 20


class MergeStats(NamedTuple):
    """Step range, row count and mean batch loss of one merge round."""

    steps: range
    rows: int
    loss: float


def mean_loss(merge_stats: list[MergeStats]) -> float | None:
    """Return the mean batch loss over all steps in ``merge_stats``."""
    total_steps = sum(len(stats.steps) for stats in merge_stats)
    return (
        sum(stats.loss * len(stats.steps) for stats in merge_stats) / total_steps
        if total_steps
        else None
    )


class Trainer:
    """Holds a model's weights and optimizer state, and advances them over rows."""

    def __init__(self, model: Model, settings: TrainingSettings, weights: Weights):
        infer_output_shapes(model, weights.layers)
        settings.losses(model.tasks)
        self.model = model
        self.settings = settings
        self.steps = weights.steps
        self._spark = weights.embeddings.sparkSession
        self._layout = model.layout()
        self._rule = settings.rule()
        self._rows_per_worker = settings.rows_per_worker
        self._rows_per_merge = settings.rows_per_merge

        self._flat = FlatNetwork(weights.layers)
        self._network = self._flat.join(weights.layers)
        self._network_state = self._restored_state(weights)
        # State columns stored alongside each embedding's values. They are restored only when resuming a fit.
        self._carried = {OPTIMIZER_STATE_COLUMN: "ARRAY<FLOAT>"} | (
            {PENALIZED_TO_COL: "BIGINT"} if settings.has_penalties else {}
        )
        saved_columns = weights.embeddings.columns if weights.steps else []
        state_exprs = (
            F.expr(name if name in saved_columns else "NULL").cast(data_type)
            for name, data_type in self._carried.items()
        )
        packed_df = self._layout.pack(
            weights.embeddings.withColumns(dict(zip(self._carried, state_exprs))),
            *self._carried,
        )
        self._table = UpsertTable(
            packed_df.withColumn("values", F.col("values").cast("array<float>")),
            KEY_COLUMNS,
        )
        self._assignment = MergeAssignment(model, settings, self._flat)
        self._held: WorkingSet | None = None
        self._shards: teams.EmbeddingShards | None = None
        self._epochs_use_all = False

    def _restored_state(self, weights: Weights) -> list[np.ndarray]:
        state_size = self._rule.state_size
        if not weights.steps:
            return [np.zeros_like(self._network)] * state_size
        if any(
            np.size(weights.layer_state.get(name, ())) != state_size * w.size
            for name, w in weights.layers.items()
        ):
            raise ValueError(
                "the saved optimizer state does not fit the chosen optimizer"
            )
        return [
            self._flat.join(
                {
                    name: np.hsplit(state, state_size)[slot]
                    for name, state in weights.layer_state.items()
                }
            )
            for slot in range(state_size)
        ]

    @property
    def table(self) -> UpsertTable:
        """The current embeddings in packed form."""
        self._store_held_changes()
        return self._table

    def _store_held_changes(self) -> None:
        if (
            self._held is not None
            and (changed_entries := self._held.take_changes()).num_rows
        ):
            self._store(
                self._spark.createDataFrame(self._assignment.stored(changed_entries))
            )
        if (
            self._shards is not None
            and (changes_df := self._shards.take_changes()) is not None
        ):
            self._store(changes_df)

    def _store(self, changes_df: DataFrame) -> None:
        checkpoint = materialize(
            changes_df.select(*KEY_COLUMNS, "values", *self._carried)
        )
        self._table.update(drop_size_estimates(checkpoint), checkpoint)

    @property
    def weights(self) -> Weights:
        """The current weights with their optimizer state."""
        layers = self._flat.split(self._network)
        slots = [self._flat.split(state) for state in self._network_state]
        state = {
            name: np.hstack([array[:, :0], *(slot[name] for slot in slots)])
            for name, array in layers.items()
        }
        return Weights(
            self._layout.unpack(self.table.rows(), *self._carried),
            layers,
            state,
            self.steps,
        )

    @property
    def whole_shards(self) -> teams.EmbeddingShards | None:
        """The shards retained from the last epoch if they contain every embedding, otherwise ``None``."""
        return self._shards if self._epochs_use_all else None

    def weights_for(self, rows: DataFrame) -> Weights:
        """Return the weights needed to score ``rows``, without shuffling the other embeddings."""
        embeddings = self._layout.unpack(self._used_by(self._layout.bind(rows, [])))
        return Weights(embeddings, self._flat.split(self._network), steps=self.steps)

    def changed_embeddings(self) -> DataFrame:
        """Return the embeddings changed since training started or since ``table`` was last compacted."""
        return self._layout.unpack(self.table.changed_rows(), *self._carried)

    def bind(self, rows: DataFrame, row_key: str, *keep: str) -> DataFrame:
        """Project ``rows`` to the model's inputs and labels, the unique row key and the ``keep`` columns."""
        return bind_examples(self.model, rows, row_key, *keep)

    def order(self, examples_df: DataFrame, count: int, epoch: int) -> DataFrame:
        """Assign each of the ``count`` bound examples its position (``pos``) in the epoch."""
        if not self.settings.shuffle:
            return add_row_positions(examples_df, ["_key"])
        if self.settings.sync_every == 1:
            return add_shuffled_positions(
                examples_df, "_key", self.settings.seed, epoch
            ).drop("n_rows")
        # Workers that take local steps do not need exactly equal batch sizes, so hash the key to avoid ranking.
        return examples_df.withColumn(
            "pos",
            F.pmod(
                random_long("_key", self.settings.seed, epoch), F.lit(max(1, count))
            ),
        )

    def step_of_position(self, count: int) -> Column:
        """Return an expression that maps ``pos`` to its training step in the next pass over ``count`` rows."""
        first_step = f"{self.steps + 1} + pos DIV {self._rows_per_merge} * {self.settings.sync_every}"
        rows_per_step = (
            f"{self._workers_at_position(count)} * {self.settings.batch_size}L"
        )
        return F.expr(
            f"{first_step} + pos % {self._rows_per_merge} DIV ({rows_per_step})"
        )

    def _workers_at_position(self, count: int) -> str:
        remainder = count % self._rows_per_merge
        return f"IF(pos < {count - remainder}, {self.settings.workers}, {self._workers_for(remainder)})"

    def _workers_for(self, rows: int) -> int:
        return max(1, ceil(rows / self._rows_per_worker))

    def run_epoch(self, examples_df: DataFrame, count: int, epoch: int) -> float | None:
        """Train for one epoch and return the mean batch loss.

        Every epoch must use the same ``count`` bound examples. Call ``release`` after the last epoch.
        """
        merge_stats = list(
            self.run(self.order(examples_df, count, epoch), count, keep_shards=True)
        )
        self._epochs_use_all = self.table.compact(
            discard_runs=True, is_replaced=self._epochs_use_all
        )
        return mean_loss(merge_stats)

    def release(self) -> None:
        """Release the embedding shards, if any."""
        if self._shards is not None:
            self._shards.discard()
            self._shards = None

    def run(
        self, ordered_df: DataFrame, count: int, keep_shards: bool = False
    ) -> Iterator[MergeStats]:
        """Train once on every bound example in ``pos`` order, yielding statistics after each merge round.

        ``pos`` must be less than ``count``. Set ``keep_shards`` only if all passes until ``release`` use the same rows.
        """
        worker_id = F.expr(f"INT(pos % {self._workers_at_position(count)})")
        assigned_df = ordered_df.withColumns(
            {STEP_COL: self.step_of_position(count), BLOCK_COLUMN: worker_id}
        )
        rows_per_block = get_rows_per_block(self._spark)
        rows_per_merge = self._rows_per_merge
        max_merge_rows = min(count, rows_per_merge)
        update_bytes = (
            self._workers_for(max_merge_rows)
            * self._reported_vectors
            * self._network.nbytes
        )
        if max_merge_rows <= rows_per_block and update_bytes <= get_broadcast_limit(
            self._spark
        ):
            for chunk_range, rows in _materialize_chunks(
                assigned_df,
                range(count),
                rows_per_merge * max(1, rows_per_block // rows_per_merge),
            ):
                yield from self._run_small_merges(rows, chunk_range)
            return
        # A chunk gives each worker about one block of rows. Its merge rounds share a single lookup in the full table.
        rows_per_chunk = rows_per_merge * max(
            1, rows_per_block // self._rows_per_worker
        )
        for chunk_range, rows in _materialize_chunks(
            assigned_df, range(count), rows_per_chunk
        ):
            yield from self._run_large_merges(rows, chunk_range)
            if not keep_shards or len(chunk_range) < count:
                self.release()

    @property
    def _reported_vectors(self) -> int:
        return 1 if self.settings.sync_every == 1 else 1 + self._rule.state_size

    def _used_by(self, examples_df: DataFrame) -> DataFrame:
        """Checkpoint the embeddings referenced by ``examples_df``. The result may include a few others."""
        return drop_size_estimates(
            materialize(
                with_shuffle_cleanup(
                    self.table.rows_among(self._layout.keys(examples_df))
                )
            )
        )

    def _look_up(self, keys: DataFrame, num_shards: int) -> DataFrame:
        """Return a superset of the embeddings for ``keys``, partitioned by shard, initializing any new ones."""
        column_types = {"values": "ARRAY<FLOAT>"} | self._carried
        placeholders_df = keys.select(
            *KEY_COLUMNS,
            *(
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in column_types.items()
            ),
        )
        existing_layers = self.table.layers_among(keys)
        layers = [
            df.withColumn(ADDRESS_COL, teams.shard_id_expr(num_shards))
            for df in (placeholders_df, *existing_layers)
        ]
        values = F.coalesce(
            "values",
            merging.initial_embedding_values(self.settings, self._layout.width),
        )
        return fill_null_arrays(
            get_latest_records(
                layers, [ADDRESS_COL, *KEY_COLUMNS], num_shards
            ).withColumn("values", values)
        )

    def _next_merge(self, count: int) -> tuple[range, MergeAssignment, tuple]:
        """Return the step range, worker assignment and initial network for a merge round of ``count`` rows."""
        rows_per_step = self._workers_for(count) * self.settings.batch_size
        steps = range(self.steps + 1, self.steps + 1 + ceil(count / rows_per_step))
        step = steps[0] if self.settings.sync_every == 1 else None
        network = (self._network, [] if step else self._network_state)
        return steps, replace(self._assignment, count=count, step=step), network

    def _run_small_merges(
        self, rows: DataFrame, chunk_range: range
    ) -> Iterator[MergeStats]:
        """Train on at most one block of rows using a working set, with one embedding lookup and one write-back."""
        rows_per_merge = self._rows_per_merge
        num_workers = self._workers_for(min(len(chunk_range), rows_per_merge))
        merge_offsets = range(0, len(chunk_range), rows_per_merge)
        rows = rows.withColumn(
            ADDRESS_COL,
            F.expr(
                f"INT((pos - {chunk_range.start}) DIV {rows_per_merge} * {num_workers} + {BLOCK_COLUMN})"
            ),
        )
        keys = with_shuffle_cleanup(self._layout.keys(rows, ADDRESS_COL)).toArrow()
        num_addresses = num_workers * len(merge_offsets)
        distinct_keys_df = self._spark.createDataFrame(
            merging.union_distinct_keys([keys])
        )
        embeddings_df = with_shuffle_cleanup(
            self._look_up(
                distinct_keys_df, min(num_addresses, get_parallelism(self._spark))
            )
        )
        self._held = WorkingSet(
            rows, num_addresses, keys, self._assignment.entries(embeddings_df.toArrow())
        )
        for merge_index, offset in enumerate(merge_offsets):
            steps, assignment, network = self._next_merge(
                min(rows_per_merge, len(chunk_range) - offset)
            )
            mean_update = self._held.merge(
                range(merge_index * num_workers, (merge_index + 1) * num_workers),
                assignment,
                network,
                steps[-1],
            )
            self.steps = steps[-1]
            if mean_update is not None:
                yield MergeStats(
                    steps,
                    assignment.count,
                    self._update_network(
                        mean_update, assignment.step, assignment.count
                    ),
                )
        self._store_held_changes()
        self._held = None

    def _teams_for(self, count: int) -> int:
        """Return a team count that loads all cores evenly and limits each team to about one block of rows."""
        num_cores = get_parallelism(self._spark)
        return min(
            self._workers_for(count),
            num_cores
            * max(1, ceil(count / (num_cores * get_rows_per_block(self._spark)))),
        )

    def _shards_for(self, rows: DataFrame, tasks: int) -> teams.EmbeddingShards:
        """Load the embeddings referenced by ``rows`` into at least ``tasks`` shards of bounded size."""
        keys = materialize(with_shuffle_cleanup(self._layout.keys(rows)))
        entry_bytes = 28 + 4 * self._layout.width * (1 + self._rule.state_size)
        num_shards = tasks * max(
            1, ceil(keys.count() * entry_bytes / (tasks * _SHARD_BYTES))
        )
        shards = teams.EmbeddingShards(
            self._look_up(keys, num_shards), num_shards, self._assignment
        )
        delete_checkpoint(keys)
        return shards

    def _run_large_merges(
        self, rows: DataFrame, chunk_range: range
    ) -> Iterator[MergeStats]:
        """Train on a chunk of rows using shards, with one embedding lookup and one write-back."""
        rows_per_merge = self._rows_per_merge
        remainder = len(chunk_range) % self._rows_per_merge
        teams_per_merge = self._teams_for(rows_per_merge)
        remainder_teams = self._teams_for(remainder)
        max_teams = max(teams_per_merge, remainder_teams)
        team_expr = f"{BLOCK_COLUMN} % IF(pos < {chunk_range.stop - remainder}, {teams_per_merge}, {remainder_teams})"
        address = F.expr(
            f"INT((pos - {chunk_range.start}) DIV {rows_per_merge} * {max_teams} + {team_expr})"
        )
        first_position = F.expr(
            f"{chunk_range.start} + {ADDRESS_COL} DIV {max_teams} * {rows_per_merge}"
        )
        packed_df = pack_rows(rows.withColumn(ADDRESS_COL, address))
        packed_df = packed_df.withColumns(
            {"pos": first_position, ADDRESS_COL: F.col(ADDRESS_COL) % max_teams}
        )
        self._shards = self._shards or self._shards_for(
            rows, self._teams_for(min(len(chunk_range), rows_per_merge))
        )
        for merge_range, merge_df in _materialize_chunks(
            packed_df, chunk_range, rows_per_merge, rebalance=False
        ):
            steps, assignment, network = self._next_merge(len(merge_range))
            mean_update = self._shards.merge(
                merge_df,
                (
                    teams_per_merge
                    if len(merge_range) == rows_per_merge
                    else remainder_teams
                ),
                assignment,
                network,
                steps[-1],
            )
            self.steps = steps[-1]
            if mean_update is not None:
                yield MergeStats(
                    steps,
                    len(merge_range),
                    self._update_network(
                        mean_update, assignment.step, len(merge_range)
                    ),
                )
        self._store_held_changes()

    def _update_network(
        self, mean_update: np.ndarray, step: int | None, count: int
    ) -> float:
        """Apply the gradients from ``count`` rows if ``step`` is set, else use the averaged weights. Return the loss."""
        (mean, *state), loss = merging.unpack_network(
            mean_update, len(self._network), self._reported_vectors
        )
        if not isfinite(loss):
            raise FloatingPointError(
                f"the loss is no longer finite at step {self.steps}; lower the rate"
            )
        if step:
            gradient = mean * (self._workers_for(count) / count)
            self._network, state = self._flat.step(
                self._network, gradient, self._network_state, self.settings, step
            )
        else:
            self._network = mean
        self._network_state = state
        return loss


def _materialize_chunks(
    rows: DataFrame, positions: range, size: int, rebalance: bool = True
) -> Iterator[tuple[range, DataFrame]]:
    """Split the rows at ``positions`` into chunks of ``size``, staged so that each can be read independently."""
    if len(positions) <= size:
        if positions:
            yield positions, rows
        return
    spark = rows.sparkSession
    staging_dir = Location(spark, new_scratch_path(spark, "epoch"))
    chunked_df = rows.withColumn(
        "part", F.expr(f"(pos - {positions.start}) DIV {size}")
    )
    (
        chunked_df.hint("rebalance", "part") if rebalance else chunked_df
    ).write.partitionBy("part").parquet(str(staging_dir))
    for chunk_index, offset in enumerate(range(0, len(positions), size)):
        partition_dir = staging_dir / f"part={chunk_index}"
        chunk_df = (
            spark.read.schema(rows.schema).parquet(str(partition_dir))
            if partition_dir.exists()
            else rows.limit(0)
        )
        yield positions[offset : offset + size], chunk_df
    staging_dir.discard()
