"""Driver-side cache of the embeddings for one block of rows, reused across small merge rounds.

Merge rounds run sequentially, so when each has few rows, the number of rounds dominates the runtime. Here each round
runs as a single Spark stage: its embeddings are broadcast with the network, and the worker updates are collected.
The rows stay on the executors, and the cache does not grow with the dataset or the embedding table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from clicktable.models.blocks import KEY_COLUMNS
from clicktable.training.merging import (
    WorkerUpdate,
    KeyedAccumulator,
    union_distinct_keys,
    sort_by_key,
    extract_matrix,
    find_key_indices,
    append_matrix_column,
)
from clicktable.training.packets import (
    ADDRESS_COL,
    pack_rows,
    partition_table,
    unpack,
    worker_errors,
)
from clicktable.training.worker import PENALIZED_TO_COL, MergeAssignment


class WorkingSet:
    """Caches embeddings on the driver and updates them after each merge round.

    ``rows`` and the ``keys`` they reference need an ``_address`` below ``num_addresses``, one per round and worker.
    """

    def __init__(
        self, rows: DataFrame, num_addresses: int, keys: pa.Table, entries: pa.Table
    ):
        self._packets = pack_rows(rows).repartitionById(num_addresses, ADDRESS_COL).rdd
        keys_by_address = partition_table(keys, keys[ADDRESS_COL].to_numpy())
        self._needed = {
            address: find_key_indices(sort_by_key(worker_keys), entries)
            for address, worker_keys in keys_by_address
        }
        self._keys = entries.select(KEY_COLUMNS)
        self._numbers = extract_matrix(entries).copy()
        self._penalized = (
            entries[PENALIZED_TO_COL].to_numpy().copy()
            if PENALIZED_TO_COL in entries.column_names
            else None
        )
        self._changed = np.zeros(entries.num_rows, bool)

    def _entries(self, rows: np.ndarray) -> pa.Table:
        entries = append_matrix_column(self._keys.take(rows), self._numbers[rows])
        return (
            entries
            if self._penalized is None
            else entries.append_column(
                PENALIZED_TO_COL, pa.array(self._penalized[rows])
            )
        )

    def merge(
        self,
        addresses: range,
        assignment: MergeAssignment,
        network: tuple,
        last_step: int,
    ) -> np.ndarray | None:
        """Run one worker per address, update the cached embeddings, and return the mean network update."""
        if not self._packets.getNumPartitions():
            return None
        entries_by_address = {
            address: self._entries(self._needed.get(address, np.arange(0)))
            for address in addresses
        }
        sc = self._packets.context
        weights_broadcast = sc.broadcast((entries_by_address, network))

        def train_partition(partition: Iterator[Row]) -> Iterator[WorkerUpdate]:
            if packets := list(partition):
                rows, (entries, initial_network) = (
                    pa.concat_tables(unpack(packet.content for packet in packets)),
                    weights_broadcast.value,
                )
                yield assignment.report(
                    rows, entries[packets[0][ADDRESS_COL]], *initial_network
                )

        try:
            with worker_errors():
                updates = sc.runJob(self._packets, train_partition, addresses)
        finally:
            weights_broadcast.destroy()
        if not updates:
            return None
        embedding_totals = KeyedAccumulator(
            union_distinct_keys([update.keys for update in updates])
        )
        network_update = np.zeros(len(updates[0].network))
        for update in updates:
            embedding_totals.add(update.keys, update.numbers)
            network_update += update.network
        used_indices = find_key_indices(embedding_totals.keys, self._keys)
        self._numbers[used_indices], self._changed[used_indices] = (
            assignment.merged(embedding_totals, self._entries(used_indices)),
            True,
        )
        if self._penalized is not None:
            self._penalized[used_indices] = last_step
        network_update /= len(updates)
        return network_update.astype(np.float32)

    def take_changes(self) -> pa.Table:
        """Return the entries changed since the last call and reset change tracking."""
        changed_entries = self._entries(np.flatnonzero(self._changed))
        self._changed[:] = False
        return changed_entries
