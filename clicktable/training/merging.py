"""Worker updates and their aggregation.

An update has a row of ``numbers`` for each embedding that the worker used. The network goes through the same shuffle,
split into chunks under a reserved table ID, so that no single process has to aggregate all workers' networks.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktable.functions.seeded import random_normal_array
from clicktable.models.blocks import BLOCK_COLUMN, KEY_COLUMNS
from clicktable.models.inputs import InputLayout
from clicktable.models.weights import list_array
from clicktable.training.settings import TrainingSettings

NETWORK_TABLE_ID = -1

_NETWORK_CHUNK_SIZE = 4096
_KEY_SCHEMA = pa.schema({"table": pa.int32(), "code": pa.int64()})


class WorkerUpdate(NamedTuple):
    """A worker's output. ``network`` concatenates the network vectors and the loss; ``numbers`` has one row per key.

    ``deferred`` holds the key, step and gradient of each embedding whose update the worker did not apply locally.
    """

    network: np.ndarray
    keys: pa.Table
    numbers: np.ndarray
    deferred: pa.Table | None = None

    def rows(self) -> pa.Table:
        """Return the network chunks and embedding rows as one table of ``table, code, numbers``."""
        parts = (split_network_chunks(self.network), (self.keys, self.numbers))
        columns = (
            [keys["table"], keys["code"], list_array(values)] for keys, values in parts
        )
        return pa.concat_tables(
            pa.table(part, [*KEY_COLUMNS, "numbers"]) for part in columns
        )


def worker_update_schema(element_type: str) -> str:
    return f"table int, code bigint, numbers array<{element_type}>"


def report(
    network_vectors: Sequence[np.ndarray],
    loss: float,
    keys: pa.Table,
    values: np.ndarray,
) -> WorkerUpdate:
    return WorkerUpdate(
        np.concatenate([*network_vectors, [loss]], dtype=values.dtype),
        keys.select(KEY_COLUMNS),
        values,
    )


def split_network_chunks(packed_network: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """Split an update's network into zero-padded, fixed-size chunks and return their keys and values."""
    chunks = np.pad(
        packed_network, (0, -len(packed_network) % _NETWORK_CHUNK_SIZE)
    ).reshape(-1, _NETWORK_CHUNK_SIZE)
    return (
        pa.table(
            [np.full(len(chunks), NETWORK_TABLE_ID), np.arange(len(chunks))],
            schema=_KEY_SCHEMA,
        ),
        chunks,
    )


def concat_network_chunks(chunks: pa.Table) -> np.ndarray:
    return pc.list_flatten(chunks.sort_by("code")["numbers"]).to_numpy()


def unpack_network(
    packed_network: np.ndarray, vector_size: int, num_vectors: int
) -> tuple[list[np.ndarray], float]:
    """Extract ``num_vectors`` network vectors of length ``vector_size``, and the loss, from merged updates."""
    return list(
        packed_network[: vector_size * num_vectors].reshape(num_vectors, vector_size)
    ), float(packed_network[vector_size * num_vectors])


def sum_worker_updates(divisor: Column) -> Column:
    """Return an aggregate that sums a key's updates element-wise and divides by ``divisor``.

    Each worker contributes at most one update. Double precision makes the effect of summation order negligible.
    """
    zeros = F.array_repeat(F.lit(0.0), F.max(F.size("numbers")))
    total = F.aggregate(
        F.collect_list("numbers"),
        zeros,
        lambda acc, update: F.zip_with(acc, update, lambda a, b: a + b),
    )
    return F.transform(total, lambda x: x / divisor)


def initial_embedding_values(settings: TrainingSettings, width: int) -> Column:
    """Return random initial values for a new embedding, deterministic for each key."""
    return random_normal_array(
        KEY_COLUMNS, width, settings.init_deviation, settings.seed
    ).cast("array<float>")


def _slot_keys(layout: InputLayout, rows: pa.Table) -> pa.Table:
    table_ids = np.tile(np.array(layout.slot_tables, np.int32), rows.num_rows)
    return pa.table([table_ids, pc.list_flatten(rows["_ids"])], schema=_KEY_SCHEMA)


def get_used_keys(layout: InputLayout, rows: pa.Table) -> pa.Table:
    """Return the sorted, distinct embedding keys referenced by bound rows."""
    return union_distinct_keys([_slot_keys(layout, rows).drop_null()])


def count_key_usage(layout: InputLayout, rows: pa.Table) -> pa.Table:
    """Like ``get_used_keys``, with each key's occurrence count (``uses``) and distinct worker count (``workers``)."""
    worker_ids = pa.array(
        np.repeat(rows[BLOCK_COLUMN].to_numpy(), len(layout.slot_tables))
    )
    slots = _slot_keys(layout, rows).append_column(BLOCK_COLUMN, worker_ids).drop_null()
    counts = slots.group_by(KEY_COLUMNS, use_threads=False).aggregate(
        [(BLOCK_COLUMN, "count"), (BLOCK_COLUMN, "count_distinct")]
    )
    return sort_by_key(
        counts.rename_columns(
            {
                f"{BLOCK_COLUMN}_count": "uses",
                f"{BLOCK_COLUMN}_count_distinct": "workers",
            }
        )
    )


def union_distinct_keys(tables: Sequence[pa.Table]) -> pa.Table:
    """Return the sorted, deduplicated union of the tables' keys."""
    keys = pa.concat_tables(
        [
            _KEY_SCHEMA.empty_table(),
            *(table.select(KEY_COLUMNS).cast(_KEY_SCHEMA) for table in tables),
        ]
    )
    return sort_by_key(keys.group_by(KEY_COLUMNS, use_threads=False).aggregate([]))


def sort_by_key(table: pa.Table) -> pa.Table:
    return table.take(
        np.lexsort([table[column].to_numpy() for column in reversed(KEY_COLUMNS)])
    ).combine_chunks()


def find_key_indices(keys: pa.Table, lookup_keys: pa.Table) -> np.ndarray:
    """Return the row index in ``lookup_keys`` of each of the ``keys``. Both tables must be sorted by key."""
    (table_ids, codes), (lookup_table_ids, lookup_codes) = (
        [table[column].to_numpy() for column in KEY_COLUMNS]
        for table in (keys, lookup_keys)
    )
    bounds = np.arange(table_ids.min(initial=0), table_ids.max(initial=0) + 2)
    indices = np.empty(len(codes), np.int64)
    offsets = np.searchsorted(table_ids, bounds)
    lookup_offsets = np.searchsorted(
        lookup_table_ids, bounds.astype(lookup_table_ids.dtype)
    )
    for start, stop, lookup_start, lookup_stop in zip(
        offsets, offsets[1:], lookup_offsets, lookup_offsets[1:]
    ):
        indices[start:stop] = lookup_start + np.searchsorted(
            lookup_codes[lookup_start:lookup_stop], codes[start:stop]
        )
    return indices


def append_matrix_column(keys: pa.Table, matrix: np.ndarray) -> pa.Table:
    """Append a matrix as the fixed-size list column ``numbers``."""
    return keys.append_column(
        "numbers", pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
    )


def extract_matrix(table: pa.Table) -> np.ndarray:
    """Return the matrix added by ``append_matrix_column``."""
    return (
        pc.list_flatten(table["numbers"])
        .to_numpy()
        .reshape(-1, table["numbers"].type.list_size)
    )


class KeyedAccumulator:
    """Tracks the sum of worker updates and the number of contributing workers for each key in a sorted table."""

    def __init__(self, keys: pa.Table):
        self.keys = keys.select(KEY_COLUMNS)
        self.workers = np.zeros(keys.num_rows, np.int32)
        self.sums: np.ndarray | None = None

    def add(
        self, keys: pa.Table, values: np.ndarray, worker_counts: np.ndarray | int = 1
    ) -> None:
        if self.sums is None:
            self.sums = np.zeros((self.keys.num_rows, values.shape[1]))
        indices = find_key_indices(keys, self.keys)
        self.sums[indices] += values
        self.workers[indices] += worker_counts

    def add_repeated(self, indices: np.ndarray, values: np.ndarray) -> None:
        """Add one worker's values at each row index. ``indices`` may contain duplicates."""
        if self.sums is None:
            self.sums = np.zeros((self.keys.num_rows, values.shape[1]))
        order = np.argsort(indices, kind="stable")
        duplicate_ranks = np.arange(len(indices)) - np.searchsorted(
            indices[order], indices[order]
        )
        for rank in range(duplicate_ranks.max(initial=0) + 1):
            positions = order[duplicate_ranks == rank]
            self.sums[indices[positions]] += values[positions]
            self.workers[indices[positions]] += 1

    def means(self) -> np.ndarray:
        return (self.sums / self.workers[:, None]).astype(np.float32)

    def parts(self) -> Iterator[pa.Table]:
        """Yield the sums as tables. Keys with only one contributing worker use float32, which is lossless for them."""
        keys_with_counts = self.keys.append_column("workers", pa.array(self.workers))
        for mask, dtype in (
            (self.workers == 1, np.float32),
            (self.workers > 1, np.float64),
        ):
            yield append_matrix_column(
                keys_with_counts.filter(mask), self.sums[mask].astype(dtype, copy=False)
            )
