"""Distributed embedding lookup for embedding tables of any size.

Rows are partitioned into blocks of bounded size. Each block's distinct IDs are joined with the embedding
table, and a task receives the block's rows cogrouped with the matching embeddings. The table is never
collected, and deduplication limits skew: even a hot key is looked up only once per block.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from clicktable.functions import sql
from clicktable.models.inputs import Batch, InputLayout
from clicktable.models.tensor import Tensor
from clicktable.session import (
    get_parallelism,
    get_rows_per_block,
    get_shuffle_partitions,
)
from clicktable.sources.storage import ship_package

BLOCK_COLUMN = "_block"
KEY_COLUMNS = ["table", "code"]

# Rows per NumPy call: enough for efficient matrix multiplication while keeping pairwise products small.
CHUNK_ROWS = 512


def plan_blocks(
    spark: SparkSession, row_count: int, row_key: str
) -> tuple[int, Column]:
    """Return the partition count for ``row_count`` rows and an expression for each row's block ID.

    Each partition holds one block because a task sorts all its rows and embeddings before processing any.
    """
    min_blocks = ceil(row_count / get_rows_per_block(spark))
    tasks_per_wave = min(
        max(min_blocks, get_parallelism(spark)), get_shuffle_partitions(spark)
    )
    num_partitions = tasks_per_wave * max(1, ceil(min_blocks / tasks_per_wave))
    return num_partitions, F.expr(
        f"INT(pmod(xxhash64({sql.name(row_key)}), {num_partitions}))"
    )


def apply_to_blocks(
    bound_df: DataFrame,
    layout: InputLayout,
    packed_df: DataFrame,
    num_partitions: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    default: Column | None = None,
) -> DataFrame:
    """Apply ``func(rows, embeddings)`` to each ``_block`` group across ``num_partitions`` partitions.

    IDs missing from ``packed_df`` take their ``values`` from ``default``, or get an empty array if it is unset.
    """
    ship_package(bound_df.sparkSession)
    # Nesting the columns prevents different column pruning in the two branches of the plan, so Spark scans and
    # shuffles the rows once. Partition by ID because hash partitioning would give some tasks several blocks.
    data_columns = ", ".join(
        sql.name(column) for column in bound_df.columns if column != BLOCK_COLUMN
    )
    nested_df = bound_df.selectExpr(
        BLOCK_COLUMN, f"array(struct({data_columns})) AS _row"
    )
    rows_df = nested_df.repartitionById(num_partitions, BLOCK_COLUMN).selectExpr(
        BLOCK_COLUMN, "inline_outer(_row)"
    )
    keys_df = layout.keys(rows_df, BLOCK_COLUMN).withColumnRenamed(
        BLOCK_COLUMN, "_asker"
    )
    lookup_df = keys_df.join(packed_df, KEY_COLUMNS, "left").withColumn(
        "values", F.coalesce("values", F.lit(default))
    )
    lookup_df = fill_null_arrays(lookup_df).repartitionById(num_partitions, "_asker")
    return (
        rows_df.groupBy(BLOCK_COLUMN)
        .cogroup(lookup_df.groupBy("_asker"))
        .applyInArrow(func, schema)
    )


def fill_null_arrays(rows: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones. Spark takes quadratic time to convert consecutive null arrays to Arrow."""
    array_columns = [
        column.name for column in rows.schema if isinstance(column.dataType, ArrayType)
    ]
    return rows.withColumns(
        {name: F.expr(f"coalesce({name}, array())") for name in array_columns}
    )


def is_non_empty(column: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean mask of the lists that are neither null nor empty."""
    return pc.list_value_length(column).fill_null(0).to_numpy() > 0


def matrix(column: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix, filling null or empty lists with zeros."""
    non_empty = is_non_empty(column)
    result = np.zeros((len(column), width), dtype)
    result[non_empty] = (
        pc.list_flatten(column).to_numpy().reshape(int(non_empty.sum()), width)
    )
    return result


def max_safe_input(dtype: type) -> float:
    """Return the overflow limit for a dense value. Pairwise terms square it and optimizers square its gradient."""
    return float(np.finfo(dtype).max) ** 0.25


class LocalEmbeddings:
    """Task-local embeddings sorted by key, with a ``values`` matrix and the remaining columns in ``others``.

    An extra padding row at index ``blank`` is always zero.
    """

    def __init__(self, layout: InputLayout, embeddings: pa.Table, dtype: type):
        sorted_embeddings = embeddings.sort_by(
            [(column, "ascending") for column in KEY_COLUMNS]
        )
        self.others = sorted_embeddings.drop_columns("values")
        self.blank = sorted_embeddings.num_rows
        self.values = np.pad(
            matrix(sorted_embeddings["values"], layout.width, dtype), ((0, 1), (0, 0))
        )
        self._codes = np.append(sorted_embeddings["code"].to_numpy(), 0)
        self._starts = np.searchsorted(
            sorted_embeddings["table"].to_numpy(), np.arange(len(layout.tables) + 1)
        )

    def rows_of(self, table_index: int, codes: np.ndarray) -> np.ndarray:
        """Look up the row indices for a table's ``codes``. Missing codes map to the padding row."""
        start, stop = self._starts[table_index : table_index + 2]
        indices = start + np.searchsorted(self._codes[start:stop], codes)
        return np.where(
            (indices < stop) & (self._codes[indices] == codes), indices, self.blank
        )


class Block:
    """A task-local block of rows. ``index`` maps each row and slot to its embedding row in ``entries``."""

    def __init__(self, layout: InputLayout, rows: pa.Table, entries: LocalEmbeddings):
        self.layout = layout
        self.entries = entries
        dtype = entries.values.dtype
        dense = matrix(rows["_dense"], layout.dense_width, np.float64)
        max_value = max_safe_input(dtype)
        for name, indices in layout.dense.items():
            if (np.abs(dense[:, indices]) > max_value).any():
                raise ValueError(
                    f"feature {name!r} has values beyond {max_value:.2g}; scale or clip it first"
                )
        self.dense = dense.astype(dtype)

        ids = pc.list_flatten(rows["_ids"])
        shape = (rows.num_rows, len(layout.slot_tables))
        codes = ids.fill_null(0).to_numpy().reshape(shape)
        self.index = np.empty(shape, np.int64)
        for slot, table_index in enumerate(layout.slot_tables):
            self.index[:, slot] = entries.rows_of(table_index, codes[:, slot])
        # Only null IDs are masked. An ID without an embedding also maps to zeros but remains a valid list element.
        self._valid = ids.is_valid().to_numpy().reshape(shape)
        self.index[~self._valid] = entries.blank

    def batch(self, rows: slice, trainable: bool = False) -> tuple[Batch, Tensor]:
        """Return the batch for a slice of rows and its embedding tensor, indexed by row and slot."""
        embeddings = Tensor(self.entries.values[self.index[rows]], trainable)
        return (
            Batch(self.layout, embeddings, self._valid[rows], self.dense[rows]),
            embeddings,
        )


def chunk_slices(start: int, stop: int) -> list[slice]:
    return [
        slice(offset, min(offset + CHUNK_ROWS, stop))
        for offset in range(start, stop, CHUNK_ROWS)
    ]
