"""Batch inference for any model."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from clicktable.models.base import Model
from clicktable.models.blocks import (
    BLOCK_COLUMN,
    KEY_COLUMNS,
    Block,
    LocalEmbeddings,
    apply_to_blocks,
    chunk_slices,
    plan_blocks,
)
from clicktable.models.layers import Layers
from clicktable.models.weights import Weights, list_array, infer_output_shapes
from clicktable.operators.lookup import LookupTable
from clicktable.session import get_broadcast_limit
from clicktable.sources.storage import ship_package


class Scorer:
    """Validates and broadcasts a model's weights once, then scores any number of DataFrames.

    Embeddings whose measured size fits the broadcast limit are also broadcast, so scoring needs no shuffle.
    Larger embedding tables are joined to the input rows block by block.
    """

    def __init__(self, model: Model, weights: Weights):
        spark = weights.embeddings.sparkSession
        self._model, self._layout = model, model.layout()
        self._outputs = infer_output_fields(model, weights)
        self._layers = spark.sparkContext.broadcast(weights.layers)
        self._embeddings = LookupTable(
            self._layout.pack(weights.embeddings), KEY_COLUMNS
        )
        self._entries = None
        if self._embeddings.size.total <= get_broadcast_limit(spark):
            ship_package(spark)
            local_embeddings = LocalEmbeddings(
                self._layout, self._embeddings.table.toArrow(), np.float64
            )
            self._entries = spark.sparkContext.broadcast(local_embeddings)

    def keep_ready(self) -> "Scorer":
        """Prepare the embeddings for reuse, so small inputs such as micro-batches do not reshuffle them."""
        self._embeddings.keep_ready()
        return self

    def score(
        self,
        rows: DataFrame,
        row_key: str,
        keep: Sequence[str] = (),
        count: int | None = None,
    ) -> DataFrame:
        """Return the unique ``row_key``, the ``keep`` columns and the model outputs in double precision.

        Input columns are resolved by name, and ids without an embedding use a zero vector. Pass ``count``,
        the row count or a bound on it, to avoid a count action.
        """
        cols = [row_key, *keep]
        input_df = self._layout.bind(rows, cols)
        schema = StructType([rows.schema[c] for c in cols] + self._outputs)
        model = self._model
        layout = self._layout
        broadcast_layers = self._layers
        broadcast_embeddings = self._entries

        def predict(table: pa.Table, local_embeddings: LocalEmbeddings) -> pa.Table:
            block = Block(layout, table, local_embeddings)
            return with_outputs(
                table.select(cols), model, Layers(broadcast_layers.value), block
            )

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from predict(
                    pa.table(batch), broadcast_embeddings.value
                ).to_batches()

        def predict_block(table: pa.Table, embeddings: pa.Table) -> pa.Table:
            return predict(table, LocalEmbeddings(layout, embeddings, np.float64))

        if broadcast_embeddings is not None:
            return input_df.mapInArrow(predict_partition, schema)
        num_tasks, block_id = plan_blocks(
            rows.sparkSession, rows.count() if count is None else count, row_key
        )
        blocked_df = input_df.withColumn(BLOCK_COLUMN, block_id)
        return apply_to_blocks(
            blocked_df, layout, self._embeddings.table, num_tasks, predict_block, schema
        )


def infer_output_fields(model: Model, weights: Weights) -> list[StructField]:
    """Return the schema fields that scoring adds. Raises if the tensors do not match the model."""
    return [
        StructField(name, ArrayType(DoubleType()) if shape else DoubleType())
        for name, shape in infer_output_shapes(model, weights.layers).items()
    ]


def with_outputs(
    kept: pa.Table, model: Model, layers: Layers, block: Block
) -> pa.Table:
    """Append the model outputs to ``kept``, the block's passthrough columns."""
    chunk_outputs = [
        model.forward(layers, block.batch(chunk)[0])
        for chunk in chunk_slices(0, kept.num_rows)
    ]
    for name in chunk_outputs[0]:
        values = np.concatenate(
            [outputs[name].value for outputs in chunk_outputs], dtype=np.float64
        )
        kept = kept.append_column(
            name, list_array(values) if values.ndim > 1 else pa.array(values)
        )
    return kept


def score(
    rows: DataFrame,
    row_key: str,
    model: Model,
    weights: Weights,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score a single DataFrame; see ``Scorer.score``."""
    return Scorer(model, weights).score(rows, row_key, keep)
