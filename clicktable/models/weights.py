"""In-memory model weights and their serialization to and from tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from clicktable.functions import sql
from clicktable.models.base import Model
from clicktable.models.inputs import Batch
from clicktable.models.layers import Layers
from clicktable.sources.versions import Version, VersionStore

OPTIMIZER_STATE_COLUMN = "optimizer_state"

# Cap the parameter count because the network's tensors are copied to every task.
MAX_LAYER_NUMBERS = 32_000_000
_TOO_LARGE_MESSAGE = f"a network of more than {MAX_LAYER_NUMBERS} numbers is too large to send to every task"


@dataclass
class Weights:
    """Model weights: ``embeddings`` is keyed by ``field`` and ``code``; ``layers`` holds the network's matrices.

    Trained weights also include optimizer state: a column of ``embeddings``, ``layer_state``, and the
    step count.
    """

    embeddings: DataFrame
    layers: dict[str, np.ndarray]
    layer_state: dict[str, np.ndarray] = field(default_factory=dict)
    steps: int = 0


def infer_output_shapes(
    model: Model, layers: Mapping[str, np.ndarray]
) -> dict[str, tuple]:
    """Return the per-row shape of each output. Raises if the tensors are too large or do not match the model."""
    if sum(array.size for array in layers.values()) > MAX_LAYER_NUMBERS:
        raise ValueError(_TOO_LARGE_MESSAGE)
    outputs = model.forward(Layers(layers), Batch.blank(model.layout()))
    return {name: output.shape[1:] for name, output in outputs.items()}


def select_used_layers(
    model: Model, layers: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Return only the tensors the model uses. Stored weights may include tensors for other model variants."""
    usage_tracker = Layers(layers)
    model.forward(usage_tracker, Batch.blank(model.layout()))
    return {
        name: tensor
        for name, tensor in layers.items()
        if name in usage_tracker.asked_for
    }


def init_weights(
    spark: SparkSession,
    model: Model,
    seed: int = 1024,
    label_means: Sequence[float] = (),
) -> Weights:
    """Initialize a random network and an empty embedding table. Training adds each id's row on first use."""
    empty_df = spark.sql(
        "SELECT 0 AS table, 0L AS code, array(0F) AS values WHERE false"
    )
    return Weights(
        model.layout().unpack(empty_df), model.starting_layers(seed, label_means)
    )


def read_layers(df: DataFrame, column: str = "vec") -> dict[str, np.ndarray]:
    """Collect the matrices from a DataFrame of ``tensor, row_no`` and ``column``, enforcing the size limit."""
    # Network size is independent of data volume. The read task fails before returning an oversized result.
    sized_df = df.coalesce(1).selectExpr(
        "tensor", "row_no", column, "sum(size(vec)) OVER () AS numbers"
    )
    valid_df = sized_df.filter(
        f"IF(numbers <= {MAX_LAYER_NUMBERS}, true, raise_error({sql.text(_TOO_LARGE_MESSAGE)}))"
    )
    table = valid_df.toArrow().sort_by(
        [("tensor", "ascending"), ("row_no", "ascending")]
    )
    names, offsets, counts = np.unique(
        table["tensor"].to_numpy(), return_index=True, return_counts=True
    )
    layers = {}
    for name, offset, count in zip(names, offsets, counts):
        tensor_rows = table.slice(offset, count)
        is_complete = np.array_equal(
            tensor_rows["row_no"].to_numpy(), np.arange(1, count + 1)
        )
        if (
            not is_complete
            or len(pc.unique(pc.list_value_length(tensor_rows[column]))) != 1
        ):
            raise ValueError(f"tensor {name!r} has missing, repeated or uneven rows")
        values = pc.list_flatten(tensor_rows[column]).to_numpy().astype(np.float64)
        layers[name] = values.reshape(count, len(values) // count)
    return layers


def list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(num_rows + 1) * width, pa.int32()), matrix.ravel()
    )


def layers_to_dataframe(weights: Weights) -> DataFrame:
    """Convert the network's matrices to a DataFrame of ``tensor, row_no, vec, optimizer_state``."""

    def tensor_to_arrow(name: str, matrix: np.ndarray) -> pa.Table:
        state = weights.layer_state.get(name, matrix[:, :0])
        return pa.table(
            {
                "tensor": [name] * len(matrix),
                "row_no": np.arange(1, len(matrix) + 1),
                "vec": list_array(matrix.astype(np.float32)),
                OPTIMIZER_STATE_COLUMN: list_array(state.astype(np.float32)),
            }
        )

    table = pa.concat_tables(tensor_to_arrow(*item) for item in weights.layers.items())
    return weights.embeddings.sparkSession.createDataFrame(table.combine_chunks())


def save_weights(store: VersionStore, weights: Weights, **details) -> Version:
    """Publish weights and optimizer state as one version."""
    tables = {"embeddings": weights.embeddings, "layers": layers_to_dataframe(weights)}
    return store.save(tables, steps=weights.steps, **details)


def load_weights(version: Version, with_state: bool = True) -> Weights:
    """Read what ``save_weights`` published. Scoring needs no optimizer state."""
    layers_df = version.read("layers")
    state = read_layers(layers_df, OPTIMIZER_STATE_COLUMN) if with_state else {}
    return Weights(
        version.read("embeddings"),
        read_layers(layers_df),
        state,
        version.details["steps"],
    )
