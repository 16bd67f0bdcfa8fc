"""How declared features and their embeddings are packed for tasks, and read back inside them."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.features import (
    DenseFeature,
    EmbeddedFeature,
    Feature,
    ListFeature,
    SparseFeature,
    deduplicate_features,
    filter_by_type,
    require_columns,
)
from clicktable.functions import binding, sql
from clicktable.models.tensor import Tensor, concat, stack
from clicktable.operators.embeddings import MASK_PENALTY, MEAN_EPSILON

# The one embedding column that holds a number; all others hold arrays.
WEIGHT_COLUMN = "weight"


def _widths_to_ranges(widths: Mapping[str, int]) -> dict[str, range]:
    starts = accumulate(widths.values(), initial=0)
    return {
        name: range(start, start + width)
        for (name, width), start in zip(widths.items(), starts)
    }


class InputLayout:
    """The places of a model's inputs.

    A row becomes the arrays ``_ids`` and ``_dense``. An embedding becomes ``table, code, values``, where
    ``values`` joins its columns. ``parts`` gives, for each embedding column, its width in each table.
    """

    def __init__(
        self, features: Iterable[Feature], parts: Mapping[str, Mapping[str, int]]
    ):
        self.features = deduplicate_features(features)
        self.parts = {
            column: dict(widths) for column, widths in parts.items() if widths
        }
        embedded = filter_by_type(self.features, EmbeddedFeature)
        self.tables = list(dict.fromkeys(feature.table for feature in embedded))
        self.slot_tables = [
            self.tables.index(f.table) for f in embedded for _ in range(f.width)
        ]
        self.slots = _widths_to_ranges(
            {feature.name: feature.width for feature in embedded}
        )
        self.dense = _widths_to_ranges(
            {
                feature.name: feature.width
                for feature in filter_by_type(self.features, DenseFeature)
            }
        )
        self.columns = _widths_to_ranges(
            {column: max(widths.values()) for column, widths in self.parts.items()}
        )
        self.dense_width = sum(map(len, self.dense.values()))
        self.width = sum(map(len, self.columns.values())) or 1

    def bind(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep`` and the declared inputs, found by name. Ids that do not count are null."""
        require_columns(self.features, rows.columns)
        ids = binding.slot_ids(self.features)
        values = binding.dense_values(rows.schema, self.features)
        return rows.selectExpr(
            *map(sql.name, keep), f"{ids} AS _ids", f"{values} AS _dense"
        )

    def keys(self, bound: DataFrame, *keep: str) -> DataFrame:
        """The distinct ``table, code`` that bound rows use, per value of the columns ``keep``."""
        tables = f"CAST({sql.array(map(str, self.slot_tables))} AS ARRAY<INT>)"
        slots = bound.selectExpr(*keep, "posexplode(_ids) AS (slot, code)").filter(
            "code IS NOT NULL"
        )
        return slots.selectExpr(*keep, f"{tables}[slot] AS table", "code").distinct()

    def _width_in_table(self, column: str) -> str:
        return f"{sql.array(str(self.parts[column].get(table, 0)) for table in self.tables)}[table]"

    def pack(self, embeddings: DataFrame, *keep: str) -> DataFrame:
        """Turn ``field, code`` and named columns into ``table, code, values``, refusing wrong sizes."""
        pieces = []
        for column, places in self.columns.items():
            if column not in embeddings.columns:
                raise ValueError(f"the embeddings lack the column {column!r}")
            numbers = (
                f"array({column})" if column == WEIGHT_COLUMN else sql.name(column)
            )
            needed = self._width_in_table(column)
            misfit = sql.text(f"{column} does not fit the model in field ")
            pieces.append(f"""
                CASE {needed} WHEN 0 THEN array_repeat(0F, {len(places)})
                    WHEN size({numbers}) THEN concat({numbers}, array_repeat(0F, {len(places)} - {needed}))
                    ELSE raise_error({misfit} || field) END""")
        used = embeddings.filter(F.col("field").isin(self.tables))
        return used.withColumn(
            "table", F.expr(sql.index_of(self.tables, "field"))
        ).selectExpr(
            "table",
            "BIGINT(code) AS code",
            f"concat({', '.join(pieces) or 'array(0F)'}) AS values",
            *keep,
        )

    def unpack(self, packed: DataFrame, *keep: str) -> DataFrame:
        """The inverse of ``pack``."""
        columns = (
            (
                f"values[{places.start}] AS {column}"
                if column == WEIGHT_COLUMN
                else f"slice(values, {places.start + 1}, {self._width_in_table(column)}) AS {sql.name(column)}"
            )
            for column, places in self.columns.items()
        )
        return packed.selectExpr(
            f"STRING({sql.label_at(self.tables, 'table')}) AS field",
            "code",
            *columns,
            *keep,
        )


class Batch:
    """Some rows' inputs, as a model reads them. Sparse features come first, then pooled lists."""

    def __init__(
        self,
        layout: InputLayout,
        embedded: Tensor,
        valid: np.ndarray,
        dense: np.ndarray,
    ):
        self.size = len(valid)
        self._layout = layout
        self._embedded = embedded
        self._valid = valid
        self._dense = dense

    @classmethod
    def blank(cls, layout: InputLayout) -> "Batch":
        """One row of zeros, enough to find out which tensors a model needs."""
        slots = len(layout.slot_tables)
        embedded = Tensor(np.zeros((1, slots, layout.width)))
        return cls(
            layout,
            embedded,
            np.ones((1, slots), bool),
            np.zeros((1, layout.dense_width)),
        )

    def _places(self, feature: EmbeddedFeature, column: str) -> slice:
        start = self._layout.columns[column].start
        return slice(start, start + self._layout.parts[column][feature.table])

    def sequence(
        self, feature: EmbeddedFeature, column: str = "vec"
    ) -> tuple[Tensor, np.ndarray]:
        """The vector of each of a feature's entries, and which entries are valid. Invalid ones are zeros."""
        slots = slice(
            self._layout.slots[feature.name].start,
            self._layout.slots[feature.name].stop,
        )
        return (
            self._embedded[:, slots, self._places(feature, column)],
            self._valid[:, slots],
        )

    def vector(self, feature: EmbeddedFeature, column: str = "vec") -> Tensor:
        """One feature's vector. A list is pooled, and gives zeros if it is empty."""
        vectors, valid = self.sequence(feature, column)
        if not isinstance(feature, ListFeature) or feature.pooling == "sum":
            return vectors.sum(1)
        counts = valid.sum(1, keepdims=True).astype(vectors.value.dtype)
        if feature.pooling == "mean":
            return vectors.sum(1) / (counts + MEAN_EPSILON)
        lowered = vectors.swap() - np.float32(MASK_PENALTY) * ~valid[:, None, :]
        return lowered.largest(1).flatten() * (counts > 0)

    def vectors(self, features: Sequence[Feature], column: str = "vec") -> Tensor:
        """``[row, field, dimension]`` of the sparse and list features, which must agree in size."""
        sparse = filter_by_type(features, SparseFeature)
        lists = filter_by_type(features, ListFeature)
        sizes = {
            self._layout.parts[column][feature.table] for feature in sparse + lists
        }
        if len(sizes) != 1:
            raise ValueError(
                "this model needs sparse or list features, all with one vector size"
            )
        parts = (
            [stack([self.vector(feature, column) for feature in lists])]
            if lists
            else []
        )
        if sparse:
            slots = [self._layout.slots[feature.name].start for feature in sparse]
            parts.insert(0, self._embedded[:, slots, self._places(sparse[0], column)])
        return concat(parts, axis=1)

    def dense(self, features: Sequence[Feature]) -> Tensor:
        """The dense features' values side by side."""
        places = [
            place
            for feature in filter_by_type(features, DenseFeature)
            for place in self._layout.dense[feature.name]
        ]
        return Tensor(self._dense[:, places])

    def flat(self, features: Sequence[Feature]) -> Tensor:
        """All vectors, of any sizes, side by side, and then the dense values."""
        embedded = filter_by_type(features, SparseFeature) + filter_by_type(
            features, ListFeature
        )
        if len({feature.dim for feature in embedded}) == 1:
            return concat([self.vectors(embedded).flatten(), self.dense(features)])
        return concat([*map(self.vector, embedded), self.dense(features)])
