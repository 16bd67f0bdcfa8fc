"""Lookup joins against vocabulary and weight tables of any size and key skew.

Rows with many keys, such as 26 token fields or a list of items, are exploded to one row per *slot*, joined
once, and aggregated back. A row's slots are adjacent, so partial aggregation reduces them before any
shuffle, unless they are only collected into a list. Large shuffles get more partitions rather than larger ones.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from clicktable.functions import sql
from clicktable.session import (
    get_broadcast_limit,
    get_bytes_per_task,
    get_parallelism,
    get_shuffle_partitions,
)
from clicktable.sources.storage import materialize

# Fraction of rows sampled to detect hot keys. It affects only the join strategy, never the result.
_SAMPLE_FRACTION = 0.01

# Fraction of the broadcast limit that a multi-field broadcast may use, with its size counted once per field.
_BROADCAST_GROUP_FRACTION = 0.25

# Whole-stage codegen fuses a chain of joins, and the generated code is slow if the chain is long. A ``coalesce``
# to more partitions than exist breaks the chain without moving any data.
_FUSED_JOINS, _ANY_PARTITIONS = 4, 1 << 24


class TableSize(NamedTuple):
    """In-memory size in bytes of the whole table and of its largest row, excluding that row's key."""

    total: int
    largest_value: int


def measure_table_size(table: DataFrame, keys: Sequence[str]) -> TableSize:
    """Measure a table's size from its values; file sizes and plan estimates can be off by orders of magnitude."""
    row_size = _row_size_expr(table, table.columns)
    value_size = _row_size_expr(table, [c for c in table.columns if c not in keys])
    return TableSize(
        *table.selectExpr(
            f"coalesce(sum({row_size}), 0)", f"coalesce(max({value_size}), 0)"
        ).first()
    )


def _plan_broadcast_groups(
    table: DataFrame, fields: Mapping[str, str]
) -> list[list[str]]:
    """Group the columns with the smallest ``fields`` into shared broadcasts, up to the broadcast limit in total.

    Each join counts the whole broadcast against the task's memory, so larger fields go in smaller groups.
    """
    field_sizes = dict(
        table.groupBy("field")
        .agg(F.expr(f"sum({_row_size_expr(table, table.columns)})"))
        .collect()
    )
    sizes = {column: field_sizes.get(field, 0) for column, field in fields.items()}
    sorted_cols = sorted(sizes, key=sizes.get)
    limit = get_broadcast_limit(table.sparkSession)
    groups: list[list[str]] = []
    for column in sorted_cols[
        : bisect_right(list(accumulate(map(sizes.get, sorted_cols))), limit)
    ]:
        if (
            groups
            and (len(groups[-1]) + 1) * sum(map(sizes.get, [*groups[-1], column]))
            <= _BROADCAST_GROUP_FRACTION * limit
        ):
            groups[-1].append(column)
        else:
            groups.append([column])
    return groups


def _row_size_expr(table: DataFrame, columns: Sequence[str]) -> str:
    return " + ".join(
        [
            "8",
            *(
                _value_size_expr(sql.name(column), table.schema[column].dataType)
                for column in columns
            ),
        ]
    )


def _value_size_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType):
        return f"24 + 8L * greatest(size({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_size_expr(f"{value}.{sql.name(field.name)}", field.dataType)
            for field in data_type
        )
    return "8"


def _repartition_by_size(df: DataFrame, size: float, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``keys`` if a join or aggregation of ``size`` bytes needs more tasks.

    Spark coalesces small partitions automatically, but never adds any. The other side of a join is shuffled
    to match this partitioning.
    """
    spark = df.sparkSession
    num_tasks = ceil(size / get_bytes_per_task(spark))
    return (
        df.repartition(max(num_tasks, get_shuffle_partitions(spark)), *keys)
        if num_tasks > get_parallelism(spark)
        else df
    )


class LookupTable:
    """A table with one row per key, measured once and then joined to any number of DataFrames.

    Pass ``size`` to skip the measurement when it is already known, such as for a new version of the same rows.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], size: TableSize | None = None
    ):
        self.table = table
        self.keys = list(keys)
        self.size = size or measure_table_size(table, keys)

    def keep_ready(self) -> "LookupTable":
        """Cache a table too large to broadcast, partitioned and sorted by key, so repeated joins shuffle it once."""
        spark = self.table.sparkSession
        if self.size.total > get_broadcast_limit(spark):
            partitioned = self.table.repartition(
                get_shuffle_partitions(spark), *self.keys
            ).sortWithinPartitions(*self.keys)
            self.table = partitioned.persist()
        return self

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the table to ``df``.

        A table within the broadcast limit is broadcast. For a larger table, the entries for hot keys are
        broadcast, up to the limit, and only rows with other keys are shuffled. This avoids most of the
        shuffle for long-tailed key distributions and prevents hot keys from skewing a single task.
        """
        limit = get_broadcast_limit(df.sparkSession)
        if self.size.total <= limit:
            return df.join(F.broadcast(self.table), self.keys, "left")

        key_hash = F.xxhash64(
            *(F.col(key).cast(self.table.schema[key].dataType) for key in self.keys)
        )
        hot_hashes, cold_bytes = self._probe(df, key_hash, limit)
        hot_keys = F.broadcast(hot_hashes)
        is_hot = key_hash == F.col("_hash")
        hot_entries = F.broadcast(self.table.join(hot_keys, is_hot, "left_semi"))
        hot_joined = df.join(hot_keys, is_hot, "left_semi").join(
            hot_entries, self.keys, "left"
        )
        cold_rows = _repartition_by_size(
            df.join(hot_keys, is_hot, "left_anti"),
            cold_bytes + self.size.total,
            self.keys,
        )
        return hot_joined.unionByName(
            cold_rows.join(self.table.hint("merge"), self.keys, "left")
        )

    def _probe(
        self, df: DataFrame, key_hash: Column, limit: int
    ) -> tuple[DataFrame, float]:
        """Sample ``df`` and return the hot key hashes and the estimated size in bytes of the remaining rows.

        A key is hot if its fraction of the sampled rows exceeds its entry's fraction of ``limit`` bytes.
        The row fractions sum to 1, so the hot entries together stay below the limit. Null keys and keys
        missing from the table are counted like any other.
        """
        entry_bytes = F.expr(
            f"{_row_size_expr(df, self.keys)} + {self.size.largest_value}"
        )
        sample = df.sample(_SAMPLE_FRACTION, seed=0)
        key_counts = materialize(
            sample.groupBy(key_hash.alias("_hash"), entry_bytes.alias("bytes")).count()
        )
        sample_count = key_counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
        is_hot = F.col("count") > F.col("bytes") * (sample_count / limit)
        row_bytes = (
            F.col("bytes")
            - self.size.largest_value
            + 8 * (len(df.columns) - len(self.keys))
        )
        sampled_cold_bytes = (
            key_counts.filter(~is_hot)
            .agg(F.zeroifnull(F.sum(F.col("count") * row_bytes)))
            .first()[0]
        )
        return (
            key_counts.filter(is_hot).select("_hash"),
            sampled_cold_bytes / _SAMPLE_FRACTION,
        )

    def fold(
        self,
        df: DataFrame,
        row_key: str,
        array_col: str,
        aggregates: Mapping[str, str],
        size: int = 0,
    ) -> DataFrame:
        """Look up each element of ``array_col`` and aggregate the matches per unique ``row_key``.

        Elements are joined on the table's last key. ``aggregates`` are SQL expressions over the table's columns,
        the 0-based ``slot`` and the row's other columns, which are all preserved. A row with no elements is
        aggregated over one null slot.

        Aggregates that only collect values gain little from partial aggregation. For those, pass the ``size`` of
        the aggregated rows in bytes: if it is large, the slots are shuffled unaggregated to as many tasks as needed.
        """
        passthrough_cols = [column for column in df.schema if column.name != array_col]
        exploded = df.selectExpr(
            *(sql.name(column.name) for column in passthrough_cols),
            f"posexplode_outer({sql.name(array_col)}) AS (slot, {sql.name(self.keys[-1])})",
        )
        # Numeric columns are cheaper to pass through as aggregates than as part of the grouping key.
        numeric_cols = [
            c.name
            for c in passthrough_cols
            if isinstance(c.dataType, NumericType) and c.name != row_key
        ]
        passthrough_aggs = {name: f"max({sql.name(name)})" for name in numeric_cols}
        joined = _repartition_by_size(self.attach(exploded), size, [row_key])
        grouped = joined.groupBy(
            *(c.name for c in passthrough_cols if c.name not in numeric_cols)
        )
        agg_exprs = {**passthrough_aggs, **aggregates}
        return grouped.agg(
            *(F.expr(f"{expr} AS {sql.name(name)}") for name, expr in agg_exprs.items())
        )


class FieldLookupTable(LookupTable):
    """A lookup table keyed by ``field`` and a token or code, for DataFrames with one column per field.

    ``fields`` lists those columns, or maps each column to its ``field`` when several columns share one.
    """

    def __init__(
        self, table: DataFrame, key: str, fields: Sequence[str] | Mapping[str, str]
    ):
        self.fields = list(fields)
        slots_by_field: dict[str, list[str]] = {}
        for slot, field in enumerate(
            fields.values() if isinstance(fields, Mapping) else fields
        ):
            slots_by_field.setdefault(sql.text(field), []).append(str(slot))
        map_entries = ", ".join(
            f"{field}, {sql.array(slots)}" for field, slots in slots_by_field.items()
        )
        filtered = table.filter(f"field IN ({', '.join(slots_by_field)})")
        by_slot = filtered.selectExpr(
            "* EXCEPT (field)", f"explode(map({map_entries})[field]) AS slot"
        )
        super().__init__(by_slot, ["slot", key])

    def fold_fields(
        self, df: DataFrame, row_key: str, aggregates: Mapping[str, str], size: int = 0
    ) -> DataFrame:
        """Replace the field columns with ``aggregates``; a field's slot is its index in ``fields``."""
        passthrough_cols = [
            sql.name(column) for column in df.columns if column not in self.fields
        ]
        packed = df.selectExpr(
            *passthrough_cols, f"{sql.array(map(sql.name, self.fields))} AS _slots"
        )
        return self.fold(packed, row_key, "_slots", aggregates, size)


class FieldValues:
    """A lookup of one value per ``field`` and token or code, for DataFrames with one column per field.

    Fields whose entries fit the broadcast limit use broadcast joins. Only the larger fields are exploded,
    separately from the other columns, and only they require a shuffle.
    See ``FieldLookupTable`` for the format of ``fields``.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        value_col: str,
        fields: Sequence[str] | Mapping[str, str],
    ):
        entries = table.select("field", key, F.col(value_col).alias("_value"))
        self.fields = list(fields)
        self._key_type = entries.schema[key].dataType
        self._value_type = entries.schema["_value"].dataType
        field_by_column = (
            dict(fields) if isinstance(fields, Mapping) else dict(zip(fields, fields))
        )
        self._small: dict[str, tuple[int, DataFrame]] = {}
        for group in _plan_broadcast_groups(entries, field_by_column):
            field_names = list(
                dict.fromkeys(field_by_column[column] for column in group)
            )
            # Include the field index in the key so that all joins in a group reuse a single broadcast.
            composite_key = F.struct(
                F.expr(sql.index_of(field_names, "field")).cast("int"), key
            )
            group_entries = entries.filter(F.col("field").isin(field_names))
            broadcast_df = F.broadcast(
                group_entries.select(F.xxhash64(composite_key), composite_key, "_value")
            )
            self._small |= {
                column: (field_names.index(field_by_column[column]), broadcast_df)
                for column in group
            }
        large_fields = {
            column: field
            for column, field in field_by_column.items()
            if column not in self._small
        }
        self._large = (
            FieldLookupTable(entries, key, large_fields) if large_fields else None
        )

    def keep_ready(self) -> "FieldValues":
        """Prepare for repeated joins to small DataFrames, such as streaming micro-batches."""
        if self._large:
            self._large.keep_ready()
        return self

    def attach(self, df: DataFrame, row_key: str) -> tuple[DataFrame, list[str]]:
        """Return ``df`` joined to the values, and a SQL expression for each field's value (null if unmatched)."""
        value_exprs = {field: f"_value{i}" for i, field in enumerate(self._small)}
        if large_lookup := self._large:
            is_numeric = isinstance(self._value_type, NumericType)
            collect_expr = (
                collect_numbers_by_slot("_value", len(large_lookup.fields), "NULL")
                if is_numeric
                else collect_values_by_slot("_value")
            )
            # The tasks that aggregate the slots also sort the full rows for the join, so size for both.
            size = df.count() * (
                8 * len(df.columns)
                + len(large_lookup.fields) * large_lookup.size.largest_value
            )
            aggregated = large_lookup.fold_fields(
                df.select(row_key, *large_lookup.fields),
                row_key,
                {"_values": collect_expr},
                size,
            )
            value_exprs |= {
                field: f"_values[{slot}]"
                for slot, field in enumerate(large_lookup.fields)
            }
            # Shuffle and sort rows in their narrower form: ids rather than tokens, codes rather than vectors.
            if is_numeric and not isinstance(self._key_type, NumericType):
                joined = self._join_small(df).join(aggregated, row_key)
            else:
                joined = self._join_small(df.join(aggregated, row_key))
        else:
            joined = self._join_small(df)
        return joined, [value_exprs[field] for field in self.fields]

    def _join_small(self, df: DataFrame) -> DataFrame:
        for i, (field, (field_index, broadcast_df)) in enumerate(self._small.items()):
            if i and i % _FUSED_JOINS == 0:
                df = df.coalesce(_ANY_PARTITIONS)
            lookup_key = f"struct({field_index}, CAST({sql.name(field)} AS {self._key_type.simpleString()}))"
            hash_col = f"_digest{i}"
            key_col = f"_key{i}"
            value_col = f"_value{i}"
            # A broadcast with a single numeric join key uses only the memory its entries need; any other allocates at
            # least one memory page (up to 64 MB). Compare the keys without ``=``, which would add them to the join key.
            join_condition = f"{hash_col} = xxhash64({lookup_key}) AND {key_col} >= {lookup_key} AND {key_col} <= {lookup_key}"
            df = df.join(
                broadcast_df.toDF(hash_col, key_col, value_col),
                F.expr(join_condition),
                "left",
            )
        return df

    def look_up(
        self, df: DataFrame, row_key: str, output_col: str, default: str
    ) -> DataFrame:
        """Replace the field columns with one array of their values, filling nulls with the SQL value ``default``."""
        passthrough_cols = [
            sql.name(column) for column in df.columns if column not in self.fields
        ]
        joined, value_exprs = self.attach(df, row_key)
        array_expr = sql.array(f"coalesce({value}, {default})" for value in value_exprs)
        return joined.selectExpr(
            *passthrough_cols, f"{array_expr} AS {sql.name(output_col)}"
        )


def collect_numbers_by_slot(value: str, num_slots: int, default: str = "0") -> str:
    """Build a SQL aggregate that collects one number per slot into an array, using ``default`` for unmatched slots."""
    return sql.array(
        f"coalesce(max({value}) FILTER (WHERE slot = {slot}), {default})"
        for slot in range(num_slots)
    )


def collect_values_by_slot(value: str) -> str:
    """Build a SQL aggregate that collects values of any type into an array ordered by slot."""
    return f"sort_array(collect_list(struct(slot, {value} AS value)) FILTER (WHERE slot IS NOT NULL)).value"
