"""Merge-on-read tables, stored as a base plus incremental upserts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.session import get_broadcast_limit
from clicktable.sources.storage import (
    delete_checkpoint,
    materialize,
    with_shuffle_cleanup,
    drop_size_estimates,
)

_RUNS_PER_LEVEL = 4

# The Bloom filter gets one 64-bit word per this many bytes of the broadcast limit.
_BYTES_PER_WORD = 128


def get_latest_records(
    layers: Sequence[DataFrame], keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Return the latest record for each key across ``layers``, which are ordered oldest to newest.

    If ``tasks`` is set, repartition into that many partitions, using the first key column as the partition ID.
    """
    if len(layers) == 1 and tasks is None:
        return layers[0]
    union_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("_age", F.lit(-i)) for i, df in enumerate(layers)),
    )
    partitioned_df = (
        union_df if tasks is None else union_df.repartitionById(tasks, keys[0])
    )
    value_columns = [column for column in layers[0].columns if column not in keys]
    return (
        partitioned_df.groupBy(*keys)
        .agg(F.min_by(F.struct(*value_columns), "_age").alias("_row"))
        .select(*keys, "_row.*")
    )


def apply_upserts(
    base_df: DataFrame, changes: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Upsert each DataFrame in ``changes`` into ``base_df``, in order, and return the result."""
    if not changes:
        return base_df
    changed_keys = reduce(DataFrame.union, (df.select(*keys) for df in changes))
    return base_df.join(changed_keys, list(keys), "left_anti").unionByName(
        get_latest_records(changes, keys)
    )


class UpsertTable:
    """A table whose upserts write only the changed rows, regardless of the size of the base.

    Updates are stored as runs, as in an LSM tree. When a level fills up, its runs are merged into one run at the
    next level, so the run count and write amplification grow logarithmically with the number of updates.
    """

    def __init__(self, base_df: DataFrame, keys: Sequence[str]):
        self._base, self._keys = base_df, list(keys)
        self._runs: list[DataFrame] = []
        self._checkpoints: list[DataFrame] = []
        self._updates = 0

    def update(
        self, updates_df: DataFrame, checkpoint: DataFrame | None = None
    ) -> None:
        """Upsert rows backed by a checkpoint. If ``checkpoint`` is passed, ``compact`` may delete it."""
        self._runs.append(updates_df)
        if checkpoint is not None:
            self._checkpoints.append(checkpoint)
        self._updates += 1
        carry = self._updates
        while carry % _RUNS_PER_LEVEL == 0:
            merged_df = materialize(
                with_shuffle_cleanup(
                    get_latest_records(self._runs[-_RUNS_PER_LEVEL:], self._keys)
                )
            )
            self._runs[-_RUNS_PER_LEVEL:] = [drop_size_estimates(merged_df)]
            self._checkpoints.append(merged_df)
            carry //= _RUNS_PER_LEVEL

    def rows(self) -> DataFrame:
        return apply_upserts(self._base, self._runs, self._keys)

    def layers_among(self, keys: DataFrame) -> list[DataFrame]:
        """Filter the base and each run to ``keys`` without shuffling them. Results may include false positives.

        The keys are broadcast as a Bloom filter whose size is bounded regardless of the key count.
        """
        key_hash = F.xxhash64(*self._keys)
        word_index = F.pmod(
            F.shiftright(key_hash, 12),
            F.lit(max(1, get_broadcast_limit(keys.sparkSession) // _BYTES_PER_WORD)),
        )
        mask = _bit_mask(key_hash).bitwiseOR(_bit_mask(F.shiftright(key_hash, 6)))
        bloom_filter = F.broadcast(
            keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return [
            df.join(bloom_filter, might_contain, "left_semi")
            for df in (self._base, *self._runs)
        ]

    def rows_among(self, keys: DataFrame) -> DataFrame:
        """Return the latest records for ``keys``, plus any Bloom filter false positives."""
        return get_latest_records(self.layers_among(keys), self._keys)

    def changed_rows(self) -> DataFrame:
        return get_latest_records(self._runs or [self._base.limit(0)], self._keys)

    def _has_unchanged_rows(self) -> bool:
        """Check for base rows with no update, comparing only keys to avoid shuffling a fully replaced base's values."""
        base_keys, *run_keys = (
            df.select(*self._keys) for df in (self._base, *self._runs)
        )
        unchanged_keys = base_keys.join(
            reduce(DataFrame.union, run_keys), self._keys, "left_anti"
        )
        return bool(
            with_shuffle_cleanup(unchanged_keys.agg(F.count("*"))).collect()[0][0]
        )

    def compact(self, discard_runs: bool = False, is_replaced: bool = False) -> bool:
        """Merge all runs into a new base and return whether the updates replaced every row of the old base.

        ``discard_runs`` deletes the runs' checkpoints, invalidating DataFrames read since the last compaction.
        ``is_replaced`` skips the key comparison when the base is already known to be fully replaced.
        """
        if self._runs:
            is_replaced = is_replaced or not self._has_unchanged_rows()
            merged_df = self.changed_rows() if is_replaced else self.rows()
            base_df = drop_size_estimates(materialize(with_shuffle_cleanup(merged_df)))
            self._base, self._runs, self._updates = base_df, [], 0
        stale_checkpoints, self._checkpoints = self._checkpoints, []
        if discard_runs:
            for checkpoint in stale_checkpoints:
                delete_checkpoint(checkpoint)
        return is_replaced


def _bit_mask(value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
