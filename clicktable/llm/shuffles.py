"""Salted joins for skewed keys, and checkpoints that clean up upstream shuffle files."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.functions import sql
from clicktable.session import get_shuffle_partitions
from clicktable.sources.storage import materialize, with_shuffle_cleanup


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and release its upstream shuffle files without waiting for garbage collection."""
    return materialize(with_shuffle_cleanup(df))


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    size_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Inner-join ``df`` to ``groups`` on ``join_key`` using null-safe equality.

    ``groups`` must be checkpointed and have one row per key, with the group size in ``size_col``. Groups larger
    than one partition are salted by a hash of ``salt_cols``.
    """
    num_salts = _salt_count_expr(groups, join_key, size_col)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), num_salts))
    replicated = groups.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).withColumnRenamed(join_key, "_key")
    join_condition = F.col(join_key).eqNullSafe(F.col("_key")) & (
        F.col("_salt") == F.col("_copy")
    )
    return salted.join(replicated, join_condition).drop("_key", "_salt", "_copy")


def _salt_count_expr(groups: DataFrame, join_key: str, size_col: str) -> Column:
    """Build an expression for each key's salt count: the partitions its group fills, rounded up to a power of two.

    Only the hashes of keys that exceed one partition are inlined; there are fewer such keys than partitions.
    """
    total_size, max_size = groups.agg(
        F.zeroifnull(F.sum(size_col)), F.zeroifnull(F.max(size_col))
    ).first()
    partition_size = max(1, total_size / get_shuffle_partitions(groups.sparkSession))
    hashes_by_salt_count = defaultdict(list)
    if max_size > partition_size:
        for key_hash, group_size in (
            groups.filter(F.col(size_col) > partition_size)
            .select(F.xxhash64(join_key), size_col)
            .collect()
        ):
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(group_size / partition_size))
            ].append(f"{key_hash}L")
    num_salts = F.lit(1).cast("long")
    for count, hashes in hashes_by_salt_count.items():
        num_salts = F.when(
            F.expr(f"xxhash64({sql.name(join_key)}) IN ({', '.join(hashes)})"), count
        ).otherwise(num_salts)
    return num_salts
