"""Skew-resistant row numbering and running aggregates.

A window function processes each group in a single task. These operators instead range-partition the rows
into evenly sized buckets, process each bucket independently, and apply offsets from a summary with about
one row per bucket. A heavily skewed group is spread across many buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktable.functions.seeded import random_long
from clicktable.session import get_shuffle_partitions
from clicktable.sources.storage import materialize

RANGE_BUCKET_COL = "_slice"

_BUCKETS_PER_TASK = 16


def assign_range_buckets(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition by ``order`` and add each row's partition ID as its bucket.

    Partition boundaries are nondeterministic, so materialize the result before reading it more than once.
    """
    return df.repartitionByRange(*order).withColumn(
        RANGE_BUCKET_COL, F.spark_partition_id()
    )


def repartition_by_range_bucket(bucketed_df: DataFrame) -> DataFrame:
    """Partition by bucket ID for per-bucket windows. Hashing could put several buckets of a large group in one task."""
    return bucketed_df.repartitionById(
        get_shuffle_partitions(bucketed_df.sparkSession), RANGE_BUCKET_COL
    )


def add_row_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    within: Mapping[str, Sequence] | None = None,
    output: str = "pos",
) -> DataFrame:
    """Add zero-based row numbers sorted by ``order``, shuffling the rows only once.

    ``within`` filters a column to the listed values and restarts the numbering for each, for example
    ``{"field": fields}``. Listing the values limits the summary to one row per bucket and value. For
    groups that cannot be enumerated, compute a running count with ``add_preceding_aggregates``.
    """
    group_cols = list(within or {})
    for column in group_cols:
        df = df.filter(F.col(column).isin(list(within[column])))
    sorted_df = assign_range_buckets(df, [*group_cols, *order]).sortWithinPartitions(
        *group_cols, *order
    )
    numbered_df = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    bucket_stats_df = numbered_df.groupBy(RANGE_BUCKET_COL, *group_cols).agg(
        F.expr("count(*) AS _n"), F.expr("min(_serial) AS _first")
    )
    # Only this summary (one row per bucket and listed value) is coalesced into a single partition.
    running_count = F.sum("_n").over(
        Window.partitionBy(*group_cols).orderBy(RANGE_BUCKET_COL)
    )
    offsets_df = bucket_stats_df.coalesce(1).select(
        RANGE_BUCKET_COL,
        *group_cols,
        (running_count - F.expr("_n + _first")).alias("_shift"),
    )
    joined_df = numbered_df.join(
        F.broadcast(offsets_df), [RANGE_BUCKET_COL, *group_cols]
    )
    return joined_df.select(*df.columns, F.expr("_serial + _shift").alias(output))


def add_shuffled_positions(df: DataFrame, key_col: str, *seeds: int) -> DataFrame:
    """Add ``pos``, the zero-based position in a seeded random order, and ``n_rows``, the total row count.

    Hashes are uniformly distributed, so hash buckets replace range buckets and no materialization is
    needed. Buckets use the leading bits of the hash, so the bucket count does not affect the order.
    """
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    key_hash = random_long(key_col, *seeds)
    bucketed_df = df.withColumn(
        RANGE_BUCKET_COL, F.shiftright(key_hash, 64 - bucket_bits)
    )
    # Only the per-bucket counts are coalesced into a single partition.
    offsets_df = (
        bucketed_df.groupBy(RANGE_BUCKET_COL)
        .count()
        .coalesce(1)
        .selectExpr(
            RANGE_BUCKET_COL,
            f"sum(count) OVER (ORDER BY {RANGE_BUCKET_COL}) - count AS _offset",
            "sum(count) OVER () AS n_rows",
        )
    )
    ranked_df = bucketed_df.withColumn(
        "_rank",
        F.row_number().over(
            Window.partitionBy(RANGE_BUCKET_COL).orderBy(key_hash, key_col)
        ),
    )
    joined_df = ranked_df.join(F.broadcast(offsets_df), RANGE_BUCKET_COL)
    return joined_df.select(*df.columns, F.expr("_offset + _rank - 1 AS pos"), "n_rows")


def add_preceding_aggregates(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima of SQL expressions within each group, excluding the current row.

    For the first row of a group, sums are 0 and maxima are null.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    agg_exprs = {
        name: agg_funcs[name](F.expr(expr)) for name, expr in {**sums, **maxima}.items()
    }
    bucketed_df = materialize(assign_range_buckets(df, [*group, *order]))
    partition_cols = [RANGE_BUCKET_COL, *group]

    bucket_window = _preceding_rows_window(group, [RANGE_BUCKET_COL])
    prefix_exprs = [
        agg_func(name).over(bucket_window).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    # Only the first group in a bucket can start in an earlier bucket, so at most one row per bucket remains.
    prefix_aggs_df = (
        bucketed_df.groupBy(*partition_cols)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(
            *partition_cols,
            *prefix_exprs,
            F.count("*").over(bucket_window).alias("_earlier_slices"),
        )
        .filter("_earlier_slices > 0")
        .select(F.struct(*partition_cols, *agg_exprs).alias("_carried"))
    )
    join_condition = [
        F.col(key).eqNullSafe(F.col(f"_carried.{key}")) for key in partition_cols
    ]

    row_window = _preceding_rows_window(partition_cols, order)
    local_aggs_df = repartition_by_range_bucket(bucketed_df).withColumns(
        {name: expr.over(row_window) for name, expr in agg_exprs.items()}
    )
    return local_aggs_df.join(
        F.broadcast(prefix_aggs_df), join_condition, "left"
    ).select(
        *df.columns,
        *(
            (F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}")).alias(name)
            for name in sums
        ),
        *(F.greatest(name, f"_carried.{name}").alias(name) for name in maxima),
    )


def _preceding_rows_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def get_top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    output: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark pushes the limit below the shuffle, so large groups are pruned in each task first. This only
    applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``, so a larger ``k`` raises ``ValueError``.
    """
    max_k = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not 1 <= k <= max_k:
        raise ValueError(f"k must be from 1 to {max_k}, not {k}")
    ranked_df = df.withColumn(
        output, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked_df.filter(F.col(output) <= k)
