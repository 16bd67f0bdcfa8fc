"""Deterministic splitting, batching and sharding. Each takes the name of a unique key column."""

from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.functions.seeded import HOLDOUT_FRACTION, held_out
from clicktable.operators.ordering import add_row_positions, add_shuffled_positions


def split_by_hash(
    df: DataFrame, key_col: str, seed: int = 2021, fraction: float = HOLDOUT_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, test)``, with approximately ``fraction`` of the rows in the test set.

    Requires no shuffle, and adding rows never changes the split of existing rows.
    """
    is_test = held_out(key_col, seed, fraction)
    return df.filter(~is_test), df.filter(is_test)


def _to_fraction(fraction: float) -> Fraction:
    """Convert to an exact ratio to avoid floating-point error, so that 0.2 of 15 rows is exactly 3."""
    if not 0 <= fraction <= 1:
        raise ValueError("a share lies within 0..1")
    return Fraction(fraction).limit_denominator(1_000_000)


def split_exact(
    df: DataFrame, key_col: str, seed: int = 2021, fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(fraction * n)`` random rows and ``train`` for the rest."""
    test_ratio = _to_fraction(fraction)
    split_expr = F.expr(
        f"IF(pos * {test_ratio.denominator} < n_rows * {test_ratio.numerator}, 'test', 'train')"
    )
    return add_shuffled_positions(df, key_col, seed).select(
        *df.columns, split_expr.alias("split")
    )


def split_tail(df: DataFrame, key_col: str, fraction: float = 0.25) -> DataFrame:
    """Add ``pos`` in key order, and ``split``: ``validation`` for the last ``fraction`` of rows, else ``train``."""
    train_size = int(df.count() * (1 - _to_fraction(fraction)))
    return add_row_positions(df, [key_col]).withColumn(
        "split", F.expr(f"IF(pos < {train_size}, 'train', 'validation')")
    )


def filter_by_positions(
    df: DataFrame, positions: range | Iterable[int] | DataFrame
) -> DataFrame:
    """Return the rows whose ``pos`` is in the given range, iterable, or DataFrame with a ``pos`` column."""
    if isinstance(positions, DataFrame):
        return df.join(positions, "pos", "left_semi").select(*df.columns)
    if isinstance(positions, range) and positions:
        low, high = sorted((positions[0], positions[-1]))
        return df.filter(
            f"pos BETWEEN {low} AND {high} AND (pos - {low}) % {abs(positions.step)} = 0"
        )
    return df.filter(F.col("pos").isin(list(positions)))


def shuffle_into_batches(
    df: DataFrame,
    key_col: str,
    batch_size: int,
    epochs: Iterable[int] = (1,),
    seed: int = 1024,
) -> DataFrame:
    """Return every row once per ``epoch`` with its ``batch_no`` and ``slot``, reshuffling for each epoch."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one row")

    def build_epoch_batches(epoch: int) -> DataFrame:
        return add_shuffled_positions(df, key_col, seed, epoch).select(
            F.lit(epoch).alias("epoch"),
            *df.columns,
            F.expr(f"pos DIV {batch_size} AS batch_no"),
            F.expr(f"INT(pos % {batch_size}) AS slot"),
        )

    return reduce(
        lambda acc, epoch_df: acc.unionByName(epoch_df),
        map(build_epoch_batches, epochs),
    )


def shard(df: DataFrame, key_col: str, workers: int, seed: int = 1024) -> DataFrame:
    """Shuffle the rows and assign them round-robin to a ``worker`` and ``slot``.

    Shards are padded to equal size by repeating rows from the start of the shuffled order. The repeated
    rows are flagged with ``is_padding``.
    """
    if workers < 1:
        raise ValueError("there must be at least one worker")
    last_padded_pos = f"(n_rows + {workers - 1}) DIV {workers} * {workers} - 1"
    padded_positions = F.expr(f"explode(sequence(pos, {last_padded_pos}, n_rows))")
    return (
        add_shuffled_positions(df, key_col, seed)
        .withColumn("place", padded_positions)
        .select(
            F.expr(f"INT(place % {workers}) AS worker"),
            F.expr(f"place DIV {workers} AS slot"),
            *df.columns,
            F.expr("place >= n_rows AS is_padding"),
        )
    )
