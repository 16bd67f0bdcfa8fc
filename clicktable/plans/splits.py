"""Queries that split, batch and shard the click log."""

from pyspark.sql import DataFrame, SparkSession

from clicktable.operators import splits
from clicktable.sources.tables import read_table


def _read_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions").select("row_id")


def split_holdout_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each row to a split, with exactly 20% (rounded up) in ``test``."""
    return splits.split_exact(
        read_table(spark, data_dir, "impressions").select("row_id", "label"), "row_id"
    )


def split_validation_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows in log order and assign the last 25% to the ``validation`` split."""
    return splits.split_tail(_read_row_ids(spark, data_dir), "row_id")


SPLIT_VALIDATION_TAIL_SQL = """
SELECT row_id, pos, IF(pos < 3 * n // 4, 'train', 'validation') AS split
FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS n FROM impressions)"""


def shuffle_into_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to a batch of 1024 and a position within it, for two independently shuffled epochs."""
    return splits.shuffle_into_batches(
        _read_row_ids(spark, data_dir), "row_id", batch_size=1024, epochs=(1, 2)
    )


def shard_for_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly distribute the rows across 12 equal-sized shards."""
    return splits.shard(_read_row_ids(spark, data_dir), "row_id", workers=12)
