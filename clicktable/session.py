"""Spark session helpers and accessors for the configuration used by operators."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BROADCAST_LIMIT_KEY = "spark.clicktable.broadcastBytes"
BYTES_PER_TASK_KEY = "spark.clicktable.bytesPerTask"
ROWS_PER_BLOCK_KEY = "spark.clicktable.rowsPerBlock"


def session_builder(app_name: str = "clicktable") -> SparkSession.Builder:
    """Return a builder with the default job configuration. Set the master and resources via ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast lookup table."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(64 << 20)))


def get_bytes_per_task(spark: SparkSession) -> int:
    """Return the target number of bytes each task sorts or regroups in a large lookup."""
    return int(spark.conf.get(BYTES_PER_TASK_KEY, str(64 << 20)))


def get_rows_per_block(spark: SparkSession) -> int:
    """Return the target number of rows a Python task holds in memory during scoring or training."""
    return int(spark.conf.get(ROWS_PER_BLOCK_KEY, "65536"))


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, using Arrow so that reading it needs no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
