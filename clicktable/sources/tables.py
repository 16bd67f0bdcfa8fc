"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS
from clicktable.session import get_parallelism
from clicktable.sources.storage import Location

_SMALLEST_SPLIT = 4 << 20
_LARGEST_SPLIT = 128 << 20
_FILES_PER_CORE = 4


def _impression_schema(dense_type: str, sparse_type: str) -> str:
    dense_fields = [f"{name} {dense_type}" for name in DENSE_COLUMNS]
    sparse_fields = [f"{name} {sparse_type}" for name in SPARSE_COLUMNS]
    return ", ".join(["row_id bigint", "label int", *dense_fields, *sparse_fields])


SCHEMAS = {
    "impressions": _impression_schema("int", "string"),
    "encoded_impressions": _impression_schema("double", "bigint"),
    "impression_lines": "line_id bigint, file_name string, raw_line string",
    "stream_messages": (
        "message_id bigint, topic string, partition_no int, sent_ts timestamp, received_ts timestamp, "
        "payload string"
    ),
    "ad_events": (
        "event_id bigint, event_ts timestamp, kind string, impression_id bigint, user_id bigint, "
        "item_id bigint"
    ),
    "sequence_samples": (
        "sample_id bigint, user_id bigint, item_id bigint, context array<double>, hist_item array<bigint>, "
        "neg_hist_item array<bigint>, seq_length int, cart_item array<bigint>, ctr int, ctcvr int, "
        "dwell double"
    ),
    "prediction_log": (
        "prediction_id bigint, scored_ts timestamp, task string, user_id bigint, item_id bigint, "
        "placement string, device string, y double, p double"
    ),
    "field_embeddings": (
        "field string, code bigint, weight float, vec array<float>, wide_vec array<float>, "
        "region_vec array<float>, pair_vec array<float>"
    ),
    "user_embeddings": "user_id bigint, weight float, vec array<float>",
    "item_embeddings": "item_id bigint, weight float, vec array<float>",
    "layer_weights": "model string, tensor string, row_no bigint, vec array<float>",
    "extra_layer_weights": "model string, tensor string, row_no bigint, vec array<float>",
    "feature_catalog": (
        "decl_id bigint, feature_set string, feature string, kind string, vocab_size bigint, dim int, "
        "width int, length_name string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a Parquet table with its declared schema.

    For compute-heavy queries, set ``spread_by`` to a unique key column. If the table has too few splits to use
    the whole cluster, it is repartitioned by that key across all cores. Otherwise its partitioning is unchanged.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if spread_by is not None and _is_underpartitioned(df, Location(spark, path)):
        return df.repartition(get_parallelism(spark), spread_by)
    return df


def _is_underpartitioned(df: DataFrame, location: Location) -> bool:
    num_cores = get_parallelism(df.sparkSession)
    num_files, size_bytes = location.files_and_bytes()
    if 4 * num_files > num_cores or size_bytes > num_cores * _LARGEST_SPLIT:
        return False
    # Only splits containing a row group produce rows. Counting them does not read any columns.
    return (
        size_bytes <= _SMALLEST_SPLIT
        or 4 * df.select(F.spark_partition_id()).distinct().count() <= num_cores
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with a few files per core in each micro-batch. File order is not guaranteed."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option(
        "maxFilesPerTrigger", _FILES_PER_CORE * get_parallelism(spark)
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
