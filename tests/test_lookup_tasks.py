"""Tests that large-table lookups scale their task count with input size, regardless of the shuffle partition setting."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.operators.lookup import FieldValues, LookupTable
from clicktable.plans import encoding
from clicktable.session import BROADCAST_LIMIT_KEY, BYTES_PER_TASK_KEY
from tests.compare import assert_same_rows, rows_of, run_sql


def _max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def _vocabulary(spark, num_tokens: int) -> DataFrame:
    return spark.range(num_tokens).selectExpr(
        "explode(array('item', 'shop')) AS field", "STRING(id) AS token", "id"
    )


# With 8 tokens, each field fits the broadcast limit alone but not combined. With 500, neither fits.
@pytest.mark.parametrize("tokens", [8, 500])
def test_encoding_partition_size_stays_bounded_as_input_grows(
    spark, as_if_large, configure, tokens
):
    configure({BYTES_PER_TASK_KEY: 40_000})
    encoder = FieldValues(_vocabulary(spark, tokens), "token", "id", ["item", "shop"])
    max_partition_sizes = []
    for num_rows in (6_000, 24_000):
        df = spark.range(num_rows).selectExpr(
            "id", f"STRING(id % {tokens}) AS item", "STRING(id % 7) AS shop"
        )
        encoded_df = encoder.look_up(df, "id", "ids", "-1").localCheckpoint()
        assert (
            encoded_df.filter(f"ids = array(id % {tokens}, id % 7)").count() == num_rows
        )
        max_partition_sizes.append(_max_partition_rows(encoded_df))
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_rare_key_join_partition_size_stays_bounded_as_input_grows(
    spark, as_if_large, configure
):
    configure({BYTES_PER_TASK_KEY: 80_000})
    weights = LookupTable(
        spark.range(3_000).selectExpr("id AS code", "2 * id AS weight"), ["code"]
    )
    max_partition_sizes = []
    for num_rows in (30_000, 120_000):
        joined_df = weights.attach(
            spark.range(num_rows).selectExpr("id", "id % 3000 AS code")
        ).localCheckpoint()
        assert joined_df.filter("weight = 2 * code").count() == num_rows
        max_partition_sizes.append(_max_partition_rows(joined_df))
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_lookup_with_null_and_duplicate_keys_is_independent_of_task_count(
    spark, as_if_large, configure
):
    encoder = FieldValues(_vocabulary(spark, 500), "token", "id", ["item", "shop"])
    df = spark.range(2_000).selectExpr(
        "nullif(id % 1500, 3) AS row_id",
        "STRING(id % 600) AS item",
        "STRING(nullif(id % 5, 0)) AS shop",
    )
    expected = rows_of(encoder.look_up(df, "row_id", "ids", "-1"))
    configure({BYTES_PER_TASK_KEY: 8_000})
    assert_same_rows(encoder.look_up(df, "row_id", "ids", "-1"), expected)


def test_prepare_training_table_matches_sql_with_many_tasks(
    spark, awkward_dir, as_if_large, configure
):
    configure({BROADCAST_LIMIT_KEY: 30_000, BYTES_PER_TASK_KEY: 20_000})
    expected = run_sql(encoding.PREPARE_TRAINING_TABLE_SQL, awkward_dir)
    assert_same_rows(encoding.prepare_training_table(spark, awkward_dir), expected)
