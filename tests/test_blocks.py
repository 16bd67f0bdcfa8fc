"""Check that the number of rows per scoring task stays bounded regardless of table size."""

import pyarrow as pa
from pyspark.sql import functions as F

from clicktable.features import SparseFeature
from clicktable.models.blocks import BLOCK_COLUMN, apply_to_blocks, plan_blocks
from clicktable.models.factorized import Linear
from clicktable.session import ROWS_PER_BLOCK_KEY


def test_each_task_gets_one_block_regardless_of_shuffle_partition_count(
    spark, configure
):
    configure({ROWS_PER_BLOCK_KEY: 100})
    layout, (num_tasks, block_expr) = Linear(
        [SparseFeature("shop")]
    ).layout(), plan_blocks(spark, 1600, "id")
    blocked_df = layout.bind(
        spark.range(1600).selectExpr("id", "id AS shop"), ["id"]
    ).withColumn(BLOCK_COLUMN, block_expr)
    embeddings_df = layout.pack(
        spark.range(1600).selectExpr("'shop' AS field", "id AS code", "1F AS weight")
    )
    sizes_df = apply_to_blocks(
        blocked_df,
        layout,
        embeddings_df,
        num_tasks,
        lambda rows, _: pa.table({"n": [len(rows)]}),
        "n bigint",
    )
    rows_per_task = dict(
        sizes_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .sum("n")
        .collect()
    ).values()
    assert sum(rows_per_task) == 1600 and max(rows_per_task) < 150
