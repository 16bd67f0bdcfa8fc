"""Tests that range-bucketed row numbering, running totals and lookups match plain windows and joins on skewed data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktable.operators.lookup import LookupTable
from clicktable.operators.ordering import (
    RANGE_BUCKET_COL,
    assign_range_buckets,
    add_row_positions,
    add_preceding_aggregates,
    add_shuffled_positions,
    get_top_k_per_group,
)
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a DataFrame where half the rows share one group key and a quarter have a null key."""
    return spark.range(400).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 4 = 1 THEN id % 11 END AS team",
        "pmod(hash(id), 9) AS turn",
        "nullif(id % 5, 0) AS value",
    )


def test_skewed_group_spans_multiple_range_buckets(skewed):
    bucket_sizes = (
        assign_range_buckets(skewed, ["team", "turn", "id"])
        .groupBy(RANGE_BUCKET_COL)
        .count()
        .collect()
    )
    assert max(row["count"] for row in bucket_sizes) < 150


def test_row_positions_match_row_number(skewed):
    order_by = [F.desc("turn"), "id"]
    global_df = skewed.withColumn(
        "pos", F.row_number().over(Window.orderBy(*order_by)) - 1
    )
    assert_same_rows(add_row_positions(skewed, order_by), rows_of(global_df))
    per_team_df = skewed.withColumn(
        "pos", F.row_number().over(Window.partitionBy("team").orderBy(*order_by)) - 1
    )
    assert_same_rows(
        add_row_positions(skewed, order_by, {"team": [1, 5, 9]}),
        rows_of(per_team_df.filter("team IN (1, 5, 9)")),
    )
    assert add_row_positions(skewed.filter("id < 0"), order_by).count() == 0


@pytest.mark.parametrize("group", [[], ["team"]])
def test_preceding_aggregates_match_window_functions(skewed, group):
    window = (
        Window.partitionBy(*group)
        .orderBy("turn", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {
        "total": F.zeroifnull(F.sum("value").over(window)),
        "highest": F.max(F.expr("id * value")).over(window),
    }
    actual_df = add_preceding_aggregates(
        skewed,
        ["turn", "id"],
        group,
        sums={"total": "value"},
        maxima={"highest": "id * value"},
    )
    assert_same_rows(actual_df, rows_of(skewed.withColumns(aggregates)))


def test_shuffled_positions_depend_only_on_keys_and_seed(skewed, configure):
    expected = rows_of(add_shuffled_positions(skewed, "id", 7))
    assert sorted(row["pos"] for row in expected) == list(range(400))
    configure({"spark.sql.shuffle.partitions": 19})
    assert_same_rows(
        add_shuffled_positions(skewed.repartition(3, "team"), "id", 7), expected
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed, capsys):
    get_top_k_per_group(skewed, ["team"], ["id"], 3).explain()
    assert "3, Partial" in capsys.readouterr().out
    with pytest.raises(ValueError):
        get_top_k_per_group(skewed, ["team"], ["id"], 0)


@pytest.mark.parametrize(
    "hot_key", ["7", "-1", "NULL"], ids=["listed", "unlisted", "null"]
)
def test_large_lookup_preserves_rows_and_avoids_hot_key_skew(
    spark, as_if_large, hot_key
):
    lookup_df = spark.range(3000).selectExpr("id AS key", "id * 2 AS found")
    df = spark.range(12_000).selectExpr(
        "id", f"INT(IF(id % 2 = 0, {hot_key}, id % 4000)) AS key"
    )
    joined_df = LookupTable(lookup_df, ["key"]).attach(df)
    assert_same_rows(joined_df, rows_of(df.join(lookup_df, "key", "left")))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 4000
    )
