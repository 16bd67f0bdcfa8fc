"""Tests that splits, batches, shards and seeded sampling are complete, balanced and deterministic."""

from collections import Counter
from math import ceil, sqrt

import numpy as np
import pytest

from clicktable.operators import events, splits
from clicktable.operators.embeddings import random_embeddings
from clicktable.plans import encoding, inputs
from clicktable.plans import events as event_plans
from clicktable.plans import splits as plans
from clicktable.plans.shared_sql import ACTIONS_CTE
from tests.compare import assert_same_rows, rows_of, run_sql, read_table_rows


def _is_uncorrelated(x, y) -> bool:
    return abs(np.corrcoef(x.rank(), y.rank())[0, 1]) < 5 / sqrt(len(x))


@pytest.mark.parametrize("count", [0, 1, 15, 16])
def test_exact_split_sizes(spark, count):
    assert splits.split_exact(spark.range(count), "id").where(
        "split = 'test'"
    ).count() == ceil(count / 5)


def test_exact_split_is_independent_of_label_and_position(spark, small_dir):
    result = plans.split_holdout_exact(spark, small_dir).toPandas()
    assert result.row_id.is_unique and sum(result.split == "test") == ceil(
        len(result) / 5
    )
    for subset in (
        result[result.label == 1],
        result.nsmallest(600, "row_id"),
        result.nlargest(600, "row_id"),
    ):
        assert abs(np.mean(subset.split == "test") - 0.2) < 2 / sqrt(len(subset))


def test_tail_split_and_filter_by_positions(spark):
    split_df = splits.split_tail(spark.range(0, 100, 10), "id")

    def collect_ids(df):
        return sorted(row.id for row in df.collect())

    assert collect_ids(split_df.where("split = 'validation'")) == [70, 80, 90]
    assert collect_ids(splits.filter_by_positions(split_df, range(2, 9, 3))) == [
        20,
        50,
        80,
    ]
    assert collect_ids(splits.filter_by_positions(split_df, [9, 0, 44])) == [0, 90]
    assert collect_ids(
        splits.filter_by_positions(split_df, spark.range(2).toDF("pos"))
    ) == [0, 10]
    assert collect_ids(splits.filter_by_positions(split_df, range(0))) == []


def test_batches_cover_all_rows_and_are_reshuffled_each_epoch(spark, small_dir):
    result = plans.shuffle_into_batches(spark, small_dir).toPandas()
    result["pos"] = result.batch_no * 1024 + result.slot
    positions = result.pivot(
        index="row_id", columns="epoch", values="pos"
    ).reset_index()
    assert (
        sorted(positions[1])
        == sorted(positions[2])
        == list(range(len(read_table_rows(small_dir, "impressions"))))
    )
    assert result.slot.max() == 1023
    assert _is_uncorrelated(positions[1], positions[2]) and _is_uncorrelated(
        positions[1], positions.row_id
    )


@pytest.mark.parametrize("count", [1, 5, 24, 29])
def test_shard_padding_wraps_around_to_first_rows(spark, count):
    sharded = sorted(
        splits.shard(spark.range(count), "id", 12).collect(),
        key=lambda row: (row.slot, row.worker),
    )
    indices = range(12 * ceil(count / 12))
    assert [(row.slot, row.worker, row.is_padding) for row in sharded] == [
        (*divmod(i, 12), i >= count) for i in indices
    ]
    assert sorted(row.id for row in sharded[:count]) == list(range(count))
    assert [row.id for row in sharded] == [sharded[i % count].id for i in indices]


def test_shards_are_random(spark, small_dir):
    result = (
        plans.shard_for_workers(spark, small_dir).where("NOT is_padding").toPandas()
    )
    assert _is_uncorrelated(result.slot * 12 + result.worker, result.row_id)


def test_negative_samples_are_known_items_not_clicked_by_user(spark, small_dir):
    clicks = run_sql(
        f"WITH {ACTIONS_CTE} SELECT event_id, user_id, item_id FROM clicks", small_dir
    )
    clicked = {(row["user_id"], row["item_id"]) for row in clicks}
    item_ids = {row["item_id"] for row in read_table_rows(small_dir, "item_embeddings")}
    result = event_plans.sample_negative_items(spark, small_dir)
    assert_same_rows(result.drop("neg_item_id"), clicks)
    assert all(
        row.neg_item_id in item_ids and (row.user_id, row.neg_item_id) not in clicked
        for row in result.collect()
    )


def test_negative_sampling_is_uniform_when_user_clicked_most_items(spark, as_if_large):
    # User 0 clicks all items except 0, 14 and 29, and user 1 clicks every item. Both also click an unknown item.
    events_df = spark.range(3100).selectExpr(
        "id AS event_id",
        "timestamp_seconds(0) AS event_ts",
        "'click' AS kind",
        "id % 2 AS user_id",
        "id % 31 AS item_id",
    )
    events_df = events_df.where("user_id = 1 OR item_id NOT IN (0, 14, 29)")
    items_df = spark.range(30).toDF("item_id")
    result = rows_of(events.sample_negatives(events_df, items_df))
    sample_counts = Counter((row["user_id"], row["neg_item_id"]) for row in result)
    assert sample_counts.pop((1, None)) == 1550
    assert sample_counts == pytest.approx(
        dict.fromkeys([(0, 0), (0, 14), (0, 29)], 1400 / 3), rel=0.15
    )
    assert_same_rows(
        events.sample_negatives(events_df.union(events_df).repartition(5), items_df),
        result,
    )


def test_initial_embeddings_are_normally_distributed_and_cover_every_code(
    spark, small_dir
):
    result = inputs.init_embedding_tables(spark, small_dir).toPandas()
    vocab_sizes = {
        row["field"]: row["cardinality"]
        for row in run_sql(encoding.FIELD_CARDINALITIES_SQL, small_dir)
    }
    assert result.groupby("field").code.agg(sorted).to_dict() == {
        f: list(range(n)) for f, n in vocab_sizes.items()
    }
    values = np.column_stack([result.weight, np.stack(result.vec)])
    assert abs(values.mean()) < 0.0005 / sqrt(values.size)
    assert values.std() == pytest.approx(0.0001, rel=0.05)
    assert 0.64 < np.mean(abs(values) < 0.0001) < 0.72
    assert len(np.unique(values)) == values.size
    assert np.abs(np.corrcoef(values.T) - np.eye(5)).max() < 0.08


def test_growing_vocabulary_preserves_existing_embeddings(spark):
    larger_vocab_df = random_embeddings(spark, {"z": 0, "b": 9, "a": 7}).where(
        "code < 3"
    )
    assert_same_rows(
        larger_vocab_df,
        rows_of(random_embeddings(spark, {"a": 3, "b": 3})),
        tolerance=0,
    )
