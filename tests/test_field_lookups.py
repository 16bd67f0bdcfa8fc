"""Check that multi-field lookups keep task memory low by using a single numeric key for every broadcast join."""

import re

import pytest
from clicktable.operators.lookup import FieldValues
from clicktable.plans import encoding, linear, networks
from clicktable.session import BROADCAST_LIMIT_KEY
from clicktable.sources.tables import read_table


@pytest.fixture
def lookup_plan(monkeypatch, capsys, configure):
    """Return a helper that runs a job up to its first field lookup and captures that lookup's physical plan."""
    configure({"spark.sql.maxMetadataStringLength": 2000})
    original_attach = FieldValues.attach

    class PlanCaptured(Exception):
        pass

    def explain_and_abort(lookup, rows, row_key):
        joined_df, value_exprs = original_attach(lookup, rows, row_key)
        joined_df.selectExpr(*value_exprs).explain()
        raise PlanCaptured("the lookup is planned")

    def capture_plan(job, *args) -> str:
        monkeypatch.setattr(FieldValues, "attach", explain_and_abort)
        with pytest.raises(Exception, match="the lookup is planned"):
            job(*args)
        return capsys.readouterr().out

    return capture_plan


def _broadcast_key_types(plan: str) -> set[str]:
    return set(
        re.findall(
            r"HashedRelationBroadcastMode\(List\(input\[\d+, (.*?), \w+\]\)", plan
        )
    )


def test_index_value_pairs_use_bigint_join_key(spark, tiny_dir, lookup_plan):
    assert _broadcast_key_types(
        lookup_plan(encoding.index_value_pairs, spark, tiny_dir)
    ) == {"bigint"}


def test_lookup_handles_hash_collisions(spark):
    # Spark's hash skips nulls, so these three tokens collide.
    tokens = [("a", None, None), (None, "a", None), (None, None, "a")]
    token_type = "struct<x string, y string, z string>"
    lookup_df = spark.createDataFrame(
        [("c", tokens[0], 1), ("c", tokens[1], 2)],
        f"field string, token {token_type}, id int",
    )
    df = spark.createDataFrame(
        list(enumerate([*tokens, None])), f"row_id int, c {token_type}"
    )
    assert df.filter("c IS NOT NULL").selectExpr("xxhash64(c)").distinct().count() == 1
    result_df = FieldValues(lookup_df, "token", "id", ["c"]).look_up(
        df, "row_id", "ids", "0"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, [1]),
        (1, [2]),
        (2, [0]),
        (3, [0]),
    ]


def test_linear_weights_use_bigint_join_key_in_short_join_chains_without_shuffle(
    spark, tiny_dir, lookup_plan
):
    plan = lookup_plan(linear.score_linear, spark, tiny_dir)
    assert (
        _broadcast_key_types(plan) == {"bigint"} and "ENSURE_REQUIREMENTS" not in plan
    )
    assert (
        max(chain.count("BroadcastHashJoin") for chain in plan.split("Coalesce")) == 4
    )


def test_holdout_encoding_uses_bigint_join_key(spark, tiny_dir, lookup_plan):
    assert _broadcast_key_types(
        lookup_plan(encoding.encode_holdout_from_train, spark, tiny_dir)
    ) == {"bigint"}


def test_training_table_uses_bigint_join_key(spark, tiny_dir, lookup_plan):
    assert _broadcast_key_types(
        lookup_plan(encoding.prepare_training_table, spark, tiny_dir)
    ) == {"bigint"}


def test_checkpoint_evaluation_uses_bigint_join_key(spark, tiny_dir, lookup_plan):
    assert _broadcast_key_types(
        lookup_plan(networks.evaluate_checkpoint, spark, tiny_dir)
    ) == {"bigint"}


def test_broadcast_joins_and_token_pruning_precede_sort_merge_join(
    spark, configure, capsys
):
    configure({BROADCAST_LIMIT_KEY: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    lookup_df = spark.range(103).selectExpr(
        "IF(id < 3, 'city', 'item') AS field", "STRING(id) AS token", "id + 1 AS id"
    )
    df = spark.range(2, 4).selectExpr(
        "id AS row_id", "STRING(id) AS city", "STRING(id) AS item"
    )
    result_df = FieldValues(lookup_df, "token", "id", ["item", "city"]).look_up(
        df, "row_id", "ids", "0"
    )
    result_df.explain()
    after_sort, before_sort = capsys.readouterr().out.split("SortMergeJoin [row_id", 1)
    assert (
        "Broadcast" not in after_sort
        and "city#" not in after_sort
        and "_digest0" in before_sort
    )
    assert dict(result_df.collect()) == {2: [0, 3], 3: [4, 0]}


def test_large_training_table_encodes_tokens_before_sort_merge_join(
    spark, tiny_dir, lookup_plan, configure
):
    configure({BROADCAST_LIMIT_KEY: 30_000, "spark.sql.autoBroadcastJoinThreshold": -1})
    plan = lookup_plan(encoding.prepare_training_table, spark, tiny_dir)
    after_sort, before_sort = plan.split("SortMergeJoin [row_id", 1)
    assert "Broadcast" not in after_sort and "_digest0" in before_sort
