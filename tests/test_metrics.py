"""Tests that check metrics against worked examples and approximations against exact values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktable.operators import metrics, vocabulary
from clicktable.plans import encoding, evaluation
from clicktable.plans.shared_sql import OUTCOMES_CTE, quality
from tests.compare import assert_same_rows, brute_force_auc, run_sql, read_table_rows


def _create_outcomes_df(spark, rows):
    return spark.createDataFrame(rows, "task string, y double, p double")


def test_metrics_match_worked_example(spark):
    rows = [
        ("a", 1.0, 0.9),
        ("a", 0.0, 0.5),
        ("a", 1.0, 0.5),
        ("a", 0.0, 0.1),
        ("a", 1.0, float("nan")),
    ]
    rows += [("one class", 1.0, 0.0), ("no rows", 2.0, 0.5), ("no rows", None, None)]
    actual_df = metrics.evaluate(
        _create_outcomes_df(spark, rows), ["auc", "acc", "logloss"], ["task"]
    ).orderBy("task")
    assert [tuple(row) for row in actual_df.collect()] == [
        ("a", 4, 1, 2, 0.875, 0.75, pytest.approx(-np.log(0.9 * 0.5) / 2)),
        ("no rows", 0, 2, 0, None, None, None),
        ("one class", 1, 0, 1, None, 0.0, pytest.approx(-np.log(1e-7))),
    ]


def test_empty_input_returns_one_row_with_null_metrics(spark):
    assert tuple(
        metrics.evaluate(_create_outcomes_df(spark, []), ["auc", "mse"]).first()
    ) == (0, 0, 0, None, None)


@pytest.mark.parametrize("batch_size", [1, 4])
def test_batch_metrics_handle_duplicates_across_batch_boundaries(
    spark, as_if_large, batch_size
):
    repeat_counts = [4, 1, 3, 9, 1, 14, 2, 1, 8, 5, 3, 2]
    rows = [
        ("ctr", float(n % 2), n * 7 % 10 / 10, n)
        for n, count in enumerate(repeat_counts)
        for _ in range(count)
    ]
    batches = [
        np.array([row[1:3] for row in rows[start : start + batch_size]]).T
        for start in range(0, len(rows), batch_size)
    ]
    aucs = [brute_force_auc(y, p) for y, p in batches if len(set(y)) == 2]
    expected = {
        "task": "ctr",
        "n_batches": len(batches),
        "auc": np.mean(aucs) if aucs else None,
        "mae": np.mean([np.mean(abs(p - y)) for y, p in batches]),
    }
    outcomes_df = spark.createDataFrame(rows, "task string, y double, p double, id int")
    assert_same_rows(
        metrics.compute_batch_mean_metrics(
            outcomes_df, "id", batch_size, ["auc", "mae"]
        ),
        [expected],
    )


def test_approx_auc_is_close_to_exact(spark, small_dir):
    statement = f"WITH {OUTCOMES_CTE}, {quality('outcomes', 'task')} SELECT task, n, positives, auc FROM quality"
    exact_rows = run_sql(f"{statement} ORDER BY task", small_dir)
    approx_df = evaluation.auc_approx(spark, small_dir)
    expected = [
        row | {"auc": pytest.approx(row["auc"], abs=0.002)} for row in exact_rows
    ]
    assert [row.asDict() for row in approx_df.orderBy("task").collect()] == expected


def test_approx_auc_handles_tightly_clustered_scores(spark):
    clustered_df = spark.range(60_000).selectExpr(
        "DOUBLE(id % 7 = 0) AS y",
        "IF(id % 3 = 0, 0.3, 0.3 + 1e-15 * (pmod(hash(id), 9000) + 4000 * y)) AS p",
    )
    exact_auc = metrics.evaluate(clustered_df, ["auc"]).first().auc
    assert exact_auc > 0.6 and metrics.estimate_auc(
        clustered_df
    ).first().auc == pytest.approx(exact_auc, abs=0.002)


def test_approx_cardinalities_match_exact(spark, awkward_dir):
    exact_rows = run_sql(
        f"SELECT field, cardinality AS estimate FROM ({encoding.FIELD_CARDINALITIES_SQL})",
        awkward_dir,
    )
    assert_same_rows(
        encoding.field_cardinalities_approx(spark, awkward_dir), exact_rows
    )


@pytest.mark.parametrize("count", [20_000, 150_000])
def test_approx_cardinality_is_independent_of_duplicates_and_row_order(spark, count):
    tokens_df = spark.range(count).selectExpr("hex(id) AS word")
    variants = (
        tokens_df,
        tokens_df.coalesce(1),
        tokens_df.union(tokens_df).repartition(7),
    )
    (estimate,) = {
        vocabulary.estimate_cardinalities(df, ["word"]).first().estimate
        for df in variants
    }
    assert estimate == pytest.approx(count, rel=0.03)


def test_approx_clip_thresholds_are_within_rank_tolerance(spark, awkward_dir):
    rows = read_table_rows(awkward_dir, "impressions")
    for field, n, threshold in encoding.dense_clip_points_approx(
        spark, awkward_dir
    ).collect():
        values = np.array([row[field] for row in rows if row[field] is not None])
        assert n == len(values)
        if n == 0:
            assert threshold is None
        else:
            assert (
                threshold in values
                and sum(values < threshold) <= 0.951 * n + 1
                and sum(values <= threshold) >= 0.949 * n - 1
            )


def test_supports_custom_metric_and_loss(spark):
    outcomes_df = _create_outcomes_df(
        spark, [("a", 1.0, 0.75), ("a", 0.0, 0.5), ("b", 1.0, 0.25)]
    )
    max_abs_error = metrics.make_aggregate_metric(lambda y, p: F.max(F.abs(y - p)))
    per_task = metrics.compute_metric_per_group(
        outcomes_df, ["task"], max_abs_error
    ).collect()
    assert sorted(map(tuple, per_task)) == [("a", 2, 1, 0.5), ("b", 1, 1, 0.75)]
    task_types = {"a": "binary", "absent": "regression"}
    actual_df = metrics.compute_multitask_loss(
        outcomes_df, task_types, [lambda y, p: 4 * p, "mae"]
    ).orderBy("task")
    assert list(map(tuple, actual_df.collect())) == [
        ("a", 2, 5.0, 2.5, 5.0),
        ("absent", 0, 0.0, None, 5.0),
    ]
    with pytest.raises(ValueError, match="one loss each"):
        metrics.compute_multitask_loss(outcomes_df, task_types, ["mse"])
    with pytest.raises(ValueError, match="unknown metric"):
        metrics.evaluate(outcomes_df, ["f1"])
