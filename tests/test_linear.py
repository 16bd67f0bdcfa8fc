"""Tests for linear model weight updates and scoring options."""

import numpy as np
import pytest

from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS
from clicktable.jobs.scoring import update_linear_weights
from clicktable.operators import gradients
from clicktable.operators.linear import LinearWeights, linear_scores, mixture_scores
from clicktable.plans import linear
from clicktable.plans.custom import Momentum
from clicktable.plans.stored import load_layers
from clicktable.sources.tables import read_table
from tests.compare import assert_same_rows, read_table_rows
from tests.formulas import sigmoid, softmax


def _load_params_and_gradient_fn(spark, data_dir):
    """Return the stored parameters and a function that computes the mean log loss gradient."""
    rows = read_table_rows(data_dir, "encoded_impressions")
    layers = load_layers(spark, data_dir, "linear")
    params = {
        (row["field"], row["code"]): row["weight"]
        for row in read_table_rows(data_dir, "field_embeddings")
    }
    x = [
        [row[field] == code for field, code in params]
        + [row[name] for name in DENSE_COLUMNS]
        + [1]
        for row in rows
    ]
    params |= {
        (name, 0): weight for name, weight in zip(DENSE_COLUMNS, layers["dense"][0])
    }
    params["bias", 0] = layers["bias"].item()
    x, y = np.array(x, float), np.array([row["label"] for row in rows])
    return params, lambda w: x.T @ (sigmoid(x @ w) - y) / len(y)


def _exponential_moving_average(grads_newest_first, decay, power):
    return sum(
        (1 - decay) * decay**age * gradient**power
        for age, gradient in enumerate(grads_newest_first)
    )


def test_optimizers_match_reference_after_three_steps(spark, awkward_dir, as_if_large):
    initial_params, gradient_fn = _load_params_and_gradient_fn(spark, awkward_dir)
    final_weights = {}
    for name in ("sgd", "adam", "adagrad", "rmsprop"):
        w, grads = np.array(list(initial_params.values())), []
        for step in (1, 2, 3):
            grads.insert(0, gradient_fn(w) + 0.00001 * w)
            m_hat = _exponential_moving_average(grads, 0.9, 1) / (1 - 0.9**step)
            v_hat = _exponential_moving_average(grads, 0.999, 2) / (1 - 0.999**step)
            updates = {
                "sgd": 0.01 * grads[0],
                "adam": 0.001 * m_hat / (np.sqrt(v_hat) + 1e-8),
                "adagrad": 0.01
                * grads[0]
                / (np.sqrt(sum(g * g for g in grads)) + 1e-10),
                "rmsprop": 0.01
                * grads[0]
                / (np.sqrt(_exponential_moving_average(grads, 0.99, 2)) + 1e-8),
            }
            w = w - updates[name]
        final_weights[name] = w
    expected = [
        {
            "field": field,
            "code": code,
            **{name: w[index] for name, w in final_weights.items()},
        }
        for index, (field, code) in enumerate(initial_params)
    ]
    assert_same_rows(linear.optimizer_steps(spark, awkward_dir), expected)


def test_supports_custom_optimizer(spark, tiny_dir):
    impressions_df = read_table(spark, tiny_dir, "encoded_impressions")
    click_rate = np.mean(
        [row["label"] for row in read_table_rows(tiny_dir, "encoded_impressions")]
    )
    bias_df = spark.sql("SELECT 'bias' AS field, 0L AS code, 0D AS weight")
    first_grad = 0.5 - click_rate
    expected = -first_grad - (0.9 * first_grad + sigmoid(-first_grad) - click_rate)
    actual_df = gradients.run_optimizer_steps(
        impressions_df, "row_id", bias_df, {"own": Momentum(rate=1.0)}, steps=2
    )
    assert actual_df.first().own == pytest.approx(expected)
    with pytest.raises(ValueError, match="unknown optimizer"):
        gradients.run_optimizer_steps(
            impressions_df, "row_id", bias_df, {"other": "lion"}, steps=1
        )


def test_gradient_step_upserts_weights_and_preserves_unused_rows(spark, tmp_path):
    columns = [f"0D AS {name}" for name in DENSE_COLUMNS] + [
        f"1L AS {name}" for name in SPARSE_COLUMNS
    ]
    df = spark.range(1).selectExpr("id AS row_id", "1 AS label", *columns)
    stored_df = spark.sql(
        "VALUES ('c1', 1L, 0D), ('c1', 2L, 7D) AS t (field, code, weight)"
    )
    weights_df = update_linear_weights(
        df, "row_id", stored_df, str(tmp_path), rate=1.0
    ).read("weights")
    actual = {(row.field, row.code): row.weight for row in weights_df.collect()}
    assert (len(actual), actual["c1", 1], actual["c2", 1], actual["c1", 2]) == (
        41,
        0.5,
        0.5,
        7.0,
    )


def test_regularization_is_applied_per_weight_group(spark):
    groups = [
        gradients.RegularizationGroup(
            spark.sql("SELECT array(1D, -2D)"), l1=0.1, l2=0.01
        ),
        gradients.RegularizationGroup(spark.sql("SELECT array(3D)"), l2=1.0),
    ]
    scored_df = spark.sql("VALUES (0, 900D), (1, 900D), (0, -900D) AS t (label, logit)")
    actual = gradients.compute_epoch_objective(scored_df, groups, batch_size=2).first()
    assert tuple(actual) == pytest.approx(
        (3, 2, 900, 6, 14, 9.35, (900 + 2 * 9.35) / 3)
    )


def test_task_types_and_mixture_scores(spark):
    df = spark.sql("SELECT 1 AS row_id, 4L AS shop, 2L AS place, 0.5D AS price")

    def make_weights(field, code, column, dense, **options):
        weights_df = spark.sql(f"SELECT '{field}' AS field, {code}L AS code, {column}")
        return LinearWeights(
            weights_df, dense, fields=[field], counters=["price"], **options
        )

    place_weights = make_weights("place", 2, "-1F AS weight", [4.0], bias=0.25)
    assert (
        linear_scores(df, "row_id", place_weights, task="regression").first().p == 1.25
    )
    with pytest.raises(ValueError, match="unknown task"):
        linear_scores(df, "row_id", place_weights, task="ranking")

    region_weights = make_weights(
        "shop", 4, "array(1F, 2F) AS region_vec", [[0.0], [2.0]]
    )
    learner_weights = make_weights(
        "shop", 4, "array(-1F, 0F) AS region_vec", [[1.0], [1.0]]
    )
    actual = mixture_scores(
        df, "row_id", region_weights, learner_weights, place_weights
    ).first()
    assert actual.gates == pytest.approx(softmax([1, 3]))
    assert actual.p == pytest.approx(
        softmax([1, 3]) @ sigmoid(np.array([-0.5, 0.5])) * sigmoid(1.25)
    )
