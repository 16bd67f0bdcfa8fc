"""Tests for saving complete models, reloading them from a path alone, and fine-tuning stored weights."""

import json
from math import ceil

import numpy as np
import pytest

from clicktable.cli import main
from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS
from clicktable.features import HISTORY, ITEM, USER
from clicktable.jobs.training import train_with_holdout
from clicktable.models.description import serialize, deserialize
from clicktable.models.registry import ARCHITECTURES, architecture
from clicktable.plans import custom, networks, training
from clicktable.sources.tables import read_table
from tests.compare import assert_same_rows, brute_force_auc, rows_of, read_table_rows
from tests.formulas import load_embeddings_by_code, relu, sigmoid, load_tensors


@pytest.mark.parametrize("name", list(ARCHITECTURES))
def test_architecture_serialization_round_trip(name):
    model = architecture(
        name, [USER, ITEM, HISTORY], hidden=(5,), activation=custom.swish
    )
    restored = deserialize(json.loads(json.dumps(serialize(model))))
    assert type(restored) is type(model) and serialize(restored) == serialize(model)
    np.testing.assert_equal(restored.starting_layers(0), model.starting_layers(0))


def test_deserialize_rejects_non_model_and_unimported_classes():
    with pytest.raises(ValueError, match="is no model"):
        deserialize({"class": "pathlib:Path", "fields": {}})
    with pytest.raises(ValueError, match="import that first"):
        deserialize({"class": "elsewhere:Network", "fields": {}})


def test_saved_model_metrics_match_original_models(spark, awkward_dir):
    def compute_metrics(model, query, table, task, output_col):
        scores = {
            row[0]: row[output_col] for row in query(spark, awkward_dir).collect()
        }
        y, p = np.array(
            [
                (row[task], scores[next(iter(row.values()))])
                for row in read_table_rows(awkward_dir, table)
            ]
        ).T
        logloss = -np.log(np.where(y == 1, p, 1 - p).clip(1e-7, 1 - 1e-7)).mean()
        metrics = {
            "logloss": logloss,
            "mse": np.mean((y - p) ** 2),
            "accuracy": np.mean((p > 0.5) == y),
        }
        return {
            "model": model,
            "task": task,
            "n": len(y),
            "auc": brute_force_auc(y, p),
            **metrics,
        }

    expected = [
        compute_metrics(
            "hybrid", networks.score_hybrid, "encoded_impressions", "label", "p"
        ),
        compute_metrics(
            "bi_pooling", networks.score_bi_pooling, "encoded_impressions", "label", "p"
        ),
        compute_metrics(
            "shared_bottom",
            networks.score_shared_bottom,
            "sequence_samples",
            "ctr",
            "p_ctr",
        ),
        compute_metrics(
            "shared_bottom",
            networks.score_shared_bottom,
            "sequence_samples",
            "ctcvr",
            "p_ctcvr",
        ),
    ]
    assert_same_rows(networks.evaluate_saved_models(spark, awkward_dir), expected)


def _crossing_loss_and_gradient(params, indices, dense, y):
    """Return the cross network's mean log loss and hand-derived gradients. The last embedding is zero, for unknown codes."""
    x = np.hstack([params["vec"][indices].reshape(len(y), -1), dense])
    z1 = x * (x @ params["k1"])[:, None] + params["b1"] + x
    z2 = x * (z1 @ params["k2"])[:, None] + params["b2"] + z1
    h1 = relu(x @ params["deep.w1"].T + params["deep.b1"])
    h2 = relu(h1 @ params["deep.w2"].T + params["deep.b2"])
    logit = (
        params["bias"]
        + dense @ params["dense"]
        + params["weight"][indices].sum(1)
        + np.hstack([z2, h2]) @ params["out"]
    )

    grad_logit = (sigmoid(logit) - y) / len(y)
    grad_z2, grad_h2 = np.hsplit(np.outer(grad_logit, params["out"]), [x.shape[1]])
    grad_h2 = grad_h2 * (h2 > 0)
    grad_h1 = grad_h2 @ params["deep.w2"] * (h1 > 0)
    grad_z1 = grad_z2 + np.outer((grad_z2 * x).sum(1), params["k2"])
    grad_x = (
        grad_z2 * (z1 @ params["k2"])[:, None]
        + grad_z1 * (x @ params["k1"] + 1)[:, None]
    )
    grad_x += np.outer((grad_z1 * x).sum(1), params["k1"]) + grad_h1 @ params["deep.w1"]
    grads = {
        "bias": grad_logit.sum(),
        "dense": grad_logit @ dense,
        "out": grad_logit @ np.hstack([z2, h2]),
    }
    grads |= {
        "k1": (grad_z1 * x).sum(1) @ x,
        "b1": grad_z1.sum(0),
        "k2": (grad_z2 * x).sum(1) @ z1,
        "b2": grad_z2.sum(0),
    }
    grads |= {
        "deep.w1": grad_h1.T @ x,
        "deep.b1": grad_h1.sum(0),
        "deep.w2": grad_h2.T @ h1,
        "deep.b2": grad_h2.sum(0),
    }
    for name, grad_per_field in (
        ("weight", grad_logit[:, None]),
        ("vec", grad_x[:, :104].reshape(-1, 26, 4)),
    ):
        grads[name] = np.zeros_like(params[name])
        np.add.at(grads[name], indices, grad_per_field)
        grads[name][-1] = 0
    return np.mean(np.logaddexp(0, logit) - y * logit), grads


def test_gradient_descent_with_per_group_regularization(
    spark, awkward_dir, as_if_large
):
    groups = {
        "linear": (0.1, 1, ["dense", "out", "weight"]),
        "embedding": (0, 2, ["vec"]),
        "cross": (0, 4, ["k1", "k2"]),
        "network": (0.2, 0.5, ["deep.w1", "deep.w2"]),
    }
    rows = read_table_rows(awkward_dir, "encoded_impressions")
    embeddings = load_embeddings_by_code(awkward_dir)
    index_by_key, params = {key: index for index, key in enumerate(embeddings)}, dict(
        load_tensors(awkward_dir, "cross")
    )
    for name, default in (("weight", 0.0), ("vec", [0.0] * 4)):
        params[name] = np.array(
            [*(entry[name] for entry in embeddings.values()), default]
        )
    indices = np.array(
        [
            [index_by_key.get((field, row[field]), -1) for field in SPARSE_COLUMNS]
            for row in rows
        ]
    )
    dense = np.array([[row[name] for name in DENSE_COLUMNS] for row in rows])
    y = np.array([row["label"] for row in rows])
    penalty_scale = ceil(len(rows) / 256) / len(rows)
    expected = []
    for epoch in range(6):
        loss, grads = _crossing_loss_and_gradient(params, indices, dense, y)
        group_stats = {}
        for group, (l1, l2, names) in groups.items():
            abs_sum, square_sum = (
                sum(np.sum(np.abs(params[name]) ** power) for name in names)
                for power in (1, 2)
            )
            group_stats[group] = {
                "abs_sum": abs_sum,
                "square_sum": square_sum,
                "penalty": l1 * abs_sum + l2 * square_sum,
            }
            grads |= {
                name: grads[name]
                + penalty_scale * (l1 * np.sign(params[name]) + 2 * l2 * params[name])
                for name in names
            }
        losses = {
            "logloss": loss,
            "objective": loss
            + penalty_scale * sum(stats["penalty"] for stats in group_stats.values()),
        }
        expected += [
            {"epoch": epoch, "weight_group": group, **stats, **losses}
            for group, stats in group_stats.items()
        ]
        params = {name: params[name] - 0.01 * grads[name] for name in grads}
    assert_same_rows(training.train_with_group_penalties(spark, awkward_dir), expected)
