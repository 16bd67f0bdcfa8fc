"""Tests for model forward passes and validation of architecture settings."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from clicktable.features import (
    CONTEXT,
    HISTORY,
    ITEM,
    USER,
    DenseFeature,
    ListFeature,
    SparseFeature,
)
from clicktable.models.base import Task
from clicktable.models.inputs import Batch
from clicktable.models.layers import Layers
from clicktable.models.registry import architecture
from clicktable.models.tensor import Tensor
from tests.formulas import Tensors, relu, sigmoid, softmax

_SPARSE_FEATURES = [USER, ITEM, SparseFeature("shop"), SparseFeature("city")]
_EMBEDDED_FEATURES = [
    *_SPARSE_FEATURES,
    replace(HISTORY, width=3),
    ListFeature("tags", width=2, pooling="max"),
]
_ALL_FEATURES = [
    *_EMBEDDED_FEATURES,
    ListFeature("unclicked", table="item_id", width=3, pooling="sum"),
    CONTEXT,
]
ARCHITECTURES_WITHOUT_DENSE = ("pair_attention", "convolution", "cross_attention")


def _make_random_inputs(model, rng, rows=5):
    layout = model.layout()
    valid_mask = rng.random((rows, len(layout.slot_tables))) < 0.8
    embeddings = rng.normal(0, 0.5, (*valid_mask.shape, layout.width))
    return embeddings, valid_mask, rng.random((rows, layout.dense_width))


def _predict_single_row(model):
    """Score one random row and return its embeddings, dense values, the model parameters and the prediction."""
    embeddings, valid_mask, dense = _make_random_inputs(
        model, np.random.default_rng(5), rows=1
    )
    initial_weights = model.starting_layers(2, label_means=[0.3])
    params = Tensors([])
    params.update({name: array.squeeze() for name, array in initial_weights.items()})
    prediction = model.forward(
        Layers(initial_weights),
        Batch(model.layout(), Tensor(embeddings), valid_mask, dense),
    )["p"]
    return embeddings[0], dense[0], params, prediction.value.item()


def test_cross_attention_attends_only_to_current_and_later_fields():
    embeddings, _, params, prediction = _predict_single_row(
        architecture("cross_attention", _SPARSE_FEATURES, heads=2)
    )
    interactions = []
    for block in "12":
        query, key, value = (
            embeddings @ params[projection + block].T
            for projection in ("query", "key", "value")
        )
        for pair_index, (i, j) in enumerate(combinations(range(len(embeddings)), 2)):
            heads = [
                softmax(key[i:, h] @ query[i, h] / 2**0.5) @ value[i:, h]
                for h in ([0, 1], [2, 3])
            ]
            interactions.append(
                np.sum(
                    relu(np.concatenate(heads))
                    * embeddings[j]
                    * params["pair" + block][pair_index]
                )
            )
    assert prediction == pytest.approx(
        sigmoid(
            params["bias"] + params.head(np.concatenate([interactions, *embeddings]))
        )
    )


def test_index_value_model_scales_embeddings_by_dense_values():
    embeddings, dense, params, prediction = _predict_single_row(
        architecture("index_value", [*_SPARSE_FEATURES, CONTEXT])
    )
    fields = [*(params["dense_vec"] * dense[:, None]), *embeddings[:, 1:]]
    deep_term = params.network("deep", np.concatenate(fields), lambda z, layer: z).sum()
    pairwise_term = sum(a @ b for a, b in combinations(fields, 2))
    assert prediction == pytest.approx(
        sigmoid(
            params["bias"]
            + params["dense"] @ dense
            + embeddings[:, 0].sum()
            + pairwise_term
            + deep_term
        )
    )


def test_softmax_is_numerically_stable_across_row_scales():
    probabilities = (
        Tensor(np.array([[1000.0, 1000.0], [-1000.0, -1000.0 + np.log(3)]]))
        .softmax()
        .value
    )
    assert probabilities == pytest.approx(np.array([[0.5, 0.5], [0.25, 0.75]]))


def test_mixed_embedding_dims_are_accepted_by_deep_but_not_pairwise_models():
    features = [USER, SparseFeature("city", vocab_size=1000, dim=None), CONTEXT]
    assert architecture("wide_deep", features).starting_layers(0)["deep.w1"].shape == (
        256,
        4 + 30 + 3,
    )
    with pytest.raises(ValueError, match="one vector size"):
        architecture("hybrid", features).starting_layers(0)


@pytest.mark.parametrize(
    "name, features, options, complaint",
    [
        ("transformer", _ALL_FEATURES, {}, "unknown architecture"),
        ("hybrid", [], {}, "sparse or dense"),
        ("hybrid", _ALL_FEATURES, {"activation": "gelu"}, "unknown activation"),
        ("pair_attention", _ALL_FEATURES, {}, "dense features"),
        ("convolution", _ALL_FEATURES, {}, "dense features"),
        ("input_aware", [DenseFeature("price")], {}, "sparse features"),
        ("field_attention", _ALL_FEATURES, {"heads": 3}, "do not divide"),
        ("region_mixture", _ALL_FEATURES, {"regions": 1}, "two regions"),
        (
            "history_attention",
            [ITEM, replace(HISTORY, length_name=None)],
            {},
            "length column",
        ),
        (
            "click_then_convert",
            _ALL_FEATURES,
            {"tasks": [Task("a"), Task("b", "regression")]},
            "two binary",
        ),
        ("shared_bottom", _ALL_FEATURES, {"tasks": [Task("a")]}, "two tasks"),
        (
            "layered_experts",
            _ALL_FEATURES,
            {"tasks": [Task("a"), Task("b", "multiclass")]},
            "unknown task",
        ),
        ("gated_experts", _ALL_FEATURES, {"experts": 1}, "two experts"),
    ],
)
def test_rejects_invalid_settings(name, features, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        architecture(name, features, **options).starting_layers(0)
