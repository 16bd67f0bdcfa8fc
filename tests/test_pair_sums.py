"""Tests that weighted pairwise products match the naive implementation while using less memory."""

import tracemalloc

import numpy as np
import pytest

from clicktable.features import SparseFeature, build_display_ad_features, filter_by_type
from clicktable.models.inputs import Batch
from clicktable.models.interactions import CrossAttention
from clicktable.models.layers import Layers, gather_field_pairs
from clicktable.models.tensor import Tensor, compute_gradients, weighted_pair_sums


@pytest.mark.parametrize("fields", [1, 2, 26])
def test_pair_sums_and_gradients_match_naive_implementation(fields):
    rng = np.random.default_rng(0)
    num_pairs = fields * (fields - 1) // 2
    operands = [
        Tensor(rng.normal(size=shape), True)
        for shape in [(20, fields, 16)] * 2 + [(num_pairs, 16)]
    ]
    left, right = gather_field_pairs(*operands[:2])
    expected = (left * right * operands[2]).sum()
    actual = weighted_pair_sums(*operands)
    np.testing.assert_allclose(actual.value, expected.value, atol=1e-12)
    scales = rng.normal(size=(20, num_pairs))
    for actual_grad, expected_grad in zip(
        compute_gradients(actual * scales, operands),
        compute_gradients(expected * scales, operands),
    ):
        np.testing.assert_allclose(actual_grad, expected_grad, atol=1e-12)


def test_cross_attention_does_not_materialize_all_pairwise_products():
    model = CrossAttention(
        filter_by_type(build_display_ad_features(64), SparseFeature), hidden=(8,)
    )
    num_rows = 64
    layers = Layers(model.starting_layers(0), noise=np.random.default_rng(0))
    batch = Batch(
        model.layout(),
        Tensor(np.ones((num_rows, 26, 64)), True),
        np.ones((num_rows, 26), bool),
        np.ones((num_rows, 0)),
    )
    tracemalloc.start()
    try:
        model.forward(layers, batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * model.blocks * num_rows * 325 * 64 * 8
