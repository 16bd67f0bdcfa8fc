"""Tests that packet serialization is compact and lossless."""

import numpy as np
import pyarrow as pa
import pytest

from clicktable.models.weights import list_array
from clicktable.training import merging, packets


def _packed_size(kind: str, table: pa.Table) -> int:
    (payload,) = packets.pack(kind, [(0, table)])["content"].to_pylist()
    assert packets.unpack([payload]) == [table]
    return len(payload)


def test_sorted_keys_compress_to_under_one_byte_each():
    codes = 12 * np.cumsum(np.random.default_rng(0).integers(1, 17, 20_000))
    keys = pa.table({"table": np.zeros(len(codes), np.int32), "code": codes})
    assert _packed_size("request", keys) < 0.7 * len(codes)


def test_feature_ids_compress_to_near_minimal_byte_width():
    ids = np.random.default_rng(0).integers(0, 1 << 16, (1000, 26))
    assert (
        _packed_size(packets.ROWS_KIND, pa.table({"_ids": list_array(ids)}))
        < 2.1 * ids.size
    )


@pytest.mark.parametrize("kind", [packets.ROWS_KIND, "answer"])
def test_round_trip_preserves_extreme_codes_nulls_ragged_lists_and_slices(kind):
    columns = {
        "code": [2**63 - 1, -(2**63), 0] * 400,
        "name": ["a", None, ""] * 400,
        "ids": [[1, None, 3, -4], None, []] * 400,
        "share": [0.1, None, np.inf] * 400,
        "none": pa.array([[]] * 1200, pa.list_(pa.float64())),
    }
    table = merging.append_matrix_column(
        pa.table(columns), np.arange(3600.0).reshape(-1, 3)
    )
    for variant in (
        table,
        table.slice(7, 900),
        table.slice(0, 0),
        pa.concat_tables([table, table.slice(1)]),
    ):
        _packed_size(kind, variant)
