"""Tests that large merges limit data transfer without changing the results."""

import numpy as np
import pyarrow as pa
import pytest

from clicktable.features import DenseFeature, SparseFeature
from clicktable.models import factorized
from clicktable.models.weights import init_weights, list_array
from clicktable.session import BROADCAST_LIMIT_KEY
from clicktable.sources.changes import UpsertTable
from clicktable.training import merging, packets, teams, worker
from clicktable.training.settings import TrainingSettings
from clicktable.training.trainer import Trainer
from tests.compare import assert_same_rows, rows_of

_FEATURES = [SparseFeature("shop"), SparseFeature("city"), DenseFeature("price")]


def test_consecutive_merges_share_one_lookup_and_expose_intermediate_weights(
    spark, configure, monkeypatch
):
    df = spark.range(0, 36, 1, 1).selectExpr(
        "id", "id % 17 shop", "id % 3 city", "id / 36 price", "id % 2 label"
    )
    model = factorized.DeepFM(_FEATURES, hidden=(8,))
    settings = TrainingSettings(batch_size=3, workers=2, sync_every=2, l2=0.1)

    def collect_weights_per_merge() -> list:
        trainer = Trainer(model, settings, init_weights(spark, model))
        return [
            trainer.weights
            for _ in trainer.run(trainer.order(trainer.bind(df, "id"), 36, 1), 36)
        ]

    expected = collect_weights_per_merge()
    lookup_calls = []
    original_lookup = UpsertTable.layers_among
    monkeypatch.setattr(
        UpsertTable,
        "layers_among",
        lambda table, keys: lookup_calls.append(keys) or original_lookup(table, keys),
    )
    configure({BROADCAST_LIMIT_KEY: 600})
    for actual_weights, expected_weights in zip(
        collect_weights_per_merge(), expected, strict=True
    ):
        assert_same_rows(
            actual_weights.embeddings, rows_of(expected_weights.embeddings), 1e-7
        )
        assert actual_weights.layers["bias"] == pytest.approx(
            expected_weights.layers["bias"], abs=1e-7
        )
    assert (len(expected), len(lookup_calls)) == (3, 1)


def _run_single_group_merge(
    model, optimizer: str
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the merged embeddings, the mean of the per-worker results, and the number of embedding values sent."""
    rng = np.random.default_rng(0)
    layers = model.starting_layers(0)
    pos = np.arange(240)
    flat_network = worker.FlatNetwork(layers)
    settings = TrainingSettings(optimizer=optimizer, l2=0.01, weight_decay=0.01)
    assignment = worker.MergeAssignment(model, settings, flat_network, len(pos))
    state_size = settings.rule().state_size
    list_columns = {
        "_ids": np.stack([pos % 211, pos % 2], 1),
        "_dense": pos[:, None] / 240,
        "_labels": pos[:, None] % 5 / 4,
    }
    scalar_columns = {
        "_key": pos,
        "pos": pos,
        worker.BLOCK_COLUMN: pos % 3,
        worker.STEP_COL: 5 + pos // 60,
    }
    rows = pa.table(
        scalar_columns
        | {name: list_array(matrix) for name, matrix in list_columns.items()}
    )
    keys = merging.get_used_keys(model.layout(), rows)
    network_state = (
        flat_network.join(layers),
        [0 * flat_network.join(layers)] * state_size,
    )
    initial_values = rng.random(
        (len(keys), model.layout().width * (1 + state_size)), np.float32
    )
    entries = merging.append_matrix_column(keys, initial_values).append_column(
        worker.PENALIZED_TO_COL, pa.repeat(2, len(keys))
    )

    accumulator = merging.KeyedAccumulator(keys)
    for _, worker_rows in packets.partition_table(rows, pos % 3):
        worker_entries = entries.take(
            merging.find_key_indices(
                merging.get_used_keys(model.layout(), worker_rows), entries
            )
        )
        report = assignment.report(worker_rows, worker_entries, *network_state)
        accumulator.add(report.keys, report.numbers)

    def group_by_kind(messages, **local_tables) -> dict:
        tables_by_kind = {
            kind: []
            for kind in (
                "request",
                "answer",
                "deferred",
                "embeddings",
                "network",
                "entries",
            )
        }
        for _, kind, table in messages:
            tables_by_kind[kind].append(table)
        return tables_by_kind | local_tables

    class FakeBroadcast:
        value = network_state

    shard = [entries.append_column("changed_at", pa.repeat(0, len(keys)))]
    requests = teams._request_embeddings(assignment, 1, 0, {"rows": [rows]})
    responses = list(
        teams._serve_embeddings(assignment, 0, group_by_kind(requests, entries=shard))
    )
    reports = list(
        teams._train_worker_group(
            assignment, 1, FakeBroadcast, 0, group_by_kind(responses, rows=[rows])
        )
    )
    (merged,) = group_by_kind(
        teams._merge_shard_updates(
            assignment, 8, 0, group_by_kind(reports, entries=shard)
        )
    )["entries"]
    values_sent = sum(
        merging.extract_matrix(table).size
        for _, kind, table in responses + reports
        if kind != "network"
    )
    return merging.extract_matrix(merged), accumulator.means(), values_sent


@pytest.mark.parametrize("optimizer", ["adam", "adagrad", "sgd"])
def test_optimizer_state_is_not_transferred_for_rare_ids(optimizer):
    model = factorized.DeepFM(_FEATURES, hidden=(8,))
    actual, expected, values_sent = _run_single_group_merge(model, optimizer)
    assert (
        np.array_equal(actual, expected)
        and values_sent < 2.3 * len(actual) * model.layout().width
    )


def test_compaction_skips_reading_values_of_fully_overwritten_base(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    table = UpsertTable(
        spark.range(9).selectExpr(
            "id", "IF(id < 0, 0, raise_error('read')) AS version"
        ),
        ["id"],
    )
    table.update(spark.range(9).selectExpr("id", "1 AS version"))
    table.compact()
    table.update(spark.range(5, 12).selectExpr("id", "2 AS version"))
    table.compact()
    assert sorted(map(tuple, table.rows().collect())) == [
        (key, 1 if key < 5 else 2) for key in range(12)
    ]


def test_embedding_packet_is_smaller_than_raw_values():
    rng = np.random.default_rng(0)
    keys = pa.table(
        {
            "table": np.zeros(5000, np.int32),
            "code": np.cumsum(rng.integers(1, 200, 5000)),
        }
    )
    values = rng.normal(0, 0.01, (5000, 5)).astype(np.float32)
    entries = merging.append_matrix_column(keys, values)
    (payload,) = packets.pack("answer", [(0, entries)])["content"].to_pylist()
    assert (
        packets.unpack([payload]) == [entries] and len(payload) < 0.97 * values.nbytes
    )


def test_piecewise_linear_model_sends_one_vector_each_way_per_rare_id():
    model = factorized.PiecewiseLinear(_FEATURES)
    actual, expected, values_sent = _run_single_group_merge(model, "adam")
    assert (
        np.array_equal(actual, expected)
        and values_sent < 2.3 * len(actual) * model.layout().width
    )


def test_linear_model_sends_one_scalar_each_way_per_rare_id():
    actual, expected, values_sent = _run_single_group_merge(
        factorized.Linear(_FEATURES), "adam"
    )
    assert np.array_equal(actual, expected) and values_sent < 2.3 * len(actual)
