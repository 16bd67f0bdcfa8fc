"""Tests that broadcast and shuffle merges produce the same model and clean up intermediate results."""

import tracemalloc
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from clicktable.features import DenseFeature, SparseFeature, build_display_ad_features
from clicktable.models.blocks import BLOCK_COLUMN
from clicktable.models.factorized import DeepFM
from clicktable.models.scoring import score
from clicktable.models.weights import Weights, list_array
from clicktable.session import BROADCAST_LIMIT_KEY
from clicktable.sources.changes import UpsertTable
from clicktable.sources.storage import get_shared_dir
from clicktable.training.fitting import fit
from clicktable.training.settings import TrainingSettings
from clicktable.training.trainer import Trainer
from clicktable.training.worker import STEP_COL, FlatNetwork, Worker
from tests.compare import assert_same_rows, rows_of

_MODEL = DeepFM(
    [SparseFeature("shop"), SparseFeature("city"), DenseFeature("price")], hidden=(8,)
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(60).selectExpr(
        "id AS row_id",
        "id % 17 - 5 AS shop",
        "nullif(id % 4, 3) AS city",
        "id / 60 AS price",
        "id % 2 AS label",
    )


@pytest.mark.parametrize("sync_every", [1, 2])
def test_shuffle_merge_matches_broadcast_merge(rows, configure, sync_every):
    settings = TrainingSettings(
        batch_size=6 // sync_every, workers=6, sync_every=sync_every, rate=0.01, l2=0.01
    )
    expected = fit(_MODEL, rows, "row_id", settings).weights
    configure({BROADCAST_LIMIT_KEY: 600})
    actual = fit(_MODEL, rows, "row_id", settings).weights
    assert_same_rows(actual.embeddings, rows_of(expected.embeddings), 1e-7)
    for name, tensor in expected.layers.items():
        assert actual.layers[name] == pytest.approx(tensor, abs=1e-7)


def test_shuffle_merge_supports_model_without_embeddings(rows, configure):
    configure({BROADCAST_LIMIT_KEY: 1})
    model = replace(_MODEL, features=[DenseFeature("price")], linear_features=None)
    weights = fit(
        model,
        rows,
        "row_id",
        TrainingSettings(batch_size=10, sync_every=2, optimizer="sgd"),
    ).weights
    assert (weights.steps, weights.embeddings.count()) == (2, 0)


def test_epoch_retains_one_checkpoint_regardless_of_merge_count(spark, rows, configure):
    configure({BROADCAST_LIMIT_KEY: 600})
    get_shared_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    result = fit(
        _MODEL, rows, "row_id", TrainingSettings(batch_size=8, workers=2, sync_every=2)
    )
    assert (
        len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
        and result.weights.embeddings.count() == 20
    )


def test_small_merge_runs_one_spark_job(spark, rows):
    sc = spark.sparkContext

    def count_jobs(steps: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"{steps} steps")
        try:
            fit(
                _MODEL,
                rows,
                "row_id",
                TrainingSettings(batch_size=30 // steps, workers=2, sync_every=1),
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"{steps} steps"))

    assert count_jobs(10) - count_jobs(2) < 2 * 8


def test_scoring_between_merges_loads_only_referenced_embeddings(spark, rows):
    unused_df = spark.range(100, 5100).selectExpr(
        "'shop' AS field", "id AS code", "1F weight", "array_repeat(1F, 4) vec"
    )
    settings = TrainingSettings(batch_size=10, workers=2, sync_every=1)
    trainer = Trainer(_MODEL, settings, Weights(unused_df, _MODEL.starting_layers(0)))
    next(trainer.run(trainer.order(trainer.bind(rows, "row_id"), 60, 1), 60))
    required_weights = trainer.weights_for(rows)
    assert required_weights.steps == 1 and required_weights.embeddings.count() <= 20
    assert_same_rows(
        score(rows, "row_id", _MODEL, required_weights),
        rows_of(score(rows, "row_id", _MODEL, trainer.weights)),
    )


def test_lookup_avoids_table_shuffle_when_keys_exceed_broadcast_limit(
    spark, configure, capsys
):
    configure({BROADCAST_LIMIT_KEY: 12_800, "spark.sql.autoBroadcastJoinThreshold": -1})
    table = UpsertTable(spark.range(20_000).selectExpr("id", "0 AS version"), ["id"])
    table.update(spark.range(0, 20_000, 2).selectExpr("id", "1 AS version"))
    actual_df = table.rows_among(spark.range(1000))
    versions = dict(actual_df.collect())
    assert set(range(1000)) <= set(versions) and len(versions) < 4000
    assert all(version == 1 - key % 2 for key, version in versions.items())
    actual_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_gradient_memory_stays_bounded_as_batch_grows():
    model = DeepFM(build_display_ad_features(), hidden=(8,))
    layers = model.starting_layers(0)
    flat_network = FlatNetwork(layers, np.float64)
    embeddings = pa.table(
        {
            "table": np.arange(26),
            "code": [0] * 26,
            "values": list_array(np.full((26, 5), 0.01)),
        }
    )

    def measure_mean_gradient_and_peak_memory(num_rows: int) -> tuple[np.ndarray, int]:
        list_columns = {
            "_labels": np.ones((num_rows, 1)),
            "_ids": np.zeros((num_rows, 26), int),
            "_dense": np.ones((num_rows, 13)),
        }
        scalar_columns = dict.fromkeys(
            ["_key", "pos"], np.arange(num_rows)
        ) | dict.fromkeys([BLOCK_COLUMN, STEP_COL], np.ones(num_rows, int))
        block = pa.table(
            scalar_columns
            | {name: list_array(matrix) for name, matrix in list_columns.items()}
        )
        worker = Worker(model, TrainingSettings(), flat_network, block, embeddings)
        tracemalloc.start()
        try:
            return (
                worker.gradient_report(flat_network.join(layers)).numbers / num_rows,
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    (expected, small_batch_peak), (actual, large_batch_peak) = map(
        measure_mean_gradient_and_peak_memory, (8192, 33_000)
    )
    assert (
        actual == pytest.approx(expected, rel=1e-9)
        and large_batch_peak < 1.5 * small_batch_peak
    )
