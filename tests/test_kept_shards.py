"""Check that a fit reuses the same shards across epochs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from clicktable.features import DenseFeature, SparseFeature
from clicktable.models.factorized import PiecewiseLinear
from clicktable.session import BROADCAST_LIMIT_KEY, ROWS_PER_BLOCK_KEY
from clicktable.sources.changes import UpsertTable
from clicktable.training.fitting import fit
from clicktable.training.settings import TrainingSettings
from tests.compare import assert_same_rows, rows_of

_MODEL = PiecewiseLinear(
    [SparseFeature("shop"), SparseFeature("city"), DenseFeature("price")]
)


@pytest.mark.parametrize(("block_rows", "lookups"), [(1000, 1), (6, 4)])
def test_embedding_lookup_repeats_only_for_multi_chunk_epochs(
    spark, configure, monkeypatch, block_rows, lookups
):
    train_df = spark.range(0, 24, 1, 1).selectExpr(
        "id", "id % 17 shop", "id % 3 city", "id / 24 price", "id % 2 label"
    )
    settings = TrainingSettings(
        epochs=2, batch_size=3, workers=2, sync_every=2, rate=0.02, l2=0.1
    )
    expected = fit(_MODEL, train_df, "id", settings).weights
    calls = []
    original_lookup = UpsertTable.layers_among
    monkeypatch.setattr(
        UpsertTable,
        "layers_among",
        lambda table, keys: calls.append(keys) or original_lookup(table, keys),
    )
    configure({BROADCAST_LIMIT_KEY: 1, ROWS_PER_BLOCK_KEY: block_rows})
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    actual = fit(_MODEL, train_df, "id", settings).weights
    assert_same_rows(actual.embeddings, rows_of(expected.embeddings), 1e-7)
    assert (
        len(calls) == lookups
        and len(set(checkpoint_dir.iterdir()) - existing_checkpoints) <= settings.epochs
    )
