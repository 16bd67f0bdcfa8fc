"""Check that scoring reuses the training shards after an epoch whose merges exceed the broadcast limit."""

from dataclasses import replace

import pytest

from clicktable.features import DenseFeature, SparseFeature
from clicktable.models import scoring
from clicktable.models.factorized import DeepFM, PiecewiseLinear
from clicktable.models.weights import Weights
from clicktable.session import BROADCAST_LIMIT_KEY
from clicktable.training.fitting import EpochState, fit
from clicktable.training.settings import TrainingSettings
from tests.compare import assert_same_rows, rows_of

_FEATURES = [SparseFeature("shop"), SparseFeature("city"), DenseFeature("price")]
_SETTINGS = TrainingSettings(epochs=2, batch_size=6, workers=2, sync_every=2, rate=0.02)


@pytest.fixture
def rows_and_validation(spark, configure):
    """Return training and validation DataFrames; validation has unseen ids below, between and above the training ids."""
    configure({BROADCAST_LIMIT_KEY: 1})
    shared_exprs = ["id", "nullif(id % 4, 3) city", "id / 24 price", "id % 2 label"]
    base_df = spark.range(0, 24, 1, 1)
    return base_df.selectExpr("id % 3 * 8 shop", *shared_exprs), base_df.selectExpr(
        "id - 3 shop", *shared_exprs
    )


@pytest.mark.parametrize(
    "model",
    [DeepFM(_FEATURES, hidden=(8,)), PiecewiseLinear(_FEATURES)],
    ids=["hybrid", "regions"],
)
def test_epoch_scoring_does_not_join_embedding_table(
    rows_and_validation, monkeypatch, model
):
    (train_df, validation_df), epoch_states = rows_and_validation, []
    with monkeypatch.context() as patch:
        patch.setattr(
            scoring,
            "apply_to_blocks",
            lambda *_: pytest.fail("the embedding table was joined"),
        )
        fit(
            model,
            train_df,
            "id",
            _SETTINGS,
            validation_df,
            ["logloss"],
            training_metrics=True,
            hooks=[epoch_states.append],
        )
    assert len(epoch_states) == 2
    for state in epoch_states:
        expected_df = scoring.score(
            validation_df, "id", model, state.weights, ["label"]
        )
        assert_same_rows(state.predictions, rows_of(expected_df), 1e-12)


def test_resumed_fit_scores_with_embeddings_absent_from_training_data(
    spark, rows_and_validation
):
    (train_df, validation_df), model = rows_and_validation, DeepFM(
        _FEATURES, hidden=(8,)
    )
    embeddings_df = spark.range(1, 8).selectExpr(
        "'shop' AS field", "id AS code", "1F weight", "array_repeat(1F, 4) vec"
    )
    initial_state = EpochState(
        0, Weights(embeddings_df, model.starting_layers(0)), [], None
    )
    final_state = fit(
        model,
        train_df,
        "id",
        replace(_SETTINGS, epochs=1),
        validation_df,
        resume=initial_state,
    )
    assert_same_rows(
        final_state.predictions,
        rows_of(
            scoring.score(validation_df, "id", model, final_state.weights, ["label"])
        ),
        1e-12,
    )
