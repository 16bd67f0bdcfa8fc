"""Tests that distributed training matches reference calculations and satisfies its invariants."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clicktable.features import (
    CONTEXT,
    HISTORY,
    ITEM,
    USER,
    DenseFeature,
    SparseFeature,
)
from clicktable.functions.optimizers import OPTIMIZERS
from clicktable.jobs import training as jobs
from clicktable.models.base import Task
from clicktable.models.factorized import ClickModel, DeepFM, Linear
from clicktable.models.multitask import EntireSpaceMultiTask
from clicktable.models.registry import ARCHITECTURES, architecture
from clicktable.models.scoring import score
from clicktable.models.weights import Weights, init_weights
from clicktable.operators.splits import split_by_hash
from clicktable.session import ROWS_PER_BLOCK_KEY
from clicktable.sources import changes
from clicktable.sources.tables import read_table
from clicktable.sources.versions import VersionStore
from clicktable.training import trainer as trainer_module
from clicktable.training.fitting import EpochState, estimate_epochs_to_converge, fit
from clicktable.training.groups import get_weight_group
from clicktable.training.hooks import (
    EarlyStopping,
    Monitor,
    SaveCheckpoints,
    restore_epoch,
)
from clicktable.training.settings import TrainingSettings
from clicktable.training.trainer import Trainer
from tests.compare import assert_same_rows, rows_of
from tests.test_architectures import ARCHITECTURES_WITHOUT_DENSE

_FEATURES = [SparseFeature("shop"), SparseFeature("city"), DenseFeature("price")]
_SMALL_HYBRID = DeepFM(_FEATURES, hidden=(8,))


@pytest.fixture(scope="module")
def rows(spark):
    """Return 61 training rows, with a third skewed to one shop and some null cities."""
    return spark.range(61).selectExpr(
        "id AS row_id",
        "IF(id % 3 = 0, -5, id % 17) AS shop",
        "nullif(id % 4, 3) AS city",
        "id / 61 AS price",
        "INT(id % 3 = 0 OR id % 7 = 0) AS label",
    )


def _assert_same_weights(actual, expected, tolerance=1e-5):
    assert actual.steps == expected.steps
    assert_same_rows(actual.embeddings, rows_of(expected.embeddings), tolerance)
    for name, tensor in expected.layers.items():
        assert actual.layers[name] == pytest.approx(tensor, abs=tolerance)


@pytest.mark.parametrize("optimizer", list(OPTIMIZERS))
def test_gradient_averaging_matches_full_batch_update(rows, optimizer):
    model = Linear(_FEATURES)
    settings = TrainingSettings(
        2,
        batch_size=21,
        workers=3,
        sync_every=1,
        optimizer=optimizer,
        init_deviation=0.0,
    )
    settings = replace(settings, weight_decay=0.1)
    pdf = rows.toPandas()
    keys = [
        (field, code)
        for field in ("shop", "city")
        for code in pdf[field].dropna().unique()
    ]
    x = np.column_stack(
        [pdf[field] == code for field, code in keys] + [pdf.price, np.ones(len(pdf))]
    )
    initial_layers = model.starting_layers(settings.seed, [pdf.label.mean()])
    w = np.array(
        [0.0] * len(keys)
        + [initial_layers["dense"].item(), initial_layers["bias"].item()]
    )
    state = [np.zeros_like(w)] * settings.rule().state_size
    for step in (1, 2):
        gradient = (
            x.T @ (1 / (1 + np.exp(-x @ w)) - pdf.label.to_numpy()) / len(pdf) + 0.1 * w
        )
        w, state = settings.rule().update(w, gradient, state, step)

    weights = fit(model, rows, "row_id", settings).weights
    actual = {(row.field, row.code): row.weight for row in weights.embeddings.collect()}
    assert actual == pytest.approx(dict(zip(keys, w)), abs=1e-5)
    assert [
        weights.layers["dense"].item(),
        weights.layers["bias"].item(),
    ] == pytest.approx(w[-2:], abs=1e-5)


def test_synchronous_workers_match_single_worker_with_same_global_batch(
    rows, configure
):
    settings = TrainingSettings(
        batch_size=12, workers=1, rate=0.01, shuffle=False, init_deviation=0.1
    )
    single_worker = fit(_SMALL_HYBRID, rows, "row_id", settings).weights
    # A block size of eight rows splits the six steps into chunks, each with its own subset of the embeddings.
    configure({ROWS_PER_BLOCK_KEY: 8})
    multi_worker = fit(
        _SMALL_HYBRID,
        rows,
        "row_id",
        replace(settings, batch_size=4, workers=3, sync_every=1),
    ).weights
    _assert_same_weights(multi_worker, single_worker)


@pytest.mark.parametrize("sync_every", [1, 2, 500])
def test_each_row_is_used_once_per_epoch(rows, configure, sync_every):
    configure({ROWS_PER_BLOCK_KEY: 12})

    class CountingOptimizer:
        state_size = 0

        def update(self, weight, gradient, state, step):
            return weight + 1, ()

    model = Linear([SparseFeature("own")], tasks=[Task("label", "regression")])
    settings = TrainingSettings(
        2,
        batch_size=6,
        workers=3,
        sync_every=sync_every,
        optimizer=CountingOptimizer(),
        init_deviation=0.0,
    )
    weights = fit(
        model, rows.withColumn("own", F.col("row_id")), "row_id", settings
    ).weights
    assert {
        row.code: row.weight for row in weights.embeddings.collect()
    } == dict.fromkeys(range(61), 2.0)


def test_synchronous_training_reshuffles_into_contiguous_positions_each_epoch(
    spark, rows
):
    trainer = Trainer(
        _SMALL_HYBRID,
        TrainingSettings(sync_every=1),
        init_weights(spark, _SMALL_HYBRID),
    )
    first_order, second_order = (
        dict(
            trainer.order(trainer.bind(rows, "row_id"), 61, epoch)
            .select("pos", "_key")
            .collect()
        )
        for epoch in (1, 2)
    )
    assert (
        sorted(first_order)
        == sorted(second_order)
        == sorted(first_order.values())
        == list(range(61))
    )
    assert first_order != second_order


def test_regularization_shrinks_weights(rows):
    def fit_and_get_l1_norms(**penalties):
        weights = fit(
            _SMALL_HYBRID,
            rows,
            "row_id",
            TrainingSettings(batch_size=2, rate=0.02, workers=2, **penalties),
        ).weights
        return (
            weights.embeddings.agg(F.sum(F.abs("weight"))).first()[0],
            np.abs(weights.layers["deep.w1"]).sum(),
        )

    baseline = fit_and_get_l1_norms()
    regularized = fit_and_get_l1_norms(l1=1.0, l2=10.0, layer_l2=10.0)
    assert regularized[0] < 0.8 * baseline[0] and regularized[1] < 0.5 * baseline[1]


@pytest.mark.parametrize("sync_every", [1, 32])
def test_batch_norm_stores_batch_statistics(rows, sync_every):
    model = DeepFM([DenseFeature("price")], hidden=(3,), batch_norm=True)
    settings = TrainingSettings(
        batch_size=61,
        workers=1,
        sync_every=sync_every,
        rate=1e-9,
        weight_decay=0.5,
        layer_l2=0.5,
    )
    layers = fit(model, rows, "row_id", settings).weights.layers
    inputs = np.outer(np.arange(61) / 61, layers["deep.w1"])
    assert layers["deep.norm_scale1.mean"][0] == pytest.approx(inputs.mean(0), abs=1e-5)
    assert layers["deep.norm_scale1.variance"][0] == pytest.approx(
        inputs.var(0), abs=1e-5
    )


def test_overflowing_value_raises_error_with_feature_name(rows):
    outlier_df = rows.withColumn("price", F.expr("IF(row_id = 9, -1e300, price)"))
    with pytest.raises(PythonException, match="'price' has values beyond"):
        fit(
            ClickModel(_FEATURES, hidden=(8,)),
            outlier_df,
            "row_id",
            TrainingSettings(batch_size=4, workers=2),
        )


def test_extra_workers_and_cores_do_not_change_weights(rows, configure, monkeypatch):
    settings = TrainingSettings(batch_size=4, workers=4, sync_every=5, rate=0.01)
    expected = fit(_SMALL_HYBRID, rows, "row_id", settings).weights
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 400)
    configure({"spark.sql.shuffle.partitions": 23, ROWS_PER_BLOCK_KEY: 8})
    _assert_same_weights(
        fit(_SMALL_HYBRID, rows, "row_id", replace(settings, workers=400)).weights,
        expected,
        1e-7,
    )


@pytest.mark.parametrize("sync_every", [1, 2])
def test_merges_do_not_materialize_unused_embeddings(
    spark, rows, monkeypatch, sync_every
):
    model = Linear(_FEATURES)
    original_materialize = changes.materialize
    row_counts = []

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (trainer_module, changes):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    unused_embeddings = spark.range(100, 5100).selectExpr(
        "'shop' AS field", "id AS code", "1F AS weight"
    )
    settings = TrainingSettings(
        batch_size=8 // sync_every, workers=2, sync_every=sync_every
    )
    trainer = Trainer(
        model, settings, Weights(unused_embeddings, model.starting_layers(0))
    )
    assert (
        len(list(trainer.run(trainer.order(trainer.bind(rows, "row_id"), 61, 1), 61)))
        == 4
    )
    changed_count = trainer.changed_embeddings().count()
    assert (
        max(row_counts) <= changed_count + 1 < 25
        and trainer.weights.embeddings.count() == 5000 + changed_count
    )


def test_soft_label_is_learned_as_probability(rows):
    model = Linear(_FEATURES)
    soft_label_df = rows.withColumn("label", F.lit(0.3))
    weights = fit(
        model,
        soft_label_df,
        "row_id",
        TrainingSettings(batch_size=1, sync_every=61, rate=0.02),
    ).weights
    assert score(soft_label_df, "row_id", model, weights).agg(F.avg("p")).first()[
        0
    ] == pytest.approx(0.3, abs=0.02)


def test_estimates_fewer_epochs_for_noise_than_for_signal(spark):
    df = spark.range(400).selectExpr(
        "id AS row_id", "id % 100 AS shop", "id % 2 AS label", "hash(id) & 1 AS noise"
    )
    settings = TrainingSettings(epochs=3, batch_size=16, rate=0.05, trial_share=0.25)
    models = (
        Linear([SparseFeature("shop")], tasks=[Task(label_col)])
        for label_col in ("noise", "label")
    )
    assert [
        estimate_epochs_to_converge(model, df, "row_id", settings) for model in models
    ] == [1, 3]


def test_penalty_applies_only_to_its_weight_group(rows):
    model = architecture("pair_attention", _FEATURES[:2])
    settings = TrainingSettings(batch_size=61, optimizer="sgd")
    baseline, regularized = (
        fit(
            model, rows, "row_id", replace(settings, penalties=penalties)
        ).weights.layers
        for penalties in ({}, {"attention": (0.0, 61.0)})
    )
    initial_layers = model.starting_layers(settings.seed)
    for name in initial_layers:
        shrinkage = (
            0.02 * initial_layers[name] if name in ("att.w1", "att_out") else 0.0
        )
        assert regularized[name] == pytest.approx(baseline[name] - shrinkage, abs=1e-6)
    assert [
        get_weight_group(name) for name in ("map1", "map_out", "lift1", "deep.b1")
    ] == ["compressed", "linear", None, None]
    with pytest.raises(ValueError, match="unknown weight group"):
        TrainingSettings(penalties={"biases": (0.0, 1.0)})


@pytest.mark.parametrize("sync_every", [1, 4])
def test_lazy_embedding_regularization_accounts_for_skipped_steps(spark, sync_every):
    df = spark.range(4).selectExpr("id AS row_id", "id % 3 AS shop", "0 AS label")
    model = Linear([SparseFeature("shop")])
    embeddings = spark.sql("SELECT 'shop' AS field, 0L AS code, 1F AS weight")
    settings = TrainingSettings(
        batch_size=1,
        workers=1,
        sync_every=sync_every,
        optimizer="sgd",
        rate=0.1,
        shuffle=False,
    )
    initial_state = EpochState(
        0, Weights(embeddings, model.starting_layers(0)), [], None
    )
    final_state = fit(
        model,
        df,
        "row_id",
        replace(settings, l2=0.5, loss=lambda y, p: p * 0.0),
        resume=initial_state,
    )
    assert final_state.weights.embeddings.where(
        "code = 0"
    ).first().weight == pytest.approx((1 - 0.1) * (1 - 3 * 0.1))
    assert final_state.values["loss"] == pytest.approx(0.5 * (1 + 3 * 0.9**2) / 4)


def test_restores_optimizer_state_for_model_at_size_limit(
    spark, rows, tmp_path, monkeypatch
):
    store = VersionStore(spark, tmp_path)
    param_count = sum(
        tensor.size for tensor in _SMALL_HYBRID.starting_layers(0).values()
    )
    monkeypatch.setattr("clicktable.models.weights.MAX_LAYER_NUMBERS", param_count)
    fit(_SMALL_HYBRID, rows, "row_id", hooks=[SaveCheckpoints(store)])
    assert (
        sum(state.size for state in restore_epoch(store).weights.layer_state.values())
        == 2 * param_count
    )


def test_resumed_fit_matches_uninterrupted_fit_regardless_of_partitioning(
    spark, rows, tmp_path
):
    model = replace(_SMALL_HYBRID, dropout=0.2)
    settings = TrainingSettings(epochs=2, batch_size=5, workers=3, rate=0.01)
    store = VersionStore(spark, tmp_path)
    uninterrupted = fit(model, rows, "row_id", settings, hooks=[SaveCheckpoints(store)])
    resumed = fit(
        model, rows.repartition(7), "row_id", settings, resume=restore_epoch(store, 1)
    )
    _assert_same_weights(resumed.weights, uninterrupted.weights, tolerance=1e-7)
    assert [metrics["loss"] for metrics in resumed.history] == [
        metrics["loss"] for metrics in uninterrupted.history
    ]
    with pytest.raises(ValueError, match="optimizer state"):
        fit(
            model,
            rows,
            "row_id",
            replace(settings, optimizer="adagrad"),
            resume=restore_epoch(store, 1),
        )
    with pytest.raises(ValueError, match="epoch 9"):
        restore_epoch(store, 9)


def test_early_stopping_checkpoints_only_on_improvement_and_can_resume(
    spark, rows, tmp_path
):
    noisy_df = rows.withColumn("label", F.expr("INT(pmod(hash(row_id), 2))"))
    settings = TrainingSettings(epochs=10, batch_size=2, workers=2, rate=0.1)
    seen_epochs = []
    results = jobs.fit_with_early_stopping(
        _SMALL_HYBRID,
        noisy_df,
        "row_id",
        str(tmp_path),
        settings,
        hooks=[lambda epoch: seen_epochs.append(epoch.number)],
    )
    predictions = results.read("predictions").toPandas()
    predictions["loss"] = -np.log(
        np.where(predictions.label == 1, predictions.p, 1 - predictions.p)
    )
    losses = predictions.groupby("epoch").loss.mean()
    last_epoch = len(losses)
    assert sorted(set(predictions.row_id)) == list(range(45, 61))
    assert (
        1 < last_epoch < 10
        and losses.iloc[:-1].is_monotonic_decreasing
        and losses[last_epoch] >= losses[last_epoch - 1]
    )
    assert set(predictions.epoch[predictions.is_best]) == {last_epoch - 1}
    assert seen_epochs == list(losses.index)

    history = (
        results.read("history")
        .toPandas()
        .pivot(index="epoch", columns="name", values="value")
    )
    assert {"loss", "auc", "logloss", "val_auc", "samples_per_second"} <= set(
        history.columns
    )
    assert list(history.val_logloss) == pytest.approx(list(losses))
    saved_epochs = [
        version.details["epoch"]
        for version in jobs.checkpoints(spark, str(tmp_path)).versions()
    ]
    assert saved_epochs == list(range(last_epoch - 1, 0, -1))

    resumed = jobs.fit_with_early_stopping(
        _SMALL_HYBRID, noisy_df, "row_id", str(tmp_path), settings, resume_after=1
    )
    assert (resumed.details["epoch"], resumed.details["val_logloss"]) == (
        last_epoch,
        pytest.approx(losses[last_epoch]),
    )
    assert_same_rows(
        resumed.read("predictions"),
        rows_of(results.read("predictions")),
        tolerance=1e-6,
    )


def test_monitor_and_early_stopping_respect_direction_margin_and_patience():
    history = [
        {"epoch": n, "val_auc": auc}
        for n, auc in enumerate([0.6, 0.7, None, 0.7, 0.705], 1)
    ]
    assert Monitor("val_auc").best_epoch(history) == 5
    assert Monitor("val_auc", margin=0.01).best_epoch(history) == 2
    assert Monitor("val_auc", maximize=False).best_epoch(history) == 1
    early_stopping = EarlyStopping(Monitor("val_auc"), patience=1)
    assert [
        early_stopping(EpochState(n, None, history[:n], None)) for n in range(1, 5)
    ] == [False, False, False, True]
    with pytest.raises(ValueError, match="val_mse"):
        Monitor("val_mse").best_epoch(history)


def test_mae_converges_to_median_and_mse_to_mean(spark):
    skewed_df = spark.range(400).selectExpr(
        "id AS row_id", "0D AS price", "IF(id % 4 = 0, 9D, 1D) AS seconds"
    )
    model = Linear([DenseFeature("price")], tasks=[Task("seconds", "regression")])
    for loss, expected in (("mae", 1.0), ("mse", 3.0)):
        weights = fit(
            model,
            skewed_df,
            "row_id",
            TrainingSettings(batch_size=4, workers=2, rate=0.1, loss=loss),
        ).weights
        assert weights.layers["bias"].item() == pytest.approx(expected, abs=0.6)


def test_rejects_invalid_settings_and_labels(spark, rows):
    with pytest.raises(ValueError, match="unknown optimizer"):
        TrainingSettings(optimizer="lion")
    with pytest.raises(ValueError, match="unknown loss"):
        fit(_SMALL_HYBRID, rows, "row_id", TrainingSettings(loss="hinge"))
    with pytest.raises(ValueError, match="unknown metric"):
        fit(_SMALL_HYBRID, rows, "row_id", metrics=["f1"])
    with pytest.raises(ValueError, match="one loss each"):
        TrainingSettings(loss=["mse"]).losses(EntireSpaceMultiTask(_FEATURES).tasks)
    with pytest.raises(ValueError, match="no valid binary label"):
        fit(_SMALL_HYBRID, rows.withColumn("label", F.col("city")), "row_id")


def test_empty_training_set_keeps_initial_weights(rows):
    final_state = fit(
        _SMALL_HYBRID,
        rows.where("row_id < 0"),
        "row_id",
        validation=rows,
        metrics=["auc"],
    )
    assert (
        final_state.values["loss"],
        final_state.weights.steps,
        final_state.predictions.count(),
    ) == (None, 0, 61)


@pytest.mark.parametrize("name", list(ARCHITECTURES))
def test_every_architecture_learns_synthetic_signal(spark, name):
    # Items with even IDs are clicked. One user has a third of the rows, and some arrays are null, short or empty.
    synthetic_df = spark.range(600).selectExpr(
        "id AS sample_id",
        "IF(id % 3 = 0, 1, nullif(pmod(hash(id), 9), 0)) AS user_id",
        "id % 10 AS item_id",
        "IF(id % 7 = 0, NULL, array(20 + id % 11, 0)) AS hist_item",
        "pmod(hash(id, 1), 5) AS seq_length",
        "array(pmod(hash(id, 2), 100) / 100, NULL) AS context",
        *(f"INT(id % 2 = 0) AS {label_col}" for label_col in ("label", "ctr", "ctcvr")),
    )
    features = [USER, ITEM, replace(HISTORY, width=3)] + (
        [] if name in ARCHITECTURES_WITHOUT_DENSE else [CONTEXT]
    )
    train_df, test_df = split_by_hash(synthetic_df, "sample_id")
    settings = TrainingSettings(batch_size=8, workers=2, rate=0.01, init_deviation=0.01)
    metrics = fit(
        architecture(name, features, hidden=(16,)),
        train_df,
        "sample_id",
        settings,
        test_df,
        ["auc"],
    ).values
    assert (
        min(value for metric, value in metrics.items() if metric.endswith("auc")) > 0.9
    )
