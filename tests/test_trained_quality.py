"""Tests that training queries score exactly the holdout rows and meet quality thresholds for the dataset size.

The largest dataset takes minutes to run, so it is only used with ``TEST_LARGE=1``.
"""

import os

import numpy as np
import pandas as pd
import pytest

from clicktable.plans import custom, training
from clicktable.plans.raw_logs import INGEST_IMPRESSION_FILES_SQL
from clicktable.plans.shared_sql import is_held_out
from tests.compare import assert_same_rows, brute_force_auc, run_sql

_REQUIRES_TEST_LARGE = pytest.mark.skipif(
    not os.environ.get("TEST_LARGE"), reason="set TEST_LARGE=1"
)


@pytest.fixture(params=["sf0.01", pytest.param("sf0.1", marks=_REQUIRES_TEST_LARGE)])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def assert_auc_above_threshold(data_dir, labels, predictions, on_large=0.70):
    assert brute_force_auc(labels, predictions) > (
        on_large if data_dir.endswith("sf0.1") else 0.6
    )


def check_holdout_rows(
    result_df, data_dir, table, label_col, seed=2021
) -> tuple[pd.DataFrame, float]:
    """Assert that the result contains exactly the holdout rows; return it in pandas with the mean training label."""
    key_col = result_df.columns[0]
    holdout_filter = f"md5('{seed}:' || {key_col}) < '33333333'"
    expected = run_sql(
        f"SELECT {key_col}, {label_col} FROM {table} WHERE {holdout_filter}", data_dir
    )
    assert_same_rows(result_df.select(key_col, label_col), expected)
    (train_stats,) = run_sql(
        f"SELECT avg({label_col}) AS mean FROM {table} WHERE NOT {holdout_filter}",
        data_dir,
    )
    return result_df.toPandas(), train_stats["mean"]


@pytest.mark.parametrize(
    "query, seed",
    [
        (training.train_click_model, 2021),
        (training.train_click_model_sharded, 2021),
        (training.train_declared_hybrid, 2021),
        (training.train_index_value_model, 2021),
        (training.train_cross_attention_model, 2022),
    ],
)
def test_impression_models_meet_auc_threshold(spark, data_dir, query, seed):
    preds, _ = check_holdout_rows(
        query(spark, data_dir), data_dir, "impressions", "label", seed
    )
    assert_auc_above_threshold(data_dir, preds.label, preds.p)


@pytest.mark.parametrize(
    "query",
    [
        training.train_logistic,
        training.train_factorization_machine,
        training.train_region_mixture,
        custom.train_custom_model,
    ],
)
def test_encoded_impression_models_meet_auc_threshold_and_beat_ctr_baseline(
    spark, data_dir, query
):
    preds, train_ctr = check_holdout_rows(
        query(spark, data_dir), data_dir, "encoded_impressions", "label"
    )
    assert_auc_above_threshold(data_dir, preds.label, preds.p)
    loss, baseline_loss = (
        -np.log(np.where(preds.label == 1, p, 1 - p)).mean()
        for p in (preds.p, train_ctr)
    )
    assert loss < baseline_loss
    if "learners" in preds:
        assert np.ptp(np.stack(preds.learners), axis=1).max() > 0.01


def test_click_and_conversion_model_meets_auc_thresholds(spark, data_dir):
    preds, _ = check_holdout_rows(
        training.train_click_and_conversion(spark, data_dir),
        data_dir,
        "sequence_samples",
        "ctr",
    )
    assert_auc_above_threshold(data_dir, preds.ctr, preds.p_ctr, on_large=0.64)
    assert_auc_above_threshold(data_dir, preds.ctcvr, preds.p_ctcvr, on_large=0.61)


def test_history_attention_model_meets_auc_threshold(spark, data_dir):
    preds, _ = check_holdout_rows(
        training.train_history_attention(spark, data_dir),
        data_dir,
        "sequence_samples",
        "ctr",
    )
    assert_auc_above_threshold(data_dir, preds.ctr, preds.p, on_large=0.64)


def test_dwell_model_beats_mean_baseline(spark, data_dir):
    preds, train_mean = check_holdout_rows(
        training.train_dwell_regression(spark, data_dir),
        data_dir,
        "sequence_samples",
        "dwell",
    )
    assert np.mean((preds.dwell - preds.prediction) ** 2) < 0.9 * np.mean(
        (preds.dwell - train_mean) ** 2
    )


def test_click_and_dwell_model_meets_auc_threshold_and_beats_mean_baseline(
    spark, data_dir
):
    preds, train_mean = check_holdout_rows(
        training.train_click_and_dwell(spark, data_dir),
        data_dir,
        "sequence_samples",
        "dwell",
    )
    assert list(preds) == ["sample_id", "ctr", "dwell", "p_ctr", "predicted_dwell"]
    assert np.mean((preds.dwell - preds.predicted_dwell) ** 2) < 0.9 * np.mean(
        (preds.dwell - train_mean) ** 2
    )
    assert_auc_above_threshold(data_dir, preds.ctr, preds.p_ctr, on_large=0.64)


def test_best_epoch_meets_validation_auc_threshold(spark, data_dir):
    best_preds = (
        training.fit_with_early_stopping(spark, data_dir).where("is_best").toPandas()
    )
    assert best_preds.row_id.is_unique
    assert_auc_above_threshold(data_dir, best_preds.label, best_preds.p)


def test_predicts_every_valid_line_of_unlabelled_file(spark, data_dir):
    result = training.predict_test_file(spark, data_dir)
    valid_lines_sql = f"SELECT line_id, file_name, label FROM ({INGEST_IMPRESSION_FILES_SQL}) WHERE status = 'ok'"
    assert_same_rows(
        result.drop("p"),
        run_sql(
            f"{valid_lines_sql} AND (label IS NULL OR {is_held_out('line_id')})",
            data_dir,
        ),
    )
    assert result.where("NOT coalesce(p BETWEEN 0 AND 1, false)").isEmpty()
    assert_auc_above_threshold(
        data_dir, *zip(*result.dropna().select("label", "p").collect())
    )


def test_named_architectures_meet_auc_threshold_on_every_task(spark, small_dir):
    result = training.train_named_architecture(spark, small_dir).collect()
    assert len(result) == 4 and all(row.auc > 0.55 for row in result)
