"""Queries that train a model and return its predictions on the holdout set.

By default, the jobs run 100 epochs at a very low learning rate. These queries also use the full training set, but
with a higher learning rate and an epoch count (up to 100) chosen by a trial run on the training data only. The
settings do not depend on the table or the cluster.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.features import (
    CONTEXT,
    HISTORY,
    ITEM,
    NEGATIVES,
    USER,
    EmbeddedFeature,
    build_display_ad_features,
    filter_by_type,
)
from clicktable.jobs import log_models
from clicktable.jobs import training as jobs
from clicktable.models.base import Model, Task
from clicktable.models.factorized import (
    FactorizationMachine,
    DeepFM,
    Linear,
    PiecewiseLinear,
)
from clicktable.models.multitask import EntireSpaceMultiTask, MultiGateMixtureOfExperts
from clicktable.models.registry import architecture
from clicktable.models.sequences import HistoryAttention
from clicktable.plans.stored import load_feature_set, display_weights
from clicktable.session import run_concurrently
from clicktable.sources.click_log import TEST_FILE, TRAINING_FILE
from clicktable.sources.storage import new_scratch_path
from clicktable.sources.tables import read_table
from clicktable.training.fitting import compute_task_metrics
from clicktable.training.settings import TrainingSettings

# Adam updates a weight by roughly the learning rate per step. Shallow models have no network to amplify their
# weights, so they need larger updates.
NETWORK_RATE, SHALLOW_RATE = 0.005, 0.02
DROPOUT = 0.5

_ROW_KEYS = {"encoded_impressions": "row_id", "sequence_samples": "sample_id"}


def with_convergence_schedule(
    settings: TrainingSettings,
    learning_rate: float = NETWORK_RATE,
    batch_size: int = 256,
) -> TrainingSettings:
    """Return a copy of ``settings`` with the training schedule used by these queries."""
    return replace(
        settings, epochs=100, trial_share=0.1, rate=learning_rate, batch_size=batch_size
    )


def _train_on_impressions(
    spark: SparkSession, data_dir: str, job: Callable, settings: TrainingSettings
) -> DataFrame:
    impressions = read_table(spark, data_dir, "impressions", spread_by="row_id")
    return job(impressions, new_scratch_path(spark, "training"), settings).read(
        "predictions"
    )


def _train_on_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    model: Model,
    learning_rate: float = NETWORK_RATE,
    **options
) -> DataFrame:
    df = read_table(spark, data_dir, table_name)
    output_path = new_scratch_path(spark, "training")
    settings = with_convergence_schedule(jobs.DEFAULT_SETTINGS, learning_rate)
    return jobs.train_with_holdout(
        model, df, _ROW_KEYS[table_name], output_path, settings, **options
    ).read("predictions")


def train_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job: preprocess the click log and train the model with pairwise and deep components."""
    job = partial(log_models.train_click_model, dropout=DROPOUT)
    return _train_on_impressions(
        spark, data_dir, job, with_convergence_schedule(log_models.CLICK_SETTINGS)
    )


def predict_test_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model on the raw training file, then score its holdout set and the unlabelled test file."""
    lines = read_table(spark, data_dir, "impression_lines", spread_by="line_id")
    file_dfs = (
        lines.filter(F.col("file_name") == name) for name in (TRAINING_FILE, TEST_FILE)
    )
    settings = with_convergence_schedule(log_models.CLICK_SETTINGS)
    output_path = new_scratch_path(spark, "training")
    holdout_df, test_df = (
        result.read("predictions")
        for result in log_models.train_and_predict(
            *file_dfs, output_path, settings, DROPOUT
        )
    )
    labelled_df = holdout_df.select(
        F.col("row_id").alias("line_id"),
        F.lit(TRAINING_FILE).alias("file_name"),
        "label",
        "p",
    )
    return labelled_df.unionByName(
        test_df.withColumn("file_name", F.lit(TEST_FILE)), allowMissingColumns=True
    )


def train_click_model_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model on four workers, averaging their gradients at every step."""
    job = partial(log_models.train_click_model_sharded, dropout=DROPOUT)
    return _train_on_impressions(
        spark,
        data_dir,
        job,
        with_convergence_schedule(log_models.SHARDED_SETTINGS, batch_size=1024),
    )


def train_declared_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hybrid model (linear, pairwise and deep components) from the click log."""
    job = log_models.train_declared_hybrid
    return _train_on_impressions(
        spark, data_dir, job, with_convergence_schedule(log_models.HYBRID_SETTINGS)
    )


def train_index_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model that represents each field as an (index, value) pair."""
    job = log_models.train_index_value_model
    return _train_on_impressions(
        spark, data_dir, job, with_convergence_schedule(log_models.HYBRID_SETTINGS)
    )


def train_cross_attention_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model that applies attention across the categorical fields."""
    job = log_models.train_cross_attention_model
    return _train_on_impressions(
        spark,
        data_dir,
        job,
        with_convergence_schedule(log_models.CROSS_ATTENTION_SETTINGS),
    )


def fit_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train DeepFM with early stopping, validating on the last 25% of rows, and return per-epoch predictions."""
    df = read_table(spark, data_dir, "encoded_impressions")
    output_path = new_scratch_path(spark, "training")
    settings = replace(jobs.EARLY_STOPPING_SETTINGS, rate=NETWORK_RATE)
    results = jobs.fit_with_early_stopping(
        DeepFM(build_display_ad_features()), df, "row_id", output_path, settings
    )
    return results.read("predictions")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression click model on all sparse and dense features."""
    return _train_on_table(
        spark,
        data_dir,
        "encoded_impressions",
        Linear(build_display_ad_features()),
        SHALLOW_RATE,
    )


def train_factorization_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a factorization machine: linear terms plus pairwise interactions of the categorical fields."""
    model = FactorizationMachine(build_display_ad_features())
    return _train_on_table(spark, data_dir, "encoded_impressions", model, SHALLOW_RATE)


def train_region_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a piecewise linear model: a softly gated mixture of four logistic regressions."""
    model = PiecewiseLinear(build_display_ad_features())
    return _train_on_table(spark, data_dir, "encoded_impressions", model, SHALLOW_RATE)


def train_dwell_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a factorization machine to predict ad dwell time in seconds."""
    model = FactorizationMachine(
        [USER, ITEM, CONTEXT], tasks=[Task("dwell", "regression")]
    )
    predictions = _train_on_table(
        spark, data_dir, "sequence_samples", model, SHALLOW_RATE
    )
    return predictions.withColumnRenamed("p", "prediction")


def train_click_and_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an entire-space multi-task model (ESMM) for click-through and conversion rates."""
    return _train_on_table(
        spark, data_dir, "sequence_samples", EntireSpaceMultiTask([USER, ITEM, CONTEXT])
    )


def train_click_and_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multi-gate mixture of experts (MMoE) to jointly predict clicks and dwell time in seconds."""
    model = MultiGateMixtureOfExperts(
        [USER, ITEM, CONTEXT], tasks=[Task("ctr"), Task("dwell", "regression")]
    )
    predictions = _train_on_table(
        spark, data_dir, "sequence_samples", model, metrics=["auc", "mse"]
    )
    return predictions.withColumnRenamed("p_dwell", "predicted_dwell")


def train_history_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a click model with attention over the user's item history."""
    model = HistoryAttention([USER, ITEM, HISTORY, CONTEXT], tasks=[Task("ctr")])
    return _train_on_table(spark, data_dir, "sequence_samples", model)


def train_with_group_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved cross model and return each weight group's magnitude and regularization penalty per epoch."""
    df = read_table(spark, data_dir, "encoded_impressions")
    initial_weights = display_weights(spark, data_dir, "cross")
    output_path = new_scratch_path(spark, "training")
    results = jobs.fine_tune_with_regularization(
        architecture("cross", build_display_ad_features()),
        df,
        "row_id",
        initial_weights,
        output_path,
    )
    return results.read("history").withColumnRenamed("loss", "logloss")


def train_named_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train interaction, recurrent and multi-task architectures, looked up by name, on the catalog's features.

    Returns each architecture's holdout metrics per task.
    """
    catalog_features = load_feature_set(spark, data_dir, "sequence")
    embedding_dims = {
        feature.name: feature.dim
        for feature in filter_by_type(catalog_features, EmbeddedFeature)
    }
    # The recurrent model needs fixed definitions of these three features; their embedding dimensions come from the catalog.
    sequence_features = [
        *(
            replace(f, dim=embedding_dims.get(f.name, f.dim))
            for f in (ITEM, HISTORY, NEGATIVES)
        ),
        *catalog_features,
    ]
    recurrent_options = {
        "evolution": "scaled_gate",
        "negatives": {ITEM.name: NEGATIVES.name},
        "tasks": [Task("ctr")],
    }
    runs = [
        (
            "cross",
            "encoded_impressions",
            load_feature_set(spark, data_dir, "display"),
            {},
        ),
        (
            "interest_evolution",
            "sequence_samples",
            sequence_features,
            recurrent_options,
        ),
        (
            "gated_experts",
            "sequence_samples",
            [f for f in sequence_features if f.name != NEGATIVES.name],
            {},
        ),
    ]

    def train_and_evaluate(
        name: str, table_name: str, features: list, options: dict
    ) -> DataFrame:
        model = architecture(name, features, **options)
        predictions = _train_on_table(spark, data_dir, table_name, model)
        metrics_df = compute_task_metrics(model, predictions, ["auc", "logloss"]).drop(
            "n_skipped"
        )
        return metrics_df.select(F.lit(name).alias("architecture"), "*")

    results = run_concurrently(
        spark, *(partial(train_and_evaluate, *run) for run in runs)
    )
    return reduce(DataFrame.union, results)
