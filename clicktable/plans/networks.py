"""Scoring queries for the stored neural network models."""

from collections.abc import Mapping
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.features import (
    CONTEXT,
    HISTORY,
    ITEM,
    NEGATIVES,
    USER,
    SparseFeature,
    build_display_ad_features,
    filter_by_type,
)
from clicktable.jobs import saved_models
from clicktable.jobs import scoring as jobs
from clicktable.models import factorized, interactions, multitask, sequences
from clicktable.models.base import Model, ModelVariants
from clicktable.models.scoring import score
from clicktable.plans.stored import (
    load_click_checkpoint,
    display_weights,
    load_extra_weights,
    sample_weights,
)
from clicktable.session import run_concurrently
from clicktable.sources.storage import new_scratch_path
from clicktable.sources.tables import read_table
from clicktable.training.fitting import compute_task_metrics

_DISPLAY_FEATURES = build_display_ad_features()
_SPARSE_FEATURES = filter_by_type(_DISPLAY_FEATURES, SparseFeature)
_SAMPLE_FEATURES = [USER, ITEM, CONTEXT]


def _read_encoded_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encoded_impressions", spread_by="row_id")


def _score_impressions(
    spark: SparkSession, data_dir: str, model_name: str, model: Model
) -> DataFrame:
    return score(
        _read_encoded_impressions(spark, data_dir),
        "row_id",
        model,
        display_weights(spark, data_dir, model_name),
    )


def _score_samples(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    model: Model,
    *passthrough_cols: str,
) -> DataFrame:
    samples_df = read_table(spark, data_dir, "sequence_samples", spread_by="sample_id")
    return score(
        samples_df,
        "sample_id",
        model,
        sample_weights(spark, data_dir, model_name),
        passthrough_cols,
    )


def _combine_variants(variants: Mapping[str, Model]) -> Model:
    return ModelVariants(next(iter(variants.values())).features, variants=variants)


def evaluate_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the click log, score the 20% holdout set with the click model checkpoint, and report AUC."""
    impressions_df = read_table(spark, data_dir, "impressions", spread_by="row_id")
    return jobs.evaluate_checkpoint(
        impressions_df,
        load_click_checkpoint(spark, data_dir),
        new_scratch_path(spark, "quality"),
    )


def score_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score encoded impressions with the click model checkpoint."""
    return score(
        _read_encoded_impressions(spark, data_dir),
        "row_id",
        factorized.build_click_model(),
        load_click_checkpoint(spark, data_dir),
    )


def score_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return predictions from DeepFM and its Wide & Deep variant, which omits the pairwise term."""
    variants = {
        "p": factorized.DeepFM(_DISPLAY_FEATURES),
        "p_wide_deep": factorized.DeepFM(_DISPLAY_FEATURES, pairwise=False),
    }
    impressions_df = _read_encoded_impressions(spark, data_dir)
    weights = display_weights(spark, data_dir, "hybrid")
    output_path = new_scratch_path(spark, "predictions")
    return jobs.write_predictions(
        impressions_df, "row_id", _combine_variants(variants), weights, output_path
    ).read("predictions")


def score_bi_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with bi-interaction pooling followed by a DNN (NFM)."""
    return _score_impressions(
        spark, data_dir, "bi_pooling", factorized.NeuralFM(_DISPLAY_FEATURES)
    )


def score_pair_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression's attention-weighted pairwise term and click probability (AFM)."""
    model = interactions.AttentionalFM(
        _SPARSE_FEATURES, linear_features=_DISPLAY_FEATURES
    )
    return _score_impressions(spark, data_dir, "pair_attention", model)


def score_input_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with an input-aware FM (IFM), which reweights fields using a DNN."""
    return _score_impressions(
        spark, data_dir, "input_aware", factorized.InputAwareFM(_DISPLAY_FEATURES)
    )


def score_dual_input_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with a dual input-aware FM (DIFM), which reweights fields using a DNN and self-attention."""
    return _score_impressions(
        spark,
        data_dir,
        "dual_input_aware",
        factorized.DualInputAwareFM(_DISPLAY_FEATURES),
    )


def score_cross_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with the vector and matrix parameterizations of the cross network (DCN)."""
    variants = {
        f"p_{form}": interactions.CrossNetwork(_DISPLAY_FEATURES, form=form)
        for form in ("vector", "matrix")
    }
    return _score_impressions(spark, data_dir, "cross", _combine_variants(variants))


def score_cross_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with cross layers that use a gated mixture of low-rank experts (DCN-Mix)."""
    return _score_impressions(
        spark,
        data_dir,
        "cross_experts",
        interactions.CrossNetworkMixture(_DISPLAY_FEATURES),
    )


def score_product_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with the product network (PNN) for each of its three kernel types."""
    variants = {
        f"p_{kernel}": interactions.ProductNetwork(_DISPLAY_FEATURES, kernel=kernel)
        for kernel in ("num", "vec", "mat")
    }
    return _score_impressions(spark, data_dir, "product", _combine_variants(variants))


def score_field_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with field-aware interactions over c1..c5, using one embedding per interacting field."""
    model = interactions.FieldAwareNetwork(
        _SPARSE_FEATURES[:5] + _DISPLAY_FEATURES[len(_SPARSE_FEATURES) :],
        linear_features=_DISPLAY_FEATURES,
    )
    return _score_impressions(spark, data_dir, "field_aware", model)


def score_log_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with a logarithmic network that learns the order of its feature crosses (AFN)."""
    return _score_impressions(
        spark, data_dir, "log_cross", interactions.LogarithmicNetwork(_DISPLAY_FEATURES)
    )


def score_squeeze_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with squeeze-and-excitation field gating and bilinear interactions (FiBiNET)."""
    return _score_impressions(
        spark,
        data_dir,
        "squeeze_bilinear",
        interactions.SqueezeExcitationBilinear(_DISPLAY_FEATURES),
    )


def score_compressed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with a two-layer compressed interaction network and a DNN (xDeepFM)."""
    return _score_impressions(
        spark,
        data_dir,
        "compressed",
        interactions.CompressedInteractionNetwork(_DISPLAY_FEATURES),
    )


def score_field_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with three self-attention layers and a DNN (AutoInt)."""
    return _score_impressions(
        spark,
        data_dir,
        "field_attention",
        interactions.FieldSelfAttention(_DISPLAY_FEATURES),
    )


def score_convolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with convolutions along the field axis."""
    model = interactions.ConvolutionalNetwork(
        _SPARSE_FEATURES, linear_features=_DISPLAY_FEATURES
    )
    return _score_impressions(spark, data_dir, "convolution", model)


def score_history_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score samples with attention over the click history, using the candidate item as the query (DIN)."""
    return _score_samples(
        spark,
        data_dir,
        "history_attention",
        sequences.HistoryAttention([*_SAMPLE_FEATURES, HISTORY]),
    )


def score_interest_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score samples with the recurrent interest evolution model (DIEN)."""
    return _score_samples(
        spark,
        data_dir,
        "interest_evolution",
        sequences.InterestEvolution([*_SAMPLE_FEATURES, HISTORY]),
    )


def score_interest_evolution_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score samples with each attention variant of DIEN's second recurrent layer."""
    variants = {
        f"p_{evolution}": sequences.InterestEvolution(
            [*_SAMPLE_FEATURES, HISTORY], evolution=evolution
        )
        for evolution in sequences.EVOLUTIONS
    }
    return _score_samples(
        spark, data_dir, "interest_evolution", _combine_variants(variants)
    )


def auxiliary_sequence_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the auxiliary loss (next click vs. negative sample) for each history with at least two clicks."""
    model = sequences.NextClickCheck(
        [ITEM, HISTORY, NEGATIVES], negatives={ITEM.name: NEGATIVES.name}
    )
    samples_df = read_table(spark, data_dir, "sequence_samples")
    weights = sample_weights(spark, data_dir, "interest_evolution")
    return jobs.auxiliary_loss(
        samples_df, "sample_id", model, weights, new_scratch_path(spark, "losses")
    ).read("losses")


def score_shared_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score samples on both tasks with a shared-bottom network."""
    return _score_samples(
        spark, data_dir, "shared_bottom", multitask.SharedBottom(_SAMPLE_FEATURES)
    )


def score_click_then_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's click, post-click conversion and joint probabilities (ESMM)."""
    return _score_samples(
        spark,
        data_dir,
        "click_then_convert",
        multitask.EntireSpaceMultiTask(_SAMPLE_FEATURES),
    )


def score_gated_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score samples on both tasks with three shared experts and one gate per task (MMoE)."""
    return _score_samples(
        spark,
        data_dir,
        "gated_experts",
        multitask.MultiGateMixtureOfExperts(_SAMPLE_FEATURES),
    )


def score_layered_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score samples on both tasks with two levels of task-specific and shared experts (PLE)."""
    return _score_samples(
        spark,
        data_dir,
        "layered_experts",
        multitask.ProgressiveLayeredExtraction(_SAMPLE_FEATURES),
    )


def evaluate_multitask_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all samples with the stored MMoE model and evaluate each task against its label."""
    model = multitask.MultiGateMixtureOfExperts(_SAMPLE_FEATURES)
    scored_df = _score_samples(
        spark, data_dir, "gated_experts", model, *(task.label for task in model.tasks)
    )
    return compute_task_metrics(model, scored_df, ["auc", "logloss", "accuracy"]).drop(
        "n_skipped"
    )


def score_cross_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with attention across the sparse fields and a network over their pairwise products."""
    # The stored model has its query and key matrix names swapped, and has no bias term.
    weights = load_extra_weights(
        spark,
        data_dir,
        "cross_attention",
        "wide_vec",
        key="query",
        query="key",
        kernel="pair",
    )
    weights.layers["bias"] = np.zeros((1, 1))
    model = interactions.CrossAttention(
        filter_by_type(build_display_ad_features(dim=16), SparseFeature)
    )
    return score(_read_encoded_impressions(spark, data_dir), "row_id", model, weights)


def score_index_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with a DeepFM variant in which dense features also have embeddings, scaled by value."""
    weights = load_extra_weights(
        spark, data_dir, "index_value", scale="deep.norm_scale", shift="deep.norm_shift"
    )
    return score(
        _read_encoded_impressions(spark, data_dir),
        "row_id",
        factorized.IndexValueDeepFM(_DISPLAY_FEATURES, batch_norm=True),
        weights,
    )


def score_bilinear_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score impressions with two FiBiNET variants: per-field bilinear matrices and a single shared matrix."""
    bilinear_types = {"p_per_field": "field", "p_shared": "model"}
    variants = {
        column: interactions.SqueezeExcitationBilinear(
            _DISPLAY_FEATURES, matrix_per=bilinear_type
        )
        for column, bilinear_type in bilinear_types.items()
    }
    weights = load_extra_weights(spark, data_dir, "bilinear_variants")
    return score(
        _read_encoded_impressions(spark, data_dir),
        "row_id",
        _combine_variants(variants),
        weights,
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save three models with their weights, then compute per-task metrics using only the reloaded models."""

    def save_and_evaluate(
        model_name: str, model: Model, table_name: str, load_weights
    ) -> DataFrame:
        model_path = new_scratch_path(spark, "model")
        saved_models.save_model(
            model_path, model, load_weights(spark, data_dir, model_name)
        )
        metrics_df = saved_models.evaluate(
            model_path,
            read_table(spark, data_dir, table_name),
            out=f"{model_path}/scored",
        )
        return metrics_df.select(F.lit(model_name).alias("model"), "*")

    metrics_dfs = run_concurrently(
        spark,
        partial(
            save_and_evaluate,
            "hybrid",
            factorized.DeepFM(_DISPLAY_FEATURES),
            "encoded_impressions",
            display_weights,
        ),
        partial(
            save_and_evaluate,
            "bi_pooling",
            factorized.NeuralFM(_DISPLAY_FEATURES),
            "encoded_impressions",
            display_weights,
        ),
        partial(
            save_and_evaluate,
            "shared_bottom",
            multitask.SharedBottom(_SAMPLE_FEATURES),
            "sequence_samples",
            sample_weights,
        ),
    )
    return reduce(DataFrame.union, metrics_dfs)
