"""Tests that scores from the stored networks match row-by-row reference implementations."""

from dataclasses import replace

import numpy as np
import pytest

from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS
from clicktable.features import (
    CART,
    CONTEXT,
    HISTORY,
    ITEM,
    USER,
    build_display_ad_features,
)
from clicktable.jobs import scoring as jobs
from clicktable.models.factorized import DeepFM, Linear
from clicktable.models.scoring import score
from clicktable.models.weights import read_layers
from clicktable.operators.linear import LinearWeights, declared_linear_scores
from clicktable.plans import custom, encoding, networks, stored
from clicktable.sources.tables import read_table
from tests.compare import assert_same_rows, brute_force_auc, run_sql, read_table_rows
from tests.formulas import (
    ImpressionReference,
    SampleReference,
    load_embeddings_by_code,
    load_tensors,
)


def _click_probabilities(data_dir, records):
    embeddings = load_embeddings_by_code(data_dir)
    tensors = load_tensors(data_dir, "checkpoint")
    rows = (
        dict(zip(DENSE_COLUMNS + SPARSE_COLUMNS, record["dense"] + record["codes"]))
        for record in records
    )
    return [
        ImpressionReference(row, embeddings, tensors).checkpoint()["p"] for row in rows
    ]


@pytest.mark.parametrize(
    "query, model, formula",
    [
        (networks.score_click_model, "checkpoint", ImpressionReference.checkpoint),
        (networks.score_hybrid, "hybrid", ImpressionReference.hybrid),
        (networks.score_bi_pooling, "bi_pooling", ImpressionReference.bi_pooling),
        (
            networks.score_pair_attention,
            "pair_attention",
            ImpressionReference.pair_attention,
        ),
        (networks.score_input_aware, "input_aware", ImpressionReference.input_aware),
        (
            networks.score_dual_input_aware,
            "dual_input_aware",
            ImpressionReference.dual_input_aware,
        ),
        (networks.score_cross_network, "cross", ImpressionReference.cross),
        (
            networks.score_cross_experts,
            "cross_experts",
            ImpressionReference.cross_experts,
        ),
        (networks.score_product_network, "product", ImpressionReference.product),
        (networks.score_field_aware, "field_aware", ImpressionReference.field_aware),
        (networks.score_log_cross, "log_cross", ImpressionReference.log_cross),
        (
            networks.score_squeeze_bilinear,
            "squeeze_bilinear",
            ImpressionReference.squeeze_bilinear,
        ),
        (
            networks.score_compressed_interactions,
            "compressed",
            ImpressionReference.compressed,
        ),
        (
            networks.score_field_attention,
            "field_attention",
            ImpressionReference.field_attention,
        ),
        (networks.score_convolution, "convolution", ImpressionReference.convolution),
        (
            networks.score_cross_attention,
            "cross_attention",
            ImpressionReference.cross_attention,
        ),
        (networks.score_index_value, "index_value", ImpressionReference.index_value),
        (
            networks.score_bilinear_variants,
            "bilinear_variants",
            ImpressionReference.bilinear_variants,
        ),
        (custom.score_custom_model, "hybrid", ImpressionReference.gated_pairs),
    ],
)
def test_impression_models_match_reference(
    spark, awkward_dir, as_if_large, query, model, formula
):
    embeddings = load_embeddings_by_code(awkward_dir)
    tensors = load_tensors(awkward_dir, model)
    expected = [
        {
            "row_id": row["row_id"],
            **formula(ImpressionReference(row, embeddings, tensors)),
        }
        for row in read_table_rows(awkward_dir, "encoded_impressions")
    ]
    assert_same_rows(query(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "query, model, formula",
    [
        (
            networks.score_history_attention,
            "history_attention",
            SampleReference.history_attention,
        ),
        (
            networks.score_interest_evolution,
            "interest_evolution",
            SampleReference.interest_evolution,
        ),
        (
            networks.score_interest_evolution_variants,
            "interest_evolution",
            SampleReference.evolutions,
        ),
        (
            networks.auxiliary_sequence_loss,
            "interest_evolution",
            SampleReference.auxiliary,
        ),
        (networks.score_shared_bottom, "shared_bottom", SampleReference.shared_bottom),
        (
            networks.score_click_then_convert,
            "click_then_convert",
            SampleReference.click_then_convert,
        ),
        (networks.score_gated_experts, "gated_experts", SampleReference.gated_experts),
        (
            networks.score_layered_experts,
            "layered_experts",
            SampleReference.layered_experts,
        ),
    ],
)
def test_sample_models_match_reference(spark, awkward_dir, query, model, formula):
    user_embeddings = {
        row["user_id"]: row["vec"]
        for row in read_table_rows(awkward_dir, "user_embeddings")
    }
    item_embeddings = {
        row["item_id"]: row["vec"]
        for row in read_table_rows(awkward_dir, "item_embeddings")
    }
    tensors = load_tensors(awkward_dir, model)
    expected = [
        {"sample_id": row["sample_id"], **outputs}
        for row in read_table_rows(awkward_dir, "sequence_samples")
        if (
            outputs := formula(
                SampleReference(row, user_embeddings, item_embeddings, tensors)
            )
        )
    ]
    assert_same_rows(query(spark, awkward_dir), expected)


def test_checkpoint_evaluation(spark, awkward_dir):
    holdout_rows = [
        row
        for row in run_sql(encoding.PREPARE_TRAINING_TABLE_SQL, awkward_dir)
        if row["split"] == "test"
    ]
    labels = [row["label"] for row in holdout_rows]
    p = _click_probabilities(awkward_dir, holdout_rows)
    expected = {
        "n": len(p),
        "positives": sum(labels),
        "mean_p": np.mean(p),
        "auc": brute_force_auc(labels, p),
    }
    assert_same_rows(networks.evaluate_checkpoint(spark, awkward_dir), [expected])


def test_missing_checkpoint_falls_back_to_initial_weights(spark, awkward_dir, tmp_path):
    impressions_df = read_table(spark, awkward_dir, "impressions")
    report = jobs.evaluate_checkpoint(
        impressions_df, f"{tmp_path}/none", f"{tmp_path}/encoders"
    ).first()
    assert report.n > 0 and report.mean_p == pytest.approx(0.5, abs=0.05)


def test_multitask_evaluation_uses_per_task_labels(spark, awkward_dir):
    samples_df = read_table(spark, awkward_dir, "sequence_samples")
    scored_pdf = (
        networks.score_gated_experts(spark, awkward_dir)
        .join(samples_df, "sample_id")
        .toPandas()
    )
    actual = {
        row.task: row.auc
        for row in networks.evaluate_multitask_model(spark, awkward_dir).collect()
    }
    assert actual == pytest.approx(
        {
            t: brute_force_auc(scored_pdf[t], scored_pdf[f"p_{t}"])
            for t in ("ctr", "ctcvr")
        }
    )


@pytest.mark.parametrize("pooling", ["sum", "mean", "max"])
def test_model_pooling_matches_column_expression_pooling(spark, awkward_dir, pooling):
    features = [
        USER,
        ITEM,
        replace(HISTORY, pooling=pooling),
        replace(CART, pooling=pooling),
        CONTEXT,
    ]
    samples_df = read_table(spark, awkward_dir, "sequence_samples")
    weights = stored.sample_weights(spark, awkward_dir, "list_linear")
    linear_weights = LinearWeights(
        weights.embeddings, weights.layers["dense"][0], weights.layers["bias"].item()
    )
    expected = [
        row.asDict()
        for row in declared_linear_scores(
            samples_df, "sample_id", features, linear_weights
        ).collect()
    ]
    assert_same_rows(
        score(samples_df, "sample_id", Linear(features), weights), expected
    )


def test_input_columns_are_resolved_by_name(spark, tiny_dir):
    df = read_table(spark, tiny_dir, "encoded_impressions")
    model = DeepFM(build_display_ad_features())
    weights = stored.display_weights(spark, tiny_dir, "hybrid")
    expected = [row.asDict() for row in score(df, "row_id", model, weights).collect()]
    assert_same_rows(
        score(df.select(*reversed(df.columns)), "row_id", model, weights), expected
    )
    assert score(df.where("row_id < 0"), "row_id", model, weights).count() == 0
    with pytest.raises(ValueError, match="'c7'"):
        score(df.drop("c7"), "row_id", model, weights)


def test_rejects_incompatible_weights(spark, tiny_dir):
    df = read_table(spark, tiny_dir, "encoded_impressions")
    model = DeepFM(build_display_ad_features())
    weights = stored.display_weights(spark, tiny_dir, "hybrid")
    with pytest.raises(ValueError, match="deep.w1"):
        score(df, "row_id", DeepFM(build_display_ad_features()[1:]), weights)
    with pytest.raises(ValueError, match="lack the tensor 'out'"):
        score(
            df,
            "row_id",
            model,
            replace(
                weights, layers={n: t for n, t in weights.layers.items() if n != "out"}
            ),
        )
    wrong_dim_weights = replace(
        weights,
        embeddings=weights.embeddings.drop("vec").withColumnRenamed("wide_vec", "vec"),
    )
    with pytest.raises(Exception, match="vec does not fit the model"):
        score(df, "row_id", model, wrong_dim_weights).collect()


def test_rejects_tensor_with_missing_row(spark):
    df = spark.sql(
        "VALUES ('w', 1L, array(1F)), ('w', 3L, array(2F)) AS t (tensor, row_no, vec)"
    )
    with pytest.raises(ValueError, match="missing"):
        read_layers(df)
