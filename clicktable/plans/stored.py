"""Loaders for the feature definitions and model weights in a data directory."""

from string import digits

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.features import CART, HISTORY, ITEM, NEGATIVES, USER, Feature
from clicktable.functions import sql
from clicktable.models.weights import Weights, read_layers
from clicktable.operators.catalog import load_features
from clicktable.sources.tables import read_table


def load_feature_set(
    spark: SparkSession, data_dir: str, feature_set: str
) -> list[Feature]:
    """Load a feature set from the catalog. Item sequences share the candidate item's embedding table."""
    shared_tables = {
        feature.name: feature.table for feature in (HISTORY, NEGATIVES, CART)
    }
    return load_features(
        read_table(spark, data_dir, "feature_catalog"), feature_set, shared_tables
    )


def load_layers(
    spark: SparkSession, data_dir: str, model: str, table_name: str = "layer_weights"
) -> dict[str, np.ndarray]:
    """Load a stored model's tensors, keyed by name."""
    return read_layers(
        read_table(spark, data_dir, table_name).filter(F.col("model") == model)
    )


def load_extra_weights(
    spark: SparkSession,
    data_dir: str,
    model: str,
    embedding_col: str = "vec",
    **name_mapping: str,
) -> Weights:
    """Load the field embeddings and a model's tensors from ``extra_layer_weights``.

    ``name_mapping`` maps stored tensor names, without their numeric suffixes, to the names the model expects.
    """

    def map_tensor_name(stored_name: str) -> str:
        base_name = stored_name.rstrip(digits)
        return name_mapping.get(base_name, base_name) + stored_name.removeprefix(
            base_name
        )

    layers = load_layers(spark, data_dir, model, "extra_layer_weights")
    embeddings_df = read_table(spark, data_dir, "field_embeddings").withColumn(
        "vec", F.col(embedding_col)
    )
    return Weights(
        embeddings_df,
        {map_tensor_name(name): tensor for name, tensor in layers.items()},
    )


def load_sample_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the user and item embeddings into one table keyed by ``field`` and ``code``."""
    user_embeddings_df, item_embeddings_df = (
        read_table(spark, data_dir, table_name).selectExpr(
            f"{sql.text(feature.table)} AS field",
            f"{feature.name} AS code",
            "weight",
            "vec",
        )
        for table_name, feature in (
            ("user_embeddings", USER),
            ("item_embeddings", ITEM),
        )
    )
    return user_embeddings_df.union(item_embeddings_df)


def display_weights(spark: SparkSession, data_dir: str, model: str) -> Weights:
    """Load a model's layer weights with the display-ad field embeddings."""
    return Weights(
        read_table(spark, data_dir, "field_embeddings"),
        load_layers(spark, data_dir, model),
    )


def sample_weights(spark: SparkSession, data_dir: str, model: str) -> Weights:
    """Load a model's layer weights with the user and item embeddings."""
    return Weights(
        load_sample_embeddings(spark, data_dir), load_layers(spark, data_dir, model)
    )


def load_click_checkpoint(spark: SparkSession, data_dir: str) -> Weights:
    """Load the click model's checkpoint weights."""
    embeddings_df = read_table(spark, data_dir, "field_embeddings").selectExpr(
        "field", "code", "wide_vec AS vec"
    )
    return Weights(embeddings_df, load_layers(spark, data_dir, "checkpoint"))
