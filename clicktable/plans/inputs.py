"""Queries that lay out, assemble and initialize a model's inputs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from clicktable.columns import DENSE_COLUMNS
from clicktable.features import build_display_ad_features
from clicktable.functions.activations import ACTIVATIONS
from clicktable.jobs.preparation import initialize_embeddings
from clicktable.operators import catalog, embeddings
from clicktable.operators.counters import standardize_and_activate
from clicktable.plans.shared_sql import CODES_CTE, COUNTER_LIST, sigmoid
from clicktable.sources.storage import new_scratch_path
from clicktable.sources.tables import read_table, table_path
from clicktable.sources.versions import VersionStore

log = logging.getLogger(__name__)


def normalize_and_activate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the dense features over the whole table and apply each registered activation function."""
    dense_df = read_table(
        spark, data_dir, "encoded_impressions", spread_by="row_id"
    ).select("row_id", *DENSE_COLUMNS)
    return standardize_and_activate(
        dense_df, DENSE_COLUMNS, {name: name for name in ACTIVATIONS}
    )


NORMALIZE_AND_ACTIVATE_SQL = f"""
WITH scores AS (
    SELECT *, (x - avg(x) OVER w) / sqrt(var_pop(x) OVER w + 1e-8) AS z
    FROM (SELECT row_id, unnest(range(13)) AS f, unnest({COUNTER_LIST}) AS x FROM encoded_impressions)
    WINDOW w AS (PARTITION BY f))
SELECT row_id, list(z ORDER BY f) AS linear, list(g ORDER BY f) AS sigmoid,
    list(greatest(z, 0) ORDER BY f) AS relu, list(IF(z > 0, z, 0.25 * z) ORDER BY f) AS prelu,
    list(g * x + 0.25 * (1 - g) * x ORDER BY f) AS dice
FROM (SELECT *, {sigmoid("z")} AS g FROM scores) GROUP BY row_id"""


def input_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's input offsets. Feature sets with unknown kinds go to the ``rejected`` table instead."""
    catalog_df = read_table(spark, data_dir, "feature_catalog")
    store = VersionStore(spark, new_scratch_path(spark, "layout"))
    report = store.save({"rejected": catalog.find_invalid_feature_sets(catalog_df)})
    log.info(
        "feature sets with unknown kinds are listed in %s", report.path("rejected")
    )
    return catalog.input_layout(catalog_df)


def model_input_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature counts by kind and model input dimensions for each feature set."""
    return catalog.input_dims(read_table(spark, data_dir, "feature_catalog"))


MODEL_INPUT_DIMS_SQL = """
WITH declared AS (
    SELECT *, CASE WHEN kind IN ('sparse', 'varlen')
        THEN coalesce(dim, 6 * floor(sqrt(sqrt(vocab_size))), 4)::BIGINT END AS size
    FROM feature_catalog QUALIFY decl_id = min(decl_id) OVER (PARTITION BY feature_set, feature))
SELECT feature_set, count(*) FILTER (kind = 'sparse') AS n_sparse, count(*) FILTER (kind = 'varlen') AS n_varlen,
    count(*) FILTER (kind = 'dense') AS n_dense, count(*) - n_sparse - n_varlen - n_dense AS n_unknown,
    coalesce(sum(size), 0)::BIGINT AS vector_dim,
    sum(IF(kind = 'dense', coalesce(width, 1), 0))::BIGINT AS dense_dim, vector_dim + dense_dim AS input_dim,
    IF(count(DISTINCT size) = 1, min(size), NULL) AS common_dim,
    count(size) * (count(size) - 1) * common_dim + dense_dim AS pair_dim
FROM declared GROUP BY feature_set"""


def assemble_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each sample into one input vector using the layout of the ``sequence`` feature set."""
    features = catalog.load_features(
        read_table(spark, data_dir, "feature_catalog"), "sequence"
    )
    # Infer the schema from the files: an explicit schema would fill a missing input column with nulls.
    samples_df = spark.read.parquet(table_path(data_dir, "sequence_samples"))
    return samples_df.select(
        "sample_id", catalog.assemble_flat_input(samples_df, features).alias("x")
    )


def embed_and_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each row's embeddings and dense features into a DNN input, and count missing embeddings."""
    impressions_df = read_table(
        spark, data_dir, "encoded_impressions", spread_by="row_id"
    )
    embeddings_df = read_table(spark, data_dir, "field_embeddings")
    return embeddings.embed_and_assemble(
        impressions_df, "row_id", build_display_ad_features(), embeddings_df
    )


EMBED_AND_ASSEMBLE_SQL = f"""
WITH {CODES_CTE},
found AS (
    SELECT row_id, flatten(list(v ORDER BY f)) AS vectors, (count(*) FILTER (absent))::INT AS n_missing
    FROM codes GROUP BY row_id)
SELECT row_id, vectors || {COUNTER_LIST} AS x, n_missing FROM encoded_impressions JOIN found USING (row_id)"""


def init_embedding_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize reproducible random embeddings for every field and code in the click log."""
    impressions_df = read_table(spark, data_dir, "impressions", spread_by="row_id")
    return initialize_embeddings(
        impressions_df, new_scratch_path(spark, "embeddings")
    ).read("embeddings")
