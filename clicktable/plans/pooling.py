"""Queries that embed and pool each sample's item sequences."""

from pyspark.sql import DataFrame, SparkSession

from clicktable.features import CART, HISTORY, ITEM
from clicktable.operators import embeddings
from clicktable.operators.lookup import LookupTable
from clicktable.plans.shared_sql import (
    DIMS,
    LIST_ENTRIES_CTE,
    ZERO_VECTOR,
    holdout_predicate,
)
from clicktable.sources.tables import read_table


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sequence_samples", spread_by="sample_id")


def _load_item_embeddings(spark: SparkSession, data_dir: str) -> LookupTable:
    return embeddings.build_item_table(read_table(spark, data_dir, "item_embeddings"))


def embed_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up embeddings for each sample's candidate item and click history, preserving sequence order."""
    return embeddings.embed_history(
        _read_samples(spark, data_dir),
        "sample_id",
        ITEM.name,
        HISTORY,
        _load_item_embeddings(spark, data_dir),
    )


EMBED_HISTORIES_SQL = f"""
WITH {LIST_ENTRIES_CTE}
SELECT sample_id, any_value(q) AS item_vec, coalesce(list(v ORDER BY t) FILTER (counts), []) AS hist_vecs,
    coalesce(arg_max(v, t) FILTER (counts), {ZERO_VECTOR}) AS last_vec, list(counts ORDER BY t) AS mask
FROM entries WHERE feature = 'hist_item' GROUP BY sample_id"""


def pool_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sum, mean and max pooling to each sample's history and cart embeddings."""
    return embeddings.pool_lists(
        _read_samples(spark, data_dir),
        "sample_id",
        [HISTORY, CART],
        _load_item_embeddings(spark, data_dir),
    )


POOL_ITEM_LISTS_SQL = f"""
WITH {LIST_ENTRIES_CTE}
SELECT sample_id, feature, sum(counts::INT)::INT AS n,
    {holdout_predicate("sum(IF(counts, v[{}], 0))", DIMS)} AS sum_vec,
    {holdout_predicate("sum(IF(counts, v[{}], 0)) / (sum(counts::INT) + 1e-8)", DIMS)} AS mean_vec,
    {holdout_predicate("max(v[{}] - IF(counts, 0, 1e9))", DIMS)} AS max_vec
FROM entries GROUP BY sample_id, feature"""


def attention_pool_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each sample's history by similarity to the candidate item, with both raw and softmax attention weights."""
    return embeddings.attention_pool(
        embed_histories(spark, data_dir), "sample_id", HISTORY.dim
    )


ATTENTION_POOL_HISTORIES_SQL = f"""
WITH {LIST_ENTRIES_CTE},
scored AS (SELECT *, IF(counts, list_dot_product(q, v), NULL) AS s FROM entries WHERE feature = 'hist_item'),
shared AS (SELECT *, exp(s) / sum(exp(s)) OVER (PARTITION BY sample_id) AS share FROM scored)
SELECT sample_id, coalesce(list(share ORDER BY t) FILTER (counts), []) AS weights,
    {holdout_predicate("coalesce(sum(s * v[{}]), 0)", DIMS)} AS raw_vec,
    {holdout_predicate("coalesce(sum(share * v[{}]), 0)", DIMS)} AS softmax_vec
FROM shared GROUP BY sample_id"""


def kmax_pool_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three values per embedding dimension for each sample's history (k-max pooling)."""
    return embeddings.kmax_pool(
        _read_samples(spark, data_dir),
        "sample_id",
        HISTORY,
        _load_item_embeddings(spark, data_dir),
        k=3,
    )


KMAX_POOL_HISTORIES_SQL = f"""
WITH {LIST_ENTRIES_CTE}
SELECT sample_id, dim, coalesce(list(x ORDER BY x DESC) FILTER (counts), [])[:3] AS top_values
FROM (SELECT *, unnest([1, 2, 3, 4]) AS dim, unnest(v) AS x FROM entries WHERE feature = 'hist_item')
GROUP BY sample_id, dim"""
