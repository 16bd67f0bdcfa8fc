"""Scoring and weight update queries for the stored non-neural models."""

from pyspark.sql import DataFrame, SparkSession

from clicktable.features import CART, CONTEXT, HISTORY, ITEM, USER
from clicktable.functions import sql
from clicktable.functions.optimizers import OPTIMIZERS
from clicktable.jobs.scoring import update_linear_weights
from clicktable.operators import gradients, linear
from clicktable.operators.linear import LinearWeights
from clicktable.plans.shared_sql import (
    CODES_CTE,
    COUNTER_LIST,
    DIMS,
    LIST_ENTRIES_CTE,
    sigmoid,
    holdout_predicate,
    tensors,
)
from clicktable.plans.stored import load_sample_embeddings, load_layers
from clicktable.sources.storage import new_scratch_path
from clicktable.sources.tables import read_table

_SCORED_CTES = f"""{CODES_CTE}, {tensors("linear", "bias", "dense", "dense_vec")},
scored AS (
    SELECT row_id, label, d, bias[1][1] + list_dot_product(dense[1], d) + w AS logit
    FROM (SELECT row_id, label, {COUNTER_LIST} AS d FROM encoded_impressions)
    JOIN (SELECT row_id, sum(w) AS w FROM codes GROUP BY row_id) USING (row_id), tensors)"""


def _pairwise_sums_cte(source_table: str) -> str:
    """Build a CTE that sums pairwise interactions.

    Multiplying each embedding by the sum of the preceding ones counts every pair exactly once.
    """
    return f"""pair_sums AS (
    SELECT row_id, {holdout_predicate("sum(v[{0}] * (through[{0}] - v[{0}]))", DIMS)} AS pair_vector
    FROM (SELECT *, {holdout_predicate("sum(v[{}]) OVER (PARTITION BY row_id ORDER BY f)", DIMS)} AS through
          FROM {source_table})
    GROUP BY row_id)"""


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encoded_impressions", spread_by="row_id")


def _load_linear_weights(
    spark: SparkSession, data_dir: str, layers: dict | None = None
) -> LinearWeights:
    layers = layers or load_layers(spark, data_dir, "linear")
    return LinearWeights(
        read_table(spark, data_dir, "field_embeddings"),
        layers["dense"][0],
        layers["bias"].item(),
    )


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression's logit and click probability from the stored linear model."""
    scored_df = linear.linear_scores(
        _rows(spark, data_dir), "row_id", _load_linear_weights(spark, data_dir)
    )
    return scored_df.select("row_id", "logit", "p")


SCORE_LINEAR_SQL = (
    f"WITH {_SCORED_CTES} SELECT row_id, logit, {sigmoid('logit')} AS p FROM scored"
)


def score_linear_with_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score samples with a linear model that includes mean-pooled history and cart features."""
    layers = load_layers(spark, data_dir, "list_linear")
    weights = LinearWeights(
        load_sample_embeddings(spark, data_dir),
        layers["dense"][0],
        layers["bias"].item(),
    )
    samples_df = read_table(spark, data_dir, "sequence_samples", spread_by="sample_id")
    return linear.declared_linear_scores(
        samples_df, "sample_id", [USER, ITEM, HISTORY, CART, CONTEXT], weights
    )


SCORE_LINEAR_WITH_LISTS_SQL = f"""
WITH {LIST_ENTRIES_CTE}, {tensors("list_linear", "bias", "dense")},
means AS (
    SELECT sample_id, sum(IF(counts, w, 0)) / (sum(counts::INT) + 1e-8) AS mean
    FROM entries GROUP BY sample_id, feature),
scored AS (
    SELECT sample_id, bias[1][1] + list_dot_product(dense[1], context) + lists
        + coalesce(u.weight::DOUBLE, 0) + coalesce(i.weight::DOUBLE, 0) AS logit
    FROM sequence_samples
    JOIN (SELECT sample_id, sum(mean) AS lists FROM means GROUP BY sample_id) USING (sample_id)
    LEFT JOIN user_embeddings u USING (user_id) LEFT JOIN item_embeddings i USING (item_id), tensors)
SELECT sample_id, {sigmoid("logit")} AS p FROM scored"""


def score_factorization_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression's pairwise term and click probability from the stored factorization machine."""
    scored_df = linear.factorization_scores(
        _rows(spark, data_dir), "row_id", _load_linear_weights(spark, data_dir)
    )
    return scored_df.select("row_id", "pair_vector", "pair_term", "p")


SCORE_FACTORIZATION_MACHINE_SQL = f"""
WITH {_SCORED_CTES}, {_pairwise_sums_cte("codes")}
SELECT row_id, pair_vector, list_sum(pair_vector) AS pair_term, {sigmoid("logit + pair_term")} AS p
FROM scored JOIN pair_sums USING (row_id)"""


def value_scaled_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's first- and second-order terms, including dense features in the interactions."""
    layers = load_layers(spark, data_dir, "linear")
    weights = _load_linear_weights(spark, data_dir, layers)
    return linear.value_scaled_terms(
        _rows(spark, data_dir), "row_id", weights, layers["dense_vec"]
    )


VALUE_SCALED_TERMS_SQL = f"""
WITH {_SCORED_CTES},
fields AS (
    SELECT row_id, f, w, v FROM codes
    UNION ALL
    SELECT row_id, k - 13, dense[1][k] * x, {holdout_predicate("dense_vec[k][{}] * x", DIMS)}
    FROM (SELECT row_id, unnest(range(1, 14)) AS k, unnest(d) AS x FROM scored), tensors),
{_pairwise_sums_cte("fields")}
SELECT row_id, list(w ORDER BY f) AS first_order, any_value(pair_vector) AS second_order
FROM fields JOIN pair_sums USING (row_id) GROUP BY row_id"""


def score_region_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression's gate weights and click probability from a four-region mixed logistic regression."""
    dense_weights = load_layers(spark, data_dir, "region_mixture")["dense"]
    region_weights = LinearWeights(
        read_table(spark, data_dir, "field_embeddings"), dense_weights
    )
    return linear.mixture_scores(_rows(spark, data_dir), "row_id", region_weights)


SCORE_REGION_MIXTURE_SQL = f"""
WITH {CODES_CTE}, {tensors("region_mixture", "dense")},
regions AS (
    SELECT row_id, k, total + list_dot_product(dense[k], {COUNTER_LIST}) AS z
    FROM (SELECT row_id, k, sum(r[k]) AS total
          FROM (SELECT *, unnest([1, 2, 3, 4]) AS k FROM codes) GROUP BY row_id, k)
    JOIN encoded_impressions USING (row_id), tensors)
SELECT row_id, list(gate ORDER BY k) AS gates, sum(gate * {sigmoid("z")}) AS p
FROM (SELECT *, exp(z) / sum(exp(z)) OVER (PARTITION BY row_id) AS gate FROM regions) GROUP BY row_id"""


def regularized_epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored factorization machine's L2-regularized loss over one epoch with batch size 256."""
    weights = _load_linear_weights(spark, data_dir)
    weight_dfs = (
        spark.sql(f"SELECT {sql.array(map(sql.double, weights.dense))}"),
        weights.embeddings.selectExpr("array_prepend(vec, weight)"),
    )
    regularization_groups = [
        gradients.RegularizationGroup(df, l2=0.00001) for df in weight_dfs
    ]
    scored_df = linear.factorization_scores(_rows(spark, data_dir), "row_id", weights)
    return gradients.compute_epoch_objective(
        scored_df, regularization_groups, batch_size=256
    )


REGULARIZED_EPOCH_LOSS_SQL = f"""
WITH {_SCORED_CTES}, {_pairwise_sums_cte("codes")},
losses AS (
    SELECT count(*) AS n, (n + 255) // 256 AS n_steps, coalesce(sum(ln(1 + exp(z)) - label * z), 0) AS loss_sum
    FROM (SELECT label, logit + list_sum(pair_vector) AS z FROM scored JOIN pair_sums USING (row_id))),
sizes AS (
    SELECT sum(abs(w)) AS abs_sum, sum(w * w) AS square_sum, 0.00001 * square_sum AS penalty
    FROM (SELECT unnest(dense[1]) AS w FROM tensors
          UNION ALL SELECT unnest(list_append(vec, weight))::DOUBLE FROM field_embeddings))
SELECT *, (loss_sum + n_steps * penalty) / nullif(n, 0) AS epoch_loss FROM losses, sizes"""


def linear_gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one gradient step to the linear model, publish it, and return the parameters that have a gradient."""
    parameters_df = gradients.build_parameter_table(
        _load_linear_weights(spark, data_dir)
    )
    version = update_linear_weights(
        _rows(spark, data_dir),
        "row_id",
        parameters_df,
        new_scratch_path(spark, "linear"),
    )
    updated_df = version.read("weights").filter("gradient IS NOT NULL")
    return updated_df.selectExpr("field", "code", "gradient", "weight AS new_weight")


LINEAR_GRADIENT_STEP_SQL = f"""
WITH {_SCORED_CTES},
inputs AS (
    SELECT row_id, field, code, 1 AS x, w FROM codes
    UNION ALL SELECT row_id, 'i' || unnest(range(1, 14)), 0, unnest(d), unnest(dense[1]) FROM scored, tensors
    UNION ALL SELECT row_id, 'bias', 0, 1, bias[1][1] FROM scored, tensors),
slopes AS (
    SELECT field, code, w, sum(({sigmoid("logit")} - label) * x) / (SELECT count(*) FROM scored) AS gradient
    FROM inputs JOIN scored USING (row_id) GROUP BY field, code, w)
SELECT field, code, gradient, w - 0.01 * gradient AS new_weight FROM slopes"""


def optimizer_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all linear model parameters after three full-batch steps of each registered optimizer."""
    parameters_df = gradients.build_parameter_table(
        _load_linear_weights(spark, data_dir)
    )
    optimizers = {name: name for name in OPTIMIZERS}
    return gradients.run_optimizer_steps(
        _rows(spark, data_dir),
        "row_id",
        parameters_df,
        optimizers,
        3,
        weight_decay=0.00001,
    )
