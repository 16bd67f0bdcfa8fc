"""Scoring for non-neural models: sums over each row's codes, computed with a join and an aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS
from clicktable.features import (
    TASK_KINDS,
    DenseFeature,
    EmbeddedFeature,
    Feature,
    ListFeature,
    deduplicate_features,
    filter_by_type,
    validate_choice,
    require_columns,
)
from clicktable.functions import arrays, binding, sql
from clicktable.functions.activations import sigmoid
from clicktable.operators.embeddings import MEAN_EPSILON
from clicktable.operators.lookup import FieldLookupTable, FieldValues, LookupTable

_WEIGHT_SUM_SQL = "coalesce(sum(weight), 0D)"


@dataclass(frozen=True)
class LinearWeights:
    """A weight table keyed by ``field`` and ``code``, one weight per dense feature (``counters``), and a bias.

    For a mixture model, the table has a ``region_vec`` column and ``dense`` has one row of weights per region.
    """

    embeddings: DataFrame
    dense: Sequence
    bias: float = 0.0
    fields: Sequence[str] = SPARSE_COLUMNS
    counters: Sequence[str] = DENSE_COLUMNS

    def table(self, *columns: str) -> FieldLookupTable:
        return FieldLookupTable(
            self.embeddings.select("field", "code", *columns), "code", self.fields
        )

    def counter_term(self, region: int | None = None) -> str:
        """Build the SQL expression for the bias plus the weighted sum of dense features."""
        weights = self.dense if region is None else self.dense[region]
        return f"{sql.double(self.bias)} + {sql.dot_product(list(map(sql.name, self.counters)), weights)}"


def prediction(logit: Column, task: str = "binary") -> Column:
    """Return the probability for a binary task, or the raw logit for other tasks."""
    validate_choice("task", task, TASK_KINDS)
    return sigmoid(logit) if task == "binary" else logit


def linear_scores(
    df: DataFrame, row_key: str, weights: LinearWeights, task: str = "binary"
) -> DataFrame:
    """Score a linear model, replacing the code columns with ``logit`` and the task's prediction ``p``."""
    p = prediction(F.col("logit"), task)
    with_weights = FieldValues(
        weights.embeddings, "code", "weight", weights.fields
    ).look_up(df, row_key, "logit", "0D")
    sparse_term = sql.total(f"logit[{slot}]" for slot in range(len(weights.fields)))
    return with_weights.withColumn(
        "logit", F.expr(f"{sparse_term} + {weights.counter_term()}")
    ).withColumn("p", p)


def _power_sums(dim: int, factor: str = "1D") -> dict[str, str]:
    components = [f"vec[{i}] * {factor}" for i in range(dim)]
    return {
        "_sums": sql.array(
            f"coalesce(sum({component}), 0D)" for component in components
        ),
        "_squares": sql.array(
            f"coalesce(sum({component} * {component}), 0D)" for component in components
        ),
    }


def _pair_products(dim: int) -> str:
    """Build SQL that sums pairwise products as (square of sum - sum of squares) / 2, without enumerating pairs."""
    return sql.array(
        f"(_sums[{i}] * _sums[{i}] - _squares[{i}]) / 2" for i in range(dim)
    )


def factorization_scores(
    df: DataFrame, row_key: str, weights: LinearWeights, dim: int = 4
) -> DataFrame:
    """Score a factorization machine.

    Replaces the code columns with ``pair_vector``, its sum ``pair_term``, the full ``logit`` and ``p``.
    """
    aggregates = {"logit": _WEIGHT_SUM_SQL, **_power_sums(dim)}
    # Precompute the dense term so the dense features pass through the join and shuffle as a single value.
    df = df.withColumn("_base", F.expr(weights.counter_term()))
    return (
        weights.table("weight", "vec")
        .fold_fields(df, row_key, aggregates)
        .selectExpr(
            "* EXCEPT (_sums, _squares)", f"{_pair_products(dim)} AS pair_vector"
        )
        .withColumn(
            "pair_term", F.expr(sql.total(f"pair_vector[{i}]" for i in range(dim)))
        )
        .withColumn("logit", F.expr("logit + _base + pair_term"))
        .withColumn("p", sigmoid(F.col("logit")))
        .drop("_base")
    )


def value_scaled_terms(
    df: DataFrame,
    row_key: str,
    weights: LinearWeights,
    dense_embeddings: Sequence[Sequence[float]],
) -> DataFrame:
    """Compute ``first_order`` terms per feature and ``second_order`` terms per embedding dimension.

    Each dense feature enters the pairwise interactions as its row of ``dense_embeddings`` scaled by its value.
    """
    dim = len(dense_embeddings[0])
    dense_values = [f"DOUBLE({sql.name(column)})" for column in weights.counters]
    packed_params = F.expr(sql.array([*(f"vec[{i}]" for i in range(dim)), "weight"]))
    lookup = FieldValues(
        weights.embeddings.withColumn("numbers", packed_params),
        "code",
        "numbers",
        weights.fields,
    )
    with_params = lookup.look_up(
        df.select(row_key, *weights.counters, *weights.fields),
        row_key,
        "_found",
        "NULL",
    )

    def build_dense_terms(factors: Sequence[float], power: int = 1) -> list[str]:
        terms = (
            f"{sql.double(factor)} * {value}"
            for factor, value in zip(factors, dense_values, strict=True)
        )
        return [f"coalesce({' * '.join([term] * power)}, 0D)" for term in terms]

    def build_power_sum(index: int, power: int) -> str:
        dense_sum = sql.total(
            build_dense_terms([vector[index] for vector in dense_embeddings], power)
        )
        sparse_term = " * ".join([f"DOUBLE(numbers[{index}])"] * power)
        return f"aggregate(_found, {dense_sum}, (total, numbers) -> total + coalesce({sparse_term}, 0D))"

    sparse_weights = (
        f"transform(_found, numbers -> coalesce(DOUBLE(numbers[{dim}]), 0D))"
    )
    return with_params.selectExpr(
        sql.name(row_key),
        f"concat({sql.array(build_dense_terms(weights.dense))}, {sparse_weights}) AS first_order",
        f"{sql.array(build_power_sum(i, 1) for i in range(dim))} AS _sums",
        f"{sql.array(build_power_sum(i, 2) for i in range(dim))} AS _squares",
    ).selectExpr(
        sql.name(row_key), "first_order", f"{_pair_products(dim)} AS second_order"
    )


def mixture_scores(
    df: DataFrame,
    row_key: str,
    gate_weights: LinearWeights,
    learner_weights: LinearWeights | None = None,
    bias_model: LinearWeights | None = None,
) -> DataFrame:
    """Compute ``gates``, the softmax over regions, and ``p``, the gate-weighted sum of their logistic scores.

    If ``learner_weights`` is omitted, ``gate_weights`` also produces those scores. A ``bias_model`` multiplies
    ``p`` by its own probability, to model effects such as ad position bias.
    """
    if len(gate_weights.dense) < 2:
        raise ValueError("a mixture needs at least two regions")
    models = {"_gate": gate_weights}
    if learner_weights is not None:
        models["_learner"] = learner_weights
    if bias_model is not None:
        single_region_table = bias_model.embeddings.withColumn(
            "region_vec", F.array("weight")
        )
        models["_bias"] = replace(
            bias_model, embeddings=single_region_table, dense=[bias_model.dense]
        )

    p = arrays.dot(
        F.col("gates"),
        F.transform("_gate" if learner_weights is None else "_learner", sigmoid),
    )
    if bias_model is not None:
        p = p * sigmoid(F.col("_bias")[0])
    scored = _region_logits(df, row_key, models).withColumn(
        "gates", arrays.softmax(F.col("_gate"))
    )
    return scored.select(row_key, "gates", p.alias("p"))


def _region_logits(
    df: DataFrame, row_key: str, models: Mapping[str, LinearWeights]
) -> DataFrame:
    """Add a column of per-region logits for each named model, using a single lookup for all models."""
    tables = []
    dense_terms = {}
    aggregates = {}
    logits = {}
    for name, weights in models.items():
        embeddings, regions = weights.embeddings.filter(
            F.col("field").isin(*weights.fields)
        ), range(len(weights.dense))
        tables.append(embeddings.selectExpr("field", "code", f"region_vec AS {name}"))
        aggregates[name] = sql.array(
            f"coalesce(sum({name}[{region}]), 0D)" for region in regions
        )
        dense_terms |= {
            f"{name}_base{region}": F.expr(weights.counter_term(region))
            for region in regions
        }
        logits[name] = F.expr(
            sql.array(f"{name}[{region}] + {name}_base{region}" for region in regions)
        )
    table = reduce(
        lambda left, right: left.join(right, ["field", "code"], "full"), tables
    )
    fields = sorted({field for weights in models.values() for field in weights.fields})
    return (
        FieldLookupTable(table, "code", fields)
        .fold_fields(df.withColumns(dense_terms), row_key, aggregates)
        .withColumns(logits)
    )


def declared_linear_scores(
    df: DataFrame, row_key: str, features: Sequence[Feature], weights: LinearWeights
) -> DataFrame:
    """Compute ``p`` for a linear model over the declared features. List features contribute their pooled weights."""
    features = deduplicate_features(features)
    require_columns(features, df.columns)
    if len(weights.dense) != sum(
        feature.width for feature in filter_by_type(features, DenseFeature)
    ):
        raise ValueError("the model needs one weight for each dense value")
    embedded_features = filter_by_type(features, EmbeddedFeature)
    slot_features = [
        feature for feature in embedded_features for _ in range(feature.width)
    ]

    def build_feature_term(feature: EmbeddedFeature) -> str:
        first_slot = slot_features.index(feature)
        slot_filter = f"FILTER (WHERE slot BETWEEN {first_slot} AND {first_slot + feature.width - 1} AND code IS NOT NULL)"
        pooling = feature.pooling if isinstance(feature, ListFeature) else "sum"
        pooled = f"coalesce({'max' if pooling == 'max' else 'sum'}(coalesce(weight, 0D)) {slot_filter}, 0D)"
        return (
            f"{pooled} / (count(*) {slot_filter} + {sql.double(MEAN_EPSILON)})"
            if pooling == "mean"
            else pooled
        )

    dense_inputs = F.expr(
        f"array_append({binding.dense_values(df.schema, features)}, 1D)"
    )
    dense_term = arrays.dot(
        dense_inputs, F.expr(sql.array(map(sql.double, [*weights.dense, weights.bias])))
    )
    exploded = (
        df.select(
            row_key,
            dense_term.alias("base"),
            F.expr(binding.slot_ids(features)).alias("ids"),
        )
        .selectExpr(sql.name(row_key), "base", "posexplode_outer(ids) AS (slot, code)")
        # Keep the first slot even if its code is null, so that every row is scored.
        .filter("code IS NOT NULL OR coalesce(slot, 0) = 0")
        .withColumn(
            "field",
            F.expr(sql.label_at([feature.table for feature in slot_features], "slot")),
        )
    )
    lookup = LookupTable(
        weights.embeddings.select("field", "code", "weight"), ["field", "code"]
    )
    logit = F.expr(
        sql.total(["max(base)", *map(build_feature_term, embedded_features)])
    )
    return lookup.attach(exploded).groupBy(row_key).agg(sigmoid(logit).alias("p"))
