"""Gradient steps for the linear click model, implemented entirely as joins and aggregations.

All parameters are stored in one ``field, code, weight`` table. The dense feature weights and the bias are
regular rows with code 0.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS
from clicktable.functions import sql
from clicktable.functions.losses import cross_entropy_of_logit
from clicktable.functions.optimizers import Optimizer, optimizer
from clicktable.operators.linear import LinearWeights
from clicktable.operators.lookup import LookupTable
from clicktable.sources.storage import materialize

KEY_COLUMNS = ["field", "code"]
BIAS_FIELD = "bias"

_FIELDS = (*SPARSE_COLUMNS, *DENSE_COLUMNS, BIAS_FIELD)


def build_parameter_table(weights: LinearWeights) -> DataFrame:
    """Return all parameters of a linear model as ``field, code, weight`` rows."""
    scalar_weights = {
        **dict(zip(weights.counters, weights.dense, strict=True)),
        BIAS_FIELD: weights.bias,
    }
    values_sql = ", ".join(
        f"({sql.text(name)}, 0L, {sql.double(weight)})"
        for name, weight in scalar_weights.items()
    )
    sparse_weights = weights.embeddings.selectExpr(
        "field", "code", "DOUBLE(weight) AS weight"
    )
    return sparse_weights.union(sparse_weights.sparkSession.sql(f"VALUES {values_sql}"))


def pack_examples(df: DataFrame, row_key: str, *passthrough_cols: str) -> DataFrame:
    """Pack each row as ``example, label, codes, counters``. ``explode_terms`` adds the field names and bias term."""
    codes = sql.array(f"BIGINT({field})" for field in SPARSE_COLUMNS)
    dense_values = sql.array(f"DOUBLE({column})" for column in DENSE_COLUMNS)
    array_exprs = [f"{codes} AS codes", f"{dense_values} AS counters"]
    return df.selectExpr(
        f"{sql.name(row_key)} AS example", "label", *array_exprs, *passthrough_cols
    )


def explode_terms(examples: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode packed examples into one ``field, code, input`` row per example and parameter."""
    quoted_cols = list(map(sql.name, passthrough_cols))
    first_dense_slot = len(SPARSE_COLUMNS)
    bias_slot = _FIELDS.index(BIAS_FIELD)
    exploded = examples.selectExpr(
        *quoted_cols, "codes", "counters", f"explode(sequence(0, {bias_slot})) AS slot"
    )
    return exploded.selectExpr(
        *quoted_cols,
        f"{sql.label_at(_FIELDS, 'slot')} AS field",
        f"IF(slot < {first_dense_slot}, codes[slot], 0L) AS code",
        f"IF(slot < {first_dense_slot} OR slot = {bias_slot}, 1D, counters[slot - {first_dense_slot}]) AS input",
    )


def sum_gradients(examples: DataFrame, parameters: LookupTable) -> DataFrame:
    """Compute the gradient of the summed log loss for each parameter used by the packed ``examples``.

    Each weight column of ``parameters`` is a separate model and gets a ``<name>_gradient`` column, so
    multiple models share the same passes over the data. Missing weights default to 0.
    """
    models = {
        column: sql.name(column)
        for column in parameters.table.columns
        if column not in KEY_COLUMNS
    }
    agg_exprs = (
        F.expr(f"coalesce(sum({model} * input), 0D) AS {model}")
        for model in models.values()
    )
    logits = (
        parameters.attach(explode_terms(examples, "example"))
        .groupBy("example")
        .agg(*agg_exprs)
    )
    errors = examples.join(logits.hint("merge"), "example").selectExpr(
        "codes",
        "counters",
        *(f"1 / (1 + exp(-{model})) - label AS {model}" for model in models.values()),
    )
    agg_exprs = (
        F.expr(f"sum({model} * input) AS {sql.name(f'{name}_gradient')}")
        for name, model in models.items()
    )
    # The result is already partitioned by key, so a sort-merge join with the weights does not reshuffle it.
    return (
        explode_terms(errors, *models)
        .groupBy(*KEY_COLUMNS)
        .agg(*agg_exprs)
        .hint("merge")
    )


def apply_gradient_step(
    df: DataFrame, row_key: str, parameters: DataFrame, learning_rate: float = 0.01
) -> DataFrame:
    """Apply one full-batch step on the mean log loss and return the parameters with their ``gradient``.

    New codes are inserted. Unused codes keep their weight and have a null gradient.
    """
    gradient_sums = sum_gradients(
        pack_examples(df, row_key), LookupTable(parameters, KEY_COLUMNS)
    )
    return (
        parameters.join(gradient_sums, KEY_COLUMNS, "full")
        .withColumn("gradient", F.try_divide("weight_gradient", F.lit(df.count())))
        .select(
            *KEY_COLUMNS,
            (F.zeroifnull("weight") - learning_rate * F.zeroifnull("gradient")).alias(
                "weight"
            ),
            "gradient",
        )
    )


def run_optimizer_steps(
    df: DataFrame,
    row_key: str,
    parameters: DataFrame,
    optimizers: Mapping[str, str | Optimizer],
    steps: int,
    weight_decay: float = 0.0,
) -> DataFrame:
    """Run ``steps`` full-batch updates on ``parameters`` and return one weight column per optimizer.

    Optimizer state is stored in columns alongside the weights. Weight decay also applies to unused codes,
    and no new codes are inserted.
    """
    resolved_optimizers = {name: optimizer(spec) for name, spec in optimizers.items()}
    state_cols = {
        name: [f"{name}_state{i}" for i in range(opt.state_size)]
        for name, opt in resolved_optimizers.items()
    }
    table = parameters.select(
        *KEY_COLUMNS,
        *(F.col("weight").alias(name) for name in resolved_optimizers),
        *(
            F.lit(0.0).alias(column)
            for columns in state_cols.values()
            for column in columns
        ),
    )
    examples = pack_examples(df, row_key)
    num_examples = max(1, df.count())
    table_size = None
    for step in range(1, steps + 1):
        weight_lookup = LookupTable(
            table.select(*KEY_COLUMNS, *resolved_optimizers), KEY_COLUMNS, table_size
        )
        updates = {}
        for name, opt in resolved_optimizers.items():
            gradient = F.zeroifnull(
                f"{name}_gradient"
            ) / num_examples + weight_decay * F.col(name)
            updates[name], state = opt.update(
                F.col(name), gradient, list(map(F.col, state_cols[name])), step
            )
            updates.update(zip(state_cols[name], state))
        updated = table.join(
            sum_gradients(examples, weight_lookup), KEY_COLUMNS, "left"
        ).withColumns(updates)
        table = materialize(updated.select(*table.columns))
        table_size = weight_lookup.size
    return table.select(*KEY_COLUMNS, *resolved_optimizers)


class RegularizationGroup(NamedTuple):
    """Weights that share L1 and L2 coefficients, given as a DataFrame with a single array column."""

    numbers: DataFrame
    l1: float = 0.0
    l2: float = 0.0


def compute_epoch_objective(
    scored: DataFrame, groups: Sequence[RegularizationGroup], batch_size: int
) -> DataFrame:
    """Return one row with an epoch's per-sample objective: summed log loss plus the penalty once per step.

    ``scored`` must have ``label`` and ``logit`` columns.
    """
    terms = scored.select(
        cross_entropy_of_logit(F.col("label"), F.col("logit")).alias("loss")
    )
    for weight_arrays, l1, l2 in groups:
        weights = weight_arrays.toDF("numbers").selectExpr(
            "explode(CAST(numbers AS ARRAY<DOUBLE>)) AS w"
        )
        penalty = f"{sql.double(l1)} * abs(w) + {sql.double(l2)} * w * w AS penalty"
        terms = terms.unionByName(
            weights.selectExpr("abs(w) AS size", penalty), allowMissingColumns=True
        )
    totals = terms.selectExpr(
        "count(loss) AS n",
        f"(count(loss) + {batch_size - 1}) DIV {batch_size} AS n_steps",
        "coalesce(sum(loss), 0D) AS loss_sum",
        "coalesce(sum(size), 0D) AS abs_sum",
        "coalesce(sum(size * size), 0D) AS square_sum",
        "coalesce(sum(penalty), 0D) AS penalty",
    )
    return totals.selectExpr(
        "*", "try_divide(loss_sum + n_steps * penalty, n) AS epoch_loss"
    )
