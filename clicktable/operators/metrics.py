"""Evaluation metrics. Inputs have a label column ``y`` and a prediction column ``p``."""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktable.features import validate_choice
from clicktable.functions import losses, sql
from clicktable.functions.losses import RowMetric
from clicktable.operators.ordering import (
    RANGE_BUCKET_COL,
    assign_range_buckets,
    add_preceding_aggregates,
    repartition_by_range_bucket,
    get_top_k_per_group,
)
from clicktable.operators.vocabulary import create_fields_df

# A group metric takes predictions and grouping columns, and returns those columns plus ``metric_value``.
GroupMetric = Callable[[DataFrame, Sequence[str]], DataFrame]

_BINARY_MEAN_METRICS: dict[str, RowMetric] = {
    "logloss": losses.log_loss,
    "binary_crossentropy": losses.log_loss,
    "accuracy": losses.is_correct,
    "acc": losses.is_correct,
}
_MEAN_METRICS: dict[str, RowMetric] = {
    **_BINARY_MEAN_METRICS,
    "mse": losses.squared_error,
    "mae": losses.absolute_error,
    "mean_y": lambda y, p: y,
    "mean_p": lambda y, p: p,
}
METRICS = ("auc", *_MEAN_METRICS)


def validate_metrics(metrics: Sequence[str]) -> None:
    for name in metrics:
        validate_choice("metric", name, METRICS)


def filter_binary_outcomes(predictions_df: DataFrame) -> DataFrame:
    """Return the rows where ``y`` is 0 or 1 and ``p`` is a valid probability."""
    return predictions_df.filter(losses.is_binary_outcome(F.col("y"), F.col("p")))


def _is_valid_outcome(binary: Column) -> Column:
    y, p = F.col("y"), F.col("p")
    return F.when(binary, losses.is_binary_outcome(y, p)).otherwise(
        losses.is_finite_outcome(y, p)
    )


def _merge_auc_partials(
    partials_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial AUC aggregates that cover ascending score ranges.

    ``wins`` counts the pairs in which a positive scores higher than a negative, with ties counting as 0.5.
    The positives in each range also outrank the negatives in all lower ranges.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = F.zeroifnull(F.sum("negatives").over(preceding_window)).cast(
        "double"
    )
    adjusted_df = partials_df.withColumn(
        "wins", F.col("wins") + F.col("positives") * preceding_negatives
    )
    sum_cols = [
        column
        for column in partials_df.columns
        if column not in (*group_cols, order_col)
    ]
    return adjusted_df.groupBy(*group_cols).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in sum_cols)
    )


def evaluate(
    predictions_df: DataFrame,
    metrics: Sequence[str],
    group_cols: Sequence[str] = (),
    binary: Column | bool = True,
    small_groups: bool = False,
) -> DataFrame:
    """Compute ``n, n_skipped, positives`` and the requested metrics for each group.

    Where ``binary`` is true, a row is valid if ``y`` is 0 or 1 and ``p`` is a probability. Otherwise it is
    valid if both are finite, and the classification metrics are null. Invalid rows are skipped.

    AUC is exact, counts ties as 0.5, and is null unless both classes are present. Rows are pre-aggregated
    by distinct score and then ranked in range buckets, so neither a frequent score nor a large group
    skews a single task. Set ``small_groups`` to skip bucketing when groups are known to be small.
    """
    validate_metrics(metrics)
    binary = F.lit(binary)
    y = F.col("y")
    p = F.col("p")
    is_valid = _is_valid_outcome(binary)
    flagged_df = predictions_df.select(
        *group_cols,
        "y",
        "p",
        is_valid.alias("_counted"),
        (is_valid & binary).alias("_ranked"),
    )
    mean_metrics = [name for name in dict.fromkeys(metrics) if name != "auc"]
    agg_exprs = [
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(_counted) AS n"),
        F.expr("count_if(_ranked AND y = 1) AS positives"),
        F.expr("count_if(_ranked AND y = 0) AS negatives"),
    ]
    for name in mean_metrics:
        is_applicable = F.col("_ranked" if name in _BINARY_MEAN_METRICS else "_counted")
        agg_exprs.append(
            F.sum(F.when(is_applicable, _MEAN_METRICS[name](y, p))).alias(name)
        )

    if "auc" in metrics:
        score_totals_df = flagged_df.groupBy(
            *group_cols, F.expr("IF(_ranked, p, NULL) AS score")
        ).agg(*agg_exprs)
        score_totals_df = score_totals_df.withColumn(
            "wins", F.expr("0.5D * positives * negatives")
        )
        if small_groups:
            totals_df = _merge_auc_partials(score_totals_df, group_cols, "score")
        else:
            bucketed_df = repartition_by_range_bucket(
                assign_range_buckets(score_totals_df, [*group_cols, "score"])
            )
            bucket_totals_df = _merge_auc_partials(
                bucketed_df, [RANGE_BUCKET_COL, *group_cols], "score"
            )
            totals_df = _merge_auc_partials(
                bucket_totals_df, group_cols, RANGE_BUCKET_COL
            )
    else:
        totals_df = flagged_df.groupBy(*group_cols).agg(*agg_exprs)

    metric_exprs = {name: f"try_divide({name}, n)" for name in mean_metrics}
    metric_exprs["auc"] = "try_divide(wins, DOUBLE(positives) * negatives)"
    return totals_df.selectExpr(
        *map(sql.name, group_cols),
        "coalesce(n, 0) AS n",
        "coalesce(n_rows - n, 0) AS n_skipped",
        "coalesce(positives, 0) AS positives",
        *(f"{metric_exprs[name]} AS {name}" for name in dict.fromkeys(metrics)),
    )


def estimate_auc(
    predictions_df: DataFrame, group_cols: Sequence[str] = (), tolerance: float = 0.002
) -> DataFrame:
    """Return ``n, positives, auc`` per group, with AUC within ``tolerance`` for any score distribution.

    Each class is summarized by evenly spaced quantiles from a mergeable sketch, and AUC is computed on
    those quantiles. Quantile spacing and sketch error each shift a class's CDF by at most a quarter of
    the tolerance. A fixed-bin histogram has no such bound when scores are concentrated in one bin.
    """
    num_quantiles = int(2 / tolerance) + 1
    percentiles = sql.array(
        f"{(i + 0.5) / num_quantiles!r}D" for i in range(num_quantiles)
    )
    class_stats_df = (
        filter_binary_outcomes(predictions_df)
        .groupBy(*group_cols, "y")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(
                f"approx_percentile(p, {percentiles}, {4 * num_quantiles}) AS scores"
            ),
        )
    )
    quantiles_df = class_stats_df.selectExpr(
        "*", "posexplode(scores) AS (point, score)"
    )
    score_totals_df = quantiles_df.groupBy(*group_cols, "score").agg(
        F.expr("count_if(y = 1) AS positives"),
        F.expr("count_if(y = 0) AS negatives"),
        F.expr("0.5D * count_if(y = 1) * count_if(y = 0) AS wins"),
        F.expr("sum(IF(point = 0, size, 0)) AS n"),
        F.expr("sum(IF(point = 0 AND y = 1, size, 0)) AS positive_rows"),
    )
    return _merge_auc_partials(score_totals_df, group_cols, "score").selectExpr(
        *map(sql.name, group_cols),
        "n",
        "positive_rows AS positives",
        "try_divide(wins, positives * negatives) AS auc",
    )


def compute_sliced_metrics(
    predictions_df: DataFrame, segment_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute binary metrics for every combination of ``segment_cols`` in a single scan.

    ``slice_by`` identifies the grouping set. A segment column is ``(none)`` for null values and ``(all)``
    when it is not part of the grouping set.
    """

    def build_slice_expr(slice_cols: tuple[str, ...]) -> str:
        label = (
            "both"
            if len(slice_cols) == len(segment_cols) == 2
            else "+".join(slice_cols) or "all"
        )
        value_exprs = {
            name: f"coalesce(STRING({sql.name(name)}), '(none)')" for name in slice_cols
        }
        struct_fields = (
            f"{value_exprs.get(name, sql.text('(all)'))} AS {sql.name(name)}"
            for name in segment_cols
        )
        return f"struct({sql.text(label)} AS slice_by, {', '.join(struct_fields)})"

    grouping_sets = [
        cols
        for size in range(len(segment_cols) + 1)
        for cols in combinations(segment_cols, size)
    ]
    sliced_df = filter_binary_outcomes(predictions_df).selectExpr(
        "y", "p", f"inline({sql.array(map(build_slice_expr, grouping_sets))})"
    )
    return evaluate(sliced_df, metrics, ["slice_by", *segment_cols]).drop(
        "n_skipped", "positives"
    )


def compute_batch_mean_metrics(
    predictions_df: DataFrame, order_col: str, batch_size: int, metrics: Sequence[str]
) -> DataFrame:
    """Average binary metrics over consecutive batches for each ``task``, ignoring null batch metrics.

    Duplicate rows are collapsed into counts before batch assignment. Batches filled entirely by duplicates
    of one row are identical, so they are represented by a single row weighted by the number of batches.
    """
    counts_df = (
        filter_binary_outcomes(predictions_df)
        .groupBy("task", order_col, "y", "p")
        .count()
    )
    # In each run of duplicates, ``head`` rows complete the current batch, followed by ``filled`` full batches and the rest.
    runs_df = add_preceding_aggregates(
        counts_df, [order_col, "y", "p"], ["task"], sums={"start": "count"}
    ).selectExpr(
        "*",
        f"least(count, pmod(-start, {batch_size})) AS head",
        f"(count - head) DIV {batch_size} AS filled",
    )
    exploded_df = runs_df.selectExpr(
        "*",
        f"explode(sequence(0, count - filled * {batch_size} - INT(filled = 0))) AS copy",
    )
    batch_expr = f"(start + least(copy, head)) DIV {batch_size} + IF(copy > head, filled, 0) AS batch"
    batches_df = exploded_df.selectExpr(
        "task",
        "y",
        "p",
        batch_expr,
        "IF(copy = head, greatest(filled, 1), 1) AS weight",
    )
    batch_metrics_df = evaluate(
        batches_df.repartition("task", "batch"),
        metrics,
        ["task", "batch", "weight"],
        small_groups=True,
    )
    mean_exprs = (
        f"sum({name} * weight) / sum(weight) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in metrics
    )
    return batch_metrics_df.groupBy("task").agg(
        F.sum("weight").alias("n_batches"), *map(F.expr, mean_exprs)
    )


def compute_multitask_loss(
    predictions_df: DataFrame,
    task_kinds: Mapping[str, str],
    task_losses: Sequence[str | RowMetric],
) -> DataFrame:
    """Return ``task, n, loss_sum, loss_mean, total_loss`` for ``binary`` and ``regression`` tasks.

    ``task_losses`` lists one loss per task, in the same order as ``task_kinds``.
    """
    if len(task_losses) != len(task_kinds):
        raise ValueError(
            f"{len(task_kinds)} tasks need one loss each, not {len(task_losses)} losses"
        )
    for kind in task_kinds.values():
        validate_choice("task kind", kind, ("binary", "regression"))
    task, y, p = F.col("task"), F.col("y"), F.col("p")
    is_binary = task.isin(
        [name for name, kind in task_kinds.items() if kind == "binary"]
    )
    loss_exprs = [
        F.when(task == name, losses.loss(task_loss)(y, p))
        for name, task_loss in zip(task_kinds, task_losses)
    ]
    valid_df = predictions_df.filter(
        task.isin(*task_kinds) & _is_valid_outcome(is_binary)
    )
    totals_df = valid_df.groupBy("task").agg(
        F.count("*").alias("n"), F.sum(F.coalesce(*loss_exprs)).alias("loss_sum")
    )
    tasks_df = create_fields_df(
        predictions_df.sparkSession, list(task_kinds)
    ).selectExpr("field AS task")
    report_df = tasks_df.join(totals_df, "task", "left")
    report_df = report_df.withColumns(
        {"n": F.zeroifnull("n"), "loss_sum": F.zeroifnull("loss_sum")}
    )
    return report_df.selectExpr(
        "*",
        "try_divide(loss_sum, n) AS loss_mean",
        "sum(loss_sum) OVER () AS total_loss",
    )


def get_group_metric(name: str) -> GroupMetric:
    """Return the named metric from ``METRICS`` as a group metric."""
    validate_metrics([name])
    return lambda df, group_cols: evaluate(df, [name], group_cols).select(
        *group_cols, F.col(name).alias("metric_value")
    )


def make_aggregate_metric(agg_func: Callable[[Column, Column], Column]) -> GroupMetric:
    """Build a group metric from an aggregate function of ``y`` and ``p``, such as ``F.corr``."""
    return lambda df, group_cols: df.groupBy(*group_cols).agg(
        agg_func(F.col("y"), F.col("p")).alias("metric_value")
    )


def compute_metric_per_group(
    predictions_df: DataFrame, group_cols: Sequence[str], metric: GroupMetric
) -> DataFrame:
    """Compute ``n, positives`` and a custom ``metric_value`` for each group with non-null keys.

    The metric runs as one Spark plan over all groups, so no group has to fit in a single task.
    """
    valid_df = (
        filter_binary_outcomes(predictions_df)
        .dropna(subset=list(group_cols))
        .select(*group_cols, "y", "p")
    )
    return (
        evaluate(valid_df, [], group_cols)
        .drop("n_skipped")
        .join(metric(valid_df, group_cols), list(group_cols), "left")
    )


def get_top_k_items(predictions_df: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` items by predicted probability as ``user_id, item_rank, item_id, score``."""
    valid_df = predictions_df.filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND p BETWEEN 0 AND 1"
    )
    max_scores_df = valid_df.groupBy("user_id", "item_id").agg(
        F.max("p").alias("score")
    )
    ranked_df = get_top_k_per_group(
        max_scores_df, ["user_id"], [F.desc("score"), "item_id"], k, "item_rank"
    )
    return ranked_df.select("user_id", "item_rank", "item_id", "score")
