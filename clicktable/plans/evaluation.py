"""Queries that evaluate the logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.columns import BINARY_TASKS
from clicktable.operators import metrics
from clicktable.plans.shared_sql import OUTCOMES_CTE, quality
from clicktable.sources.tables import read_table


def _read_predictions(spark: SparkSession, data_dir: str, *tasks: str) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "prediction_log")
    return (
        predictions_df.filter(F.col("task").isin(*tasks)) if tasks else predictions_df
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, log loss, accuracy, MSE and MAE for each task."""
    metric_names = ["auc", "logloss", "accuracy", "mse", "mae"]
    is_binary = F.col("task").isin(*BINARY_TASKS)
    return metrics.evaluate(
        _read_predictions(spark, data_dir), metric_names, ["task"], is_binary
    ).drop("positives")


EVALUATE_PREDICTIONS_SQL = f"""
WITH {OUTCOMES_CTE}, {quality("outcomes", "task")},
errors AS (
    SELECT task, CASE WHEN IF(task IN ('ctr', 'ctcvr'), y IN (0, 1) AND p BETWEEN 0 AND 1,
        isfinite(y) AND isfinite(p)) THEN p - y END AS miss
    FROM prediction_log)
SELECT task, count(miss) AS n, count(*) - count(miss) AS n_skipped, auc, logloss, accuracy,
    avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM errors LEFT JOIN quality USING (task) GROUP BY task, auc, logloss, accuracy"""


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each binary task's AUC to within 0.002 using bounded-size quantile sketches."""
    return metrics.estimate_auc(
        _read_predictions(spark, data_dir, *BINARY_TASKS), ["task"]
    )


def sliced_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR prediction metrics overall, by placement, by device and by both."""
    metric_names = ["mean_y", "mean_p", "auc", "logloss"]
    return metrics.compute_sliced_metrics(
        _read_predictions(spark, data_dir, "ctr"), ["placement", "device"], metric_names
    )


SLICED_METRICS_SQL = f"""
WITH {OUTCOMES_CTE},
slices AS (
    SELECT * REPLACE (
        IF(slice_by IN ('placement', 'both'), coalesce(placement, '(none)'), '(all)') AS placement,
        IF(slice_by IN ('device', 'both'), coalesce(device, '(none)'), '(all)') AS device)
    FROM (SELECT *, unnest(['all', 'placement', 'device', 'both']) AS slice_by FROM outcomes WHERE task = 'ctr')),
{quality("slices", "slice_by, placement, device")}
SELECT slice_by, placement, device, n, mean_y, mean_p, auc, logloss FROM quality"""


def batch_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each binary task's metrics over batches of 256, as a training log would report them."""
    metric_names = ["auc", "logloss", "accuracy"]
    return metrics.compute_batch_mean_metrics(
        _read_predictions(spark, data_dir, *BINARY_TASKS),
        "prediction_id",
        256,
        metric_names,
    )


BATCH_MEAN_METRICS_SQL = f"""
WITH {OUTCOMES_CTE},
batches AS (
    SELECT *, (row_number() OVER (PARTITION BY task ORDER BY prediction_id) - 1) // 256 AS batch FROM outcomes),
{quality("batches", "task, batch")}
SELECT task, count(*) AS n_batches, avg(auc) AS auc, avg(logloss) AS logloss, avg(accuracy) AS accuracy
FROM quality GROUP BY task"""


def multitask_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-task and total training loss for the click, conversion and dwell tasks."""
    task_kinds = {"ctr": "binary", "ctcvr": "binary", "dwell": "regression"}
    task_losses = ["binary_crossentropy", "binary_crossentropy", "mse"]
    return metrics.compute_multitask_loss(
        _read_predictions(spark, data_dir), task_kinds, task_losses
    )


MULTITASK_LOSS_SQL = f"""
WITH {OUTCOMES_CTE},
losses AS (
    SELECT task, -ln(greatest(IF(y = 1, p, 1 - p), exp(-100))) AS loss FROM outcomes
    UNION ALL
    SELECT task, (p - y) * (p - y) FROM prediction_log WHERE task = 'dwell' AND isfinite(y) AND isfinite(p)),
totals AS (
    SELECT task, count(loss) AS n, coalesce(sum(loss), 0) AS loss_sum, avg(loss) AS loss_mean
    FROM (VALUES ('ctr'), ('ctcvr'), ('dwell')) t(task) LEFT JOIN losses USING (task) GROUP BY task)
SELECT *, sum(loss_sum) OVER () AS total_loss FROM totals"""


def custom_metric_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a caller-supplied metric (AUC in this example) on each user's CTR predictions."""
    return metrics.compute_metric_per_group(
        _read_predictions(spark, data_dir, "ctr"),
        ["user_id"],
        metrics.get_group_metric("auc"),
    )


CUSTOM_METRIC_PER_USER_SQL = f"""
WITH {OUTCOMES_CTE}, {quality("outcomes", "task, user_id")}
SELECT user_id, n, positives, auc AS metric_value FROM quality WHERE task = 'ctr' AND user_id IS NOT NULL"""


def top_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five items by predicted CTR."""
    return metrics.get_top_k_items(_read_predictions(spark, data_dir, "ctr"), k=5)


TOP_ITEMS_PER_USER_SQL = """
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY max(p) DESC, item_id))::INT AS item_rank,
    item_id, max(p) AS score
FROM prediction_log WHERE task = 'ctr' AND user_id IS NOT NULL AND item_id IS NOT NULL AND p BETWEEN 0 AND 1
GROUP BY user_id, item_id QUALIFY item_rank <= 5"""
