"""Jobs that score, evaluate and update models using saved weights."""

import logging

from pyspark.sql import DataFrame, SparkSession

from clicktable.functions.seeded import SPLIT_SEED
from clicktable.jobs.preparation import apply_encoders, fit_encoders
from clicktable.jobs.raw_logs import ClickLog, load_impressions
from clicktable.jobs.saved_models import SavedModel
from clicktable.models.base import Model
from clicktable.models.factorized import build_click_model
from clicktable.models.scoring import Scorer, score
from clicktable.models.sequences import NextClickCheck
from clicktable.models.weights import Weights, init_weights
from clicktable.operators.gradients import apply_gradient_step
from clicktable.operators.metrics import evaluate
from clicktable.operators.splits import split_by_hash
from clicktable.sources.storage import materialize
from clicktable.sources.versions import Version, VersionStore

log = logging.getLogger(__name__)


def write_predictions(
    df: DataFrame, row_key: str, model: Model, weights: Weights, out: str
) -> Version:
    """Publish a ``predictions`` table with each row's key and model outputs."""
    return VersionStore(df.sparkSession, out).save(
        {"predictions": score(df, row_key, model, weights)}
    )


def evaluate_checkpoint(
    source: ClickLog, checkpoint: str | Weights, out: str
) -> DataFrame:
    """Evaluate the click model on the log's 20% holdout set and return one row: ``n, positives, mean_p, auc``.

    ``checkpoint`` is either the model weights or a checkpoint folder; an empty folder falls back to newly
    initialized weights. The checkpoint's architecture and encoders are used if present. Otherwise the
    encoders are fitted on the full log, as in training, and saved to ``<out>/encoders``.
    """
    impressions = load_impressions(source, out)
    saved_model = _load_click_model(impressions.sparkSession, checkpoint)
    scorer = Scorer(saved_model.model, saved_model.weights)
    encoders = saved_model.encoders or fit_encoders(
        impressions, f"{out}/encoders", min_count=None
    )
    _, holdout_df = split_by_hash(
        impressions, "row_id", encoders.details.get("split_seed", SPLIT_SEED)
    )
    test_df = materialize(apply_encoders(holdout_df, encoders))
    predictions = scorer.score(test_df, "row_id", ["label"]).selectExpr(
        "label AS y", "p"
    )
    return evaluate(predictions, ["mean_p", "auc"]).drop("n_skipped")


def _load_click_model(spark: SparkSession, checkpoint: str | Weights) -> SavedModel:
    if isinstance(checkpoint, Weights):
        return SavedModel(build_click_model(), checkpoint, None)
    latest_version = VersionStore(spark, checkpoint).latest()
    if latest_version is None:
        log.warning("%s holds no checkpoint; evaluating fresh weights", checkpoint)
        return SavedModel(
            build_click_model(), init_weights(spark, build_click_model()), None
        )
    return SavedModel.of(latest_version, otherwise=build_click_model())


def auxiliary_loss(
    df: DataFrame, row_key: str, model: NextClickCheck, weights: Weights, out: str
) -> Version:
    """Publish a ``losses`` table with ``n_terms`` and mean ``loss`` for each row with at least two clicks.

    The mean over all loss terms across all rows is logged and recorded as ``mean_loss``.
    """
    store = VersionStore(df.sparkSession, out)
    draft = store.draft()
    scored_df = score(df, row_key, model, weights).filter("aux_terms > 0")
    draft.write(
        losses=scored_df.selectExpr(
            row_key, "INT(aux_terms) AS n_terms", "aux_loss / aux_terms AS loss"
        )
    )
    mean_loss = (
        draft.read("losses").selectExpr("sum(loss * n_terms) / sum(n_terms)").first()[0]
    )
    log.info("mean auxiliary loss: %s", mean_loss)
    return store.publish(draft, mean_loss=mean_loss)


def update_linear_weights(
    df: DataFrame, row_key: str, weights_df: DataFrame, out: str, rate: float = 0.01
) -> Version:
    """Apply one gradient step and publish the linear model's ``weights`` as a new version."""
    return VersionStore(df.sparkSession, out).save(
        {"weights": apply_gradient_step(df, row_key, weights_df, rate)}
    )
