"""Online training of the linear click model from a stream of JSON messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clicktable.functions import sql
from clicktable.operators.gradients import (
    KEY_COLUMNS,
    pack_examples,
    sum_gradients,
    explode_terms,
)
from clicktable.operators.lookup import LookupTable
from clicktable.sources.messages import received_interval
from clicktable.sources.storage import materialize, drop_size_estimates
from clicktable.sources.versions import VersionStore
from clicktable.streaming.decoding import MessageJob, model_rows
from clicktable.streaming.job import VERSIONS_KEPT, cached

_EMPTY_WEIGHTS_QUERY = "SELECT '' AS field, 0L AS code, 0D AS weight, 0D AS before, 0D AS gradient_sum WHERE false"


class _Progress(NamedTuple):
    """The last processed micro-batch ID, the current interval, and that interval's running record count."""

    delivery: int = -1
    interval: int | None = None
    records: int = 0


class OnlineLinearModel(MessageJob):
    """Takes one gradient step per ``received_ts`` interval and publishes the model after each micro-batch.

    Each version records its batch ID, so replayed batches are skipped. Because an interval can span batches,
    the table stores each ``weight`` with its value at the start of the current interval (``before``) and the
    interval's running ``gradient_sum``, so a later batch can complete the step. Late messages whose interval
    has closed are assigned to the open interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        rate: float = 0.01,
        interval_seconds: int = 600,
    ):
        super().__init__(spark, out)
        self._rate, self._seconds = rate, interval_seconds
        self.versions = VersionStore(spark, str(self.folder / "model"), VERSIONS_KEPT)

    def weights(self) -> DataFrame:
        """Return ``field, code, weight`` for the latest published model."""
        return self._stored()[0].select(*KEY_COLUMNS, "weight")

    def _stored(self) -> tuple[DataFrame, _Progress]:
        latest_version = self.versions.latest()
        if latest_version is None:
            return self.spark.sql(_EMPTY_WEIGHTS_QUERY), _Progress()
        return latest_version.read("weights"), _Progress(**latest_version.details)

    def handle(self, valid_df, batch_id):
        weights_df, progress = self._stored()
        if progress.delivery >= batch_id:
            return
        interval_expr = received_interval(self._seconds)
        if progress.interval is not None:
            interval_expr = f"greatest({interval_expr}, {progress.interval})"
        examples = pack_examples(
            model_rows(valid_df), "message_id", f"{interval_expr} AS period"
        )
        with cached(self.balance(examples, "example")) as examples:
            # Update and write only the weights used by this batch or by the in-progress gradient step.
            active_keys = (
                explode_terms(examples)
                .select(*KEY_COLUMNS)
                .union(weights_df.filter("gradient_sum != 0").select(*KEY_COLUMNS))
            )
            active_weights = materialize(
                active_keys.distinct().join(weights_df, KEY_COLUMNS, "left").fillna(0.0)
            )
            updated_weights, progress = self._step_through(
                examples, active_weights, progress._replace(delivery=batch_id)
            )
        draft = self.versions.draft()
        self.versions.write_changes(draft, "weights", updated_weights, KEY_COLUMNS)
        self.versions.publish(draft, **progress._asdict())

    def _step_through(
        self, examples: DataFrame, weights_df: DataFrame, progress: _Progress
    ) -> tuple[DataFrame, _Progress]:
        """Apply or resume the gradient step for each interval in ``examples``, in chronological order."""
        lookup_size = None
        for interval, count in sorted(examples.groupBy("period").count().collect()):
            if interval == progress.interval:
                count += progress.records
            else:
                weights_df = weights_df.selectExpr(
                    *KEY_COLUMNS, "weight AS before", "0D AS gradient_sum"
                )
            weight_lookup = LookupTable(
                weights_df.selectExpr(*KEY_COLUMNS, "before"), KEY_COLUMNS, lookup_size
            )
            gradient_sums = sum_gradients(
                examples.filter(f"period = {interval}"), weight_lookup
            )
            gradient_expr = "(gradient_sum + coalesce(before_gradient, 0D))"
            weight_expr = f"before - {sql.double(self._rate / count)} * {gradient_expr}"
            joined_df = weights_df.join(gradient_sums, KEY_COLUMNS, "left")
            updated_weights = joined_df.selectExpr(
                *KEY_COLUMNS,
                f"{weight_expr} AS weight",
                "before",
                f"{gradient_expr} AS gradient_sum",
            )
            weights_df = drop_size_estimates(materialize(updated_weights))
            lookup_size = weight_lookup.size
            progress = progress._replace(interval=interval, records=count)
        return weights_df, progress
