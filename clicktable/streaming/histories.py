"""Maintain each user's recent click history from a stream of user events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.operators.ordering import get_top_k_per_group
from clicktable.streaming.job import StreamJob, UpsertTable, cached

_CLICK_COLUMNS = ["event_ts", "event_id", "item_id"]


class UserHistories(StreamJob):
    """Keeps the latest ``width`` clicks per user by event time, handling out-of-order and duplicate events.

    A click expires once it is more than ``expiry`` older than the latest click in the stream. Each task limits
    a user's new clicks to ``width`` before they are combined, so very active users do not cause task skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        width: int = 20,
        expiry: timedelta = timedelta(days=7),
    ):
        super().__init__(spark, out)
        self._width, self._expiry = width, expiry
        schema = "user_id bigint, clicks array<struct<event_ts timestamp, event_id bigint, item_id bigint>>"
        self.stored = UpsertTable(self.folder / "histories", schema, ["user_id"])

    def transform(self, stream):
        clicks = stream.filter(
            "kind = 'click' AND user_id IS NOT NULL AND item_id IS NOT NULL"
        )
        return clicks.select("user_id", *_CLICK_COLUMNS)

    def process(self, batch_df, batch_id):
        with cached(batch_df):
            previous_clicks = self.stored.read(batch_id - 1, among=batch_df).select(
                "user_id", F.inline("clicks")
            )
            newest_first = [F.desc("event_ts"), F.desc("event_id")]
            latest_clicks = get_top_k_per_group(
                batch_df.union(previous_clicks).distinct(),
                ["user_id"],
                newest_first,
                self._width,
            )
            updates_df = latest_clicks.groupBy("user_id").agg(
                F.sort_array(F.collect_list(F.struct(*_CLICK_COLUMNS))).alias("clicks")
            )
            self.stored.upsert(batch_id, updates_df, prune=self._unexpired)

    def _unexpired(self, histories: DataFrame) -> DataFrame:
        latest_micros = histories.selectExpr(
            "coalesce(max(unix_micros(element_at(clicks, -1).event_ts)), 0)"
        ).first()[0]
        cutoff_micros = latest_micros - self._expiry // timedelta(microseconds=1)
        unexpired_clicks = F.filter(
            "clicks", lambda click: F.unix_micros(click["event_ts"]) >= cutoff_micros
        )
        return histories.withColumn("clicks", unexpired_clicks).filter(
            "size(clicks) > 0"
        )

    def histories(self) -> DataFrame:
        """Return ``user_id, hist_item, last_item_id, last_ts`` for users with unexpired clicks."""
        return self._unexpired(self.stored.read()).selectExpr(
            "user_id",
            "clicks.item_id AS hist_item",
            "element_at(clicks, -1).item_id AS last_item_id",
            "element_at(clicks, -1).event_ts AS last_ts",
        )
