"""Queries that derive click histories, targets and labels from user events."""

from pyspark.sql import DataFrame, SparkSession

from clicktable.operators import events
from clicktable.plans.shared_sql import ACTIONS_CTE
from clicktable.sources.tables import read_table


def build_click_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's 20 most recent clicks before each view, as a padded array with its sequence length."""
    return events.click_histories(read_table(spark, data_dir, "ad_events"))


BUILD_CLICK_HISTORIES_SQL = f"""
WITH {ACTIONS_CTE},
seen AS (
    SELECT v.event_id, v.user_id, v.item_id,
        coalesce(list(c.item_id ORDER BY c.event_ts DESC, c.event_id DESC) FILTER (c.item_id IS NOT NULL), [])
            [:20] AS newest
    FROM views v LEFT JOIN clicks c ON c.user_id = v.user_id AND c.event_ts < v.event_ts GROUP BY ALL)
SELECT event_id, user_id, item_id, list_resize(list_reverse(newest), 20, 0) AS hist_item,
    len(newest)::INT AS seq_length
FROM seen"""


def next_click_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each click with the next item clicked by the same user."""
    return events.build_next_click_pairs(read_table(spark, data_dir, "ad_events"))


NEXT_CLICK_PAIRS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT event_id, user_id, row_number() OVER w AS pos, item_id, lead(item_id) OVER w AS next_item_id
FROM clicks WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id) QUALIFY next_item_id IS NOT NULL"""


def sample_negative_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one negative per click from the known items that the user never clicked."""
    item_embeddings_df = read_table(spark, data_dir, "item_embeddings")
    return events.sample_negatives(
        read_table(spark, data_dir, "ad_events"), item_embeddings_df
    )


def target_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, recency and similarity features for each view over all of the user's prior clicks."""
    item_embeddings_df = read_table(spark, data_dir, "item_embeddings")
    return events.build_target_history_features(
        read_table(spark, data_dir, "ad_events"), item_embeddings_df
    )


TARGET_HISTORY_FEATURES_SQL = f"""
WITH {ACTIONS_CTE}
SELECT v.event_id, count(c.event_id) AS n_prior, count(*) FILTER (c.item_id = v.item_id) AS n_same_item,
    last(c.item_id ORDER BY c.event_ts, c.event_id) AS last_item_id,
    min(epoch_us(v.event_ts) - epoch_us(c.event_ts)) / 1e6 AS seconds_since,
    coalesce(sum(list_dot_product(shown.vec::DOUBLE[], clicked.vec::DOUBLE[])), 0) AS affinity
FROM views v
LEFT JOIN clicks c ON c.user_id = v.user_id AND c.event_ts < v.event_ts
LEFT JOIN item_embeddings shown ON shown.item_id = v.item_id
LEFT JOIN item_embeddings clicked ON clicked.item_id = c.item_id
GROUP BY v.event_id"""


def funnel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build click (CTR) and click-and-purchase (CTCVR) labels for each viewed impression."""
    return events.build_funnel_labels(read_table(spark, data_dir, "ad_events"))


FUNNEL_LABELS_SQL = """
SELECT impression_id, user_id, item_id, event_ts AS shown_ts, (bool_or(kind = 'click') OVER w)::INT AS ctr,
    (bool_or(kind = 'click') OVER w AND bool_or(kind = 'purchase') OVER w)::INT AS ctcvr
FROM ad_events WHERE impression_id IS NOT NULL WINDOW w AS (PARTITION BY impression_id)
QUALIFY kind = 'view' AND row_number() OVER (w ORDER BY kind != 'view', event_ts, event_id) = 1"""
