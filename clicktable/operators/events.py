"""Training features and labels from a user event log.

The log has ``event_id, event_ts, kind, impression_id, user_id, item_id``. Rows that share an ``event_id``
are duplicates and count once. The log may be arbitrarily skewed by user.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktable.functions import sql
from clicktable.functions.arrays import pad
from clicktable.functions.seeded import random_long
from clicktable.operators.lookup import LookupTable
from clicktable.operators.ordering import (
    RANGE_BUCKET_COL,
    assign_range_buckets,
    add_row_positions,
    add_preceding_aggregates,
    repartition_by_range_bucket,
    get_top_k_per_group,
)
from clicktable.sources.storage import materialize

# Views sort before clicks with the same timestamp, so only strictly earlier clicks precede a view.
_EVENT_SORT_COLUMNS = ["event_ts", "is_click", "event_id"]


def actions(events: DataFrame, kinds: Sequence[str] = ("view", "click")) -> DataFrame:
    """Return deduplicated events of the given kinds with a non-null user and item, adding an ``is_click`` flag."""
    valid_events = events.filter(F.col("kind").isin(*kinds)).filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL"
    )
    return valid_events.selectExpr(
        "event_id", "event_ts", "user_id", "item_id", "kind = 'click' AS is_click"
    ).distinct()


def _with_recent_clicks(
    df: DataFrame,
    max_length: int,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``recent``: the group's last ``max_length`` clicked items up to each row, or null before its first click."""
    click_window = (
        Window.partitionBy(*partition_cols, "is_click")
        .orderBy(*order_cols)
        .rowsBetween(1 - max_length, 0)
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_recent = df.withColumn(
        "recent",
        F.when(F.col("is_click"), F.collect_list("item_id").over(click_window)),
    )
    return with_recent.withColumn(
        "recent", F.last("recent", ignorenulls=True).over(running_window)
    )


def _get_clicks_before_slices(timeline: DataFrame, max_length: int) -> DataFrame:
    """Return one row per range bucket with its first user's most recent clicks from earlier buckets."""
    bucket_bounds = timeline.groupBy(RANGE_BUCKET_COL).agg(
        F.min("user_id").alias("first"), F.max("user_id").alias("last")
    )
    last_users = F.broadcast(
        bucket_bounds.selectExpr(RANGE_BUCKET_COL, "last AS user_id")
    )
    last_user_clicks = timeline.filter("is_click").join(
        last_users, [RANGE_BUCKET_COL, "user_id"]
    )
    trailing_clicks = get_top_k_per_group(
        last_user_clicks,
        [RANGE_BUCKET_COL],
        [F.desc(column) for column in _EVENT_SORT_COLUMNS],
        max_length,
    )
    # A start marker has a null timestamp, so it sorts before the trailing clicks of its own bucket.
    start_markers = bucket_bounds.selectExpr(RANGE_BUCKET_COL, "first AS user_id")
    combined = trailing_clicks.unionByName(
        start_markers, allowMissingColumns=True
    ).repartition("user_id")
    with_recent = _with_recent_clicks(
        combined, max_length, ["user_id"], [RANGE_BUCKET_COL, *_EVENT_SORT_COLUMNS]
    )
    return with_recent.filter("event_id IS NULL").selectExpr(
        RANGE_BUCKET_COL, "user_id", "recent AS carried"
    )


def click_histories(events: DataFrame, max_length: int = 20) -> DataFrame:
    """For each view, return the user's last ``max_length`` prior clicks as padded ``hist_item`` and ``seq_length``."""
    if max_length < 1:
        raise ValueError("a history holds at least one item")
    timeline = materialize(
        assign_range_buckets(actions(events), ["user_id", *_EVENT_SORT_COLUMNS])
    )
    views = (
        _with_recent_clicks(
            repartition_by_range_bucket(timeline),
            max_length,
            [RANGE_BUCKET_COL, "user_id"],
            _EVENT_SORT_COLUMNS,
        )
        .filter("NOT is_click")
        .join(
            F.broadcast(_get_clicks_before_slices(timeline, max_length)),
            [RANGE_BUCKET_COL, "user_id"],
            "left",
        )
        .withColumn(
            "items",
            F.expr("concat(coalesce(carried, array()), coalesce(recent, array()))"),
        )
        .withColumn("seq_length", F.expr(f"least(size(items), {max_length})"))
    )
    history = pad(
        F.expr("slice(items, size(items) - seq_length + 1, seq_length)"), max_length
    )
    return views.select(
        "event_id", "user_id", "item_id", history.alias("hist_item"), "seq_length"
    )


def build_next_click_pairs(events: DataFrame) -> DataFrame:
    """Return each click that has a successor, with its per-user position ``pos`` and ``next_item_id``."""
    successors = add_preceding_aggregates(
        actions(events, ["click"]),
        order=_EVENT_SORT_COLUMNS,
        group=["user_id"],
        sums={"pos": "1"},
        maxima={"click": "struct(event_ts, event_id, item_id)"},
    )
    return successors.filter("pos > 0").selectExpr(
        "click.event_id", "user_id", "pos", "click.item_id", "item_id AS next_item_id"
    )


def build_target_history_features(
    events: DataFrame, item_embeddings: DataFrame, dim: int = 4
) -> DataFrame:
    """For each view, compute the count, recency and target-item similarity of the user's prior clicks.

    ``affinity`` is the sum of dot products with all prior clicks. This equals a single dot product with the
    running sum of their embeddings, which avoids joining views to clicks.
    """
    embedded = LookupTable(
        item_embeddings.select("item_id", "vec"), ["item_id"]
    ).attach(actions(events))
    with_item_counts = add_preceding_aggregates(
        embedded,
        _EVENT_SORT_COLUMNS,
        group=["user_id", "item_id"],
        sums={"n_same_item": "INT(is_click)"},
    )
    interest_exprs = {
        f"interest{i}": f"IF(is_click, DOUBLE(vec[{i}]), 0D)" for i in range(dim)
    }
    with_history = add_preceding_aggregates(
        with_item_counts,
        order=_EVENT_SORT_COLUMNS,
        group=["user_id"],
        sums={"n_prior": "INT(is_click)", **interest_exprs},
        maxima={"latest": "IF(is_click, struct(event_ts, event_id, item_id), NULL)"},
    )
    affinity = sql.total(f"vec[{i}] * {name}" for i, name in enumerate(interest_exprs))
    return with_history.filter("NOT is_click").selectExpr(
        "event_id",
        "n_prior",
        "n_same_item",
        "latest.item_id AS last_item_id",
        "(unix_micros(event_ts) - unix_micros(latest.event_ts)) / 1e6 AS seconds_since",
        f"coalesce({affinity}, 0D) AS affinity",
    )


def sample_negatives(
    events: DataFrame, items: DataFrame, seed: int = 1024
) -> DataFrame:
    """For each click, sample ``neg_item_id`` uniformly from the unique ``items`` the user never clicked.

    Each click samples an index into the user's unclicked items, then offsets it by the number of preceding
    clicked items to get a catalog position. There is no rejection sampling, so this is exact even for a user
    who clicked nearly everything. The result is null only if the user has no unclicked items.
    """
    catalog = materialize(add_row_positions(items.select("item_id"), ["item_id"]))
    catalog_by_item = LookupTable(catalog, ["item_id"])
    clicks = materialize(
        actions(events, ["click"]).select("event_id", "user_id", "item_id")
    )
    clicked_items = catalog_by_item.attach(
        clicks.select("user_id", "item_id").distinct()
    ).filter("pos IS NOT NULL")
    clicked_items = add_preceding_aggregates(
        clicked_items, order=["pos"], group=["user_id"], sums={"clicked_before": "1"}
    )

    clicked_counts = LookupTable(
        materialize(clicked_items.groupBy("user_id").agg(F.count("*").alias("taken"))),
        ["user_id"],
    )
    num_unclicked = F.lit(catalog.count()) - F.zeroifnull("taken")
    sample_index = F.when(
        num_unclicked > 0, F.pmod(random_long("event_id", seed), num_unclicked)
    )
    samples = clicked_counts.attach(clicks).select(
        "event_id", "user_id", "item_id", sample_index.alias("place")
    )
    # Markers have a null event_id, so they sort before samples with the same index and count toward their offset.
    clicked_markers = clicked_items.selectExpr(
        "user_id", "pos - clicked_before AS place"
    )
    with_offsets = add_preceding_aggregates(
        samples.unionByName(clicked_markers, allowMissingColumns=True),
        order=["place", "event_id"],
        group=["user_id"],
        sums={"skipped": "INT(event_id IS NULL)"},
    )
    negatives = with_offsets.filter("event_id IS NOT NULL").withColumn(
        "pos", F.expr("place + skipped")
    )
    catalog_by_position = LookupTable(
        catalog.selectExpr("pos", "item_id AS neg_item_id"),
        ["pos"],
        catalog_by_item.size,
    )
    return catalog_by_position.attach(negatives).select(
        "event_id", "user_id", "item_id", "neg_item_id"
    )


def build_funnel_labels(events: DataFrame) -> DataFrame:
    """Return one row per viewed impression, labeled ``ctr`` if clicked and ``ctcvr`` if also purchased."""
    funnel_events = events.filter(
        "impression_id IS NOT NULL AND kind IN ('view', 'click', 'purchase')"
    )
    impressions = funnel_events.groupBy("impression_id").agg(
        F.expr(
            "min(struct(event_ts, event_id, user_id, item_id)) FILTER (WHERE kind = 'view') AS shown"
        ),
        F.expr("bool_or(kind = 'click') AS clicked"),
        F.expr("bool_or(kind = 'purchase') AS bought"),
    )
    return impressions.filter("shown IS NOT NULL").selectExpr(
        "impression_id",
        "shown.user_id",
        "shown.item_id",
        "shown.event_ts AS shown_ts",
        "INT(clicked) AS ctr",
        "INT(clicked AND bought) AS ctcvr",
    )
