"""Mix sources to target weights by weighted fair queueing.

Each source's documents are queued in random order, once per allowed epoch. A document's virtual finish time is
(cumulative words from its source) / (source weight). Merging the queues by finish time keeps every prefix of the
mix close to the target weights, and redistributes the share of an exhausted source to the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.llm.corpus import deduplicate_by_id, text_or_empty, words
from clicktable.llm.shuffles import join_groups
from clicktable.operators.ordering import add_row_positions, add_preceding_aggregates
from clicktable.sources.storage import materialize


@dataclass(frozen=True)
class Mix:
    """Document metadata and sampling schedule for a mix of sources.

    ``documents`` has ``doc_id``, ``source``, ``size`` and the source's ``weight``, ``source_size`` and ``target``.
    ``schedule`` has a row for each use of a document: ``doc_id``, ``epoch``, ``position`` and ``words_before``.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with each document's use count (``uses``) and total sampled words (``taken``)."""
        use_counts = self.schedule.groupBy("doc_id").agg(F.count("*").alias("uses"))
        doc_usage = self.documents.join(use_counts, "doc_id", "left").fillna(
            {"uses": 0}
        )
        return doc_usage.withColumn("taken", F.col("uses") * F.col("size"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = add_row_positions(
        materialize(docs.select("source").distinct()), [F.asc_nulls_last("source")]
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", weights[(F.col("pos") % len(cycle)).cast("int")].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Sample whole documents up to ``budget_ratio`` times the corpus word count, each at most ``max_epochs`` times.

    ``weights`` has a ``weight`` for each ``source``; sources without a positive weight are not sampled. Each source's
    shortfall from its target is less than one of its documents. A null source is its own group, and null text has
    zero words. Ties in finish time go to the smaller id, so results are deterministic under any partitioning. Ids
    are deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty mix.
    Running totals are computed over range partitions, so neither the size nor the number of sources is limited.
    """
    if budget_ratio < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and there must be at least one epoch"
        )
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            F.size(words(text_or_empty())).cast("long").alias("size"),
        )
    )
    sources = _join_source_weights(doc_sizes, weights)
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    water_level = _solve_water_filling(sources, budget, max_epochs)
    sources = sources.withColumn(
        "target",
        F.least(max_epochs * F.col("source_size"), water_level * F.col("weight")),
    )
    documents = materialize(
        join_groups(doc_sizes, sources, "source", "count", ["doc_id"]).drop("count")
    )

    epoch = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
    queued = documents.filter("weight > 0").select(
        "doc_id", "source", "size", "weight", epoch
    )
    queued = queued.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    queued = add_preceding_aggregates(
        queued, ["epoch", "draw", "doc_id"], ["source"], sums={"sent": "size"}
    )
    finish_times = queued.select(
        "doc_id", "epoch", "size", F.expr("(sent + size) / weight AS finish")
    )
    ordered = add_preceding_aggregates(
        finish_times,
        ["finish", "doc_id", "epoch"],
        sums={"words_before": "size", "position": "1"},
    )
    schedule = ordered.filter(F.col("words_before") + F.col("size") <= budget)
    return Mix(
        documents, schedule.select("doc_id", "epoch", "position", "words_before")
    )


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(
        F.count("*").alias("count"), F.sum("size").alias("source_size")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(F.col("source").alias("named"))
        .agg(F.max("weight").alias("stated"))
    )
    joined = sources.join(
        positive_weights, F.col("source").eqNullSafe(F.col("named")), "left"
    )
    return materialize(
        joined.select(
            *sources.columns, F.zeroifnull("stated").cast("double").alias("weight")
        )
    )


def _solve_water_filling(sources: DataFrame, budget: float, max_epochs: int) -> float:
    """Return the water level (words per unit of weight) that fills the budget, capping each source at its capacity.

    Sources are exhausted in order of capacity per unit of weight. Assuming that any given source is the first one
    not exhausted yields a lower bound on the level, so the true level is the maximum of these bounds.
    """
    capacities = sources.filter("weight > 0").selectExpr(
        "source", "weight", f"{max_epochs} * source_size AS supply"
    )
    capacities = capacities.withColumn("order", -F.col("supply") / F.col("weight"))
    total_capacity = capacities.agg(F.sum("supply")).first()[0] or 0
    running_totals = add_preceding_aggregates(
        capacities,
        ["order", "source"],
        sums={"more_supply": "supply", "more_weight": "weight"},
    )
    remaining_budget = budget - (
        total_capacity - F.col("supply") - F.col("more_supply")
    )
    return (
        running_totals.agg(
            F.max(remaining_budget / (F.col("weight") + F.col("more_weight")))
        ).first()[0]
        or 0.0
    )
