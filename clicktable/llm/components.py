"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.llm.shuffles import checkpoint_and_release_shuffles
from clicktable.sources.storage import drop_size_estimates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its ``component_id``, the smallest id in its component.

    Component roots, where the two ids would be equal, are omitted.

    In each iteration, a node takes its smallest neighbour as its parent and links to its grandparent; other edges
    are rewired to the parents of their endpoints. Path lengths halve until the graph is a star forest. Both sides of
    every join are checkpointed so adaptive query execution can split the skewed partition of a high-degree node.
    """
    pairs = input_edges.toDF("one", "other")
    while True:
        ordered_pairs = pairs.select(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        )
        edges = drop_size_estimates(
            checkpoint_and_release_shuffles(
                ordered_pairs.filter("high != low").distinct()
            )
        )
        if _is_star_forest(edges):
            return edges.toDF("doc_id", "component_id")
        parents = checkpoint_and_release_shuffles(
            edges.groupBy("high").agg(F.min("low"))
        )
        joined_df = edges.join(parents.toDF("high", "parent"), "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        pairs = joined_df.selectExpr(
            "IF(low = parent, high, parent) AS one", "coalesce(above, low) AS other"
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()
