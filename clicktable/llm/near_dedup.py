"""Cluster near duplicates using MinHash LSH, sequential Bayesian pruning, and exact verification.

Documents with identical shingle sets are deduplicated first, and the rest are bucketed by signature band. Comparing
all pairs in a bucket is quadratic in its size, so the work is reduced in steps that preserve connectivity:

1. Compare each document with one pivot from its buckets, which already connects most near-duplicate clusters.
   Documents in the same connected component never need to be compared again.
2. In buckets that are still oversized, e.g. because many texts quote the same passage, prune documents with too
   many exclusive shingles to be similar to any other. Repeat with new pivots as long as that halves the work.
3. Compare the remaining probes (members outside a bucket's largest component) with all members of the bucket, in
   tiles of bounded size. Pairs are materialized only within a tile, which emits only edges that merge components.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.llm.batches import to_list_array, map_batches, run_offsets
from clicktable.llm.components import connected_components
from clicktable.llm.corpus import get_document_texts
from clicktable.llm.minhash import HASH_TYPE, MinHash
from clicktable.llm.shuffles import join_groups, checkpoint_and_release_shuffles
from clicktable.sources.storage import drop_size_estimates

_SHINGLES_PER_TILE_SIDE = 1 << 18
_SHINGLES_PER_RANGE = 1 << 19


def cluster_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), tile_side: int = 256
) -> DataFrame:
    """Cluster near duplicates and return ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.
    Lowercasing is ASCII-only. Texts that are null or have no words match nothing, and the similarity threshold is
    inclusive. Ids are deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input returns no
    rows. A task compares about ``tile_side`` by ``tile_side`` documents at a time, or fewer if they are long.
    """
    texts = get_document_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = checkpoint_and_release_shuffles(
        map_batches(texts, method.sketch, schema)
    )
    non_empty_docs = sketches.filter("n_shingles > 0")
    sketch_aggs = (F.first(name).alias(name) for name in ("n_shingles", "signature"))
    shingle_sets = checkpoint_and_release_shuffles(
        non_empty_docs.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), *sketch_aggs
        )
    )
    components = _cluster_shingle_sets(shingle_sets, texts, method, tile_side)
    labelled = checkpoint_and_release_shuffles(
        _with_component_id(
            shingle_sets.select("digest", "doc_id", "n"), components
        ).drop("doc_id")
    )
    columns = ["doc_id", "n_shingles", "component_id"]
    clustered_docs = join_groups(
        non_empty_docs.drop("signature"), labelled, "digest", "n", ["doc_id"]
    ).select(columns)
    empty_docs = (
        sketches.filter("n_shingles = 0")
        .withColumn("component_id", F.col("doc_id"))
        .select(columns)
    )
    return clustered_docs.union(empty_docs).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def _cluster_shingle_sets(
    shingle_sets: DataFrame, texts: DataFrame, method: MinHash, tile_side: int
) -> DataFrame:
    members = _build_lsh_buckets(shingle_sets, method)
    pivots = members.groupBy("doc_id").agg(F.min("first").alias("pivot"))
    candidates = checkpoint_and_release_shuffles(
        shingle_sets.select("doc_id", "n_shingles", "signature")
        .join(pivots, "doc_id")
        .join(texts, "doc_id")
    )
    find_edges = partial(
        _find_verified_edges, candidates=candidates, method=method, tile_side=tile_side
    )

    pivot_buckets = _build_pivot_buckets(candidates).withColumn(
        "component_id", F.col("doc_id")
    )
    components = connected_components(find_edges(pivot_buckets))
    previous_cost = math.inf
    while True:
        members = _filter_unresolved_buckets(members, components)
        oversized_buckets = members.filter(F.col("seekers") > tile_side)
        cost = oversized_buckets.agg(F.sum("seekers")).first()[0]
        if not cost or 2 * cost > previous_cost:
            return connected_components(components.union(find_edges(members)))
        viable_members = checkpoint_and_release_shuffles(
            _prune_candidates(oversized_buckets, candidates, method)
        )
        pivot_buckets = _build_pivot_buckets(
            viable_members.groupBy("doc_id").agg(
                F.min("pivot")["doc_id"].alias("pivot")
            )
        )
        components = connected_components(
            components.union(find_edges(_with_component_id(pivot_buckets, components)))
        )
        members = members.filter(F.col("seekers") <= tile_side).union(
            viable_members.select(members.columns)
        )
        previous_cost = cost


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _build_lsh_buckets(shingle_sets: DataFrame, method: MinHash) -> DataFrame:
    """Return ``bucket``, ``band``, ``doc_id`` and the bucket's minimum id (``first``) for multi-document buckets."""
    band_bytes = method.hashes_per_band * HASH_TYPE.itemsize
    bands = shingle_sets.select(
        "doc_id",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(method.bands - 1))).alias("band"),
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    entries = bands.select(bucket.alias("bucket"), "band", "doc_id")
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")
    )
    return checkpoint_and_release_shuffles(
        join_groups(
            entries,
            checkpoint_and_release_shuffles(buckets.filter("n > 1")),
            "bucket",
            "n",
            ["doc_id"],
        ).drop("n")
    )


def _build_pivot_buckets(pivot_assignments: DataFrame) -> DataFrame:
    """Bucket each ``pivot`` with the documents assigned to it, marking the pivot as the only probe (``seeks``)."""
    assigned_docs = pivot_assignments.filter("doc_id != pivot").select(
        F.col("pivot").alias("bucket"), "doc_id"
    )
    members = assigned_docs.select(
        "bucket", F.explode(F.array("bucket", "doc_id")).alias("doc_id")
    ).distinct()
    return members.withColumns(
        {"band": F.lit(0), "seeks": F.col("doc_id") == F.col("bucket")}
    )


def _filter_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``seeks`` marks the probes, i.e. members outside the largest component, and ``seekers`` counts them per bucket.
    """
    labelled = checkpoint_and_release_shuffles(
        _with_component_id(members.select("bucket", "band", "doc_id"), components)
    )
    component_sizes = labelled.groupBy("bucket", "component_id").count()
    largest_component = F.max(F.struct("count", "component_id"))
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("n"), largest_component.alias("top")
    )
    joined = join_groups(
        labelled,
        checkpoint_and_release_shuffles(buckets.filter("n > top.count")),
        "bucket",
        "n",
        ["doc_id"],
    )
    probe_exprs = [
        "component_id != top.component_id AS seeks",
        "n - top.count AS seekers",
    ]
    return drop_size_estimates(
        checkpoint_and_release_shuffles(
            joined.selectExpr(*labelled.columns, *probe_exprs)
        )
    )


def _prune_candidates(
    oversized_buckets: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    """Return the members that can still reach the similarity threshold, with a new ``pivot`` for each bucket.

    A shingle exclusive to one of these documents counts towards a pair's union but not its intersection, which
    bounds the Jaccard similarity. The pivot is the probe with the fewest exclusive shingles.
    """
    documents = checkpoint_and_release_shuffles(
        candidates.join(oversized_buckets.select("doc_id"), "doc_id", "left_semi").drop(
            "signature", "pivot"
        )
    )
    shingle_counts = (
        documents.drop("text")
        .join(_count_exclusive_shingles(documents, method), "doc_id", "left")
        .fillna({"own": 0})
    )
    members = checkpoint_and_release_shuffles(
        oversized_buckets.join(shingle_counts, "doc_id")
    )
    pivot = F.min(F.when(F.col("seeks"), F.struct("own", "doc_id")))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("own").alias("fewest"), pivot.alias("pivot")
    )
    can_match = 100 * (F.col("n_shingles") - F.col("own")) >= method.percent * (
        F.col("n_shingles") + F.col("fewest")
    )
    return join_groups(
        members, checkpoint_and_release_shuffles(buckets), "bucket", "n", ["doc_id"]
    ).filter(can_match)


def _count_exclusive_shingles(documents: DataFrame, method: MinHash) -> DataFrame:
    """Count each document's shingles that occur in no other document.

    Shingles are deduplicated within each batch before being partitioned by hash range.
    """
    num_ranges = (
        documents.agg(F.sum("n_shingles")).first()[0] // _SHINGLES_PER_RANGE + 1
    )

    def partition_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = list(method.shingle_hashes(batch["text"]))
        shingles, first_idx, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        doc_ids = (
            batch["doc_id"]
            .to_numpy()
            .repeat([len(shingle_set) for shingle_set in shingle_sets])[first_idx]
        )
        range_ids = (
            (shingles >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)
        ).astype(np.int64)
        offsets = run_offsets(range_ids)
        columns = {
            "shingles": shingles.view(np.int64),
            "owners": doc_ids,
            "holders": doc_freqs,
        }
        yield pa.record_batch(
            {"part": range_ids[offsets[:-1]]}
            | {name: to_list_array(columns[name], offsets) for name in columns}
        )

    def count_exclusive(partition: pa.Table) -> pa.Table:
        shingles, doc_ids, doc_freqs = (
            partition[name].combine_chunks().flatten().to_numpy()
            for name in ("shingles", "owners", "holders")
        )
        _, first_idx, batch_counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        unique_ids, exclusive_counts = np.unique(
            doc_ids[first_idx[(batch_counts == 1) & (doc_freqs[first_idx] == 1)]],
            return_counts=True,
        )
        return pa.table({"doc_id": unique_ids, "own": exclusive_counts})

    partitioned = map_batches(
        documents,
        partition_shingles,
        "part long, shingles array<long>, owners array<long>, holders array<long>",
    )
    partial_counts = partitioned.groupBy("part").applyInArrow(
        count_exclusive, "doc_id long, own long"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("own").alias("own"))


def _find_verified_edges(
    members: DataFrame, candidates: DataFrame, method: MinHash, tile_side: int
) -> DataFrame:
    """Compare each bucket's probes with its other members and return verified edges between their components."""
    weight = F.greatest(
        F.col("n_shingles") / _SHINGLES_PER_TILE_SIDE, F.lit(1 / tile_side)
    )
    signatures = candidates.select(
        "doc_id", "signature", F.least(weight, F.lit(1.0)).alias("weight")
    )
    members = checkpoint_and_release_shuffles(
        members.select("bucket", "band", "doc_id", "component_id", "seeks").join(
            signatures, "doc_id"
        )
    )
    grids = members.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.ceil(F.sum(F.when(F.col("seeks"), F.col("weight")))).alias("rows"),
        F.ceil(F.sum("weight")).alias("columns"),
    )
    # Replicate each probe across one row of its bucket's tile grid, and every member across one column.
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    row = F.pmod(F.xxhash64("doc_id"), num_rows)
    column = F.pmod(F.xxhash64("doc_id"), num_columns)
    row_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    column_tiles = F.sequence(column, num_rows * num_columns - 1, num_columns)
    tiles = F.when(F.col("seeks"), F.array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    tiled = join_groups(
        members, checkpoint_and_release_shuffles(grids), "bucket", "n", ["doc_id"]
    ).withColumn("tile", F.explode(tiles))
    tiled = tiled.withColumns(
        {
            "is_row": F.col("seeks") & (F.floor(F.col("tile") / num_columns) == row),
            "is_column": F.col("tile") % num_columns == column,
        }
    ).drop("weight", "n", "rows", "columns")
    schema = (
        "bucket long, tile long, doc_id long, component_id long, partners array<long>"
    )
    screened = tiled.groupBy("bucket", "tile").applyInArrow(
        lambda tile: method.screen(tile), schema
    )
    contents = candidates.select(
        "doc_id", F.col("text").cast("binary").alias("content")
    )
    tiles_with_text = screened.join(contents, "doc_id").groupBy("bucket", "tile")
    return tiles_with_text.applyInArrow(
        lambda tile: method.verify(tile), "doc_id long, component_id long"
    )
