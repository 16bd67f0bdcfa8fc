"""Approximate maximum inner product search (MIPS) over balanced posting lists.

Each vector is assigned to its nearest centroid's list, and vectors near a boundary are replicated to a few more.
A query traverses the centroid graph and probes the lists whose centroid distance is within a ratio of the nearest.
That ratio is tuned by measuring recall against brute force. The lists are concatenated and split into equal-sized
shards, so task size stays bounded regardless of a list's length or the number of queries that probe it.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktable.llm.batches import (
    to_list_array,
    concat_aranges,
    map_batches,
    counts_to_offsets,
    run_offsets,
    slices_by_size,
)
from clicktable.llm.centroid_graph import CentroidGraph
from clicktable.llm.corpus import deduplicate_by_id
from clicktable.llm.shuffles import checkpoint_and_release_shuffles
from clicktable.operators.ordering import get_top_k_per_group
from clicktable.sources.storage import materialize

# Candidate ratios for tuning; the last one probes every list.
_PROBE_RATIOS = [1.0, *(1 + 0.005 * 1.1**step for step in range(80)), math.inf]
_SCORE_BATCH_SIZE = 1 << 19
_REPLICA_BATCH_SIZE = 1 << 16
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a ``PostingIndex``.

    Centroids are fitted on at most ``sample_size`` vectors, with at most one centroid per 8 sampled vectors. Beyond
    that limit, lists grow longer than ``list_size``. Every vector is indexed in up to ``replicas`` lists whose
    centroid distance is within ``replica_ratio`` of the nearest. A task scans about ``shard_size`` list entries and
    handles about ``queries_per_list`` queries per list.
    """

    list_size: int = 128
    replicas: int = 3
    replica_ratio: float = 1.1
    sample_size: int = 1 << 16
    shard_size: int = 1 << 15
    queries_per_list: int = 1 << 11


@dataclass(frozen=True)
class Router:
    """Reduces MIPS to nearest neighbour search by mapping vectors onto a unit sphere with one extra dimension."""

    dimensions: int
    largest_norm: float
    graph: CentroidGraph | None = None

    def lift_entries(self, vectors: pa.Array) -> np.ndarray:
        scaled = _to_matrix(vectors, self.dimensions) / self.largest_norm
        extra_coordinate = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return np.column_stack([scaled, extra_coordinate]).astype(np.float32)

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        matrix = _to_matrix(vectors, self.dimensions)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.pad(matrix / np.where(norms > 0, norms, 1), [(0, 0), (0, 1)]).astype(
            np.float32
        )


class PostingIndex:
    """An inverted file (IVF) index over the ``embedding`` of each ``vec_id``.

    ``entries`` is a checkpoint of the vectors with their assigned posting ``lists``. Vectors that are null, zero, or
    contain null or non-finite values are dropped from both the index and the queries. Shorter vectors are treated as
    zero-padded. Ids are deduplicated with ``deduplicate_by_id``, and other columns are ignored. An empty index
    returns no results.
    """

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        vectors = _filter_valid_vectors(vectors)
        self.settings = settings
        squared_norm = F.aggregate(
            F.col("embedding").cast("array<double>"),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )
        count, dimensions, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
        ).first()
        router = Router(dimensions or 1, max_norm or 1.0)
        sample = router.lift_entries(
            _sample_vectors(vectors, count, settings.sample_size)["embedding"]
        )
        num_lists = max(1, min(count // settings.list_size, len(sample) // 8))
        graph = CentroidGraph.fit(
            sample if count else np.zeros((1, 2), np.float32), num_lists
        )
        self.router = vectors.sparkSession.sparkContext.broadcast(
            Router(router.dimensions, router.largest_norm, graph)
        )
        self.entries = _with_posting_lists(
            vectors, partial(_assign_posting_lists, self.router, settings)
        )
        self.list_sizes, self._own_sizes = self._count_lists(self.entries)
        self._contenders: dict[int, DataFrame] = {}

    def contenders(self, k: int) -> DataFrame:
        """Return the entries that can appear in a query's top ``k``; ``get_top_k_per_group`` limits ``k``.

        Ties go to the smaller id, so only the first ``k`` duplicates of a vector can appear, plus one in case the
        query itself is among them. Scanning the rest would not change the results and has quadratic cost in the
        number of duplicates.
        """
        if k not in self._contenders:
            capped_entries = get_top_k_per_group(
                self.entries, ["embedding"], ["vec_id"], k + 1
            ).drop("rank")
            oversized_groups = (
                self.entries.groupBy(F.xxhash64("embedding"))
                .count()
                .filter(F.col("count") > k + 1)
            )
            self._contenders[k] = (
                self.entries
                if oversized_groups.isEmpty()
                else checkpoint_and_release_shuffles(capped_entries)
            )
        return self._contenders[k]

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` vectors found for each query.

        A query's own id is excluded. Scores are double-precision inner products, and ties go to the smaller id. If
        the probed lists cannot yield ``k`` vectors, the query falls back to a full scan, so it gets ``k`` results
        whenever that many exist.
        """
        probes, entries = _with_posting_lists(
            _filter_valid_vectors(queries), self._prober(k, ratio)
        ), self.contenders(k)
        query_counts = self._count_lists(probes)[0]
        list_sizes = (
            self.list_sizes
            if entries is self.entries
            else self._count_lists(entries)[0]
        )
        lane_counts = np.where(
            query_counts > 0,
            2
            ** np.ceil(
                np.log2(np.maximum(1, query_counts / self.settings.queries_per_list))
            ),
            0,
        )
        layout = _ShardLayout(
            counts_to_offsets(list_sizes),
            lane_counts.astype(np.int64),
            self.settings.shard_size,
        )
        entries, probes = (
            map_batches(
                df,
                partial(layout.deal, is_query),
                f"{df.schema.toDDL()}, shard long, lane long",
            )
            for is_query, df in ((False, entries), (True, probes))
        )
        dimensions = self.router.value.dimensions
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            entries.groupBy("shard", "lane")
        )
        return _ranked(
            cogrouped.applyInArrow(
                lambda query_group, entry_group: _search_top_k(
                    query_group, entry_group, dimensions, k
                ),
                _HITS_SCHEMA,
            ),
            k,
        )

    def tune(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> tuple[float, float]:
        """Return the smallest probe ratio that reaches ``recall`` on a query sample, and its measured recall.

        The ground truth comes from one full scan. Only the ``k`` true neighbours of each sampled query are
        collected to the driver.
        """
        queries = _filter_valid_vectors(queries)
        sample = _sample_vectors(queries, queries.count(), sample_size)
        dimensions = self.router.value.dimensions

        def brute_force_search(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
            return _search_top_k(
                _with_single_list(sample),
                _with_single_list(pa.table(batch)),
                dimensions,
                k,
            ).to_batches()

        ground_truth = _ranked(
            map_batches(
                self.contenders(k).drop("lists"), brute_force_search, _HITS_SCHEMA
            ),
            k,
        )
        ground_truth = (
            self.entries.join(F.broadcast(ground_truth), "vec_id")
            .select("query_id", "lists")
            .toArrow()
        )
        if not len(ground_truth):
            return math.inf, 1.0
        neighbour_idx, list_ids = _explode_lists(ground_truth)
        query_idx = pc.index_in(
            ground_truth["query_id"], value_set=sample["vec_id"]
        ).to_numpy()[neighbour_idx]

        def measure_recall(ratio: float) -> float:
            is_probed = np.zeros((len(sample), len(self.list_sizes)), bool)
            is_probed[self._prober(k, ratio)(sample["embedding"])] = True
            return len(np.unique(neighbour_idx[is_probed[query_idx, list_ids]])) / len(
                ground_truth
            )

        ratio = _PROBE_RATIOS[
            bisect_left(_PROBE_RATIOS[:-1], recall, key=measure_recall)
        ]
        return ratio, measure_recall(ratio)

    def _prober(self, k: int, ratio: float) -> partial:
        if k < 1 or ratio < 1:
            raise ValueError("k and the ratio must be at least 1")
        return partial(_probe, self.router, self._own_sizes, k, ratio)

    def _count_lists(self, df: DataFrame) -> np.ndarray:
        """Count, for each posting list, the rows assigned to it and the rows that have it as their first list."""
        assignments = df.select(F.posexplode("lists").alias("place", "list"))
        counts = np.zeros((2, len(self.router.value.graph.centroids)), np.int64)
        for list_id, *sizes in (
            assignments.groupBy("list")
            .agg(F.count("*"), F.count_if(F.col("place") == 0))
            .collect()
        ):
            counts[:, list_id] = sizes
        return counts


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Build, tune and search a ``PostingIndex``. ``sample_recall`` holds the recall measured during tuning."""
    index = PostingIndex(vectors, settings)
    ratio, sample_recall = index.tune(queries, k, recall)
    return index.search(queries, k, ratio).withColumn(
        "sample_recall", F.lit(sample_recall)
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Each posting list's offset across the shards and its number of lanes (query salt buckets, a power of two)."""

    offsets: np.ndarray
    lanes: np.ndarray
    shard_size: int

    def deal(self, is_query: bool, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Route each entry to one shard of its list in every lane, and each query to all its shards in one lane."""
        rows, list_ids = _explode_lists(batch)
        start, size, lanes = (
            self.offsets[list_ids],
            np.diff(self.offsets)[list_ids],
            self.lanes[list_ids],
        )
        salt = batch["draw"].to_numpy()[rows]
        # Offset lane ids by the lane count so that lists with different lane counts never share a group.
        if is_query:
            shards, lanes = start // self.shard_size, lanes + salt % lanes
            replica_counts = np.where(
                size > 0, (start + size - 1) // self.shard_size - shards + 1, 0
            )
        else:
            shards, replica_counts = (start + salt % size) // self.shard_size, lanes
        for chunk in slices_by_size(replica_counts, _REPLICA_BATCH_SIZE):
            row, list_id, shard, lane = (
                values[chunk].repeat(replica_counts[chunk])
                for values in (rows, list_ids, shards, lanes)
            )
            replica_idx = concat_aranges(replica_counts[chunk])
            shard, lane = (
                (shard + replica_idx, lane) if is_query else (shard, lane + replica_idx)
            )
            order = np.lexsort((lane, shard, row))
            group_offsets = run_offsets(row[order], shard[order], lane[order])
            first_idx = order[group_offsets[:-1]]
            routed = (
                batch.drop_columns("lists")
                .take(row[first_idx])
                .append_column("lists", to_list_array(list_id[order], group_offsets))
            )
            yield routed.append_column(
                "shard", pa.array(shard[first_idx])
            ).append_column("lane", pa.array(lane[first_idx]))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = deduplicate_by_id(
        vectors.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    return vectors.filter(is_valid).withColumn("draw", F.xxhash64("vec_id"))


def _sample_vectors(vectors: DataFrame, count: int, size: int) -> pa.Table:
    """Sample at most ``size`` of the ``count`` vectors, deterministically under any partitioning."""
    return (
        vectors.filter(F.pmod("draw", max(count, 1)) < 2 * size)
        .orderBy("draw")
        .limit(size)
        .toArrow()
    )


def _with_posting_lists(vectors: DataFrame, select_lists: partial) -> DataFrame:
    def add_lists(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in pa.table(batch).to_batches(max_chunksize=1024):
            rows, list_ids = select_lists(chunk["embedding"])
            yield chunk.append_column(
                "lists", to_list_array(list_ids.astype(np.int32), run_offsets(rows))
            )

    return materialize(
        map_batches(vectors, add_lists, f"{vectors.schema.toDDL()}, lists array<int>")
    )


def _assign_posting_lists(
    router: Broadcast, settings: IndexSettings, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return router.value.graph.search(
        router.value.lift_entries(vectors), settings.replica_ratio, settings.replicas
    )


def _probe(
    router: Broadcast, own_sizes: np.ndarray, k: int, ratio: float, vectors: pa.Array
) -> tuple:
    rows, list_ids = router.value.graph.search(
        router.value.lift_queries(vectors), ratio
    )
    fallback_rows = np.flatnonzero(np.bincount(rows, own_sizes[list_ids]) <= k)
    full_scan_pairs = fallback_rows[:, None] * len(own_sizes) + np.arange(
        len(own_sizes)
    )
    return np.divmod(
        np.union1d(rows * len(own_sizes) + list_ids, full_scan_pairs), len(own_sizes)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``dimensions`` columns.

    Truncation is safe because the extra values would only be multiplied by zero padding.
    """
    sizes = pc.list_value_length(vectors).to_numpy()
    width = max(dimensions, sizes.max(initial=0))
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :dimensions]


def _explode_lists(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Explode ``lists`` into parallel arrays of row indices and list ids."""
    sizes = pc.list_value_length(table["lists"]).to_numpy()
    return (
        np.repeat(np.arange(len(table)), sizes),
        pc.list_flatten(table["lists"]).to_numpy(),
    )


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    rows, list_ids = _explode_lists(table)
    order = np.argsort(list_ids, kind="stable")
    return {
        list_ids[order[start]]: rows[order[start:end]]
        for start, end in pairwise(run_offsets(list_ids[order]))
    }


def _with_single_list(table: pa.Table) -> pa.Table:
    return table.append_column(
        "lists",
        to_list_array(np.zeros(len(table), np.int32), np.arange(len(table) + 1)),
    )


def _search_top_k(
    queries: pa.Table, entries: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` among the entries that share a posting list with it.

    Rounding in matrix products varies by position, so they are only used to shortlist candidates. Final scores are
    summed in dimension order, so that identical vectors get identical scores in every task.
    """
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"], dimensions)
    entry_matrix = _to_matrix(entries["embedding"], dimensions)
    score_bound = np.linalg.norm(query_matrix, axis=1) * np.linalg.norm(
        entry_matrix, axis=1
    ).max(initial=0)
    tolerance = 4 * dimensions * np.finfo(np.float64).eps * score_bound
    thresholds = np.full(len(query_matrix), -np.inf)
    entries_by_list = _group_rows_by_list(entries)

    def rerank(shortlist: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.unique(np.concatenate(shortlist))
        query_idx, entry_idx = np.divmod(pairs, len(entry_matrix) or 1)
        scores = sum(
            query_matrix[query_idx, dim] * entry_matrix[entry_idx, dim]
            for dim in range(dimensions)
        )
        order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
        order = order[run_offsets(query_idx[order], entry_ids[entry_idx[order]])[:-1]]
        order = order[concat_aranges(np.bincount(query_idx[order])) < k]
        return pairs[order], scores[order]

    shortlist, num_pending = [np.empty(0, np.int64)], 0
    for list_id, query_rows in _group_rows_by_list(queries).items():
        if (entry_idx := entries_by_list.get(list_id)) is None:
            continue
        for query_idx in np.array_split(
            query_rows, len(query_rows) * len(entry_idx) // _SCORE_BATCH_SIZE + 1
        ):
            scores = query_matrix[query_idx] @ entry_matrix[entry_idx].T
            if len(entry_idx) > k:
                # Use the (k + 1)-th best score, since one of the top matches may be the query itself.
                thresholds[query_idx] = np.maximum(
                    thresholds[query_idx],
                    np.partition(scores, -k - 1)[:, -k - 1] - tolerance[query_idx],
                )
            row, column = np.nonzero(
                (scores >= thresholds[query_idx, None])
                & (query_ids[query_idx, None] != entry_ids[entry_idx])
            )
            shortlist.append(query_idx[row] * len(entry_matrix) + entry_idx[column])
            num_pending += len(row)
            if num_pending > _SCORE_BATCH_SIZE + k * len(query_matrix):
                shortlist, num_pending = [rerank(shortlist)[0]], 0
    pairs, scores = rerank(shortlist)
    query_idx, entry_idx = np.divmod(pairs, len(entry_matrix) or 1)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": entry_ids[entry_idx],
            "score": scores,
        }
    )


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-task hits into each query's top ``k``.

    Hits for the same vector from multiple lists share a dense rank and are deduplicated afterwards.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )
