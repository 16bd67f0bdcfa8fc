import math

import numpy as np
import pytest

from clicktable.llm.centroid_graph import CentroidGraph
from clicktable.llm.neighbours import IndexSettings, PostingIndex, nearest_neighbours
from clicktable.llm.queries import nearest_embeddings
from tests.compare import read_table_rows
from tests.llm.corpora import documents

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scored = [
            (-math.fsum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        neighbours += [
            (query_id, rank, vec_id, pytest.approx(-score, abs=1e-12))
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return neighbours


def collect_neighbours(df) -> list[tuple]:
    return sorted(tuple(row)[:4] for row in df.collect())


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(hit[0], hit[2]) for hit in actual} & {(hit[0], hit[2]) for hit in expected}
    ) / len(expected)


def test_recall_on_embeddings_table(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(small_dir, "embeddings")
    }
    actual = collect_neighbours(nearest_embeddings(spark, small_dir))
    expected = brute_force_knn(vectors, range(0, len(vectors), 20), 20)
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert recall(actual, expected) >= 0.9


def test_tuning_reaches_target_recall_on_unnormalized_clusters_with_duplicates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=1500)] + 0.2 * rng.normal(
        size=(1500, 12)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = documents(spark, list(vectors.items()), VECTOR_SCHEMA)
    index = PostingIndex(
        vectors_df, IndexSettings(list_size=16, shard_size=200, queries_per_list=8)
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = brute_force_knn(vectors, range(0, 1500, 20), 5)
    ratio, measured_recall = index.tune(queries_df, 5, 0.95)
    assert recall(
        collect_neighbours(index.search(queries_df, 5, ratio)), expected
    ) == pytest.approx(measured_recall)
    assert (
        measured_recall >= 0.95 and ratio < 2 and 1500 < index.list_sizes.sum() <= 4500
    )
    assert collect_neighbours(index.search(queries_df, 5, math.inf)) == expected


def test_prunes_duplicate_vectors_that_cannot_reach_top_k(spark):
    points = np.random.default_rng(3).normal(size=(240, 4)).astype(np.float32)
    points[::2] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = documents(spark, list(vectors.items()), VECTOR_SCHEMA)
    index = PostingIndex(vectors_df, IndexSettings(list_size=16))
    assert index.entries.count() == 240
    assert sorted(row.vec_id for row in index.contenders(3).collect()) == sorted(
        [0, 2, 4, 6, *range(1, 240, 2)]
    )
    assert collect_neighbours(index.search(vectors_df, 3, math.inf)) == brute_force_knn(
        vectors, vectors, 3
    )


def test_ignores_invalid_vectors(spark):
    valid = {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [-1.0, 0.5], 4: [2.0], 5: [0.0, 1.0, 3.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    vectors_df = documents(
        spark,
        [*valid.items(), (1, valid[1]), (None, [1.0]), *enumerate(invalid, 6)],
        VECTOR_SCHEMA,
    )
    assert collect_neighbours(
        nearest_neighbours(vectors_df, vectors_df, 20)
    ) == brute_force_knn(valid, valid, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = documents(spark, rows, VECTOR_SCHEMA)
    assert collect_neighbours(nearest_neighbours(vectors_df, vectors_df, 3)) == []


def test_graph_search_finds_nearest_centroid_and_posting_lists_are_balanced():
    points = np.random.default_rng(2).normal(size=(4000, 6)).astype(np.float32)
    graph = CentroidGraph.fit(points, 200)
    _, centroid_ids = graph.search(points, 1.0, most=1)
    assert (
        np.mean(
            centroid_ids
            == np.square(points[:, None] - graph.centroids).sum(axis=2).argmin(axis=1)
        )
        > 0.99
    )
    assert np.bincount(centroid_ids).max() < 2.5 * 20
