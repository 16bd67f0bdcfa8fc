import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clicktable.llm.minhash import HASH_TYPE, MinHash
from clicktable.llm.near_dedup import cluster_near_duplicates
from clicktable.llm.queries import near_duplicates
from tests.compare import read_table_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    texts_by_id,
    tokenize_words,
)


def shingles(words: list[str]) -> set[tuple]:
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_near_dedup(texts: dict[int, str]) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(tokenize_words(text)) for doc_id, text in texts.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            min_label, max_label = sorted([clusters[left_id], clusters[right_id]])
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in clusters.items()
    )


def test_matches_brute_force_on_documents_table(spark, small_dir):
    expected = brute_force_near_dedup(
        {row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")}
    )
    assert sorted(map(tuple, near_duplicates(spark, small_dir).collect())) == expected


def test_handles_skewed_buckets_transitive_matches_and_edge_cases_with_small_tiles(
    spark, as_if_large
):
    rng = random.Random(6)
    base_words = generate_text(1, 100).split()
    chain_words = generate_text(2, 200).split()

    def replace_random_words(n_words: int) -> str:
        positions = rng.sample(range(len(base_words)), n_words)
        return " ".join(
            f"w{rng.random()}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    texts = [replace_random_words(rng.randint(1, 3)) for _ in range(80)]
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + i, rng.randint(8, 40))}"
        for i in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 110, 10)]
    texts += [
        "Same FEW words",
        "same\tfew  words",
        "same few",
        "É a",
        "é a",
        *[generate_text(4, 30)] * 90,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -10), *make_edge_case_rows(1000)]
    actual = cluster_near_duplicates(documents(spark, rows), tile_side=8)
    assert sorted(map(tuple, actual.collect())) == brute_force_near_dedup(
        texts_by_id(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("shift", "surviving"), [(10, 1.0), (30, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shift, surviving):
    minhash = MinHash()
    texts = [
        " ".join(generate_text(i, 120).split()[start : start + 74])
        for i in range(300)
        for start in (0, shift)
    ]
    (sketches,) = minhash.sketch(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    signatures = np.array(
        [
            np.frombuffer(signature, HASH_TYPE)
            for signature in sketches["signature"].to_pylist()
        ]
    )
    matches = signatures[::2] == signatures[1::2]
    assert matches.mean() == pytest.approx((70 - shift) / (70 + shift), abs=0.01)
    passes = [
        matches[:, : end * minhash.hashes_per_band].sum(axis=1) >= min_matches
        for _, end, min_matches in minhash.batches
    ]
    assert np.all(passes, axis=0).mean() == surviving
