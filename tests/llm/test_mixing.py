import random
from collections import Counter

import pytest

from clicktable.llm.mixing import assign_cyclic_weights, mix_sources
from clicktable.llm.queries import source_mix
from clicktable.session import create_small_df
from tests.compare import rows_of, read_table_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    tokenize_words,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_near_targets(actual: dict, rows: list[tuple]) -> None:
    expected = {
        doc_id: (len(tokenize_words(text)), source)
        for doc_id, text, source in rows
        if doc_id is not None
    }
    assert {
        doc_id: (row["size"], row["source"]) for doc_id, row in actual.items()
    } == expected
    sizes, sampled_words = Counter(), Counter()
    for row in actual.values():
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes)
    max_doc_size = max(size for size, _ in expected.values())
    for row in actual.values():
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    assert all(
        abs(sampled_words[source] - target) < max_doc_size
        for source, target in targets.items()
    )
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < max_doc_size


def test_mix_approximates_targets_on_documents_table(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(small_dir, "documents")
    ]
    assert_near_targets(collect_by_id(source_mix(spark, small_dir)), rows)


def test_handles_edge_case_rows_and_sources(spark):
    rows = [
        (doc_id, text, [None, "Z", "é", "a"][(doc_id or 0) % 4])
        for doc_id, text in make_edge_case_rows(0)
    ] + [(50, "", "silent")]
    df = documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    assert_near_targets(
        collect_by_id(
            mix_sources(df, assign_cyclic_weights(df, (3, 1, 2)), 1.5, 2).usage()
        ),
        rows,
    )
    empty_df = documents(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert (
        mix_sources(empty_df, assign_cyclic_weights(empty_df, (1,)), 1.0)
        .usage()
        .isEmpty()
    )


def test_schedule_prefixes_match_weights_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(10)
    rows = [
        (
            doc_id,
            "w " * rng.randint(1, 9),
            rng.choice(["hot", "hot", "cold", "unasked"]),
        )
        for doc_id in range(900)
    ]
    weights = create_small_df(
        spark, [("hot", 1.0), ("cold", 2.0)], "source string, weight double"
    )
    df = documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    schedule, repartitioned_schedule = (
        sorted(
            rows_of(mix_sources(docs, weights, 0.5, 3).schedule),
            key=lambda entry: entry["position"],
        )
        for docs in (df, df.repartition(7))
    )
    assert schedule == repartitioned_schedule and [
        entry["position"] for entry in schedule
    ] == list(range(len(schedule)))
    sampled_words = Counter()
    for entry in schedule:
        _, text, source = rows[entry["doc_id"]]
        assert entry["words_before"] == sampled_words.total()
        sampled_words[source] += len(tokenize_words(text))
        assert abs(sampled_words["hot"] - sampled_words["cold"] / 2) <= 9
    assert set(sampled_words) == {"hot", "cold"}
