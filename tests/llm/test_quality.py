"""Tests for the compression-based quality classifier and the host filtering rules."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktable.llm.corpus import WORD_PATTERN
from clicktable.llm.host_rules import (
    apply_host_rules,
    compute_document_signals,
    fit_beta_prior,
    extract_host,
)
from clicktable.llm.quality_classifier import fit_quality_classifier
from clicktable.llm.queries import document_quality, host_rule_verdicts
from clicktable.session import create_small_df
from tests.compare import brute_force_auc, rows_of, read_table_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"
SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_text_stats(text: str | None) -> dict:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated,
        "base_failed": len(words) < 20 or 100 * num_repeated > 30 * len(words),
    }


def test_classifier_is_accurate_and_calibrated_on_holdout(spark, small_dir):
    predictions = collect_by_id(document_quality(spark, small_dir))
    labelled = [
        row | predictions[row["doc_id"]] for row in read_table_rows(small_dir, "labels")
    ]
    held_out = [
        (row["quality"], row["score"], row["predicted"])
        for row in labelled
        if row["held_out"]
    ]
    quality, score, predicted = np.array(held_out).T
    assert (
        brute_force_auc(quality, score) > 0.97 and np.mean(quality == predicted) > 0.95
    )
    assert (
        abs(score.mean() - quality.mean()) < 0.05
        and (predicted == (score >= 0.5)).all()
    )


@pytest.mark.parametrize("per_class", [2, 20])
def test_classifier_handles_edge_case_rows(spark, per_class):
    rng = random.Random(2)
    vocabularies = [generate_text(seed, 20).split() for seed in (0, 1)]
    rows = [
        (doc_id, " ".join(rng.choices(vocabularies[doc_id % 2], k=150)))
        for doc_id in range(50)
    ] + make_edge_case_rows(100)
    labels = [(doc_id, doc_id % 2) for doc_id in range(2 * per_class)]
    labels += [(0, 0), (48, None), (49, 7), (None, 1), (999, 0), (100, 0)]
    docs_df = documents(spark, rows)
    predictions = rows_of(
        fit_quality_classifier(docs_df, documents(spark, labels, LABEL_SCHEMA)).predict(
            docs_df
        )
    )
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        row["predicted"] == row["doc_id"] % 2
        for row in predictions
        if row["doc_id"] in range(40, 50)
    )
    assert [row["score"] for row in predictions if not row["text"]] == [0.0] * 3


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_classifier_falls_back_to_class_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    classifier = fit_quality_classifier(docs_df, documents(spark, labels, LABEL_SCHEMA))
    assert [
        row.score for row in classifier.predict(docs_df).collect()
    ] == pytest.approx([score, score])
    assert classifier.predict(documents(spark, [])).isEmpty()


def test_rule_signals_match_reference_on_documents_table(spark, small_dir):
    verdicts = collect_by_id(host_rule_verdicts(spark, small_dir))
    for row in read_table_rows(small_dir, "documents"):
        assert (
            reference_text_stats(row["text"]).items() <= verdicts[row["doc_id"]].items()
        )
    high_quality_rows = [
        verdicts[row["doc_id"]]
        for row in read_table_rows(small_dir, "labels")
        if row["quality"]
    ]
    assert (
        np.mean([row["kept"] for row in high_quality_rows if not row["base_failed"]])
        > 0.99
    )
    assert not any(row["kept"] and row["base_failed"] for row in verdicts.values())


def test_rule_signals_handle_edge_case_rows_without_python_udfs(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices(["a ", "b ", "a\n"], k=doc_id)))
        for doc_id in range(80)
    ]
    rows += [(80, "a " * 8), (81, "a " * 9), *make_edge_case_rows(100)]
    signals_df = compute_document_signals(
        documents(spark, rows), F.lit(None).cast("string")
    )
    actual, texts = rows_of(signals_df), dict(rows)
    assert len(actual) == len(rows)
    assert all(
        reference_text_stats(texts[row["doc_id"]]).items() <= row.items()
        for row in actual
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        signals_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_high_failure_rate_rejects_large_host_but_not_small_host(spark, as_if_large):
    hosts = {"farm": (200, 150), "unlucky": (3, 2), None: (30, 3)} | {
        f"h{i}": (20, i % 4) for i in range(200)
    }
    outcomes = [
        (host, i < failures)
        for host, (size, failures) in hosts.items()
        for i in range(size)
    ]
    rows = [
        (doc_id, "short" if fails else generate_text(doc_id, 20), host)
        for doc_id, (host, fails) in enumerate(outcomes)
    ]
    actual = rows_of(
        apply_host_rules(
            documents(spark, rows, SOURCE_DOCUMENT_SCHEMA), F.col("source")
        )
    )
    expected = {
        host: size - failures
        for host, (size, failures) in hosts.items()
        if host != "farm"
    }
    assert (
        len(actual) == len(rows)
        and Counter(row["host"] for row in actual if row["kept"]) == expected
    )
    assert apply_host_rules(
        documents(spark, [], SOURCE_DOCUMENT_SCHEMA), F.col("source")
    ).isEmpty()


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 100, 5000)
    hosts = list(
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 5000)).tolist())
    )
    prior = fit_beta_prior(
        create_small_df(spark, hosts, "host_documents long, host_failures long")
    )
    assert prior == pytest.approx((2, 8), 0.1)


def test_extracts_normalized_host_from_url(spark):
    urls_df = create_small_df(
        spark,
        [("https://WWW.Example.org:8080/a?b",), ("no url",), (None,)],
        "url string",
    )
    assert [row[0] for row in urls_df.select(extract_host(F.col("url"))).collect()] == [
        "example.org",
        None,
        None,
    ]
