"""Tests for the subword lattice and the language identifier and language model built on it."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clicktable.llm import lattice
from clicktable.llm.batches import Words
from clicktable.llm.corpus import get_tokenizer_path
from clicktable.llm.language_id import fit_language_identifier
from clicktable.llm.language_model import fit_language_model
from clicktable.llm.lattice import (
    Vocabulary,
    expected_piece_counts,
    text_log_likelihoods,
)
from clicktable.llm.queries import (
    SUBWORD_VOCABULARY,
    document_languages,
    document_likelihoods,
)
from tests.compare import rows_of, read_table_rows
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    texts_by_id,
    tokenize_words,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def enumerate_segmentations(
    data: bytes, piece_ids: dict[bytes, int]
) -> list[list[int]]:
    prefix_lengths = (n for n in range(1, len(data) + 1) if data[:n] in piece_ids)
    paths = [
        [piece_ids[data[:n]], *path]
        for n in prefix_lengths
        for path in enumerate_segmentations(data[n:], piece_ids)
    ]
    return paths if data else [[]]


def weighted_segmentations(
    word: str, vocabulary: Vocabulary, probabilities: np.ndarray
) -> list[tuple[list[int], float]]:
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    return [
        (path, probabilities[path].prod())
        for path in enumerate_segmentations(f" {word}".encode(), piece_ids)
    ]


def assert_word_model(actual: dict, texts: dict, train_texts: list[str]) -> None:
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )
    assert actual.keys() == texts.keys()
    total = counts.total()
    for doc_id, text in texts.items():
        freqs, row = [counts[token] for token in [*tokenize_words(text), None]], actual[
            doc_id
        ]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(freqs),
            sum(map(bool, freqs)),
            total,
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in freqs)
        )
        assert -math.inf < row["score"] < 0


def test_lattice_likelihoods_and_counts_match_brute_force():
    pieces = ["a", "b", "ab", "ba", "aba", " a", " ab", "é", "bé", "a a", "  "]
    vocabulary = Vocabulary.of(
        {piece.encode(): 1 + i for i, piece in enumerate(pieces)}
    )
    words = ["abababa", "a", "abéz", "bb"]
    counts = np.array([2, 1, 5, 3])
    likelihoods = []
    expected_counts = np.zeros(len(vocabulary.pieces))
    for word, count in zip(words, counts):
        paths = weighted_segmentations(word, vocabulary, vocabulary.prior)
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(expected_counts, path, count * prob / likelihoods[-1])
    model = np.log([vocabulary.prior])
    batch = pa.record_batch({"model": [0] * 4, "word": words, "n": counts})
    assert text_log_likelihoods(Words.of(pa.array(words)), vocabulary, model)[
        0
    ] == pytest.approx(np.log(likelihoods))
    assert expected_piece_counts([batch], vocabulary, model)[0] == pytest.approx(
        expected_counts
    )

    repeated_words = Words.of(pa.array(["abaz" * repeats for repeats in (1, 2, 10**6)]))
    score_1, score_2, score_million = text_log_likelihoods(
        repeated_words, vocabulary, model
    )[0]
    assert score_million == pytest.approx(score_1 + (10**6 - 1) * (score_2 - score_1))


@pytest.mark.parametrize("window", [1, 2, 5, 9])
def test_lattice_is_exact_when_pieces_span_window_boundaries(monkeypatch, window):
    monkeypatch.setattr(lattice, "_BYTES_PER_WINDOW", window)
    pieces = ["a", "b", "aa", "ab", "ba", "bb", "abab", "aaaaa", " a", " ab"]
    vocabulary = Vocabulary.of(
        {piece.encode(): 1 + i for i, piece in enumerate(pieces)}
    )
    models = np.array([vocabulary.prior, np.roll(vocabulary.prior, 3)])
    data = {
        "model": [1, 0, 1, 0],
        "word": ["a" * 11, "b", "abababbaabzaaaaaa", "ababaaaaab"],
        "n": [2, 1, 5, 3],
    }
    scores = text_log_likelihoods(
        Words.of(pa.array(data["word"])), vocabulary, np.log(models)
    )
    expected_counts = np.zeros(models.shape)
    for i, (model, word, count) in enumerate(zip(*data.values())):
        paths = weighted_segmentations(word, vocabulary, models[model])
        likelihood = sum(prob for _, prob in paths)
        assert scores[model, i] == pytest.approx(math.log(likelihood))
        for path, prob in paths:
            np.add.at(expected_counts[model], path, count * prob / likelihood)
    assert expected_piece_counts(
        [pa.record_batch(data)], vocabulary, np.log(models)
    ) == pytest.approx(expected_counts)


def test_expected_piece_counts_preserve_byte_length_of_long_word():
    vocabulary = Vocabulary.load(get_tokenizer_path(SUBWORD_VOCABULARY))
    long_word = "gattaca" * 50_000
    batch = pa.record_batch({"model": [0], "word": [long_word], "n": [1]})
    piece_counts = expected_piece_counts(
        [batch], vocabulary, np.log([vocabulary.prior])
    )[0]
    assert piece_counts @ list(map(len, vocabulary.pieces)) == pytest.approx(
        1 + len(long_word), rel=1e-9
    )


def test_language_identifier_is_accurate_on_held_out_documents(spark, small_dir):
    actual = collect_by_id(document_languages(spark, small_dir))
    held_out = [
        row
        for row in read_table_rows(small_dir, "documents")
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in actual.items() if row["held_out"]
    }
    assert (
        np.mean([actual[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out])
        > 0.97
    )


def test_language_identifier_handles_edge_case_rows(spark):
    rows = [
        (1, generate_text(1, 200, "aeilnr"), "soft"),
        (2, generate_text(2, 200, "kptxzu"), "hard"),
        (3, "ЖЖ", None),
    ]
    rows += [
        (4, generate_text(2, 200, "kptxzu"), "tied"),
        (5, None, "mute"),
        *((*row, None) for row in make_edge_case_rows(10)),
    ]
    df = documents(spark, rows, LABELLED_SCHEMA)
    actual = rows_of(
        fit_language_identifier(
            df, get_tokenizer_path(SUBWORD_VOCABULARY), iterations=1
        ).predict(df)
    )
    predictions = {
        row["doc_id"]: (row["lang_pred"], round(row["score"], 6)) for row in actual
    }
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for _, score in predictions.values()
    )
    assert (
        predictions[1] == ("soft", 1.0)
        and predictions[2] == predictions[4]
        and predictions[2][1] == 0.5
    )
    assert {
        doc_id
        for doc_id, prediction in predictions.items()
        if prediction == ("und", 0.0)
    } == {5, 10, 11, 12, 13}


def test_empty_training_set_predicts_undetermined_language(spark):
    identifier = fit_language_identifier(
        documents(spark, [], LABELLED_SCHEMA), get_tokenizer_path(SUBWORD_VOCABULARY)
    )
    assert (
        identifier.predict(documents(spark, [(1, "word")])).first().lang_pred == "und"
    )
    assert identifier.predict(documents(spark, [])).isEmpty()


def test_word_model_matches_reference_on_documents_table(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")
    }
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    assert_word_model(
        collect_by_id(document_likelihoods(spark, tiny_dir)), texts, train_texts
    )


def test_language_model_scores_edge_case_rows_with_partial_broadcast(
    spark, as_if_large
):
    train_rows = [(doc_id, generate_text(doc_id, 300, "aeln")) for doc_id in range(5)]
    rows = [
        *train_rows,
        (5, "Lean\tLANE ale"),
        (6, "quix zork vow"),
        *make_edge_case_rows(10),
    ]
    model = fit_language_model(
        documents(spark, [*train_rows, train_rows[0]]),
        get_tokenizer_path(SUBWORD_VOCABULARY),
    )
    actual = collect_by_id(model.score(documents(spark, rows), broadcast_bytes=600))
    assert_word_model(actual, texts_by_id(rows), [text for _, text in train_rows])
    probabilities = np.exp(model.piece_weights.value[0])
    paths = (
        weighted_segmentations(word, model.vocabulary.value, probabilities)
        for word in ("lean", "lane", "ale")
    )
    likelihoods = [sum(prob for _, prob in word_paths) for word_paths in paths]
    assert actual[5]["score"] == pytest.approx(
        np.log10([*likelihoods, 1 - probabilities.sum()]).sum()
    )
    assert (
        actual[10]["score"]
        == actual[11]["score"]
        > actual[5]["score"]
        > actual[6]["score"] + 10
    )


def test_language_model_scores_with_empty_training_set(spark):
    model = fit_language_model(
        documents(spark, []), get_tokenizer_path(SUBWORD_VOCABULARY)
    )
    assert_word_model(
        collect_by_id(model.score(documents(spark, [(1, "some words")]))),
        {1: "some words"},
        [],
    )
    assert model.score(documents(spark, [])).isEmpty()
