"""Score texts by subword lattice likelihood, with an add-one smoothed word model as a baseline."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.llm.batches import Words, map_batches
from clicktable.llm.corpus import get_document_texts
from clicktable.llm.lattice import (
    Vocabulary,
    count_words,
    fit_piece_weights,
    text_log_likelihoods,
)

_WORD_OVERHEAD_BYTES = 12
_PARTIAL_SCORE_SCHEMA = "doc_id long, word binary, n_tokens long, n_known long, log_counts double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model that treats text as independent pieces followed by an end-of-sequence (EOS) token.

    Words are lowercased and separated by single spaces.
    """

    vocabulary: Broadcast
    piece_weights: Broadcast
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame, broadcast_bytes: int = 12 << 20) -> DataFrame:
        """Score each document, counting its words plus one EOS as tokens. Returns one row per document with:

        - ``score``: the log10 probability of the full text, summed over all segmentations;
        - ``base_score``: the log10 probability under the add-one smoothed word model;
        - ``n_tokens`` and ``n_known``: the document's token count, and how many of them were seen in training;
        - ``train_tokens``: the token count of the training data.

        Up to ``broadcast_bytes`` of frequent word counts are broadcast, so only rare words need a join. Null text is
        treated as empty and scored on EOS alone. IDs are handled by ``deduplicate_by_id``, other columns are
        ignored, and empty input returns no rows.
        """
        common = _select_frequent_words(
            self.word_counts.select("word", "n"), broadcast_bytes
        ).toArrow()
        common = docs.sparkSession.sparkContext.broadcast(common)
        score_batch = partial(
            _compute_partial_scores, self.vocabulary, self.piece_weights, common
        )
        partial_scores = map_batches(
            get_document_texts(docs), score_batch, _PARTIAL_SCORE_SCHEMA
        ).join(self.word_counts.drop("model"), "word", "left")
        rare_count = F.coalesce("n", F.lit(0))
        doc_totals = partial_scores.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("words"),
            F.sum(
                F.when(rare_count > 0, F.col("n_tokens")).otherwise(F.col("n_known"))
            ).alias("known"),
            F.sum(
                F.col("log_counts") + F.col("n_tokens") * F.log10(rare_count + 1)
            ).alias("log_counts"),
            F.sum("score").alias("score"),
        )
        n_tokens = F.col("words") + 1
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)
        eos_probability = 1 - math.fsum(np.exp(self.piece_weights.value[0]))
        return doc_totals.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (F.col("known") + min(self.documents, 1)).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (
                F.col("log_counts")
                + math.log10(self.documents + 1)
                - n_tokens * log_total
            ).alias("base_score"),
            (F.col("score") + math.log10(eos_probability)).alias("score"),
        )


def fit_language_model(
    docs: DataFrame, vocabulary_path: str, iterations: int = 2
) -> LanguageModel:
    """Count the words in ``docs`` and fit the piece weights with ``iterations`` rounds of expectation maximisation.

    With empty input, pieces keep the vocabulary's original scores and the word model has no known tokens.
    """
    sc = docs.sparkSession.sparkContext
    texts = get_document_texts(docs)
    num_docs = texts.count()
    word_counts = count_words(texts.withColumn("model", F.lit(0)))
    num_words, num_distinct = word_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    vocabulary = sc.broadcast(Vocabulary.load(vocabulary_path))
    weights = sc.broadcast(
        fit_piece_weights(
            word_counts, vocabulary, 1, iterations, other_events=num_docs + 1
        )
    )
    return LanguageModel(
        vocabulary,
        weights,
        word_counts,
        num_docs,
        num_words + num_docs,
        num_distinct + min(num_docs, 1),
    )


def _select_frequent_words(word_counts: DataFrame, max_bytes: int) -> DataFrame:
    """Select the words with the highest count per byte that fit in ``max_bytes``.

    The cutoff is a power of two, which avoids sorting the words.
    """
    size = F.length("word") + _WORD_OVERHEAD_BYTES
    bucket_expr = F.floor(F.log2(F.col("n") / size))
    total_bytes = 0
    for bucket, bucket_bytes in sorted(
        word_counts.groupBy(bucket_expr).agg(F.sum(size)).collect(), reverse=True
    ):
        total_bytes += bucket_bytes
        if total_bytes > max_bytes:
            return word_counts.filter(bucket_expr > bucket)
    return word_counts


def _compute_partial_scores(
    vocabulary: Broadcast,
    piece_weights: Broadcast,
    common: Broadcast,
    batch: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Yield one row of map-side aggregates per document, plus one row for each of its distinct rare words."""
    words = Words.of(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    word_indices = pc.index_in(common.value["word"], value_set=words.distinct)
    counts = np.zeros(len(words.distinct))
    counts[word_indices.drop_null().to_numpy()] = (
        common.value["n"].filter(word_indices.is_valid()).to_numpy()
    )
    n_known = words.totals(counts > 0).astype(np.int64)
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            # Words never contain spaces, so these placeholder join keys match nothing. Varying them avoids skew.
            "word": [b" %d" % doc_id for doc_id in doc_ids],
            "n_tokens": n_known,
            "n_known": n_known,
            "log_counts": words.totals(np.log10(counts + 1)),
            "score": text_log_likelihoods(words, vocabulary.value, piece_weights.value)[
                0
            ]
            / math.log(10),
        }
    )
    doc_indices, rare_words, rare_counts = words.tally(
        np.arange(len(doc_ids)), (counts == 0)[words.codes]
    )
    zeros = np.zeros(len(rare_counts))
    yield pa.record_batch(
        {
            "doc_id": doc_ids[doc_indices],
            "word": rare_words,
            "n_tokens": rare_counts,
            "n_known": np.zeros_like(rare_counts),
            "log_counts": zeros,
            "score": zeros,
        }
    )
