"""Language identification using unigram models marginalised over segmentations.

All languages share one public subword vocabulary, each with its own piece probabilities. A text is assigned the
language with the highest probability summed over all segmentations.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.llm.batches import Words, to_string_array, to_byte_buffer
from clicktable.llm.corpus import text_or_empty
from clicktable.llm.lattice import (
    Vocabulary,
    count_words,
    fit_piece_weights,
    text_log_likelihoods,
)
from clicktable.session import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# ASCII digits and punctuation carry no language signal, so they are mapped to spaces and act as word separators.
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted piece weights and a log prior for each of ``languages``."""

    languages: list[str]
    log_prior: np.ndarray
    vocabulary: Broadcast
    piece_weights: Broadcast

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score`` to every row, based only on the full ``text``.

        Text that is null or has no letters gets ``und`` and 0, as does all text if the model has no languages. Ties
        resolve to the language that sorts first. Duplicate rows are preserved, and existing output columns are
        overwritten. No shuffle is required, and empty input returns no rows.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        prediction = F.arrow_udf(
            self._most_probable, "language string, probability double"
        )(_valid_text())
        return docs.withColumns(
            {
                "lang_pred": F.when(_has_letter(), prediction["language"]).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(_has_letter(), prediction["probability"]).otherwise(
                    0.0
                ),
            }
        )

    def _most_probable(self, texts: pa.Array) -> pa.Array:
        log_likelihoods = text_log_likelihoods(
            _split_alphabetic_words(texts),
            self.vocabulary.value,
            self.piece_weights.value,
        )
        log_joint = log_likelihoods + self.log_prior[:, None]
        predicted_langs = pa.array(self.languages).take(log_joint.argmax(axis=0))
        probability = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays(
            [predicted_langs, probability], ["language", "probability"]
        )


def fit_language_identifier(
    docs: DataFrame,
    vocabulary_path: str,
    documents_per_language: int = 20_000,
    iterations: int = 3,
) -> LanguageIdentifier:
    """Fit a language identifier on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Languages with more than ``documents_per_language`` rows are downsampled to roughly that size by hashing
    ``doc_id``. The prior is computed before sampling. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    spark = docs.sparkSession
    labelled_df = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "doc_id", "lang", "text"
    )
    lang_counts = sorted(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    lang_df = create_small_df(
        spark,
        [(*row, model_id) for model_id, row in enumerate(lang_counts)],
        "lang string, n long, model int",
    )
    sampled_df = labelled_df.join(F.broadcast(lang_df), "lang").filter(
        F.pmod(F.xxhash64("doc_id"), "n") < documents_per_language
    )
    word_counts = count_words(
        sampled_df.withColumn("text", _valid_text()), _split_alphabetic_words
    )
    vocabulary = spark.sparkContext.broadcast(Vocabulary.load(vocabulary_path))
    weights = spark.sparkContext.broadcast(
        fit_piece_weights(word_counts, vocabulary, len(lang_counts), iterations)
    )
    return LanguageIdentifier(
        [lang for lang, _ in lang_counts],
        np.log([n for _, n in lang_counts]),
        vocabulary,
        weights,
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _split_alphabetic_words(texts: pa.Array) -> Words:
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    return Words.of(to_string_array(_LETTERS_ONLY[data], offsets))
