"""A quality classifier by compression: good text shrinks more under a dictionary built from good text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.llm.batches import prepare_workers
from clicktable.llm.corpus import get_document_texts, evaluate_once, text_or_empty
from clicktable.sources.storage import materialize

# Texts are compressed frame by frame. In one go, a long text would soon be its own best dictionary.
FRAME_BYTES = 2048

# In a short text a few lucky bytes make a large margin. A text of this length gets half the trust.
_SHRINKAGE_BYTES = 256

_COMPRESSION_LEVEL = 3
_CALIBRATION_FOLDS = 4
_NEWTON_STEPS = 50

Frames = Sequence[bytes]


@dataclass(frozen=True)
class Dictionaries:
    """Two zstandard dictionaries of equal size, so that neither class has an advantage."""

    bad: bytes
    good: bytes

    @classmethod
    def build(
        cls, bad: Sequence[Frames], good: Sequence[Frames], most_bytes: int
    ) -> "Dictionaries":
        classes = [
            list(dict.fromkeys(frame for frames in texts for frame in frames))
            for texts in (bad, good)
        ]
        size = min(most_bytes, *(sum(map(len, frames)) // 2 for frames in classes))
        return cls(*(_train_dictionary(frames, size) for frames in classes))

    def evidence(self, texts: Sequence[Frames]) -> np.ndarray:
        """For each text its margin times its trust, and that trust.

        The margin is the number of bytes that the good dictionary saves over the bad one, per byte of text.
        """
        bad, good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.bad, self.good)
        )
        saved = [
            sum(len(bad(frame)) - len(good(frame)) for frame in frames)
            for frames in texts
        ]
        sizes = np.array([sum(map(len, frames)) for frames in texts])
        return np.column_stack([saved, sizes]) / (sizes[:, None] + _SHRINKAGE_BYTES)


@dataclass(frozen=True)
class QualityClassifier:
    """The dictionaries, and the logistic curve that turns their evidence into a probability."""

    dictionaries: Dictionaries
    coefficients: np.ndarray
    prior_logit: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is good, and ``predicted``, 1 from 0.5 up.

        A null or empty text scores 0, and a very short one about the share of good labels. Repeated rows stay,
        and columns of the two names are replaced. Nothing is shuffled, and an empty table stays empty.
        """
        prepare_workers(docs.sparkSession)
        # Marked so, the function is not copied into a later filter, which would compress every text twice.
        probability = F.arrow_udf(self._probabilities, "double").asNondeterministic()
        scored = docs.withColumn("score", probability(text_or_empty().cast("binary")))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        contents = texts.to_pylist()
        framed = [
            [text[at : at + FRAME_BYTES] for at in range(0, len(text), FRAME_BYTES)]
            for text in contents
        ]
        probabilities = _sigmoid(
            self.prior_logit + self.dictionaries.evidence(framed) @ self.coefficients
        )
        return pa.array(
            np.where([bool(frames) for frames in framed], probabilities, 0.0)
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 2000,
    frames_per_document: int = 4,
    dictionary_bytes: int = 110 << 10,
) -> QualityClassifier:
    """Learn from the documents to which ``labels`` gives a ``quality`` of 0 or 1; other labels are ignored.

    The sample is bounded: up to ``documents_per_class`` documents drawn by a hash of their id, and of each up to
    ``frames_per_document`` evenly spaced frames. The curve is fitted on margins under dictionaries that have not
    seen the text, and weighs the classes as all labels do. Where a class has fewer than two texts, every text scores
    the smoothed share of good labels, which is 0.5 without any. Ids follow ``one_row_per_id``.
    """
    texts = get_document_texts(docs)
    labels = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    labels = materialize(labels.join(texts.select("doc_id"), "doc_id", "left_semi"))
    totals = np.array(
        labels.agg(
            *(F.count_if(F.col("quality") == quality) for quality in (0, 1))
        ).first()
    )
    classes = _sample_examples(texts, labels, documents_per_class, frames_per_document)
    prior_logit = float(np.log((totals[1] + 1) / (totals[0] + 1)))
    if min(map(len, classes)) < 2:
        return QualityClassifier(Dictionaries(b"", b""), np.zeros(2), prior_logit)

    evidence = [], []
    for fold in range(_CALIBRATION_FOLDS):
        seen = (
            [
                text
                for no, text in enumerate(examples)
                if no % _CALIBRATION_FOLDS != fold
            ]
            for examples in classes
        )
        dictionaries = Dictionaries.build(*seen, dictionary_bytes)
        for found, examples in zip(evidence, classes):
            found.extend(dictionaries.evidence(examples[fold::_CALIBRATION_FOLDS]))
    coefficients = _fit_platt_scaling(evidence, totals, prior_logit)
    return QualityClassifier(
        Dictionaries.build(*classes, dictionary_bytes), coefficients, prior_logit
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, documents: int, frames: int
) -> list[list[Frames]]:
    """The sampled frames of the bad and of the good documents, in an order that does not depend on partitioning."""
    labels = labels.withColumn("draw", F.xxhash64("doc_id"))
    bad, good = (
        labels.filter(F.col("quality") == quality).orderBy("draw").limit(documents)
        for quality in (0, 1)
    )

    def spaced_frames(content):
        stride = F.greatest(
            F.ceil(F.length(content) / frames).cast("int"), F.lit(FRAME_BYTES)
        )
        starts = F.sequence(F.lit(1), F.length(content), stride)
        return F.transform(
            starts, lambda start: F.substring(content, start, FRAME_BYTES)
        )

    drawn = texts.filter(F.col("text") != "").join(
        F.broadcast(bad.union(good)), "doc_id"
    )
    framed = evaluate_once(F.col("text").cast("binary"), spaced_frames)
    sample = sorted(drawn.select("draw", "quality", framed.alias("frames")).collect())
    return [
        [list(map(bytes, row.frames)) for row in sample if row.quality == quality]
        for quality in (0, 1)
    ]


def _train_dictionary(frames: Frames, size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, frames, k=200, d=8, split_point=1.0, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # With too little text to train on, an equal part of every frame serves as it is.
        return b"".join(frame[: size // len(frames)] for frame in frames)


def _fit_platt_scaling(
    evidence: Sequence[Sequence[np.ndarray]], totals: np.ndarray, prior_logit: float
) -> np.ndarray:
    """The coefficients, by Newton's method. Targets just short of 0 and 1 keep them finite on separable classes."""
    sizes = np.array([len(found) for found in evidence])
    inputs = np.concatenate(evidence)
    targets = np.repeat([1 / (sizes[0] + 2), (sizes[1] + 1) / (sizes[1] + 2)], sizes)
    weights = np.repeat(totals / sizes, sizes)

    def loss(line: np.ndarray) -> float:
        logits = prior_logit + inputs @ line
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    line = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = _sigmoid(prior_logit + inputs @ line)
        curvature = (inputs.T * weights * fitted * (1 - fitted)) @ inputs
        step = np.linalg.lstsq(curvature, inputs.T @ (weights * (targets - fitted)))[0]
        line = min((line + step / 4**shortening for shortening in range(5)), key=loss)
    return line


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
