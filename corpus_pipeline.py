"""Corpus preprocessing pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage's output is checkpointed to Parquet and read by the next stage, so losing an executor recomputes at most
one stage. All stages except the last return only the columns of the documents table. Every stage processes texts
of any length without truncation, passes through a null language, source or length, and returns empty output for
empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_PATTERN,
    deduplicate_by_id,
    read_corpus_table,
    get_tokenizer_path,
)
from clicktable.llm.line_dedup import remove_duplicate_lines
from clicktable.llm.mixing import assign_cyclic_weights, mix_sources
from clicktable.llm.near_dedup import cluster_near_duplicates
from clicktable.llm.packing import assemble_sequences, pack_documents
from clicktable.llm.quality_classifier import fit_quality_classifier
from clicktable.llm.queries import (
    BUDGET_RATIO,
    END_ID,
    MAX_EPOCHS,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    TOKENIZER,
)
from clicktable.session import session_builder
from clicktable.sources.storage import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a compression-based quality classifier trained on the ``labels`` table.

    Null and empty texts are dropped, and a score of exactly 0.5 passes. Duplicate rows and rows with a null id are
    classified like any other row.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return classifier.predict(docs).filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line and recompute ``n_chars``.

    Documents with no remaining words or a null id are dropped. Rows are deduplicated by id.
    """
    cleaned_df = remove_duplicate_lines(docs.select(*DOCUMENT_COLUMNS)).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts that are null or have no words never match and are kept. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return docs.join(
        cluster_near_duplicates(docs).filter("NOT kept"), "doc_id", "left_anti"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per occurrence in the mix with its original id.

    A null text counts as zero words, and a null source is treated as a separate source. Rows with a null id are
    dropped, and the rest are deduplicated by id before mixing.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_RATIO, MAX_EPOCHS
    )
    return docs.join(mix.schedule.select("doc_id"), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Duplicate rows and rows with a null id are included. A null or empty text produces only the end token.
    """
    return pack_documents(docs, get_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_duplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Stage outputs remain in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus into training sequences."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("corpus-pipeline").getOrCreate()
    )
    assemble_sequences(run(spark, args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
