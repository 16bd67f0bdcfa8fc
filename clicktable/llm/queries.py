"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.llm.corpus import (
    WORD_PATTERN,
    in_fold,
    read_corpus_table,
    get_tokenizer_path,
)
from clicktable.llm.host_rules import apply_host_rules
from clicktable.llm.language_id import fit_language_identifier
from clicktable.llm.language_model import fit_language_model
from clicktable.llm.line_dedup import remove_duplicate_lines
from clicktable.llm.mixing import assign_cyclic_weights, mix_sources
from clicktable.llm.near_dedup import cluster_near_duplicates
from clicktable.llm.neighbours import nearest_neighbours
from clicktable.llm.packing import pack_documents
from clicktable.llm.quality_classifier import fit_quality_classifier
from clicktable.llm.substring_dedup import remove_repeated_substrings

SUBWORD_VOCABULARY = "piece_bpe_32k.model"
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 4/5 of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    identifier = fit_language_identifier(
        docs.filter("NOT held_out"), get_tokenizer_path(SUBWORD_VOCABULARY)
    )
    return identifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, training on 2/3 of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.predict(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    ).drop("text")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under language models trained on 6/7 of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scores = fit_language_model(
        docs.filter(~held_out), get_tokenizer_path(SUBWORD_VOCABULARY)
    ).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and filter result, using ``source`` as the host."""
    results = apply_host_rules(
        read_corpus_table(spark, data_dir, "documents"), F.col("source")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), length=100
    )
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and count the lines removed from each document."""
    n_lines = F.zeroifnull(
        F.array_size(
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", n_lines.alias("n_lines")
    )
    return remove_duplicate_lines(docs, max_edits=1).withColumn(
        "n_removed", F.col("n_lines") - n_lines
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's placement and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    packed = pack_documents(
        docs, get_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "gap"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.75 similarity threshold."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a mix 1.5 times the size of the corpus, capped at two epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_RATIO, MAX_EPOCHS
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "uses"
    )
