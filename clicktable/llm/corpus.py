"""Shared corpus helpers: document columns, word tokenization and tokenizer paths."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to ``fold``. Uses CRC32 of the ID so other systems can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once.

    Spark otherwise re-evaluates the expression at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(expr), lambda value: func(value))[0]


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``order_col`` for each ID.

    The duplicate check reads only the ID column; full rows are shuffled only if duplicates exist.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.select(id_col).groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    row = F.struct("*")
    keyed_df = df.select(
        id_col, row.alias("row"), F.struct(order_col, F.to_json(row)).alias("order")
    )
    return (
        keyed_df.groupBy(id_col)
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ID, with null text replaced by an empty string."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
