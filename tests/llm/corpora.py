"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.llm.corpus import WORD_PATTERN
from clicktable.session import create_small_df
from tests.compare import rows_of

# Column names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred row order count n word model host failed kept lines place key start content "
    "size weight length digest bucket draw lists _salt _slice"
).split()


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.create_map(F.lit("extra"), F.lit(1)))
    )


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to check that operators handle name collisions."""
    return with_conflicting_columns(create_small_df(spark, rows, schema).repartition(3))


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Null, empty, blank, repeated and very long texts, and a row without an id."""
    texts = [
        None,
        "",
        " \t\n\x0b\r\n",
        "12 + 34",
        "Ünï cödé 漢字 😀",
        "x" * 3000,
        generate_text(99, 30_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[0], rows[4], (None, "a row without an id")]


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map sorted, distinct, non-null ids to texts, as the id-keyed operators do. Null texts become empty strings."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = rows_of(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
