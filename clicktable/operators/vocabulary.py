"""Token vocabularies: count, rank and encode tokens for all fields in one pass."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.columns import MISSING_TOKEN, UNKNOWN_TOKEN
from clicktable.functions import sql
from clicktable.operators.lookup import FieldValues
from clicktable.operators.ordering import add_row_positions

MIN_COUNT = 10

# Each field's theta sketch retains 2^14 hashes: exact up to that many tokens, with about 0.8% error above it.
_SKETCH_BITS = 14


def create_fields_df(spark: SparkSession, fields: Sequence[str]) -> DataFrame:
    """Create one ``slot, field`` row per field, so that reports can include fields with no data."""
    return spark.sql(
        f"SELECT posexplode({sql.array(map(sql.text, fields))}) AS (slot, field)"
    )


def unpivot_fields(df: DataFrame, fields: Sequence[str], output: str) -> DataFrame:
    """Unpivot to one row per input row and field, containing the field's index (``slot``) and value."""
    return df.selectExpr(
        f"posexplode({sql.array(map(sql.name, fields))}) AS (slot, {output})"
    )


def _fill_token_sql(token_expr: str) -> str:
    return f"IF({token_expr} != '', {token_expr}, {sql.text(MISSING_TOKEN)})"


def fill_missing_tokens(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace null and empty tokens with ``MISSING_TOKEN``."""
    return df.withColumns(
        {field: F.expr(_fill_token_sql(sql.name(field))) for field in fields}
    )


def count_tokens(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``field, token, n`` for every non-null token, using one scan and one shuffle of partial counts."""
    counts_df = (
        unpivot_fields(df, fields, "token")
        .filter("token IS NOT NULL")
        .groupBy("slot", "token")
        .count()
    )
    return counts_df.selectExpr(
        f"{sql.label_at(fields, 'slot')} AS field", "token", "count AS n"
    )


def _rank_by_frequency(counts_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    ranked_df = add_row_positions(
        counts_df, [F.desc("n"), "token"], within={"field": fields}
    )
    return ranked_df.selectExpr("field", "token", "n", "pos + 1 AS id")


def build_frequency_vocabulary(
    df: DataFrame, fields: Sequence[str], min_count: int = MIN_COUNT
) -> DataFrame:
    """Return ``field, token, n, id`` for non-empty tokens that occur at least ``min_count`` times.

    IDs start at 1 in descending order of frequency. Every field also reserves ID 0 for ``<unk>``. If the
    literal ``<unk>`` is itself a frequent token, the ID for its rank is left unused.
    """
    unknown_literal = sql.text(UNKNOWN_TOKEN)
    tokens_df = (
        unpivot_fields(df, fields, "token")
        .filter("token != ''")
        .withColumn("n", F.lit(1))
    )
    reserved_df = create_fields_df(df.sparkSession, fields).selectExpr(
        "slot", f"{unknown_literal} AS token", "0 AS n"
    )
    counts_df = (
        tokens_df.unionByName(reserved_df)
        .groupBy("slot", "token")
        .agg(F.sum("n").alias("n"))
    )
    filtered_df = counts_df.filter(f"n >= {min_count} OR token = {unknown_literal}")
    field_counts_df = filtered_df.selectExpr(
        f"{sql.label_at(fields, 'slot')} AS field", "token", "n"
    )
    return _rank_by_frequency(field_counts_df, fields).withColumn(
        "id", F.expr(f"IF(token = {unknown_literal}, 0, id)")
    )


def rank_frequent_tokens(
    df: DataFrame, fields: Sequence[str], min_count: int = MIN_COUNT
) -> DataFrame:
    """Rank tokens like ``build_frequency_vocabulary``, but treat ``<unk>`` as a regular token with no reserved ID."""
    return _rank_by_frequency(
        count_tokens(df, fields).filter(f"token != '' AND n >= {min_count}"), fields
    )


def build_sorted_vocabulary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``field, token, n, id`` for every token, with zero-based IDs in code point order."""
    return add_row_positions(
        count_tokens(df, fields), ["token"], within={"field": fields}, output="id"
    )


def cross_fields(df: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace ``fields`` with their pairwise feature crosses, returning the DataFrame and the new column names.

    Each crossed token is a struct, so distinct pairs cannot collide. It is null if either token is missing.
    """
    cross_exprs = {}
    for left, right in combinations(fields, 2):
        left_col = sql.name(left)
        right_col = sql.name(right)
        pair_expr = f"struct({left_col} AS first, {right_col} AS second)"
        cross_exprs[f"{left}_{right}"] = F.expr(
            f"IF({left_col} != '' AND {right_col} != '', {pair_expr}, NULL)"
        )
    return df.withColumns(cross_exprs).drop(*fields), list(cross_exprs)


def build_crossed_vocabulary(
    crossed_df: DataFrame, cross_cols: Sequence[str], min_count: int = MIN_COUNT
) -> DataFrame:
    """Return ``field, token, n, id`` for the frequent token pairs in columns created by ``cross_fields``."""
    return _rank_by_frequency(
        count_tokens(crossed_df, cross_cols).filter(F.col("n") >= min_count), cross_cols
    )


class TokenEncoder(FieldValues):
    """Encodes tokens as vocabulary IDs. The vocabulary is read more than once, so store or materialize it first."""

    def __init__(self, vocab_df: DataFrame, fields: Sequence[str]):
        super().__init__(vocab_df, "token", "id", fields)

    def encode(
        self,
        df: DataFrame,
        row_key: str,
        output: str = "ids",
        unknown_id: int | None = 0,
    ) -> DataFrame:
        """Replace the token columns with one array of IDs, using ``unknown_id`` for out-of-vocabulary tokens."""
        return self.look_up(
            df, row_key, output, "NULL" if unknown_id is None else str(unknown_id)
        )


def count_unknown_ids(ids_col: str) -> Column:
    """Count the unknown tokens (ID 0) in each row's ID array."""
    return F.size(ids_col) - F.size(F.array_remove(ids_col, 0))


def compute_field_sizes(
    vocab_df: DataFrame, fields: Sequence[str], size_expr: str = "count(*)"
) -> dict[str, int]:
    """Compute each field's size with the SQL aggregate ``size_expr``, which defaults to its entry count."""
    sizes = dict(
        vocab_df.filter(F.col("field").isin(*fields))
        .groupBy("field")
        .agg(F.expr(size_expr))
        .collect()
    )
    return {field: sizes.get(field, 0) for field in fields}


def compute_id_range_sizes(
    vocab_df: DataFrame, fields: Sequence[str], min_count: int = MIN_COUNT
) -> dict[str, int]:
    """Return the size of each field's ID range in a frequency vocabulary, including ID 0 and unused IDs."""
    return compute_field_sizes(vocab_df, fields, f"1 + count_if(n >= {min_count})")


def compute_field_offsets(field_sizes: Mapping[str, int]) -> dict[str, int]:
    """Return each field's starting offset in a global ID space shared by all fields."""
    return dict(zip(field_sizes, accumulate(field_sizes.values(), initial=0)))


def auto_embedding_dim(vocab_size: Column) -> Column:
    """Return the embedding dimension from the common heuristic ``6 * floor(vocab_size ** 0.25)``."""
    return 6 * F.floor(F.sqrt(F.sqrt(vocab_size)))


def compute_cardinalities(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``field, n_missing, cardinality, auto_dim``, counting missing values as one distinct token."""
    tokens_df = (
        unpivot_fields(df, fields, "token")
        .groupBy("slot", F.expr(_fill_token_sql("token")))
        .agg(F.expr("count_if(token IS NULL OR token = '') AS missing"))
    )
    stats_df = tokens_df.groupBy("slot").agg(
        F.sum("missing").alias("n_missing"), F.count("*").alias("cardinality")
    )
    report_df = (
        create_fields_df(df.sparkSession, fields)
        .join(stats_df, "slot", "left")
        .drop("slot")
        .fillna(0)
    )
    return report_df.withColumn(
        "auto_dim", auto_embedding_dim(F.col("cardinality")).cast("int")
    )


def estimate_cardinalities(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``field, estimate`` using one fixed-size theta sketch per field, without shuffling tokens."""
    estimate_expr = f"theta_sketch_estimate(theta_sketch_agg({_fill_token_sql('token')}, {_SKETCH_BITS})) AS estimate"
    estimates_df = (
        unpivot_fields(df, fields, "token").groupBy("slot").agg(F.expr(estimate_expr))
    )
    return (
        create_fields_df(df.sparkSession, fields)
        .join(estimates_df, "slot", "left")
        .drop("slot")
        .fillna(0)
    )


def build_index_value_pairs(
    encoded_df: DataFrame, dense_cols: Sequence[str], field_sizes: Mapping[str, int]
) -> DataFrame:
    """Replace ``ids`` and the dense columns with ``idx``, ``val`` and ``global_ids``.

    A dense feature has index 0 and keeps its value; a token has its ID as the index and value 1.
    ``global_ids`` offsets the IDs into a global ID space, using the ID range sizes in ``field_sizes``.
    """
    value_exprs = [
        f"coalesce(DOUBLE({sql.name(column)}), 0D)" for column in dense_cols
    ] + ["1D"] * len(field_sizes)
    global_id_exprs = [
        f"ids[{slot}] + {offset}L"
        for slot, offset in enumerate(compute_field_offsets(field_sizes).values())
    ]
    return encoded_df.selectExpr(
        "*",
        f"concat(array_repeat(0L, {len(dense_cols)}), ids) AS idx",
        f"{sql.array(value_exprs)} AS val",
        f"{sql.array(global_id_exprs)} AS global_ids",
    ).drop("ids", *dense_cols)
