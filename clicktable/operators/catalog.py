"""The catalog table of feature declarations and the flat model input layout derived from it.

The columns are ``decl_id, feature_set, feature, kind, vocab_size, dim, width, length_name``. A feature set is
the manually defined list of inputs for one model.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clicktable.features import (
    DEFAULT_DIM,
    DenseFeature,
    Feature,
    ListFeature,
    SparseFeature,
    validate_choice,
    require_columns,
)
from clicktable.functions import binding
from clicktable.operators.vocabulary import auto_embedding_dim

FEATURE_KINDS = ("sparse", "dense", "varlen")

# Larger feature sets are not realistic model inputs, so they are rejected instead of collected.
MAX_DECLARATIONS = 10_000

# Whether a name gets a position depends on earlier assignments, so aggregate each set in declaration order.
_ASSIGN_POSITIONS_SQL = """
    aggregate(
        declarations,
        CAST(array() AS ARRAY<STRUCT<feature: STRING, kind: STRING, width: INT>>),
        (placed, next) -> CASE
            WHEN array_contains(placed.feature, next.own.feature) THEN placed
            WHEN next.length.feature IS NULL
                OR next.length.feature = next.own.feature
                OR array_contains(placed.feature, next.length.feature) THEN concat(placed, array(next.own))
            ELSE concat(placed, array(next.own, next.length)) END)"""


def find_invalid_feature_sets(catalog: DataFrame) -> DataFrame:
    """Return ``feature_set, kind`` for each unknown feature kind. These sets have no input layout."""
    return (
        catalog.filter(~F.col("kind").isin(*FEATURE_KINDS))
        .select("feature_set", "kind")
        .distinct()
    )


def input_layout(catalog: DataFrame) -> DataFrame:
    """Return each feature's ``start_pos`` and exclusive ``end_pos`` in its feature set's flat input.

    A list feature's length column follows the list. Duplicate names keep their first position.
    """
    if (
        not catalog.groupBy("feature_set")
        .count()
        .filter(F.col("count") > MAX_DECLARATIONS)
        .isEmpty()
    ):
        raise ValueError(f"a feature set has more than {MAX_DECLARATIONS} declarations")
    declaration = """struct(
        decl_id,
        struct(feature, kind, IF(kind = 'sparse', 1, coalesce(width, 1)) AS width) AS own,
        struct(IF(kind = 'varlen', length_name, NULL) AS feature, 'length' AS kind, 1 AS width) AS length)"""
    valid_df = catalog.join(
        find_invalid_feature_sets(catalog), "feature_set", "left_anti"
    )
    sets_df = valid_df.groupBy("feature_set").agg(
        F.expr(f"sort_array(collect_list({declaration})) AS declarations")
    )
    positions_df = sets_df.selectExpr(
        "feature_set", f"posexplode({_ASSIGN_POSITIONS_SQL}) AS (turn, name)"
    )
    end_pos = "sum(name.width) OVER (PARTITION BY feature_set ORDER BY turn)"
    return positions_df.selectExpr(
        "feature_set",
        "name.feature",
        "name.kind",
        f"{end_pos} - name.width AS start_pos",
        f"{end_pos} AS end_pos",
    )


def input_dims(catalog: DataFrame) -> DataFrame:
    """Return the feature counts by kind and the network input dimensions for each feature set.

    ``common_dim`` and ``pair_dim`` are null when embedding dimensions differ, which rules out pairwise models.
    """
    deduplicated_df = catalog.groupBy("feature_set", "feature").agg(
        F.expr("min_by(struct(kind, vocab_size, dim, width), decl_id) AS declared")
    )
    embedding_dim = F.coalesce(
        "dim", auto_embedding_dim(F.col("vocab_size")), F.lit(DEFAULT_DIM)
    )
    sized_df = deduplicated_df.select("feature_set", "declared.*").withColumn(
        "size", F.when(F.col("kind").isin("sparse", "varlen"), embedding_dim)
    )
    totals_df = sized_df.groupBy("feature_set").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
            for kind in ("sparse", "varlen", "dense")
        ),
        F.count_if(~F.col("kind").isin(*FEATURE_KINDS)).alias("n_unknown"),
        F.expr("coalesce(sum(size), 0) AS vector_dim"),
        F.expr("sum(IF(kind = 'dense', coalesce(width, 1), 0)) AS dense_dim"),
        F.expr("IF(min(size) = max(size), min(size), NULL) AS common_dim"),
    )
    return totals_df.selectExpr(
        "* EXCEPT (common_dim)",
        "vector_dim + dense_dim AS input_dim",
        "common_dim",
        "(n_sparse + n_varlen) * (n_sparse + n_varlen - 1) * common_dim + dense_dim AS pair_dim",
    )


def load_features(
    catalog: DataFrame, feature_set: str, tables: Mapping[str, str] | None = None
) -> list[Feature]:
    """Load a feature set in declaration order. ``tables`` maps feature names to shared embedding tables."""
    declarations = (
        catalog.filter(F.col("feature_set") == feature_set)
        .orderBy("decl_id")
        .take(MAX_DECLARATIONS + 1)
    )
    if len(declarations) > MAX_DECLARATIONS:
        raise ValueError(
            f"feature set {feature_set!r} has more than {MAX_DECLARATIONS} declarations"
        )
    return [
        _parse_feature(row, (tables or {}).get(row.feature)) for row in declarations
    ]


def _parse_feature(row: Row, table: str | None) -> Feature:
    validate_choice("feature kind", row.kind, FEATURE_KINDS)
    if row.kind == "dense":
        return DenseFeature(row.feature, row.width or 1)
    embedding_args = (row.feature, row.vocab_size, row.dim, table)
    if row.kind == "sparse":
        return SparseFeature(*embedding_args)
    return ListFeature(
        *embedding_args, width=row.width or 1, length_name=row.length_name
    )


def assemble_flat_input(rows: DataFrame, features: Sequence[Feature]) -> Column:
    """Concatenate the feature columns of ``rows``, resolved by name, into one array in ``input_layout`` order."""
    widths: dict[str, int] = {}
    for feature in features:
        if feature.name not in widths:
            require_columns([feature], rows.columns)
            widths[feature.name] = feature.width
            if isinstance(feature, ListFeature) and feature.length_name is not None:
                widths.setdefault(feature.length_name, 1)
    return F.expr(binding.numbers(rows.schema, widths))
