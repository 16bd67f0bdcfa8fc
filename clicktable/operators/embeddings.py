"""Embedding table initialization, lookup and pooling for categorical codes and item lists.

Ids missing from an embedding table map to the zero vector.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.features import (
    POOLING_MODES,
    DenseFeature,
    Feature,
    ListFeature,
    SparseFeature,
    deduplicate_features,
    filter_by_type,
    validate_choice,
    require_columns,
)
from clicktable.functions import arrays, binding, sql
from clicktable.functions.seeded import random_normal_array
from clicktable.operators.lookup import FieldValues, LookupTable, collect_values_by_slot
from clicktable.operators.vocabulary import compute_field_offsets
from clicktable.session import get_parallelism

_CODES_PER_TASK = 1_000_000

# Mean pooling adds the epsilon to its denominator; max pooling subtracts the penalty from masked entries.
MEAN_EPSILON = 1e-8
MASK_PENALTY = 1e9


def random_embeddings(
    spark: SparkSession,
    vocab_sizes: Mapping[str, int],
    dim: int = 4,
    stddev: float = 0.0001,
    seed: int = 1024,
) -> DataFrame:
    """Generate normally distributed embeddings as ``field, code, weight, vec`` for each field's vocabulary.

    Values depend only on the seed, field, code and position, so growing a vocabulary preserves existing rows.
    """
    num_codes = sum(vocab_sizes.values())
    offsets = compute_field_offsets(vocab_sizes)
    when_clauses = " ".join(
        f"WHEN id >= {offset} THEN struct({sql.text(name)} AS field, id - {offset} AS code)"
        for name, offset in reversed(offsets.items())
    )
    ids_df = spark.range(
        0, num_codes, 1, max(get_parallelism(spark), num_codes // _CODES_PER_TASK)
    )
    codes_df = ids_df.selectExpr(f"inline(array(CASE {when_clauses} END))")
    random_df = codes_df.withColumn(
        "draws", random_normal_array(["field", "code"], 1 + dim, stddev, seed)
    )
    return random_df.selectExpr(
        "field", "code", "draws[0] AS weight", f"slice(draws, 2, {dim}) AS vec"
    )


def _vector_or_zeros(dim: int | str) -> str:
    return f"coalesce(CAST(vec AS ARRAY<DOUBLE>), array_repeat(0D, {dim}))"


def embed_and_assemble(
    rows: DataFrame,
    row_key: str,
    features: Sequence[Feature],
    embeddings: DataFrame,
    by_group: bool = False,
) -> DataFrame:
    """A deep network's input: ``x`` joins the sparse features' vectors and then the dense values.

    ``n_missing`` counts the codes without an embedding. With ``by_group``, ``x`` gives way to ``groups``, a
    struct with each feature group's list of vectors, and ``dense``.
    """
    features = deduplicate_features(features)
    sparse = filter_by_type(features, SparseFeature)
    dense = filter_by_type(features, DenseFeature)
    if not sparse and not dense:
        raise ValueError("a model needs sparse or dense features")
    if filter_by_type(features, ListFeature):
        raise ValueError(
            "pool list features with pool_lists and declare the result as a dense feature"
        )
    require_columns(features, rows.columns)
    dense_sql = binding.dense_values(rows.schema, dense)

    input_df = rows.select(row_key, *(feature.name for feature in features))
    if sparse:
        lookup = FieldValues(
            embeddings,
            "code",
            "vec",
            {feature.name: feature.table for feature in sparse},
        )
        vector_sql = _vector_or_zeros(
            f"{sql.array(str(feature.dim) for feature in sparse)}[slot]"
        )
        embedded_df = lookup.look_up(input_df, row_key, "_found", "NULL").selectExpr(
            "*",
            f"transform(_found, (vec, slot) -> {vector_sql}) AS vectors",
            "size(filter(_found, vec -> vec IS NULL)) AS n_missing",
        )
    else:
        embedded_df = input_df.selectExpr(
            "*", "CAST(array() AS ARRAY<ARRAY<DOUBLE>>) AS vectors", "0 AS n_missing"
        )

    if not by_group:
        return embedded_df.selectExpr(
            sql.name(row_key),
            f"concat(flatten(vectors), {dense_sql}) AS x",
            "n_missing",
        )
    vectors_by_group: dict[str, list[str]] = {}
    for slot, feature in enumerate(sparse):
        vectors_by_group.setdefault(feature.group, []).append(f"vectors[{slot}]")
    groups = ", ".join(
        f"{sql.array(vectors)} AS {sql.name(group)}"
        for group, vectors in vectors_by_group.items()
    )
    return embedded_df.selectExpr(
        sql.name(row_key),
        f"struct({groups}) AS groups",
        f"{dense_sql} AS dense",
        "n_missing",
    )


def build_item_table(item_embeddings: DataFrame) -> LookupTable:
    """Build the lookup table shared by candidates and item lists from ``item_id, vec`` rows."""
    return LookupTable(item_embeddings.selectExpr("item_id AS entry", "vec"), ["entry"])


def embed_history(
    rows: DataFrame,
    row_key: str,
    candidate_col: str,
    history: ListFeature,
    item_table: LookupTable,
) -> DataFrame:
    """Embed the candidate as ``item_vec`` and valid history items as ``hist_vecs``; add ``last_vec`` and ``mask``."""
    require_columns([history], rows.columns)
    ids_df = rows.select(
        row_key,
        F.concat(F.array(candidate_col), arrays.valid_ids(history)).alias("ids"),
    )
    df = item_table.fold(
        ids_df,
        row_key,
        "ids",
        {"vectors": collect_values_by_slot(_vector_or_zeros(history.dim))},
    )
    length = F.size("vectors") - 1
    return df.select(
        row_key,
        F.expr("vectors[0] AS item_vec"),
        F.slice("vectors", 2, history.width).alias("hist_vecs"),
        F.when(length > 0, F.element_at("vectors", -1))
        .otherwise(arrays.zeros(history.dim))
        .alias("last_vec"),
        arrays.length_mask(length, history.width).alias("mask"),
    )


def pool_lists(
    rows: DataFrame,
    row_key: str,
    list_features: Sequence[ListFeature],
    item_table: LookupTable,
    modes: Sequence[str] = POOLING_MODES,
) -> DataFrame:
    """Pool embeddings per input row and list ``feature``, returning the valid count ``n`` and each ``<mode>_vec``."""
    for mode in modes:
        validate_choice("pooling mode", mode, POOLING_MODES)
    require_columns(list_features, rows.columns)
    if len({feature.dim for feature in list_features}) != 1:
        raise ValueError("lists that share a table need one vector size")

    def build_feature_struct(feature: ListFeature):
        length = (
            F.zeroifnull(feature.length_name) if feature.length_name else F.lit(None)
        )
        ids = arrays.pad(F.col(feature.name), feature.width)
        return F.struct(
            F.lit(feature.name).alias("feature"),
            length.cast("long").alias("length"),
            ids.alias("ids"),
        )

    is_valid = "coalesce(slot < length, entry != 0, false)"
    pooling_templates = {
        "sum": f"sum(IF({is_valid}, {{0}}, 0D))",
        "mean": f"sum(IF({is_valid}, {{0}}, 0D)) / (count_if({is_valid}) + {sql.double(MEAN_EPSILON)})",
        "max": f"max({{0}} - IF({is_valid}, 0D, {sql.double(MASK_PENALTY)}))",
    }
    components = [
        f"coalesce(DOUBLE(vec[{i}]), 0D)" for i in range(list_features[0].dim)
    ]
    aggregates = {
        f"{mode}_vec": sql.array(map(pooling_templates[mode].format, components))
        for mode in modes
    }
    lists_df = rows.select(
        row_key, F.inline(F.array(*map(build_feature_struct, list_features)))
    )
    return item_table.fold(
        lists_df, row_key, "ids", {"n": f"INT(count_if({is_valid}))", **aggregates}
    ).drop("length")


def attention_pool(embedded_df: DataFrame, row_key: str, dim: int = 4) -> DataFrame:
    """Pool the output of ``embed_history`` using dot-product attention with the candidate as the query.

    ``raw_vec`` is weighted by the raw scores and ``softmax_vec`` by their softmax, returned as ``weights``.
    """
    history = F.col("hist_vecs")
    scores = F.transform(history, lambda vector: arrays.dot(vector, F.col("item_vec")))
    weighted_df = embedded_df.withColumn("scores", scores).withColumn(
        "weights", arrays.softmax(F.col("scores"))
    )
    return weighted_df.select(
        row_key,
        "weights",
        arrays.weighted_sum(history, F.col("scores"), dim).alias("raw_vec"),
        arrays.weighted_sum(history, F.col("weights"), dim).alias("softmax_vec"),
    )


def kmax_pool(
    rows: DataFrame, row_key: str, history: ListFeature, item_table: LookupTable, k: int
) -> DataFrame:
    """Return the top ``k`` history embedding values as ``top_values`` for each input row and 1-based ``dim``."""
    if not 1 <= k <= history.width:
        raise ValueError(f"k must be from 1 to the list width {history.width}, not {k}")
    ids_df = rows.select(row_key, arrays.valid_ids(history).alias("ids"))
    vectors_sql = (
        f"collect_list({_vector_or_zeros(history.dim)}) FILTER (WHERE slot IS NOT NULL)"
    )
    embedded_df = item_table.fold(ids_df, row_key, "ids", {"vectors": vectors_sql})
    exploded_df = embedded_df.withColumn(
        "dim", F.expr(f"explode(sequence(1, {history.dim}))")
    )
    top_values = arrays.largest(
        arrays.select_dimension(F.col("vectors"), F.col("dim") - 1), k
    )
    return exploded_df.select(row_key, "dim", top_values.alias("top_values"))
