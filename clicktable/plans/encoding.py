"""Queries that profile and encode the click log's sparse and dense features."""

from pyspark.sql import DataFrame, SparkSession

from clicktable.columns import DENSE_CAPS, DENSE_COLUMNS, SPARSE_COLUMNS
from clicktable.functions import sql
from clicktable.jobs import preparation
from clicktable.operators import counters, vocabulary
from clicktable.operators.splits import split_by_hash
from clicktable.plans.shared_sql import NUMBERS_CTE, TOKENS_CTE, is_held_out, ranks
from clicktable.sources.storage import materialize, new_scratch_path
from clicktable.sources.tables import read_table


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions", spread_by="row_id")


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the log for training and return each row with its split, scaled dense features and token codes."""
    prepared = preparation.prepare(
        _read_impressions(spark, data_dir), new_scratch_path(spark, "prepared")
    )
    array_exprs = [
        f"{sql.array(DENSE_COLUMNS)} AS dense",
        f"{sql.array(SPARSE_COLUMNS)} AS codes",
    ]
    train_df, test_df = (
        prepared.read(split).selectExpr(
            "row_id", f"'{split}' AS split", "label", *array_exprs
        )
        for split in ("train", "test")
    )
    return train_df.union(test_df)


PREPARE_TRAINING_TABLE_SQL = f"""
WITH {TOKENS_CTE}, {NUMBERS_CTE},
coded AS (
    SELECT row_id, f, dense_rank() OVER (PARTITION BY f ORDER BY coalesce(token, '-1')) - 1 AS code FROM tokens),
scaled AS (
    SELECT row_id, f, coalesce((z - min(z) OVER w) / nullif(max(z) OVER w - min(z) OVER w, 0), 0) AS value
    FROM (SELECT *, coalesce(x, 0)::DOUBLE AS z FROM numbers) WINDOW w AS (PARTITION BY f))
SELECT row_id, IF({is_held_out("row_id")}, 'test', 'train') AS split, label, dense, codes
FROM impressions
JOIN (SELECT row_id, list(value ORDER BY f) AS dense FROM scaled GROUP BY row_id) USING (row_id)
JOIN (SELECT row_id, list(code ORDER BY f) AS codes FROM coded GROUP BY row_id) USING (row_id)"""


def frequency_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's frequent tokens with their counts and IDs, plus its unknown-token entry."""
    output_dir = new_scratch_path(spark, "vocabulary")
    return preparation.build_vocabulary(
        _read_impressions(spark, data_dir), output_dir
    ).read("vocabulary")


FREQUENCY_VOCABULARY_SQL = f"""
WITH {TOKENS_CTE}, {ranks("tokens")}
SELECT 'c' || f AS field, token, n, id FROM ranks WHERE id > 0
UNION ALL
SELECT 'c' || f, '<unk>', count(*) FILTER (token = '<unk>'), 0
FROM range(1, 27) t(f) LEFT JOIN tokens USING (f) GROUP BY f"""


def sorted_token_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary that maps the training table's codes back to tokens."""
    filled_df = vocabulary.fill_missing_tokens(
        _read_impressions(spark, data_dir), SPARSE_COLUMNS
    )
    return vocabulary.build_sorted_vocabulary(filled_df, SPARSE_COLUMNS)


SORTED_TOKEN_CODES_SQL = f"""
WITH {TOKENS_CTE}
SELECT *, row_number() OVER (PARTITION BY field ORDER BY token) - 1 AS id
FROM (SELECT 'c' || f AS field, coalesce(token, '-1') AS token, count(*) AS n FROM tokens GROUP BY 1, 2)"""


def field_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's missing count, cardinality and suggested embedding dimension."""
    return vocabulary.compute_cardinalities(
        _read_impressions(spark, data_dir), SPARSE_COLUMNS
    )


FIELD_CARDINALITIES_SQL = f"""
WITH {TOKENS_CTE}
SELECT 'c' || f AS field, count(row_id) - count(token) AS n_missing,
    count(DISTINCT coalesce(token, '-1')) FILTER (row_id IS NOT NULL) AS cardinality,
    (6 * floor(sqrt(sqrt(cardinality))))::INT AS auto_dim
FROM range(1, 27) t(f) LEFT JOIN tokens USING (f) GROUP BY f"""


def field_cardinalities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality with a fixed-size sketch."""
    return vocabulary.estimate_cardinalities(
        _read_impressions(spark, data_dir), SPARSE_COLUMNS
    )


def dense_ranges_and_clip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dense feature's range and exact 95th percentile."""
    return counters.clip_points(
        read_table(spark, data_dir, "impressions"), DENSE_COLUMNS
    )


DENSE_RANGES_AND_CLIP_POINTS_SQL = f"""
WITH {NUMBERS_CTE}
SELECT 'i' || f AS field, count(x) AS n, min(x) AS min_value, max(x) AS max_value,
    quantile_cont(x::DOUBLE, 0.95) AS clip_point
FROM range(1, 14) t(f) LEFT JOIN numbers USING (f) GROUP BY f"""


def dense_clip_points_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dense feature's 95th percentile in a single scan, with a small rank error."""
    return counters.estimated_clip_points(
        _read_impressions(spark, data_dir), DENSE_COLUMNS
    )


def clip_dense_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill and clip each row's dense features, and count the clipped values."""
    filled_df = counters.fill_counters(
        read_table(spark, data_dir, "impressions"), DENSE_COLUMNS
    )
    clipped_df = counters.clip(filled_df, dict(zip(DENSE_COLUMNS, DENSE_CAPS)))
    return clipped_df.selectExpr(
        "row_id", f"{sql.array(DENSE_COLUMNS)} AS dense", "n_clipped"
    )


CLIP_DENSE_VALUES_SQL = f"""
WITH {NUMBERS_CTE}
SELECT row_id, list(least(coalesce(x, 0), cap)::DOUBLE ORDER BY f) AS dense,
    (count(*) FILTER (x > cap))::INT AS n_clipped
FROM (SELECT *, {list(DENSE_CAPS)}[f] AS cap FROM numbers) GROUP BY row_id"""


def index_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row as index and value arrays, plus global IDs in a one-hot space shared by all fields."""
    impressions_df = _read_impressions(spark, data_dir)
    vocab_df = materialize(
        vocabulary.build_frequency_vocabulary(impressions_df, SPARSE_COLUMNS)
    )
    encoded_df = vocabulary.TokenEncoder(vocab_df, SPARSE_COLUMNS).encode(
        impressions_df.drop("label"), "row_id"
    )
    return vocabulary.build_index_value_pairs(
        encoded_df,
        DENSE_COLUMNS,
        vocabulary.compute_id_range_sizes(vocab_df, SPARSE_COLUMNS),
    )


INDEX_VALUE_PAIRS_SQL = f"""
WITH {TOKENS_CTE}, {NUMBERS_CTE}, {ranks("tokens")},
offsets AS (SELECT f, f - 1 + (SELECT count(*) FROM ranks WHERE ranks.f < t.f) AS start FROM range(1, 27) t(f)),
entries AS (
    SELECT row_id, f - 13 AS f, 0 AS id, coalesce(x, 0) AS value, NULL AS global_id FROM numbers
    UNION ALL
    SELECT row_id, f, coalesce(id, 0), 1, start + coalesce(id, 0)
    FROM tokens JOIN offsets USING (f) LEFT JOIN ranks USING (f, token))
SELECT row_id, list(id ORDER BY f) AS idx, list(value::DOUBLE ORDER BY f) AS val,
    list(global_id ORDER BY f) FILTER (f > 0) AS global_ids
FROM entries GROUP BY row_id"""


def crossed_feature_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's IDs for frequent token pairs in the ten pairwise feature crosses of c1..c5."""
    output_dir = new_scratch_path(spark, "crossed")
    return preparation.cross_and_encode(
        _read_impressions(spark, data_dir), SPARSE_COLUMNS[:5], output_dir
    )


CROSSED_FEATURE_IDS_SQL = f"""
WITH {TOKENS_CTE},
pairs AS (
    SELECT row_id, 10 * a.f + b.f AS pair, a.token AS one, b.token AS two
    FROM tokens a JOIN tokens b USING (row_id) WHERE a.f < b.f AND b.f <= 5 AND a.f <= 5),
ranks AS (
    SELECT pair, one, two, row_number() OVER (PARTITION BY pair ORDER BY count(*) DESC, one, two) AS id
    FROM pairs WHERE one IS NOT NULL AND two IS NOT NULL GROUP BY pair, one, two HAVING count(*) >= 10)
SELECT row_id, list(coalesce(id, 0) ORDER BY pair) AS cross_ids
FROM pairs LEFT JOIN ranks USING (pair, one, two) GROUP BY row_id"""


def encode_holdout_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the holdout set with the vocabularies and scaling ranges saved from the training set."""
    train_df, test_df = split_by_hash(_read_impressions(spark, data_dir), "row_id")
    encoded_df = preparation.apply_encoders(
        test_df, preparation.fit_encoders(train_df, new_scratch_path(spark, "encoders"))
    )
    features_df = encoded_df.selectExpr(
        "row_id",
        f"{sql.array(DENSE_COLUMNS)} AS dense",
        f"{sql.array(SPARSE_COLUMNS)} AS ids",
    )
    return features_df.withColumn("n_unknown", vocabulary.count_unknown_ids("ids"))


ENCODE_HOLDOUT_FROM_TRAIN_SQL = f"""
WITH {TOKENS_CTE}, {NUMBERS_CTE}, {ranks("tokens", f"NOT {is_held_out('row_id')}")},
extent AS (
    SELECT f, min(coalesce(x, 0))::DOUBLE AS low, max(coalesce(x, 0)) AS high
    FROM numbers WHERE NOT {is_held_out("row_id")} GROUP BY f),
scaled AS (
    SELECT row_id, list(coalesce((coalesce(x, 0) - low) / nullif(high - low, 0), 0) ORDER BY f) AS dense
    FROM numbers LEFT JOIN extent USING (f) GROUP BY row_id),
coded AS (
    SELECT row_id, list(coalesce(id, 0) ORDER BY f) AS ids, (26 - count(*) FILTER (id > 0))::INT AS n_unknown
    FROM tokens LEFT JOIN ranks USING (f, token) GROUP BY row_id)
SELECT * FROM scaled JOIN coded USING (row_id) WHERE {is_held_out("row_id")}"""
