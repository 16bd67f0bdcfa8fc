"""Queries that ingest, preprocess and export the raw log files."""

from pyspark.sql import DataFrame, SparkSession

from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS
from clicktable.functions import sql
from clicktable.jobs import raw_logs
from clicktable.plans.shared_sql import LINES_CTE, ranks
from clicktable.sources import feature_sizes
from clicktable.sources.storage import new_scratch_path
from clicktable.sources.tables import read_table


def _read_impression_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impression_lines", spread_by="line_id")


def ingest_impression_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log files and return each line's validation status, with parsed values for valid lines."""
    version = raw_logs.ingest(
        _read_impression_lines(spark, data_dir), new_scratch_path(spark, "ingested")
    )
    valid_df = version.read("impressions").selectExpr(
        "line_id",
        "file_name",
        "'ok' AS status",
        "label",
        f"{sql.array(DENSE_COLUMNS)} AS counters",
        f"{sql.array(SPARSE_COLUMNS)} AS tokens",
    )
    quarantined_df = version.read("quarantine").selectExpr(
        "line_id", "file_name", "reason AS status"
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


INGEST_IMPRESSION_FILES_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"


def preprocess_feature_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature-sizes file for the training data, then read back each field's size and ID offset."""
    version = raw_logs.build_feature_sizes(
        _read_impression_lines(spark, data_dir),
        new_scratch_path(spark, "feature-sizes"),
    )
    return feature_sizes.feature_size_table(
        spark, version.path(feature_sizes.FILE_NAME)
    )


PREPROCESS_FEATURE_SIZES_SQL = f"""
WITH {LINES_CTE}, {ranks("line_tokens", "file_name = 'train.txt'")},
sizes AS (
    SELECT f, 1 + count(*) FILTER (id > 0) AS size FROM range(1, 27) t(f) LEFT JOIN ranks USING (f) GROUP BY f)
SELECT f::INT AS pos, 'i' || f AS field, 1::BIGINT AS size, NULL::BIGINT AS id_offset FROM range(1, 14) t(f)
UNION ALL
SELECT (13 + f)::INT, 'c' || f, size, (sum(size) OVER (ORDER BY f) - size)::BIGINT FROM sizes"""


def export_encoded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log files as encoded text and return the encoded form of each valid line."""
    return raw_logs.export_encoded(
        _read_impression_lines(spark, data_dir), new_scratch_path(spark, "exported")
    ).read("encoded")


EXPORT_ENCODED_FILES_SQL = f"""
WITH {LINES_CTE}, {ranks("line_tokens", "file_name = 'train.txt'")},
coded AS (
    SELECT line_id, string_agg(coalesce(id, 0)::TEXT, ',' ORDER BY f) AS ids
    FROM line_tokens LEFT JOIN ranks USING (f, token) GROUP BY line_id)
SELECT line_id, file_name,
    concat_ws(',', array_to_string([coalesce(x, 0) FOR x IN counters], ','), ids, label) AS encoded
FROM lines JOIN coded USING (line_id)"""
