"""Generate an edge-case copy of the test tables. All injected values are synthetic."""

import duckdb

from clicktable.sources.tables import SCHEMAS, table_path

_DUPLICATE_ROWS_TEMPLATE = "UNION ALL SELECT one.* FROM (SELECT * FROM changed WHERE {} ORDER BY 1 LIMIT 1) one, range(300)"

_EDGE_CASE_QUERIES = {
    "impressions": """SELECT * REPLACE (
        3 * row_id + 5000000000 AS row_id,
        7 AS i1,
        NULL::INT AS i3,
        CASE row_id % 50 WHEN 0 THEN 2147483647 WHEN 1 THEN -2147483647 ELSE i4 END AS i4,
        IF(row_id % 3 = 0, '<unk>', c1) AS c1,
        ['a', 'a,b', 'a_b', 'A', ' a', '', NULL, '-1'][1 + row_id % 8] AS c2,
        ['b,c', 'c', 'b_c', chr(65535), chr(128512), 'é', 'e' || chr(769)][1 + row_id % 7] AS c3,
        NULL::TEXT AS c6,
        IF(row_id % 200 = 0, '<unk>', row_id::TEXT) AS c7) FROM source""",
    "impression_lines": r"""SELECT * REPLACE (CASE line_id % 20
        WHEN 0 THEN raw_line || chr(9)
        WHEN 1 THEN ' ' || raw_line
        WHEN 2 THEN regexp_replace(raw_line, '\t[^\t]*', chr(9) || '1234567890')
        WHEN 3 THEN regexp_replace(raw_line, '\t[^\t]*', chr(9) || '-007')
        WHEN 4 THEN regexp_replace(raw_line, '\t[^\t]*', chr(9) || '-0')
        WHEN 5 THEN regexp_replace(raw_line, '\t[^\t]*', chr(9) || '٣')
        WHEN 6 THEN regexp_replace(raw_line, '\t[^\t]*', chr(9) || '-')
        WHEN 7 THEN ''
        WHEN 8 THEN raw_line[2:]
        ELSE regexp_replace(raw_line, '[^\t]*$', IF(line_id % 2 = 0, '<unk>', '"open')) END AS raw_line)
        FROM source""",
    "encoded_impressions": """SELECT * REPLACE (
        0.5::DOUBLE AS i1,
        IF(row_id % 3 = 0, 1, c3) AS c3,
        IF(row_id % 3 = 1, 9000000000, c4) AS c4,
        IF(row_id % 9 = 0, -1, c5) AS c5) FROM source""",
    "sequence_samples": """SELECT * REPLACE (
        CASE sample_id % 3 WHEN 0 THEN min(user_id) OVER () WHEN 1 THEN -user_id ELSE user_id END AS user_id,
        IF(sample_id % 7 = 0, 0, item_id) AS item_id,
        CASE sample_id % 8 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN 2147483647 ELSE seq_length END AS seq_length,
        [IF(item % 5 = 0, 0, item) FOR item IN hist_item] AS hist_item,
        [IF(sample_id % 4 = 0, item_id, item) FOR item IN cart_item] AS cart_item) FROM source""",
    "ad_events": f"""WITH changed AS (SELECT * REPLACE (
        IF(event_id % 5 > 0, 7, user_id) AS user_id,
        IF(event_id % 2 = 0, to_timestamp(floor(epoch(event_ts) / 86400) * 86400), event_ts) AS event_ts,
        IF(event_id % 11 = 0, 0, item_id) AS item_id) FROM source)
        SELECT * FROM changed {_DUPLICATE_ROWS_TEMPLATE.format("kind = 'click'")}""",
    "prediction_log": f"""WITH changed AS (SELECT * REPLACE (
        IF(prediction_id % 2 = 0, 7, user_id) AS user_id,
        CASE prediction_id % 12 WHEN 0 THEN 'inf'::DOUBLE WHEN 1 THEN 0.5 WHEN 2 THEN 0 WHEN 3 THEN 1
            ELSE round(p, 1) END AS p,
        IF(prediction_id % 24 = 0, 'CTR', task) AS task,
        IF(prediction_id % 5 = 0, '(all)', placement) AS placement) FROM source)
        SELECT * FROM changed {_DUPLICATE_ROWS_TEMPLATE.format("task = 'ctr' AND y = 0 AND p < 1")}""",
    "stream_messages": """SELECT * REPLACE (
        IF(message_id % 15 > 0, 3, partition_no) AS partition_no,
        to_timestamp(floor(epoch(received_ts) / 300) * 300) AS received_ts) FROM source""",
}


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE OR REPLACE VIEW source AS FROM '{table_path(source_dir, name)}'"
            )
            conn.execute(
                f"COPY ({_EDGE_CASE_QUERIES.get(name, 'FROM source')}) TO '{table_path(target_dir, name)}'"
            )
