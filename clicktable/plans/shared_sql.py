"""SQL fragments shared by the DuckDB queries."""

from collections.abc import Iterable

from clicktable.columns import DENSE_COLUMNS, SPARSE_COLUMNS


def holdout_predicate(template: str, items: Iterable) -> str:
    """Build a SQL list literal by formatting ``template`` with each item."""
    return f"[{', '.join(template.format(item) for item in items)}]"


def is_held_out(key_col: str) -> str:
    return f"md5('2021:' || {key_col}) < '33333333'"


def sigmoid(logit: str) -> str:
    return f"1 / (1 + exp(-({logit})))"


DIMS = range(1, 5)
ZERO_VECTOR = "[0, 0, 0, 0]::DOUBLE[]"
TOKEN_LIST = holdout_predicate("{}", SPARSE_COLUMNS)
COUNTER_LIST = holdout_predicate("{}", DENSE_COLUMNS)

TOKENS_CTE = f"""tokens AS (
    SELECT row_id, unnest(range(1, 27)) AS f, nullif(unnest({TOKEN_LIST}), '') AS token FROM impressions)"""

NUMBERS_CTE = f"""numbers AS (
    SELECT row_id, unnest(range(1, 14)) AS f, unnest({COUNTER_LIST}) AS x FROM impressions)"""

LINES_CTE = r"""pieces AS (
    SELECT *, string_split(raw_line, chr(9)) AS p, (file_name = 'train.txt')::INT AS k FROM impression_lines),
checked AS (
    SELECT *, CASE WHEN len(p) != 39 + k THEN 'field_count'
        WHEN k = 1 AND p[1] NOT IN ('0', '1') THEN 'label'
        WHEN NOT list_bool_and([regexp_full_match(x, '(-?[0-9]{1,9})?') FOR x IN p[k + 1:k + 13]])
            THEN 'counter'
        ELSE 'ok' END AS status
    FROM pieces),
lines AS (
    SELECT line_id, file_name, status,
        CASE WHEN status = 'ok' AND k = 1 THEN try_cast(p[1] AS INT) END AS label,
        CASE WHEN status = 'ok' THEN [try_cast(x AS INT) FOR x IN p[k + 1:k + 13]] END AS counters,
        CASE WHEN status = 'ok' THEN [nullif(x, '') FOR x IN p[k + 14:]] END AS tokens
    FROM checked),
line_tokens AS (
    SELECT line_id, file_name, unnest(range(1, 27)) AS f, unnest(tokens) AS token
    FROM lines WHERE status = 'ok')"""


def ranks(source_table: str, condition: str = "true") -> str:
    """Build a CTE that assigns per-field IDs to frequent tokens in the ``source_table`` rows matching ``condition``."""
    return f"""ranks AS (
    SELECT f, token, count(*) AS n,
        row_number() OVER (PARTITION BY f ORDER BY count(*) DESC, token) * (token != '<unk>')::INT AS id
    FROM {source_table} WHERE token IS NOT NULL AND {condition} GROUP BY f, token HAVING count(*) >= 10)"""


def tensors(model_name: str, *tensor_names: str) -> str:
    """Build a single-row CTE with each requested tensor of a stored model as a list of row vectors."""
    columns = (
        f"list(vec::DOUBLE[] ORDER BY row_no) FILTER (tensor = '{name}') AS {name}"
        for name in tensor_names
    )
    return f"tensors AS (SELECT {', '.join(columns)} FROM layer_weights WHERE model = '{model_name}')"


CODES_CTE = f"""codes AS (
    SELECT row_id, f, 'c' || f AS field, slots.code, e.code IS NULL AS absent,
        coalesce(weight::DOUBLE, 0) AS w, coalesce(vec::DOUBLE[], {ZERO_VECTOR}) AS v,
        coalesce(region_vec::DOUBLE[], {ZERO_VECTOR}) AS r
    FROM (SELECT row_id, unnest(range(1, 27)) AS f, unnest({TOKEN_LIST}) AS code
          FROM encoded_impressions) slots
    LEFT JOIN field_embeddings e ON e.field = 'c' || f AND e.code = slots.code)"""

LIST_ENTRIES_CTE = f"""listed AS (
    SELECT sample_id, item_id, seq_length, 'hist_item' AS feature, unnest(range(1, 21)) AS t,
        unnest(hist_item) AS entry
    FROM sequence_samples
    UNION ALL
    SELECT sample_id, item_id, NULL, 'cart_item', unnest(range(1, 7)), unnest(cart_item) FROM sequence_samples),
entries AS (
    SELECT sample_id, feature, t, coalesce(t <= seq_length, entry != 0) AS counts,
        coalesce(own.weight::DOUBLE, 0) AS w, coalesce(own.vec::DOUBLE[], {ZERO_VECTOR}) AS v,
        coalesce(candidate.vec::DOUBLE[], {ZERO_VECTOR}) AS q
    FROM listed
    LEFT JOIN item_embeddings own ON own.item_id = entry
    LEFT JOIN item_embeddings candidate ON candidate.item_id = listed.item_id)"""

ACTIONS_CTE = """actions AS (
    SELECT DISTINCT event_id, event_ts, kind, user_id, item_id FROM ad_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
views AS (SELECT * FROM actions WHERE kind = 'view'),
clicks AS (SELECT * FROM actions WHERE kind = 'click')"""

OUTCOMES_CTE = """outcomes AS (
    SELECT *, -ln(greatest(1e-7, least(1 - 1e-7, IF(y = 1, p, 1 - p)))) AS surprise,
        ((p > 0.5) = (y = 1))::INT AS hit
    FROM prediction_log WHERE task IN ('ctr', 'ctcvr') AND y IN (0, 1) AND p BETWEEN 0 AND 1)"""


def quality(source_table: str, group_keys: str) -> str:
    """Build a CTE of binary classification metrics for ``source_table``, grouped by ``group_keys``.

    AUC is computed from the rank sum of the positives, using average ranks for ties.
    """
    return f"""quality AS (
    SELECT {group_keys}, count(*) AS n, sum(y)::BIGINT AS positives, avg(y) AS mean_y, avg(p) AS mean_p,
        (sum(y * place) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc,
        avg(surprise) AS logloss, avg(hit) AS accuracy
    FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY p)
              + (count(*) OVER (PARTITION BY {group_keys}, p) - 1) / 2 AS place FROM {source_table})
    GROUP BY {group_keys})"""
