"""Shared DuckDB SQL fragments, mostly lists of common table expressions (CTEs).

The SQL favours readability over performance: it cross joins users and items where the Spark code avoids doing so.
"""

from functools import partial

PURCHASES = """
purchases AS (SELECT * FROM card_transactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
"""

REQUESTED = "requested AS (SELECT DISTINCT user_id FROM offer_requests WHERE user_id IS NOT NULL)"

MODEL_RANKS = "model_ranks (model_rank) AS (VALUES (8), (10), (12))"

IS_HELD_OUT = (
    "('0x' || md5('0:' || user_id || ':' || item_id)[:8])::BIGINT % 10000 >= 9500"
)

TRANSACTION_COLUMNS = "user_id, last_name, first_initial, memo, amount, vendor, txn_date, item_id, category"


def dot_product_sql(left: str, right: str) -> str:
    """Return a SQL expression for the double-precision dot product of two lists."""
    return f"list_dot_product({left}::DOUBLE[], {right}::DOUBLE[])"


def ratings_cte(source: str) -> str:
    """Build the ``ratings`` CTE from a relation with one row per purchase."""
    return f"""
ratings AS (
    SELECT user_id, item_id, count(*) AS n_purchases, count(*) OVER (PARTITION BY user_id) AS n_items,
           n_purchases / n_items AS rating
    FROM {source} GROUP BY user_id, item_id
)"""


RATINGS = f"{PURCHASES}, {ratings_cte('purchases')}"

SCORES = f"""
scores AS (
    SELECT model_rank, user_id, item_id, {dot_product_sql("u.features", "i.features")} AS score
    FROM user_factors u JOIN item_factors i USING (model_rank)
)"""

# ``ranked`` ranks the candidate items per model and user; ``top`` holds the serving model's top 10 per user.
RANKED = f"""{SCORES},
pool AS (SELECT DISTINCT item_id FROM card_transactions WHERE user_id <> 0 AND item_id IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_rank, user_id ORDER BY score DESC, item_id)::INT AS position
    FROM scores SEMI JOIN pool USING (item_id)
),
top AS (SELECT user_id, position, item_id, score FROM ranked WHERE model_rank = 8 AND position <= 10)
"""

# ``refreshed`` is the offer store after replacing all requested users' offers with ``new_offers``.
REFRESHED = f"""{RANKED}, {REQUESTED},
new_offers AS (
    SELECT user_id, description AS mcc, score AS rating
    FROM top JOIN requested USING (user_id) JOIN category_catalog USING (item_id)
),
refreshed AS (SELECT * FROM stored_offers ANTI JOIN requested USING (user_id) UNION ALL FROM new_offers)
"""


def _id(position: int) -> str:
    field_expr = f"trim(fields[{position + 1}], ' ')"
    return f"if(regexp_full_match({field_expr}, '[+-]?[0-9]+'), try_cast({field_expr} AS BIGINT), NULL)"


def _parse_decimal_sql(position: int) -> str:
    field_expr = f"trim(fields[{position + 1}], ' ')"
    matches_format = f"regexp_full_match({field_expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"if({matches_format} AND isfinite(try_cast({field_expr} AS DOUBLE)), try_cast({field_expr} AS DOUBLE), NULL)"


def _parse_date_sql(position: int) -> str:
    field_expr = f"split_part(fields[{position + 1}], ' ', 1)"
    matches_format = f"regexp_full_match({field_expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') AND {field_expr} NOT LIKE '%/0000'"
    return f"if({matches_format}, try_strptime({field_expr}, '%m/%d/%Y')::DATE, NULL)"


def _transaction_ctes(
    feed: str, n_fields: int, name: int, item: int, category: int
) -> str:
    """Parse ``<feed>_lines`` into ``<feed>_judged`` (all rows, with any error ``reason``) and ``<feed>_rows`` (valid)."""
    return f"""
{feed}_judged AS (
    SELECT '{feed}' AS feed, * EXCLUDE (fields), {_id(0)} AS user_id, fields[{name + 1}] AS last_name,
           fields[{name + 2}] AS first_initial, fields[{name + 3}] AS memo, {_parse_decimal_sql(name + 3)} AS amount,
           fields[{name + 5}] AS vendor, {_parse_date_sql(name + 5)} AS txn_date, {_id(item)} AS item_id,
           fields[{category + 1}] AS category,
           CASE WHEN trim(raw_line, ' ') = '' THEN 'blank' WHEN len(fields) < {n_fields} THEN 'too_few_fields'
                WHEN user_id IS NULL THEN 'bad_user_id' WHEN item_id IS NULL THEN 'bad_item_id'
                WHEN amount IS NULL THEN 'bad_amount' WHEN txn_date IS NULL THEN 'bad_date' END AS reason
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM {feed}_lines)
),
{feed}_rows AS (SELECT file_id, line_no, {TRANSACTION_COLUMNS} FROM {feed}_judged WHERE reason IS NULL)
"""


wide_feed_ctes = partial(_transaction_ctes, n_fields=13, name=4, item=12, category=11)
compact_feed_ctes = partial(_transaction_ctes, n_fields=9, name=1, item=7, category=8)

WIDE_ROWS = wide_feed_ctes("wide")
COMPACT_ROWS = compact_feed_ctes("compact")

RATING_ROWS = f"""
rating_rows AS (
    SELECT file_id, line_no, {_id(0)} AS user_id, {_id(1)} AS item_id, {_parse_decimal_sql(2)} AS rating
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM rating_lines)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
)"""

CATALOG_ROWS = f"""
catalog_rows AS (
    SELECT line_no, {_id(0)} AS item_id, nullif(fields[2], '') AS description
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM catalog_lines)
    WHERE item_id IS NOT NULL
)"""
