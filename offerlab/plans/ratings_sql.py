"""DuckDB reference SQL for the queries in ``ratings``."""

from offerlab.plans.common_sql import (
    COMPACT_ROWS,
    IS_HELD_OUT,
    PURCHASES,
    RATINGS,
    TRANSACTION_COLUMNS,
    WIDE_ROWS,
    ratings_cte,
)

PREFERENCE_RATINGS = f"WITH {RATINGS} SELECT * FROM ratings"

NET_PURCHASE_RATINGS = f"""
WITH {PURCHASES},
once AS (SELECT DISTINCT {TRANSACTION_COLUMNS} FROM purchases WHERE isfinite(amount) AND amount <> 0),
matched AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id, vendor, amount)
              <= count(*) FILTER (amount < 0) OVER (PARTITION BY user_id, item_id, vendor, abs(amount)) AS cancelled
    FROM once
)
SELECT user_id, item_id, count(*) FILTER (NOT cancelled) AS n_net, count(*) FILTER (cancelled) AS n_cancelled,
       n_net / count(*) OVER (PARTITION BY user_id) AS rating
FROM matched WHERE amount > 0 GROUP BY user_id, item_id HAVING n_net > 0
"""

RECENCY_WEIGHTED_RATINGS = f"""
WITH {PURCHASES}
SELECT user_id, item_id, sum(pow(0.5, (DATE '2024-12-31' - txn_date) / 90)) AS weight,
       max(txn_date) AS last_date, weight / count(*) OVER (PARTITION BY user_id) AS rating
FROM purchases WHERE txn_date <= DATE '2024-12-31' GROUP BY user_id, item_id
"""

INFER_MISSING_CATEGORIES = """
WITH clues AS (
    SELECT 'vendor' AS clue, vendor AS text, item_id FROM card_transactions
    UNION ALL SELECT 'category', category, item_id FROM card_transactions
),
pointers AS (
    SELECT clue, text, item_id FROM clues WHERE text <> '' AND item_id IS NOT NULL GROUP BY clue, text, item_id
    WINDOW whole AS (PARTITION BY clue, text)
    QUALIFY sum(count(*)) OVER whole >= 3 AND 10 * count(*) >= 9 * sum(count(*)) OVER whole
)
SELECT t.* REPLACE (if(v.item_id <> c.item_id, NULL, coalesce(v.item_id, c.item_id)) AS item_id),
       CASE WHEN v.item_id = c.item_id THEN 'both' WHEN v.item_id <> c.item_id THEN 'conflict'
            ELSE coalesce(v.clue, c.clue, 'none') END AS evidence
FROM card_transactions t
LEFT JOIN (FROM pointers WHERE clue = 'vendor') v ON v.text = t.vendor
LEFT JOIN (FROM pointers WHERE clue = 'category') c ON c.text = t.category
WHERE t.item_id IS NULL
"""

EXPORT_PREFERENCES = f"WITH {WIDE_ROWS}, {ratings_cte('wide_rows')} SELECT user_id, item_id, rating FROM ratings"

UPSERT_RATINGS_FROM_NEW_FILES = f"""
WITH {PURCHASES}, {WIDE_ROWS}, {COMPACT_ROWS},
everything AS (
    SELECT user_id, item_id FROM purchases
    UNION ALL SELECT user_id, item_id FROM wide_rows
    UNION ALL SELECT user_id, item_id FROM compact_rows
),
earlier AS (WITH {ratings_cte("purchases")} FROM ratings),
merged AS (WITH {ratings_cte("everything")} FROM ratings)
SELECT user_id, item_id, merged.n_purchases, merged.rating,
       CASE WHEN earlier.n_purchases IS NULL THEN 'inserted'
            WHEN earlier.n_purchases <> merged.n_purchases OR earlier.n_items <> merged.n_items THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged LEFT JOIN earlier USING (user_id, item_id)
"""

TRAIN_VALIDATION_SPLIT = f"""
WITH {RATINGS} SELECT user_id, item_id, rating, if({IS_HELD_OUT}, 'validation', 'train') AS subset FROM ratings
"""

TEMPORAL_HOLDOUT_SPLIT = f"""
WITH {PURCHASES},
earlier AS (FROM purchases WHERE txn_date < DATE '2024-10-01'),
{ratings_cte("earlier")},
later AS (SELECT user_id, item_id, count(*) AS n FROM purchases WHERE txn_date >= DATE '2024-10-01' GROUP BY ALL),
pairs AS (
    SELECT user_id, item_id, coalesce(n_purchases, 0) AS n_earlier, coalesce(n, 0) AS n_later,
           rating AS train_rating
    FROM ratings FULL JOIN later USING (user_id, item_id)
)
SELECT *, CASE WHEN n_later = 0 THEN 'none' WHEN n_earlier > 0 THEN 'repeat'
               WHEN user_id NOT IN (SELECT user_id FROM earlier) THEN 'cold_user'
               WHEN item_id NOT IN (SELECT item_id FROM earlier) THEN 'cold_item' ELSE 'new' END AS test_kind
FROM pairs
"""

CANDIDATE_POOL = f"""
WITH {PURCHASES}
SELECT item_id, count(DISTINCT user_id) AS n_buyers, count(*) AS n_purchases,
       row_number() OVER (ORDER BY n_buyers DESC, item_id)::INT AS position
FROM purchases WHERE user_id <> 0 GROUP BY item_id
"""

DENSE_ID_INDEX = f"""
WITH {PURCHASES},
known AS (
    SELECT 'user' AS side, user_id AS id FROM user_factors WHERE model_rank = 8
    UNION SELECT 'item', item_id FROM item_factors WHERE model_rank = 8
),
unknown AS ((SELECT 'user', user_id FROM purchases UNION SELECT 'item', item_id FROM purchases) EXCEPT FROM known)
SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY is_new, id) - 1)::INT AS idx, is_new,
       id BETWEEN -2147483648 AND 2147483647 AS fits_32_bits
FROM (SELECT *, false AS is_new FROM known UNION ALL SELECT *, true FROM unknown)
"""
