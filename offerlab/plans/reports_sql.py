"""DuckDB reference SQL for the exact (non-approximate) queries in ``reports``."""

from offerlab.plans.common_sql import (
    COMPACT_ROWS,
    PURCHASES,
    RATINGS,
    TRANSACTION_COLUMNS,
    WIDE_ROWS,
)

CUSTOMER_PURCHASE_PROFILE = f"""
WITH {RATINGS},
tastes AS (
    SELECT user_id, sum(n_purchases)::BIGINT AS n_purchases, count(*) AS n_items,
           count(*) FILTER (n_purchases = 1) AS n_single_items,
           first(item_id ORDER BY rating DESC, item_id) AS top_item_id, max(rating) AS top_rating
    FROM ratings GROUP BY user_id
),
days AS (SELECT user_id, min(txn_date) AS first_date, max(txn_date) AS last_date FROM purchases GROUP BY user_id)
SELECT * FROM tastes JOIN days USING (user_id)
"""

CATEGORY_CO_PURCHASES = f"""
WITH {RATINGS},
buyers AS (SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS n FROM ratings WHERE user_id <> 0)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both / (a.n + b.n - n_both) AS jaccard,
       n_both * (SELECT count(DISTINCT user_id) FROM buyers) / (a.n * b.n) AS lift
FROM buyers a JOIN buyers b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.n, b.n
"""

CATEGORY_MIX_DRIFT = f"""
WITH {PURCHASES},
dated AS (
    SELECT user_id, item_id, date_trunc('month', txn_date)::DATE AS txn_month,
           min(txn_month) OVER (PARTITION BY user_id) AS user_start,
           min(txn_month) OVER (PARTITION BY user_id, item_id) AS pair_start
    FROM purchases WHERE txn_date IS NOT NULL
),
months AS (
    SELECT txn_month, count(*) AS n_rows, count(DISTINCT user_id) FILTER (txn_month = user_start) AS n_new_users,
           count(DISTINCT (user_id, item_id)) FILTER (txn_month = pair_start) AS n_new_pairs
    FROM dated GROUP BY txn_month
),
shares AS (
    SELECT txn_month, item_id, count(user_id) / n_rows AS share
    FROM months JOIN (SELECT DISTINCT item_id FROM dated) ON true LEFT JOIN dated USING (txn_month, item_id)
    GROUP BY txn_month, item_id, n_rows
),
drifts AS (
    SELECT this.txn_month, sum(abs(this.share - previous.share)) / 2 AS drift
    FROM shares this
    JOIN shares previous ON this.item_id = previous.item_id AND this.txn_month = previous.txn_month + INTERVAL 1 MONTH
    GROUP BY this.txn_month
)
SELECT * FROM months LEFT JOIN drifts USING (txn_month)
"""

REQUEST_READINESS = """
WITH users AS (
    SELECT user_id, count(*) AS n_requests,
           (SELECT count(DISTINCT item_id) FROM card_transactions t WHERE t.user_id = r.user_id) AS n_items,
           (SELECT count(*) FROM stored_offers s WHERE s.user_id = r.user_id) AS n_stored_offers,
           EXISTS (FROM user_factors f WHERE f.user_id = r.user_id AND model_rank = 8) AS known
    FROM offer_requests r WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, n_requests, n_items, n_stored_offers,
       CASE WHEN known THEN 'ready' WHEN n_items > 0 THEN 'needs_training' ELSE 'unknown' END AS status,
       NOT known AND n_stored_offers > 0 AS loses_offers
FROM users
"""

CATALOG_INTEGRITY = """
WITH items AS (
    SELECT item_id,
           (SELECT count(*) FROM category_catalog c WHERE c.item_id = i.item_id) AS n_catalog_rows,
           (SELECT count(*) FROM card_transactions t WHERE t.item_id = i.item_id) AS n_transactions,
           (SELECT coalesce(min(description), '') FROM category_catalog c WHERE c.item_id = i.item_id) AS text
    FROM (SELECT item_id FROM card_transactions UNION SELECT item_id FROM category_catalog) i
    WHERE item_id IS NOT NULL
),
wordings AS (
    SELECT item_id, category, count(*) AS n,
           EXISTS (FROM category_catalog c WHERE c.item_id = t.item_id AND description = category) AS listed
    FROM card_transactions t WHERE category IS NOT NULL GROUP BY item_id, category
)
SELECT item_id, n_catalog_rows, n_transactions,
       CASE WHEN n_catalog_rows = 0 THEN 'unlisted' WHEN n_catalog_rows > 1 THEN 'repeated'
            WHEN text = '' THEN 'unnamed' WHEN n_transactions = 0 THEN 'unsold' ELSE 'ok' END AS status,
       coalesce(sum(n) FILTER (NOT listed), 0)::BIGINT AS n_other_wording,
       first(category ORDER BY n DESC, category) AS usual_wording
FROM items LEFT JOIN wordings USING (item_id) GROUP BY item_id, n_catalog_rows, n_transactions, text
"""

STORED_OFFER_AUDIT = """
SELECT user_id, count(*) AS n_rows, count(*) - count(mcc) AS n_unnamed,
       count(mcc) - count(DISTINCT mcc) AS n_repeated, count(mcc) - count(description) AS n_unlisted,
       n_rows <> 10 OR n_unnamed > 0 OR n_repeated > 0 OR n_unlisted > 0 AS suspect
FROM stored_offers LEFT JOIN (SELECT DISTINCT description FROM category_catalog) ON mcc = description
GROUP BY user_id
"""

REPEATED_TRANSACTIONS = f"""
WITH {RATINGS},
originals AS (SELECT {TRANSACTION_COLUMNS}, count(DISTINCT received_at) AS n_times FROM purchases GROUP BY ALL)
SELECT user_id, item_id, n_purchases AS n_rows, count(*) AS n_distinct, count(*) FILTER (n_times > 1) AS n_resent,
       rating, n_distinct / n_items AS rating_without_repeats
FROM originals JOIN ratings USING (user_id, item_id)
GROUP BY user_id, item_id, n_purchases, n_items, rating HAVING n_purchases > n_distinct
"""

RESENT_FEED_LINES = f"""
WITH {WIDE_ROWS}, {COMPACT_ROWS},
numbered AS (
    SELECT feed, file_id, row_number() OVER copies AS copy_no, first(file_id) OVER copies AS first_file_id
    FROM (SELECT 'wide' AS feed, * FROM wide_rows UNION ALL SELECT 'compact', * FROM compact_rows)
    WINDOW copies AS (PARTITION BY feed, {TRANSACTION_COLUMNS} ORDER BY file_id, line_no)
)
SELECT feed, file_id, count(*) AS n_rows, count(*) FILTER (copy_no = 1) AS n_new,
       count(*) FILTER (copy_no > 1 AND file_id = first_file_id) AS n_repeated,
       count(*) FILTER (file_id > first_file_id) AS n_resent
FROM numbered GROUP BY feed, file_id
"""

CARDHOLDER_NAME_CONFLICTS = """
WITH named AS (
    SELECT user_id, lower(trim(last_name, ' ')) AS name, count(*) AS n
    FROM card_transactions WHERE user_id IS NOT NULL AND name <> '' GROUP BY ALL
)
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS n_names, name AS main_name,
       n / sum(n) OVER (PARTITION BY user_id) AS main_share,
       count(*) OVER (PARTITION BY name) - 1 AS n_other_accounts
FROM named QUALIFY n_names > 1 AND row_number() OVER (PARTITION BY user_id ORDER BY n DESC, name) = 1
"""
