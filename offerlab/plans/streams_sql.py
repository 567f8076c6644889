"""DuckDB SQL equivalents of the queries in ``streams``, giving the final result after each stream ends."""

from offerlab.plans.common_sql import (
    COMPACT_ROWS,
    RATINGS,
    REFRESHED,
    TRANSACTION_COLUMNS,
    WIDE_ROWS,
)

STREAM_INGEST_FILES = f"""
WITH {WIDE_ROWS}
SELECT file_id, count(user_id) AS n_loaded, count(*) - n_loaded AS n_quarantined,
       count(DISTINCT user_id) AS n_users, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM wide_lines LEFT JOIN wide_rows USING (file_id, line_no) GROUP BY file_id
"""

STREAM_PREFERENCE_RATINGS = (
    f"WITH {RATINGS} SELECT user_id, item_id, n_purchases, rating FROM ratings"
)

STREAM_WEEKLY_CATEGORY_COUNTS = f"""
WITH originals AS (
    SELECT {TRANSACTION_COLUMNS}, count(*) AS n_copies, min(received_at)::DATE AS first_received
    FROM card_transactions WHERE item_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
)
SELECT item_id, date_trunc('week', txn_date)::DATE AS week_start, sum(n_copies)::BIGINT AS n_rows,
       count(*) AS n_transactions, count(*) FILTER (first_received - txn_date > 7) AS n_late
FROM originals GROUP BY item_id, week_start
"""

STREAM_FIRST_PURCHASES = f"""
WITH {WIDE_ROWS}
SELECT user_id, item_id, file_id, line_no, txn_date, vendor,
       NOT EXISTS (FROM card_transactions t WHERE t.user_id = wide_rows.user_id) AS new_user
FROM wide_rows ANTI JOIN card_transactions USING (user_id, item_id)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY txn_date, file_id, line_no) = 1
"""

STREAM_OFFER_REQUESTS = f"""
WITH {REFRESHED}
SELECT * FROM refreshed
LEFT JOIN (SELECT user_id, max(requested_at) AS requested_at FROM offer_requests GROUP BY user_id) USING (user_id)
"""

STREAM_RETIRE_BOUGHT_OFFERS = f"""
WITH {COMPACT_ROWS},
bought AS (
    SELECT user_id, description AS mcc FROM compact_rows JOIN category_catalog USING (item_id) WHERE amount > 0
)
SELECT * FROM stored_offers ANTI JOIN bought USING (user_id, mcc)
"""
