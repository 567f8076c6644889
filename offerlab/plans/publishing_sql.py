"""DuckDB reference SQL for the queries in ``publishing``."""

from offerlab.plans.common_sql import CATALOG_ROWS, RANKED, REFRESHED, REQUESTED

EXPORT_RECOMMENDATIONS = (
    f"WITH {RANKED}, {REQUESTED} SELECT * FROM top JOIN requested USING (user_id)"
)

REFRESH_OFFERS = f"WITH {REFRESHED} SELECT * FROM refreshed"

REFRESH_OFFERS_IN_DATABASE = f"""
WITH {REFRESHED},
users AS (
    SELECT user_id, count(rating) AS n_before FROM requested FULL JOIN stored_offers USING (user_id) GROUP BY ALL
)
SELECT user_id, n_before, count(rating) AS n_after, count(DISTINCT mcc) AS n_texts, max(rating) AS best_rating
FROM users LEFT JOIN refreshed USING (user_id) GROUP BY ALL
"""

RESUME_OFFER_REFRESH = f"""
WITH {REFRESHED},
users AS (
    SELECT min(requested_at)::DATE AS batch_date,
           (SELECT count(*) FROM stored_offers s WHERE s.user_id = r.user_id) AS n_old,
           (SELECT count(*) FROM new_offers n WHERE n.user_id = r.user_id) AS n_new
    FROM offer_requests r WHERE user_id IS NOT NULL GROUP BY user_id
),
batches AS (
    SELECT batch_date, count(*) AS n_users, sum(n_old)::BIGINT AS n_deleted, sum(n_new)::BIGINT AS n_inserted
    FROM users GROUP BY batch_date
)
SELECT batch_date, least(row_number() OVER (ORDER BY batch_date), 2)::INT AS run_no, n_users, n_deleted, n_inserted,
       ((SELECT count(*) FROM stored_offers) + sum(n_inserted - n_deleted) OVER (ORDER BY batch_date))::BIGINT
           AS store_rows
FROM batches
"""

WITHDRAW_REQUESTED_OFFERS = (
    "SELECT * FROM stored_offers ANTI JOIN offer_requests USING (user_id)"
)

BACKFILL_MISSING_OFFERS = f"""
WITH {RANKED}
SELECT user_id, description AS mcc, score AS rating
FROM top ANTI JOIN stored_offers USING (user_id) JOIN category_catalog USING (item_id)
"""

RELABEL_STORED_OFFERS = f"""
WITH {CATALOG_ROWS},
edition AS (FROM catalog_rows QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)),
moves AS (
    SELECT DISTINCT c.description AS was, e.description AS now FROM category_catalog c JOIN edition e USING (item_id)
),
judged AS (
    SELECT *, CASE WHEN NOT EXISTS (FROM category_catalog WHERE description = mcc) THEN 'unmatched'
                   WHEN NOT EXISTS (FROM moves WHERE was = mcc) THEN 'withdrawn'
                   WHEN EXISTS (FROM moves WHERE was = mcc AND now = mcc) THEN 'unchanged'
                   WHEN (SELECT count(*) FROM moves WHERE was = mcc) > 1 THEN 'ambiguous' ELSE 'renamed' END AS action
    FROM stored_offers
)
SELECT user_id, mcc AS old_mcc,
       if(action IN ('renamed', 'withdrawn'), (SELECT max(now) FROM moves WHERE was = mcc), mcc) AS new_mcc,
       rating, action
FROM judged
"""

_LINE_USER_ID = "try_cast(regexp_extract(raw_line, '^ *([+-]?[0-9]+)', 1) AS BIGINT)"
_USER_ID_EXPR_BY_TABLE = dict.fromkeys(
    ("card_transactions", "user_factors", "stored_offers"), "user_id"
)
_USER_ID_EXPR_BY_TABLE |= dict.fromkeys(
    ("wide_lines", "compact_lines", "rating_lines"), _LINE_USER_ID
)

ERASE_CUSTOMERS = f"WITH {REQUESTED}" + "UNION ALL".join(f"""
SELECT '{table}' AS table_name, count(erased) AS n_erased, count(DISTINCT erased) AS n_users_erased,
       count(*) - n_erased AS n_left, count(DISTINCT owner) - n_users_erased AS n_users_left,
       count(*) - count(owner) AS n_ownerless
FROM (SELECT {user_id_expr} AS owner FROM {table}) LEFT JOIN requested AS r (erased) ON owner = erased AND erased <> 0
""" for table, user_id_expr in _USER_ID_EXPR_BY_TABLE.items())
