"""DuckDB reference SQL for the queries in ``campaigns``."""

from offerlab.plans.common_sql import PURCHASES, RANKED, REQUESTED

FEATURED_VENDORS = f"""
WITH {RANKED}, {REQUESTED}, {PURCHASES},
own AS (
    SELECT user_id, item_id, vendor FROM purchases WHERE vendor <> '' GROUP BY user_id, item_id, vendor
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY count(*) DESC, vendor) = 1
),
popular AS (
    SELECT item_id, vendor FROM purchases WHERE vendor <> '' AND user_id <> 0 GROUP BY item_id, vendor
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(DISTINCT user_id) DESC, vendor) = 1
)
SELECT user_id, position, item_id, coalesce(own.vendor, popular.vendor) AS vendor, own.vendor IS NOT NULL AS is_own
FROM top JOIN requested USING (user_id) LEFT JOIN own USING (user_id, item_id) LEFT JOIN popular USING (item_id)
"""

WIN_BACK_OFFERS = f"""
WITH {PURCHASES},
days AS (
    SELECT DISTINCT user_id, item_id, DATE '2024-12-31' - txn_date AS age
    FROM purchases WHERE user_id <> 0 AND age BETWEEN 0 AND 365
),
gaps AS (SELECT *, age - lag(age) OVER (PARTITION BY user_id, item_id ORDER BY age) AS gap FROM days)
SELECT user_id, item_id, count(*) AS n_days, avg(gap) AS usual_gap_days, min(age)::INT AS silent_days
FROM gaps WHERE user_id IN (SELECT user_id FROM days WHERE age <= 30) GROUP BY user_id, item_id
HAVING n_days >= 4 AND silent_days > 30 AND silent_days * count(gap) > 3 * sum(gap)
"""
