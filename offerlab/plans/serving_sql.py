"""DuckDB SQL equivalents of the queries in ``serving``."""

from offerlab.plans.common_sql import (
    PURCHASES,
    RANKED,
    RATINGS,
    REFRESHED,
    REQUESTED,
    dot_product_sql,
)

SCORE_REQUESTED_CANDIDATES = f"""
WITH {RANKED}, {REQUESTED}
SELECT user_id, item_id, score, position FROM ranked JOIN requested USING (user_id) WHERE model_rank = 8
"""

TOP_OFFERS_ALL_USERS = f"WITH {RANKED} SELECT * FROM top"

TOP_UNSEEN_OFFERS = f"""
WITH {RANKED}, {REQUESTED},
unseen AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY position)::INT AS place, item_id, score
    FROM ranked JOIN requested USING (user_id) ANTI JOIN card_transactions USING (user_id, item_id)
    WHERE model_rank = 8
)
SELECT user_id, place AS position, item_id, description, score
FROM unseen JOIN category_catalog USING (item_id) WHERE place <= 10
"""

COLD_START_OFFERS = f"""
WITH {RANKED}, {REQUESTED}, {PURCHASES},
popular AS (
    SELECT item_id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, item_id)::INT AS position
    FROM purchases WHERE user_id <> 0 GROUP BY item_id
)
SELECT user_id, position, item_id, 'model' AS source, score FROM top JOIN requested USING (user_id)
UNION ALL
SELECT user_id, position, item_id, 'popular', NULL FROM requested JOIN popular ON position <= 10
WHERE user_id NOT IN (SELECT user_id FROM user_factors WHERE model_rank = 8)
"""

EXPLAIN_OFFERS = f"""
WITH {RANKED}, {REQUESTED}, {RATINGS},
offers AS (FROM top JOIN requested USING (user_id)),
vectors AS (FROM item_factors WHERE model_rank = 8),
reasons AS (
    SELECT offers.user_id, position, ratings.item_id AS because_item_id,
           rating * {dot_product_sql("offered.features", "rated.features")} AS support
    FROM offers
    JOIN ratings ON ratings.user_id = offers.user_id AND ratings.item_id <> offers.item_id
    JOIN vectors offered ON offered.item_id = offers.item_id
    JOIN vectors rated ON rated.item_id = ratings.item_id
    QUALIFY row_number() OVER (PARTITION BY offers.user_id, position ORDER BY support DESC, because_item_id) = 1
)
SELECT user_id, position, item_id, rating IS NOT NULL AS already_bought, because_item_id, support
FROM offers LEFT JOIN ratings USING (user_id, item_id) LEFT JOIN reasons USING (user_id, position)
"""

OFFER_REFRESH_PREVIEW = f"""
WITH {REFRESHED},
held AS (SELECT DISTINCT user_id, mcc, 1 AS was FROM stored_offers WHERE mcc IS NOT NULL),
due AS (SELECT DISTINCT user_id, mcc, 1 AS will FROM new_offers WHERE mcc IS NOT NULL)
SELECT user_id, count(was + will) AS n_kept, count(will) - n_kept AS n_added, count(was) - n_kept AS n_dropped
FROM requested LEFT JOIN (FROM held FULL JOIN due USING (user_id, mcc)) USING (user_id) GROUP BY user_id
"""

CO_PURCHASE_OFFERS = f"""
WITH {RATINGS},
rated AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_buyers FROM ratings WHERE user_id <> 0),
affinities AS (
    SELECT a.item_id, b.item_id AS other_id, count(*) / a.n_buyers AS affinity
    FROM rated a JOIN rated b USING (user_id) GROUP BY a.item_id, b.item_id, a.n_buyers
),
scored AS (
    SELECT user_id, other_id AS item_id, sum(rating * affinity) AS score
    FROM rated JOIN affinities USING (item_id) GROUP BY user_id, other_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS position,
       item_id, score
FROM scored ANTI JOIN rated USING (user_id, item_id) QUALIFY position <= 10
"""

CATEGORY_AUDIENCES = f"""
WITH {RANKED}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS position, user_id,
       score, count(*) OVER (PARTITION BY item_id) AS n_prospects
FROM scores SEMI JOIN pool USING (item_id) ANTI JOIN card_transactions USING (user_id, item_id)
WHERE model_rank = 8 AND user_id <> 0 QUALIFY position <= 100
"""

SIMILAR_CATEGORIES = f"""
WITH vectors AS (
    SELECT item_id, features, sqrt({dot_product_sql("features", "features")}) AS norm
    FROM item_factors WHERE model_rank = 8 AND norm > 0
),
cosines AS (
    SELECT a.item_id, b.item_id AS similar_item_id,
           {dot_product_sql("a.features", "b.features")} / (a.norm * b.norm) AS similarity
    FROM vectors a JOIN vectors b ON a.item_id <> b.item_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id)::INT AS position,
       similar_item_id, similarity
FROM cosines QUALIFY position <= 10
"""
