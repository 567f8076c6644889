"""DuckDB reference SQL for the queries in ``evaluation``."""

from offerlab.plans.common_sql import (
    COMPACT_ROWS,
    IS_HELD_OUT,
    MODEL_RANKS,
    RANKED,
    RATINGS,
    SCORES,
    WIDE_ROWS,
    dot_product_sql,
)

_HELD_OUT = f"{RATINGS}, held_out AS (FROM ratings WHERE {IS_HELD_OUT})"

RATING_RESIDUALS = f"""
WITH {RATINGS}, {SCORES}
SELECT user_id, item_id, rating, score, (score - rating) ** 2 AS squared_error
FROM ratings JOIN scores USING (user_id, item_id) WHERE model_rank = 8
"""

SELECT_STORED_RANK = f"""
WITH {_HELD_OUT}, {SCORES}, {MODEL_RANKS}
SELECT model_rank, (SELECT count(*) FROM held_out) AS n_held_out, count(score) AS n_scored,
       avg((score - rating) ** 2) AS mse, row_number() OVER (ORDER BY mse NULLS LAST, model_rank) = 1 AS chosen
FROM model_ranks LEFT JOIN (FROM held_out JOIN scores USING (user_id, item_id)) USING (model_rank)
GROUP BY model_rank
"""

BASELINE_VALIDATION_ERRORS = f"""
WITH {_HELD_OUT}, {SCORES},
train AS (FROM ratings ANTI JOIN held_out USING (user_id, item_id)),
predictions AS (
    SELECT rating, score AS model, 0::DOUBLE AS zero, (SELECT coalesce(avg(rating), 0) FROM train) AS global_mean,
           (SELECT avg(rating) FROM train WHERE train.user_id = held_out.user_id) AS user_mean,
           (SELECT avg(rating) FROM train WHERE train.item_id = held_out.item_id) AS item_mean
    FROM held_out JOIN scores USING (user_id, item_id) WHERE model_rank = 8
),
errors AS (
    SELECT predictor,
           coalesce([model, zero, global_mean, user_mean, item_mean][place], global_mean) - rating AS miss
    FROM (VALUES (1, 'model'), (2, 'zero'), (3, 'global_mean'), (4, 'user_mean'), (5, 'item_mean'))
         AS predictors (place, predictor)
    LEFT JOIN predictions ON true
)
SELECT predictor, count(miss) AS n_pairs, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM errors GROUP BY predictor
"""

RANKING_QUALITY = f"""
WITH {RANKED}, {WIDE_ROWS}, {MODEL_RANKS},
relevant AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id) AS ideal_position
    FROM (SELECT DISTINCT user_id, item_id FROM wide_rows)
),
users AS (
    SELECT model_rank, user_id, count(*) AS n_relevant, count(position) AS n_hits,
           coalesce(sum(1 / log2(position + 1)), 0) AS gain,
           sum(1 / log2(ideal_position + 1)) FILTER (ideal_position <= 10) AS ideal_gain
    FROM relevant JOIN user_factors USING (user_id)
    LEFT JOIN (FROM ranked WHERE position <= 10) USING (model_rank, user_id, item_id)
    GROUP BY model_rank, user_id
)
SELECT model_rank, count(user_id) AS n_users, avg((n_hits > 0)::INT) AS hit_rate,
       avg(n_hits / 10) AS precision_at_10, avg(n_hits / n_relevant) AS recall_at_10,
       avg(gain / ideal_gain) AS ndcg_at_10
FROM model_ranks LEFT JOIN users USING (model_rank) GROUP BY model_rank
"""

SCORE_CALIBRATION = f"""
WITH {RANKED}, {WIDE_ROWS},
judged AS (
    SELECT score, least(greatest(floor(score * 10) + 1, 1), 10)::INT AS band,
           EXISTS (FROM card_transactions WHERE user_id = top.user_id AND item_id = top.item_id) AS already_bought,
           EXISTS (FROM wide_rows WHERE user_id = top.user_id AND item_id = top.item_id) AS bought
    FROM top SEMI JOIN wide_rows USING (user_id)
)
SELECT already_bought, band, count(*) AS n_offers, avg(score) AS mean_score, count(*) FILTER (bought) AS n_bought,
       avg(bought::INT) AS buy_rate
FROM judged GROUP BY already_bought, band
"""

EXPECTED_PERCENTILE_RANK = f"""
WITH {_HELD_OUT}, {SCORES}, {MODEL_RANKS},
placed AS (
    SELECT *, rank() OVER (PARTITION BY model_rank, user_id ORDER BY score DESC) - 1 AS n_above,
           count(*) OVER (PARTITION BY model_rank, user_id, score) - 1 AS n_tied,
           count(*) OVER (PARTITION BY model_rank, user_id) - 1 AS n_others
    FROM scores
),
pairs AS (
    SELECT model_rank, rating, if(n_others = 0, 0, (n_above + n_tied / 2) / n_others) AS share
    FROM held_out JOIN placed USING (user_id, item_id)
)
SELECT model_rank, count(share) AS n_pairs, avg(share) AS mean_percentile,
       sum(rating * share) / sum(rating) AS weighted_percentile
FROM model_ranks LEFT JOIN pairs USING (model_rank) GROUP BY model_rank
"""

STORED_MODEL_LOSS = f"""
WITH {RATINGS}, {MODEL_RANKS},
pairs AS (
    SELECT model_rank, rating, {dot_product_sql("u.features", "i.features")} AS score,
           {dot_product_sql("u.features", "u.features")} + {dot_product_sql("i.features", "i.features")} AS lengths
    FROM user_factors u JOIN item_factors i USING (model_rank) LEFT JOIN ratings USING (user_id, item_id)
)
SELECT model_rank, count(rating) AS n_rated, coalesce(sum((1 + rating) * (1 - score) ** 2), 0) AS rated_loss,
       coalesce(sum(score ** 2) FILTER (rating IS NULL), 0) AS unrated_loss,
       coalesce(0.01 * sum(lengths) FILTER (rating IS NOT NULL), 0) AS penalty,
       rated_loss + unrated_loss + penalty AS loss
FROM model_ranks LEFT JOIN pairs USING (model_rank) GROUP BY model_rank
"""

OFFER_EXPOSURE = f"""
WITH {RANKED}, {RATINGS},
counts AS (
    SELECT item_id, (SELECT count(*) FROM ratings r WHERE r.item_id = pool.item_id) AS n_buyers,
           count(position) AS n_offered, count(*) FILTER (position = 1) AS n_first, count(rating) AS n_to_buyers
    FROM pool LEFT JOIN (FROM top LEFT JOIN ratings USING (user_id, item_id)) USING (item_id)
    GROUP BY pool.item_id
)
SELECT *, coalesce(n_offered / nullif(sum(n_offered) OVER (), 0), 0) AS offer_share FROM counts
"""

MODEL_AGREEMENT = f"""
WITH {RANKED},
lists AS (
    SELECT model_rank, user_id, list(item_id ORDER BY position) AS items
    FROM ranked WHERE position <= 10 GROUP BY model_rank, user_id
)
SELECT a.model_rank AS rank_a, b.model_rank AS rank_b, len(list_intersect(a.items, b.items))::INT AS n_common,
       count(*) AS n_users, count(*) FILTER (a.items[1] = b.items[1]) AS n_same_first
FROM lists a JOIN lists b ON a.user_id = b.user_id AND a.model_rank < b.model_rank GROUP BY ALL
"""

OFFER_TAKE_UP = f"""
WITH {WIDE_ROWS}, {COMPACT_ROWS},
paid AS (FROM (FROM wide_rows UNION ALL FROM compact_rows) JOIN category_catalog USING (item_id) WHERE amount > 0),
earlier AS (FROM card_transactions JOIN category_catalog USING (item_id)),
holders AS (
    SELECT mcc, EXISTS (FROM paid WHERE user_id = held.user_id AND description = mcc) AS took,
           EXISTS (FROM earlier WHERE user_id = held.user_id AND description = mcc) AS knew
    FROM (SELECT DISTINCT user_id, mcc FROM stored_offers WHERE mcc IS NOT NULL) held
)
SELECT mcc, count(*) AS n_offered, count(*) FILTER (took) AS n_took_up,
       count(*) FILTER (took AND NOT knew) AS n_first_time, n_took_up / n_offered AS take_up_rate
FROM holders GROUP BY mcc
"""
