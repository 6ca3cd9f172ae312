"""DuckDB SQL equivalents of the ``recommendations`` jobs that don't depend on a fitted model."""

from ratingflow.plans.collaborative_sql import neighbors, predictions_sql
from ratingflow.plans.loading_sql import BUSINESS_CATEGORIES, TRAIN, VALIDATION
from ratingflow.plans.similarities_sql import BUSINESS_SIMILARITIES, SIMILAR_BUSINESSES

SCORED_CANDIDATES = f"""
    WITH kept AS MATERIALIZED ({BUSINESS_SIMILARITIES}),
    candidates AS MATERIALIZED (
        SELECT user_id, similar_id AS business_id FROM ({TRAIN}) JOIN ({SIMILAR_BUSINESSES}) USING (business_id)
        WHERE rating >= 4
        EXCEPT SELECT user_id, business_id FROM ({TRAIN}))
    SELECT user_id, business_id, cf_pred, sum(similarity) AS support
    FROM ({predictions_sql("FROM candidates", pairs="FROM kept")})
    JOIN ({neighbors("FROM candidates", pairs="FROM kept")}) USING (user_id, business_id) GROUP BY ALL"""

_RANKING_ORDER = "round(cf_pred, 9) DESC, round(support, 9) DESC"

CF_RECOMMENDATIONS = f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY {_RANKING_ORDER}, business_id)::INTEGER AS rank,
           business_id, cf_pred, support
    FROM ({SCORED_CANDIDATES}) QUALIFY rank <= 10"""

TOP_PROSPECTS = f"""
    SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY {_RANKING_ORDER}, user_id)::INTEGER AS rank,
           user_id, cf_pred, support, count(*) OVER (PARTITION BY business_id) AS n_prospects
    FROM ({SCORED_CANDIDATES}) QUALIFY rank <= 100"""

CATEGORY_TOP_BUSINESSES = f"""
    SELECT category, row_number() OVER (
               PARTITION BY category ORDER BY round(avg(rating), 9) DESC, count(*) DESC, business_id)::INTEGER AS rank,
           business_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM ({TRAIN}) JOIN ({BUSINESS_CATEGORIES}) USING (business_id) WHERE is_open = 1
    GROUP BY category, business_id HAVING count(*) >= 40 QUALIFY rank <= 10"""

RANKING_QUALITY = f"""
    WITH relevant AS (
        SELECT user_id, business_id FROM ({VALIDATION}) WHERE rating >= 4
        EXCEPT SELECT user_id, business_id FROM ({TRAIN})),
    measured AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY 1),
    popular AS (
        SELECT user_id, business_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, business_id) AS rank
        FROM (FROM measured, (SELECT business_id, count(*) AS n FROM ({TRAIN}) GROUP BY 1))
        ANTI JOIN ({TRAIN}) USING (user_id, business_id) QUALIFY rank <= 10),
    hits AS (
        SELECT method, user_id, count(*) AS n_hits, sum(1 / log2(rank + 1)) AS gain
        FROM (SELECT 'cf' AS method, user_id, business_id, rank FROM ({CF_RECOMMENDATIONS})
              UNION ALL SELECT 'popular', * FROM popular)
        JOIN relevant USING (user_id, business_id) GROUP BY ALL),
    ideal AS (SELECT n, sum(1 / log2(n + 1)) OVER (ORDER BY n) AS best_gain FROM range(1, 11) t(n))
    SELECT method, count(user_id) AS n_users,
           avg(coalesce(n_hits, 0) / 10) FILTER (user_id NOT NULL) AS precision_at_10,
           avg(coalesce(n_hits, 0) / n_relevant) AS recall_at_10,
           avg(coalesce(gain, 0) / best_gain) FILTER (user_id NOT NULL) AS ndcg_at_10
    FROM (VALUES ('cf'), ('popular')) m(method) LEFT JOIN measured ON true LEFT JOIN hits USING (method, user_id)
    LEFT JOIN ideal ON n = least(n_relevant, 10) GROUP BY method"""

RECOMMENDATION_EXPOSURE = f"""
    WITH lists AS MATERIALIZED ({CF_RECOMMENDATIONS}),
    exposures AS (
        SELECT count(rank) AS x, row_number() OVER (ORDER BY count(rank)) AS i, count(*) OVER () AS n
        FROM (SELECT DISTINCT business_id FROM ({TRAIN})) LEFT JOIN lists USING (business_id) GROUP BY business_id)
    SELECT (SELECT count(DISTINCT user_id) FROM ({TRAIN})) AS n_users,
           (SELECT count(DISTINCT user_id) FROM lists) AS n_users_served,
           count(*) AS n_businesses, count(*) FILTER (x > 0) AS n_recommended,
           sum((2 * i - n - 1) * x) / nullif(count(*) * sum(x), 0) AS gini,
           sum(x) FILTER (i > n - ceil(n / 100)) / nullif(sum(x), 0) AS top_share
    FROM exposures"""
