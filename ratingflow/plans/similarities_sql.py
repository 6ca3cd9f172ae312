"""DuckDB SQL equivalents of the ``similarities`` jobs. They enumerate all pairs, so they only suit small datasets."""

from ratingflow.plans.loading_sql import BUSINESS_CATEGORIES, TRAIN

_CORRELATION = "CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) ELSE 0 END"


def all_pairs_sql(ratings: str) -> str:
    """Build a query for every pair of businesses with at least one co-rating."""
    return f"""
        WITH rated AS (SELECT user_id, business_id, rating AS x FROM ({ratings}))
        SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_co, {_CORRELATION} AS similarity
        FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY 1, 2"""


def filtered_pairs_sql(
    ratings: str, min_co_ratings: int = 40, min_similarity: float = 0.1
) -> str:
    return f"""
        SELECT * FROM ({all_pairs_sql(ratings)})
        WHERE n_co >= {min_co_ratings} AND round(similarity, 9) > {min_similarity}"""


def bidirectional_edges_sql(pairs: str) -> str:
    """Build a query that expands each pair into an edge in each direction."""
    return f"""
        SELECT unnest([business_a, business_b]) AS business_id, unnest([business_b, business_a]) AS neighbor_id,
               n_co, similarity
        FROM ({pairs})"""


BUSINESS_SIMILARITIES = filtered_pairs_sql(TRAIN)

SUPPORT_HISTOGRAM = f"""
    SELECT n_co, count(*) AS n_pairs, count(*) FILTER (round(similarity, 9) > 0.1) AS n_similar,
           (sum(n_similar) OVER (ORDER BY n_co DESC))::BIGINT AS n_kept
    FROM ({all_pairs_sql(TRAIN)}) GROUP BY n_co"""

SIMILAR_BUSINESSES = f"""
    SELECT business_id,
           row_number() OVER (
               PARTITION BY business_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INTEGER AS rank,
           neighbor_id AS similar_id, n_co, similarity
    FROM ({bidirectional_edges_sql(BUSINESS_SIMILARITIES)}) QUALIFY rank <= 10"""

USER_BUSINESS_MEANS = (
    f"SELECT user_id, business_id, avg(rating) AS x FROM ({TRAIN}) GROUP BY ALL"
)

USER_SIMILARITIES = f"""
    WITH opinions AS ({USER_BUSINESS_MEANS}),
    active AS (SELECT * FROM opinions QUALIFY count(*) OVER (PARTITION BY user_id) >= 20)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common, {_CORRELATION} AS similarity
    FROM active a JOIN active b ON a.business_id = b.business_id AND a.user_id < b.user_id
    GROUP BY 1, 2 HAVING n_common >= 20 AND round(similarity, 9) > 0.1"""

COLD_START_BUSINESS_NEIGHBORS = f"""
    WITH held AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM ({BUSINESS_CATEGORIES})),
    rated AS (SELECT business_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ({TRAIN}) GROUP BY 1),
    candidates AS (
        SELECT cold.business_id, other.business_id AS neighbor_id,
               count(*) / (max(cold.size) + max(other.size) - count(*)) AS overlap, n_ratings, mean_rating
        FROM (FROM held ANTI JOIN rated USING (business_id)) cold
        JOIN (FROM held JOIN rated USING (business_id)) other USING (category) GROUP BY ALL)
    SELECT business_id,
           row_number() OVER (
               PARTITION BY business_id ORDER BY overlap DESC, n_ratings DESC, neighbor_id)::INTEGER AS rank,
           neighbor_id, overlap, n_ratings, mean_rating
    FROM candidates QUALIFY rank <= 10"""

SIMILARITY_CLUSTERS = f"""
    WITH RECURSIVE strong AS (SELECT * FROM ({bidirectional_edges_sql(BUSINESS_SIMILARITIES)}) WHERE round(similarity, 9) > 0.6),
    reached(business_id, other) AS (
        SELECT business_id, business_id FROM strong
        UNION SELECT r.business_id, s.neighbor_id FROM reached r JOIN strong s ON s.business_id = r.other)
    SELECT business_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, n_links
    FROM (SELECT business_id, min(other) AS cluster_id FROM reached GROUP BY 1)
    JOIN (SELECT business_id, count(*) AS n_links FROM strong GROUP BY 1) USING (business_id)"""

BUSINESS_CENTRALITY = f"""
    WITH RECURSIVE shares AS (
        SELECT *, similarity / sum(similarity) OVER (PARTITION BY business_id) AS share
        FROM ({bidirectional_edges_sql(BUSINESS_SIMILARITIES)})),
    nodes AS (SELECT business_id, count(*) AS n_links, count(*) OVER () AS n FROM shares GROUP BY 1),
    scores(step, business_id, n, score) AS (
        SELECT 0, business_id, n, 1 / n FROM nodes
        UNION ALL
        SELECT step + 1, neighbor_id, n, 0.15::DOUBLE / n + 0.85 * sum(score * share)
        FROM scores JOIN shares USING (business_id) WHERE step < 20 GROUP BY step, neighbor_id, n)
    SELECT business_id, n_links, score FROM scores JOIN nodes USING (business_id) WHERE step = 20"""

DENSE_RATING_CORE = f"""
    WITH RECURSIVE linked AS (SELECT DISTINCT user_id, business_id FROM ({TRAIN})),
    peeled(user_id, business_id, is_final) AS (
        SELECT *, false FROM linked
        UNION ALL
        SELECT user_id, business_id, bool_and(stays) OVER () FROM (
            SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
                      AND count(*) OVER (PARTITION BY business_id) >= 40 AS stays
            FROM peeled WHERE NOT is_final)
        QUALIFY stays)
    SELECT kind, entity_id, count(*) AS n_links, count(is_final) AS n_core_links
    FROM (SELECT unnest(['user', 'business']) AS kind, unnest([user_id, business_id]) AS entity_id, is_final
          FROM linked LEFT JOIN (FROM peeled WHERE is_final) USING (user_id, business_id))
    GROUP BY ALL HAVING n_core_links > 0"""
