"""DuckDB SQL equivalents of the ``merging`` jobs."""

from ratingflow.plans.loading_sql import (
    EVENTS,
    LOADED_BUSINESSES,
    LOADED_RATINGS,
    LOADED_USERS,
    STORED_BUSINESSES,
    TRAIN,
    latest_profiles_sql,
)
from ratingflow.plans.similarities_sql import BUSINESS_SIMILARITIES, filtered_pairs_sql


def _upsert_sql(existing: str, incoming: str, key: str) -> str:
    return f"""
        WITH earlier AS (SELECT * EXCLUDE (line_id) FROM ({latest_profiles_sql(f"({existing})", key)})),
        incoming AS (SELECT * EXCLUDE (line_id) FROM ({latest_profiles_sql(f"({incoming})", key)}))
        SELECT *, 'kept' AS outcome FROM earlier ANTI JOIN incoming USING ({key})
        UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN earlier USING ({key})
        UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM earlier)
        UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM earlier) SEMI JOIN earlier USING ({key})"""


MERGED_BUSINESSES = _upsert_sql(STORED_BUSINESSES, LOADED_BUSINESSES, "business_id")
MERGED_USERS = _upsert_sql("FROM user_profiles", LOADED_USERS, "user_id")

LATEST_EVENTS = f"""
    SELECT * FROM ({EVENTS})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1"""

MERGED_RATINGS = f"""
    SELECT user_id, business_id, coalesce(e.rating, t.rating) AS rating, event_id,
           CASE WHEN event_id IS NULL THEN 'kept' WHEN t.rating IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
    FROM (SELECT user_id, business_id, max(rating) AS rating FROM ({TRAIN}) GROUP BY ALL) t
    FULL JOIN ({LATEST_EVENTS}) e USING (user_id, business_id)"""

_TRAIN_WITH_NEW_RATINGS = f"""
    {TRAIN} UNION ALL SELECT user_id, business_id, rating FROM ({LOADED_RATINGS}) WHERE dataset = 'train'"""

SIMILARITY_CHANGES = f"""
    SELECT business_a, business_b, earlier.n_co AS n_co_before, earlier.similarity AS similarity_before,
           later.n_co AS n_co_after, later.similarity AS similarity_after
    FROM ({BUSINESS_SIMILARITIES}) earlier
    FULL JOIN ({filtered_pairs_sql(_TRAIN_WITH_NEW_RATINGS)}) later USING (business_a, business_b)"""
