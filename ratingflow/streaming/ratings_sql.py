"""DuckDB reference queries for the output of the ``ratings`` streaming jobs after all input is processed."""

from ratingflow.plans.features_sql import HISTORY
from ratingflow.plans.loading_sql import EVENTS, TRAIN
from ratingflow.plans.merging_sql import LATEST_EVENTS
from ratingflow.plans.similarities_sql import filtered_pairs_sql

_ALL_RATINGS = f"""
    SELECT *, false AS is_new FROM ({TRAIN}) UNION ALL SELECT user_id, business_id, rating, true FROM ({EVENTS})"""

CLEAN_EVENTS = f"""
    SELECT event_id, user_id, business_id, rating, coalesce(rated_at, received_at)::DATE AS rated_on,
           coalesce(received_at > rated_at + INTERVAL 24 HOURS, false) AS is_late
    FROM ({EVENTS})"""

LIVE_BUSINESS_MEANS = f"""
    SELECT business_id, count(*) AS n_ratings, count(*) FILTER (is_new) AS n_new, avg(rating) AS mean_rating
    FROM ({_ALL_RATINGS}) GROUP BY business_id"""

LIVE_HISTORIES = f"""
    SELECT user_id, n_events, avg(rating) AS mean_rating, {HISTORY} AS history
    FROM ({LATEST_EVENTS}) JOIN (SELECT user_id, count(*) AS n_events FROM ({EVENTS}) GROUP BY 1) USING (user_id)
    GROUP BY ALL"""

RATING_SHIFT_ALERTS = f"""
    SELECT business_id, time_bucket(INTERVAL 6 HOURS, rated_at) - to_hours(6 * steps) AS window_start,
           count(*) AS n_events, avg(rating) AS window_mean, training_mean
    FROM ({EVENTS})
    JOIN (SELECT business_id, avg(rating) AS training_mean FROM ({TRAIN}) GROUP BY 1) USING (business_id),
         range(4) t(steps)
    WHERE received_at <= rated_at + INTERVAL 24 HOURS
    GROUP BY ALL HAVING n_events >= 10 AND round(abs(window_mean - training_mean), 9) >= 1"""

LIVE_SIMILARITIES = filtered_pairs_sql(_ALL_RATINGS)
