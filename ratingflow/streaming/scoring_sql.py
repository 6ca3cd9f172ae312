"""DuckDB reference queries for the output of the ``scoring`` streaming jobs after all input is processed."""

from ratingflow.plans.collaborative_sql import predictions_sql
from ratingflow.plans.features_sql import with_features_sql
from ratingflow.plans.loading_sql import EVENTS

REQUESTS = """
    SELECT DISTINCT request_id, user_id, business_id FROM score_requests
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL"""

REQUEST_FEATURES = with_features_sql(REQUESTS)
CF_REQUEST_PREDICTIONS = predictions_sql(REQUESTS)

PREDICTION_MATCHES = f"""
    SELECT request_id, requested_at::DATE AS requested_on, event_id, rating, cf_pred
    FROM ({CF_REQUEST_PREDICTIONS}) JOIN (SELECT DISTINCT request_id, requested_at FROM score_requests) USING (request_id)
    JOIN ({EVENTS}) USING (user_id, business_id)
    WHERE rated_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOURS
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rated_at, event_id) = 1"""
