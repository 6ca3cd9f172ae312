"""Explicit schemas for all inputs. Schema inference is never used."""

RATING_SCHEMA = "user_id string, business_id string, stars string"
BUSINESS_SCHEMA = (
    "business_id string, stars double, review_count bigint, is_open int, "
    "categories string, attributes map<string, string>"
)
USER_SCHEMA = "user_id string, average_stars double, review_count bigint, useful bigint, funny bigint, cool bigint, fans bigint"

TABLE_SCHEMAS = {
    "ratings_train": RATING_SCHEMA,
    "ratings_val": RATING_SCHEMA,
    "business_profiles": f"line_id bigint, {BUSINESS_SCHEMA}",
    "user_profiles": f"line_id bigint, {USER_SCHEMA}",
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "business_lines": "line_id bigint, raw_line string",
    "user_lines": "line_id bigint, raw_line string",
    "rating_events": f"event_id bigint, {RATING_SCHEMA}, rated_at timestamp_ntz, received_at timestamp_ntz",
    "score_requests": "request_id bigint, user_id string, business_id string, requested_at timestamp_ntz",
}
