"""DuckDB SQL equivalents of the ``deliveries`` outputs that do not depend on a fitted model."""

from ratingflow.plans.collaborative_sql import predictions_sql
from ratingflow.plans.features_sql import with_features_sql
from ratingflow.plans.loading_sql import (
    LOADED_BUSINESSES,
    LOADED_RATINGS,
    LOADED_USERS,
    TRAIN,
)

RAW_FILE_FEATURE_TABLES = f"""
    SELECT * EXCLUDE (file_name, rating), rating AS true_rating
    FROM ({with_features_sql(LOADED_RATINGS, LOADED_RATINGS, LOADED_USERS, LOADED_BUSINESSES)})"""

RAW_FILE_CF_PREDICTIONS = predictions_sql(
    f"SELECT line_id, user_id, business_id, rating FROM ({LOADED_RATINGS}) WHERE dataset = 'val'",
    f"SELECT * FROM ({LOADED_RATINGS}) WHERE dataset = 'train'",
)

NAMED_FILE_PREDICTIONS = predictions_sql(
    f"SELECT * EXCLUDE (dataset) FROM ({LOADED_RATINGS}) WHERE file_name LIKE 'val-%.csv'",
    f"""{TRAIN} UNION ALL
        SELECT user_id, business_id, rating FROM ({LOADED_RATINGS}) WHERE file_name LIKE 'train-%.csv'""",
)
