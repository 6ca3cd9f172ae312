"""DuckDB SQL equivalents of the ``features`` jobs."""

from ratingflow.operators.features import FEATURES
from ratingflow.plans.loading_sql import (
    BUSINESS_CATEGORIES,
    IS_INTEGER_PRICE,
    RATINGS,
    STORED_BUSINESSES,
    TRAIN,
    VALIDATION,
    latest_profiles_sql,
)


def _user_features_sql(users: str) -> str:
    return f"""
        SELECT user_id, CASE WHEN isfinite(average_stars) THEN average_stars END AS avg_user_rating,
               review_count AS tot_user_reviews, funny::DOUBLE AS user_funny, cool::DOUBLE AS user_cool,
               fans::DOUBLE AS user_fans, useful::DOUBLE AS user_useful
        FROM ({latest_profiles_sql(f"({users})", "user_id")})"""


def _business_features_sql(businesses: str) -> str:
    return f"""
        SELECT business_id, CASE WHEN isfinite(stars) THEN stars END AS avg_bus_rating, review_count AS tot_bus_reviews,
               coalesce(contains(lower(categories), 'restaurant'), false) AS bus_is_restaurant,
               CASE WHEN NOT bus_is_restaurant THEN 0 WHEN attire = 'casual' THEN 1 WHEN attire = 'formal' THEN 2
                    WHEN attire = 'dressy' THEN 3 ELSE 0 END AS restaurant_attire,
               CASE WHEN bus_is_restaurant AND {IS_INTEGER_PRICE} THEN price_range::INTEGER
                    ELSE 0 END AS restaurant_price,
               coalesce(is_open = 1, false) AS bus_is_open,
               coalesce(contains(lower(categories), 'shop'), false) AS bus_is_shop
        FROM ({latest_profiles_sql(f"({businesses})", "business_id")})"""


def _imputation_defaults_sql(ratings: str, users: str, businesses: str) -> str:
    return f"""
        SELECT n_user_rows, n_business_rows, u.* EXCLUDE (n_user_rows), avg_bus_rating
        FROM (SELECT count(*) AS n_user_rows,
                     coalesce(avg(average_stars) FILTER (isfinite(average_stars)), 0) AS avg_user_rating,
                     coalesce(avg(funny), 0) AS user_funny, coalesce(avg(cool), 0) AS user_cool,
                     coalesce(avg(fans), 0) AS user_fans, coalesce(avg(useful), 0) AS user_useful
              FROM ({users}) SEMI JOIN ({ratings}) USING (user_id)) u,
             (SELECT count(*) AS n_business_rows, coalesce(avg(stars) FILTER (isfinite(stars)), 0) AS avg_bus_rating
              FROM ({businesses}) SEMI JOIN ({ratings}) USING (business_id)) b"""


def with_features_sql(
    query: str,
    ratings: str = RATINGS,
    users: str = "FROM user_profiles",
    businesses: str = STORED_BUSINESSES,
) -> str:
    """Build SQL that adds the 14 features to ``query``, computing imputation means over the IDs in ``ratings``."""
    return f"""
        SELECT r.*, coalesce(u.avg_user_rating, d.avg_user_rating) AS avg_user_rating,
               coalesce(u.tot_user_reviews, 0) AS tot_user_reviews,
               coalesce(u.user_funny, d.user_funny) AS user_funny, coalesce(u.user_cool, d.user_cool) AS user_cool,
               coalesce(u.user_fans, d.user_fans) AS user_fans, coalesce(u.user_useful, d.user_useful) AS user_useful,
               coalesce(b.avg_bus_rating, d.avg_bus_rating) AS avg_bus_rating,
               coalesce(b.tot_bus_reviews, 0) AS tot_bus_reviews,
               coalesce(b.bus_is_restaurant, false) AS bus_is_restaurant,
               coalesce(b.restaurant_attire, 0) AS restaurant_attire,
               coalesce(b.restaurant_price, 0) AS restaurant_price,
               coalesce(b.bus_is_open, true) AS bus_is_open, coalesce(b.tot_bus_reviews, 0) AS review_count,
               coalesce(b.bus_is_shop, false) AS bus_is_shop
        FROM ({query}) r
        LEFT JOIN ({_user_features_sql(users)}) u USING (user_id)
        LEFT JOIN ({_business_features_sql(businesses)}) b USING (business_id),
        ({_imputation_defaults_sql(ratings, users, businesses)}) d"""


FEATURE_TABLES = f"SELECT * EXCLUDE (rating), rating AS true_rating FROM ({with_features_sql(RATINGS)})"
USER_FEATURES = f"SELECT * FROM ({_user_features_sql('FROM user_profiles')}) SEMI JOIN ({RATINGS}) USING (user_id)"
BUSINESS_FEATURES = f"SELECT * FROM ({_business_features_sql(STORED_BUSINESSES)}) SEMI JOIN ({RATINGS}) USING (business_id)"
IMPUTATION_DEFAULTS = _imputation_defaults_sql(
    RATINGS, "FROM user_profiles", STORED_BUSINESSES
)

USER_CATEGORY_MEANS = f"""
    SELECT user_id, count(*) FILTER (bus_is_restaurant) AS n_restaurant,
           avg(rating) FILTER (bus_is_restaurant) AS restaurant_mean,
           count(*) FILTER (bus_is_shop) AS n_shop, avg(rating) FILTER (bus_is_shop) AS shop_mean
    FROM ({TRAIN}) JOIN ({_business_features_sql(STORED_BUSINESSES)}) USING (business_id)
    WHERE bus_is_restaurant OR bus_is_shop GROUP BY user_id"""

BUSINESS_MEAN_RATINGS = f"""
    SELECT business_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
           max(avg_bus_rating) AS profile_stars
    FROM ({TRAIN}) LEFT JOIN ({_business_features_sql(STORED_BUSINESSES)}) USING (business_id) GROUP BY business_id"""

USER_MEAN_RATINGS = f"""
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(avg_user_rating) AS profile_stars
    FROM ({TRAIN}) LEFT JOIN ({USER_FEATURES}) USING (user_id) GROUP BY user_id"""

KEYED_FALLBACK_FEATURES = f"""
    SELECT user_id, business_id,
           coalesce(restaurant_mean, u.avg_user_rating, d.avg_user_rating) AS user_restaurant_rating,
           CASE WHEN restaurant_mean NOT NULL THEN 1 WHEN u.avg_user_rating NOT NULL THEN 2 ELSE 3 END
               AS restaurant_level,
           coalesce(shop_mean, u.avg_user_rating, d.avg_user_rating) AS user_shop_rating,
           CASE WHEN shop_mean NOT NULL THEN 1 WHEN u.avg_user_rating NOT NULL THEN 2 ELSE 3 END AS shop_level,
           coalesce(b.avg_bus_rating, mean_rating, d.avg_bus_rating) AS business_rating,
           CASE WHEN b.avg_bus_rating NOT NULL THEN 1 WHEN mean_rating NOT NULL THEN 2 ELSE 3 END AS business_level
    FROM (SELECT DISTINCT user_id, business_id FROM ({VALIDATION}))
    LEFT JOIN ({USER_CATEGORY_MEANS}) USING (user_id) LEFT JOIN ({USER_FEATURES}) u USING (user_id)
    LEFT JOIN ({BUSINESS_FEATURES}) b USING (business_id) LEFT JOIN ({BUSINESS_MEAN_RATINGS}) USING (business_id),
    ({IMPUTATION_DEFAULTS}) d"""

HISTORY = (
    "list({'business_id': business_id, 'rating': rating} ORDER BY business_id, rating)"
)

USER_HISTORIES = f"""
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, {HISTORY} AS history
    FROM ({TRAIN}) GROUP BY user_id"""

USER_HISTORY_PAGES = f"""
    SELECT user_id, (position - 1) // 100 + 1 AS page, {HISTORY} AS history
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY business_id, rating) AS position FROM ({TRAIN}))
    GROUP BY ALL"""

FEATURE_STATISTICS = f"""
    SELECT dataset, feature, count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
           stddev_pop(x) AS std_value,
           CASE WHEN min(x) < max(x) AND min(true_rating) < max(true_rating) THEN corr(x, true_rating) END
               AS label_correlation
    FROM (SELECT dataset, true_rating, unnest({list(FEATURES)}) AS feature,
                 unnest([{", ".join(f"{name}::DOUBLE" for name in FEATURES)}]) AS x FROM ({FEATURE_TABLES}))
    GROUP BY dataset, feature"""

BUSINESS_TRAIT_SCREEN = f"""
    WITH traits AS (
        SELECT business_id, 'category' AS kind, category AS name, '' AS value FROM ({BUSINESS_CATEGORIES})
        UNION ALL
        SELECT business_id, 'attribute', unnest(map_keys(attributes)), unnest(map_values(attributes))
        FROM ({latest_profiles_sql("business_profiles", "business_id")})),
    rated AS (
        SELECT kind, name, value, count(DISTINCT business_id) AS n_businesses, count(*) AS n_ratings,
               avg(rating) AS mean_rating
        FROM traits JOIN ({TRAIN}) USING (business_id) WHERE value IS NOT NULL GROUP BY ALL)
    SELECT rated.*, CASE WHEN n_ratings < n AND spread > 0
                         THEN (mean_rating - mean) / spread * sqrt(n_ratings / (n - n_ratings)) END AS label_correlation
    FROM rated, (SELECT count(*) AS n, avg(rating) AS mean, stddev_pop(rating) AS spread FROM ({TRAIN}))"""
