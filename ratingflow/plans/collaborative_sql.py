"""DuckDB SQL equivalents of the ``collaborative`` jobs."""

from ratingflow.plans.features_sql import with_features_sql
from ratingflow.plans.loading_sql import EVENTS, TRAIN, VALIDATION
from ratingflow.plans.similarities_sql import (
    BUSINESS_SIMILARITIES,
    USER_BUSINESS_MEANS,
    USER_SIMILARITIES,
    filtered_pairs_sql,
    bidirectional_edges_sql,
)

FOLD = "(('0x' || md5(user_id || ',' || business_id)[:8])::BIGINT % 5)::INTEGER"
_MEAN_OF_MEANS = (
    "coalesce((user_mean + business_mean) / 2, user_mean, business_mean, global_mean)"
)
_SETTING = "min_co_ratings, min_similarity_pct, top_k"
_PASSES_THRESHOLDS = (
    "n_co >= min_co_ratings AND round(similarity, 9) > min_similarity_pct / 100"
)


def _with_history_sql(query: str, train: str) -> str:
    return f"""
        SELECT p.*, t.business_id AS neighbor_id, t.rating AS neighbor_rating
        FROM (SELECT DISTINCT user_id, business_id FROM ({query})) p JOIN ({train}) t USING (user_id)"""


def neighbors(
    query: str, train: str = TRAIN, pairs: str = BUSINESS_SIMILARITIES, top_k: int = 10
) -> str:
    """Build SQL that selects the top-k neighbor training ratings for each distinct user-business pair."""
    return f"""
        WITH tried AS MATERIALIZED ({_with_history_sql(query, train)})
        SELECT user_id, business_id,
               row_number() OVER (PARTITION BY user_id, business_id
                                  ORDER BY round(similarity, 9) DESC, neighbor_rating DESC, neighbor_id
               )::INTEGER AS rank,
               neighbor_id, neighbor_rating, similarity
        FROM tried JOIN ({bidirectional_edges_sql(pairs)}) USING (business_id, neighbor_id) QUALIFY rank <= {top_k}"""


def with_means_sql(query: str, train: str = TRAIN) -> str:
    return f"""
        SELECT *, (SELECT avg(rating) FROM ({train})) AS global_mean FROM ({query})
        LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM ({train}) GROUP BY 1) USING (user_id)
        LEFT JOIN (SELECT business_id, avg(rating) AS business_mean FROM ({train}) GROUP BY 1) USING (business_id)"""


def predictions_sql(
    query: str, train: str = TRAIN, pairs: str | None = None, top_k: int = 10
) -> str:
    """Build SQL that adds ``cf_pred`` and ``cf_source`` to the rows of ``query``."""
    return f"""
        SELECT r.* EXCLUDE (user_mean, business_mean, global_mean),
               CASE WHEN estimate <> 0 THEN estimate ELSE {_MEAN_OF_MEANS} END AS cf_pred,
               CASE WHEN estimate <> 0 THEN 'neighbors' WHEN user_mean + business_mean NOT NULL THEN 'user_item_mean'
                    WHEN user_mean NOT NULL THEN 'user_mean' WHEN business_mean NOT NULL THEN 'item_mean'
                    ELSE 'global_mean' END AS cf_source
        FROM ({with_means_sql(query, train)}) r
        LEFT JOIN (SELECT user_id, business_id, sum(similarity * neighbor_rating) / sum(similarity) AS estimate
                   FROM ({neighbors(query, train, pairs or filtered_pairs_sql(train), top_k)}) GROUP BY ALL)
        USING (user_id, business_id)"""


def _rmse_sql(prediction: str) -> str:
    return f"sqrt(avg(pow({prediction} - rating, 2)))"


CF_PREDICTIONS = predictions_sql(VALIDATION)

PREDICTION_NEIGHBORS = f"""
    SELECT *, similarity / sum(similarity) OVER (PARTITION BY user_id, business_id) AS weight
    FROM ({neighbors(VALIDATION)})"""

USER_BASED_PREDICTIONS = f"""
    WITH asked AS (SELECT DISTINCT user_id, business_id FROM ({VALIDATION})),
    partners AS (
        SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS partner, similarity
        FROM ({USER_SIMILARITIES})),
    nearest AS (
        SELECT p.*, similarity, x FROM asked p JOIN partners USING (user_id)
        JOIN ({USER_BUSINESS_MEANS}) o ON o.user_id = partner AND o.business_id = p.business_id
        QUALIFY row_number() OVER (
            PARTITION BY p.user_id, p.business_id ORDER BY round(similarity, 9) DESC, partner) <= 10)
    SELECT user_id, business_id, count(x)::INTEGER AS n_neighbors,
           coalesce(sum(similarity * x) / sum(similarity), max({_MEAN_OF_MEANS})) AS prediction
    FROM ({with_means_sql("FROM asked")}) LEFT JOIN nearest USING (user_id, business_id) GROUP BY ALL"""

CF_ERROR_BY_SOURCE = f"""
    WITH predicted AS ({CF_PREDICTIONS})
    SELECT source AS cf_source, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM predicted) AS share,
           avg(rating) AS mean_rating, avg(cf_pred) AS mean_pred, {_rmse_sql("cf_pred")} AS rmse,
           avg(abs(cf_pred - rating)) AS mae
    FROM (SELECT *, unnest([cf_source, 'all']) AS source FROM predicted) GROUP BY source"""

CF_PARAMETER_SWEEP = f"""
    WITH grid AS (
        FROM (VALUES (10), (20), (40), (80)) a(min_co_ratings), (VALUES (10), (30)) b(min_similarity_pct),
             (VALUES (5), (10), (20)) c(top_k)),
    loose AS MATERIALIZED ({filtered_pairs_sql(TRAIN, min_co_ratings=10)}),
    tried AS MATERIALIZED ({_with_history_sql(VALIDATION, TRAIN)}),
    candidates AS MATERIALIZED (FROM tried JOIN ({bidirectional_edges_sql("FROM loose")}) USING (business_id, neighbor_id)),
    nearest AS (
        FROM candidates JOIN grid ON {_PASSES_THRESHOLDS}
        QUALIFY row_number() OVER (PARTITION BY {_SETTING}, user_id, business_id
                                   ORDER BY round(similarity, 9) DESC, neighbor_rating DESC) <= top_k),
    estimates AS (
        SELECT {_SETTING}, user_id, business_id,
               nullif(sum(similarity * neighbor_rating) / sum(similarity), 0) AS estimate
        FROM nearest GROUP BY ALL)
    SELECT {_SETTING}, (SELECT count(*) FROM loose WHERE {_PASSES_THRESHOLDS}) AS n_pairs,
           count(estimate) AS n_from_neighbors, {_rmse_sql(f"coalesce(estimate, {_MEAN_OF_MEANS})")} AS rmse
    FROM grid LEFT JOIN ({with_means_sql(VALIDATION)}) ON true LEFT JOIN estimates USING ({_SETTING}, user_id, business_id)
    GROUP BY {_SETTING}"""


def _fold_metrics_sql(fold: int) -> str:
    train_folds = f"FROM folded WHERE fold <> {fold}"
    return f"""(
        WITH kept AS MATERIALIZED ({filtered_pairs_sql(train_folds)})
        SELECT fold, count(*) AS n_ratings, (SELECT count(*) FROM kept) AS n_pairs,
               count(*) FILTER (cf_source = 'neighbors') AS n_from_neighbors, {_rmse_sql("cf_pred")} AS rmse
        FROM ({predictions_sql(f"FROM folded WHERE fold = {fold}", train_folds, "FROM kept")}) GROUP BY fold)"""


CF_CROSS_VALIDATION = f"""
    WITH folded AS MATERIALIZED (SELECT *, {FOLD} AS fold FROM ({TRAIN}))
    {" UNION ALL ".join(map(_fold_metrics_sql, range(5)))}"""

BASELINE_ERRORS = (
    f"WITH scored AS ({with_means_sql(with_features_sql(VALIDATION))}) "
    + " UNION ALL ".join(
        f"""SELECT '{name}' AS predictor, count(*) AS n_ratings, {_rmse_sql(expr)} AS rmse, avg(abs({expr} - rating)) AS mae
        FROM scored"""
        for name, expr in {
            "global_mean": "global_mean",
            "user_mean": "coalesce(user_mean, global_mean)",
            "business_mean": "coalesce(business_mean, global_mean)",
            "user_business_mean": _MEAN_OF_MEANS,
            "profile_mean": "(avg_user_rating + avg_bus_rating) / 2",
        }.items()
    )
)

_BIAS_ITERATIONS = ", ".join(
    f"""businesses_{n} AS MATERIALIZED (
            SELECT business_id, count(*) AS n_ratings, sum(rating - m - coalesce(bias, 0)) / (count(*) + 10) AS bias
            FROM centered LEFT JOIN users_{n - 1} USING (user_id) GROUP BY 1),
        users_{n} AS MATERIALIZED (
            SELECT user_id, count(*) AS n_ratings, sum(rating - m - bias) / (count(*) + 5) AS bias
            FROM centered JOIN businesses_{n} USING (business_id) GROUP BY 1)"""
    for n in range(1, 11)
)

ADJUSTED_MEANS = f"""
    WITH centered AS MATERIALIZED (SELECT *, avg(rating) OVER () AS m FROM ({TRAIN})),
    users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centered), {_BIAS_ITERATIONS}
    SELECT kind, entity_id, n_ratings, (SELECT max(m) FROM centered) + bias AS adjusted_mean
    FROM (SELECT 'user', * FROM users_10 UNION ALL SELECT 'business', * FROM businesses_10) t(kind, entity_id)"""


def _point_in_time_means_sql(entity: str) -> str:
    return f"""
        SELECT e.event_id, (coalesce(max(t.total), 0) + coalesce(sum(k.rating), 0))
                           / nullif(coalesce(max(t.n), 0) + count(k.rating), 0) AS live_{entity}
        FROM replayed e
        LEFT JOIN (SELECT {entity}_id, count(*) AS n, sum(rating) AS total FROM ({TRAIN}) GROUP BY 1) t USING ({entity}_id)
        LEFT JOIN replayed k ON k.{entity}_id = e.{entity}_id AND k.received_at < e.cutoff GROUP BY e.event_id"""


BACKTEST_ERRORS = f"""
    WITH replayed AS MATERIALIZED (SELECT *, least(rated_at, received_at) AS cutoff FROM ({EVENTS}))
    SELECT cutoff::DATE AS cutoff_date, count(*) AS n_events,
           {_rmse_sql("coalesce((live_user + live_business) / 2, live_user, live_business, global_mean)")} AS live_rmse,
           {_rmse_sql(_MEAN_OF_MEANS)} AS frozen_rmse
    FROM ({with_means_sql("FROM replayed")})
    JOIN ({_point_in_time_means_sql("user")}) USING (event_id) JOIN ({_point_in_time_means_sql("business")}) USING (event_id) GROUP BY 1"""
