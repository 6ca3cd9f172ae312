"""Ranking quality and catalog exposure metrics for top-n recommendations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.ratings import ID_COLUMNS
from ratingflow.operators.recommend import LIKED_RATING
from ratingflow.scaling.joins import skew_join, bloom_filter_by_keys
from ratingflow.scaling.ranking import running_aggregate_by_key, with_running_total
from ratingflow.scaling.scratch import materialize


def relevant_pairs(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Return the user-business pairs that are liked in validation and absent from training."""
    liked = materialize(
        validation.filter(f"rating >= {LIKED_RATING}").select(*ID_COLUMNS).distinct()
    )
    return liked.join(
        bloom_filter_by_keys(train.select(*ID_COLUMNS), liked, ID_COLUMNS).distinct(),
        ID_COLUMNS,
        "left_anti",
    )


def popularity_hits(train: DataFrame, relevant: DataFrame, n: int = 10) -> DataFrame:
    """Return the relevant pairs among the ``n`` most popular businesses the user has not rated, with ``rank``.

    Avoids building per-user lists: a business's rank for a user is its global rank by rating count,
    minus the number of higher-ranked businesses that the user has rated.
    """
    rating_counts = train.groupBy("business_id").agg(
        F.expr("count(*) AS n_ratings"), F.expr("1L AS one")
    )
    global_ranks = with_running_total(
        rating_counts, [F.desc("n_ratings"), "business_id"], "one", "place"
    ).select("business_id", "place")
    pairs = (
        train.selectExpr(*ID_COLUMNS, "1L AS n_rated")
        .distinct()
        .union(relevant.selectExpr(*ID_COLUMNS, "0L"))
    )
    ranked_pairs = skew_join(
        pairs.selectExpr("*", "n_rated = 0 AS is_relevant"),
        global_ranks,
        "business_id",
        "inner",
        train,
    )
    return (
        running_aggregate_by_key(ranked_pairs, ["user_id"], ["place"], ["n_rated"])
        .filter(f"is_relevant AND place - n_rated <= {n}")
        .selectExpr(*ID_COLUMNS, "int(place - n_rated) AS rank")
    )


def compute_ranking_metrics(
    hits_by_method: dict[str, DataFrame], relevant: DataFrame, n: int = 10
) -> DataFrame:
    """Compute each method's precision, recall and NDCG at ``n``, averaged over all users with a relevant pair."""
    user_stats = relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))
    ideal_dcg = f"aggregate(sequence(1, least(n_relevant, {n})), 0D, (gain, rank) -> gain + 1 / log2(rank + 1))"
    metric_exprs = []
    for method, hits in hits_by_method.items():
        hit_stats = F.expr(
            "struct(count(*) AS hits, sum(1 / log2(rank + 1)) AS gain)"
        ).alias(method)
        user_stats = user_stats.join(
            hits.groupBy("user_id").agg(hit_stats), "user_id", "left"
        )
        metric_exprs.append(f"""struct('{method}' AS method, count(*) AS n_users,
                       avg(coalesce({method}.hits, 0) / {n}) AS precision_at_{n},
                       avg(coalesce({method}.hits, 0) / n_relevant) AS recall_at_{n},
                       avg(coalesce({method}.gain, 0) / {ideal_dcg}) AS ndcg_at_{n})""")
    return user_stats.selectExpr(
        f"array({', '.join(metric_exprs)}) AS methods"
    ).selectExpr("inline(methods)")


def exposure_summary(recommendations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row with user and catalog coverage, the Gini coefficient of exposure and the top 1%'s share.

    Businesses are aggregated into a histogram by exposure, so only the distinct exposure values
    need to be sorted.
    """
    n_users, n_businesses = ratings.selectExpr(
        "count(DISTINCT user_id)", "count(DISTINCT business_id)"
    ).first()
    n_top = math.ceil(n_businesses / 100)
    exposure_histogram = (
        recommendations.groupBy("business_id")
        .agg(F.expr("count(*) AS exposure"), F.expr("count_if(rank = 1) AS n_lists"))
        .groupBy("exposure")
        .agg(F.expr("count(*) AS n_equal"), F.expr("sum(n_lists) AS n_lists"))
    )
    total_exposure = "sum(double(exposure) * n_equal)"
    gini_numerator = (
        f"sum(double(exposure) * n_equal * ({n_businesses} - 2 * n_at_least + n_equal))"
    )
    n_in_top = f"greatest(0, least(n_equal, {n_top} - (n_at_least - n_equal)))"
    return with_running_total(
        exposure_histogram, [F.desc("exposure")], "n_equal", "n_at_least"
    ).selectExpr(
        f"{n_users}L AS n_users",
        "coalesce(sum(n_lists), 0) AS n_users_served",
        f"{n_businesses}L AS n_businesses",
        "coalesce(sum(n_equal), 0) AS n_recommended",
        f"try_divide({gini_numerator}, {n_businesses} * {total_exposure}) AS gini",
        f"try_divide(sum(exposure * {n_in_top}), {total_exposure}) AS top_share",
    )
