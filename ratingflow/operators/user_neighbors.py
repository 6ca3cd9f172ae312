"""User-based collaborative filtering: predict a rating from the ratings of similar users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.statistics import (
    pearson_from_float_sums,
    round_for_comparison,
)
from ratingflow.operators.means import RatingMeans, mean_of_means
from ratingflow.operators.ratings import ID_COLUMNS
from ratingflow.operators.similarity import PEARSON_TERMS, FilterSettings
from ratingflow.scaling.joins import (
    skew_join,
    bloom_filter_by_keys,
    join_common_neighbors,
)
from ratingflow.scaling.numbering import Numbering
from ratingflow.scaling.pairs import PairAggregator, split_hubs
from ratingflow.scaling.ranking import top_k
from ratingflow.scaling.scratch import materialize

# Ratings are far more skewed by business than by user, so even mid-sized businesses are worth deferring as hubs.
USER_FILTER_SETTINGS = FilterSettings(min_co_ratings=20, hub_rows=50)


def get_eligible_user_ratings(ratings: DataFrame, min_co_ratings: int) -> DataFrame:
    """Return the mean rating per user and business, for users with enough ratings to have a neighbor."""
    eligible_users = materialize(
        ratings.groupBy("user_id")
        .count()
        .filter(F.col("count") >= min_co_ratings)
        .select("user_id")
    )
    eligible_ratings = skew_join(
        bloom_filter_by_keys(ratings, eligible_users, ["user_id"]),
        eligible_users,
        "user_id",
        "left_semi",
        keys_from=ratings,
    )
    return materialize(
        eligible_ratings.groupBy(*ID_COLUMNS).agg(F.avg("rating").alias("opinion"))
    )


def find_similar_users(
    user_ratings: DataFrame, settings: FilterSettings = USER_FILTER_SETTINGS
) -> DataFrame:
    """Find pairs of users whose ratings correlate across the businesses they both rated.

    A business that most users rated is a hub: it contributes to pair sums but generates no candidate pairs.
    """
    user_index = Numbering.of(user_ratings, "user_id", frequent_last=True)
    cells = materialize(user_index.encode(user_ratings, "user_id")).selectExpr(
        "business_id AS via",
        "user_id AS node",
        "1L AS n",
        "opinion AS s",
        "opinion * opinion AS q",
    )
    pairs = (
        PairAggregator(
            split_hubs(cells, "via", settings.hub_rows), settings.min_co_ratings
        )
        .sums(PEARSON_TERMS)
        .withColumn("similarity", pearson_from_float_sums())
        .filter(settings.keeps())
        .selectExpr(
            "node_a AS user_a", "node_b AS user_b", "n_co AS n_common", "similarity"
        )
    )
    return user_index.decode_pairs(pairs, "user_a", "user_b")


def predict_from_users(
    ratings: DataFrame,
    pairs: DataFrame,
    settings: FilterSettings = USER_FILTER_SETTINGS,
) -> DataFrame:
    """Return ``n_neighbors`` and ``prediction`` for distinct id pairs, using training means if there are no neighbors."""
    user_ratings = get_eligible_user_ratings(ratings, settings.min_co_ratings)
    neighbors = materialize(find_similar_users(user_ratings, settings)).selectExpr(
        "stack(2, user_a, user_b, user_b, user_a) AS (user_id, partner_id)",
        "similarity",
    )
    neighbor_ratings = user_ratings.withColumnRenamed("user_id", "partner_id")
    candidates = join_common_neighbors(
        pairs, neighbors, neighbor_ratings, *ID_COLUMNS, "partner_id"
    )
    estimates = (
        top_k(
            candidates,
            ID_COLUMNS,
            [round_for_comparison("similarity").desc(), "partner_id"],
            settings.top_k,
        )
        .groupBy(*ID_COLUMNS)
        .agg(
            F.expr("int(count(*)) AS n"),
            F.expr("sum(similarity * opinion) / sum(similarity) AS neighbor_mean"),
        )
    )
    return (
        RatingMeans.of(ratings)
        .attach(pairs.join(estimates, ID_COLUMNS, "left"), keys_from=pairs)
        .select(
            *ID_COLUMNS,
            F.expr("coalesce(n, 0) AS n_neighbors"),
            F.coalesce("neighbor_mean", mean_of_means()).alias("prediction"),
        )
    )
