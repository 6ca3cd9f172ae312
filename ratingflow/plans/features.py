"""Feature engineering and feature profiling jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.profiles import finite_or_null
from ratingflow.operators.audits import feature_percentiles, profile_features
from ratingflow.operators.categories import category_reach, kind_means
from ratingflow.operators.features import (
    FEATURES,
    LABEL,
    USER_FEATURES,
    FeatureBuilder,
    current_business_features,
    current_user_features,
    coalesce_with_level,
    profile_means,
)
from ratingflow.operators.histories import paginate_histories, collect_user_histories
from ratingflow.operators.means import mean_ratings
from ratingflow.operators.profiles import active_profiles, get_latest_profiles
from ratingflow.operators.ratings import ID_COLUMNS
from ratingflow.operators.traits import compute_trait_correlations
from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.sizing import sized_shuffles, repartition_if_small
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import Commit, OutputFolder

LONG_TAILED_FEATURES = (*USER_FEATURES, "avg_bus_rating", "tot_bus_reviews")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def build_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``train_features`` and ``val_features`` with 14 features and a label for every valid rating.

    The ordered feature names are stored in the folder's ``features`` metadata entry. Invalid rows are
    written to ``unusable_rows``.
    """
    data = DataFolder(spark, data_dir)
    folder = OutputFolder(spark, output_dir)
    with folder.commit() as commit:
        write_feature_tables(
            commit,
            fit_feature_builder(data),
            data.ratings(),
            unusable_rows=data.unusable_ratings(),
        )
        commit.count_set_aside("unusable_rows")
    return folder.read("train_features").union(folder.read("val_features"))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of every user with a rating and a profile, before imputation."""
    data = DataFolder(spark, data_dir)
    return current_user_features(
        active_profiles(data.users(), data.ratings(), "user_id")
    )


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of every business with a rating and a profile, before imputation."""
    data = DataFolder(spark, data_dir)
    active_businesses = active_profiles(
        data.businesses(), data.ratings(), "business_id"
    )
    return current_business_features(active_businesses).drop("review_count")


def imputation_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile means used to impute missing features."""
    data = DataFolder(spark, data_dir)
    return profile_means(data.ratings(), data.users(), data.businesses())


def user_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean training rating for restaurants and for shops."""
    data = DataFolder(spark, data_dir)
    return kind_means(data.train(), data.businesses())


def keyed_fallback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up rating features per validation pair, falling back to a secondary lookup, then a profile mean."""
    data = DataFolder(spark, data_dir)
    features = fit_feature_builder(data)
    validation = data.validation()
    pairs = validation.select(*ID_COLUMNS).distinct()
    for join_key, lookup in (
        ("user_id", kind_means(data.train(), data.businesses())),
        ("user_id", features.users),
        ("business_id", features.businesses),
        ("business_id", mean_ratings(data.train(), "business_id")),
    ):
        pairs = skew_join(pairs, lookup, join_key, keys_from=validation)
    user_default = F.lit(features.means["avg_user_rating"])
    business_default = F.lit(features.means["avg_bus_rating"])
    return pairs.select(
        *ID_COLUMNS,
        *coalesce_with_level(
            "user_restaurant_rating",
            "restaurant_level",
            "restaurant_mean",
            "avg_user_rating",
            user_default,
        ),
        *coalesce_with_level(
            "user_shop_rating",
            "shop_level",
            "shop_mean",
            "avg_user_rating",
            user_default,
        ),
        *coalesce_with_level(
            "business_rating",
            "business_level",
            "avg_bus_rating",
            "mean_rating",
            business_default,
        ),
    )


def business_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's mean training rating alongside the star rating from its profile."""
    data = DataFolder(spark, data_dir)
    profiles = get_latest_profiles(data.businesses(), "business_id")
    profile_stars = profiles.select(
        "business_id", finite_or_null("stars").alias("profile_stars")
    )
    return (
        data.train()
        .groupBy("business_id")
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("avg(rating) AS mean_rating"),
        )
        .join(profile_stars, "business_id", "left")
    )


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean training rating alongside the average rating from their profile."""
    data = DataFolder(spark, data_dir)
    profile_stars = current_user_features(data.users()).selectExpr(
        "user_id", "avg_user_rating AS profile_stars"
    )
    return mean_ratings(data.train(), "user_id").join(profile_stars, "user_id", "left")


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their full training history and mean rating."""
    return collect_user_histories(DataFolder(spark, data_dir).train())


def user_history_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each user's full training history, for data stores with a row size limit."""
    return paginate_histories(DataFolder(spark, data_dir).train(), page_size)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature in the training and validation sets to check drift and label correlation."""
    data = DataFolder(spark, data_dir)
    return profile_features(
        fit_feature_builder(data).labeled(repartition_if_small(data.ratings()))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the long-tailed training features to identify split points and outliers."""
    data = DataFolder(spark, data_dir)
    return feature_percentiles(
        fit_feature_builder(data).labeled(repartition_if_small(data.train())),
        LONG_TAILED_FEATURES,
        PERCENTILES,
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct user count in training, in validation and in both."""
    data = DataFolder(spark, data_dir)
    return category_reach(repartition_if_small(data.ratings()), data.businesses())


def screen_business_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every category and attribute value with the rating to find candidate features."""
    data = DataFolder(spark, data_dir)
    return compute_trait_correlations(data.train(), data.businesses())


def fit_feature_builder(data: DataFolder) -> FeatureBuilder:
    """Fit a feature builder on a folder's profiles, computing imputation defaults over the IDs of both datasets."""
    return FeatureBuilder.fit(data.ratings(), data.users(), data.businesses())


def write_feature_tables(
    commit: Commit,
    features: FeatureBuilder,
    ratings: DataFrame,
    **extra_tables: DataFrame
) -> None:
    """Write one feature table per ``dataset`` in ``ratings``, concurrently with any ``extra_tables``."""
    commit.notes.update(features=list(FEATURES), label=LABEL)
    with sized_shuffles(ratings, features.users, features.businesses):
        commit.replace_all(
            train_features=features.labeled(
                repartition_if_small(ratings.filter("dataset = 'train'"))
            ),
            val_features=features.labeled(ratings.filter("dataset = 'val'")),
            **extra_tables,
        )
