"""Jobs that predict ratings from rating data alone and evaluate those predictions.

When given a ``similarities_path``, a job reads the ``similarities`` table that another job builds or
maintains in that output folder, instead of recomputing it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.functions.statistics import mae, rmse
from ratingflow.operators.filter_evaluation import (
    cross_validate_filter,
    error_by_source,
    sweep_filter_parameters,
)
from ratingflow.operators.means import RatingMeans, fit_baseline_biases, mean_of_means
from ratingflow.operators.neighbors import CollaborativeFilter
from ratingflow.operators.ratings import ID_COLUMNS, NumberedRatings
from ratingflow.operators.similarity import DEFAULT_FILTER, FilterSettings
from ratingflow.operators.timelines import compute_backtest_errors
from ratingflow.operators.user_neighbors import USER_FILTER_SETTINGS, predict_from_users
from ratingflow.plans.features import fit_feature_builder
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import OutputFolder, publish


def cf_predict_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FilterSettings = DEFAULT_FILTER,
    similarities_path: str | None = None,
) -> DataFrame:
    """Predict every validation rating with item-based collaborative filtering and write ``cf_predictions``.

    Sparse histories fall back to training means, and ``cf_source`` records which was used. Invalid rows
    from either input are quarantined in ``unusable_rows``.
    """
    data = DataFolder(spark, data_dir)
    predictions = build_training_filter(data, settings, similarities_path).predict(
        data.validation()
    )
    return publish(
        predictions, output_dir, "cf_predictions", set_aside=data.unusable_ratings()
    )


def prediction_neighbors(
    spark: SparkSession,
    data_dir: str,
    settings: FilterSettings = DEFAULT_FILTER,
    similarities_path: str | None = None,
) -> DataFrame:
    """Return the neighbor ratings and weights behind each collaborative filtering prediction."""
    data = DataFolder(spark, data_dir)
    pairs = data.validation().select(*ID_COLUMNS).distinct()
    cf = build_training_filter(data, settings, similarities_path)
    weight = F.col("similarity") / F.sum("similarity").over(
        Window.partitionBy(*ID_COLUMNS)
    )
    columns = [
        *ID_COLUMNS,
        "rank",
        "neighbor_id",
        "neighbor_rating",
        "similarity",
        weight.alias("weight"),
    ]
    return cf.neighbors(
        pairs,
        keys_from=data.validation(),
        then=lambda neighbors: neighbors.select(*columns),
    )


def user_based_predict_ratings(
    spark: SparkSession, data_dir: str, settings: FilterSettings = USER_FILTER_SETTINGS
) -> DataFrame:
    """Predict each validation pair from similar users, as an alternative to item-based filtering."""
    data = DataFolder(spark, data_dir)
    return predict_from_users(
        data.train(), data.validation().select(*ID_COLUMNS).distinct(), settings
    )


def cf_error_by_source(
    spark: SparkSession,
    data_dir: str,
    settings: FilterSettings = DEFAULT_FILTER,
    similarities_path: str | None = None,
) -> DataFrame:
    """Report how often predictions use neighbors, and the error of each fallback."""
    data = DataFolder(spark, data_dir)
    return error_by_source(
        build_training_filter(data, settings, similarities_path).predict(
            data.validation()
        )
    )


def cf_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    min_co_ratings: tuple[int, ...] = (10, 20, 40, 80),
    min_similarity_pcts: tuple[int, ...] = (10, 30),
    top_ks: tuple[int, ...] = (5, 10, 20),
) -> DataFrame:
    """Run a grid search over the filter's three hyperparameters, scored on the validation ratings."""
    data = DataFolder(spark, data_dir)
    return sweep_filter_parameters(
        data.train(), data.validation(), min_co_ratings, min_similarity_pcts, top_ks
    )


def cf_cross_validation(
    spark: SparkSession, data_dir: str, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Estimate the filter's error by five-fold cross-validation on the training ratings only."""
    return cross_validate_filter(DataFolder(spark, data_dir).train(), settings)


def baseline_rmse_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score simple mean predictors on the validation ratings as baselines for other models."""
    data = DataFolder(spark, data_dir)
    predictors = {
        "global_mean": F.col("global_mean"),
        "user_mean": F.coalesce("user_mean", "global_mean"),
        "business_mean": F.coalesce("business_mean", "global_mean"),
        "user_business_mean": mean_of_means(),
        "profile_mean": F.expr("(avg_user_rating + avg_bus_rating) / 2"),
    }
    scores = (
        F.struct(
            F.lit(name).alias("predictor"),
            F.expr("count(*) AS n_ratings"),
            rmse(prediction).alias("rmse"),
            mae(prediction).alias("mae"),
        )
        for name, prediction in predictors.items()
    )
    features = RatingMeans.of(data.train()).attach(
        fit_feature_builder(data).attach(data.validation()), data.validation()
    )
    return features.agg(F.array(*scores).alias("scores")).selectExpr("inline(scores)")


def bias_baseline(spark: SparkSession, data_dir: str, n_passes: int = 10) -> DataFrame:
    """Fit user and business biases, and return each entity's mean rating adjusted for the other side's bias."""
    train = NumberedRatings.of(DataFolder(spark, data_dir).train())
    biases = fit_baseline_biases(train.rows, n_passes)
    biases_by_type = {
        "user": train.users.decode(biases.users, "user_id"),
        "business": train.businesses.decode(biases.businesses, "business_id"),
    }
    users, businesses = (
        df.selectExpr(
            f"'{entity_type}' AS kind",
            f"{entity_type}_id AS entity_id",
            "n_ratings",
            "bias",
        )
        for entity_type, df in biases_by_type.items()
    )
    return (
        users.union(businesses)
        .withColumn("adjusted_mean", F.col("bias") + biases.mean)
        .drop("bias")
    )


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rating feed with point-in-time data to measure the benefit of keeping means up to date."""
    data = DataFolder(spark, data_dir)
    return compute_backtest_errors(data.train(), data.events())


def build_training_filter(
    data: DataFolder, settings: FilterSettings, similarities_path: str | None
) -> CollaborativeFilter:
    """Fit a collaborative filter on the training ratings, reusing published similarities if a path is given."""
    return CollaborativeFilter.fit(
        data.train(), settings, read_similarities(data.spark, similarities_path)
    )


def read_similarities(
    spark: SparkSession, similarities_path: str | None
) -> DataFrame | None:
    return (
        OutputFolder(spark, similarities_path).read("similarities")
        if similarities_path
        else None
    )
