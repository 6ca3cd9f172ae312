"""Evaluate the collaborative filter by prediction source, hyperparameter setting and cross-validation fold."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.ratings import N_FOLDS, assign_fold
from ratingflow.functions.statistics import mae, rmse, round_for_comparison
from ratingflow.operators.means import mean_of_means
from ratingflow.operators.neighbors import (
    CollaborativeFilter,
    build_neighbor_links,
    nearest,
    find_neighbor_candidates,
    weighted_means,
    with_prediction,
)
from ratingflow.operators.ratings import ID_COLUMNS, NumberedRatings
from ratingflow.operators.similarity import (
    DEFAULT_FILTER,
    FilterSettings,
    compute_out_of_fold_similarities,
    split_skewed_histories,
)
from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.scratch import materialize
from ratingflow.scaling.sizing import create_small_df, repartition_if_small

_SETTING_COLUMNS = ["min_co_ratings", "min_similarity_pct", "top_k"]


def error_by_source(predictions: DataFrame) -> DataFrame:
    """Return the prediction count, share and error metrics per ``cf_source``, plus an 'all' total row."""
    source_metrics = predictions.rollup("cf_source").agg(
        F.expr("count(*) AS n_ratings"),
        F.expr("avg(rating) AS mean_rating"),
        F.expr("avg(cf_pred) AS mean_pred"),
        rmse("cf_pred").alias("rmse"),
        mae("cf_pred").alias("mae"),
    )
    return (
        source_metrics.filter("n_ratings > 0")
        .selectExpr("max(n_ratings) AS n_all", "collect_list(struct(*)) AS at_most_six")
        .selectExpr("n_all", "inline(at_most_six)")
        .selectExpr(
            "coalesce(cf_source, 'all') AS cf_source",
            "n_ratings",
            "n_ratings / n_all AS share",
            "mean_rating",
            "mean_pred",
            "rmse",
            "mae",
        )
    )


def sweep_filter_parameters(
    train: DataFrame,
    validation: DataFrame,
    min_co_ratings: Sequence[int],
    min_similarity_pcts: Sequence[int],
    top_ks: Sequence[int],
) -> DataFrame:
    """Compute the validation RMSE for every combination of the three hyperparameters.

    Similarities and candidates are computed once, at the loosest thresholds. Each combination's
    squared error is the fallback's squared error plus the delta from its neighbor predictions.
    """
    combined = train.selectExpr(*ID_COLUMNS, "rating", "true AS is_train").union(
        validation.selectExpr(*ID_COLUMNS, "rating", "false")
    )
    encoded = NumberedRatings.of(combined).rows
    train, validation = (
        encoded.filter(condition).drop("is_train")
        for condition in ("is_train", "NOT is_train")
    )
    loosest_settings = FilterSettings(
        min(min_co_ratings), min(min_similarity_pcts) / 100, max(top_ks)
    )
    cf = CollaborativeFilter.fit(train, loosest_settings)
    tagged_similarities = cf.similarities.withColumns(
        {
            "supports": F.filter(
                F.lit(list(min_co_ratings)),
                lambda min_support: F.col("n_co") >= min_support,
            ),
            "percents": F.filter(
                F.lit(list(min_similarity_pcts)),
                lambda min_pct: round_for_comparison("similarity") > min_pct / 100,
            ),
        }
    )
    pairs = validation.groupBy(*ID_COLUMNS).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(rating) AS rating"),
        F.expr("var_pop(rating) AS variance"),
    )
    pairs = materialize(
        cf.means.attach(pairs, validation).select(
            *pairs.columns, mean_of_means().alias("fallback")
        )
    )
    links = build_neighbor_links(tagged_similarities, cf.businesses)
    candidates = find_neighbor_candidates(
        repartition_if_small(pairs.select(*ID_COLUMNS)),
        cf.histories,
        links,
        loosest_settings.top_k,
        validation,
    )
    error_deltas = (
        _neighbor_means_by_setting(candidates, min_similarity_pcts, top_ks)
        .join(pairs, ID_COLUMNS)
        .selectExpr("*", "inline(means)")
        .filter("mean <> 0")
        .groupBy(*_SETTING_COLUMNS)
        .agg(
            F.expr("sum(n) AS n_from_neighbors"),
            F.expr(
                "sum(n * (mean - fallback) * (mean + fallback - 2 * rating)) AS change"
            ),
        )
    )
    pair_counts = (
        tagged_similarities.selectExpr(
            "explode(supports) AS min_co_ratings", "percents"
        )
        .selectExpr("min_co_ratings", "explode(percents) AS min_similarity_pct")
        .groupBy(*_SETTING_COLUMNS[:2])
        .agg(F.expr("count(*) AS n_pairs"))
    )
    fallback_error = pairs.selectExpr(
        "struct(sum(n) AS n, sum(n * (pow(fallback - rating, 2) + variance)) AS error)"
    )
    param_grid = product(min_co_ratings, min_similarity_pcts, top_ks)
    return (
        create_small_df(
            train.sparkSession,
            param_grid,
            ", ".join(f"{name} int" for name in _SETTING_COLUMNS),
        )
        .join(pair_counts, _SETTING_COLUMNS[:2], "left")
        .join(error_deltas, _SETTING_COLUMNS, "left")
        .fillna(0)
        .withColumn("fallback", fallback_error.scalar())
        .selectExpr(
            *_SETTING_COLUMNS,
            "n_pairs",
            "n_from_neighbors",
            "sqrt(abs(fallback.error + change) / fallback.n) AS rmse",
        )
    )


def _neighbor_means_by_setting(
    candidates: DataFrame, min_similarity_pcts: Sequence[int], top_ks: Sequence[int]
) -> DataFrame:
    """Per pair and ``min_co_ratings``, compute the weighted ``means`` for each similarity threshold and top-k.

    Those two parameters only truncate the ranked neighbor list, so all their values share one ranking.
    """

    def build_mean_expr(min_pct: int, k: int) -> str:
        weight = f"if(rank <= {k} AND highest_percent >= {min_pct}, similarity, 0)"
        weighted_mean = f"try_divide(sum({weight} * neighbor_rating), sum({weight}))"
        return f"struct({min_pct} AS min_similarity_pct, {k} AS top_k, {weighted_mean} AS mean)"

    candidates_by_support = candidates.selectExpr(
        "* EXCEPT (supports, percents)",
        "array_max(percents) AS highest_percent",
        "explode(supports) AS min_co_ratings",
    )
    return (
        nearest(candidates_by_support, max(top_ks), "min_co_ratings")
        .groupBy(*ID_COLUMNS, "min_co_ratings")
        .agg(
            F.expr(
                f"array({', '.join(build_mean_expr(*setting) for setting in product(min_similarity_pcts, top_ks))}) AS means"
            )
        )
    )


def cross_validate_filter(
    ratings: DataFrame,
    settings: FilterSettings = DEFAULT_FILTER,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Run k-fold cross-validation in a single pass and return the RMSE of each held-out fold."""
    ratings = repartition_if_small(
        NumberedRatings.of(ratings.withColumn("fold", assign_fold(n_folds))).rows
    )
    histories = split_skewed_histories(ratings, settings)
    similarities = materialize(
        compute_out_of_fold_similarities(histories, n_folds, settings)
    )
    pairs = ratings.select(*ID_COLUMNS, "fold").distinct()
    candidates = find_neighbor_candidates(
        pairs,
        histories.map(lambda df: df.withColumnRenamed("fold", "neighbor_fold")),
        build_neighbor_links(similarities.withColumnRenamed("fold", "held_out")),
        settings.top_k,
        keys_from=ratings,
    ).filter("held_out = fold AND neighbor_fold <> fold")
    joined = skew_join(
        ratings, weighted_means(nearest(candidates, settings.top_k)), ID_COLUMNS
    )
    return (
        with_prediction(_with_out_of_fold_means(joined, ratings, n_folds))
        .groupBy("fold")
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("count_if(cf_source = 'neighbors') AS n_from_neighbors"),
            rmse("cf_pred").alias("rmse"),
        )
        .join(similarities.groupBy("fold").count(), "fold", "left")
        .selectExpr(
            "fold",
            "n_ratings",
            "coalesce(count, 0) AS n_pairs",
            "n_from_neighbors",
            "rmse",
        )
    )


def _with_out_of_fold_means(
    df: DataFrame, ratings: DataFrame, n_folds: int
) -> DataFrame:
    out_of_fold_means_expr = f"array({', '.join(f'avg(if(fold = {fold}, NULL, rating))' for fold in range(n_folds))})"
    for entity in ("user", "business"):
        means = ratings.groupBy(f"{entity}_id").agg(
            F.expr(f"{out_of_fold_means_expr} AS {entity}_means")
        )
        df = skew_join(df, means, f"{entity}_id", keys_from=ratings)
    return df.withColumn(
        "global_means", ratings.selectExpr(out_of_fold_means_expr).scalar()
    ).selectExpr(
        "*",
        *(
            f"{entity}_means[fold] AS {entity}_mean"
            for entity in ("user", "business", "global")
        ),
    )
