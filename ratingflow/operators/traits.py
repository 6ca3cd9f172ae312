"""Correlation between business traits (categories and attribute values) and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.profiles import category_names
from ratingflow.functions.statistics import pearson
from ratingflow.operators.profiles import get_latest_profiles
from ratingflow.scaling.scratch import materialize


def extract_business_traits(businesses: DataFrame) -> DataFrame:
    """Return ``kind``, ``name`` and ``value`` for each category and non-null attribute in the latest profiles."""
    latest_profiles = get_latest_profiles(
        businesses.select("line_id", "business_id", "categories", "attributes"),
        "business_id",
    )
    categories = (
        "transform(categories, name -> struct('category' AS kind, name, '' AS value))"
    )
    attributes = "transform(map_entries(attributes), e -> struct('attribute' AS kind, e.key AS name, e.value AS value))"
    traits = f"inline(concat(coalesce({categories}, array()), coalesce({attributes}, array())))"
    return (
        latest_profiles.withColumn("categories", category_names())
        .selectExpr("business_id", traits)
        .dropna(subset="value")
    )


def compute_trait_correlations(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute each trait's rated business count, rating count, mean rating and point-biserial correlation with rating.

    Ratings are pre-aggregated by business, so a heavily rated business contributes only one row per trait.
    """
    business_totals = materialize(
        ratings.groupBy("business_id").agg(
            F.expr("count(*) AS n"),
            F.expr("sum(rating) AS s"),
            F.expr("sum(rating * rating) AS q"),
        )
    )
    n_ratings, rating_sum, sum_squares = (
        total or 0 for total in business_totals.groupBy().sum("n", "s", "q").first()
    )
    has_variance = (F.col("sx") < n_ratings) & F.lit(
        n_ratings * sum_squares > rating_sum * rating_sum
    )
    return (
        extract_business_traits(businesses)
        .join(business_totals, "business_id")
        .groupBy("kind", "name", "value")
        .agg(
            F.expr("count(*) AS n_businesses"),
            F.expr("sum(n) AS sx"),
            F.expr("sum(s) AS sxy"),
        )
        .selectExpr(
            "*",
            "sx AS sxx",
            f"{n_ratings}L AS n_co",
            f"{rating_sum}L AS sy",
            f"{sum_squares}L AS syy",
        )
        .withColumn("label_correlation", F.when(has_variance, pearson()))
        .selectExpr(
            "kind",
            "name",
            "value",
            "n_businesses",
            "sx AS n_ratings",
            "sxy / sx AS mean_rating",
            "label_correlation",
        )
    )
