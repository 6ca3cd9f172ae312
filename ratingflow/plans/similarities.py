"""Jobs that compute business and user similarities and analyze the resulting graph."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.audiences import find_overlapping_audiences
from ratingflow.operators.graph import (
    connected_components,
    find_bipartite_core,
    pagerank,
)
from ratingflow.operators.similarity import (
    DEFAULT_FILTER,
    FilterSettings,
    get_top_n_neighbors,
    pearson_similarities,
    get_sampled_similarities,
)
from ratingflow.operators.stand_ins import find_category_neighbors
from ratingflow.operators.support import compute_support_histogram
from ratingflow.operators.user_neighbors import (
    USER_FILTER_SETTINGS,
    get_eligible_user_ratings,
    find_similar_users,
)
from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.scratch import materialize
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import publish


def business_similarities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FilterSettings = DEFAULT_FILTER,
) -> DataFrame:
    """Write ``similarities``: the Pearson correlation of businesses that share enough raters."""
    return publish(
        pearson_similarities(DataFolder(spark, data_dir).train(), settings),
        output_dir,
        "similarities",
    )


def approx_similarities(
    spark: SparkSession,
    data_dir: str,
    thinning: int = 10,
    min_sampled: int = 3,
    settings: FilterSettings = DEFAULT_FILTER,
) -> DataFrame:
    """Approximate the similarity table by sampling one in ``thinning`` of each user's co-ratings.

    Pairs sampled at least ``min_sampled`` times are computed exactly; low-support pairs may be missing.
    """
    return get_sampled_similarities(
        DataFolder(spark, data_dir).train(), thinning, min_sampled, settings
    )


def co_rating_support_histogram(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.1
) -> DataFrame:
    """Count the business pairs retained at each minimum co-rating threshold."""
    return compute_support_histogram(
        DataFolder(spark, data_dir).train(),
        FilterSettings(min_similarity=min_similarity),
    )


def similar_businesses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = 10,
    settings: FilterSettings = DEFAULT_FILTER,
) -> DataFrame:
    """Write ``similar_businesses``: each business's top ``n`` neighbors, for 'more like this' recommendations."""
    top_neighbors = get_top_n_neighbors(
        pearson_similarities(DataFolder(spark, data_dir).train(), settings), n
    )
    columns = ["business_id", "rank", "neighbor_id AS similar_id", "n_co", "similarity"]
    return publish(top_neighbors.selectExpr(*columns), output_dir, "similar_businesses")


def user_similarities(
    spark: SparkSession, data_dir: str, settings: FilterSettings = USER_FILTER_SETTINGS
) -> DataFrame:
    """Find pairs of users with correlated ratings of the businesses that both rated."""
    eligible_ratings = get_eligible_user_ratings(
        DataFolder(spark, data_dir).train(), settings.min_co_ratings
    )
    return find_similar_users(eligible_ratings, settings)


def cold_start_business_neighbors(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """For each business without training ratings, find the top ``n`` rated businesses by category similarity."""
    data = DataFolder(spark, data_dir)
    return find_category_neighbors(data.train(), data.businesses(), n)


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, min_users: int = 20
) -> DataFrame:
    """Find businesses that share at least half of their raters, such as duplicate listings."""
    return find_overlapping_audiences(DataFolder(spark, data_dir).train(), min_users)


def similarity_clusters(
    spark: SparkSession,
    data_dir: str,
    link_similarity: float = 0.6,
    settings: FilterSettings = DEFAULT_FILTER,
) -> DataFrame:
    """Cluster businesses into the connected components of the graph of highly similar pairs."""
    settings = replace(
        settings, min_similarity=max(settings.min_similarity, link_similarity)
    )
    similar_pairs = pearson_similarities(DataFolder(spark, data_dir).train(), settings)
    edges = materialize(
        similar_pairs.selectExpr("business_a AS low", "business_b AS high")
    )
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count("*").alias("cluster_size"))
    degrees = (
        edges.selectExpr("explode(array(low, high)) AS node")
        .groupBy("node")
        .agg(F.count("*").alias("n_links"))
    )
    return (
        skew_join(components, sizes, "component", "inner")
        .join(degrees, "node")
        .selectExpr(
            "node AS business_id", "component AS cluster_id", "cluster_size", "n_links"
        )
    )


def business_centrality(
    spark: SparkSession,
    data_dir: str,
    n_passes: int = 20,
    settings: FilterSettings = DEFAULT_FILTER,
) -> DataFrame:
    """Score businesses by PageRank on the similarity graph, to choose which ones new users rate first."""
    return pagerank(
        pearson_similarities(DataFolder(spark, data_dir).train(), settings), n_passes
    )


def dense_rating_core(
    spark: SparkSession,
    data_dir: str,
    min_user_links: int = 5,
    min_business_links: int = 40,
) -> DataFrame:
    """Find the bipartite core of users and businesses with enough ratings for collaborative filtering."""
    return find_bipartite_core(
        DataFolder(spark, data_dir).train(), min_user_links, min_business_links
    )
