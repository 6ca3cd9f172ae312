"""Find the nearest rated neighbors of each unrated (cold-start) business by category overlap.

The result is exact, but avoids a self-join on frequent categories, which can cover a third of all businesses.
Businesses with identical categories are processed together. Candidate pairs are joined on a *signature*:

* A subset of their common (frequent) categories. Among the rated businesses with such a subset, the
  best matches on that subset alone have the fewest categories, so the top ``n`` suffice.
* A rare category, which by definition has few rated businesses.

A *long* set, one with too many common categories, generates subsets of only its least frequent ones. This first
pass gives each unrated business an initial top ``n``, whose lowest overlap is a lower bound (``floor``) for the
final result. Pairs involving a long set are then joined on single categories, using only the first few of each
side: sets whose overlap reaches the lower bound must share one of these (prefix filtering).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.means import mean_ratings
from ratingflow.operators.profiles import category_sets
from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.ranking import top_k
from ratingflow.scaling.scratch import materialize

RARE_CATEGORY_THRESHOLD = 200
MAX_SUBSET_CATEGORIES = 8

_CANDIDATE_COLUMNS = ["theirs", "neighbor_id", "n_ratings", "mean_rating"]


def find_category_neighbors(
    ratings: DataFrame,
    businesses: DataFrame,
    n: int = 10,
    rare_threshold: int = RARE_CATEGORY_THRESHOLD,
    max_subset_categories: int = MAX_SUBSET_CATEGORIES,
) -> DataFrame:
    """Return each unrated business's top ``n`` rated neighbors by Jaccard ``overlap``, then rating count, then id."""
    popularity_order = [F.desc("n_ratings"), "neighbor_id"]
    catalog = materialize(
        category_sets(businesses)
        .drop("is_open")
        .join(mean_ratings(ratings, "business_id"), "business_id", "left")
    )
    unrated = catalog.filter("n_ratings IS NULL").select("business_id", "categories")
    rated = catalog.filter("n_ratings IS NOT NULL").withColumnRenamed(
        "business_id", "neighbor_id"
    )
    most_rated = top_k(rated, ["categories"], popularity_order, n).drop("rank")
    entries = most_rated.unionByName(
        unrated.select("categories").distinct(), allowMissingColumns=True
    )
    entries = materialize(_split_categories(entries, rare_threshold))
    entries = entries.withColumn("is_long", F.size("common") > max_subset_categories)
    unrated_entries = entries.filter("neighbor_id IS NULL")
    rated_entries = entries.filter("neighbor_id IS NOT NULL")

    def select_top_neighbors(matches: DataFrame) -> DataFrame:
        overlap = F.expr(
            "size(array_intersect(categories, theirs)) / size(array_union(categories, theirs)) AS overlap"
        )
        candidates = matches.select(
            "categories", *_CANDIDATE_COLUMNS, overlap
        ).distinct()
        return top_k(
            candidates, ["categories"], [F.desc("overlap"), *popularity_order], n
        )

    initial_neighbors = materialize(
        select_top_neighbors(
            _join_on_signatures(
                unrated_entries,
                rated_entries,
                popularity_order,
                n,
                max_subset_categories,
            )
        )
    )
    lower_bounds = initial_neighbors.filter(f"rank = {n}").selectExpr(
        "categories", "overlap AS floor"
    )
    long_set_candidates = find_long_set_candidates(
        unrated_entries.join(lower_bounds, "categories", "left").fillna({"floor": 0.0}),
        rated_entries,
    )
    neighbors = select_top_neighbors(
        long_set_candidates.unionByName(
            initial_neighbors.select(*long_set_candidates.columns)
        )
    )
    return skew_join(unrated, neighbors, "categories", "inner").select(
        "business_id", "rank", "neighbor_id", "overlap", "n_ratings", "mean_rating"
    )


def _split_categories(entries: DataFrame, rare_threshold: int) -> DataFrame:
    """Add each entry's ``rare`` and ``common`` categories, with ``common`` sorted by ascending frequency."""
    exploded = entries.withColumn("category", F.explode("categories"))
    category_counts = (
        exploded.groupBy("category")
        .agg(F.count("neighbor_id").alias("n_rated"), F.count("*").alias("n_all"))
        .filter("n_rated > 0 AND n_rated < n_all")
    )
    collect_expr = "collect_list(struct(n_rated, category))"
    return (
        skew_join(exploded, category_counts, "category", "inner")
        .groupBy(*entries.columns)
        .agg(
            F.expr(
                f"collect_list(category) FILTER (WHERE n_rated <= {rare_threshold}) AS rare"
            ),
            F.expr(
                f"sort_array({collect_expr} FILTER (WHERE n_rated > {rare_threshold})).category AS common"
            ),
        )
    )


def find_long_set_candidates(unrated: DataFrame, rated: DataFrame) -> DataFrame:
    """Find pairs involving a long set whose common categories alone could reach the unrated side's ``floor``.

    From the first shared category onward, each set must have at least a ``floor`` fraction of its categories left.
    That fraction, bucketed in steps of 0.05, is part of the join key, so the join itself prunes infeasible pairs.
    """

    def explode_common_categories(entries: DataFrame, sides_expr: str) -> DataFrame:
        return entries.selectExpr(
            "*", "posexplode(common) AS (position, category)"
        ).selectExpr(
            "*",
            "(size(common) - position) / size(categories) AS share_left",
            f"explode({sides_expr}) AS long_side",
        )

    queries = explode_common_categories(
        unrated, "if(is_long, array('cold', 'rated'), array('rated'))"
    ).filter("share_left >= floor")
    queries = materialize(
        queries.selectExpr(
            "category", "long_side", "floor(20 * floor) AS step", "categories"
        )
    )
    candidates = explode_common_categories(
        rated, "array(if(is_long, 'rated', 'cold'))"
    ).withColumnRenamed("categories", "theirs")
    candidates = candidates.withColumn(
        "step", F.expr("explode(sequence(0L, floor(20 * share_left)))")
    )
    return skew_join(
        candidates, queries, ["category", "long_side", "step"], "inner"
    ).select("categories", *_CANDIDATE_COLUMNS)


def _join_on_signatures(
    unrated: DataFrame,
    rated: DataFrame,
    popularity_order: list,
    n: int,
    max_subset_categories: int,
) -> DataFrame:
    """Join unrated ``categories`` to rated businesses by signature. ``theirs`` holds the rated side's categories."""
    signature_expr = (
        "concat_ws(',', filter(listed, (category, i) -> getbit(mask, i) = 1))"
    )
    subsets_expr = f"transform(sequence(1, shiftleft(1, size(listed)) - 1), mask -> {signature_expr})"

    def explode_subset_signatures(entries: DataFrame) -> DataFrame:
        prefixes = entries.withColumn(
            "listed", F.slice("common", 1, max_subset_categories)
        ).filter("size(listed) > 0")
        return prefixes.withColumn("signature", F.explode(F.expr(subsets_expr))).drop(
            "listed"
        )

    def explode_rare_signatures(entries: DataFrame) -> DataFrame:
        return entries.withColumn("signature", F.explode("rare"))

    top_per_subset = top_k(
        explode_subset_signatures(rated),
        ["signature"],
        [F.size("categories"), *popularity_order],
        n,
    ).drop("rank")
    candidates = top_per_subset.unionByName(
        explode_rare_signatures(rated)
    ).withColumnRenamed("categories", "theirs")
    queries = (
        explode_subset_signatures(unrated)
        .unionByName(explode_rare_signatures(unrated))
        .select("signature", "categories")
    )
    return skew_join(
        candidates.select("signature", *_CANDIDATE_COLUMNS),
        queries,
        "signature",
        "inner",
    )
