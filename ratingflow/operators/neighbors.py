"""Item-based collaborative filtering: predict a rating from the user's ratings of similar businesses."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.statistics import round_for_comparison
from ratingflow.operators.means import RatingMeans, mean_of_means, mean_ratings
from ratingflow.operators.ratings import ID_COLUMNS
from ratingflow.operators.similarity import (
    DEFAULT_FILTER,
    FilterSettings,
    similarities_from_histories,
    collect_rating_lists,
    to_bidirectional_edges,
    split_skewed_histories,
    index_businesses,
)
from ratingflow.scaling.joins import (
    skew_join,
    bloom_filter_by_keys,
    join_common_neighbors,
)
from ratingflow.scaling.numbering import Numbering
from ratingflow.scaling.pairs import Groups
from ratingflow.scaling.ranking import top_k
from ratingflow.scaling.scratch import materialize, materialize_parts
from ratingflow.scaling.sizing import build_key_batch_filters
from ratingflow.scaling.threads import run_concurrently

MASK_WORDS = 8

_SLOT_EXPR = f"pmod(hash(neighbor_key), {64 * MASK_WORDS}) AS slot"
_CF_SOURCE_EXPR = """CASE WHEN neighbor_mean <> 0 THEN 'neighbors'
                  WHEN user_mean IS NOT NULL AND business_mean IS NOT NULL THEN 'user_item_mean'
                  WHEN user_mean IS NOT NULL THEN 'user_mean'
                  WHEN business_mean IS NOT NULL THEN 'item_mean'
                  ELSE 'global_mean' END"""


@dataclass(frozen=True)
class CollaborativeFilter:
    """An item-based model holding the training ratings, business similarities and mean ratings.

    When serving many small batches, pass the precomputed result of ``build_neighbor_masks`` as ``masks``.
    If ``businesses`` is set, the histories use its integer-encoded ids; everything else uses the original ids.
    """

    histories: Groups
    similarities: DataFrame
    means: RatingMeans
    settings: FilterSettings = DEFAULT_FILTER
    masks: DataFrame | None = None
    businesses: Numbering | None = None

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: FilterSettings = DEFAULT_FILTER,
        similarities: DataFrame | None = None,
    ) -> "CollaborativeFilter":
        """Fit the model. Given precomputed ``similarities``, apply the thresholds to them and skip pair generation."""
        histories, means = run_concurrently(
            ratings.sparkSession,
            lambda: split_skewed_histories(ratings, settings),
            lambda: RatingMeans.of(ratings),
        )
        if similarities is not None:
            return cls(
                histories, similarities.filter(settings.keeps()), means, settings
            )

        # Pair generation already collects each history. Predicting from those lists avoids reshuffling both ids.
        encoded_histories, business_index = index_businesses(histories)
        rating_lists = collect_rating_lists(encoded_histories).stored()
        rating_type = dict(ratings.dtypes)["rating"]
        exploded_ratings = (
            rating_lists.cells()
            .select("via", "node", F.col("s").cast(rating_type))
            .toDF(*ID_COLUMNS, "rating")
        )
        hub_ratings = (
            None
            if encoded_histories.hubs is None
            else materialize(encoded_histories.hubs.select(*exploded_ratings.columns))
        )
        histories = Groups(exploded_ratings, hub_ratings, encoded_histories.n_pairs)
        similarities = materialize(
            similarities_from_histories(
                histories, business_index, settings, rating_lists
            )
        )
        means = replace(means, users=mean_ratings(histories.rows(), "user_id"))
        return cls(histories, similarities, means, settings, businesses=business_index)

    def for_users_of(self, df: DataFrame) -> "CollaborativeFilter":
        """Return a model for only the users in the materialized ``df``, pruning most other histories before shuffles."""
        return replace(
            self,
            histories=self.histories.map(
                lambda ratings: bloom_filter_by_keys(ratings, df, ["user_id"])
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``cf_pred`` and ``cf_source`` to user-business pairs. Duplicate pairs are scored only once."""
        estimates = self.neighbors(
            df.select(*ID_COLUMNS).distinct(), keys_from=df, then=weighted_means
        )
        joined = self.means.attach(skew_join(df, estimates, ID_COLUMNS), keys_from=df)
        return with_prediction(joined).select(*df.columns, "cf_pred", "cf_source")

    def neighbors(
        self,
        pairs: DataFrame,
        keys_from: DataFrame,
        then: Callable[[DataFrame], DataFrame] = lambda df: df,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return the neighbor ratings used to predict each distinct pair, with their ``rank``.

        Large inputs are processed in batches of users, so only one batch's shuffle files are on disk at a time.
        ``then`` receives all neighbors of a batch's pairs. If there are multiple batches, its results are
        materialized with ``options``.
        """
        k = self.settings.top_k
        links = build_neighbor_links(self.similarities, self.businesses)

        def process_batch(batch_filter: Column) -> DataFrame:
            histories = self.histories.map(lambda ratings: ratings.filter(batch_filter))
            return then(
                nearest(
                    find_neighbor_candidates(
                        pairs.filter(batch_filter),
                        histories,
                        links,
                        k,
                        keys_from,
                        self.masks,
                    ),
                    k,
                )
            )

        batch_filters = build_key_batch_filters(keys_from, "user_id", self.similarities)
        if len(batch_filters) == 1:
            return process_batch(*batch_filters)
        return materialize_parts(
            pairs.sparkSession, map(process_batch, batch_filters), options
        )


def build_neighbor_links(
    similarities: DataFrame, business_index: Numbering | None = None
) -> DataFrame:
    """Return bidirectional similarity edges with ``neighbor_key``, the join key to the histories.

    The key is the neighbor's id, encoded with ``business_index`` if one is given.
    """
    links = to_bidirectional_edges(similarities).withColumn(
        "neighbor_key", F.col("neighbor_id")
    )
    return (
        links
        if business_index is None
        else materialize(business_index.encode(links, "neighbor_key"))
    )


def build_neighbor_masks(links: DataFrame) -> DataFrame:
    """Build a ``mask`` per business from ``build_neighbor_links`` output, setting each neighbor's hashed bit."""
    word_exprs = ", ".join(
        f"bit_or(if(slot div 64 = {word}, shiftleft(1L, slot % 64), 0L))"
        for word in range(MASK_WORDS)
    )
    slots = links.selectExpr("business_id", _SLOT_EXPR)
    return slots.groupBy("business_id").agg(F.expr(f"array({word_exprs}) AS mask"))


def find_neighbor_candidates(
    pairs: DataFrame,
    histories: Groups,
    links: DataFrame,
    k: int,
    keys_from: DataFrame,
    masks: DataFrame | None = None,
) -> DataFrame:
    """For each distinct user-business pair, return the user's ratings of that business's neighbors.

    ``links`` is the output of ``build_neighbor_links``. Non-skewed histories are short enough to join
    in full to each pair. Most of those ratings are not of neighbors, so the business's neighbor bitmask
    (a small Bloom filter) prunes them before the shuffle. For hub users with very long histories, a pair
    joins through the business's links if there are fewer of those, and duplicate ratings are capped at
    ``k``, since no more can be among the nearest neighbors.
    """
    neighbor_ratings = histories.map(
        lambda ratings: ratings.withColumnsRenamed(
            {"business_id": "neighbor_key", "rating": "neighbor_rating"}
        )
    )
    masks = build_neighbor_masks(links) if masks is None else masks
    pairs_with_masks = skew_join(pairs, masks, "business_id", "inner", keys_from)
    candidates = (
        skew_join(
            pairs_with_masks,
            neighbor_ratings.ordinary.selectExpr("*", _SLOT_EXPR),
            "user_id",
            "inner",
            keys_from,
        )
        .filter("getbit(mask[shiftright(slot, 6)], slot % 64) = 1")
        .drop("mask", "slot")
        .join(links, ["business_id", "neighbor_key"])
        .drop("neighbor_key")
    )
    if neighbor_ratings.hubs is None:
        return candidates
    hub_rating_counts = materialize(
        neighbor_ratings.hubs.groupBy(*neighbor_ratings.hubs.columns).agg(
            F.count("*").alias("copies")
        )
    )
    hub_candidates = join_common_neighbors(
        pairs, hub_rating_counts, links, *ID_COLUMNS, "neighbor_key", keys_from
    )
    exploded_copies = F.expr(f"explode(sequence(1, least(copies, {k})))")
    return candidates.unionByName(
        hub_candidates.withColumn("copies", exploded_copies).drop(
            "copies", "neighbor_key"
        )
    )


def nearest(candidates: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    """Return each pair's ``k`` most similar candidates, breaking ties by higher rating, then smaller id."""
    order_by = [
        round_for_comparison("similarity").desc(),
        F.desc("neighbor_rating"),
        "neighbor_id",
    ]
    # Each pair has few candidates, spread across partitions, so a map-side top-k would sort them all and drop none.
    return top_k(
        candidates.repartition(*ID_COLUMNS), [*ID_COLUMNS, *extra_keys], order_by, k
    )


def weighted_means(neighbors: DataFrame) -> DataFrame:
    """Compute each pair's similarity-weighted ``neighbor_mean`` and its total weight, ``support``."""
    return neighbors.groupBy(*ID_COLUMNS).agg(
        F.expr("sum(similarity * neighbor_rating) / sum(similarity) AS neighbor_mean"),
        F.expr("sum(similarity) AS support"),
    )


def with_prediction(df: DataFrame) -> DataFrame:
    """Add ``cf_pred`` and ``cf_source``, falling back to the training means if ``neighbor_mean`` is null or 0."""
    return df.withColumns(
        {
            "cf_pred": F.coalesce(F.expr("nullif(neighbor_mean, 0D)"), mean_of_means()),
            "cf_source": F.expr(_CF_SOURCE_EXPR),
        }
    )
