"""Pearson similarity between businesses, computed over the users who rated both.

A co-rating is any two ratings by one user of different businesses, so repeat ratings multiply the count.
Ratings are first aggregated to one cell per user and business: count ``n``, sum ``s`` and sum of squares
``q``. The correlation needs only six sums of products of these, which can be aggregated in any order.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.statistics import pearson, round_for_comparison
from ratingflow.operators.ratings import NumberedRatings
from ratingflow.scaling.joins import skew_join, join_common_neighbors
from ratingflow.scaling.numbering import Numbering
from ratingflow.scaling.pairs import (
    HUB_ROWS,
    PAIR,
    CellCodec,
    CellLists,
    Groups,
    PairAggregator,
    build_group_pairs,
    split_hubs,
    sum_terms,
    estimate_num_tasks,
    build_tiled_pairs,
)
from ratingflow.scaling.ranking import top_k
from ratingflow.scaling.scratch import materialize

BUSINESS_PAIR = ["business_a", "business_b"]
CELL_VALUES = ("n", "s", "q")
BITMAP_WORDS = 64
# Bit-pack a single rating below 16 and its node index into one int.
RATING_CODE = CellCodec(
    f"if(n = 1 AND s BETWEEN 0 AND 15 AND s % 1 = 0 AND node BETWEEN 0 AND {2**27 - 1}, int(node) * 16 + int(s), NULL)",
    {
        "node": "shiftright(code, 4)",
        "n": "1",
        "s": "code & 15",
        "q": "(code & 15) * (code & 15)",
    },
)


def pearson_terms(a: str, b: str) -> dict[str, str]:
    """Return SQL expressions for what two cells of one user contribute to their pair's six Pearson sums."""
    return {
        "n_co": f"{a}.n * {b}.n",
        "sx": f"{a}.s * {b}.n",
        "sy": f"{a}.n * {b}.s",
        "sxx": f"{a}.q * {b}.n",
        "syy": f"{a}.n * {b}.q",
        "sxy": f"{a}.s * {b}.s",
    }


PEARSON_TERMS = pearson_terms("a", "b")


@dataclass(frozen=True)
class FilterSettings:
    """Collaborative filtering parameters. ``hub_rows`` affects only the execution plan, not the result."""

    min_co_ratings: int = 40
    min_similarity: float = 0.1
    top_k: int = 10
    hub_rows: int = HUB_ROWS

    def __post_init__(self):
        if (
            min(self.min_co_ratings, self.top_k, self.hub_rows) < 1
            or self.min_similarity < 0
        ):
            raise ValueError(
                f"Counts must be positive and min_similarity must not be negative: {self}"
            )

    def keeps(self) -> Column:
        """Return a predicate for pairs whose ``n_co`` and ``similarity`` pass both thresholds."""
        return (F.col("n_co") >= self.min_co_ratings) & (
            round_for_comparison("similarity") > self.min_similarity
        )


DEFAULT_FILTER = FilterSettings()


def split_skewed_histories(
    ratings: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> Groups:
    """Split ratings between regular users and hubs (users with very long histories)."""
    return split_hubs(ratings, "user_id", settings.hub_rows)


def rating_cells(ratings: DataFrame, *labels: str) -> DataFrame:
    """Aggregate to one cell per user (``via``) and business (``node``). ``labels`` must depend only on these ids."""
    return (
        ratings.groupBy("user_id", "business_id", *labels)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(rating) AS s"),
            F.expr("sum(rating * rating) AS q"),
        )
        .withColumnsRenamed({"user_id": "via", "business_id": "node"})
    )


def index_businesses(histories: Groups) -> tuple[Groups, Numbering]:
    """Encode each ``business_id`` as an integer index, most rated last, as pair generation expects."""
    business_index = Numbering.of(histories.rows(), "business_id", frequent_last=True)
    return (
        histories.map(lambda ratings: business_index.encode(ratings, "business_id")),
        business_index,
    )


def collect_rating_lists(indexed_histories: Groups) -> CellLists:
    """Collect each non-hub user's indexed history into one row, with one cell per rating."""
    cells = indexed_histories.ordinary.selectExpr(
        "user_id AS via", "business_id AS node", "1L AS n", "1L * rating AS s"
    )
    return CellLists.of(
        cells.withColumn("q", F.expr("s * s")), RATING_CODE, indexed_histories.n_pairs
    )


def build_co_rating_pairing(
    histories: Groups, min_co_ratings: int, *labels: str, lists: CellLists | None = None
) -> PairAggregator:
    """Build the pair aggregator for co-rated businesses.

    Non-hub histories are short, so one shuffle by user serves both cell aggregation and pair generation.
    Indexed businesses without labels are paired from the output of ``collect_rating_lists``, which can be
    precomputed and passed as ``lists``.
    """
    if (
        lists is None
        and not labels
        and ("business_id", "bigint") in histories.ordinary.dtypes
    ):
        lists = collect_rating_lists(histories)
    n_tasks = estimate_num_tasks(histories.ordinary, histories.n_pairs)
    by_user = replace(
        histories, ordinary=histories.ordinary.repartition(n_tasks, "user_id")
    )
    return PairAggregator(
        by_user.map(lambda ratings: rating_cells(ratings, *labels)),
        min_co_ratings,
        lists,
    )


def similarities_from_sums(sums: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute ``business_a``, ``business_b``, ``n_co`` and ``similarity`` from each pair's sums."""
    return sums.withColumn("similarity", pearson()).selectExpr(
        "node_a AS business_a",
        "node_b AS business_b",
        "n_co",
        "similarity",
        *extra_columns,
    )


def similarities_from_histories(
    indexed_histories: Groups,
    business_index: Numbering,
    settings: FilterSettings = DEFAULT_FILTER,
    lists: CellLists | None = None,
) -> DataFrame:
    """Compute ``pearson_similarities`` from ratings already split, indexed and optionally stored as ``lists``."""
    if lists is None:
        lists = CellLists(
            collect_rating_lists(indexed_histories).table.drop("via"), RATING_CODE
        ).stored()
    lists = lists.reaching(
        settings.min_co_ratings, indexed_histories.map(rating_cells).hubs
    )
    sums = build_co_rating_pairing(
        indexed_histories, settings.min_co_ratings, lists=lists
    ).sums(PEARSON_TERMS)
    return business_index.decode_pairs(
        similarities_from_sums(sums).filter(settings.keeps()), *BUSINESS_PAIR
    )


def pearson_similarities(
    ratings: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """Return the distinct business pairs that pass both thresholds, with the smaller id first."""
    return similarities_from_histories(
        *index_businesses(split_skewed_histories(ratings, settings)), settings
    )


def sample_co_ratings(
    cells: DataFrame,
    n_buckets: int,
    hub_rows: int = HUB_ROWS,
    hash_expr: str = "xxhash64(via, node)",
) -> DataFrame:
    """Compute each pair's ``n_co`` in a 1-in-``n_buckets`` sample of co-ratings, without generating the rest.

    ``hash_expr`` assigns each user's ratings to ``n_buckets`` buckets, and only ratings in the same bucket are paired.
    """
    bucketed_cells = materialize(
        cells.withColumn(
            "turn", F.expr(f"explode(sequence(0, least(n, {n_buckets}) - 1))")
        ).selectExpr(
            f"xxhash64(via, (pmod({hash_expr}, {n_buckets}) + turn) % {n_buckets}) AS via",
            "node",
            f"(n - turn - 1) div {n_buckets} + 1 AS n",
        )
    )
    groups = split_hubs(bucketed_cells, "via", hub_rows)
    hub_pairs = [] if groups.hubs is None else [build_tiled_pairs(groups.hubs)]
    return sum_terms(
        {"n_co": PEARSON_TERMS["n_co"]}, build_group_pairs(groups.ordinary), *hub_pairs
    )


def with_support_bound(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``max_n_co``, an upper bound on each node pair's co-rating count, without joining the pair to its raters.

    Raters are hashed into a bitmap per node. Two nodes share at most as many raters as set bits, plus those lost
    to hash collisions in either bitmap. The Cauchy-Schwarz inequality then bounds what repeat ratings can add.
    """

    def bit_count_expr(bitmap: str) -> str:
        return f"aggregate({bitmap}, 0, (total, word) -> total + bit_count(word))"

    summaries = materialize(
        cells.withColumn(
            "bit", F.expr(f"int(pmod(xxhash64(via), {64 * BITMAP_WORDS}))")
        )
        .groupBy("node", F.expr("shiftright(bit, 6) AS place"))
        .agg(
            *map(
                F.expr,
                [
                    "bit_or(shiftleft(1L, bit & 63)) AS word",
                    "count(*) AS size",
                    "sum(n * n - 1) AS excess",
                ],
            )
        )
        .groupBy("node")
        .agg(
            F.expr("map_from_entries(collect_list(struct(place, word))) AS words"),
            F.expr("sum(size - bit_count(word)) AS n_hidden"),
            F.expr("double(sum(excess)) AS excess"),
        )
        .withColumn(
            "words",
            F.expr(
                f"transform(sequence(0, {BITMAP_WORDS - 1}), place -> nvl(words[place], 0L))"
            ),
        )
        .selectExpr("node", "struct(words, n_hidden, excess) AS summary")
    )
    enriched_pairs = pairs
    for side in "ab":
        enriched_pairs = skew_join(
            enriched_pairs,
            summaries.toDF(f"node_{side}", side),
            f"node_{side}",
            "inner",
            pairs,
        )
    n_shared = f"{bit_count_expr('zip_with(a.words, b.words, (x, y) -> x & y)')} + least(a.n_hidden, b.n_hidden)"
    return enriched_pairs.withColumn("n_shared", F.expr(n_shared)).selectExpr(
        *pairs.columns,
        "floor(sqrt((n_shared + a.excess) * (n_shared + b.excess))) AS max_n_co",
    )


def get_sampled_similarities(
    ratings: DataFrame,
    n_buckets: int = 10,
    min_sampled: int = 3,
    settings: FilterSettings = DEFAULT_FILTER,
) -> DataFrame:
    """Compute ``pearson_similarities`` for pairs seen at least ``min_sampled`` times in a sample of co-ratings.

    The sample only selects candidate pairs; their sums are then computed from all ratings. By default, a pair
    is selected with probability 78% at 40 co-ratings, 99% at 80, and over 99.9% at 120. Long histories produce
    many false positives, so candidates that cannot reach the minimum co-rating count are pruned first.
    """
    indexed_ratings = NumberedRatings.of(
        ratings.withColumn(
            "lot", F.pmod(F.xxhash64("user_id", "business_id"), n_buckets)
        )
    )
    cells = materialize(rating_cells(indexed_ratings.rows, "lot"))
    sampled_pairs = sample_co_ratings(
        cells, n_buckets, settings.hub_rows, "lot"
    ).filter(F.col("n_co") >= min_sampled)
    bounded_pairs = materialize(
        with_support_bound(materialize(sampled_pairs.select(*PAIR)), cells)
    )
    candidate_pairs = bounded_pairs.filter(
        F.col("max_n_co") >= settings.min_co_ratings
    ).select(*PAIR)
    sides = [
        cells.selectExpr(f"node AS node_{side}", "via", f"struct(n, s, q) AS {side}")
        for side in "ab"
    ]
    sums = (
        join_common_neighbors(candidate_pairs, *sides, *PAIR, "via")
        .groupBy(*PAIR)
        .agg(
            *(F.expr(f"sum({term}) AS {name}") for name, term in PEARSON_TERMS.items())
        )
    )
    return indexed_ratings.businesses.decode_pairs(
        similarities_from_sums(sums).filter(settings.keeps()), *BUSINESS_PAIR
    )


def compute_out_of_fold_similarities(
    histories: Groups, n_folds: int, settings: FilterSettings
) -> DataFrame:
    """Compute similarities for each held-out ``fold`` from the other folds, generating pairs only once."""
    terms = {"n_co": PEARSON_TERMS["n_co"]}
    fold_structs = []
    for held_out in range(n_folds):
        is_training_pair = f"a.fold <> {held_out} AND b.fold <> {held_out}"
        terms |= {
            f"{name}_{held_out}": f"if({is_training_pair}, {term}, 0)"
            for name, term in PEARSON_TERMS.items()
        }
        sums = ", ".join(f"{name}_{held_out} AS {name}" for name in PEARSON_TERMS)
        fold_structs.append(f"struct({held_out} AS fold, {sums})")
    indexed_histories, business_index = index_businesses(histories)
    aggregator = build_co_rating_pairing(
        indexed_histories, settings.min_co_ratings, "fold"
    )
    fold_sums = aggregator.sums(terms).selectExpr(
        *PAIR, f"inline(array({', '.join(fold_structs)}))"
    )
    return business_index.decode_pairs(
        similarities_from_sums(fold_sums, "fold").filter(settings.keeps()),
        *BUSINESS_PAIR,
    )


def to_bidirectional_edges(similarities: DataFrame) -> DataFrame:
    """Return each pair in both directions, as ``business_id`` and ``neighbor_id``."""
    return similarities.selectExpr(
        "stack(2, business_a, business_b, business_b, business_a) AS (business_id, neighbor_id)",
        "* EXCEPT (business_a, business_b)",
    )


def get_top_n_neighbors(similarities: DataFrame, n: int = 10) -> DataFrame:
    """Return the edges from each business to its ``n`` most similar businesses, with their ``rank``."""
    return top_k(
        to_bidirectional_edges(similarities),
        ["business_id"],
        [round_for_comparison("similarity").desc(), "neighbor_id"],
        n,
    )
