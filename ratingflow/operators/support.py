"""Histogram of business pairs by co-rating count (support), without enumerating the pairs of hub users.

Businesses rated identically by every hub (a user with a very long history) form an *equivalence class*. All
pairs between two classes have the same sums over the hubs, so they are counted together. Pairs enumerated
from non-hub histories are then subtracted from their class-level count and counted with their own totals.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.statistics import pearson, round_for_comparison
from ratingflow.operators.similarity import (
    DEFAULT_FILTER,
    PEARSON_TERMS,
    FilterSettings,
    build_co_rating_pairing,
    rating_cells,
    split_skewed_histories,
    index_businesses,
)
from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.pairs import (
    PAIR,
    Groups,
    PairAggregator,
    sum_terms,
    with_zero_sums,
)
from ratingflow.scaling.ranking import with_running_total
from ratingflow.scaling.scratch import materialize

_SWAPPED_COLUMNS = {
    "node_a": "node_b",
    "node_b": "node_a",
    "sx": "sy",
    "sy": "sx",
    "sxx": "syy",
    "syy": "sxx",
}


def compute_support_histogram(
    ratings: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> DataFrame:
    """For each ``n_co``, count its pairs, its similar pairs, and the pairs retained with it as the minimum support."""

    def to_pair_counts(sums: DataFrame, n_pairs_expr: str) -> DataFrame:
        is_similar = round_for_comparison("similarity") > settings.min_similarity
        scored_pairs = sums.withColumns(
            {"similarity": pearson(), "n_pairs": F.expr(n_pairs_expr)}
        )
        return scored_pairs.select(
            "n_co",
            "n_pairs",
            F.when(is_similar, F.col("n_pairs")).otherwise(0).alias("n_similar"),
        )

    histories, _ = index_businesses(split_skewed_histories(ratings, settings))
    non_hub_sums = build_co_rating_pairing(
        replace(histories, hubs=None), min_co_ratings=1
    ).sums(PEARSON_TERMS)
    partial_counts = [to_pair_counts(non_hub_sums, "1L")]
    if histories.hubs is not None:
        classes, cells = build_hub_equivalence_classes(rating_cells(histories.hubs))
        non_hub_sums = _count_pairs_between_classes(non_hub_sums, classes)
        aggregator = PairAggregator(Groups(cells.filter("false"), cells), min_support=1)
        enumerated_sums = with_zero_sums(
            aggregator.walked_sums(PEARSON_TERMS),
            non_hub_sums.filter("node_a < node_b"),
        )
        inter_class_sums = materialize(
            _with_n_pairs(aggregator.complete(enumerated_sums, PEARSON_TERMS), cells)
        )
        intra_class_sums = sum_terms(
            PEARSON_TERMS, cells.selectExpr("struct(*) AS a", "struct(*) AS b")
        )
        hub_sums = materialize(
            inter_class_sums.drop("n_deferred").unionByName(
                _with_n_pairs(intra_class_sums, cells)
            )
        )
        joined_sums = skew_join(
            non_hub_sums,
            hub_sums.select(*PAIR, F.struct(*PEARSON_TERMS).alias("hub")),
            PAIR,
        )
        total_exprs = (
            f"{name} + coalesce(hub.{name}, 0) AS {name}" for name in PEARSON_TERMS
        )
        partial_counts = [
            aggregator.lone_pair_counts(inter_class_sums).selectExpr(
                "n_co", "n_pairs", "0L AS n_similar"
            ),
            to_pair_counts(hub_sums, "n_pairs"),
            to_pair_counts(
                joined_sums.filter("hub IS NOT NULL").select("hub.*", "n_pairs"),
                "-n_pairs",
            ),
            to_pair_counts(joined_sums.selectExpr(*total_exprs, "n_pairs"), "n_pairs"),
        ]
    counts = (
        reduce(DataFrame.union, partial_counts)
        .groupBy("n_co")
        .agg(F.sum("n_pairs").alias("n_pairs"), F.sum("n_similar").alias("n_similar"))
        .filter("n_pairs > 0")
    )
    return with_running_total(counts, [F.desc("n_co")], "n_similar", "n_kept")


def build_hub_equivalence_classes(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``leader`` (the smallest node with identical cells) and the leaders' cells with ``n_members``."""
    cells = materialize(cells)
    hashes = ", ".join(f"bit_xor(xxhash64({seed}, via, n, s, q))" for seed in (1, 2))
    signatures = materialize(
        cells.groupBy("node").agg(F.expr(f"array({hashes}) AS signature"))
    )
    leaders = signatures.groupBy("signature").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_members")
    )
    classes = skew_join(signatures, leaders, "signature", "inner").select(
        "node", "leader"
    )
    return classes, materialize(
        skew_join(
            cells, leaders.selectExpr("leader AS node", "n_members"), "node", "inner"
        )
    )


def _count_pairs_between_classes(sums: DataFrame, classes: DataFrame) -> DataFrame:
    """Count the pairs with identical sums (``n_pairs``) for each pair of class leaders, smaller leader first.

    If a node appears in no hub history, hubs contribute nothing to its pairs, and both leaders are null.
    """

    def aggregate_by_leader(df: DataFrame, side: str, other_side: str) -> DataFrame:
        relabeled = df.withColumns(
            {
                side: F.col("leader"),
                other_side: F.expr(f"nvl2(leader, {other_side}, NULL)"),
            }
        )
        return materialize(
            relabeled.groupBy(*PAIR, *PEARSON_TERMS).agg(
                F.sum("n_pairs").alias("n_pairs")
            )
        )

    # The sums are already partitioned by their first node. In the second join, null is a hot key.
    sums = aggregate_by_leader(
        sums.selectExpr("*", "1L AS n_pairs").join(
            classes.toDF("node_a", "leader"), "node_a", "left"
        ),
        *PAIR,
    )
    sums = aggregate_by_leader(
        skew_join(sums, classes.toDF("node_b", "leader"), "node_b"), *reversed(PAIR)
    )
    return sums.withColumns(
        {
            column: F.expr(f"if(node_a > node_b, {swapped}, {column})")
            for column, swapped in _SWAPPED_COLUMNS.items()
        }
    )


def _with_n_pairs(sums: DataFrame, cells: DataFrame) -> DataFrame:
    class_sizes = cells.select("node", "n_members").distinct()
    for side in "ab":
        sums = sums.join(class_sizes.toDF(f"node_{side}", f"n_{side}"), f"node_{side}")
    return sums.selectExpr(
        "* EXCEPT (n_a, n_b)",
        "if(node_a = node_b, n_a * (n_a - 1) div 2, n_a * n_b) AS n_pairs",
    )
