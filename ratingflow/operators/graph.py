"""Iterative algorithms on the similarity graph and the bipartite user-business graph.

Each iteration is a join and an aggregation, so no task holds all edges of a node. The state is
checkpointed every few iterations and the previous checkpoint is released. This bounds both the
query plan size and the recomputation needed after an executor failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.ratings import ID_COLUMNS, NumberedRatings
from ratingflow.operators.similarity import BUSINESS_PAIR, to_bidirectional_edges
from ratingflow.scaling.joins import with_hash_join_hint, skew_join
from ratingflow.scaling.numbering import Numbering
from ratingflow.scaling.scratch import materialize, release

PAGERANK_CHECKPOINT_INTERVAL = 5
CORE_CHECKPOINT_INTERVAL = 4


def pagerank(
    similarities: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run similarity-weighted PageRank on integer-encoded ids and return ``n_links`` and ``score`` per business."""
    pairs = materialize(similarities.select(*BUSINESS_PAIR, "similarity"))
    business_index = Numbering.of(to_bidirectional_edges(pairs), "business_id")
    edges = to_bidirectional_edges(
        materialize(business_index.encode(pairs, *BUSINESS_PAIR))
    )
    release(pairs)
    nodes = edges.groupBy("business_id").agg(
        F.expr("count(*) AS n_links"), F.expr("sum(similarity) AS weight")
    )
    n_nodes = max(1, nodes.count())
    scores = last_checkpoint = nodes.withColumn("score", F.lit(1 / n_nodes))
    for iteration in range(1, n_iterations + 1):
        contributions = scores.selectExpr(
            "business_id AS neighbor_id", "score / weight AS share"
        )
        scores = (
            skew_join(
                edges, with_hash_join_hint(contributions, edges), "neighbor_id", "inner"
            )
            .groupBy("business_id")
            .agg(
                F.expr("count(*) AS n_links"),
                F.expr("sum(similarity) AS weight"),
                F.expr(
                    f"{(1 - damping) / n_nodes!r}D + {damping!r}D * sum(similarity * share) AS score"
                ),
            )
        )
        if iteration % PAGERANK_CHECKPOINT_INTERVAL == 0 and iteration < n_iterations:
            scores = materialize(scores)
            release(last_checkpoint)
            last_checkpoint = scores
    return business_index.decode(
        scores.select("business_id", "n_links", "score"), "business_id"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given distinct (``low``, ``high``) edges.

    Large-star and small-star steps (Kiveris et al. 2014) rewire the edges until they form stars,
    which takes a logarithmic number of iterations even on a path graph.
    """

    def with_min_neighbor(directed_edges: DataFrame) -> DataFrame:
        min_neighbors = directed_edges.groupBy("node").agg(
            F.expr("least(min(other), node) AS smallest")
        )
        return skew_join(directed_edges, min_neighbors, "node", "inner")

    checkpoints = []
    while not _is_star_forest(edges):
        bidirectional_edges = edges.selectExpr(
            "stack(2, low, high, high, low) AS (node, other)"
        )
        large_star = (
            with_min_neighbor(bidirectional_edges)
            .filter("other > node")
            .selectExpr("other AS node", "smallest AS other")
        )
        small_star = with_min_neighbor(large_star).selectExpr(
            "smallest AS low", "if(other = smallest, node, other) AS high"
        )
        edges = materialize(small_star.distinct())
        release(*checkpoints)
        checkpoints = [edges]
    return edges.selectExpr(
        "explode(array(low, high)) AS node", "low AS component"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    return (
        edges.selectExpr("stack(2, low, false, high, true) AS (node, is_high)")
        .groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )


def find_bipartite_core(
    ratings: DataFrame, min_user_degree: int = 5, min_business_degree: int = 40
) -> DataFrame:
    """Return the nodes of the largest subgraph in which every user and business meets its minimum degree.

    Alternately prunes users and businesses below their minimum degree until convergence.
    """
    min_degrees = {"user_id": min_user_degree, "business_id": min_business_degree}
    encoded = NumberedRatings.of(ratings.select(*ID_COLUMNS))
    edges = all_edges = materialize(encoded.rows.distinct())
    checkpoints = []

    def prune_edges(
        candidate_edges: DataFrame, remaining_edges: DataFrame, key: str
    ) -> DataFrame:
        retained_nodes = (
            remaining_edges.groupBy(key)
            .count()
            .filter(F.col("count") >= min_degrees[key])
            .select(key)
        )
        return skew_join(
            candidate_edges,
            with_hash_join_hint(retained_nodes, candidate_edges),
            key,
            "left_semi",
            keys_from=all_edges,
        )

    while True:
        remaining_edges = edges
        for key in ID_COLUMNS * CORE_CHECKPOINT_INTERVAL:
            remaining_edges = prune_edges(edges, remaining_edges, key)
        remaining_edges = materialize(remaining_edges)
        edges = materialize(prune_edges(remaining_edges, remaining_edges, "user_id"))
        release(remaining_edges, *checkpoints)
        checkpoints = [edges]
        if (
            edges.groupBy("business_id")
            .count()
            .filter(F.col("count") < min_business_degree)
            .isEmpty()
        ):
            user_degrees = encoded.users.decode(
                _degrees(all_edges, edges, "user"), "entity_id"
            )
            return user_degrees.union(
                encoded.businesses.decode(
                    _degrees(all_edges, edges, "business"), "entity_id"
                )
            )


def _degrees(all_edges: DataFrame, core_edges: DataFrame, entity: str) -> DataFrame:
    total_degrees, core_degrees = (
        edges.groupBy(F.col(f"{entity}_id").alias("entity_id")).agg(
            F.count("*").alias(name)
        )
        for edges, name in ((all_edges, "n_links"), (core_edges, "n_core_links"))
    )
    return total_degrees.join(core_degrees, "entity_id").selectExpr(
        f"'{entity}' AS kind", "*"
    )
