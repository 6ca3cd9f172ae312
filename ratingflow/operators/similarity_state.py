"""Incremental maintenance of the similarity table.

Alongside ``similarities``, the output folder stores the state tables it derives from: ``rating_cells``, the
``hubs`` among the users, and the ``pair_sums`` over the enumerated cells (see ``scaling.pairs``). An update
pairs only the changed cells with the rest of their user's history. Cells and sums are bucketed, so a small
batch of ratings reads only the buckets of the affected users and pairs.

Nodes are the stable business indices in ``business_numbers``. A stored pair is keyed by its two indices and
colocated with the other pairs of its first business, so that business's id, ``node_a``, compresses well.
"""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.similarity import (
    BUSINESS_PAIR,
    CELL_VALUES,
    DEFAULT_FILTER,
    PEARSON_TERMS,
    RATING_CODE,
    FilterSettings,
    similarities_from_sums,
    pearson_terms,
    rating_cells,
    split_skewed_histories,
    index_businesses,
)
from ratingflow.scaling.joins import add_increments_to_totals, skew_join
from ratingflow.scaling.numbering import Numbering
from ratingflow.scaling.pairs import (
    PAIR,
    CellLists,
    PairAggregator,
    canonicalize_pairs,
    split_hubs,
    sum_terms,
    with_zero_sums,
)
from ratingflow.scaling.scratch import materialize
from ratingflow.scaling.threads import run_concurrently
from ratingflow.sources.output_folder import DELETED, Commit

CELL_KEY = ["via", "node"]
_NODE_INDEX_COLUMNS = ["number_a", "number_b"]
_CELL_COLUMNS = [*CELL_KEY, *CELL_VALUES, "is_walked"]
_ENUMERATED_VALUES = "if(is_walked, struct(n, s, q), struct(0L AS n, 0L AS s, 0L AS q))"


def initialize_similarities(
    commit: Commit, ratings: DataFrame, settings: FilterSettings = DEFAULT_FILTER
) -> None:
    """Build the similarity table and its state. The settings are persisted for all later updates."""
    commit.notes["filter_settings"] = asdict(settings)
    histories, business_index = index_businesses(
        split_skewed_histories(ratings, settings)
    )
    commit.replace("business_numbers", business_index.table)
    # Cluster by user so repeated ids compress well, both in storage and in every later shuffle.
    by_user = replace(histories, ordinary=histories.ordinary.repartition("user_id"))
    cells = materialize(by_user.map(rating_cells).rows().sortWithinPartitions("via"))
    groups = split_hubs(cells, "via", settings.hub_rows)
    aggregator = PairAggregator(
        groups,
        settings.min_co_ratings,
        CellLists.of(groups.ordinary, RATING_CODE, groups.n_pairs),
    )

    def write_pairs() -> None:
        enumerated_sums = _to_state_schema(
            aggregator.walked_sums(PEARSON_TERMS), business_index
        )
        sums = _from_state_schema(
            commit.replace(
                "pair_sums", enumerated_sums, bucket_by=["number_a"], arrives_dealt=True
            )
        )
        similar_pairs = similarities_from_sums(
            aggregator.complete(sums, PEARSON_TERMS)
        ).filter(settings.keeps())
        commit.replace(
            "similarities", business_index.decode_pairs(similar_pairs, *BUSINESS_PAIR)
        )

    def write_cells() -> None:
        commit.replace(
            "rating_cells", aggregator.cells().select(*_CELL_COLUMNS), bucket_by=["via"]
        )
        _write_hubs(commit, aggregator)

    run_concurrently(commit.spark, write_pairs, write_cells)


def update_similarities(commit: Commit, ratings: DataFrame) -> None:
    """Apply new ratings incrementally by inserting, updating and deleting the affected pairs."""
    settings = FilterSettings(**commit.notes["filter_settings"])
    commit.append(
        "business_numbers",
        Numbering(commit.read("business_numbers")).continued(ratings, "business_id"),
    )
    business_index = Numbering(commit.read("business_numbers"))
    new_cells = materialize(rating_cells(business_index.encode(ratings, "business_id")))
    aggregator = _build_pair_aggregator(
        _get_affected_histories(commit, new_cells), settings
    )
    cells = (
        materialize(aggregator.cells()) if aggregator.has_hubs else aggregator.cells()
    )

    def write_pairs() -> None:
        deltas = _compute_sum_deltas(cells)
        hub_rated_nodes = cells.filter("is_hub AND is_new").select("node").distinct()
        has_new_hub_ratings = aggregator.has_hubs and not hub_rated_nodes.isEmpty()
        if has_new_hub_ratings:
            deltas = with_zero_sums(
                deltas,
                _filter_pairs_by_nodes(
                    hub_rated_nodes, aggregator.pairs_of_heavy_nodes()
                ),
            )
        deltas = materialize(deltas)
        previous_sums = _from_state_schema(commit.read("pair_sums"))
        affected_bucket_sums = _from_state_schema(
            commit.read("pair_sums", deltas.selectExpr("node_a AS number_a"))
        )
        totals = _to_state_schema(
            add_increments_to_totals(deltas, affected_bucket_sums, PAIR), business_index
        )
        sums = _from_state_schema(
            commit.upsert("pair_sums", totals, _NODE_INDEX_COLUMNS)
        )
        if has_new_hub_ratings:
            # Stored sums exclude deferred cells, so changing one may affect any pair that includes its business.
            hub_affected_sums = _filter_pairs_by_nodes(
                hub_rated_nodes, materialize(aggregator.within_reach(previous_sums))
            ).distinct()
            sums = sums.unionByName(hub_affected_sums.join(deltas, PAIR, "left_anti"))
        affected_pairs = business_index.decode_pairs(
            similarities_from_sums(aggregator.complete(sums, PEARSON_TERMS)),
            *BUSINESS_PAIR,
        )
        commit.upsert(
            "similarities",
            affected_pairs.withColumn(DELETED, ~settings.keeps()),
            BUSINESS_PAIR,
        )

    def write_cells() -> None:
        changed_cells = cells.filter("is_new OR is_walked <> (before.n > 0)")
        commit.upsert("rating_cells", changed_cells.select(*_CELL_COLUMNS), CELL_KEY)
        _write_hubs(commit, aggregator)

    run_concurrently(commit.spark, write_pairs, write_cells)


def _build_pair_aggregator(
    cells: DataFrame, settings: FilterSettings
) -> PairAggregator:
    return PairAggregator(
        split_hubs(cells, "via", settings.hub_rows), settings.min_co_ratings
    )


def _to_state_schema(sums: DataFrame, business_index: Numbering) -> DataFrame:
    indexed_sums = sums.withColumnsRenamed(
        dict(zip(PAIR, _NODE_INDEX_COLUMNS, strict=True))
    )
    # Every index has an id. The left join only stops Spark from broadcasting the sums and losing their partitioning.
    sums_with_ids = indexed_sums.join(
        business_index.table.selectExpr("id AS node_a", "number AS number_a"),
        "number_a",
        "left",
    )
    return sums_with_ids.select("node_a", *_NODE_INDEX_COLUMNS, *PEARSON_TERMS)


def _from_state_schema(stored_sums: DataFrame) -> DataFrame:
    return stored_sums.selectExpr(
        "number_a AS node_a", "number_b AS node_b", *PEARSON_TERMS
    )


def _write_hubs(commit: Commit, aggregator: PairAggregator) -> None:
    if aggregator.has_hubs:
        commit.replace(
            "hubs", aggregator.cells().filter("is_hub").select("via").distinct()
        )


def _get_affected_histories(commit: Commit, new_cells: DataFrame) -> DataFrame:
    """Return the updated cells of users with new ratings, and of all hubs, whose order may have changed.

    ``before`` holds the cell's previous contribution to the stored sums.
    """
    users = new_cells.select("via")
    if commit.has("hubs"):
        users = users.union(commit.read("hubs"))
    stored_cells = skew_join(
        commit.read("rating_cells", around=users), users.distinct(), "via", "left_semi"
    )
    before_fields = ", ".join(
        f"sum(if(is_walked, {column}, 0)) AS {column}" for column in CELL_VALUES
    )
    return materialize(
        stored_cells.unionByName(new_cells, allowMissingColumns=True)
        .groupBy(*CELL_KEY)
        .agg(
            *(F.sum(column).alias(column) for column in CELL_VALUES),
            F.expr(f"struct({before_fields}) AS before"),
            F.expr("bool_or(is_walked IS NULL) AS is_new"),
        )
    )


def _compute_sum_deltas(cells: DataFrame) -> DataFrame:
    """Compute deltas to the enumerated sums for each pair with a cell whose contribution changed."""
    enumerated_cells = (
        cells.selectExpr(*CELL_KEY, "before", f"{_ENUMERATED_VALUES} AS now")
        .filter("before.n > 0 OR now.n > 0")
        .selectExpr(
            "via", "struct(node, before, now, before.n <> now.n AS has_changed) AS y"
        )
    )
    changed_cells = enumerated_cells.filter("y.has_changed").withColumnRenamed("y", "x")
    pairs = skew_join(enumerated_cells, changed_cells, "via", "inner").filter(
        "NOT y.has_changed OR x.node < y.node"
    )
    new_terms = pearson_terms("a.now", "b.now")
    old_terms = pearson_terms("a.before", "b.before")
    return sum_terms(
        {name: f"{new_terms[name]} - {old_terms[name]}" for name in new_terms},
        canonicalize_pairs(pairs),
    )


def _filter_pairs_by_nodes(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    matched_on_a, matched_on_b = (
        skew_join(pairs, nodes.toDF(side), side, "left_semi") for side in PAIR
    )
    return matched_on_a.unionByName(matched_on_b)
