"""Exact aggregations over co-occurring node pairs, without enumerating every pair in a large group.

The input is *cells*: one row per ``node`` per group ``via``, with a weight ``n`` and any other
values. For business similarities the nodes are businesses and the groups are users; for user
similarities the roles are swapped. A *term* is a SQL expression over two cells ``a`` and ``b`` of
the same group, summed over all groups that a pair shares. The term ``n_co`` is the pair's support.

An ordinary group has a bounded size, so its pairs are enumerated (*walked*) in a single task.
Larger groups are *hubs*. Each node *defers* its largest hubs, as long as they cannot meet the
minimum support on their own. Deferred cells generate no pairs; they are looked up afterwards for
the candidate pairs generated by other groups. The remaining hub cells are enumerated in tiles of
bounded size. This is weighted prefix filtering (Bayardo, Ma and Srikant 2007).

A single high-weight cell could lift any pair of its node to the minimum support. So that other nodes
can still defer, such a *heavy* node generates its own candidate pairs, at a cost linear in its hubs.

Pairs are not shuffled individually. Each cell is shuffled with the later cells of its group as one *stripe* (Lin 2008),
and all sums for its node are computed in the task that receives its stripes. Frequent nodes should sort last to keep
their stripes short; ``Numbering`` can provide that order. With ``CellLists``, each later cell takes four bytes.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.scaling.joins import MAX_FILTER_WORDS, skew_join
from ratingflow.scaling.ranking import top_k
from ratingflow.scaling.scratch import materialize
from ratingflow.scaling.sizing import shuffle_partitions

HUB_ROWS = 1000
TILE_SIZE = 500
MAX_LIGHT_WEIGHT = 2
# Memory budget in words: each aggregated pair takes one word per term, plus WORDS_PER_KEY for its key.
WORDS_PER_TASK, WORDS_PER_KEY = 14_000_000, 8
PAIR = ["node_a", "node_b"]

_N_PAIRS = "sum(count / 2 * (count - 1))"

Terms = Mapping[str, str]


@dataclass(frozen=True)
class Groups:
    """A table's rows, split by group size. ``hubs`` is None if there are no large groups.

    ``n_pairs`` is the number of row pairs within ordinary groups, used to choose the number of aggregation tasks.
    """

    ordinary: DataFrame
    hubs: DataFrame | None
    n_pairs: int = 0

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Groups":
        return Groups(
            transform(self.ordinary),
            None if self.hubs is None else transform(self.hubs),
            self.n_pairs,
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hubs is None else self.ordinary.unionByName(self.hubs)
        )


@dataclass(frozen=True)
class CellCodec:
    """SQL to ``pack`` a cell into a non-negative int ``code`` (null if it doesn't fit) and to decode its ``fields``."""

    pack: str
    fields: Mapping[str, str]

    def explode(self, df: DataFrame, structs_col: str, output_col: str) -> DataFrame:
        """Return one row per cell in the ``codes`` array and in the struct array ``structs_col``."""
        negative_indices = (
            f"if(size({structs_col}) > 0, sequence(-size({structs_col}), -1), array())"
        )
        fields = (
            f"if(code < 0, element_at({structs_col}, code).{key}, {sql}) AS {key}"
            for key, sql in self.fields.items()
        )
        return (
            df.selectExpr(
                "*",
                f"explode_outer(concat(nvl(codes, array()), {negative_indices})) AS code",
            )
            .filter("code IS NOT NULL")
            .selectExpr(*df.columns, f"struct({', '.join(fields)}) AS {output_col}")
        )


@dataclass(frozen=True)
class CellLists:
    """A ``table`` with one row per bounded-size group: packed cells in ``codes``, unpackable cells in ``others``.

    If ``hopeful``, a bitmap of candidate node IDs, is set, stripes are built only for those nodes.
    """

    table: DataFrame
    code: CellCodec
    hopeful: DataFrame | None = None

    @classmethod
    def of(cls, cells: DataFrame, codec: CellCodec, n_pairs: int = 0) -> "CellLists":
        """Collect cells by group. A node may have several cells in a group; they aren't paired with each other."""
        encoded = cells.selectExpr(
            "via",
            f"{codec.pack} AS code",
            f"nvl2({codec.pack}, NULL, {_cell_struct_sql(cells)}) AS other",
        )
        aggs = (
            "sort_array(collect_list(code)) AS codes",
            "sort_array(collect_list(other)) AS others",
            f"max(nvl(other.node, {codec.fields['node']})) AS last_node",
        )
        return cls(
            encoded.repartition(estimate_num_tasks(cells, n_pairs), "via")
            .groupBy("via")
            .agg(*map(F.expr, aggs)),
            codec,
        )

    def stored(self) -> "CellLists":
        return replace(self, table=materialize(self.table))

    def reaching(self, min_support: int, hubs: DataFrame | None) -> "CellLists":
        """Prune from materialized lists the stripes of nodes that cannot reach ``min_support``, even with ``hubs``.

        A cell's contribution to a pair is bounded by its weight times the maximum node weight in its group.
        """
        n_nodes = f"size(array_distinct(transform(codes, code -> {self.code.fields['node']})))"
        packed_bound = f"aggregate(codes, 0L, (total, code) -> total + {self.code.fields['n']}) - {n_nodes} + 1"
        max_weight = F.expr(
            f"aggregate(others, {packed_bound}, (total, y) -> total + y.n)"
        )
        cells = self.code.explode(
            self.table.withColumn("max_n", max_weight), "others", "a"
        ).select("a.*", "max_n")
        if hubs is not None:
            hub_cells = skew_join(
                hubs, hubs.groupBy("via").agg(F.max("n").alias("max_n")), "via", "inner"
            )
            cells = cells.unionByName(hub_cells.select(*cells.columns))
        nodes = (
            cells.groupBy("node")
            .agg(F.expr("sum(double(n) * max_n) AS reach"))
            .filter(f"reach >= {min_support}")
        )
        bitmap = nodes.groupBy(F.expr(_bitmap_word_sql("node"))).agg(
            F.expr(f"bit_or({_bit_mask_sql('node')}) AS bits")
        )
        return replace(self, hopeful=materialize(bitmap))

    def cells(self) -> DataFrame:
        """Return all cells, contiguous by group, so that repeated ``via`` values compress well in a shuffle."""
        return self.code.explode(self.table, "others", "cell").select("via", "cell.*")

    def stripes(self) -> DataFrame:
        """Return each cell ``a`` with the later cells of its group, packed in ``codes`` or unpacked in ``later``."""
        codes = f"filter(codes, code -> {self.code.fields['node']} > a.node) AS codes"
        exploded = self.code.explode(self.table, "others", "a").filter(
            "a.node < last_node"
        )
        if self.hopeful is not None:
            with_bitmap = exploded.selectExpr("*", _bitmap_word_sql("a.node")).join(
                F.broadcast(self.hopeful), "word"
            )
            exploded = with_bitmap.filter(f"bits & {_bit_mask_sql('a.node')} <> 0")
        return exploded.selectExpr(
            "a", codes, "filter(others, y -> y.node > a.node) AS later"
        )


def split_hubs(df: DataFrame, key: str, hub_threshold: int = HUB_ROWS) -> Groups:
    """Split off the rows of hot keys, those with more than ``hub_threshold`` rows.

    String keys are counted by hash to shuffle fewer bytes. Only keys with a frequent hash are then counted exactly.
    """
    hashed = df.select(
        key,
        (F.xxhash64(key) if (key, "string") in df.dtypes else F.col(key)).alias(
            "_hash"
        ),
    )
    is_large = F.col("count") > hub_threshold
    sizes = (
        hashed.groupBy("_hash")
        .count()
        .withColumn("_hash", F.when(is_large, F.col("_hash")))
    )
    totals = materialize(sizes.groupBy("_hash").agg(F.expr(f"{_N_PAIRS} AS n_pairs")))
    n_frequent, n_pairs = totals.agg(
        F.count("_hash"), F.sum(F.when(F.isnull("_hash"), F.col("n_pairs")))
    ).first()
    n_pairs = int(n_pairs or 0)
    if not n_frequent:
        return Groups(df, None, n_pairs)
    candidates = skew_join(
        hashed, totals.select("_hash").dropna(), "_hash", "left_semi"
    )
    hubs = materialize(
        candidates.groupBy(key).count().filter(is_large).select(key).dropna()
    )
    if hubs.isEmpty():
        return Groups(df, None, n_pairs)
    return Groups(
        skew_join(df, hubs, key, "left_anti"),
        materialize(skew_join(df, hubs, key, "left_semi")),
        n_pairs,
    )


def estimate_num_tasks(cells: DataFrame, n_pairs: int, n_terms: int = 0) -> int:
    """Return enough tasks for each one's pairs to fit in memory, as a multiple of the shuffle partition count."""
    n_partitions = shuffle_partitions(cells)
    return n_partitions * (
        n_pairs * (n_terms + WORDS_PER_KEY) // (WORDS_PER_TASK * n_partitions) + 1
    )


def build_group_stripes(cells: DataFrame, n_pairs: int = 0) -> DataFrame:
    """Return each cell ``a`` with the ``later`` cells of its group. Groups must have a bounded size."""
    return (
        cells.repartition(estimate_num_tasks(cells, n_pairs), "via")
        .groupBy("via")
        .agg(F.expr(f"sort_array(collect_list({_cell_struct_sql(cells)})) AS cells"))
        .selectExpr("cells", "posexplode(cells) AS (position, a)")
        .filter("position + 1 < size(cells)")
        .selectExpr("a", "slice(cells, position + 2, size(cells)) AS later")
    )


def build_tiled_stripes(
    cells: DataFrame, n_pairs: int = 0, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return each cell ``a`` with the ``later`` cells of its group, split into chunks of bounded size."""
    sizes = (
        cells.groupBy("via")
        .count()
        .filter("count > 1")
        .selectExpr("via", f"ceil(count / {tile_side}) AS n_bands")
    )
    bands = (
        skew_join(cells, sizes, "via", "inner")
        .groupBy("via", "n_bands", F.expr("pmod(xxhash64(node), n_bands) AS band"))
        .agg(F.expr(f"sort_array(collect_list({_cell_struct_sql(cells)})) AS cells"))
        .selectExpr(
            "via", "band", "explode(sequence(0L, n_bands - 1)) AS other", "cells"
        )
    )
    tile_keys = ["via", "down", "across"]
    n_tasks = estimate_num_tasks(cells, n_pairs)
    left = bands.toDF("via", "down", "across", "xs").repartition(n_tasks, *tile_keys)
    right = bands.toDF("via", "across", "down", "ys").repartition(n_tasks, *tile_keys)
    exploded = left.join(right, tile_keys).selectExpr("explode(xs) AS a", "ys")
    return exploded.selectExpr("a", "filter(ys, y -> y.node > a.node) AS later")


def sum_stripes(
    terms: Terms, stripes: DataFrame, n_pairs: int, codec: CellCodec | None = None
) -> DataFrame:
    """Sum the terms by node pair, shuffling only the stripes. ``codec`` decodes their ``codes`` column."""
    partitioned = (
        stripes.withColumn("node_a", F.col("a.node"))
        .repartition(estimate_num_tasks(stripes, n_pairs, len(terms)), "node_a")
        .sortWithinPartitions("node_a")
    )
    if codec is None:
        # A plain explode would make Spark recompute each stripe to check whether it is empty.
        pairs = partitioned.selectExpr(
            "node_a", "a", "explode_outer(later) AS b"
        ).filter("b IS NOT NULL")
    else:
        pairs = codec.explode(partitioned, "later", "b")
    sums = (
        F.expr(f"coalesce(sum({term}), 0) AS {name}") for name, term in terms.items()
    )
    return pairs.groupBy("node_a", F.expr("b.node AS node_b")).agg(*sums)


def build_group_pairs(cells: DataFrame) -> DataFrame:
    """Return cell pairs ``a`` and ``b`` within each group, smaller node first. Groups must have a bounded size."""
    return build_group_stripes(cells).selectExpr("a", "explode_outer(later) AS b")


def build_tiled_pairs(cells: DataFrame, tile_side: int = TILE_SIZE) -> DataFrame:
    """Return cell pairs ``a`` and ``b`` within each group, smaller node first, partitioned into bounded tiles."""
    bands = (
        cells.groupBy("via")
        .count()
        .filter("count > 1")
        .selectExpr("via", f"ceil(count / {tile_side}) AS n_bands")
    )
    banded = skew_join(cells, bands, "via", "inner").selectExpr(
        "via",
        "n_bands",
        "pmod(xxhash64(node), n_bands) AS band",
        f"{_cell_struct_sql(cells)} AS cell",
    )
    left = banded.selectExpr(
        "via",
        "band AS low",
        "explode(sequence(band, n_bands - 1)) AS high",
        "cell AS x",
    )
    right = banded.selectExpr(
        "via", "explode(sequence(0L, band)) AS low", "band AS high", "cell AS y"
    )
    tile_keys = ["via", "low", "high"]
    n_tasks = shuffle_partitions(cells)
    tiles = left.repartition(n_tasks, *tile_keys).join(
        right.repartition(n_tasks, *tile_keys), tile_keys
    )
    return canonicalize_pairs(tiles.filter("low < high OR x.node < y.node"))


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Rename cells ``x`` and ``y`` to ``a`` and ``b``, with the smaller node first."""
    return pairs.selectExpr(
        "if(x.node < y.node, x, y) AS a", "if(x.node < y.node, y, x) AS b"
    )


def sum_terms(terms: Terms, *pair_dfs: DataFrame) -> DataFrame:
    """Sum the terms over rows of cells ``a`` and ``b``, grouped by node pair."""
    columns = [
        "a.node AS node_a",
        "b.node AS node_b",
        *(f"{term} AS {name}" for name, term in terms.items()),
    ]
    summands = reduce(DataFrame.union, (df.selectExpr(*columns) for df in pair_dfs))
    return summands.groupBy(*PAIR).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in terms)
    )


def with_zero_sums(sums: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a zero-filled row for each pair that is missing from ``sums``."""
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in sums.columns
        if name not in PAIR
    )
    return (
        sums.unionByName(pairs.select(*PAIR), allowMissingColumns=True)
        .groupBy(*PAIR)
        .agg(*totals)
    )


class PairAggregator:
    """Aggregates the node pairs in ``groups`` that have a support of at least ``min_support``.

    Pairs that co-occur in only one hub and no other group may be omitted. They have no correlation, and
    ``lone_pair_counts`` accounts for them. ``lists`` is an optional compact encoding of the ordinary groups.
    """

    def __init__(
        self, groups: Groups, min_support: int, lists: CellLists | None = None
    ):
        self._ordinary = groups.ordinary
        self._lists = lists
        self._n_pairs = groups.n_pairs
        self._min_support = min_support
        self._hubs = None if groups.hubs is None else _Hubs(groups.hubs, min_support)

    @property
    def has_hubs(self) -> bool:
        return self._hubs is not None

    def sums(self, terms: Terms) -> DataFrame:
        """Return ``node_a``, ``node_b``, the sum of each term and ``n_deferred``, the support from deferred cells."""
        return self.complete(self.walked_sums(terms), terms)

    def cells(self) -> DataFrame:
        """Return all cells with ``is_hub`` and ``is_walked`` flags."""
        ordinary = self._ordinary.selectExpr(
            "*", "false AS is_hub", "true AS is_walked"
        )
        if self._hubs is None:
            return ordinary
        return ordinary.unionByName(self._hubs.cells.selectExpr("*", "true AS is_hub"))

    def walked_sums(self, terms: Terms) -> DataFrame:
        """Return partial sums that exclude deferred cells, without filtering by support."""
        if self._lists is None:
            stripes = build_group_stripes(self._ordinary, self._n_pairs)
            codec = None
        else:
            stripes = self._lists.stripes()
            codec = self._lists.code
        if self._hubs is None:
            return sum_stripes(terms, stripes, self._n_pairs, codec)
        walked_cells = self._hubs.walked()
        n_tiled_pairs = int(
            walked_cells.groupBy("via").count().selectExpr(_N_PAIRS).first()[0] or 0
        )
        # Placeholder cells have no values, so they generate a candidate pair without affecting its sums.
        placeholders = self.pairs_of_heavy_nodes().selectExpr(
            "struct(node_a AS node) AS a", "array(struct(node_b AS node)) AS later"
        )
        for extra_stripes in (
            build_tiled_stripes(walked_cells, n_tiled_pairs),
            placeholders,
        ):
            stripes = stripes.unionByName(extra_stripes, allowMissingColumns=True)
        return sum_stripes(terms, stripes, self._n_pairs + n_tiled_pairs, codec)

    def within_reach(self, partial_sums: DataFrame) -> DataFrame:
        """Prune most pairs that cannot reach the minimum support even with deferred cells. Requires hubs."""
        return self._hubs.within_reach(partial_sums, self._min_support)

    def pairs_of_heavy_nodes(self) -> DataFrame:
        """Return candidate pairs that may qualify even though no walked cells generate them. Requires hubs."""
        return self._hubs.pairs_of_heavy_nodes()

    def complete(self, partial_sums: DataFrame, terms: Terms) -> DataFrame:
        """Add the deferred cells to the partial sums and filter by minimum support."""
        if self._hubs is None:
            totals = partial_sums.selectExpr("*", "0L AS n_deferred")
        else:
            candidates = self._hubs.with_deferred(self.within_reach(partial_sums))
            totals = self._hubs.add_deferred(
                candidates.filter(f"n_co + reach >= {self._min_support}"), terms
            )
        return totals.filter(f"n_co >= {self._min_support}")

    def lone_pair_counts(self, found_pairs: DataFrame) -> DataFrame:
        """Count the pairs that ``sums`` omits at a minimum support of 1, as ``n_pairs`` by ``n_co``.

        Here each node represents ``n_members`` nodes. ``found_pairs`` holds the pairs that ``sums`` returned,
        with ``n_deferred`` and ``n_pairs``. The non-enumerated pairs of each hub are counted from its
        histogram of cell weights, and ``found_pairs`` are then subtracted.
        """
        weights = materialize(
            self._hubs.cells.groupBy("via", F.col("n").alias("node")).agg(
                F.expr("sum(n_members) AS total"),
                F.expr("sum(if(is_walked, n_members, 0)) AS walked"),
                F.expr("sum(if(is_walked, 0, n_members * n_members)) AS within"),
            )
        )
        equal = weights.selectExpr(
            "node * node AS n_co",
            "(total * total - walked * walked - within) div 2 AS n_pairs",
        )
        unequal = build_tiled_pairs(weights).selectExpr(
            "a.node * b.node", "a.total * b.total - a.walked * b.walked"
        )
        return (
            equal.union(unequal)
            .union(
                found_pairs.filter("n_deferred > 0").selectExpr(
                    "n_deferred", "-n_pairs"
                )
            )
            .groupBy("n_co")
            .agg(F.sum("n_pairs").alias("n_pairs"))
            .filter("n_pairs > 0")
        )


class _Hubs:
    """Tracks the hub cells and which of them each node defers.

    Hubs are ranked by size. Every node defers its largest hub. A light node also defers the next ones while
    their *reach*, the upper bound on the support they add with another light node, is at most half of
    ``min_support``, so few pairs have enough partial support to need a lookup. The limit rises to just below
    ``min_support`` for very large hubs that dominate the work the node has to do regardless.
    """

    def __init__(self, cells: DataFrame, min_support: int):
        cell_sql = _cell_struct_sql(cells)
        hub_stats = cells.groupBy("via").agg(
            F.expr("struct(count(*) AS size, via) AS priority"),
            F.expr(f"max(if(n > {MAX_LIGHT_WEIGHT}, 1, n)) AS max_n"),
        )
        ranked = materialize(skew_join(cells, hub_stats, "via", "inner"))
        node_stats = ranked.groupBy("node").agg(
            F.expr(f"max(n) > {MAX_LIGHT_WEIGHT} AS is_heavy"),
            F.expr("sum(priority.size) AS n_partners"),
        )
        n_deferrable = (
            f"sum(if(reach < {min_support}, priority.size, 0)) OVER (PARTITION BY node)"
        )
        dominates_cost = f"priority.size > greatest(2 * n_unavoidable, {HUB_ROWS})"
        should_defer = (
            f"2 * reach <= {min_support} OR reach < {min_support} AND {dominates_cost}"
        )
        self._by_node = materialize(
            top_k(ranked, ["node"], [F.desc("priority")], max(1, min_support - 1))
            .join(node_stats, "node")
            .withColumn(
                "reach",
                F.expr("sum(double(n) * max_n) OVER (PARTITION BY node ORDER BY rank)"),
            )
            .withColumn("n_unavoidable", F.expr(f"n_partners - {n_deferrable}"))
            .filter(f"rank = 1 OR NOT is_heavy AND ({should_defer})")
            .groupBy("node", "is_heavy")
            .agg(
                F.min("priority").alias("cutoff"),
                F.max("reach").alias("reach"),
                F.expr("count(*) > 1 AS defers_several"),
                F.expr(f"collect_list(struct(via, {cell_sql} AS known)) AS cells"),
            )
        )
        self._packed = ranked.selectExpr("via", "node", f"{cell_sql} AS cell")
        with_cutoffs = skew_join(ranked, self._by_node.drop("cells"), "node", "inner")
        self._marked = with_cutoffs.withColumn("is_walked", F.expr("priority < cutoff"))
        self.cells = self._marked.select(*cells.columns, "is_walked")

    def pairs_of_heavy_nodes(self) -> DataFrame:
        """Pair heavy nodes with nodes that defer several hubs. A heavy node walks at least one of any two hubs."""
        heavy = self._marked.filter("is_heavy AND is_walked").selectExpr(
            "via", "node AS heavy"
        )
        deferring = self._marked.filter("defers_several AND NOT is_walked").select(
            "via", "node"
        )
        return skew_join(deferring, heavy, "via", "inner").selectExpr(
            "least(node, heavy) AS node_a", "greatest(node, heavy) AS node_b"
        )

    def walked(self) -> DataFrame:
        return materialize(self.cells.filter("is_walked").drop("is_walked"))

    def within_reach(self, sums: DataFrame, min_support: int) -> DataFrame:
        """Prune pairs by their support upper bound. Join on ``node_a`` first, as new sums are partitioned by it."""
        bounds = materialize(
            self._by_node.selectExpr(
                "node", "if(is_heavy, double('inf'), reach) AS reach"
            )
        )
        max_bound = bounds.agg(F.max("reach")).first()[0] or 0.0
        return (
            sums.filter(F.col("n_co") + max_bound >= min_support)
            .join(bounds.toDF("node_a", "reach_a"), "node_a", "left")
            .filter(f"n_co >= {min_support} OR reach_a IS NOT NULL")
            .join(bounds.toDF("node_b", "reach_b"), "node_b", "left")
            .filter(
                f"n_co + nvl2(reach_b, greatest(reach_a, reach_b), 0) >= {min_support}"
            )
            .select(*sums.columns)
        )

    def with_deferred(self, sums: DataFrame) -> DataFrame:
        """Add ``deferred`` and ``reach`` from the node with the lower cutoff, which covers every skipped hub."""
        for side in ("a", "b"):
            deferred_sql = f"struct(cutoff, reach, is_heavy, cells) AS of_{side}"
            by_node = self._by_node.selectExpr(f"node AS node_{side}", deferred_sql)
            sums = sums.join(by_node, f"node_{side}", "left")
        return (
            sums.withColumn("a_is_known", F.expr("of_a.cutoff <= of_b.cutoff"))
            .withColumn(
                "deferred",
                F.expr("CASE a_is_known WHEN true THEN of_a WHEN false THEN of_b END"),
            )
            .withColumn(
                "reach",
                F.expr(
                    "if(of_a.is_heavy OR of_b.is_heavy, double('inf'), nvl(deferred.reach, 0))"
                ),
            )
            .drop("of_a", "of_b")
        )

    def add_deferred(self, sums: DataFrame, terms: Terms) -> DataFrame:
        """Join each deferred cell to the matching cell of the pair's other node, and add their terms to the sums."""
        lookups = sums.selectExpr(
            *PAIR,
            *terms,
            "a_is_known",
            "if(a_is_known, node_b, node_a) AS node",
            "inline_outer(deferred.cells)",
        )
        return (
            lookups.join(self._packed, ["via", "node"], "left")
            .selectExpr(
                *PAIR,
                *terms,
                "if(a_is_known, known, cell) AS a",
                "if(a_is_known, cell, known) AS b",
            )
            .groupBy(*PAIR)
            .agg(
                *(
                    F.expr(f"max({name}) + coalesce(sum({term}), 0) AS {name}")
                    for name, term in terms.items()
                ),
                F.expr(f"coalesce(sum({terms['n_co']}), 0) AS n_deferred"),
            )
        )


def _bitmap_word_sql(node: str) -> str:
    """Return SQL for a node's ``word`` index in a bounded-size bitmap. Collisions only retain extra stripes."""
    return f"pmod(shiftright({node}, 6), {MAX_FILTER_WORDS}) AS word"


def _bit_mask_sql(node: str) -> str:
    return f"shiftleft(1L, int({node} & 63))"


def _cell_struct_sql(cells: DataFrame) -> str:
    """Return SQL for a struct of a cell's node and values, which sorts by node."""
    value_cols = [name for name in cells.columns if name not in ("via", "node")]
    return f"struct({', '.join(['node', *value_cols])})"
