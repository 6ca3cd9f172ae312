"""Tests that the skew-safe utilities match their naive equivalents and distribute hot keys across partitions."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ratingflow.scaling import joins
from ratingflow.scaling.joins import (
    add_increments_to_totals,
    find_hot_key_hashes,
    skew_join,
    join_common_neighbors,
)
from ratingflow.scaling.numbering import Numbering
from ratingflow.scaling.pairs import sum_stripes, build_tiled_pairs, build_tiled_stripes
from ratingflow.scaling.ranking import (
    running_aggregate_by_key,
    with_running_total,
    top_k,
)
from ratingflow.scaling.scratch import (
    get_checkpoint_root,
    materialize,
    release,
    scratch_scope,
)
from ratingflow.scaling.sizing import create_small_df
from tests.comparing import assert_same_rows, get_query_plan

RNG = random.Random(1)
ROWS = [
    ("hot" if i % 3 else f"k{RNG.randrange(40)}", f"id{i:03}", RNG.randrange(100))
    for i in range(600)
]
SCHEMA = "key string, id string, value bigint"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(at_scale, how):
    fact_df = create_small_df(at_scale, ROWS + [(None, "no key", 0)] * 200, SCHEMA)
    dim_df = create_small_df(
        at_scale,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
        "key string, label int",
    )
    joined = skew_join(fact_df, dim_df, "key", how)
    assert "_salt" in get_query_plan(joined)
    assert_same_rows(joined, fact_df.join(dim_df, "key", how))


def test_salted_join_matches_int_and_bigint_keys(at_scale):
    fact_df = create_small_df(at_scale, [(1,)] * 50, "key int")
    dim_df = create_small_df(at_scale, [(1,)], "key bigint")
    assert skew_join(fact_df, dim_df, "key", "inner").count() == 50


def test_salted_join_distributes_hot_key_across_partitions(at_scale):
    joined = skew_join(
        create_small_df(at_scale, ROWS, SCHEMA),
        create_small_df(at_scale, [("hot", 1)], "key string, label int"),
        "key",
        "inner",
    )
    partition_sizes = Counter(
        row[0] for row in joined.select(F.spark_partition_id(), "id", "value").collect()
    )
    assert max(partition_sizes.values()) < 0.5 * partition_sizes.total()


def test_salt_count_depends_on_key_frequency_not_partition_count(spark, monkeypatch):
    monkeypatch.setattr(
        "ratingflow.scaling.joins.shuffle_partitions", lambda df: 20_000
    )
    assert (
        find_hot_key_hashes(spark.range(20_000).selectExpr("id % 500 AS key"), ["key"])
        == {}
    )
    skewed_df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, if(id < 90000, -2, id)) AS key"
    )
    assert {
        n_salts: len(keys)
        for n_salts, keys in find_hot_key_hashes(skewed_df, ["key"]).items()
    } == {128: 1, 8: 1}


def test_small_dimension_is_not_salted(spark):
    joined = skew_join(
        create_small_df(spark, ROWS, SCHEMA),
        create_small_df(spark, [("hot", 1)], "key string, label int"),
        "key",
    )
    assert "_salt" not in get_query_plan(joined)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        create_small_df(spark, ROWS, SCHEMA), ["key"], [F.desc("value"), "id"], 3
    )
    assert "row_number(), 3, Partial" in get_query_plan(top_df)


def test_top_k_is_salted_above_window_group_limit_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    top_df = top_k(
        create_small_df(session, ROWS, SCHEMA), ["key"], [F.desc("value"), "id"], 3
    )
    groups = groupby(
        sorted(ROWS, key=lambda row: (row[0], -row[2], row[1])), key=lambda row: row[0]
    )
    assert "_salt" in get_query_plan(top_df)
    assert_same_rows(
        top_df,
        [(*row, rank) for _, rows in groups for rank, row in zip((1, 2, 3), rows)],
    )


def test_running_total_accumulates_across_partitions(at_scale):
    totals = with_running_total(
        create_small_df(at_scale, ROWS, SCHEMA), ["id"], "value", "total"
    )
    assert_same_rows(
        totals,
        [(*row, total) for row, total in zip(ROWS, accumulate(row[2] for row in ROWS))],
    )


@pytest.mark.parametrize(("how", "step"), [("sum", int.__add__), ("min", min)])
def test_running_aggregate_accumulates_hot_key_across_partitions(at_scale, how, step):
    expected = []
    for _, group in groupby(sorted(ROWS), key=lambda row: row[0]):
        rows = list(group)
        expected += [
            (*row[:2], value)
            for row, value in zip(rows, accumulate((row[2] for row in rows), step))
        ]
    assert_same_rows(
        running_aggregate_by_key(
            create_small_df(at_scale, ROWS, SCHEMA), ["key"], ["id"], ["value"], how
        ),
        expected,
    )


def test_tiled_pairs_emit_each_pair_once(spark):
    groups = {"large": range(23), "two": range(2), "one": range(1)}
    edges = create_small_df(
        spark,
        [(via, node) for via, nodes in groups.items() for node in nodes],
        "via string, node int",
    )
    expected = [pair for nodes in groups.values() for pair in combinations(nodes, 2)]
    assert_same_rows(
        build_tiled_pairs(edges, tile_side=4).selectExpr(
            "a.node AS low", "b.node AS high"
        ),
        expected,
    )


def test_finds_common_neighbors_whichever_side_has_lower_degree(spark):
    left = create_small_df(
        spark,
        [("long", p) for p in range(9)] + [("short", 2), ("short", 20)],
        "x string, partner int",
    )
    right = create_small_df(
        spark, [("y", p) for p in (1, 2, 3, 30)], "y string, partner int"
    )
    pairs = create_small_df(
        spark, [("long", "y"), ("short", "y"), ("absent", "y")], "x string, y string"
    )
    common_neighbors = join_common_neighbors(
        pairs, left, right, "x", "y", "partner"
    ).select("x", "partner")
    assert_same_rows(
        common_neighbors, [("long", 1), ("long", 2), ("long", 3), ("short", 2)]
    )


def test_increments_are_added_to_stored_totals(spark):
    table, increments = (
        create_small_df(spark, rows, "key string, n bigint")
        for rows in ([("a", 1), ("b", 2)], [("b", 5), ("c", 7)])
    )
    assert_same_rows(
        add_increments_to_totals(increments, table, ["key"]), [("b", 7), ("c", 7)]
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "of another job").touch()
    with scratch_scope(session):
        materialized_df = materialize(session.range(5))
        assert all(
            tmp_path in Path(file.removeprefix("file://")).parents
            for file in materialized_df.inputFiles()
        )
        assert materialized_df.count() == 5
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    tables = spark.read.parquet(str(tmp_path / "given")), materialize(spark.range(5))
    files = [Path(table.inputFiles()[0].removeprefix("file://")) for table in tables]
    release(*tables)
    assert [file.exists() for file in files] == [True, False]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


def test_numbering_orders_hot_key_last_and_round_trips_ids(at_scale):
    df = create_small_df(at_scale, ROWS, SCHEMA)
    numbering = Numbering.of(df, "key", frequent_last=True)
    counts = Counter(row[0] for row in ROWS)
    sorted_keys = sorted(counts, key=lambda key: (counts[key], key))
    assert_same_rows(
        numbering.table, [(key, index) for index, key in enumerate(sorted_keys, 1)]
    )
    assert_same_rows(numbering.decode(numbering.encode(df, "key"), "key"), ROWS)


def test_tiled_stripes_emit_each_pair_of_large_group_once(spark):
    stripes = build_tiled_stripes(
        spark.range(60).selectExpr("'hub' AS via", "id AS node", "id + 1 AS n"),
        tile_side=7,
    )
    expected = [(a, b, (a + 1) * (b + 1)) for a, b in combinations(range(60), 2)]
    assert_same_rows(
        sum_stripes({"n_co": "a.n * b.n"}, stripes, len(expected)), expected
    )


@pytest.mark.parametrize("n_words", [1, joins.MAX_FILTER_WORDS])
def test_changed_key_lookup_is_exact_regardless_of_filter_saturation(
    at_scale, monkeypatch, n_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", n_words)
    stored_values = {None: -1, **{key: 2 * key for key in range(300)}}
    changed_keys = range(0, 400, 3)
    table = create_small_df(at_scale, stored_values.items(), "key bigint, value int")
    changes = create_small_df(at_scale, zip([None, *changed_keys]), "key int")
    unchanged_rows = [
        (key, value) for key, value in stored_values.items() if key not in changed_keys
    ]
    assert_same_rows(
        joins.exclude_changed_keys(table, changes, ["key"]), unchanged_rows
    )
    joined = joins.with_stored_values(changes, table, ["key"]).select(
        "key", "stored.value"
    )
    assert_same_rows(
        joined, [(None, None), *((key, stored_values.get(key)) for key in changed_keys)]
    )


def test_totals_of_large_increments_are_partitioned_by_first_key(at_scale):
    table, increments = (
        at_scale.range(*id_range).selectExpr("id % 7 AS a", "id AS b", "id AS n")
        for id_range in ((0, 200), (150, 250))
    )
    totals = add_increments_to_totals(increments, table, ["a", "b"])
    assert_same_rows(
        totals, [(i % 7, i, 2 * i if i < 200 else i) for i in range(150, 250)]
    )
    assert all(
        row[0]
        for row in totals.selectExpr(
            "spark_partition_id() = pmod(hash(a), 3)", "n"
        ).collect()
    )
