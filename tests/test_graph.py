"""Tests for graph algorithms on inputs that need many iterations to converge."""

import random

from ratingflow.operators.graph import connected_components, find_bipartite_core
from ratingflow.scaling.sizing import create_small_df
from tests.comparing import assert_same_rows
from tests.samples import create_ratings_df


def test_each_long_chain_forms_one_connected_component(spark):
    chains = [
        list(range(40)),
        random.Random(3).sample(range(100, 140), 40),
        [200, 202, 201, 200],
        [300, 301],
    ]
    edges_df = create_small_df(
        spark,
        [sorted(pair) for chain in chains for pair in zip(chain, chain[1:])],
        "low int, high int",
    )
    assert_same_rows(
        connected_components(edges_df),
        {(node, min(chain)) for chain in chains for node in chain},
    )


def test_bipartite_core_fully_prunes_long_dangling_chain(spark):
    core_edges = [(user, business, 3) for user in ("u", "v") for business in ("a", "b")]
    chain_edges = [
        (f"t{i}", f"c{i + offset}", 3) for i in range(11) for offset in (0, 1)
    ]
    ratings_df = create_ratings_df(
        spark, [*core_edges, *core_edges, ("u", "c0", 3), *chain_edges, chain_edges[-1]]
    )
    expected = [
        ("user", "u", 3, 2),
        ("user", "v", 2, 2),
        ("business", "a", 2, 2),
        ("business", "b", 2, 2),
    ]
    assert_same_rows(find_bipartite_core(ratings_df, 2, 2), expected)
