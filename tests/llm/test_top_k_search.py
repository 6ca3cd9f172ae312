import math
import random

import numpy as np
import pytest

from ratingflow.llm.queries import nearest_embeddings
from ratingflow.llm.top_k_search import (
    SortedLists,
    find_top_k_rows,
    quantize,
    top_k_inner_products,
)
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.samples import (
    read_column_by_id,
    create_documents_df,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def test_bounds_contain_all_values_and_converge():
    vectors = np.random.default_rng(0).integers(-50, 50, (101, 4))
    rounds = list(SortedLists(vectors).rounds())
    assert all(
        (lower <= vectors).all() and (vectors <= upper).all() for lower, upper in rounds
    )
    assert (rounds[0][0] < vectors).any() and (rounds[-1][0] == rounds[-1][1]).all()


def test_search_terminates_early_once_top_k_is_determined():
    vectors = np.random.default_rng(1).integers(-50, 50, (3000, 8)).astype(float)
    vectors[[5, 70]] = 200
    top_k_indices, n_rounds = find_top_k_rows(np.ones((1, 8)), vectors, 2)
    assert (top_k_indices.tolist(), n_rounds.tolist()) == ([[5, 70]], [1])


@pytest.mark.parametrize(("largest", "block_rows"), [(1, 20), (10**9, 1000)])
def test_ranking_matches_brute_force_with_ties_large_values_and_ragged_vectors(
    at_scale, largest, block_rows
):
    rng = random.Random(10)
    vectors = {
        i: [rng.randint(-largest, largest) for _ in range(rng.randint(0, 5))]
        for i in range(-40, 40)
    }
    queries = {i: vector for i, vector in vectors.items() if i % 2 == 0}
    input_dfs = (
        create_documents_df(at_scale, side.items(), VECTORS_SCHEMA)
        for side in (queries, vectors)
    )
    assert_same_rows(
        top_k_inner_products(*input_dfs, k=4, block_rows=block_rows),
        plain.top_k(queries, vectors, 4),
    )


def test_skips_invalid_vectors_and_allows_fewer_than_k_results(spark):
    rows = [
        (1, [1.0]),
        (2, [-0.001]),
        (2, [-0.001]),
        (None, [1.0]),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
    ]
    rows += [(6, [1.0, -math.inf]), (7, [1e30]), (8, [1e9])]
    embeddings_df = with_clashing_columns(
        create_documents_df(spark, rows, "vec_id int, embedding array<float>"),
        "score",
        "tile",
    )
    vectors_df = embeddings_df.withColumn("vector", quantize(embeddings_df.embedding))
    assert_same_rows(
        top_k_inner_products(vectors_df, vectors_df), [(1, 1, 2, -256), (2, 1, 1, -256)]
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = create_documents_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_documents_df(spark, [], VECTORS_SCHEMA)
    assert (
        top_k_inner_products(vectors_df, empty_df).collect()
        == top_k_inner_products(empty_df, vectors_df).collect()
        == []
    )


def test_nearest_embeddings_query_matches_brute_force(spark, small_data):
    embeddings = read_column_by_id(small_data, "embeddings", "embedding", "vec_id")
    vectors = {
        i: [math.floor(256 * x) for x in vector] for i, vector in embeddings.items()
    }
    result_df = nearest_embeddings(spark, small_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df,
        plain.top_k({i: vectors[i] for i in vectors if i % 50 == 0}, vectors, 5),
    )
