"""Tests that every candidate generation strategy for cold-start neighbors matches an all-pairs comparison."""

import random

import pytest

from ratingflow.operators.stand_ins import (
    find_category_neighbors,
    find_long_set_candidates,
)
from ratingflow.plans.similarities_sql import COLD_START_BUSINESS_NEIGHBORS
from ratingflow.scaling.sizing import create_small_df
from ratingflow.sources.data_folder import DataFolder
from tests.comparing import assert_matches_sql
from tests.samples import write_tables


@pytest.mark.parametrize(
    ("rare_holders", "max_subset_categories"), [(0, 8), (25, 3), (25, 0)]
)
def test_category_neighbors_match_reference_sql(
    spark, tmp_path, rare_holders, max_subset_categories
):
    rng = random.Random(rare_holders)

    def generate_categories() -> str:
        return ",".join(
            f"c{int(40 * rng.random() ** 3)}"
            for _ in range(rng.choice([1, 1, 2, 3, 4, 5, 20]))
        )

    write_tables(
        tmp_path,
        business_profiles=[
            (i, f"b{i}", 3.0, 1, 1, generate_categories(), None) for i in range(500)
        ],
        ratings_train=[
            ("u", f"b{rng.randrange(420)}", str(rng.randint(1, 5))) for _ in range(1200)
        ],
    )
    data = DataFolder(spark, tmp_path)
    neighbors = find_category_neighbors(
        data.train(), data.businesses(), 10, rare_holders, max_subset_categories
    )
    assert_matches_sql(neighbors, COLD_START_BUSINESS_NEIGHBORS, tmp_path)


def test_long_sets_are_not_joined_on_categories_shared_by_all(spark):
    category_sets = [
        [*(f"family {i % 20}, part {part}" for part in range(8)), "food", "bars"]
        for i in range(400)
    ]
    rows = [
        ([f"own {i}", *common], common, f"b{i}")
        for i, common in enumerate(category_sets)
    ]
    sets_df = create_small_df(
        spark,
        rows,
        "categories array<string>, common array<string>, neighbor_id string",
    )
    sets_df = sets_df.selectExpr(
        "*", "true AS is_long", "1L AS n_ratings", "3D AS mean_rating"
    )
    candidates = find_long_set_candidates(
        sets_df.selectExpr("*", "0.8D AS floor"), sets_df
    )
    assert candidates.distinct().count() == 400 * 400 / 20
