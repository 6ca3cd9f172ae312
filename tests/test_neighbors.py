"""Tests for collaborative filtering predictions against hand-computed values."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingflow.operators.neighbors import CollaborativeFilter
from ratingflow.operators.similarity import FilterSettings
from ratingflow.scaling.sizing import create_small_df
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.samples import create_ratings_df

HISTORIES = {
    "u1": {"A": 1, "B": 2, "C": 1, "D": 3, "E": 4},
    "u2": {"A": 2, "B": 3, "C": 3, "D": 2, "E": 4},
    "u3": {"A": 3, "B": 4, "C": 2, "D": 1, "E": 4},
    "u4": {"B": 5},
    "u5": {"D": 2},
    "u6": {"B": 3, "C": 2},
}
RATINGS = [
    (user, business, rating)
    for user, history in HISTORIES.items()
    for business, rating in history.items()
]


def fit(spark, rows=RATINGS, **options) -> CollaborativeFilter:
    return CollaborativeFilter.fit(
        create_ratings_df(spark, rows), FilterSettings(min_co_ratings=3, **options)
    )


def assert_predicts(cf: CollaborativeFilter, expected: list[tuple]) -> None:
    pairs_df = create_small_df(
        cf.similarities.sparkSession,
        [row[:2] for row in expected],
        "user_id string, business_id string",
    )
    assert_same_rows(cf.predict(pairs_df), expected)


def test_drops_negatively_correlated_and_zero_variance_pairs(spark):
    assert_same_rows(
        fit(spark).similarities,
        [("A", "B", 3, 1.0), ("A", "C", 3, 0.5), ("B", "C", 4, 0.5)],
    )


@pytest.mark.parametrize("hub_rows", [1000, 1])
def test_predicts_from_every_source_and_preserves_duplicate_pairs(spark, hub_rows):
    expected = [
        ("u6", "A", 4 / 1.5, "neighbors"),
        ("u6", "A", 4 / 1.5, "neighbors"),
        ("u4", "A", 5.0, "neighbors"),
        ("u1", "A", 2.5 / 1.5, "neighbors"),
        ("u5", "B", 2.7, "user_item_mean"),
        ("u6", "Z", 2.5, "user_mean"),
        ("u9", "B", 3.4, "item_mean"),
        ("u9", "Z", 51 / 19, "global_mean"),
    ]
    assert_predicts(fit(spark, hub_rows=hub_rows), expected)


def test_top_k_is_selected_from_businesses_the_user_rated(spark):
    cf = fit(spark, [*RATINGS, ("u7", "C", 4)], top_k=1)
    assert_predicts(cf, [("u6", "A", 3.0, "neighbors"), ("u7", "A", 4.0, "neighbors")])


@pytest.mark.parametrize("hub_rows", [1000, 2])
def test_repeated_ratings_are_separate_neighbors_with_ties_broken_by_higher_rating(
    spark, hub_rows
):
    repeated_ratings = [("u7", "B", rating) for rating in (1, 5, 4, 4, 4, 4, 2)]
    assert_predicts(
        fit(spark, RATINGS + repeated_ratings, top_k=3, hub_rows=hub_rows),
        [("u7", "A", 13 / 3, "neighbors")],
    )


def test_falls_back_to_means_when_neighbor_ratings_are_zero(spark):
    assert_predicts(
        fit(spark, [*RATINGS, ("u7", "B", 0)]), [("u7", "A", 1.0, "user_item_mean")]
    )


def test_prediction_is_null_without_training_ratings(spark):
    assert_predicts(fit(spark, []), [("u1", "A", None, "global_mean")])


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("uvw "), st.sampled_from("aAbé"), st.integers(0, 9)),
        min_size=20,
    )
)
def test_predictions_are_one_per_row_within_rating_range_and_order_independent(
    spark, rows
):
    predictions = collect_rows(fit(spark, rows).predict(create_ratings_df(spark, rows)))
    min_rating, *_, max_rating = sorted(rating for _, _, rating in rows)
    assert_same_rows([row[:3] for row in predictions], rows)
    assert all(min_rating - 1e-9 <= row[3] <= max_rating + 1e-9 for row in predictions)
    assert_same_rows(
        fit(spark, rows[::-1]).predict(create_ratings_df(spark, rows).repartition(5)),
        predictions,
    )


def test_query_plan_has_only_equi_joins_and_no_python_udfs(at_scale):
    plan = get_query_plan(
        fit(at_scale, hub_rows=3).predict(create_ratings_df(at_scale, RATINGS))
    )
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
        if node in plan
    ]
