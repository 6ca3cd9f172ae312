"""Tests for features and their defaults against hand-computed values."""

from ratingflow.operators.features import (
    BUSINESS_FEATURES,
    USER_FEATURES,
    FeatureBuilder,
)
from tests.comparing import assert_same_rows, get_query_plan
from tests.samples import create_input_df, create_ratings_df

BUSINESS_ATTRIBUTES = {"RestaurantsAttire": "formal", "RestaurantsPriceRange2": " 3"}
BUSINESSES = [
    (1, "diner", 1.0, 1, 1, "Dentists", None),
    (2, "diner", 4.0, 10, 1, "RESTAURANTS, Workshops", BUSINESS_ATTRIBUTES),
    (3, "shop", None, None, None, "Shopping", BUSINESS_ATTRIBUTES),
    (
        4,
        "cafe",
        4.0,
        5,
        2,
        "Restaurants",
        {"RestaurantsAttire": "Casual", "RestaurantsPriceRange2": "2.5"},
    ),
    (5, "unrated", 5.0, 1, 1, None, None),
]
USERS = [
    (1, "u", 2.0, 7, 1, 1, 1, 2),
    (2, "u", None, None, 3, 3, 3, None),
    (3, "v", 4.0, 9, 5, 5, 5, 4),
    (4, "idle", 5.0, 1, 90, 90, 90, 90),
]
RATINGS = [
    ("u", "diner", 5),
    ("u", "diner", 3),
    ("u", "cafe", 1),
    ("v", "shop", 2),
    ("stranger", "unlisted", 3),
]


def feature_table(spark):
    ratings_df = create_ratings_df(spark, RATINGS)
    users_df = create_input_df(spark, "user_profiles", USERS)
    businesses_df = create_input_df(spark, "business_profiles", BUSINESSES)
    return FeatureBuilder.fit(ratings_df, users_df, businesses_df).labeled(ratings_df)


def test_user_defaults_count_every_active_profile_row_once(spark):
    expected = [
        ("u", 3.0, 0, 3.0, 3.0, 3.0, 3.0),
        ("v", 4.0, 9, 5.0, 5.0, 4.0, 5.0),
        ("stranger", 3.0, 0, 3.0, 3.0, 3.0, 3.0),
    ]
    assert_same_rows(
        feature_table(spark).select("user_id", *USER_FEATURES).distinct(), expected
    )


def test_business_features_and_defaults(spark):
    expected = [
        ("diner", 4.0, 10, True, 2, 3, True, 10, True),
        ("diner", 4.0, 10, True, 2, 3, True, 10, True),
        ("cafe", 4.0, 5, True, 0, 0, False, 5, False),
        ("shop", 3.0, 0, False, 0, 0, False, 0, True),
        ("unlisted", 3.0, 0, False, 0, 0, True, 0, False),
    ]
    assert_same_rows(
        feature_table(spark).select("business_id", *BUSINESS_FEATURES), expected
    )


def test_query_plan_has_only_equi_joins_and_no_python_udfs(at_scale):
    plan = get_query_plan(feature_table(at_scale))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "Broadcast")
        if node in plan
    ]


def test_uses_sort_merge_join_only_when_profiles_exceed_hash_join_limit(
    at_scale, monkeypatch
):
    ratings_df = create_ratings_df(
        at_scale, [(USERS[0][1], "diner", 4), ("stranger", "elsewhere", 2)]
    )
    profile_dfs = create_input_df(at_scale, "user_profiles", USERS), create_input_df(
        at_scale, "business_profiles", BUSINESSES
    )
    builder = FeatureBuilder.fit(ratings_df, *profile_dfs)
    hash_join_df = builder.labeled(ratings_df)
    assert "Sort" not in get_query_plan(hash_join_df)
    monkeypatch.setattr("ratingflow.operators.features.MAX_HASHED_BYTES", 0)
    sort_merge_join_df = builder.labeled(ratings_df)
    assert "ShuffledHashJoin" not in get_query_plan(sort_merge_join_df)
    assert_same_rows(hash_join_df, [tuple(row) for row in sort_merge_join_df.collect()])
