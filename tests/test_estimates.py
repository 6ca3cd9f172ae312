"""Tests that approximate jobs match the exact results within their error bounds."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from ratingflow.plans.features import (
    LONG_TAILED_FEATURES,
    PERCENTILES,
    approx_category_reach,
    approx_feature_quantiles,
)
from ratingflow.plans.features_sql import FEATURE_TABLES
from ratingflow.plans.loading_sql import BUSINESS_CATEGORIES, RATINGS, TRAIN
from ratingflow.plans.similarities import approx_audience_overlap, approx_similarities
from ratingflow.plans.similarities_sql import BUSINESS_SIMILARITIES
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(params=["medium_data", "skewed_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_audience_overlap_finds_similar_pairs_with_exact_jaccard(spark, data):
    audiences = defaultdict(set)
    for user, business, _ in fetch_sql_rows(TRAIN, data):
        audiences[business].add(user)
    large_audiences = sorted(
        (business, users) for business, users in audiences.items() if len(users) >= 20
    )
    exact = {
        (a, b): (a, b, len(x), len(y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(large_audiences, 2)
    }
    actual = {
        row[:2]: row for row in collect_rows(approx_audience_overlap(spark, data))
    }
    assert actual
    assert {pair for pair, row in exact.items() if row[4] >= 0.65} <= actual.keys()
    assert_same_rows(
        actual.values(), [exact[pair] for pair in actual if exact[pair][4] >= 0.5]
    )


def test_approx_category_reach_is_within_five_percent(spark, data):
    sql = f"""SELECT category, coalesce(dataset, 'all'), count(*), count(DISTINCT user_id)
              FROM ({RATINGS}) JOIN ({BUSINESS_CATEGORIES}) USING (business_id) GROUP BY category, ROLLUP (dataset)"""
    exact = {row[:3]: row[3] for row in fetch_sql_rows(sql, data)}
    estimated = {
        row[:3]: row[3] for row in collect_rows(approx_category_reach(spark, data))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data):
    feature_matrix = np.array(
        fetch_sql_rows(
            f"SELECT {', '.join(LONG_TAILED_FEATURES)} FROM ({FEATURE_TABLES}) WHERE dataset = 'train'",
            data,
        )
    )
    estimates = collect_rows(approx_feature_quantiles(spark, data))
    assert len(estimates) == len(LONG_TAILED_FEATURES) * len(PERCENTILES)
    for feature, percentile, n_rows, estimate in estimates:
        values = feature_matrix[:, LONG_TAILED_FEATURES.index(feature)]
        assert n_rows == len(values) and np.isclose(values, estimate).any()
        assert 100 * np.mean(values < estimate - 1e-9) <= percentile + 0.5
        assert 100 * np.mean(values <= estimate + 1e-9) >= percentile - 0.5


def test_approx_similarities_have_exact_values_and_high_recall_on_strong_pairs(
    spark, data
):
    exact = {row[:2]: row for row in fetch_sql_rows(BUSINESS_SIMILARITIES, data)}
    actual = {row[:2]: row for row in collect_rows(approx_similarities(spark, data))}
    strong_pairs = {
        pair
        for pair, (_, _, n_co, similarity) in exact.items()
        if n_co >= 80 and similarity >= 0.3
    }
    assert len(strong_pairs & actual.keys()) >= 0.95 * len(strong_pairs) > 0
    assert_same_rows(actual.values(), [exact[pair] for pair in actual])
