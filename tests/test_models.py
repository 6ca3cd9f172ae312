"""Tests for the tree model: holdout accuracy, save/load round trips and brute-force checks of derived results."""

import math
from dataclasses import asdict, replace

import numpy as np
import pytest
from ratingflow.models import tuning
from ratingflow.models.boosting import RatingModel, TreeSettings
from ratingflow.models.tuning import (
    FULL_SPACE,
    N_RANDOM_TRIALS,
    SearchSpace,
    Trial,
    TrialLog,
    propose_settings,
)
from ratingflow.operators.features import LABEL
from ratingflow.plans import training
from ratingflow.plans.collaborative_sql import FOLD
from ratingflow.plans.features import fit_feature_builder
from ratingflow.plans.loading_sql import TRAIN, VALIDATION
from ratingflow.scaling.sizing import create_small_df
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import OutputFolder
from tests.comparing import assert_matches_sql
from tests.samples import FEW_TREES, timestamp_at


@pytest.fixture(scope="module")
def grid(spark):
    """Return a dataset whose label is a weighted sum of two independent features. A third feature is noise."""
    rows = [(x, y, z, 4 * x + y) for x in (0, 1) for y in (0, 1) for z in (0, 1)] * 40
    return create_small_df(spark, rows, f"x int, y int, z int, {LABEL} int")


@pytest.fixture(scope="module")
def grid_model(grid) -> RatingModel:
    return RatingModel.fit(
        grid, TreeSettings(n_trees=3, max_depth=1, learning_rate=0.5), ["z", "y", "x"]
    )


def test_adaptive_trials_sample_near_best_previous_trial(
    spark, small_data, monkeypatch
):
    for name, value in (("WAVE_SIZE", 2), ("N_RANDOM_TRIALS", 2), ("N_PARENTS", 1)):
        monkeypatch.setattr(tuning, name, value)
    data = DataFolder(spark, small_data)
    space = SearchSpace(max_depth=(3, 3), n_trees=(1, 2))
    feature_dfs = training.materialize_feature_tables(
        fit_feature_builder(data), data.train(), data.validation()
    )
    *random_trials, adaptive_trial = tuning.search_settings(
        *feature_dfs, TrialLog(OutputFolder(spark), "key"), 3, space
    )
    parent_settings = tuning.rank_trials(random_trials)[0].settings
    assert (
        math.isfinite(adaptive_trial.rmse)
        and adaptive_trial.settings != parent_settings
    )
    for name, (low, high) in asdict(space).items():
        assert abs(
            getattr(adaptive_trial.settings, name) - getattr(parent_settings, name)
        ) <= tuning.STEP_FRACTION * (high - low)


def test_proposed_settings_stay_in_bounds_and_converge_toward_optimum():
    trials = []
    for trial_id in range(100):
        settings = propose_settings(trial_id, trials, FULL_SPACE, seed=1)
        assert all(
            low <= getattr(settings, name) <= high
            for name, (low, high) in asdict(FULL_SPACE).items()
        )
        trials.append(Trial(trial_id, settings, abs(settings.row_share - 0.9)))
    assert len({trial.settings for trial in trials}) == 100
    errors = [trial.rmse for trial in trials]
    assert np.mean(errors[N_RANDOM_TRIALS:]) < np.mean(errors[:N_RANDOM_TRIALS]) / 2


def test_learning_curve_rmse_decreases_over_100_trees(spark, small_data, baseline_rmse):
    rows = training.holdout_learning_curve(
        spark, small_data, replace(training.LEARNING_CURVE_TREE_SETTINGS, max_depth=1)
    ).collect()
    assert [row.n_trees for row in rows] == list(range(10, 101, 10))
    assert all(
        current.train_rmse < previous.train_rmse
        for previous, current in zip(rows, rows[1:])
    )
    (best,) = (row for row in rows if row.is_best)
    assert best.val_rmse == min(row.val_rmse for row in rows) < 0.95 * baseline_rmse


def test_model_beats_mean_baseline_on_every_fold(spark, small_data):
    folds_df = training.model_cross_validation(spark, small_data, FEW_TREES)
    sql = f"""WITH folded AS (SELECT rating, {FOLD} AS fold FROM ({TRAIN}))
              SELECT fold, n_fit, count(*) AS n_test, sqrt(avg(pow(rating - mean, 2))) AS baseline_rmse
              FROM folded own, (SELECT count(*) AS n_fit, avg(o.rating) AS mean FROM folded o WHERE o.fold <> own.fold)
              GROUP BY ALL"""
    assert_matches_sql(folds_df.drop("rmse"), sql, small_data)
    assert all(row.rmse < 0.95 * row.baseline_rmse for row in folds_df.collect())


def test_combining_user_and_business_features_lowers_rmse(spark, small_data):
    results = {
        row.feature_set: row
        for row in training.compare_feature_sets(spark, small_data, FEW_TREES).collect()
    }
    assert {name: row.n_features for name, row in results.items()} == {
        "user": 6,
        "business": 8,
        "standard": 14,
        "extended": 16,
    }
    assert results["standard"].rmse < min(
        results["user"].rmse, results["business"].rmse
    )
    assert results["extended"].rmse < 1.03 * results["standard"].rmse
