"""Tests for the hybrid blend and its reports against values recomputed from the predictions in plain Python."""

import hashlib

import numpy as np
import pytest

from ratingflow.operators.blend_evaluation import (
    sweep_blend_weights,
    fit_weights_by_source,
)
from ratingflow.plans.collaborative_sql import CF_PREDICTIONS
from ratingflow.plans.deliveries import features_from_raw_files, hybrid_from_raw_files
from ratingflow.plans.deliveries_sql import RAW_FILE_CF_PREDICTIONS
from ratingflow.plans.loading_sql import TRAIN
from ratingflow.scaling.sizing import create_small_df
from ratingflow.sources.output_folder import OutputFolder
from tests.comparing import assert_matches_sql, root_mean_square, collect_rows
from tests.samples import FEW_TREES, write_tables

SCORES_SCHEMA = "model_pred double, cf_pred double, rating int"


def blend_predictions(row, cf_weight: float = 0.2) -> float:
    return (
        round(((1 - cf_weight) * row.model_pred + cf_weight * row.cf_pred) * 100) / 100
    )


def compute_error_metrics(rows: list) -> tuple:
    return len(rows), *(
        root_mean_square(row[f"{name}_pred"] - row.rating for row in rows)
        for name in ("cf", "model", "hybrid")
    )


def test_weight_sweep_breaks_ties_by_lowest_weight(spark):
    for rows in ([], [(3.0, 3.0, 4)]):
        assert collect_rows(
            sweep_blend_weights(create_small_df(spark, rows, SCORES_SCHEMA))
            .filter("is_best")
            .select("cf_weight_pct")
        ) == [(0,)]


def test_identical_predictions_use_default_weight(spark):
    rows = [(f"u{i}", "b", "neighbors", 3.0, 3.0, 4) for i in range(20)]
    scores_df = create_small_df(
        spark,
        rows,
        f"user_id string, business_id string, cf_source string, {SCORES_SCHEMA}",
    )
    assert fit_weights_by_source(scores_df).first().cf_weight == 0.2


def test_pipeline_resumes_after_last_completed_stage(
    spark, medium_data, tmp_path, stop_at_commit
):
    stop_at_commit(3)
    with pytest.raises(InterruptedError):
        hybrid_from_raw_files(spark, medium_data, tmp_path, trees=FEW_TREES)
    feature_files = OutputFolder(spark, tmp_path).read("train_features").inputFiles()
    result_df = hybrid_from_raw_files(spark, medium_data, tmp_path, trees=FEW_TREES)
    assert (
        OutputFolder(spark, tmp_path).read("train_features").inputFiles()
        == feature_files
    )
    assert_matches_sql(
        result_df.drop("model_pred", "hybrid_pred"),
        RAW_FILE_CF_PREDICTIONS,
        medium_data,
    )
    assert all(row.hybrid_pred == blend_predictions(row) for row in result_df.collect())
    metrics = OutputFolder(spark, tmp_path).read("errors").first()
    assert metrics.hybrid_rmse < metrics.baseline_rmse


def test_completed_pipeline_reruns_when_input_changes(spark, tmp_path):
    write_tables(
        tmp_path / "data",
        rating_lines=[(1, "train.csv", "header")],
        business_lines=[],
        user_lines=[],
    )
    assert (
        features_from_raw_files(spark, tmp_path / "data", tmp_path / "out").count() == 0
    )
    write_tables(tmp_path / "data", rating_lines=[(2, "train.csv", "u,b,4")])
    assert (
        features_from_raw_files(spark, tmp_path / "data", tmp_path / "out").count() == 1
    )
