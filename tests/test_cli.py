"""Tests that every job can be run from the command line."""

import pytest

from ratingflow.cli import discover_jobs, build_parser, main, run_job
from ratingflow.plans.collaborative_sql import predictions_sql
from ratingflow.plans.loading_sql import RATING_FILE_AUDIT, TRAIN, VALIDATION
from ratingflow.plans.similarities_sql import filtered_pairs_sql
from ratingflow.sources.output_folder import OutputFolder, publish
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import create_ratings_df


def test_every_job_requires_only_a_data_folder():
    parser = build_parser()
    assert all(
        parser.parse_args([name, "data"]).job == name for name in discover_jobs()
    )


def test_range_options_require_two_values():
    args = build_parser().parse_args(
        "train_rating_model data --n-trials 5 --n-trees 10 20".split()
    )
    assert (args.n_trials, args.n_trees, args.max_depth) == (5, [10, 20], (3, 10))
    with pytest.raises(SystemExit):
        build_parser().parse_args("train_rating_model data --n-trees 10".split())


def test_cli_options_are_passed_to_job(spark, small_data, tmp_path):
    options = [
        "--output-dir",
        str(tmp_path),
        "--min-co-ratings",
        "15",
        "--min-similarity",
        "0.3",
        "--top-k",
        "2",
    ]
    run_job(
        spark, build_parser().parse_args(["cf_predict_ratings", small_data, *options])
    )
    folder = OutputFolder(spark, tmp_path)
    assert_matches_sql(
        folder.read("cf_predictions"),
        predictions_sql(VALIDATION, TRAIN, filtered_pairs_sql(TRAIN, 15, 0.3), 2),
        small_data,
    )
    assert (
        sum(folder.notes["set_aside"]["unusable_rows"].values())
        == folder.read("unusable_rows").count()
        > 0
    )


def test_report_is_printed_and_published_under_job_name(
    spark, small_data, tmp_path, capsys
):
    main(["audit_rating_files", small_data, "--output-dir", str(tmp_path)])
    assert "n_accepted" in capsys.readouterr().out
    assert_matches_sql(
        OutputFolder(spark, tmp_path).read("audit_rating_files"),
        RATING_FILE_AUDIT,
        small_data,
    )


def test_csv_export_preserves_ids(spark, tmp_path):
    ratings_df = create_ratings_df(spark, [(" u ", "b,1", 4)])
    publish(ratings_df, tmp_path / "out", "ratings")
    main(
        [
            "export",
            str(tmp_path / "out"),
            "ratings",
            str(tmp_path / "plain"),
            "--format",
            "csv",
        ]
    )
    assert_same_rows(
        spark.read.csv(str(tmp_path / "plain"), ratings_df.schema, header=True),
        ratings_df,
    )
