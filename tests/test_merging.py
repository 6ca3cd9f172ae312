"""Tests that merges produce the same result when interrupted, rerun or applied incrementally."""

import pytest

from ratingflow.plans import deliveries_sql, merging_sql
from ratingflow.plans.collaborative import cf_predict_ratings
from ratingflow.plans.deliveries import score_named_delivery
from ratingflow.plans.loading import load_rating_files
from ratingflow.plans.merging import (
    merge_rating_events,
    refresh_similarities,
    upsert_business_profiles,
)
from ratingflow.scaling.pairs import PairAggregator
from ratingflow.sources.output_folder import OutputFolder
from tests.comparing import assert_matches_sql, assert_same_rows, root_mean_square
from tests.samples import timestamp_at, generate_skewed_tables, write_tables


def test_interrupted_profile_upsert_preserves_table_and_can_be_retried(
    spark, tmp_path, stop_at_commit
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_tables(
        data_dir,
        business_profiles=[
            (9, "a", 4.0, *[None] * 4),
            (10, "b", *[None] * 4, {"Terrace": "no"}),
        ],
        business_lines=enumerate(
            [
                '{"business_id":"a"}',
                '{"business_id":"b","attributes":{"Terrace":"yes"}}',
            ]
        ),
    )
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        upsert_business_profiles(spark, data_dir, output_dir)

    def read_profiles() -> dict:
        rows = (
            OutputFolder(spark, output_dir).read("current_business_profiles").collect()
        )
        return {row.business_id: (row.stars, row.attributes) for row in rows}

    assert read_profiles() == {"a": (4.0, None), "b": (None, {"Terrace": "no"})}
    for outcome in ("updated", "unchanged"):
        merged_df = upsert_business_profiles(spark, data_dir, output_dir)
        assert_same_rows(
            merged_df.select("business_id", "outcome"),
            [("a", outcome), ("b", "unchanged")],
        )
        assert read_profiles() == {"a": (None, None), "b": (None, {"Terrace": "yes"})}


def test_late_arriving_event_does_not_overwrite_newer_event(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_tables(
        data_dir,
        ratings_train=[("u", "a", "1"), ("u", "c", "2"), ("u", "c", "4")],
        rating_events=[
            (5, "u", "a", "5", timestamp_at(9), timestamp_at(9)),
            (6, "u", "b", "1", None, timestamp_at(9)),
        ],
    )
    merge_rating_events(spark, data_dir, output_dir)
    write_tables(
        data_dir,
        rating_events=[
            (7, "u", "a", "2", timestamp_at(8), timestamp_at(30)),
            (4, "u", "a", "3", timestamp_at(9), timestamp_at(30)),
            (1, "u", "b", "3", timestamp_at(0), timestamp_at(30)),
        ],
    )
    expected = [
        ("u", "a", 5, 5, "replaced"),
        ("u", "b", 3, 1, "inserted"),
        ("u", "c", 4, None, "kept"),
    ]
    assert_same_rows(merge_rating_events(spark, data_dir, output_dir), expected)


def test_incremental_refresh_is_idempotent_and_matches_full_rebuild(
    spark, tmp_path, stop_at_commit
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    tables = generate_skewed_tables()
    write_tables(
        data_dir,
        ratings_train=tables["ratings_train"],
        rating_lines=[row for row in tables["rating_lines"] if row[1] == "train-2.csv"],
    )
    refresh_similarities(spark, data_dir, output_dir)
    write_tables(
        data_dir,
        rating_lines=[row for row in tables["rating_lines"] if row[1] != "train-2.csv"],
    )
    stop_at_commit()
    with pytest.raises(InterruptedError):
        refresh_similarities(spark, data_dir, output_dir)
    for _ in range(2):
        assert_matches_sql(
            refresh_similarities(spark, data_dir, output_dir),
            merging_sql.SIMILARITY_CHANGES,
            data_dir,
        )


def write_rating_lines(data_dir, *file_names: str) -> str:
    return write_tables(
        data_dir,
        rating_lines=[
            row
            for row in generate_skewed_tables()["rating_lines"]
            if row[1] in file_names
        ],
    )


def test_load_refresh_predict_pipeline_does_not_recompute_pairs(
    spark, tmp_path, skewed_data, monkeypatch
):
    loaded_dir = tmp_path / "loaded"
    similarities_dir = tmp_path / "similarities"
    first_dir = write_rating_lines(tmp_path / "first", "train-0.csv", "val-1.csv")
    second_dir = write_rating_lines(tmp_path / "second", "train-2.csv")
    load_rating_files(spark, first_dir, loaded_dir)
    refresh_similarities(spark, loaded_dir, similarities_dir, delivery_dir=second_dir)
    load_rating_files(spark, second_dir, loaded_dir)
    monkeypatch.delattr(PairAggregator, "walked_sums")
    predictions_df = cf_predict_ratings(
        spark, loaded_dir, similarities_path=similarities_dir
    )
    full_rebuild_sql = (
        f"SELECT * EXCLUDE (line_id) FROM ({deliveries_sql.RAW_FILE_CF_PREDICTIONS})"
    )
    assert_matches_sql(predictions_df, full_rebuild_sql, skewed_data)
    assert not predictions_df.filter("cf_source = 'neighbors'").isEmpty()


def test_incremental_scoring_of_named_files_matches_single_run(
    spark, tmp_path, stop_at_commit
):
    tables = generate_skewed_tables()
    output_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path / "all",
        ratings_train=tables["ratings_train"],
        rating_lines=tables["rating_lines"],
    )
    score_named_delivery(
        spark,
        data_dir,
        output_dir,
        write_rating_lines(tmp_path / "first", "train-2.csv", "val-1.csv"),
    )
    reused_name_lines = [
        (i, "train-2.csv", line)
        for i, name, line in tables["rating_lines"]
        if name == "train-0.csv"
    ]
    unmatched_name_lines = [
        (-2, "Train-9.csv", "header"),
        (-1, "Train-9.csv", "u1,b1,9"),
    ]
    second_dir = write_tables(
        tmp_path / "second", rating_lines=reused_name_lines + unmatched_name_lines
    )
    write_rating_lines(tmp_path / "second", "val-1.csv")
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        score_named_delivery(spark, data_dir, output_dir, second_dir)
    predictions_df = score_named_delivery(spark, data_dir, output_dir, second_dir)
    folder = OutputFolder(spark, output_dir)
    assert_matches_sql(predictions_df, deliveries_sql.NAMED_FILE_PREDICTIONS, data_dir)
    assert_same_rows(folder.read("left_out_files"), [("Train-9.csv", 2)])
    errors = [row.cf_pred - row.rating for row in predictions_df.collect()]
    assert_same_rows(folder.read("errors"), [(len(errors), root_mean_square(errors))])
