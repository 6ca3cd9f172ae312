"""Tests for publishing tables: commits are atomic and never delete files."""

import pytest
from pyspark.errors import AnalysisException

from ratingflow.scaling.sizing import create_small_df
from ratingflow.sources import output_folder
from ratingflow.sources.output_folder import DELETED, OutputFolder, publish
from tests.comparing import assert_same_rows


def table(spark, *rows):
    return create_small_df(spark, rows, "key string, value int")


def create_changes_df(spark, *rows):
    return create_small_df(spark, rows, f"key string, value int, {DELETED} boolean")


def test_republishing_replaces_table_without_deleting_files(spark, tmp_path):
    previous_df = publish(table(spark, ("a", 1)), tmp_path, "things")
    publish(table(spark, ("b", 2)), tmp_path, "things")
    assert_same_rows(OutputFolder(spark, tmp_path).read("things"), [("b", 2)])
    assert_same_rows(previous_df, [("a", 1)])
    assert_same_rows(
        spark.read.parquet(*OutputFolder(spark, tmp_path).superseded_paths()),
        [("a", 1)],
    )


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, tmp_path):
    for _ in range(2):
        publish(table(spark, ("a", 1)), tmp_path, "things")
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path / "things"))


def test_upserts_and_compaction_preserve_bucketing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(output_folder, "MAX_PARTS", 3)
    with OutputFolder(spark, tmp_path).commit() as commit:
        commit.replace(
            "things",
            table(spark, *((f"k{i}", 0) for i in range(400))),
            bucket_by=["key"],
        )
        for value in (1, 2, 3):
            commit.upsert(
                "things",
                create_changes_df(spark, ("k0", value, False), (f"k{value}", 0, True)),
                ["key"],
            )
    folder = OutputFolder(spark, tmp_path)
    bucket_values = dict(
        folder.read("things", around=table(spark, ("k0", None))).collect()
    )
    assert (
        bucket_values["k0"] == 3
        and len(bucket_values) < 100
        and folder.read("things").count() == 397
    )


def test_failed_commit_leaves_state_unchanged(spark, tmp_path):
    publish(table(spark, ("a", 1)), tmp_path, "things")
    folder = OutputFolder(spark, tmp_path)
    with pytest.raises(InterruptedError), folder.commit() as commit:
        commit.replace("things", table(spark, ("b", 2)))
        commit.append("others", table(spark, ("c", 3)))
        commit.notes["done"] = True
        raise InterruptedError
    for state in (folder, OutputFolder(spark, tmp_path)):
        assert (state.names(), state.notes) == (["things"], {})
        assert_same_rows(state.read("things"), [("a", 1)])


@pytest.mark.parametrize("n_untouched", [0, 5000])
def test_compaction_preserves_upserts_and_deletes(
    spark, tmp_path, monkeypatch, n_untouched
):
    monkeypatch.setattr(output_folder, "MAX_PARTS", 3)
    untouched_rows = [(f"other {i}", i) for i in range(n_untouched)]
    base_files = publish(
        table(spark, ("a", 1), ("b", 1), ("c", 1), *untouched_rows), tmp_path, "things"
    ).inputFiles()
    for batch, expected in (
        ([("a", 2, False), ("b", 0, True), ("d", 2, False)], {"a": 2, "c": 1, "d": 2}),
        (
            [("a", None, False), ("d", 0, True), ("never there", 0, True)],
            {"a": None, "c": 1},
        ),
        ([("b", 4, False)], {"a": None, "b": 4, "c": 1}),
        ([("c", 0, True)], {"a": None, "b": 4}),
    ):
        with OutputFolder(spark, tmp_path).commit() as commit:
            commit.upsert("things", create_changes_df(spark, *batch), ["key"])
        assert_same_rows(
            OutputFolder(spark, tmp_path).read("things"),
            [*expected.items(), *untouched_rows],
        )
    base_files_retained = set(base_files) <= set(commit.read("things").inputFiles())
    assert base_files_retained == (n_untouched > 0)


def test_partitioned_table_supports_empty_appends_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(output_folder, "MAX_PARTS", 2)
    folder = OutputFolder(spark, tmp_path)
    for rows in ([], [("a", 1)], [], [("a", 2), ("b", 3)]):
        with folder.commit() as commit:
            commit.append("things", table(spark, *rows), partition_by=["key"])
    assert_same_rows(folder.read("things"), [("a", 1), ("a", 2), ("b", 3)])


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    stale_folder = OutputFolder(spark, tmp_path)
    publish(table(spark, ("a", 1)), tmp_path, "things")
    with pytest.raises(FileExistsError), stale_folder.commit() as commit:
        commit.notes["late"] = True


@pytest.mark.parametrize("dealt_by", ["key", "value"])
def test_prepartitioned_write_skips_shuffle_and_supports_lookup_for_any_partitioning(
    spark, tmp_path, dealt_by
):
    df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    with OutputFolder(spark, tmp_path).commit() as commit:
        commit.replace(
            "table", df.repartition(16, dealt_by), ["key"], arrives_dealt=True
        )
    folder = OutputFolder(spark, tmp_path)
    assert len(folder.read("table").inputFiles()) == (
        16 if dealt_by == "key" else 16 * 8
    )
    assert_same_rows(
        folder.read("table", around=df.filter("key = 7")).filter("key = 7"), [(7, -7)]
    )
