"""Tests that streaming results are independent of batch boundaries, arrival order, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import OutputFolder
from ratingflow.streaming import ratings_sql
from ratingflow.streaming.ratings import (
    stream_business_means,
    stream_ingest_ratings,
    stream_rating_shift_alerts,
)
from ratingflow.streaming.runner import (
    StreamingJob,
    TriggerSettings,
    read_deduplicated_stream,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)
from tests.samples import timestamp_at, generate_skewed_tables, write_tables

FEEDS = ("rating_events", "score_requests")


def write_feed_batches(data_dir: Path, *batch_indices: int) -> None:
    """Split each shuffled feed into three batches and write one file per index. Batch 0 includes the static tables."""
    tables = generate_skewed_tables()
    if 0 in batch_indices:
        write_tables(
            data_dir,
            **{name: rows for name, rows in tables.items() if name not in FEEDS}
        )
    for feed in FEEDS:
        random.Random(4).shuffle(tables[feed])
        for batch_index in batch_indices:
            write_tables(data_dir, **{feed: tables[feed][batch_index::3]})


def test_running_stream_picks_up_new_files(spark, tmp_path):
    session = spark.newSession()
    write_tables(tmp_path, rating_events=[(0, "u", "b", "4", None, timestamp_at(0))])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_ingest_ratings,
            session,
            tmp_path,
            tmp_path / "out",
            TriggerSettings(every_seconds=1),
        )
        while OutputFolder(spark, tmp_path / "out").version == 0 and not future.done():
            time.sleep(0.2)
        write_tables(
            tmp_path,
            rating_events=[(i, "u", "b", "4", None, timestamp_at(i)) for i in range(3)],
        )
        for query in session.streams.active:
            query.processAllAvailable()
            query.stop()
    assert future.result().count() == 3


def test_deduplicates_hot_event_id_without_python_udf(spark, tmp_path):
    write_tables(
        tmp_path,
        rating_events=[
            (i if i % 100 == 0 else -1, "u", "b", "4", None, timestamp_at(1))
            for i in range(5000)
        ],
    )
    assert "Arrow" not in get_query_plan(
        read_deduplicated_stream(
            DataFolder(spark, tmp_path), "rating_events", TriggerSettings()
        )
    )
    assert stream_ingest_ratings(spark, tmp_path).count() == 51


def test_failure_before_commit_loses_no_events(spark, tmp_path, stop_at_commit):
    write_feed_batches(tmp_path / "data", 0)
    stop_at_commit()
    with pytest.raises(StreamingQueryException):
        stream_ingest_ratings(spark, tmp_path / "data", tmp_path / "out")
    assert_matches_sql(
        stream_ingest_ratings(spark, tmp_path / "data", tmp_path / "out"),
        ratings_sql.CLEAN_EVENTS,
        tmp_path / "data",
    )


def test_failure_after_commit_does_not_double_count(spark, tmp_path, monkeypatch):
    original_apply = StreamingJob._apply

    def apply_then_fail(*args) -> None:
        original_apply(*args)
        raise InterruptedError("stopped for the test")

    write_feed_batches(tmp_path / "data", 0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamingJob, "_apply", apply_then_fail)
        stream_business_means(spark, tmp_path / "data", tmp_path / "out")
    write_feed_batches(tmp_path / "data", 1, 2)
    means = stream_business_means(spark, tmp_path / "data", tmp_path / "out")
    assert_matches_sql(means, ratings_sql.LIVE_BUSINESS_MEANS, tmp_path / "data")


def test_empty_feed_yields_empty_table_and_invalid_events_are_quarantined_with_reason(
    spark, tmp_path
):
    (tmp_path / "rating_events.parquet").mkdir()
    assert stream_ingest_ratings(spark, tmp_path, tmp_path / "out").isEmpty()
    invalid_events = [
        (1, None, "b", "3"),
        (2, "u", None, "3"),
        (3, "u", "b", "x"),
        (3, "u", "b", "x"),
    ]
    write_tables(
        tmp_path,
        rating_events=[(*event, None, timestamp_at(0)) for event in invalid_events],
    )
    assert stream_ingest_ratings(spark, tmp_path, tmp_path / "out").isEmpty()
    reasons = (
        OutputFolder(spark, tmp_path / "out")
        .read("unusable_events")
        .select("event_id", "reason")
    )
    assert_same_rows(
        reasons, [(1, "no_user_id"), (2, "no_business_id"), (3, "bad_rating")]
    )


def test_deduplication_keeps_late_arriving_new_events(spark, tmp_path):
    for batch in ({1: 0, 2: 500}, {1: 0, 2: 500, 3: 1, 4: 490}):
        write_tables(
            tmp_path,
            rating_events=[
                (i, "u", "b", "4", None, timestamp_at(hour))
                for i, hour in batch.items()
            ],
        )
        ingested_df = stream_ingest_ratings(spark, tmp_path, tmp_path / "out")
    assert sorted(row.event_id for row in ingested_df.collect()) == [1, 2, 3, 4]


def test_alert_is_retracted_when_later_events_invalidate_it(spark, tmp_path):
    excluded_events = [
        (8, "u", "b", "1", timestamp_at(1), timestamp_at(25.5)),
        (9, "u", "b", "1", None, timestamp_at(1)),
    ]
    write_tables(
        tmp_path,
        ratings_train=[("u", "b", "3")],
        rating_events=[
            (1, "u", "b", "2", timestamp_at(1), timestamp_at(25)),
            *excluded_events,
        ],
    )
    alerts = stream_rating_shift_alerts(spark, tmp_path, tmp_path / "out", min_events=1)
    assert_same_rows(
        alerts, [("b", timestamp_at(hours), 1, 2.0, 3.0) for hours in (-18, -12, -6, 0)]
    )
    write_tables(
        tmp_path, rating_events=[(2, "v", "b", "3", timestamp_at(6), timestamp_at(6))]
    )
    alerts = stream_rating_shift_alerts(spark, tmp_path, tmp_path / "out", min_events=1)
    assert_same_rows(alerts, [("b", timestamp_at(-18), 1, 2.0, 3.0)])
    assert collect_rows(
        OutputFolder(spark, tmp_path / "out").read("left_out").groupBy().sum()
    ) == [(1, 1)]
