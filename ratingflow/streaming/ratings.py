"""Streaming jobs that incrementally update tables from rating events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.statistics import round_for_comparison
from ratingflow.operators.histories import latest_event
from ratingflow.operators.means import mean_ratings
from ratingflow.operators.ratings import ID_COLUMNS, unusable_rows, get_valid_ratings
from ratingflow.operators.similarity import DEFAULT_FILTER, FilterSettings
from ratingflow.operators.similarity_state import (
    update_similarities,
    initialize_similarities,
)
from ratingflow.scaling.joins import (
    add_increments_to_totals,
    skew_join,
    with_stored_values,
)
from ratingflow.scaling.threads import run_concurrently
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import DELETED, Commit, OutputFolder
from ratingflow.streaming.runner import (
    AVAILABLE_NOW,
    StreamingJob,
    TriggerSettings,
    read_deduplicated_stream,
    run_streaming_jobs,
)

IS_LATE = "coalesce(received_at > rated_at + INTERVAL 24 HOURS, false)"


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest deduplicated events: valid ones to ``clean_events``, partitioned by day, others to ``unusable_events``."""
    source = DataFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)

    def process_batch(commit: Commit, events: DataFrame) -> None:
        clean_events = get_valid_ratings(events).selectExpr(
            "event_id",
            *ID_COLUMNS,
            "rating",
            "date(coalesce(rated_at, received_at)) AS rated_on",
            f"{IS_LATE} AS is_late",
        )
        run_concurrently(
            spark,
            lambda: commit.append(
                "clean_events",
                clean_events.hint("rebalance", "rated_on"),
                partition_by=["rated_on"],
            ),
            lambda: commit.append("unusable_events", unusable_rows(events)),
        )

    run_streaming_jobs(
        pace,
        StreamingJob(
            read_deduplicated_stream(source, "rating_events", pace),
            output,
            "ingest",
            process_batch,
        ),
    )
    return output.read("clean_events")


def stream_business_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``business_means``: each business's mean rating over its training ratings and all events."""
    source = DataFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)

    def aggregate_totals(ratings: DataFrame, is_new: bool) -> DataFrame:
        return ratings.groupBy("business_id").agg(
            F.expr("count(*) AS n_ratings"),
            F.expr(f"count_if({is_new}) AS n_new"),
            F.expr("sum(rating) AS total"),
        )

    mean_rating = F.expr("total / n_ratings")
    if not output.has("business_means"):
        with output.commit() as initial_commit:
            initial_commit.replace(
                "business_means",
                aggregate_totals(source.train(), is_new=False).withColumn(
                    "mean_rating", mean_rating
                ),
            )

    def process_batch(commit: Commit, events: DataFrame) -> None:
        increments = aggregate_totals(get_valid_ratings(events), is_new=True)
        updated_totals = add_increments_to_totals(
            increments, commit.read("business_means"), ["business_id"]
        )
        commit.upsert(
            "business_means",
            updated_totals.withColumn("mean_rating", mean_rating),
            ["business_id"],
        )

    run_streaming_jobs(
        pace,
        StreamingJob(
            read_deduplicated_stream(source, "rating_events", pace),
            output,
            "business_means",
            process_batch,
        ),
    )
    return output.read("business_means").drop("total")


def stream_user_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_histories``: each user's latest rating per business, and the mean of those ratings.

    State is stored in the flat table ``live_ratings``; only the histories of users in the batch are recomputed.
    """
    source = DataFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)

    def process_batch(commit: Commit, events: DataFrame) -> None:
        batch_ratings = (
            get_valid_ratings(events)
            .groupBy(*ID_COLUMNS)
            .agg(F.expr("count(*) AS n_events"), latest_event().alias("latest"))
        )
        commit.create("live_ratings", batch_ratings.schema, bucket_by=["user_id"])
        updated_ratings = with_stored_values(
            batch_ratings, commit.read("live_ratings", around=events), ID_COLUMNS
        ).selectExpr(
            *ID_COLUMNS,
            "n_events + coalesce(stored.n_events, 0) AS n_events",
            "greatest(latest, stored.latest) AS latest",
        )
        affected_users = (
            commit.upsert("live_ratings", updated_ratings, ID_COLUMNS)
            .select("user_id")
            .distinct()
        )
        histories = (
            skew_join(
                commit.read("live_ratings", around=affected_users),
                affected_users,
                "user_id",
                "left_semi",
            )
            .groupBy("user_id")
            .agg(
                F.expr("sum(n_events) AS n_events"),
                F.expr("avg(latest.rating) AS mean_rating"),
                F.expr(
                    "sort_array(collect_list(struct(business_id, latest.rating))) AS history"
                ),
            )
        )
        commit.upsert("live_histories", histories, ["user_id"])

    run_streaming_jobs(
        pace,
        StreamingJob(
            read_deduplicated_stream(source, "rating_events", pace),
            output,
            "histories",
            process_batch,
        ),
    )
    return output.read("live_histories")


def stream_rating_shift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_events: int = 10,
    min_shift: float = 1.0,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``alerts``: the 24-hour sliding windows in which a business's mean deviates from its training mean.

    Late events are identified from ``rated_at`` and ``received_at``, not a watermark, so arrival order doesn't
    matter. An alert is written as soon as the thresholds are met, and retracted if later events invalidate it.
    ``left_out`` records per-batch counts of late events and events with no ``rated_at``.
    """
    source = DataFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    key = ["business_id", "window_start"]
    if not output.has("training_means"):
        with output.commit() as initial_commit:
            initial_commit.replace(
                "training_means", mean_ratings(source.train(), "business_id")
            )

    def update_alerts(commit: Commit, ratings: DataFrame) -> None:
        increments = (
            ratings.filter(f"rated_at IS NOT NULL AND NOT {IS_LATE}")
            .groupBy("business_id", F.window("rated_at", "24 hours", "6 hours"))
            .agg(F.expr("count(*) AS n_events"), F.expr("sum(rating) AS total"))
            .selectExpr(
                "business_id", "window.start AS window_start", "n_events", "total"
            )
        )
        commit.create("window_totals", increments.schema)
        updated_totals = commit.upsert(
            "window_totals",
            add_increments_to_totals(increments, commit.read("window_totals"), key),
            key,
        )
        alerts = (
            updated_totals.filter(F.col("n_events") >= min_events)
            .join(commit.read("training_means"), "business_id")
            .selectExpr(
                *key,
                "n_events",
                "total / n_events AS window_mean",
                "mean_rating AS training_mean",
            )
        )
        is_below_threshold = (
            round_for_comparison("abs(window_mean - training_mean)") < min_shift
        )
        commit.upsert("alerts", alerts.withColumn(DELETED, is_below_threshold), key)

    def process_batch(commit: Commit, events: DataFrame) -> None:
        ratings = get_valid_ratings(events)
        excluded_counts = ratings.selectExpr(
            f"count_if({IS_LATE}) AS n_late", "count_if(rated_at IS NULL) AS n_undated"
        )
        run_concurrently(
            spark,
            lambda: update_alerts(commit, ratings),
            lambda: commit.append("left_out", excluded_counts),
        )

    run_streaming_jobs(
        pace,
        StreamingJob(
            read_deduplicated_stream(source, "rating_events", pace),
            output,
            "alerts",
            process_batch,
        ),
    )
    return output.read("alerts")


def stream_similarity_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FilterSettings = DEFAULT_FILTER,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain ``similarities`` over the training ratings and all events, without a full rebuild."""
    source = DataFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    if not output.has("pair_sums"):
        with output.commit() as initial_commit:
            initialize_similarities(initial_commit, source.train(), settings)

    def process_batch(commit: Commit, events: DataFrame) -> None:
        update_similarities(commit, get_valid_ratings(events))

    run_streaming_jobs(
        pace,
        StreamingJob(
            read_deduplicated_stream(source, "rating_events", pace),
            output,
            "similarities",
            process_batch,
        ),
    )
    return output.read("similarities")
