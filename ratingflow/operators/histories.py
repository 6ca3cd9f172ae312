"""Collect per-user rating histories and derive rating upserts from incoming events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.ratings import ID_COLUMNS
from ratingflow.scaling.joins import with_stored_values
from ratingflow.scaling.ranking import running_aggregate_by_key

_HISTORY_EXPR = """flatten(transform(
    sort_array(collect_list(struct(business_id, rating, copies))),
    run -> array_repeat(named_struct('business_id', run.business_id, 'rating', run.rating), int(run.copies))))"""


def collect_user_histories(ratings: DataFrame) -> DataFrame:
    """Return one row per user, with all their ratings in an array sorted by business and rating.

    Duplicates are shuffled as a count and only expanded in the output row. Use
    ``paginate_histories`` if a history may be too large for a single row.
    """
    return (
        _count_duplicate_ratings(ratings)
        .groupBy("user_id")
        .agg(
            F.expr("sum(copies) AS n_ratings"),
            F.expr("sum(copies * rating) / sum(copies) AS mean_rating"),
            F.expr(f"{_HISTORY_EXPR} AS history"),
        )
    )


def paginate_histories(ratings: DataFrame, page_size: int) -> DataFrame:
    """Split each user's sorted history into rows of at most ``page_size`` entries, with a 1-based ``page``."""
    rating_counts = _count_duplicate_ratings(ratings).withColumn(
        "last", F.col("copies")
    )
    return (
        running_aggregate_by_key(
            rating_counts, ["user_id"], ["business_id", "rating"], ["last"]
        )
        .selectExpr(
            "*",
            f"explode(sequence((last - copies) div {page_size}, (last - 1) div {page_size})) AS full",
        )
        .withColumn(
            "copies",
            F.expr(
                f"least(last, (full + 1) * {page_size}) - greatest(last - copies, full * {page_size})"
            ),
        )
        .groupBy("user_id", F.expr("full + 1 AS page"))
        .agg(F.expr(f"{_HISTORY_EXPR} AS history"))
    )


def latest_event() -> Column:
    """Return an aggregate selecting the latest event by ``rated_at`` (nulls are oldest), then highest ``event_id``."""
    return F.expr("max(struct(rated_at, event_id, rating))")


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings that have no event order, keeping the highest per user and business."""
    null_event_cols = [
        "CAST(NULL AS timestamp_ntz) AS rated_at",
        "bigint(NULL) AS event_id",
    ]
    max_ratings = ratings.groupBy(*ID_COLUMNS).agg(F.max("rating").alias("rating"))
    return max_ratings.selectExpr(
        *ID_COLUMNS, *null_event_cols, "rating", "'kept' AS outcome"
    )


def get_rating_upserts(current: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``current``. Late events older than the stored rating are ignored."""
    outcome = (
        "if(stored.outcome IN ('kept', 'replaced'), 'replaced', 'inserted') AS outcome"
    )
    return (
        with_stored_values(
            events.groupBy(*ID_COLUMNS).agg(latest_event().alias("latest")),
            current,
            ID_COLUMNS,
        )
        .filter(
            "stored IS NULL OR latest > struct(stored.rated_at, stored.event_id, stored.rating)"
        )
        .selectExpr(*ID_COLUMNS, "latest.*", outcome)
    )


def _count_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(*ID_COLUMNS, "rating").agg(F.count("*").alias("copies"))
