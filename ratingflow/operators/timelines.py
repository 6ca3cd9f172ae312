"""As-of lookups over the event feeds: point-in-time aggregates and next-event matching.

Both use running aggregates over one sorted timeline per key. A range join would be quadratic in
the number of rows of a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.statistics import rmse
from ratingflow.operators.means import mean_of_means
from ratingflow.operators.ratings import ID_COLUMNS
from ratingflow.scaling.ranking import running_aggregate_by_key


def compute_backtest_errors(train: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the daily RMSE of predictions from point-in-time (live) and training-only (frozen) means."""
    events = events.withColumn("cutoff", F.least("rated_at", "received_at"))
    user_means, business_means = (
        _means_at_cutoff(train, events, entity_type)
        for entity_type in ("user", "business")
    )
    return (
        user_means.join(business_means.drop("cutoff_date", "rating"), "event_id")
        .withColumn("global_mean", train.agg(F.avg("rating")).scalar())
        .groupBy("cutoff_date")
        .agg(
            F.count("*").alias("n_events"),
            rmse(mean_of_means("live_user", "live_business")).alias("live_rmse"),
            rmse(mean_of_means("frozen_user", "frozen_business")).alias("frozen_rmse"),
        )
    )


def _means_at_cutoff(
    train: DataFrame, events: DataFrame, entity_type: str
) -> DataFrame:
    """Return the live and frozen mean rating of each event's user or business as of its cutoff.

    A key's timeline starts with its training totals. Each event appears twice: as a lookup at its
    cutoff, and as an update that adds its rating when received. On timestamp ties, lookups sort first.
    """
    key = f"{entity_type}_id"
    total_columns = ["n_live", "sum_live", "n_frozen", "sum_frozen"]
    train_totals = train.groupBy(key).agg(
        F.expr("count(*) AS n_frozen"), F.expr("sum(rating) AS sum_frozen")
    )
    event_rows = events.selectExpr(
        key,
        "event_id",
        "rating",
        "stack(2, cutoff, false, 0L, 0L, received_at, true, 1L, bigint(rating)) AS (moment, adds, n_live, sum_live)",
    )
    timeline = event_rows.unionByName(train_totals, allowMissingColumns=True).fillna(
        0, total_columns
    )
    return (
        running_aggregate_by_key(
            timeline, [key], ["moment", "adds", "event_id"], total_columns
        )
        .filter("NOT adds")
        .selectExpr(
            *("event_id", "rating", "date(moment) AS cutoff_date"),
            f"try_divide(sum_frozen + sum_live, n_frozen + n_live) AS live_{entity_type}",
            f"try_divide(sum_frozen, n_frozen) AS frozen_{entity_type}",
        )
    )


def match_next_ratings(
    requests: DataFrame, events: DataFrame, within_hours: int
) -> DataFrame:
    """Return requests whose user-business pair is rated within ``within_hours``, with the first event's id and rating."""
    request_rows = requests.withColumn("moment", F.col("requested_at"))
    rating_rows = events.filter("rated_at IS NOT NULL").selectExpr(
        *ID_COLUMNS,
        "rated_at AS moment",
        "event_id",
        "struct(rated_at, event_id, rating) AS next",
    )
    timeline = request_rows.unionByName(rating_rows, allowMissingColumns=True)
    latest_first = [F.desc("moment"), F.asc_nulls_first("request_id"), "event_id"]
    return (
        running_aggregate_by_key(timeline, ID_COLUMNS, latest_first, ["next"], "min")
        .filter(f"next.rated_at <= requested_at + INTERVAL {int(within_hours)} HOURS")
        .select(*requests.columns, "next.event_id", "next.rating")
    )
