"""Jobs that incrementally update stored tables.

The first run on an output folder initializes it from the data folder's tables; later runs write only
changes. Each merge is a single commit, so an interrupted merge leaves the table intact and can be retried.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ratingflow.functions import profiles
from ratingflow.operators.histories import get_rating_upserts, deduplicate_ratings
from ratingflow.operators.profiles import classify_profile_upserts, get_latest_profiles
from ratingflow.operators.ratings import ID_COLUMNS, unusable_rows, get_valid_ratings
from ratingflow.operators.similarity import DEFAULT_FILTER, FilterSettings
from ratingflow.operators.similarity_state import (
    update_similarities,
    initialize_similarities,
)
from ratingflow.plans.loading import with_model_attributes
from ratingflow.scaling.scratch import materialize
from ratingflow.scaling.threads import run_concurrently
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.ledger import NewFiles
from ratingflow.sources.output_folder import OutputFolder
from ratingflow.sources.profile_files import parse_businesses, parse_users
from ratingflow.sources.rating_files import ALL_FILES, RatingFiles, parse_ratings
from ratingflow.sources.text_lines import ParsedLines


def upsert_business_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming business file into ``current_business_profiles``; the latest record replaces the whole row."""
    data = DataFolder(spark, data_dir)
    compare_columns = [
        "stars",
        "review_count",
        "is_open",
        "categories",
        profiles.attire(),
        profiles.price_range(),
    ]
    batch = parse_businesses(data.table("business_lines"))
    merged = _upsert_profiles(
        OutputFolder(spark, output_dir),
        "business",
        data.businesses(),
        batch,
        compare_columns,
    )
    return with_model_attributes(merged).selectExpr("* EXCEPT (outcome)", "outcome")


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming user file into ``current_user_profiles``; the latest record replaces the whole row."""
    data = DataFolder(spark, data_dir)
    compare_columns = [
        "average_stars",
        "review_count",
        "useful",
        "funny",
        "cool",
        "fans",
    ]
    batch = parse_users(data.table("user_lines"))
    return _upsert_profiles(
        OutputFolder(spark, output_dir), "user", data.users(), batch, compare_columns
    )


def merge_rating_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge rating events into ``current_ratings``, which has one rating per user and business."""
    data = DataFolder(spark, data_dir)
    folder = OutputFolder(spark, output_dir)
    if not folder.has("current_ratings"):
        with folder.commit() as commit:
            commit.replace_all(
                current_ratings=deduplicate_ratings(data.train()),
                unusable_rows=unusable_rows(data.table("ratings_train")),
            )
    events = data.table("rating_events")
    upserts = get_rating_upserts(
        folder.read("current_ratings"), get_valid_ratings(events)
    )
    with folder.commit() as commit:
        run_concurrently(
            spark,
            lambda: commit.upsert("current_ratings", upserts, ID_COLUMNS),
            lambda: commit.upsert(
                "unusable_events", unusable_rows(events).distinct(), ["event_id"]
            ),
        )
    return folder.read("current_ratings").select(
        *ID_COLUMNS, "rating", "event_id", "outcome"
    )


def refresh_similarities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FilterSettings = DEFAULT_FILTER,
    delivery_dir: str | None = None,
    files: RatingFiles = ALL_FILES,
) -> DataFrame:
    """Update ``similarities`` from new training files and return each pair's values before and after.

    'Before' is the table as initially built from the stored ratings, with ``settings``. Each file is
    applied exactly once: its name and digest are recorded in ``applied_files`` in the same commit as
    its ratings. Incoming files are read from ``delivery_dir``, which defaults to ``data_dir``.
    """
    data = DataFolder(spark, data_dir)
    folder = OutputFolder(spark, output_dir)
    if not folder.has("first_similarities"):
        with folder.commit() as commit:
            initialize_similarities(commit, data.train(), settings)
            commit.replace("first_similarities", commit.read("similarities"))

    lines = DataFolder(spark, delivery_dir or data_dir).table("rating_lines")
    new_files = NewFiles.among(
        lines.filter(files.dataset() == "train"), folder, "applied_files"
    )
    if not new_files.lines.isEmpty():
        batch = parse_ratings(new_files.lines, files).stored()
        with folder.commit() as commit:
            run_concurrently(
                spark,
                lambda: update_similarities(commit, batch.accepted()),
                lambda: commit.append("rejected_rating_lines", batch.rejected()),
                lambda: commit.append("applied_files", new_files.entries),
            )

    join_keys = ["business_a", "business_b"]
    before, after = (
        folder.read(table).selectExpr(
            *join_keys, f"n_co AS n_co_{suffix}", f"similarity AS similarity_{suffix}"
        )
        for table, suffix in (
            ("first_similarities", "before"),
            ("similarities", "after"),
        )
    )
    return before.join(after, join_keys, "full")


def _upsert_profiles(
    folder: OutputFolder,
    entity: str,
    existing: DataFrame,
    batch: ParsedLines,
    compare_columns: Sequence[Column | str],
) -> DataFrame:
    """Upsert profiles and return each with its ``outcome``: inserted, updated, unchanged or kept."""
    key = f"{entity}_id"
    table = f"current_{entity}_profiles"
    outcomes_table = f"{entity}_merge_outcomes"

    def initialize_table() -> None:
        if not folder.has(table):
            with folder.commit() as initial_commit:
                initial_commit.replace(table, get_latest_profiles(existing, key))

    parsed, _ = run_concurrently(folder.spark, batch.stored, initialize_table)
    incoming = materialize(
        classify_profile_upserts(
            folder.read(table),
            get_latest_profiles(parsed.accepted(), key),
            key,
            compare_columns,
        )
    )
    with folder.commit() as commit:
        run_concurrently(
            folder.spark,
            lambda: commit.upsert(table, incoming.drop("outcome"), [key]),
            lambda: commit.replace(outcomes_table, incoming.select(key, "outcome")),
            lambda: commit.replace(f"rejected_{entity}_lines", parsed.rejected()),
        )
    return (
        folder.read(table)
        .join(folder.read(outcomes_table), key, "left")
        .fillna({"outcome": "kept"})
    )
