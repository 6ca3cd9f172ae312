"""Jobs that load raw text files into typed tables and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions import profiles
from ratingflow.operators.audits import (
    count_ratings_by_id,
    summarize_rating_lines,
    rating_coverage,
)
from ratingflow.operators.profiles import find_line_problems
from ratingflow.scaling.threads import run_concurrently
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.ledger import NewFiles, with_unique_line_ids
from ratingflow.sources.output_folder import OutputFolder
from ratingflow.sources.profile_files import parse_businesses, parse_users
from ratingflow.sources.rating_files import (
    ALL_FILES,
    RatingFiles,
    classify_lines,
    parse_ratings,
)
from ratingflow.sources.text_lines import ParsedLines


def load_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    files: RatingFiles = ALL_FILES,
) -> DataFrame:
    """Load raw rating files into the ``ratings`` table, partitioned by dataset.

    Invalid lines are written to ``rejected_rating_lines``, or fail the job if ``strict``. Files already loaded
    with the same name and content are skipped. If a line ID collides with an existing one, the new lines are
    renumbered to follow the existing lines. Other jobs can read the output folder as their data folder.
    """
    folder = OutputFolder(spark, output_dir)
    matched_lines = (
        DataFolder(spark, data_dir)
        .table("rating_lines")
        .filter(files.dataset().isNotNull())
    )
    new_files = NewFiles.among(matched_lines, folder, "loaded_files")
    lines = with_unique_line_ids(
        new_files.lines, folder, ["ratings", "rejected_rating_lines"]
    )
    parsed = parse_ratings(lines, files).stored()
    if strict:
        parsed.require_all_accepted()
    with folder.commit() as commit:
        run_concurrently(
            spark,
            lambda: commit.append(
                "ratings", parsed.accepted(), partition_by=["dataset"]
            ),
            lambda: commit.append("rejected_rating_lines", parsed.rejected()),
            lambda: commit.append("loaded_files", new_files.entries),
        )
    return folder.read("ratings")


def load_business_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the raw business file into ``business_profiles``, with all attributes as a map.

    Invalid lines are written to ``rejected_business_lines``, or fail the job if ``strict``. The returned
    DataFrame replaces the map with the two attribute columns used by the model.
    """
    parsed = parse_businesses(DataFolder(spark, data_dir).table("business_lines"))
    return with_model_attributes(
        _load_profiles(parsed, "business", OutputFolder(spark, output_dir), strict)
    )


def load_user_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the raw user file into ``user_profiles``, dropping unused fields.

    Invalid lines are written to ``rejected_user_lines``, or fail the job if ``strict``.
    """
    parsed = parse_users(DataFolder(spark, data_dir).table("user_lines"))
    return _load_profiles(parsed, "user", OutputFolder(spark, output_dir), strict)


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw rating file's lines by parse status, and flag files with a missing header."""
    return summarize_rating_lines(
        classify_lines(DataFolder(spark, data_dir).table("rating_lines"))
    )


def validate_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw profile lines that would be rejected, superseded or silently filled with defaults."""
    data = DataFolder(spark, data_dir)
    businesses, users = run_concurrently(
        spark,
        parse_businesses(data.table("business_lines")).stored,
        parse_users(data.table("user_lines")).stored,
    )
    restaurant_checks = {
        "unknown_attire": profiles.is_restaurant()
        & profiles.attire().isNotNull()
        & profiles.attire_code().isNull(),
        "bad_price": profiles.is_restaurant()
        & profiles.price_range().isNotNull()
        & profiles.price_code().isNull(),
    }
    return (
        find_line_problems(businesses, "business_id", restaurant_checks)
        .select(F.lit("business").alias("source"), "*")
        .union(find_line_problems(users, "user_id", {}).select(F.lit("user"), "*"))
    )


def audit_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows, duplicates, missing profiles, cold starts and leakage in both datasets."""
    data = DataFolder(spark, data_dir)
    return rating_coverage(data.rating_rows(), data.users(), data.businesses())


def list_active_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every user and business with a valid rating, to identify required and missing profiles."""
    data = DataFolder(spark, data_dir)
    users, businesses = (
        count_ratings_by_id(data.ratings(), entity_profiles, f"{entity}_id").select(
            F.lit(entity).alias("kind"), "*"
        )
        for entity, entity_profiles in (
            ("user", data.users()),
            ("business", data.businesses()),
        )
    )
    return users.union(businesses).withColumnRenamed("user_id", "entity_id")


def with_model_attributes(businesses: DataFrame) -> DataFrame:
    """Replace the ``attributes`` map with the ``attire`` and ``price_range`` columns."""
    attributes = {"attire": profiles.attire(), "price_range": profiles.price_range()}
    return businesses.withColumns(attributes).drop("attributes")


def _load_profiles(
    parsed: ParsedLines, entity: str, folder: OutputFolder, strict: bool
) -> DataFrame:
    parsed = parsed.stored()
    if strict:
        parsed.require_all_accepted()
    with folder.commit() as commit:
        commit.replace_all(
            **{
                f"{entity}_profiles": parsed.accepted(),
                f"rejected_{entity}_lines": parsed.rejected(),
            }
        )
    return folder.read(f"{entity}_profiles")
