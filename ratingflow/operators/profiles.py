"""Profile deduplication, category extraction, upsert classification and data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ratingflow.functions.profiles import category_names
from ratingflow.scaling.joins import skew_join, with_stored_values
from ratingflow.sources.text_lines import ParsedLines


def get_latest_profiles(profiles: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest ``line_id`` for each id, preserving its null values."""
    value_cols = [name for name in profiles.columns if name not in (key, "line_id")]
    latest_values = (
        F.expr(f"max_by({name}, line_id) AS {name}") for name in value_cols
    )
    return profiles.filter(f"{key} IS NOT NULL").groupBy(key).agg(*latest_values)


def active_ids(ratings: DataFrame, key: str) -> DataFrame:
    """Return the distinct user or business ids in the ratings."""
    return ratings.select(key).distinct()


def active_profiles(profiles: DataFrame, ratings: DataFrame, key: str) -> DataFrame:
    """Return the profile rows whose id appears in the ratings."""
    return skew_join(profiles, active_ids(ratings, key), key, "left_semi")


def category_sets(businesses: DataFrame) -> DataFrame:
    """Return each business's latest ``is_open`` and sorted ``categories`` array, dropping uncategorized businesses."""
    latest_profiles = get_latest_profiles(
        businesses.select("line_id", "business_id", "is_open", "categories"),
        "business_id",
    )
    return latest_profiles.withColumn("categories", category_names()).filter(
        "size(categories) > 0"
    )


def classify_profile_upserts(
    current: DataFrame,
    incoming: DataFrame,
    key: str,
    compare_cols: Sequence[Column | str],
) -> DataFrame:
    """Add an ``outcome`` to each incoming profile: inserted, updated or unchanged, based on ``compare_cols``."""
    values = F.struct(*compare_cols)
    outcome = F.when(F.isnull("stored"), "inserted").when(
        values == F.col("stored.values"), "unchanged"
    )
    joined = with_stored_values(
        incoming, current.select(key, values.alias("values")), [key]
    )
    return joined.withColumn("outcome", outcome.otherwise("updated")).drop("stored")


def find_line_problems(
    parsed: ParsedLines, key: str, extra_checks: Mapping[str, Column]
) -> DataFrame:
    """Return ``line_id`` and ``problem`` for rejected or superseded lines, null numeric fields and failed extra checks."""
    accepted = parsed.accepted()
    numeric_cols = [
        f.name
        for f in accepted.schema
        if isinstance(f.dataType, NumericType) and f.name != "line_id"
    ]
    checks = {
        **{f"missing_{name}": F.isnull(name) for name in numeric_cols},
        "superseded": F.expr("line_id < newest_line_id"),
        **extra_checks,
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    latest_line_ids = accepted.groupBy(key).agg(
        F.max("line_id").alias("newest_line_id")
    )
    return (
        skew_join(accepted, latest_line_ids, key, "inner")
        .select("line_id", F.explode(problems).alias("problem"))
        .union(parsed.rejected().select("line_id", "reason"))
    )
