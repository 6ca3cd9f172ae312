"""Validate raw rating rows and encode their ids as integers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratingflow.functions.ratings import rating_digit, invalid_reason
from ratingflow.scaling.numbering import Numbering
from ratingflow.scaling.scratch import materialize
from ratingflow.scaling.threads import run_concurrently

ID_COLUMNS = ["user_id", "business_id"]


def get_valid_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return the rows with both ids and a valid rating, replacing ``stars`` with the integer ``rating``."""
    return (
        raw_ratings.withColumn("stars", rating_digit())
        .withColumnRenamed("stars", "rating")
        .filter(
            "user_id IS NOT NULL AND business_id IS NOT NULL AND rating IS NOT NULL"
        )
    )


def unusable_rows(raw_ratings: DataFrame) -> DataFrame:
    """Return the rows that ``get_valid_ratings`` rejects, with their original values and a ``reason``."""
    return raw_ratings.withColumn("reason", invalid_reason()).filter(
        "reason IS NOT NULL"
    )


@dataclass(frozen=True)
class NumberedRatings:
    """Materialized ``rows`` with both ids encoded as integers. The encoding preserves sort order and tie-breaking."""

    rows: DataFrame
    users: Numbering
    businesses: Numbering

    @classmethod
    def of(
        cls, ratings: DataFrame, extra_business_ids: DataFrame | None = None
    ) -> "NumberedRatings":
        """Encode the ids in ``ratings``. Ids in the single-column ``extra_business_ids`` are indexed even if unrated."""
        catalog = (
            ratings
            if extra_business_ids is None
            else ratings.select("business_id").union(extra_business_ids)
        )
        user_index, business_index = run_concurrently(
            ratings.sparkSession,
            lambda: Numbering.of(ratings, "user_id"),
            lambda: Numbering.of(catalog, "business_id"),
        )
        encoded = business_index.encode(
            user_index.encode(ratings, "user_id"), "business_id", keys_from=ratings
        )
        return cls(materialize(encoded), user_index, business_index)

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original user and business ids in an encoded DataFrame."""
        df = materialize(df)
        return self.users.decode(
            self.businesses.decode(df, "business_id"), "user_id", keys_from=df
        )
