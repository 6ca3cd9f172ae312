"""Parser for rating CSV files. User id, business id and stars are read by position, regardless of header names.

Spark's CSV reader is unsuitable here: it keeps headers repeated mid-file, interprets quote
characters, and converts empty ids to nulls.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.ratings import rating_digit
from ratingflow.scaling.joins import skew_join
from ratingflow.sources.text_lines import ParsedLines


@dataclass(frozen=True)
class RatingFiles:
    """File name patterns for each dataset. Patterns match the full name case-sensitively, with ``*`` as a wildcard.

    A file matching both datasets is used for validation only. A file matching neither is excluded.
    """

    train_files: tuple[str, ...] = ("*",)
    validation_files: tuple[str, ...] = ("val*",)

    def dataset(self) -> Column:
        """Map ``file_name`` to 'train', 'val' or null."""
        return F.when(_matches_file_patterns(self.validation_files), "val").when(
            _matches_file_patterns(self.train_files), "train"
        )

    def left_out(self, lines: DataFrame) -> DataFrame:
        """Return ``file_name`` and ``n_lines`` for the files that match neither dataset."""
        return (
            lines.filter(self.dataset().isNull())
            .groupBy("file_name")
            .agg(F.count("*").alias("n_lines"))
        )


ALL_FILES = RatingFiles()


def classify_lines(
    lines: DataFrame, file_patterns: RatingFiles = ALL_FILES
) -> DataFrame:
    """Return each line of the matching files with its ``dataset``, parsed fields and ``verdict``.

    ``verdict`` is header, short, bad_rating or accepted. A file's first line and any identical lines
    in that file are classified as headers.
    """
    lines = lines.withColumn("dataset", file_patterns.dataset()).filter(
        "dataset IS NOT NULL"
    )
    headers = lines.groupBy("file_name").agg(
        F.min_by("raw_line", "line_id").alias("header")
    )
    return (
        skew_join(lines, headers, "file_name", "inner")
        .withColumn("fields", F.split("raw_line", ",", 4))
        .selectExpr(
            "*",
            "get(fields, 0) AS user_id",
            "get(fields, 1) AS business_id",
            "get(fields, 2) AS stars",
        )
        .withColumn("rating", rating_digit())
        .selectExpr(
            "* EXCEPT (header, fields)",
            """CASE WHEN raw_line = header THEN 'header'
                    WHEN stars IS NULL THEN 'short'
                    WHEN rating IS NULL THEN 'bad_rating'
                    ELSE 'accepted' END AS verdict""",
        )
    )


def parse_ratings(
    lines: DataFrame, file_patterns: RatingFiles = ALL_FILES
) -> ParsedLines:
    """Parse the lines of rating files into typed ratings, dropping headers."""
    return ParsedLines(
        classify_lines(lines, file_patterns)
        .filter("verdict <> 'header'")
        .selectExpr(
            "line_id",
            "file_name",
            "dataset",
            "user_id",
            "business_id",
            "rating",
            "if(verdict = 'accepted', NULL, raw_line) AS raw_line",
            "nullif(verdict, 'accepted') AS reason",
        )
    )


def _matches_file_patterns(patterns: str | tuple[str, ...]) -> Column:
    patterns = [patterns] if isinstance(patterns, str) else patterns
    regex = "|".join(
        ".*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return (
        F.col("file_name").rlike(rf"(?s)\A(?:{regex})\z") if patterns else F.lit(False)
    )
