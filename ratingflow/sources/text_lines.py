"""Read text files with line numbers, and split parsed lines into accepted and rejected records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.scaling.ranking import with_running_total
from ratingflow.scaling.scratch import materialize


class RejectedLineError(ValueError):
    """Raised when a strict load encounters a rejected line."""


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the given files or directories as rows of ``line_id``, ``file_name`` and ``raw_line``.

    Lines are numbered from 1 across all files, ordered by file name. Large files are read in
    splits, and each split's line numbers are offset by the total line count of the preceding splits.
    """
    split_key = ["file_name", "split_start"]
    lines = materialize(
        spark.read.text(list(paths)).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS position",
            "value AS raw_line",
        )
    )
    split_sizes = lines.groupBy(*split_key).agg(
        F.count("*").alias("n_lines"), F.max("position").alias("last_position")
    )
    return lines.join(
        with_running_total(split_sizes, split_key, "n_lines", "last_line_id"), split_key
    ).selectExpr(
        "last_line_id - (last_position - position) AS line_id", "file_name", "raw_line"
    )


@dataclass(frozen=True)
class ParsedLines:
    """Lines parsed into typed fields. Rejected lines have a ``reason`` and retain their ``raw_line``."""

    lines: DataFrame

    def stored(self) -> "ParsedLines":
        """Materialize the parsed lines so that repeated reads don't parse them again."""
        return ParsedLines(materialize(self.lines))

    def accepted(self) -> DataFrame:
        return self.lines.filter("reason IS NULL").drop("raw_line", "reason")

    def rejected(self) -> DataFrame:
        source_columns = [
            name for name in ("line_id", "file_name") if name in self.lines.columns
        ]
        return self.lines.filter("reason IS NOT NULL").select(
            *source_columns, "raw_line", "reason"
        )

    def require_all_accepted(self) -> None:
        first_rejected = self.rejected().drop("raw_line").orderBy("line_id").first()
        if first_rejected is not None:
            raise RejectedLineError(f"Rejected line: {first_rejected.asDict()}")
