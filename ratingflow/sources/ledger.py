"""Idempotent file ingestion. Files are identified by name and content digest."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.scaling.joins import skew_join
from ratingflow.scaling.scratch import materialize
from ratingflow.sources.output_folder import Snapshot


@dataclass(frozen=True)
class NewFiles:
    """The ``lines`` of files not yet in the ledger, and the ledger ``entries`` to append when ingesting them."""

    lines: DataFrame
    entries: DataFrame

    @classmethod
    def among(
        cls, lines: DataFrame, snapshot: Snapshot, ledger_table: str
    ) -> "NewFiles":
        entries = compute_file_digests(lines)
        if not snapshot.has(ledger_table):
            return cls(lines, entries)
        entries = materialize(
            entries.join(
                snapshot.read(ledger_table), ["file_name", "digest"], "left_anti"
            )
        )
        return cls(
            skew_join(lines, entries.select("file_name"), "file_name", "left_semi"),
            entries,
        )


def compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute each file's ``digest`` from its header, line count and sums of line hashes.

    The sums are order-independent, so no task needs a whole file. They also don't depend on line IDs,
    which vary with the other files in the batch.
    """
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, raw_line) AS decimal(28)))" for seed in (1, 2)
    )
    digest = (
        f"sha2(concat_ws(',', count(*), {hash_sums}, min_by(raw_line, line_id)), 256)"
    )
    return lines.groupBy("file_name").agg(F.expr(f"{digest} AS digest"))


def with_unique_line_ids(
    lines: DataFrame, snapshot: Snapshot, tables: Sequence[str]
) -> DataFrame:
    """If any line ID already exists in the snapshot's ``tables``, offset all IDs past the existing maximum."""
    used_ids = [
        snapshot.read(name).select("line_id") for name in tables if snapshot.has(name)
    ]
    if not used_ids:
        return lines
    used_ids, (min_id, max_id) = (
        reduce(DataFrame.union, used_ids),
        lines.selectExpr("min(line_id)", "max(line_id)").first(),
    )
    if (
        used_ids.filter(F.col("line_id").between(min_id, max_id))
        .join(lines, "line_id", "left_semi")
        .isEmpty()
    ):
        return lines
    return lines.withColumn(
        "line_id",
        F.col("line_id") - min_id + used_ids.selectExpr("max(line_id) + 1").first()[0],
    )
