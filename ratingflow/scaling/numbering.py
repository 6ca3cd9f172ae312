"""Integer surrogate keys that replace IDs while rows are fanned out or shuffled repeatedly.

String IDs compress poorly and dominate the size of a rating or pair. A surrogate key takes about three bytes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.scaling.joins import sort_partitions_by_key, skew_join
from ratingflow.scaling.ranking import with_running_total
from ratingflow.scaling.scratch import materialize


@dataclass(frozen=True)
class Numbering:
    """A materialized ``table`` that maps each ``id`` to its surrogate key, ``number``."""

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str, frequent_last: bool = False) -> "Numbering":
        """Assign surrogate keys starting at 1, ordered by ID or, with ``frequent_last``, by row count and then ID."""
        order_by = ["count", "id"] if frequent_last else ["id"]
        ids = (
            df.groupBy(F.col(key).alias("id")).count().selectExpr(*order_by, "1 AS one")
        )
        return cls(
            materialize(
                with_running_total(ids, order_by, "one", "number").select(
                    "id", "number"
                )
            )
        )

    def continued(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows to append to ``table`` that assign the next surrogate keys to unmapped IDs."""
        max_number = self.table.agg(F.max("number")).first()[0] or 0
        new_ids = (
            df.select(F.col(key).alias("id"))
            .distinct()
            .join(self.table, "id", "left_anti")
        )
        return with_running_total(
            new_ids.withColumn("one", F.lit(1)), ["id"], "one", "place"
        ).selectExpr("id", f"place + {max_number} AS number")

    def encode(
        self, df: DataFrame, *columns: str, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Replace the IDs in ``columns`` with their surrogate keys. Rows with unmapped IDs are dropped."""
        return _map_ids(df, columns, self.table.select("id", "number"), keys_from)

    def decode(
        self, df: DataFrame, *columns: str, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Replace the surrogate keys in ``columns`` with their IDs. Without ``keys_from``, ``df`` is materialized first."""
        df = materialize(df) if keys_from is None else df
        return _map_ids(df, columns, self.table.select("number", "id"), keys_from)

    def decode_pairs(self, df: DataFrame, low: str, high: str) -> DataFrame:
        """Decode pairs and put the smaller ID first. All other columns must be symmetric in the pair."""
        return self.decode(df, low, high).withColumns(
            {low: F.least(low, high), high: F.greatest(low, high)}
        )


def _map_ids(
    df: DataFrame,
    columns: tuple[str, ...],
    mapping: DataFrame,
    keys_from: DataFrame | None,
) -> DataFrame:
    keys_from = df if keys_from is None else keys_from
    for column in columns:
        joined = skew_join(
            sort_partitions_by_key(df, mapping, column),
            mapping.toDF(column, "_translated"),
            column,
            "inner",
            keys_from,
        )
        df = joined.withColumn(column, F.col("_translated")).select(*df.columns)
    return df
