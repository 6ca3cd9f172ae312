"""Skew-safe top-k and running aggregates that avoid loading a whole group into one task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratingflow.scaling.scratch import materialize
from ratingflow.scaling.sizing import is_small, shuffle_partitions, create_small_df

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark limits each partition to ``k`` rows per group before the shuffle, but only up to a
    configured threshold. For larger ``k``, a salted first pass has the same effect.
    """

    def limit_per_group(input_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return input_df.withColumn("rank", rank).filter(f"rank <= {k}")

    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.hash(*df.columns), F.lit(shuffle_partitions(df)))
        df = limit_per_group(df.withColumn("_salt", salt), [*keys, "_salt"]).drop(
            "_salt", "rank"
        )
    return limit_per_group(df, keys)


def with_running_total(
    df: DataFrame, order: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of an integer column over the whole table.

    ``order`` must have no ties. Only one total per shuffle partition is collected to the driver.
    """
    partitioned = _assign_range_partitions(df, order)
    totals = sorted(partitioned.groupBy("_slice").sum(value_col).collect())
    offsets = accumulate((total for _, total in totals), initial=0)
    offsets_df = create_small_df(
        df.sparkSession,
        zip((row[0] for row in totals), offsets),
        "_slice int, _before bigint",
    )
    return (
        partitioned.join(F.broadcast(offsets_df), "_slice")
        .withColumn(
            output_col,
            F.col("_before")
            + F.sum(value_col).over(_cumulative_window(["_slice"], order)),
        )
        .drop("_slice", "_before")
    )


def running_aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str],
    how: Literal["sum", "min"] = "sum",
) -> DataFrame:
    """Replace ``columns`` with their cumulative sum or minimum within each group.

    The table is range-partitioned evenly, regardless of group boundaries. A group that spans partitions
    carries its aggregate over to the next one, so there is at most one carry-over row per partition.
    """
    agg_func = F.sum if how == "sum" else F.min
    if is_small(df):
        return df.withColumns(
            {
                name: agg_func(name).over(_cumulative_window(keys, order))
                for name in columns
            }
        )

    partitioned = _assign_range_partitions(df, [*keys, *order])
    prior_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(agg_func(name).alias(name) for name in columns))
        .withColumn(
            "_carried",
            F.struct(
                *(agg_func(name).over(prior_partitions).alias(name) for name in columns)
            ),
        )
        .withColumn("_n_earlier", F.count("*").over(prior_partitions))
        .filter("_n_earlier > 0")
        .select(*keys, "_slice", "_carried")
    )

    def merge_carryover(name: str) -> Column:
        current = agg_func(name).over(_cumulative_window([*keys, "_slice"], order))
        prior = F.col("_carried")[name]
        return (
            current + F.coalesce(prior, F.lit(0))
            if how == "sum"
            else F.least(current, prior)
        )

    return (
        partitioned.join(F.broadcast(carryover), [*keys, "_slice"], "left")
        .withColumns({name: merge_carryover(name) for name in columns})
        .select(*df.columns)
    )


def _assign_range_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Tag rows with their range partition ID. Materialized because recomputing may change the boundaries."""
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def _cumulative_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
