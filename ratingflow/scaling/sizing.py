"""Performance tuning based on a DataFrame's input size. None of it affects query results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_BYTES_PER_TASK = 256 << 10
WELL_SPLIT_BYTES_PER_CORE = 4 << 20
BYTES_PER_TURN_SETTING = "spark.ratingflow.bytesPerTurn"
BYTES_PER_TURN = 16 << 20
# Each batch rescans all rows, so the batch count must not grow with the input.
MAX_KEY_BATCHES = 4
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# The shuffle size of a rating with its features is at most this multiple of its size on disk.
SHUFFLED_PER_STORED_BYTE = 4
UNKNOWN_BYTES = (1 << 63) - 1

# Per session: the partition count requested by each active context, and the original setting to restore.
_partition_requests: dict[SparkSession, tuple[list[int], str | None]] = {}
_partition_requests_lock = Lock()


def shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_initial_partitions(frame: DataFrame) -> int:
    """Return the current partition count for joins and aggregations, before AQE coalesces small partitions."""
    return int(
        frame.sparkSession.conf.get(INITIAL_PARTITIONS, None)
        or shuffle_partitions(frame)
    )


@contextmanager
def sized_shuffles(*frames: DataFrame) -> Iterator[None]:
    """Scale the initial shuffle partition count to the input size of ``frames`` within the context.

    With a fixed count, the data per task would grow with the input. This keeps it near the advisory partition
    size, since AQE coalesces partitions in stages with less data. Contexts may overlap.
    """
    spark = frames[0].sparkSession
    target_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(ADVISORY_PARTITION_SIZE)
    )
    n_bytes = sum(size for size in map(input_bytes, frames) if size < UNKNOWN_BYTES)
    n_partitions = math.ceil(SHUFFLED_PER_STORED_BYTE * n_bytes / target_bytes)
    with _partition_requests_lock:
        requests, original_setting = _partition_requests.setdefault(
            spark, ([], spark.conf.get(INITIAL_PARTITIONS, None))
        )
        min_partitions = int(original_setting or shuffle_partitions(frames[0]))
        requests.append(n_partitions)
        spark.conf.set(INITIAL_PARTITIONS, max(min_partitions, *requests))
    try:
        yield
    finally:
        with _partition_requests_lock:
            requests.remove(n_partitions)
            if not requests:
                del _partition_requests[spark]
            if setting := (
                max(min_partitions, *requests) if requests else original_setting
            ):
                spark.conf.set(INITIAL_PARTITIONS, setting)
            else:
                spark.conf.unset(INITIAL_PARTITIONS)


def input_bytes(frame: DataFrame) -> int:
    """Return the size of the largest table that ``frame`` reads, or a very large value if Spark has no estimate."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def is_small(frame: DataFrame) -> bool:
    """Return whether every table that ``frame`` reads is within the session's broadcast threshold."""
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(frame) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition an input that is too small for the scan to split, to parallelize expensive per-row work."""
    n_bytes = input_bytes(frame)
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if n_bytes > cores * WELL_SPLIT_BYTES_PER_CORE:
        return frame
    return frame.repartition(
        max(1, min(cores, math.ceil(n_bytes / MIN_BYTES_PER_TASK)))
    )


def build_key_batch_filters(
    df: DataFrame, key: str, shared_df: DataFrame
) -> list[Column]:
    """Return filters that split a large ``df`` by key hash into batches for sequential processing.

    Every batch reshuffles ``shared_df``, so a batch must be several times larger than that table.
    """
    min_bytes = int(
        df.sparkSession.conf.get(BYTES_PER_TURN_SETTING, str(BYTES_PER_TURN))
    )
    n_batches = min(
        MAX_KEY_BATCHES,
        math.ceil(
            input_bytes(df) / max(min_bytes, MAX_KEY_BATCHES * input_bytes(shared_df))
        ),
    )
    return (
        [F.pmod(F.xxhash64(key), n_batches) == batch for batch in range(n_batches)]
        if n_batches > 1
        else [F.lit(True)]
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with size statistics available to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
