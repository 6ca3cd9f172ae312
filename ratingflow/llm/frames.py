"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ratingflow.llm.batches import lengths_to_offsets, slice_by_budget
from ratingflow.scaling.scratch import materialize

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
STEP_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256

_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory with shuffle file cleanup enabled.

    Shuffle files would otherwise remain until garbage collection and grow to several times the corpus size.
    """
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _LOW_DISK_CONF}
    try:
        for key, value in _LOW_DISK_CONF.items():
            conf.set(key, value)
        return materialize(df)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def slice_text_batch(
    texts: pa.Array, target_bytes: int = STEP_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of about ``target_bytes`` each. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slice_by_budget(lengths_to_offsets(sizes + ROW_BYTES), target_bytes)


def sliced_udf(
    func: Callable[..., pa.Array], result_type: str, target_bytes: int = STEP_BYTES
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on size-bounded row slices. Its first argument must be the text column."""

    def process_batches(
        batches: Iterator[pa.Array | tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_text_batch(columns[0], target_bytes):
                yield func(*(column[row_slice] for column in columns))

    return batch_udf(process_batches, result_type)


def batch_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], result_type: str
) -> Callable[..., Column]:
    """Create an iterator Arrow UDF, marked nondeterministic so that filter pushdown never duplicates it."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    return F.arrow_udf(apply, DataType.fromDDL(result_type)).asNondeterministic()


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``order_col`` for each ID.

    The duplicate check reads only the ID column, so full rows aren't shuffled if the IDs are already unique.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").count() == 0:
        return df
    rank_col = temp_column_name()
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(id_col).orderBy(F.desc(order_col))),
    )
    return ranked_df.filter(F.col(rank_col) == 1).drop(rank_col)


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` belongs to ``fold`` in a deterministic hash split. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
