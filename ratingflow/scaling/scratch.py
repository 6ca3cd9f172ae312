"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates the lineage and survives executor loss. Unlike a cache, it also gives
Spark accurate size statistics for planning downstream joins.
"""

import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ratingflow.filesystem import TemporaryFolder
from ratingflow.session import is_local

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Write options for tables that are only scanned, never used for lookups, so file size can safely understate data size.
COMPACT_WRITE_OPTIONS = {"parquet.enable.dictionary": "true", "compression": "zstd"}

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = WeakKeyDictionary()
# Per session: the number of active writes and the original setting to restore.
_writes: dict[SparkSession, tuple[int, str]] = {}
_write_count_lock = Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session may leave it unset.

    MLlib cuts its own lineage in the context's checkpoint folder, so that is set as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = TemporaryFolder(spark, f"file://{tempfile.gettempdir()}").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is valid until the application or the enclosing ``scratch_scope`` ends."""
    return f"{_get_scratch_folder(spark).path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the context and delete it on exit."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the context finishes. Contexts may overlap.

    Otherwise the files remain until garbage collection, and shuffle data from every step accumulates on disk.
    """
    with _write_count_lock:
        n_active, original_setting = _writes.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP),
        )
        _writes[spark] = n_active + 1, original_setting
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _write_count_lock:
            n_active, original_setting = _writes.pop(spark)
            if n_active > 1:
                _writes[spark] = n_active - 1, original_setting
            else:
                spark.conf.set(SHUFFLE_CLEANUP, original_setting)


def materialize(
    df: DataFrame,
    reader: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back with ``reader``, which defaults to its own session."""
    if reader is None and df in _tables:
        return df
    return materialize_parts(reader or df.sparkSession, [df], options)


def materialize_parts(
    spark: SparkSession,
    parts: Iterable[DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write one or more DataFrames to a single table, cleaning up shuffle files after each write."""
    folder = _get_scratch_folder(spark)
    name = uuid4().hex
    for part in parts:
        # Spark chooses broadcast joins by file size, and dictionary encoding would make the table look far smaller.
        writer = part.write.option("parquet.enable.dictionary", "false").options(
            **(options or {})
        )
        with dropping_shuffles(part.sparkSession):
            writer.parquet(f"{folder.path}/{name}", mode="append")
    table = spark.read.schema(part.schema).parquet(f"{folder.path}/{name}")
    _tables[table] = folder, name
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _tables:
            folder, name = _tables.pop(table)
            folder.remove_child(name)


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    if scoped := _scoped_folder.get():
        return scoped
    key = (spark.sparkContext.applicationId, get_checkpoint_root(spark))
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, key[1])
    return _application_folders[key]
