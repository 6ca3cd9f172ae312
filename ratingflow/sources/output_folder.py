"""Versioned Parquet output tables, committed atomically through a manifest file.

Every write goes to a new directory ``TABLE/_parts/part=...``, which Spark treats as hidden, so a direct read
of ``TABLE`` fails rather than mixing versions. A numbered JSON manifest in ``_commits`` then lists the parts
of each table. Readers use the latest manifest, so uncommitted writes from an interrupted job are never
visible. Files are never overwritten or deleted. Each output folder supports only one writer at a time.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.filesystem import Location
from ratingflow.scaling.joins import exclude_changed_keys
from ratingflow.scaling.scratch import dropping_shuffles, new_scratch_path
from ratingflow.scaling.sizing import shuffle_partitions, create_small_df
from ratingflow.scaling.threads import map_concurrently

log = logging.getLogger(__name__)

DELETED = "_deleted"
MAX_PARTS = 24
_BUCKET = "_bucket"


@dataclass(frozen=True)
class _Table:
    """Table metadata, with parts ordered oldest first. With a ``key``, later parts override rows with the same key."""

    schema: dict
    parts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    bucket_by: list[str] = field(default_factory=list)
    n_buckets: int = 0
    arrives_dealt: bool = False

    def bucket(self) -> Column:
        hash_fn = F.hash if self.arrives_dealt else F.xxhash64
        return F.pmod(hash_fn(*self.bucket_by), F.lit(self.n_buckets))


class Snapshot:
    """The tables of an output folder at one version, with job metadata in ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: int,
        tables: dict[str, _Table],
        notes: dict,
    ):
        self.spark = spark
        self.path = path
        self.version = version
        self.notes: dict[str, Any] = notes
        self._tables = tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, around: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows. If it is bucketed, prune to the buckets that the rows of ``around`` hash to."""
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.path} has no table {name!r}; it has {self.names()}"
            )
        table, bucket_filter = self._tables[name], F.lit(True)
        if around is not None and table.bucket_by and table.parts:
            bucket_filter = F.col(_BUCKET).isin(
                [row[0] for row in around.select(table.bucket()).distinct().collect()]
            )
        if table.key and len(table.parts) > 1:
            base_df, changes_df = (
                self._combined(name, parts, bucket_filter)
                for parts in (table.parts[:1], table.parts[1:])
            )
            df = exclude_changed_keys(base_df, changes_df, table.key).unionByName(
                changes_df
            )
        else:
            df = self._scan(name, table.parts).filter(bucket_filter)
        return (df.filter(f"{DELETED} IS NOT true") if table.key else df).select(
            *self._schema(name).names
        )

    def superseded_paths(self) -> list[str]:
        """List unreferenced part directories from earlier runs, which can be deleted once no reader needs them."""
        return [
            f"{self.path}/{name}/_parts/{part_dir}"
            for name, table in self._tables.items()
            for part_dir in Location(
                self.spark, f"{self.path}/{name}/_parts/part=*"
            ).matching_names()
            if (part := part_dir.removeprefix("part=")) not in table.parts
            and int(part.split("-")[0]) <= self.version
        ]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name].schema)

    def _scan(self, name: str, parts: Sequence[str]) -> DataFrame:
        schema = (
            self._schema(name)
            .add(DELETED, "boolean")
            .add("part", "string")
            .add(_BUCKET, "long")
        )
        if not parts:
            return create_small_df(self.spark, [], schema)
        base_path = f"{self.path}/{name}/_parts"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/part={part}" for part in parts))

    def _combined(
        self, name: str, parts: Sequence[str], predicate: Column | str = "true"
    ) -> DataFrame:
        """Read several parts together. For a keyed table, keep only the latest row or tombstone per key."""
        df = self._scan(name, parts).filter(predicate)
        key = self._tables[name].key
        if not key or len(parts) == 1:
            return df
        return (
            df.groupBy(*key)
            .agg(F.max_by(F.struct(*df.columns), "part").alias("row"))
            .select("row.*")
        )


class Commit(Snapshot):
    """Staged changes to an output folder that are published atomically. ``read`` includes the staged changes."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark,
            base.path,
            base.version + 1,
            dict(base._tables),
            deepcopy(base.notes),
        )
        self._writes = count()

    def create(
        self, name: str, schema: StructType, bucket_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist.

        With ``bucket_by``, the table is hash-bucketed on these columns, using the current number of shuffle
        partitions as the bucket count. Small updates then only need to read the affected buckets.
        """
        n_buckets = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) if bucket_by else 0
        )
        self._tables.setdefault(
            name,
            _Table(schema.jsonValue(), bucket_by=list(bucket_by), n_buckets=n_buckets),
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        bucket_by: Sequence[str] = (),
        arrives_dealt: bool = False,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows.

        Set ``arrives_dealt`` if this and later inputs are already repartitioned by ``bucket_by`` into a multiple of
        the shuffle partition count, to skip the shuffle on write. Setting it incorrectly only produces more files.
        """
        self._tables.pop(name, None)
        self.create(name, df.schema, bucket_by)
        self._tables[name] = replace(self._tables[name], arrives_dealt=arrives_dealt)
        self._tables[name] = replace(self._tables[name], parts=[self._write(name, df)])
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> None:
        """Replace several tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._add_part(name, df, [], partition_by)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert or replace one row per ``key``, or delete it if its ``DELETED`` column is true.

        Only the changed rows are written and returned. They are merged with the table on read.
        """
        return self._add_part(name, df, list(key), ())

    def count_set_aside(self, name: str) -> None:
        """Log a quarantine table's row counts by ``reason`` and record them in ``notes``."""
        counts = dict(self.read(name).groupBy("reason").count().collect())
        self.notes.setdefault("set_aside", {})[name] = counts
        log.info("Set aside in %s/%s: %s", self.path, name, counts or "nothing")

    def new_part(self) -> str:
        """Generate a part name that sorts after all earlier ones and does not collide with failed attempts."""
        return f"{self.version:010d}-{next(self._writes):04d}-{uuid4().hex[:12]}"

    def _add_part(
        self, name: str, df: DataFrame, key: list[str], partition_by: Sequence[str]
    ) -> DataFrame:
        self.create(name, df.drop(DELETED).schema)
        table = self._tables[name]
        part = self._write(name, df, partition_by)
        self._tables[name] = replace(table, parts=[*table.parts, part], key=key)
        if len(table.parts) >= MAX_PARTS:
            self._merge_newest_parts(name, partition_by)
        return self._scan(name, [part]).select(*df.columns)

    def _merge_newest_parts(self, name: str, partition_by: Sequence[str]) -> None:
        """Compact the newest parts, selecting them by size so that small batches don't rewrite a large table."""
        table = self._tables[name]
        sizes = [
            Location(self.spark, f"{self.path}/{name}/_parts/part={part}").size()
            for part in table.parts
        ]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_part = self._write(
            name, self._combined(name, table.parts[start_index:]), partition_by
        )
        self._tables[name] = replace(
            table, parts=[*table.parts[:start_index], compacted_part]
        )

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        table, part = self._tables[name], self.new_part()
        if table.bucket_by:
            df = df.withColumn(_BUCKET, table.bucket())
            if not table.arrives_dealt or shuffle_partitions(df) % table.n_buckets:
                df = df.hint("rebalance", _BUCKET)
            partition_by = [*partition_by, _BUCKET]
        with dropping_shuffles(df.sparkSession):
            df.write.partitionBy(*partition_by).parquet(
                f"{self.path}/{name}/_parts/part={part}"
            )
        return part


class OutputFolder(Snapshot):
    """The latest snapshot of an output folder. Uses a scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = str(path or new_scratch_path(spark)).rstrip("/")
        manifest_path = Location(spark, f"{path}/_commits/*.json").last_match()
        manifest = (
            json.loads(Location(spark, manifest_path).read_text())
            if manifest_path
            else {}
        )
        tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        super().__init__(
            spark, path, manifest.get("version", 0), tables, manifest.get("notes", {})
        )

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit the block's changes atomically on exit. Nothing is committed if the block raises."""
        commit = Commit(self)
        yield commit
        tables = {name: asdict(table) for name, table in commit._tables.items()}
        manifest = {"version": commit.version, "tables": tables, "notes": commit.notes}
        Location(
            self.spark, f"{self.path}/_commits/{commit.version:010d}.json"
        ).create_text(json.dumps(manifest))
        self.version, self._tables, self.notes = (
            commit.version,
            commit._tables,
            commit.notes,
        )


def publish(
    df: DataFrame, output_dir: str | None, name: str, set_aside: DataFrame | None = None
) -> DataFrame:
    """Replace a table and return the written rows. If given, ``set_aside`` replaces the ``unusable_rows`` table."""
    quarantine_tables = {} if set_aside is None else {"unusable_rows": set_aside}
    with OutputFolder(df.sparkSession, output_dir).commit() as commit:
        commit.replace_all(**{name: df}, **quarantine_tables)
        for quarantine_name in quarantine_tables:
            commit.count_set_aside(quarantine_name)
    return commit.read(name)
