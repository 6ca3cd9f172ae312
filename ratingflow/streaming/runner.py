"""Run streaming jobs that write to an output folder with exactly-once semantics.

All changes from a micro-batch are committed atomically with its batch id. If Spark replays the
batch after a restart, the id shows whether it has already been committed.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingflow.scaling.scratch import materialize, scratch_scope
from ratingflow.scaling.sizing import create_small_df
from ratingflow.sources.data_folder import DataFolder
from ratingflow.sources.output_folder import Commit, OutputFolder

FEED_ID_COLUMNS = {"rating_events": "event_id", "score_requests": "request_id"}

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()

BatchHandler = Callable[[Commit, DataFrame], None]


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger options. With ``every_seconds`` a stream runs indefinitely; otherwise it stops after the available input."""

    files_per_batch: int | None = None
    every_seconds: int | None = None


AVAILABLE_NOW = TriggerSettings()


def read_deduplicated_stream(
    source: DataFolder, feed_name: str, trigger_settings: TriggerSettings
) -> DataFrame:
    """Read a feed as a stream, deduplicated by id.

    There is no watermark, so late rows are never dropped. The state holds one id per unique row, partitioned
    by id and stored on disk. All duplicates of a row pass through one task, which does not buffer them.
    """
    return source.feed(feed_name, trigger_settings.files_per_batch).dropDuplicates(
        [FEED_ID_COLUMNS[feed_name]]
    )


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that calls ``handle`` with each micro-batch and the commit to write its changes to."""

    stream: DataFrame
    folder: OutputFolder
    name: str
    handle: BatchHandler

    def start(self, trigger_settings: TriggerSettings) -> StreamingQuery:
        trigger = (
            {"processingTime": f"{trigger_settings.every_seconds} seconds"}
            if trigger_settings.every_seconds
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.foreachBatch(self._apply).trigger(**trigger)
        with _use_rocksdb_state_store(self.folder.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder.path}/_streams/{self.name}"
            ).start()

    def declare_tables(self) -> None:
        """Create the output tables by processing an empty batch if no batch has been committed yet."""
        if self.name not in self.folder.notes.get("batches", {}):
            self._commit(
                create_small_df(self.folder.spark, [], self.stream.schema), number=-1
            )

    def _apply(self, batch_df: DataFrame, number: int) -> None:
        with scratch_scope(self.folder.spark):
            # Materialize replayed batches too, since Spark only updates its state store when the batch is computed.
            materialized_df = materialize(batch_df, reader=self.folder.spark)
            if number > self.folder.notes.get("batches", {}).get(self.name, -1):
                self._commit(materialized_df, number)

    def _commit(self, batch_df: DataFrame, number: int) -> None:
        with self.folder.commit() as commit:
            self.handle(commit, batch_df)
            commit.notes.setdefault("batches", {})[self.name] = number


def run_streaming_jobs(trigger_settings: TriggerSettings, *jobs: StreamingJob) -> None:
    """Run the jobs concurrently until all terminate. If one fails, stop all of them and raise its error."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(trigger_settings))
            stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    for job in jobs:
        job.declare_tables()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless the session config overrides it."""
    with _query_start_lock:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
