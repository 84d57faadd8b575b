"""Run ``foreachBatch`` streaming queries and ensure they are stopped on exit."""

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.storage import Folder, scratch_scope

BatchFunction = Callable[[DataFrame, int], None]

# Late data is never dropped, so state must be able to grow beyond the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On local or mounted paths, Spark's default checkpoint manager spawns several processes per file.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its batch handler and checkpoint location.

    A batch is committed when ``handle`` returns. If it raises, the query fails with that error,
    and the next run with the same checkpoint replays the batch. Intermediate results that
    ``handle`` materializes are deleted at the end of each batch.
    """

    rows: DataFrame
    handle: BatchFunction
    checkpoint: str
    output_mode: str = "append"
    pace_seconds: float = 0.0

    def run(self, follow: bool = False) -> None:
        """Process all currently available data or, with ``follow``, run until stopped."""
        with self.started(follow) as query:
            await_any_termination(query)

    @contextmanager
    def started(self, follow: bool = True) -> Iterator[StreamingQuery]:
        """Run the query in the background for the duration of a ``with`` block."""
        writer = self.rows.writeStream
        if follow:
            interval = f"{int(self.pace_seconds * 1000)} milliseconds"
            writer = writer.trigger(processingTime=interval).foreachBatch(
                self._handle_tidily
            )
        else:
            writer = writer.trigger(availableNow=True)
            writer = writer.foreachBatch(
                throttle_batches(self._handle_tidily, self.pace_seconds)
            )
        spark = self.rows.sparkSession
        fs_conf = (
            _CHECKPOINT_MANAGER_SETTINGS
            if Folder(spark, self.checkpoint).is_mounted()
            else {}
        )
        with _start_lock, _temporary_conf_defaults(
            spark, _ROCKSDB_STATE_SETTINGS | fs_conf
        ):
            query = writer.start(
                outputMode=self.output_mode, checkpointLocation=self.checkpoint
            )
        try:
            yield query
        finally:
            query.stop()

    def _handle_tidily(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.handle(batch_df, batch_id)


def await_any_termination(*queries: StreamingQuery) -> None:
    """Block until any query terminates, and raise its error if it failed.

    Polls in Python, because a signal cannot cleanly interrupt a blocking JVM call.
    """
    while all(query.isActive for query in queries):
        time.sleep(0.05)
    for query in queries:
        if not query.isActive:
            query.awaitTermination()


def throttle_batches(handler: BatchFunction, seconds: float) -> BatchFunction:
    """Start batches at least ``seconds`` apart, for triggers that have no interval."""
    next_start = 0.0

    def wait_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal next_start
        time.sleep(max(0.0, next_start - time.monotonic()))
        next_start = time.monotonic() + seconds
        handler(batch_df, batch_id)

    return wait_and_handle


def get_idempotency_token(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch token that is stable across replays and unique across checkpoints."""
    return f"{_running_query_id(batch_df.sparkSession) or 'direct'}-{batch_id:012d}"


def is_stopping(spark: SparkSession) -> bool:
    """Return whether a stop was requested for the query running the current batch."""
    query_id = _running_query_id(spark)
    return any(
        query.id == query_id and not query.isActive for query in spark.streams.active
    )


def _running_query_id(spark: SparkSession) -> str | None:
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys while a query starts and copies the config."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
