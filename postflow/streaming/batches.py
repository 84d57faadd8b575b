"""Micro-batch handling: collect record counts, write to sinks and log the outcome."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, current_timestamp, expr, lit

from postflow.schemas import PARTITION, POST_FIELDS, TABLE_SCHEMAS
from postflow.sinks.collections import FolderCollection
from postflow.sinks.console import print_preview
from postflow.storage import Folder, unique_name
from postflow.streaming.runner import BatchFunction, is_stopping

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchAttempt:
    """The outcome of one attempt to process a batch.

    The status is ``written``, ``skipped`` (empty batch), ``failed`` (will not be retried) or
    ``aborted`` (stopped the query and will be replayed).
    """

    batch_id: int
    status: str
    record_count: int = 0
    all_null_count: int = 0
    error: str | None = None


class BatchLog:
    """Logs batch attempts and persists them as JSON files."""

    SCHEMA = "batch_id long, status string, record_count long, all_null_count long, error string"

    def __init__(self, folder: Folder):
        self.folder = folder

    def record(self, attempt: BatchAttempt) -> None:
        summary = (
            f"batch {attempt.batch_id} {attempt.status}: {attempt.record_count} records"
        )
        if attempt.error:
            logger.error("%s: %s", summary, attempt.error)
        else:
            logger.info(summary)
        filename = f"{attempt.batch_id:012d}-{unique_name()}.json"
        self.folder.write_text(filename, json.dumps(asdict(attempt)))

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.SCHEMA).json(
            self.folder.create().path
        )


class ProgressLog:
    """Records the per-partition offset ranges and the outcome of each batch attempt.

    It uses the ``consumer_batches`` schema, so lag reports can read it and skipped batches can be
    backfilled from it. Multiple consumers may share one log.
    """

    SCHEMA = TABLE_SCHEMAS["consumer_batches"]

    def __init__(self, folder: Folder, consumer: str):
        self._entries = FolderCollection(folder)
        self._consumer = consumer

    def record(self, batch_df: DataFrame, attempt: BatchAttempt) -> None:
        offset_ranges = batch_df.groupBy(*PARTITION).agg(
            expr("min(msg_offset) AS from_offset"),
            expr("max(msg_offset) + 1 AS until_offset"),
            lit(attempt.batch_id).alias("batch_id"),
            lit(self._consumer).alias("consumer"),
            lit(attempt.status).alias("outcome"),
            current_timestamp().alias("batch_time"),
        )
        self._entries.append(offset_ranges.to(self.SCHEMA))

    def read(self) -> DataFrame:
        return self._entries.read(self.SCHEMA).filter(col("consumer") == self._consumer)


def _count_metrics() -> list[Column]:
    all_null = " AND ".join(f"{name} IS NULL" for name in POST_FIELDS)
    return [
        expr("count(*) AS record_count"),
        expr(f"count_if({all_null}) AS all_null_count"),
    ]


@dataclass(frozen=True)
class BatchHandler:
    """Passes each non-empty batch to ``store`` and then to the additional ``sinks``.

    ``store`` must consume the entire batch, as any write does. Counts are observed during that
    write, so a single sink scans the source once without caching. With additional readers the
    batch is cached, so the source is still scanned once.
    """

    store: BatchFunction
    log: BatchLog
    sinks: Sequence[BatchFunction] = ()
    on_error: str = "fail"
    preview: bool = False
    progress: ProgressLog | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            self.log.record(BatchAttempt(batch_id, "skipped"))
        elif self.sinks or self.preview or self.progress:
            try:
                self._write(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()
        else:
            self._write(batch_df, batch_id)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.preview:
            print_preview(batch_df, f"batch {batch_id}", batch_df.count())
        observation = Observation()
        try:
            self.store(batch_df.observe(observation, *_count_metrics()), batch_id)
            for sink in self.sinks:
                sink(batch_df, batch_id)
        except Exception as exc:
            # Stopping the query cancels the write. Skipping the batch then would lose data.
            if is_stopping(self.log.folder.spark):
                raise
            # A source error also fails this aggregation, so it is never skipped.
            counts = batch_df.agg(*_count_metrics()).first().asDict()
            status = "failed" if self.on_error == "skip" else "aborted"
            self._record(
                batch_df,
                BatchAttempt(batch_id, status, error=_format_error(exc), **counts),
            )
            if self.on_error == "fail":
                raise
        else:
            self._record(batch_df, BatchAttempt(batch_id, "written", **observation.get))

    def _record(self, batch_df: DataFrame, attempt: BatchAttempt) -> None:
        self.log.record(attempt)
        if self.progress:
            self.progress.record(batch_df, attempt)


def _format_error(error: Exception) -> str:
    """Return the error's type and message, without the Java stack trace."""
    message = str(error).split("\n\tat ")[0]
    return f"{type(error).__name__}: {' '.join(message.split())}"
