"""The consumer: read a topic, decode and timestamp each message, and store the posts.

With default settings it runs in a single pass without a shuffle and writes one document per
record, regardless of the payload.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from postflow.functions.clock import utc_day
from postflow.operators.codec import DECODE_ERRORS, decode, stamp
from postflow.operators.logs import get_offset_bounds
from postflow.schemas import ENVELOPE_SCHEMA, PARTITION, POSITION_COLUMNS, POST_SCHEMA
from postflow.settings import ConsumerSettings
from postflow.sinks.collections import FolderCollection, open_collection
from postflow.sources.topics import FolderTopics, open_topics
from postflow.storage import Folder, broadcast_if_small
from postflow.streaming.batches import BatchHandler, BatchLog, ProgressLog
from postflow.streaming.deliveries import ChunkQueue, assign_chunks
from postflow.streaming.runner import BatchFunction, StreamJob, get_idempotency_token

QUARANTINE_SCHEMA = StructType([*ENVELOPE_SCHEMA]).add("fault", "string")
ARCHIVE_SCHEMA = StructType([*ENVELOPE_SCHEMA]).add("day", "date")

_RAW_COLUMNS = (*ENVELOPE_SCHEMA.names, "payload_state")


class Consumer:
    """A topic consumer. A new instance with the same settings resumes from the checkpoint.

    ``positions`` are the starting offsets when there is no checkpoint yet. ``enrich`` adds columns
    to the decoded stream. ``finish`` transforms each batch before the collection write, where a
    join can detect and split hot keys. ``handlers`` receive every batch after that write, with the
    raw record columns included, and the batch is committed only when they have all returned.
    With handlers, a quarantine or an archive, an error therefore always fails the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: ConsumerSettings,
        positions: DataFrame | None = None,
        enrich: Callable[[DataFrame], DataFrame] | None = None,
        handlers: Sequence[BatchFunction] = (),
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.topics = open_topics(
            spark,
            settings.broker,
            batch_limit=settings.batch_limit,
            batch_bytes=settings.batch_bytes,
        )
        self.collection = open_collection(
            spark, settings.collection, settings.sink_options, settings.sink_timeout_ms
        )
        self.log = BatchLog(Folder(spark, settings.checkpoint) / "batch-log")
        self.progress = None
        if settings.progress_log:
            self.progress = ProgressLog(
                Folder(spark, settings.progress_log), settings.name
            )
        self._start = settings.start_time if positions is None else positions
        self._enrich, self._finish = enrich, finish
        self._sinks = [
            *([self._quarantine] if settings.quarantine else []),
            *([self._archive] if settings.archive else []),
            *handlers,
        ]
        self._on_error = settings.on_error or ("fail" if self._sinks else "skip")
        if self._sinks and self._on_error == "skip":
            raise ValueError(
                "a second sink needs on_error 'fail', or it would miss stored batches"
            )
        self._keeps_position = settings.keep_position or settings.exactly_once
        # The Kafka source limits batch size natively; a file-based backlog has to be chunked.
        self._backlog = None
        if settings.batch_limit and isinstance(self.topics, FolderTopics):
            if settings.follow:
                raise ValueError(
                    "only a Kafka topic can be followed with a batch_limit"
                )
            self._backlog = ChunkQueue(Folder(spark, settings.checkpoint) / "backlog")

    def run(self) -> None:
        """Consume until caught up or, with ``follow``, until stopped."""
        if self.settings.preview:
            self._documents(self.posts, 0).printSchema()
        if self._backlog:
            self._backlog.add(
                assign_chunks(self._not_yet_queued(), self.settings.batch_limit)
            )
            self._backlog.feed(self.job())
        else:
            self.job().run(self.settings.follow)

    def job(self, store: BatchFunction | None = None) -> StreamJob:
        """Build the streaming job, for callers that start it themselves or wrap ``store``."""
        settings = self.settings
        handler = BatchHandler(
            store or self.store,
            self.log,
            self._sinks,
            on_error=self._on_error,
            preview=settings.preview,
            progress=self.progress,
        )
        return StreamJob(
            self.posts, handler, settings.checkpoint, pace_seconds=settings.pace_seconds
        )

    @cached_property
    def posts(self) -> DataFrame:
        """The decoded, timestamped stream. It includes raw columns only if a sink needs them."""
        if self._backlog:
            records = self._backlog.inbox.stream(ENVELOPE_SCHEMA)
        else:
            records = self.topics.stream(self.settings.topic, self._start)
        extra = (
            StructType.fromDDL(self.settings.extra_fields)
            if self.settings.extra_fields
            else []
        )
        posts = stamp(
            decode(records, StructType([*POST_SCHEMA, *extra])),
            self.settings.stamp_column,
        )
        if self._enrich:
            posts = self._enrich(posts)
        return posts if self._sinks or self.progress else self._without_raw(posts)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch's posts to the collection."""
        if self.settings.quarantine:
            batch_df = batch_df.filter(~col("payload_state").isin(*DECODE_ERRORS))
        self.collection.append(
            self._documents(batch_df, batch_id), self._token(batch_df, batch_id)
        )

    def stored(self) -> DataFrame:
        """Read the collection using this consumer's output schema."""
        return self.collection.read(self._documents(self.posts, 0).schema)

    def quarantined(self) -> DataFrame:
        return self._quarantine_folder.read(QUARANTINE_SCHEMA)

    def archived(self) -> DataFrame:
        # Partition paths do not distinguish empty strings from null, and a topic is never null.
        return self._archive_folder.read(ARCHIVE_SCHEMA).fillna("", "topic")

    @property
    def _quarantine_folder(self) -> FolderCollection:
        return FolderCollection(Folder(self.spark, self.settings.quarantine))

    @property
    def _archive_folder(self) -> FolderCollection:
        folder = Folder(self.spark, self.settings.archive)
        return FolderCollection(folder, partition_by=("topic", "day"))

    def _quarantine(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(col("payload_state").isin(*DECODE_ERRORS))
        invalid_df = invalid_df.selectExpr(
            *ENVELOPE_SCHEMA.names, "payload_state AS fault"
        )
        self._quarantine_folder.append(invalid_df, self._token(batch_df, batch_id))

    def _archive(self, batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.select(
            *ENVELOPE_SCHEMA.names, utc_day("msg_timestamp").alias("day")
        )
        self._archive_folder.append(records, self._token(batch_df, batch_id))

    def _token(self, batch_df: DataFrame, batch_id: int) -> str | None:
        return (
            get_idempotency_token(batch_df, batch_id)
            if self.settings.exactly_once
            else None
        )

    def _without_raw(self, posts: DataFrame) -> DataFrame:
        retained_cols = (
            (*POSITION_COLUMNS, "msg_timestamp") if self._keeps_position else ()
        )
        return posts.drop(*(name for name in _RAW_COLUMNS if name not in retained_cols))

    def _documents(self, posts: DataFrame, batch_id: int) -> DataFrame:
        documents = self._without_raw(self._finish(posts) if self._finish else posts)
        if self._keeps_position:
            documents = documents.withColumn("batch_id", lit(batch_id).cast("long"))
        return documents

    def _not_yet_queued(self) -> DataFrame:
        records = self.topics.read(self.settings.topic, self._start)
        queued_df = self._backlog.folder.read(ENVELOPE_SCHEMA)
        if not queued_df.inputFiles():
            return records
        return (
            records.join(
                broadcast_if_small(get_offset_bounds(queued_df)),
                list(PARTITION),
                "left",
            )
            .filter("highest IS NULL OR msg_offset > highest")
            .select(*ENVELOPE_SCHEMA.names)
        )
