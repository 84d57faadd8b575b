"""Base class for streaming materialized views."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from postflow.schemas import ENVELOPE_SCHEMA, OBSERVATION_SCHEMA, TABLE_SCHEMAS
from postflow.sources.tables import read_table, read_topic, table_path
from postflow.storage import BATCH_BYTES, Folder, run_folder
from postflow.streaming.deliveries import stage_by_fetch_time, stage_by_offset_range
from postflow.streaming.runner import StreamJob

FEED, TOPICS = "feed", "topics"
_SOURCE_TABLES = {FEED: "feed_posts", TOPICS: "topic_records"}


class LiveView(ABC):
    """A streaming materialized view. Its tables and checkpoint are stored in one folder."""

    inputs: tuple[str, ...] = (TOPICS,)
    output_mode = "append"
    batch_bytes: int | None = BATCH_BYTES

    # Input columns the view never reads, which can be dropped when staging a replay.
    unused: tuple[str, ...] = (
        "title",
        "score",
        "num_comments",
        "msg_key",
        "msg_timestamp_type",
    )

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformations from one stream per entry in ``inputs``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the view's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's contents as of the latest micro-batch."""

    def job(self, *streams: DataFrame) -> StreamJob:
        checkpoint = (self.folder / "checkpoint").path
        return StreamJob(self.plan(*streams), self.apply, checkpoint, self.output_mode)

    @classmethod
    def create(cls, spark: SparkSession) -> Self:
        """Create an empty view in a new folder on shared storage."""
        return cls(run_folder(spark, cls.__name__))

    def catch_up(self, data_dir: str) -> DataFrame:
        """Stream directly from the stored feed or topic log and return the result."""
        spark = self.folder.spark
        tables = [_SOURCE_TABLES[source] for source in self.inputs]
        streams = [
            Folder(spark, table_path(data_dir, name)).stream(
                TABLE_SCHEMAS[name], self.batch_bytes
            )
            for name in tables
        ]
        self.job(*streams).run()
        return self.read()

    def replay(
        self, data_dir: str, topic: str | None = None, runs: int = 2
    ) -> DataFrame:
        """Like :meth:`catch_up`, but stream a staged copy of a single input, with restarts.

        The input is split into ``runs`` chunks. The query stops after each chunk and restarts
        from its checkpoint.
        """
        spark = self.folder.spark
        if self.inputs == (FEED,):
            observations_df = read_table(spark, data_dir, "feed_posts").drop(
                *self.unused
            )
            queue = stage_by_fetch_time(observations_df, runs)
            schema = OBSERVATION_SCHEMA
        else:
            records_df = read_topic(spark, data_dir, topic).drop(*self.unused)
            queue = stage_by_offset_range(records_df, runs)
            schema = ENVELOPE_SCHEMA
        job = self.job(queue.inbox.stream(schema))
        while queue.release():
            job.run()
        return self.read()
