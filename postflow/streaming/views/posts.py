"""Per-post streaming views: the latest document and the publish status of each observation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from postflow.functions.clock import MICROS_PER_SECOND, MINUTE
from postflow.operators.codec import decode
from postflow.operators.posts import get_latest_posts
from postflow.operators.sliding import SlidingWindow
from postflow.schemas import ENVELOPE_SCHEMA, POST_SCHEMA, POST_FIELDS, select_fields
from postflow.settings import TOPIC
from postflow.sinks.ledger import EventLedger
from postflow.sinks.versioned import KeyedTable
from postflow.sources.tables import read_table
from postflow.storage import Folder
from postflow.streaming.views.base import FEED, TOPICS, LiveView


class CurrentPosts(LiveView):
    """The latest document per post id by send time, regardless of arrival order.

    ``origin`` indicates whether a document was ``kept`` from the seed data, ``replaced`` a seed
    document, or was newly ``inserted``.
    """

    _RECENCY = ("msg_timestamp", "msg_partition", "msg_offset")

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = StructType(
            [*POST_SCHEMA, *select_fields(ENVELOPE_SCHEMA, *self._RECENCY)]
        ).add("origin", "string")
        self.table = KeyedTable(folder / "posts", schema, keys=["id"])

    def seed(self, documents_df: DataFrame) -> None:
        """Seed the table with the latest document per post. Call before the first micro-batch."""
        posts_df = get_latest_posts(documents_df, *POST_FIELDS[1:], in_ranges=True)
        self.table.upsert(
            0, posts_df.withColumn("origin", lit("kept")).to(self.table.schema)
        )

    def plan(self, records_df: DataFrame) -> DataFrame:
        return (
            decode(records_df)
            .filter("id IS NOT NULL")
            .select(*POST_FIELDS, *self._RECENCY)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = self.table.superseding(batch_df, self._RECENCY, "origin")
        origin_expr = "if(stored.origin IN ('kept', 'replaced'), 'replaced', 'inserted') AS origin"
        self.table.upsert(batch_id + 1, updates_df.selectExpr("*", origin_expr))

    def read(self) -> DataFrame:
        return self.table.read_whole().select(*POST_FIELDS, "origin")


def consume_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a topic into the existing collection, keeping the latest document per post."""
    view = CurrentPosts.create(spark)
    view.seed(read_table(spark, data_dir, "stored_posts"))
    return view.replay(data_dir, TOPIC)


class PublishedObservations(LiveView):
    """For each observation, the number of messages sent for its post within the next minute.

    Observations and messages are unioned and counted over a sliding window per post. Unlike a
    stream-stream join, this never materializes pairs and needs no watermark to emit unmatched rows.
    """

    inputs = (FEED, TOPICS)
    WINDOW = SlidingWindow("id", after=MINUTE * MICROS_PER_SECOND)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._ledger = EventLedger(
            folder / "ledger", "id string, at long, sent boolean"
        )
        self.table = KeyedTable(
            folder / "sightings",
            "id string, fetched_at timestamp, matches long, first_sent timestamp",
            keys=["id", "fetched_at"],
        )

    def plan(self, observations_df: DataFrame, records_df: DataFrame) -> DataFrame:
        messages_df = decode(records_df, select_fields(POST_SCHEMA, "id")).filter(
            "id IS NOT NULL"
        )
        fetched_df = observations_df.selectExpr(
            "id", "unix_micros(fetched_at) AS at", "false AS sent"
        )
        sent_df = messages_df.selectExpr(
            "id", "unix_micros(msg_timestamp) AS at", "true AS sent"
        )
        return fetched_df.unionByName(sent_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        per_timestamp_df = (
            self._ledger.with_neighbours(batch_id, batch_df, self.WINDOW)
            .groupBy(*self.WINDOW.cell, "at")
            .agg(expr("count_if(sent) AS weight"), expr("bool_or(NOT sent) AS seen"))
        )
        observations_df = self.WINDOW.totals(per_timestamp_df).filter("seen")
        self.table.upsert(
            batch_id,
            observations_df.selectExpr(
                "id",
                "timestamp_micros(at) AS fetched_at",
                "total AS matches",
                "timestamp_micros(earliest) AS first_sent",
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()


def stream_match_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the topics to find observations not published within a minute."""
    return PublishedObservations.create(spark).catch_up(data_dir)
