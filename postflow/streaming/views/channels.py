"""Per-channel streaming views: hourly counts and top posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from postflow.functions.clock import hour_start
from postflow.operators.codec import decode
from postflow.operators.picking import top_n_per_key
from postflow.operators.sliding import SlidingWindow
from postflow.schemas import POSITION_COLUMNS, POST_SCHEMA, select_fields
from postflow.sinks.ledger import EventLedger
from postflow.sinks.versioned import KeyedTable, VersionedTable
from postflow.storage import Folder, Saved, broadcast_if_small
from postflow.streaming.views.base import LiveView


class HourlyCounts(LiveView):
    """Message count, distinct post count and maximum score per channel and hour of send time.

    Each micro-batch is pre-aggregated to one row per post and hour. The affected hours are then
    recomputed, which keeps the distinct count exact without collecting a set of ids on one node.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._ledger = EventLedger(
            folder / "ledger",
            "subreddit string, at long, id string, messages long, score int",
        )
        self.table = KeyedTable(
            folder / "hours",
            "subreddit string, window_start timestamp, messages long, posts long, max_score int",
            keys=["subreddit", "window_start"],
        )

    def plan(self, records_df: DataFrame) -> DataFrame:
        fields = ("subreddit", "id", "score")
        posts_df = decode(records_df, select_fields(POST_SCHEMA, *fields)).filter(
            "subreddit IS NOT NULL"
        )
        return posts_df.select(
            *fields, unix_micros(hour_start("msg_timestamp")).alias("at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        per_post_df = batch_df.groupBy("subreddit", "at", "id").agg(
            expr("count(*) AS messages"), expr("max(score) AS score")
        )
        # Event times are truncated to the hour, so a zero-width window covers the whole hour.
        counts_df = (
            self._ledger.with_neighbours(
                batch_id, per_post_df, SlidingWindow("subreddit")
            )
            .groupBy("subreddit", timestamp_micros("at").alias("window_start"))
            .agg(
                expr("sum(messages) AS messages"),
                expr("count(DISTINCT id) AS posts"),
                expr("max(score) AS max_score"),
            )
        )
        self.table.upsert(batch_id, counts_df)

    def read(self) -> DataFrame:
        return self.table.read()


def stream_hourly_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the message count, post count and maximum score per channel and hour."""
    return HourlyCounts.create(spark).replay(data_dir)


class TopPosts(LiveView):
    """The top five posts per channel by current score, which can increase or decrease.

    The stored ranking holds extra rows and, if truncated, ends in a cutoff marker that no omitted
    post outranks. It is updated incrementally from the previous ranking and the changed posts. A
    channel's other posts are rescanned only when fewer than five remain above the marker.
    """

    PLACES = 5
    DEPTH = 50
    _ENTRY = "subreddit string, id string, title string, score int, as_of timestamp"
    _RECENCY = ("as_of", *POSITION_COLUMNS)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        position_schema = "topic string, msg_partition int, msg_offset long"
        self._posts = KeyedTable(
            folder / "posts", f"{self._ENTRY}, {position_schema}", keys=["id"]
        )
        self.table = VersionedTable(
            folder / "list", f"{self._ENTRY}, marker boolean, place int"
        )

    def plan(self, records_df: DataFrame) -> DataFrame:
        fields = ("id", "subreddit", "title", "score")
        posts_df = decode(records_df, select_fields(POST_SCHEMA, *fields)).dropna(
            subset=["id", "subreddit", "score"]
        )
        return posts_df.selectExpr(*fields, "msg_timestamp AS as_of", *POSITION_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = self._posts.superseding(batch_df, self._RECENCY)
        self._posts.upsert(batch_id, updates_df)
        changed_df = self._entries(self._posts.changes(batch_id))
        previous_df = self.table.read(before=batch_id).drop("place")
        needs_refill = expr(f"marker AND place <= {self.PLACES}")
        rankings = Saved(
            self._ranked(
                previous_df.join(changed_df, ["id", "marker"], "left_anti").unionByName(
                    changed_df
                )
            ),
            short=count_if(needs_refill),
        )
        top_df = rankings.rows
        if rankings.measures["short"]:
            refill_keys_df = broadcast_if_small(
                top_df.filter(needs_refill).select("subreddit")
            )
            refill_df = self._entries(self._posts.read()).join(
                refill_keys_df, "subreddit", "left_semi"
            )
            top_df = top_df.join(refill_keys_df, "subreddit", "left_anti").unionByName(
                self._ranked(refill_df)
            )
        self.table.replace(batch_id, top_df)

    def read(self) -> DataFrame:
        top_df = self.table.read().filter(col("place") <= self.PLACES)
        return top_df.select("subreddit", "place", "id", "title", "score", "as_of")

    def _entries(self, posts_df: DataFrame) -> DataFrame:
        return posts_df.drop(*POSITION_COLUMNS).withColumn("marker", lit(False))

    def _ranked(self, entries_df: DataFrame) -> DataFrame:
        """Rank entries per channel up to the first marker. Row ``DEPTH + 1`` becomes a marker."""
        order = [desc("score"), "id", desc("marker")]
        cutoff_rank = expr("min(if(marker, place, NULL))").over(
            Window.partitionBy("subreddit")
        )
        return (
            top_n_per_key(entries_df, ["subreddit"], order, self.DEPTH + 1)
            .withColumn("marker", expr(f"marker OR place > {self.DEPTH}"))
            .withColumn("last_place", cutoff_rank)
            .filter("last_place IS NULL OR place <= last_place")
            .drop("last_place")
        )


def stream_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five posts per channel as score updates arrive."""
    return TopPosts.create(spark).replay(data_dir)
