"""Per-author live views: sessionization and post flood detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from postflow.functions.clock import MICROS_PER_SECOND, MINUTE
from postflow.operators.codec import flatten
from postflow.operators.joins import balanced_join
from postflow.operators.sliding import SlidingWindow
from postflow.sinks.ledger import EventLedger, day_ranges, overlaps_days
from postflow.sinks.versioned import KeyedTable
from postflow.storage import Folder, Saved
from postflow.streaming.views.base import FEED, LiveView


def _select_authored_posts(feed_df: DataFrame, *columns: str) -> DataFrame:
    posts = flatten(feed_df).filter("author IS NOT NULL")
    return posts.selectExpr("author", "id", "unix_micros(created_at) AS at", *columns)


class AuthorSessions(LiveView):
    """Groups each author's posts into sessions, split on inactivity gaps of over 30 minutes.

    Posts are pre-aggregated to one span per author and 30-minute bucket, so even the most active
    author sends at most 48 rows a day to the task that merges spans into sessions. A late post
    can bridge two stored sessions, which are then merged into one.
    """

    inputs = (FEED,)
    GAP = 30 * MINUTE * MICROS_PER_SECOND

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._ledger = EventLedger(
            folder / "ledger", "author string, id string, at long, subreddit string"
        )
        # Both bounds are key columns, so time filters are pushed down to every file of the table.
        self.table = KeyedTable(
            folder / "sessions",
            "end long, start long, author string, posts long, channel_count long",
            keys=["end", "start", "author"],
        )

    def plan(self, feed_df: DataFrame) -> DataFrame:
        return _select_authored_posts(feed_df, "subreddit")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_posts = self._ledger.append(batch_id, batch_df)
        sessionized_spans = self._join_spans(self._spans(new_posts, batch_id))
        spans = Saved(sessionized_spans, days=day_ranges("opened", "closed"))
        superseded_sessions = spans.rows.filter(
            "stored AND (start != opened OR end != closed)"
        )
        # No two sessions of the same author have posts in the same 30-minute bucket.
        session_buckets = (
            spans.rows.select("author", "opened", "closed")
            .distinct()
            .selectExpr(
                "author",
                "opened AS start",
                f"explode(sequence({self._slot('opened')}, {self._slot('closed')})) AS slot",
            )
        )
        sessions = (
            new_posts.unionByName(self._ledger.before(batch_id, spans.measures["days"]))
            .selectExpr("*", f"{self._slot('at')} AS slot")
            .transform(balanced_join, session_buckets, ["author", "slot"])
            .groupBy("author", "start")
            .agg(
                expr("max(at) AS end"),
                expr("count(DISTINCT id) AS posts"),
                expr("count(DISTINCT subreddit) AS channel_count"),
            )
        )
        self.table.exchange(batch_id, sessions, superseded_sessions)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "author",
            "timestamp_micros(start) AS session_start",
            "timestamp_micros(end) AS session_end",
            "posts",
            "channel_count",
        )

    def _slot(self, time_col: str) -> str:
        return f"({time_col} - pmod({time_col}, {self.GAP})) div {self.GAP}"

    def _spans(self, new_posts: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's spans and its authors' stored sessions on the affected days."""
        new_spans = Saved(
            new_posts.groupBy("author", expr(self._slot("at")))
            .agg(expr("min(at) AS start"), expr("max(at) AS end"))
            .selectExpr("author", "start", "end", "false AS stored"),
            days=day_ranges(f"start - {self.GAP}", f"end + {self.GAP}"),
        )
        stored_sessions = (
            self.table.read(before=batch_id)
            .filter(overlaps_days("start", "end", new_spans.measures["days"]))
            .join(new_spans.for_join(), "author", "semi")
            .selectExpr("author", "start", "end", "true AS stored")
        )
        return new_spans.rows.unionByName(stored_sessions)

    def _join_spans(self, spans: DataFrame) -> DataFrame:
        """Add session bounds to each span, keeping only the sessions affected by the batch."""
        author_window = Window.partitionBy("author").orderBy("start", "stored")
        prev_max_end = F.max("end").over(
            author_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = expr(f"if(start - reached <= {self.GAP}, NULL, start)")
        session = Window.partitionBy("author", "opened")
        return (
            spans.withColumn("reached", prev_max_end)
            .withColumn("opened", F.max(session_start).over(author_window))
            .withColumns(
                {
                    "closed": F.max("end").over(session),
                    "untouched": F.min("stored").over(session),
                }
            )
            .filter("NOT untouched")
            .select("author", "start", "end", "stored", "opened", "closed")
        )


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts from the streaming feed."""
    return AuthorSessions.create(spark).replay(data_dir)


class FloodAlerts(LiveView):
    """Flags each post whose author has at least five posts in the trailing ten-minute window.

    Late posts can only increase counts, so alerts are upserted and never retracted.
    """

    inputs = (FEED,)
    THRESHOLD = 5
    WINDOW = SlidingWindow("author", before=10 * MINUTE * MICROS_PER_SECOND - 1)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._ledger = EventLedger(
            folder / "ledger", "author string, id string, at long"
        )
        self.table = KeyedTable(
            folder / "alerts",
            "author string, id string, created_at timestamp, recent_posts long,"
            " burst_start timestamp",
            keys=["author", "id", "created_at"],
        )

    def plan(self, feed_df: DataFrame) -> DataFrame:
        return _select_authored_posts(feed_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        posts = self._ledger.with_neighbours(batch_id, batch_df, self.WINDOW)
        join_keys = [*self.WINDOW.cell, "at"]
        post_counts = posts.groupBy(*join_keys).agg(
            expr("count(DISTINCT id) AS weight")
        )
        floods = self.WINDOW.totals(post_counts).filter(col("total") >= self.THRESHOLD)
        alerts = balanced_join(posts, floods, join_keys).selectExpr(
            "author",
            "id",
            "timestamp_micros(at) AS created_at",
            "total AS recent_posts",
            "timestamp_micros(earliest) AS burst_start",
        )
        self.table.upsert(batch_id, alerts.distinct())

    def read(self) -> DataFrame:
        return self.table.read()


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert whenever an author reaches five posts within ten minutes."""
    return FloodAlerts.create(spark).replay(data_dir)
