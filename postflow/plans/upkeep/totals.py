"""Daily totals per channel, updated incrementally for late-arriving posts and score changes."""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from postflow.functions.clock import as_utc, utc_day
from postflow.operators.codec import flatten
from postflow.sinks.versioned import KeyedTable
from postflow.sources.tables import read_table
from postflow.storage import Folder, run_folder

LOAD_CUT_OFFS = tuple(datetime(2025, 4, day, tzinfo=UTC) for day in (14, 21, 28))

# A post's current observation is the greatest row when ordered by these columns.
_RECENCY = ["fetched_at", "score", "num_comments", "created_at", "subreddit"]
_SUM_COLUMNS = ("posts", "score_sum", "comment_sum")
_CONTRIBUTION_SCHEMA = (
    "score int, num_comments int, created_at timestamp, subreddit string"
)


def _compute_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change per channel and day: new values minus the ``replaced`` values."""
    new_values = "(score, num_comments, created_at, subreddit)"
    return (
        changes.selectExpr(f"stack(2, 1L, {new_values}, -1L, replaced) AS (sign, post)")
        .select("sign", "post.*")
        .filter("subreddit IS NOT NULL")
        .groupBy("subreddit", utc_day("created_at").alias("day"))
        .agg(
            expr("sum(sign) AS posts"),
            expr("sum(sign * coalesce(score, 0)) AS score_sum"),
            expr("sum(sign * coalesce(num_comments, 0)) AS comment_sum"),
        )
    )


class DailyTotals:
    """Incrementally maintained post, score and comment totals per channel and creation date.

    Each post's latest observation is also stored. When a newer one arrives, the old contribution
    is retracted from the totals and the new one is added. Only affected rows are written.
    """

    def __init__(self, folder: Folder):
        self._posts = KeyedTable(
            folder / "posts",
            f"id string, fetched_at timestamp, {_CONTRIBUTION_SCHEMA}, replaced struct<{_CONTRIBUTION_SCHEMA}>",
            keys=["id"],
        )
        self.table = KeyedTable(
            folder / "totals",
            "subreddit string, day date, posts long, score_sum long, comment_sum long",
            keys=["subreddit", "day"],
        )

    def load(self, observations: DataFrame) -> None:
        """Idempotently apply a batch of feed observations to the totals."""
        version = self._posts.next_version()
        # The previous load is still pending only if it was interrupted.
        if self.table.next_version() < version:
            self._apply(version - 1)
        updates = self._posts.superseding(
            flatten(observations).select("id", *_RECENCY), _RECENCY
        )
        self._posts.upsert(version, updates.withColumnRenamed("stored", "replaced"))
        self._apply(version)

    def _apply(self, version: int) -> None:
        keys = self.table.keys
        totals = (
            _compute_deltas(self._posts.changes(version))
            .alias("move")
            .join(self.table.read().alias("old"), keys, "left")
            .selectExpr(
                *keys,
                *(f"move.{c} + coalesce(old.{c}, 0) AS {c}" for c in _SUM_COLUMNS),
            )
        )
        self.table.upsert(version, totals, delete_where="posts = 0")


def refresh_daily_channel_totals(
    spark: SparkSession, data_dir: str, cut_offs: tuple[datetime, ...] = LOAD_CUT_OFFS
) -> DataFrame:
    """Load the feed in weekly batches into a table of daily channel totals, and return it."""
    observations = read_table(spark, data_dir, "feed_posts")
    totals = DailyTotals(run_folder(spark, "daily-totals"))
    fetched_before = [lit(False), *(col("fetched_at") < as_utc(ts) for ts in cut_offs)]
    for before_start, before_end in pairwise([*fetched_before, lit(True)]):
        totals.load(observations.filter(before_end & ~before_start))
    return totals.table.read()
