"""Channel reports: activity rollup, best posting hours and volume spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, unix_date

from postflow.functions.clock import hour_of_day, utc_day
from postflow.operators.codec import flatten
from postflow.operators.ordering import values_at_ranks
from postflow.operators.picking import greatest_row
from postflow.operators.posts import earliest_posts, get_latest_posts
from postflow.sources.tables import read_channel_directory, read_table

BASELINE_DAYS = 14
SPIKE_FACTOR = 3
SPIKE_MIN_POSTS = 5


def build_activity_rollup(documents: DataFrame, channels: DataFrame) -> DataFrame:
    """Roll up posts, authors and engagement at four grains, using each post's latest metrics."""
    categories = channels.selectExpr("display_name AS subreddit", "category")
    posts = (
        get_latest_posts(documents, "author", "subreddit", "score", "num_comments")
        .filter("subreddit IS NOT NULL AND stamp IS NOT NULL")
        .join(categories, "subreddit", "left")
        .fillna("unknown", "category")
        .withColumn("day", utc_day("stamp"))
    )
    grain = "elt(bit_count(grouping_id()) + 1, 'day', 'channel', 'category', 'all') AS grain"
    totals = posts.rollup("category", "subreddit", "day").agg(
        expr(grain),
        expr("count(*) AS posts"),
        expr("count(DISTINCT author) AS authors"),
        expr("coalesce(sum(score), 0) AS score_sum"),
        expr("coalesce(sum(num_comments), 0) AS comment_sum"),
        expr("try_divide(sum(score), count(score)) AS mean_score"),
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def channel_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity by channel and day, with totals per channel, per category and overall."""
    documents = read_table(spark, data_dir, "stored_posts")
    return build_activity_rollup(documents, read_channel_directory(spark, data_dir))


def rank_posting_hours(observations: DataFrame) -> DataFrame:
    """Rank the hours of the day within each channel by exact median post score."""
    order_cols = ["fetched_at", "score", "created_at", "subreddit"]
    scored = flatten(observations).filter("score IS NOT NULL AND subreddit IS NOT NULL")
    latest_posts = greatest_row(scored.select("id", *order_cols), ["id"], order_cols)
    median_bounds = values_at_ranks(
        latest_posts.withColumn("hour_of_day", hour_of_day("created_at")),
        ["subreddit", "hour_of_day"],
        "score",
        {"low": "(total + 1) div 2", "high": "total div 2 + 1"},
    )
    return median_bounds.selectExpr(
        "subreddit",
        "hour_of_day",
        "total AS posts",
        "(double(low) + high) / 2 AS median_score",
    ).selectExpr(
        "*", "rank() OVER (PARTITION BY subreddit ORDER BY median_score DESC) AS place"
    )


def best_posting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which posting hours have the highest median score in each channel."""
    return rank_posting_hours(read_table(spark, data_dir, "feed_posts"))


def detect_volume_spikes(documents: DataFrame) -> DataFrame:
    """Return the days on which a channel's new post count far exceeds its trailing two-week mean.

    Days whose baseline window starts before the first stored post are excluded.
    """
    daily_counts = (
        earliest_posts(documents, "subreddit")
        .filter("subreddit IS NOT NULL")
        .groupBy("subreddit", utc_day("stamp").alias("day"))
        .agg(expr("count(*) AS posts"))
    )
    first_day = daily_counts.agg(F.min("day")).scalar()
    channel_window = Window.partitionBy("subreddit").orderBy(unix_date("day"))
    baseline_window = channel_window.rangeBetween(-BASELINE_DAYS, -1)
    return (
        daily_counts.withColumns(
            {
                "baseline_sum": F.sum("posts").over(baseline_window),
                "baseline_max": F.max("posts").over(baseline_window),
            }
        )
        .fillna(0)
        .filter(datediff("day", first_day) >= BASELINE_DAYS)
        .filter(f"posts >= {SPIKE_MIN_POSTS}")
        .filter(f"posts * {BASELINE_DAYS} > {SPIKE_FACTOR} * baseline_sum")
        .withColumn("baseline_mean", col("baseline_sum") / BASELINE_DAYS)
        .select("subreddit", "day", "posts", "baseline_mean", "baseline_max")
    )


def channel_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a channel's new post count exceeded three times its baseline."""
    return detect_volume_spikes(read_table(spark, data_dir, "stored_posts"))
