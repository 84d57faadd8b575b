"""Author reports: score leaderboard and weekly cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from postflow.functions.clock import utc_week_start
from postflow.operators.joins import balanced_join
from postflow.operators.ordering import Ordering, block_index
from postflow.operators.posts import earliest_posts, get_latest_posts
from postflow.sources.tables import read_table
from postflow.storage import materialize


def build_leaderboard(documents: DataFrame) -> DataFrame:
    """Return each author's totals and rank, using a cumulative count of authors per total score."""
    author_channel_totals = (
        get_latest_posts(documents, "author", "subreddit", "score", "num_comments")
        .filter("author IS NOT NULL")
        .groupBy("author", "subreddit")
        .agg(
            expr("count(*) AS posted"),
            expr("sum(score) AS score"),
            expr("sum(num_comments) AS comments"),
        )
    )
    author_totals = materialize(
        author_channel_totals.groupBy("author").agg(
            expr("sum(posted) AS posts"),
            expr("count(subreddit) AS channel_count"),
            expr("coalesce(sum(score), 0) AS score_sum"),
            expr("coalesce(sum(comments), 0) AS comment_sum"),
            expr(
                "min_by(subreddit, (subreddit IS NULL, -posted, subreddit)) AS main_channel"
            ),
        )
    )
    sort_key = -col("score_sum")
    cumulative_counts = Ordering([], sort_key, block_index(sort_key)).sum_before(
        author_totals.groupBy("score_sum").count(), col("count"), "ahead"
    )
    ranks = cumulative_counts.selectExpr("score_sum", "ahead + 1 AS place")
    return balanced_join(author_totals, ranks, "score_sum").select(
        *author_totals.columns, "place"
    )


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors by total post score, with their channel count and main channel."""
    return build_leaderboard(read_table(spark, data_dir, "stored_posts"))


def compute_cohort_retention(documents: DataFrame) -> DataFrame:
    """Compute active authors and retention by cohort (week of first post) and weeks elapsed."""
    active_weeks = (
        earliest_posts(documents, "author")
        .filter("author IS NOT NULL")
        .select("author", utc_week_start("stamp").alias("week"))
        .distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY author) AS cohort_week")
    )
    return (
        active_weeks.selectExpr(
            "*", "int(datediff(week, cohort_week) div 7) AS weeks_later"
        )
        .groupBy("cohort_week", "weeks_later")
        .agg(expr("count(*) AS active_authors"))
        .selectExpr(
            "*", "max(active_authors) OVER (PARTITION BY cohort_week) AS cohort_size"
        )
        .selectExpr("*", "active_authors / cohort_size AS retention")
    )


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into weekly cohorts by first post, and report each one's weekly retention."""
    return compute_cohort_retention(read_table(spark, data_dir, "stored_posts"))
