"""Post reports: weekly top posts, score velocity and edit tracking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, desc_nulls_last, expr, lag, struct, unix_micros

from postflow.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket,
    utc_week_start,
)
from postflow.operators.codec import flatten
from postflow.operators.joins import balanced_join
from postflow.operators.ordering import Ordering, block_index
from postflow.operators.picking import greatest_row, top_n_per_key
from postflow.operators.posts import get_latest_posts
from postflow.sources.tables import read_table

EDITABLE_COLUMNS = ("title", "author", "subreddit")


def get_weekly_top_posts(documents: DataFrame, top_n: int) -> DataFrame:
    """Return the top posts per channel and week, ranked by score, then comment count, then id."""
    output_cols = ("title", "author", "score", "num_comments")
    posts = (
        get_latest_posts(documents, "subreddit", *output_cols)
        .dropna(subset=["subreddit", "score", "stamp"])
        .withColumn("week_start", utc_week_start("stamp"))
    )
    order_cols = [desc("score"), desc_nulls_last("num_comments"), "id"]
    top_posts = top_n_per_key(posts, ["subreddit", "week_start"], order_cols, top_n)
    return top_posts.select("subreddit", "week_start", "place", "id", *output_cols)


def top_posts_per_channel(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """List each channel's top posts per week, deduplicated and with their latest metrics."""
    return get_weekly_top_posts(read_table(spark, data_dir, "stored_posts"), top_n)


def _hourly_rate(score_delta: str, elapsed_micros: str) -> str:
    return f"({score_delta}) / (({elapsed_micros}) / {HOUR * MICROS_PER_SECOND})"


def compute_score_velocity(observations: DataFrame) -> DataFrame:
    """Compute the overall and peak score change per hour for posts observed at least twice.

    Consecutive observations are compared within blocks of a few minutes, and then across block
    boundaries, so the full history of a hot key is never sorted in a single task.
    """
    scores = (
        observations.filter("score IS NOT NULL")
        .groupBy("id", unix_micros("fetched_at").alias("at"))
        .agg(expr("bigint(max(score)) AS score"))
        .withColumn("block", block_index("at", bits=28))
    )
    block_window = Window.partitionBy("id", "block").orderBy("at")
    block_stats = (
        scores.withColumn("before", lag(struct("score", "at")).over(block_window))
        .groupBy("id", "block")
        .agg(
            expr("count(*) AS seen"),
            expr("min(at) AS opened"),
            expr("max(at) AS closed"),
            expr("min_by(score, at) AS opening"),
            expr("max_by(score, at) AS closing"),
            expr(
                f"max({_hourly_rate('score - before.score', 'at - before.at')}) AS peak"
            ),
        )
    )
    post_window = Window.partitionBy("id").orderBy("block")
    boundary_rate = _hourly_rate("opening - before.closing", "opened - before.closed")
    overall_rate = _hourly_rate(
        "max_by(closing, block) - min_by(opening, block)", "max(closed) - min(opened)"
    )
    return (
        block_stats.withColumn(
            "before", lag(struct("closing", "closed")).over(post_window)
        )
        .groupBy("id")
        .agg(
            expr("sum(seen) AS sightings"),
            expr("int(min_by(opening, block)) AS first_score"),
            expr("int(max_by(closing, block)) AS last_score"),
            expr(f"if(sum(seen) > 1, {overall_rate}, NULL) AS overall_rate"),
            expr(f"max(greatest(peak, {boundary_rate})) AS peak_rate"),
        )
        .filter("sightings > 1")
    )


def post_score_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each post's score velocity from its repeated observations in the feed."""
    return compute_score_velocity(read_table(spark, data_dir, "feed_posts"))


def detect_edits(observations: DataFrame) -> DataFrame:
    """Return each title, author or channel change between consecutive observations of a post.

    Most posts never change, so only the observations of edited posts are sorted. Observations with
    the same timestamp are deduplicated to the greatest row by ``EDITABLE_COLUMNS``.
    """
    posts = flatten(observations).select("id", "fetched_at", *EDITABLE_COLUMNS)
    edited_ids = (
        posts.drop("fetched_at").distinct().groupBy("id").count().filter("count > 1")
    )
    posts = balanced_join(posts, edited_ids, "id", "left_semi")
    ordering = Ordering(["id"], "fetched_at", time_bucket("fetched_at", 10 * MINUTE))
    lagged = ordering.with_previous(
        greatest_row(posts, ["id", "fetched_at"], EDITABLE_COLUMNS),
        "fetched_at",
        *EDITABLE_COLUMNS,
    )
    stack_args = ", ".join(
        f"'{name}', previous.{name}, {name}" for name in EDITABLE_COLUMNS
    )
    return lagged.selectExpr(
        "id",
        "previous.fetched_at AS unchanged_at",
        "fetched_at AS noticed_at",
        f"stack({len(EDITABLE_COLUMNS)}, {stack_args}) AS (field_name, old_value, new_value)",
    ).filter("unchanged_at IS NOT NULL AND NOT old_value <=> new_value")


def track_post_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when posts changed their title, author or channel, which reveals deleted accounts."""
    return detect_edits(read_table(spark, data_dir, "feed_posts"))
