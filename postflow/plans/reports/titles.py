"""Title reports: reposts and trending terms."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, explode, expr, lit, unix_date

from postflow.functions.clock import utc_day
from postflow.functions.text import distinct_terms, normalise_text
from postflow.operators.joins import balanced_join
from postflow.operators.picking import top_n_per_key
from postflow.operators.posts import earliest_posts
from postflow.sources.tables import read_table
from postflow.storage import materialize

TREND_DAYS = 7
TREND_MIN_POSTS = 3


def get_titled_posts(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest record of each titled post, with a normalised ``title_key``."""
    posts = earliest_posts(documents, "title", *columns)
    normalised = posts.select(
        "id", "stamp", normalise_text("title").alias("title_key"), *columns
    )
    return normalised.filter("title_key != ''")


def find_reposts(documents: DataFrame) -> DataFrame:
    """Return each duplicate title with its original post and its post, author and channel counts.

    Most titles are unique, so distinct authors and channels are counted only for duplicates.
    """
    posts = materialize(get_titled_posts(documents, "author", "subreddit"))
    duplicate_titles = (
        posts.groupBy("title_key").count().filter("count > 1").select("title_key")
    )
    return (
        balanced_join(posts, duplicate_titles, "title_key", "left_semi")
        .groupBy("title_key")
        .agg(
            expr("count(*) AS posts"),
            expr("count(DISTINCT author) AS author_count"),
            expr("count(DISTINCT subreddit) AS channel_count"),
            expr("min_by(id, (stamp, id)) AS first_id"),
            expr("min_by(subreddit, (stamp, id)) AS first_subreddit"),
            expr("min(stamp) AS first_seen"),
            expr("max(stamp) AS last_seen"),
        )
    )


def reposted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles posted more than once, where each first appeared and how widely it spread."""
    return find_reposts(read_table(spark, data_dir, "stored_posts"))


def find_trending_terms(documents: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top terms by ``lift`` over their trailing seven-day mean.

    Add-one smoothing of both the daily count and the mean keeps the lift of a new term finite.
    """
    daily_counts = (
        earliest_posts(documents, "title")
        .withColumn("day", utc_day("stamp"))
        .withColumn("term", explode(distinct_terms("title")))
        .groupBy("day", "term")
        .agg(expr("count(*) AS posts"))
    )
    window = (
        Window.partitionBy("term")
        .orderBy(unix_date("day"))
        .rangeBetween(-TREND_DAYS, -1)
    )
    scored = (
        daily_counts.withColumn(
            "prior_posts", coalesce(F.sum("posts").over(window), lit(0))
        )
        .filter(f"posts >= {TREND_MIN_POSTS}")
        .selectExpr(
            "*", f"{TREND_DAYS} * (posts + 1) / (prior_posts + {TREND_DAYS}) AS lift"
        )
    )
    top_terms = top_n_per_key(
        scored, ["day"], [desc("lift"), desc("posts"), "term"], top_n
    )
    return top_terms.select("day", "place", "term", "posts", "prior_posts", "lift")


def trending_terms(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """List each day's top trending title terms relative to the preceding week."""
    return find_trending_terms(read_table(spark, data_dir, "stored_posts"), top_n)
