"""Predict a post's channel from its title."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, desc, explode, expr, lit

from postflow.functions.clock import as_utc
from postflow.functions.text import distinct_terms
from postflow.operators.joins import balanced_join
from postflow.operators.posts import earliest_posts
from postflow.plans.models.common import TRAINING_END, publish
from postflow.sources.tables import read_table
from postflow.storage import Saved, materialize, run_folder


class ChannelClassifier:
    """Classify titles into channels by weighted voting over their terms.

    The channel that uses a term most becomes a candidate, and every term votes on every candidate.
    A vote is the square of the channel's smoothed share of the term's occurrences, so terms common
    to all channels carry little weight. Only a title's candidates are scored, regardless of the
    total number of channels.
    """

    SMOOTHING = 2

    def __init__(self, posts: DataFrame):
        """Train on posts with ``title`` and ``subreddit`` columns."""
        share = f"count / (sum(count) OVER (PARTITION BY term) + {self.SMOOTHING})"
        self._votes = Saved(
            _explode_terms(posts)
            .groupBy("term", col("subreddit").alias("channel"))
            .count()
            # Integer sums are order-independent, so identical titles get identical predictions.
            .selectExpr("term", "channel", f"ceil(pow({share}, 2) * 1e12) AS vote")
        )
        majority_class = (
            posts.groupBy("subreddit")
            .count()
            .orderBy(desc("count"), "subreddit")
            .first()
        )
        self.fallback = lit(majority_class.subreddit if majority_class else None).cast(
            "string"
        )

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``predicted_subreddit`` to deduplicated posts, defaulting to the majority class."""
        top_channel = expr("min_by(channel, (-vote, channel)) AS channel")
        top_channel_by_term = self._votes.rows.groupBy("term").agg(top_channel)
        terms = _explode_terms(posts).select("id", "term")
        candidates = (
            balanced_join(terms, top_channel_by_term, "term")
            .select("id", "channel")
            .distinct()
        )
        top_channel_by_post = (
            balanced_join(
                terms.join(candidates, "id"), self._votes, ["term", "channel"]
            )
            .groupBy("id", "channel")
            .agg(expr("sum(vote) AS vote"))
            .groupBy("id")
            .agg(top_channel)
        )
        prediction = coalesce("channel", self.fallback).alias("predicted_subreddit")
        return posts.join(top_channel_by_post, "id", "left").select(
            *posts.columns, prediction
        )


def _explode_terms(posts: DataFrame) -> DataFrame:
    return posts.withColumn("term", explode(distinct_terms("title")))


def predict_channel_from_title(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on titles stored before ``training_end`` and predict the channel of each later post."""
    posts = earliest_posts(
        read_table(spark, data_dir, "stored_posts"), "title", "subreddit"
    )
    posts = materialize(posts.filter("title IS NOT NULL"))
    is_training = col("stamp") < as_utc(training_end)
    model = ChannelClassifier(posts.filter(is_training).filter("subreddit IS NOT NULL"))
    return publish(
        model.predict(posts.filter(~is_training)).select(
            "id", "subreddit", "predicted_subreddit"
        ),
        run_folder(spark, "channel-model"),
        accuracy=expr("avg(int(subreddit = predicted_subreddit))"),
        baseline_accuracy=avg((col("subreddit") == model.fallback).cast("int")),
    )
