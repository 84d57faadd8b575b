"""Train a spam classifier on the site's removal notices and score messages as they arrive."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, log

from postflow.functions.clock import as_utc
from postflow.operators.posts import earliest_posts
from postflow.plans.ingest.common import retained_log_address, build_consumer_settings
from postflow.plans.models.common import (
    PostModel,
    fit_on_tokens,
    with_pseudo_counts,
    with_tokens,
)
from postflow.schemas import POST_FIELDS
from postflow.sources.tables import read_table
from postflow.storage import Folder, materialize, run_folder
from postflow.streaming.consumer import Consumer

SPAM_TRAINING_END = datetime(2025, 4, 7, tzinfo=UTC)

# The precision of the Gaussian prior on each weight.
L2_PENALTY = 3


def label_posts(
    documents: DataFrame, removals: DataFrame, until: datetime
) -> DataFrame:
    """Label posts stored before ``until``: 1 if reported as spam by then, otherwise 0."""
    spam_labels = (
        removals.filter("reason = 'spam'")
        .filter(col("noticed_at") < as_utc(until))
        .selectExpr("post_id AS id", "1D AS label")
        .distinct()
    )
    posts = earliest_posts(documents, *POST_FIELDS[1:]).filter(
        col("stamp") < as_utc(until)
    )
    return posts.join(spam_labels, "id", "left").fillna(0.0, "label")


def _signed_log_bucket(column: str) -> Column:
    return expr(f"int(sign({column}) * log2(1 + abs(double({column}))))")


def _with_features(posts: DataFrame) -> DataFrame:
    return with_tokens(
        posts,
        score=_signed_log_bucket("score"),
        comments=_signed_log_bucket("num_comments"),
    )


def train_spam_model(posts: DataFrame, folder: Folder) -> PostModel:
    """Fit a logistic regression on terms, channel, and log-bucketed score and comment count.

    Each author's effect is the difference between their observed and predicted log odds of spam.
    """
    examples = _with_features(posts)
    token_model = fit_on_tokens(
        LogisticRegression(), with_pseudo_counts(examples, 0.0, 1.0), L2_PENALTY
    )

    def smoothed_log_odds(probability: Column) -> Column:
        return log((F.sum(probability) + 1) / (F.sum(1 - probability) + 1))

    author_effect = smoothed_log_odds(col("label")) - smoothed_log_odds(
        vector_to_array("probability")[1]
    )
    return PostModel(folder).save(token_model, examples, author_effect)


def with_spam_score(posts: DataFrame, model: PostModel) -> DataFrame:
    """Add the spam probability as ``spam_score``. It depends only on the six post fields."""
    log_odds = vector_to_array("rawPrediction")[1] + col("effect")
    spam_score = (1 / (1 + exp(-log_odds))).alias("spam_score")
    return model.transform(_with_features(posts)).select(*posts.columns, spam_score)


def stream_flag_spam(
    spark: SparkSession, data_dir: str, training_end: datetime = SPAM_TRAINING_END
) -> DataFrame:
    """Train and save a spam model, then store each streamed post with its spam score."""
    folder = run_folder(spark, "spam-model")
    documents = read_table(spark, data_dir, "stored_posts")
    posts = label_posts(
        documents, read_table(spark, data_dir, "removals"), training_end
    )
    model = train_spam_model(materialize(posts), folder / "model")
    consumer = Consumer(
        spark,
        build_consumer_settings(
            folder, retained_log_address(data_dir), keep_position=True
        ),
        finish=lambda messages: with_spam_score(
            messages.filter("id IS NOT NULL"), model
        ),
    )
    consumer.run()
    return consumer.stored().select("msg_partition", "msg_offset", "id", "spam_score")
