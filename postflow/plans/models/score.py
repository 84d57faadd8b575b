"""Predict the score of a new post."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, expr, lit, weekday, when

from postflow.functions.clock import as_utc, hour_of_day, utc_day
from postflow.operators.posts import earliest_posts
from postflow.plans.models.common import (
    TRAINING_END,
    PostModel,
    fit_on_tokens,
    publish,
    with_pseudo_counts,
    with_tokens,
)
from postflow.sources.tables import read_table
from postflow.storage import Folder, Saved, run_folder

# Regularization strength, equivalent to observing each effect in this many extra average posts.
L2_PENALTY = 20


def _with_features(posts: DataFrame) -> DataFrame:
    return with_tokens(
        posts, hour=hour_of_day("stamp"), weekday=weekday(utc_day("stamp"))
    )


def train_score_model(posts: DataFrame, folder: Folder) -> PostModel:
    """Fit a ridge regression of ``log_score`` on terms, channel and time, then author effects."""
    examples = _with_features(posts).withColumnRenamed("log_score", "label")
    token_model = fit_on_tokens(
        LinearRegression(solver="l-bfgs"), with_pseudo_counts(examples, 0.0), L2_PENALTY
    )
    author_effect = expr(f"sum(label - prediction) / (count(*) + {L2_PENALTY})")
    return PostModel(folder).save(token_model, examples, author_effect)


def predict_post_score(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on posts stored before ``training_end`` and predict the log score of later posts."""
    documents = read_table(spark, data_dir, "stored_posts")
    is_training = col("stamp") < as_utc(training_end)
    posts = Saved(
        earliest_posts(documents, "title", "author", "subreddit", "score")
        .filter("score IS NOT NULL")
        .selectExpr("* EXCEPT (score)", "ln(1D + greatest(score, 0)) AS log_score"),
        mean=coalesce(avg(when(is_training, col("log_score"))), lit(0.0)),
    )
    folder = run_folder(spark, "score-model")
    model = train_score_model(posts.rows.filter(is_training), folder / "model")
    predictions = model.transform(_with_features(posts.rows.filter(~is_training)))
    return publish(
        predictions.selectExpr(
            "id", "log_score", "prediction + effect AS predicted_log_score"
        ),
        folder,
        rmse=expr("sqrt(avg(pow(log_score - predicted_log_score, 2)))"),
        baseline_rmse=expr(f"sqrt(avg(pow(log_score - {posts.measures['mean']}D, 2)))"),
    )
