"""Feature extraction, training and evaluation helpers shared by the models."""

import json
import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    concat,
    concat_ws,
    explode,
    lit,
)

from postflow.functions.text import distinct_terms
from postflow.operators.joins import balanced_join
from postflow.storage import Folder, Saved, observe_metrics, write_table

logger = logging.getLogger(__name__)

# Default train/test cutoff: models train on posts stored before this time and predict the rest.
TRAINING_END = datetime(2025, 4, 14, tzinfo=UTC)

# Model weights must fit on the driver. Once this cap is reached, hash collisions increase.
MAX_WEIGHTS = 1 << 23

# Training runs until convergence. Reaching this iteration limit is treated as an error.
RUNAWAY_ITERATIONS = 2_000


def build_hashing_tf(df: DataFrame, input_col: str, num_classes: int = 1) -> HashingTF:
    """Build a ``HashingTF`` with at least two buckets per distinct token, up to the weight cap."""
    vocab_size = (
        df.select(explode(input_col)).agg(approx_count_distinct("col")).first()[0]
    )
    num_features = min(
        1 << (2 * vocab_size + 1_000).bit_length(), MAX_WEIGHTS // num_classes
    )
    return HashingTF(inputCol=input_col, outputCol="features", numFeatures=num_features)


def with_tokens(posts: DataFrame, **extra_features: Column) -> DataFrame:
    """Add a ``tokens`` column with each post's title terms, channel and ``extra_features``."""
    features = {"channel": col("subreddit"), **extra_features}
    feature_tokens = (
        concat_ws("=", lit(f"#{name}"), value) for name, value in features.items()
    )
    return posts.withColumn(
        "tokens", concat(distinct_terms("title"), array(*feature_tokens))
    )


def fit_on_tokens(
    estimator: Estimator, examples: DataFrame, l2_penalty: float
) -> PipelineModel:
    """Fit a linear model to convergence. Feature hashing avoids a join skewed by frequent tokens.

    ``l2_penalty`` is the precision of a Gaussian prior on each weight, so its effect decreases as
    the training set grows. The examples are materialized because they are read several times.
    """
    training_data = Saved(examples)
    hashing_tf = build_hashing_tf(training_data.rows, "tokens")
    params = {
        estimator.regParam: l2_penalty / training_data.count,
        estimator.standardization: False,
        estimator.maxIter: RUNAWAY_ITERATIONS,
    }
    model = estimator.fit(hashing_tf.transform(training_data.rows), params)
    if model.summary.totalIterations >= RUNAWAY_ITERATIONS:
        raise ArithmeticError(
            f"the fit has not converged in {RUNAWAY_ITERATIONS} iterations"
        )
    return PipelineModel([hashing_tf, model])


@dataclass(frozen=True)
class PostModel:
    """A linear model over post tokens plus per-author effects, persisted in a folder.

    The number of authors grows with the data, so their effects are stored in a table rather than
    as model weights.
    """

    folder: Folder

    def save(
        self, token_model: PipelineModel, examples: DataFrame, author_effect: Column
    ) -> Self:
        """Save ``token_model`` and ``author_effect``, aggregated over scored examples by author."""
        # Tasks use the reloaded model because a freshly fitted one still references the session.
        token_model.save(f"{self.folder}/tokens")
        predictions = self._predict(examples.filter("author IS NOT NULL"))
        effects = predictions.groupBy("author").agg(author_effect.alias("effect"))
        write_table(effects, self.folder / "authors")
        return self

    def transform(self, posts: DataFrame) -> DataFrame:
        """Add the linear model's output columns and ``effect``, which is 0 for unknown authors."""
        effects = (self.folder / "authors").read("author string, effect double")
        return self._predict(
            balanced_join(posts, effects, "author", "left").fillna(0.0, "effect")
        )

    def _predict(self, posts: DataFrame) -> DataFrame:
        return PipelineModel.load(f"{self.folder}/tokens").transform(posts)


def with_pseudo_counts(examples: DataFrame, *labels: float) -> DataFrame:
    """Smooth the intercept with one pseudo-count per label, which keeps it finite on any data."""
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        array().cast("array<string>").alias("tokens"),
        explode(lit(list(labels))).alias("label"),
    )
    return examples.select(*prior.columns).unionByName(prior)


def publish(predictions: DataFrame, folder: Folder, **metrics: Column) -> DataFrame:
    """Write predictions, then save and log the evaluation metrics observed during the write."""
    observed_df, observation = observe_metrics(predictions, **metrics)
    written_df = write_table(observed_df, folder / "predictions")
    folder.write_text("quality.json", json.dumps(observation.get))
    logger.info("quality of %s: %s", folder, observation.get)
    return written_df
