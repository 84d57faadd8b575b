"""Approximate score quantiles per channel, from per-task sketches that Spark merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from postflow.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# For a channel with n scores, the rank error is at most about n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def compute_score_quantiles(documents: DataFrame) -> DataFrame:
    """Compute the exact score count, min and max, and approximate quantiles per channel."""
    estimates = percentile_approx("score", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        documents.filter("subreddit IS NOT NULL AND score IS NOT NULL")
        .groupBy("subreddit")
        .agg(
            expr("count(*) AS score_count"),
            expr("min(score) AS min_score"),
            expr("max(score) AS max_score"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper score quantiles per channel, for channels of any size."""
    return compute_score_quantiles(read_table(spark, data_dir, "stored_posts"))
