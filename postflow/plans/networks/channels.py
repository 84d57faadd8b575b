"""Audience overlap and community detection for channels that share authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from postflow.operators.communities import find_communities
from postflow.operators.overlap import find_overlapping_pairs
from postflow.sources.tables import read_table
from postflow.storage import broadcast_if_small, materialize


def get_channel_audiences(documents: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of channel and author."""
    return documents.select("subreddit", "author").dropna().distinct()


def build_channel_edges(audience: DataFrame) -> DataFrame:
    """Build channel edges (``src`` < ``dst``) weighted by shared author count, minimum two."""
    pairs = find_overlapping_pairs(
        audience.selectExpr("subreddit AS member", "author AS token")
    )
    return pairs.toDF("src", "dst", "weight")


def compute_audience_overlap(documents: DataFrame) -> DataFrame:
    """Compute audience Jaccard similarity for channel pairs that share at least two authors."""
    audience = materialize(get_channel_audiences(documents))
    audience_sizes = broadcast_if_small(audience.groupBy("subreddit").count())
    return (
        build_channel_edges(audience)
        .toDF("channel_a", "channel_b", "shared_authors")
        .join(audience_sizes.toDF("channel_a", "authors_a"), "channel_a")
        .join(audience_sizes.toDF("channel_b", "authors_b"), "channel_b")
        .select("channel_a", "channel_b", "authors_a", "authors_b", "shared_authors")
        .withColumn(
            "overlap", expr("shared_authors / (authors_a + authors_b - shared_authors)")
        )
    )


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure author overlap between channels to find related channels worth following."""
    return compute_audience_overlap(read_table(spark, data_dir, "stored_posts"))


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of channels with shared authors, to plan which to follow together."""
    audience = materialize(
        get_channel_audiences(read_table(spark, data_dir, "stored_posts"))
    )
    return find_communities(build_channel_edges(audience)).withColumnRenamed(
        "node", "subreddit"
    )
