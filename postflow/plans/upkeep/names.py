"""Canonicalise channel names that differ only in case or whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from postflow.functions.text import normalise_text
from postflow.sources.tables import read_table
from postflow.storage import broadcast_if_small, run_folder, write_table


def find_name_corrections(documents: DataFrame, channels: DataFrame) -> DataFrame:
    """Map each non-canonical channel name (``stored_as``) to its canonical form (``proper``).

    Names in the channel directory are always canonical. Any other name maps to a directory name
    that differs only in case and whitespace, falling back to the most frequent variant. Ties are
    broken by the lexicographically smallest name.
    """
    name_counts = (
        documents.groupBy(col("subreddit").alias("stored_as")).count().dropna()
    )
    directory_names = channels.selectExpr("display_name AS stored_as", "true AS listed")
    variants = (
        name_counts.join(directory_names, "stored_as", "full")
        .fillna({"count": 0, "listed": False})
        .withColumn("plain", normalise_text("stored_as"))
    )
    canonical_name = expr(
        "min_by(stored_as, (NOT listed, -count, stored_as)) AS proper"
    )
    return (
        variants.join(variants.groupBy("plain").agg(canonical_name), "plain")
        .filter("NOT listed AND stored_as != proper")
        .select("stored_as", "proper")
    )


def with_canonical_names(documents: DataFrame, channels: DataFrame) -> DataFrame:
    """Canonicalise ``subreddit``, keeping the original value in ``stored_as`` for changed rows."""
    corrections = broadcast_if_small(find_name_corrections(documents, channels))
    return (
        documents.join(corrections, expr("subreddit = stored_as"), "left")
        .withColumn("subreddit", coalesce("proper", "subreddit"))
        .drop("proper")
    )


def unify_channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the collection with canonical channel names, so reports group variants together."""
    documents = with_canonical_names(
        read_table(spark, data_dir, "stored_posts"),
        read_table(spark, data_dir, "channels"),
    )
    return write_table(documents, run_folder(spark, "channel-names") / "collection")
