"""Approximate membership checks for stored posts, using a Bloom filter instead of a full scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from postflow.operators.bloom import build_bloom_filter, with_membership
from postflow.sources.tables import read_table
from postflow.storage import run_folder, write_table


def approx_already_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of stored ids and use it to flag feed posts that may be stored.

    There are no false negatives. The false positive rate is about 0.5%.
    """
    bloom_filter = build_bloom_filter(read_table(spark, data_dir, "stored_posts"), "id")
    saved_filter = write_table(bloom_filter, run_folder(spark, "stored-ids") / "filter")
    feed_posts = read_table(spark, data_dir, "feed_posts")
    post_counts = feed_posts.groupBy("id").agg(expr("count(*) AS sightings"))
    return with_membership(post_counts, "id", saved_filter, "maybe_stored")
