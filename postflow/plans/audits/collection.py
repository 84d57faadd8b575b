"""Audit the collection for completeness, ingestion latency and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros, when

from postflow.functions.clock import HOUR, MICROS_PER_SECOND, utc_day
from postflow.functions.text import is_blank
from postflow.operators.codec import decode
from postflow.operators.joins import balanced_join
from postflow.operators.ordering import values_at_ranks
from postflow.operators.picking import min_row_per_key
from postflow.operators.posts import with_stored_timestamp
from postflow.schemas import POST_SCHEMA, POST_FIELDS, select_fields
from postflow.sources.tables import read_table
from postflow.storage import Saved

# Maps each latency output column to its percentile.
_PERCENTILES = {
    "p50_seconds": 50,
    "p95_seconds": 95,
    "p99_seconds": 99,
    "max_seconds": 100,
}


def count_posts_by_stage(
    feed_posts: DataFrame, records: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count each id's rows at every pipeline stage, using one aggregation and no joins."""
    ids = (
        feed_posts.selectExpr("id", "'feed' AS stage")
        .unionByName(
            decode(records, select_fields(POST_SCHEMA, "id")).selectExpr(
                "id", "'topic' AS stage"
            )
        )
        .unionByName(documents.selectExpr("id", "'stored' AS stage"))
        .filter("id IS NOT NULL")
    )
    stages = ("feed", "topic", "stored")
    counts = (expr(f"count_if(stage = '{stage}') AS {stage}_rows") for stage in stages)
    status = """
        CASE WHEN stored_rows = 0 AND topic_rows = 0 THEN 'not_published'
             WHEN stored_rows = 0 THEN 'not_stored'
             WHEN feed_rows = 0 AND topic_rows = 0 THEN 'stored_only'
             ELSE 'stored' END
    """
    return ids.groupBy("id").agg(*counts).withColumn("status", expr(status))


def reconcile_feed_topic_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every post from feed to collection to see where it was lost or duplicated."""
    table_names = ("feed_posts", "topic_records", "stored_posts")
    return count_posts_by_stage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def compute_daily_latency(feed_posts: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the time from a post's first fetch to its next write."""
    first_fetches = Saved(
        feed_posts.groupBy("id")
        .agg(expr("min(fetched_at) AS fetched_at"))
        .withColumn("day", utc_day("fetched_at"))
    )
    latencies = (
        balanced_join(
            with_stored_timestamp(documents).select("id", "stamp"), first_fetches, "id"
        )
        .filter("stamp >= fetched_at")
        .groupBy("id", "day")
        .agg(expr("min(unix_micros(stamp) - unix_micros(fetched_at)) AS micros"))
    )
    ranks = {
        name: f"({percentile} * total + 99) div 100"
        for name, percentile in _PERCENTILES.items()
    }
    return (
        first_fetches.rows.groupBy("day")
        .agg(expr("count(*) AS posts"))
        .join(
            values_at_ranks(latencies, ["day"], "micros", ranks, bits=20), "day", "left"
        )
        .selectExpr(
            "day",
            "posts",
            "coalesce(total, 0) AS stored_count",
            *(f"{name} / {MICROS_PER_SECOND} AS {name}" for name in _PERCENTILES),
        )
    )


def ingest_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how long posts take from first being fetched to being stored."""
    return compute_daily_latency(
        read_table(spark, data_dir, "feed_posts"),
        read_table(spark, data_dir, "stored_posts"),
    )


def profile_fields(documents: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length per field and storage day."""
    as_strings = with_stored_timestamp(documents).select(
        utc_day("stamp").alias("day"),
        *(col(name).cast("string") for name in POST_FIELDS),
    )
    value_counts = (
        as_strings.unpivot("day", POST_FIELDS, "field_name", "value")
        .groupBy("day", "field_name", "value")
        .agg(expr("count(*) AS copies"))
        .withColumn("blank", is_blank("value"))
    )
    return value_counts.groupBy("day", "field_name").agg(
        expr("sum(copies) AS row_count"),
        expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
        expr("sum(if(blank, copies, 0)) AS blank_count"),
        expr("count(value) AS distinct_count"),
        expr("max(length(value)) AS max_length"),
    )


def collection_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored fields by day to detect anomalous values accepted by lenient decoding."""
    return profile_fields(read_table(spark, data_dir, "stored_posts"))


def compute_exposure(documents: DataFrame, notices: DataFrame) -> DataFrame:
    """Summarise how long posts were stored before their first removal notice, by its reason.

    Also count the posts that were written after that notice.
    """
    post_notices = notices.filter("post_id IS NOT NULL").drop("author")
    first_notices = min_row_per_key(
        post_notices, ["post_id"], ["noticed_at", "removal_id"]
    )
    storage_times = (
        with_stored_timestamp(documents)
        .groupBy("id")
        .agg(expr("min(stamp) AS first_stored"), expr("max(stamp) AS last_stored"))
    )
    exposure_micros = unix_micros("noticed_at") - unix_micros("first_stored")
    return (
        first_notices.join(storage_times, expr("post_id = id"), "left")
        .withColumn(
            "micros", when(exposure_micros >= 0, exposure_micros).cast("decimal(28)")
        )
        .groupBy("reason")
        .agg(
            expr("count(*) AS removed_posts"),
            expr("count(id) AS stored_count"),
            expr("count_if(last_stored > noticed_at) AS stored_after_notice"),
            expr(
                f"double(sum(micros)) / count(micros) / {HOUR * MICROS_PER_SECOND} AS mean_hours"
            ),
            expr(f"double(max(micros)) / {HOUR * MICROS_PER_SECOND} AS max_hours"),
        )
    )


def removal_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how long removed posts were stored before their notice, and which were stored after."""
    return compute_exposure(
        read_table(spark, data_dir, "stored_posts"),
        read_table(spark, data_dir, "removals"),
    )
