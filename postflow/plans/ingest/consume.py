"""Run the consumer over the retained log, in each of its configurations."""

from datetime import UTC, datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from postflow.functions.clock import utc_day
from postflow.operators.logs import filter_committed, get_offset_bounds
from postflow.operators.moderation import apply_moderation
from postflow.plans.ingest.common import (
    EXACTLY_ONCE_SETTINGS,
    POSITIONED_POST_COLUMNS,
    retained_log_address,
    build_consumer_settings,
)
from postflow.schemas import PARTITION, POST_FIELDS
from postflow.settings import BATCH_INTERVAL_SECONDS, TOPIC, ConsumerSettings
from postflow.sources.tables import read_channel_directory, read_table, read_topic
from postflow.storage import materialize, run_folder, write_table
from postflow.streaming.consumer import Consumer

REPLAY_TIME = datetime(2025, 4, 14, 18, tzinfo=UTC)


def _run_consumer(
    spark: SparkSession, settings: ConsumerSettings, **kwargs: Any
) -> Consumer:
    consumer = Consumer(spark, settings, **kwargs)
    consumer.run()
    return consumer


def consume_topic_to_collection(
    spark: SparkSession, data_dir: str, topic: str = TOPIC
) -> DataFrame:
    """Stream a topic into a new collection, one timestamped document per record, valid or not.

    As with the default consumer, a batch that fails to write is logged and skipped.
    """
    folder = run_folder(spark, "consume")
    settings = build_consumer_settings(
        folder, retained_log_address(data_dir), topic=topic, on_error="skip"
    )
    return _run_consumer(spark, settings).stored()


def consume_rate_limited(
    spark: SparkSession,
    data_dir: str,
    batch_limit: int | None = None,
    pace_seconds: float = BATCH_INTERVAL_SECONDS,
) -> DataFrame:
    """Consume a backlog in rate-limited batches, each capped at a quarter of it by default."""
    if batch_limit is None:
        batch_limit = max(1, (read_topic(spark, data_dir, TOPIC).count() + 3) // 4)
    settings = build_consumer_settings(
        run_folder(spark, "rate-limited"),
        retained_log_address(data_dir),
        keep_position=True,
        batch_limit=batch_limit,
        pace_seconds=pace_seconds,
    )
    return (
        _run_consumer(spark, settings)
        .stored()
        .select(*POSITIONED_POST_COLUMNS, "batch_id")
    )


def replay_from_time(
    spark: SparkSession, data_dir: str, start_time: datetime = REPLAY_TIME
) -> DataFrame:
    """Rebuild a collection by replaying the log from ``start_time``.

    Each partition starts at its first record sent at or after that time. All later offsets are
    stored too, including late-arriving records with an earlier timestamp.
    """
    folder = run_folder(spark, "replay")
    settings = build_consumer_settings(
        folder,
        retained_log_address(data_dir),
        keep_position=True,
        start_time=start_time,
    )
    stored = _run_consumer(spark, settings).stored()
    return stored.select("msg_partition", "msg_offset", "msg_timestamp", *POST_FIELDS)


def consume_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store posts from all topics, archive the raw records by day, and reconcile the counts."""
    folder = run_folder(spark, "archive")
    settings = build_consumer_settings(
        folder,
        retained_log_address(data_dir),
        topic=None,
        archive=f"{folder}/archive",
        **EXACTLY_ONCE_SETTINGS,
    )
    consumer = _run_consumer(spark, settings)
    archived_counts = (
        consumer.archived()
        .groupBy("topic", "day")
        .agg(
            expr("count(*) AS archived_records"),
            expr("coalesce(sum(length(msg_value)), 0) AS archived_bytes"),
        )
    )
    stored_counts = (
        consumer.stored()
        .groupBy("topic", utc_day("msg_timestamp").alias("day"))
        .agg(expr("count(*) AS stored_rows"), expr("count(DISTINCT id) AS stored_ids"))
    )
    return archived_counts.join(stored_counts, ["topic", "day"], "full")


def consume_past_lost_offsets(
    spark: SparkSession, data_dir: str, consumers: tuple[str, ...] = ("main", "standby")
) -> DataFrame:
    """Restart consumers from their committed offsets and count the offsets missing from the log."""
    folder = run_folder(spark, "past-lost-offsets")
    offset_bounds = materialize(get_offset_bounds(read_topic(spark, data_dir, TOPIC)))
    batches = filter_committed(read_table(spark, data_dir, "consumer_batches"))
    reports = []
    for name in consumers:
        start_offsets = materialize(
            _get_start_offsets(batches.filter(col("consumer") == name), offset_bounds)
        )
        settings = build_consumer_settings(
            folder / name, retained_log_address(data_dir), keep_position=True
        )
        stored = _run_consumer(spark, settings, positions=start_offsets).stored()
        progress = write_table(
            _compute_progress_since(start_offsets, stored), folder / name / "positions"
        )
        reports.append(progress.select(lit(name).alias("consumer"), "*").drop("topic"))
    return reduce(DataFrame.unionByName, reports)


def _get_start_offsets(batches: DataFrame, offset_bounds: DataFrame) -> DataFrame:
    committed_offsets = batches.groupBy(*PARTITION).agg(
        expr("max(until_offset) AS reached")
    )
    return offset_bounds.join(committed_offsets, list(PARTITION), "left").selectExpr(
        *PARTITION, "coalesce(reached, lowest) AS start_offset"
    )


def _compute_progress_since(start_offsets: DataFrame, stored: DataFrame) -> DataFrame:
    counts = stored.groupBy(*PARTITION).agg(
        expr("max(msg_offset) + 1 AS next_offset"),
        expr("count(*) AS stored_rows"),
        expr("count(id) AS rows_with_id"),
    )
    return (
        start_offsets.join(counts, list(PARTITION), "left")
        .fillna(0, ["stored_rows", "rows_with_id"])
        .withColumn("next_offset", coalesce("next_offset", "start_offset"))
        .selectExpr("*", "next_offset - start_offset - stored_rows AS lost_offsets")
    )


def with_channel_metadata(posts: DataFrame, channels: DataFrame) -> DataFrame:
    """Enrich posts with channel directory metadata, keeping posts that have no match."""
    channel_metadata = channels.selectExpr(
        "display_name AS subreddit", "true AS listed", "category", "subscribers"
    )
    return posts.join(channel_metadata, "subreddit", "left").selectExpr(
        *posts.columns,
        "listed IS NOT NULL AS listed",
        "category",
        "subscribers",
        "if(subscribers > 0, 1000D * score / subscribers, NULL) AS score_per_thousand",
    )


def stream_enrich_with_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each message with channel category, subscribers and score per 1,000 subscribers."""
    channels = read_channel_directory(spark, data_dir)
    settings = build_consumer_settings(
        run_folder(spark, "enrich"), retained_log_address(data_dir), keep_position=True
    )
    consumer = _run_consumer(
        spark, settings, enrich=lambda posts: with_channel_metadata(posts, channels)
    )
    return consumer.stored().select(
        *POSITIONED_POST_COLUMNS,
        "listed",
        "category",
        "subscribers",
        "score_per_thousand",
    )


def consume_without_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply removal notices during ingestion so that a replay cannot restore removed posts."""
    notices = read_table(spark, data_dir, "removals")

    def moderate_posts(posts: DataFrame) -> DataFrame:
        allowed_posts = apply_moderation(posts, notices).filter("NOT removed")
        return allowed_posts.selectExpr(*posts.columns, "erased AS author_erased")

    folder = run_folder(spark, "moderated")
    settings = build_consumer_settings(
        folder, retained_log_address(data_dir), keep_position=True
    )
    stored = _run_consumer(spark, settings, finish=moderate_posts).stored()
    return stored.select(*POSITIONED_POST_COLUMNS, "author_erased")
