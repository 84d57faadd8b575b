"""Run the producer over the stored feed."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.codec import decode
from postflow.plans.ingest.common import build_consumer_settings
from postflow.schemas import POST_FIELDS
from postflow.settings import ProducerSettings
from postflow.sources.tables import read_channel_directory, read_table, table_path
from postflow.storage import Folder, run_folder
from postflow.streaming.deliveries import stage_by_fetch_time
from postflow.streaming.producer import Producer
from postflow.streaming.relay import relay

CHANNEL = "politics"


def _build_producer_settings(
    folder: Folder, feed: Folder | str, **overrides: Any
) -> ProducerSettings:
    return ProducerSettings(
        feed=str(feed),
        broker=f"{folder}/topics",
        checkpoint=f"{folder}/checkpoint",
        **overrides,
    )


def publish_feed_to_topic(
    spark: SparkSession, data_dir: str, channel: str = CHANNEL
) -> DataFrame:
    """Publish one channel's feed records to a new topic and return that topic's messages."""
    feed_path = table_path(data_dir, "feed_posts")
    producer = Producer(
        spark,
        _build_producer_settings(
            run_folder(spark, "publish"), feed_path, channel=channel
        ),
    )
    producer.run()
    messages = decode(producer.topics.read())
    return messages.selectExpr("topic", "string(msg_value) AS payload", *POST_FIELDS)


def publish_changes_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish changes in watched channels, keyed by post id and deduplicated across a restart."""
    chunks = stage_by_fetch_time(read_table(spark, data_dir, "feed_posts"), portions=2)
    watched_channels = read_channel_directory(spark, data_dir).filter("watched")
    folder = run_folder(spark, "publish-changes")
    settings = _build_producer_settings(
        folder, chunks.inbox, keyed=True, changes_only=True
    )
    producer = Producer(spark, settings, channels=watched_channels)
    while chunks.release():
        producer.run()
    return decode(producer.topics.read()).selectExpr(
        "string(msg_key) AS message_key", *POST_FIELDS
    )


def feed_to_collection_end_to_end(
    spark: SparkSession, data_dir: str, channel: str = CHANNEL
) -> DataFrame:
    """Stream one channel's feed records through a topic into a collection, preserving values."""
    folder = run_folder(spark, "relay")
    producer_settings = _build_producer_settings(
        folder, table_path(data_dir, "feed_posts"), channel=channel
    )
    return relay(
        spark,
        producer_settings,
        build_consumer_settings(folder, producer_settings.broker),
    ).stored()
