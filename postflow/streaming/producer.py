"""The producer: stream the feed, flatten each post and publish it as a JSON message."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from postflow.functions.text import content_hash
from postflow.operators.codec import encode, flatten
from postflow.settings import ProducerSettings
from postflow.sinks.console import print_preview
from postflow.sources.feed import stream_feed
from postflow.sources.topics import DeliveryGuarantees, Topics, open_topics
from postflow.storage import Saved
from postflow.streaming.runner import BatchFunction, StreamJob, get_idempotency_token
from postflow.streaming.state import deduplicate_stream

logger = logging.getLogger(__name__)


def deliver(topics: Topics, messages: DataFrame, token: str) -> None:
    """Publish messages, block until all are delivered, and log one line per topic partition."""
    try:
        delivery_reports = topics.publish(messages, token)
    except Exception as exc:
        logger.error("delivery %s failed: %s", token, exc)
        raise
    for topic, partition, count, first_offset, last_offset in sorted(
        delivery_reports.collect()
    ):
        destination = topic if partition is None else f"{topic}[{partition}]"
        offsets = (
            ""
            if first_offset is None
            else f" at offsets {first_offset} to {last_offset}"
        )
        logger.info("delivered %d messages to %s%s", count, destination, offsets)


def make_topic_sink(topics: Topics, preview: bool = False) -> BatchFunction:
    """Return a sink that publishes each batch of messages synchronously."""

    def send(batch_df: DataFrame, batch_id: int) -> None:
        deliver(topics, batch_df, get_idempotency_token(batch_df, batch_id))

    def preview_and_send(batch_df: DataFrame, batch_id: int) -> None:
        materialized = Saved(batch_df)
        payloads = materialized.rows.selectExpr("topic", "string(msg_value) AS payload")
        print_preview(payloads, f"batch {batch_id}", materialized.count)
        send(materialized.rows, batch_id)

    return preview_and_send if preview else send


class Producer:
    """A feed producer. A new instance with the same settings resumes from the checkpoint.

    ``channels``, a DataFrame with a ``display_name`` column, is an optional channel allowlist.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: ProducerSettings,
        channels: DataFrame | None = None,
    ):
        guarantees = DeliveryGuarantees(
            settings.acks, settings.retries, settings.retry_backoff_ms
        )
        self.spark = spark
        self.settings = settings
        self.topics = open_topics(
            spark,
            settings.broker,
            partitions=settings.partitions,
            guarantees=guarantees,
        )
        self._channels = channels

    def run(self) -> None:
        """Publish until caught up or, with ``follow``, until stopped."""
        self.job().run(self.settings.follow)

    def job(self) -> StreamJob:
        settings = self.settings
        sink = make_topic_sink(self.topics, settings.preview)
        interval = settings.pace_seconds
        return StreamJob(
            self.messages(), sink, settings.checkpoint, pace_seconds=interval
        )

    def messages(self) -> DataFrame:
        settings = self.settings
        posts = flatten(
            stream_feed(
                self.spark,
                settings.feed,
                settings.files_per_batch,
                settings.feed_format,
            )
        )
        if settings.channel is not None:
            posts = posts.filter(col("subreddit") == settings.channel)
        if self._channels is not None:
            posts = posts.join(
                self._channels, expr("subreddit = display_name"), "left_semi"
            )
        messages = encode(posts, lit(settings.topic), settings.keyed, settings.layout)
        if settings.changes_only:
            dedup_key = content_hash("msg_value")
            messages = deduplicate_stream(
                messages, dedup_key, forget_after=settings.forget_after
            )
        return messages
