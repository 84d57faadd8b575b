"""Fan a topic out into one topic per category, for consumers that need only some channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit, regexp_replace

from postflow.operators.codec import decode
from postflow.plans.ingest.common import retained_log_address
from postflow.schemas import POST_SCHEMA, select_fields
from postflow.settings import TOPIC
from postflow.sources.tables import read_channel_directory
from postflow.sources.topics import FolderTopics, open_topics
from postflow.storage import run_folder
from postflow.streaming.producer import make_topic_sink
from postflow.streaming.runner import StreamJob


def route_by_category(records: DataFrame, channels: DataFrame) -> DataFrame:
    """Route each record unchanged to ``TOPIC.CATEGORY``, falling back to ``TOPIC.other``."""
    categories = channels.selectExpr("display_name AS subreddit", "category")
    # Brokers allow only these characters in topic names.
    suffix = regexp_replace(coalesce("category", lit("other")), "[^A-Za-z0-9._-]", "_")
    return (
        decode(records, select_fields(POST_SCHEMA, "subreddit"))
        .join(categories, "subreddit", "left")
        .withColumn("topic", concat_ws(".", "topic", suffix))
        .select("topic", "msg_key", "msg_value", "msg_timestamp")
    )


def route_topic_by_category(
    spark: SparkSession, data_dir: str, topic: str = TOPIC
) -> DataFrame:
    """Forward each message to the topic for its channel's category and return its destination."""
    folder = run_folder(spark, "routing")
    source = open_topics(spark, retained_log_address(data_dir))
    target = FolderTopics(folder / "topics")
    messages = route_by_category(
        source.stream(topic), read_channel_directory(spark, data_dir)
    )
    StreamJob(messages, make_topic_sink(target), f"{folder}/checkpoint").run()
    return decode(target.read(), select_fields(POST_SCHEMA, "id", "subreddit")).select(
        "topic", "msg_partition", "msg_offset", "msg_timestamp", "id", "subreddit"
    )
