"""Rekey unkeyed topics into one compacted topic that holds each post's latest message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from postflow.operators.codec import decode
from postflow.operators.picking import greatest_row
from postflow.schemas import (
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    POST_SCHEMA,
    select_fields,
)
from postflow.sources.tables import read_table
from postflow.sources.topics import FolderTopics
from postflow.storage import run_folder, unique_name

_LINEAGE_COLUMNS = {
    "topic": "source_topic",
    "msg_partition": "source_partition",
    "msg_offset": "source_offset",
}


def rekey_latest_messages(records: DataFrame, topic: str) -> DataFrame:
    """Return each post's latest message, keyed by post id and routed to ``topic``, with lineage."""
    decoded = decode(records, select_fields(POST_SCHEMA, "id")).filter("id IS NOT NULL")
    order_cols = ["msg_timestamp", *POSITION_COLUMNS]
    return (
        greatest_row(decoded.select("id", *order_cols, "msg_value"), ["id"], order_cols)
        .withColumnsRenamed(_LINEAGE_COLUMNS)
        .withColumns({"topic": lit(topic), "msg_key": col("id").cast("binary")})
        .drop("id")
    )


def rekey_topic_by_post(
    spark: SparkSession, data_dir: str, topic: str = "posts_by_id", partitions: int = 16
) -> DataFrame:
    """Publish each post's latest message to a keyed topic in time order, and list the offsets."""
    target = FolderTopics(run_folder(spark, "rekey") / "topics", partitions)
    messages = rekey_latest_messages(
        read_table(spark, data_dir, "topic_records"), topic
    )
    target.publish(messages, unique_name())
    read_schema = StructType(
        [*ENVELOPE_SCHEMA, *select_fields(messages.schema, *_LINEAGE_COLUMNS.values())]
    )
    return target.folder.read(read_schema).selectExpr(
        "string(msg_key) AS id",
        *_LINEAGE_COLUMNS.values(),
        "msg_timestamp",
        "length(msg_value) AS payload_bytes",
        "msg_partition AS new_partition",
        "msg_offset AS new_offset",
    )
