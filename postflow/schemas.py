"""Explicit schemas for posts, messages and stored tables. Schemas are never inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# Flattened post schema written by consumers.
POST_SCHEMA = _record(
    id=_TEXT, title=_TEXT, author=_TEXT, subreddit=_TEXT, score=_INT, num_comments=_INT
)
POST_FIELDS = tuple(POST_SCHEMA.names)

# Key order in the message payload, which differs from the stored column order.
MESSAGE_KEYS = ("id", "title", "author", "score", "num_comments", "subreddit")

# Nested post schema returned by the source site.
SITE_POST_SCHEMA = _record(
    id=_TEXT,
    title=_TEXT,
    author=_record(name=_TEXT),
    score=_INT,
    num_comments=_INT,
    subreddit=_record(display_name=_TEXT),
)
OBSERVATION_SCHEMA = StructType(
    [*SITE_POST_SCHEMA, *_record(created_at=_TIME, fetched_at=_TIME)]
)

ENVELOPE_SCHEMA = _record(
    topic=_TEXT,
    msg_partition=_INT,
    msg_offset=_LONG,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_timestamp=_TIME,
    msg_timestamp_type=_INT,
)
PARTITION = ("topic", "msg_partition")
POSITION_COLUMNS = (*PARTITION, "msg_offset")

DOCUMENT_SCHEMA = StructType(
    [
        *_record(object_id=_TEXT),
        *POST_SCHEMA,
        *_record(processing_time=_TIME, time_stamp=_TIME),
    ]
)

TABLE_SCHEMAS = {
    "feed_posts": OBSERVATION_SCHEMA,
    "feed_lines": _record(line_id=_LONG, file_name=_TEXT, raw_line=_TEXT),
    "topic_records": ENVELOPE_SCHEMA,
    "delivery_acks": _record(
        post_id=_TEXT,
        topic=_TEXT,
        msg_partition=_INT,
        msg_offset=_LONG,
        error_code=_TEXT,
        reported_at=_TIME,
    ),
    "consumer_batches": _record(
        batch_id=_LONG,
        consumer=_TEXT,
        topic=_TEXT,
        msg_partition=_INT,
        from_offset=_LONG,
        until_offset=_LONG,
        batch_time=_TIME,
        outcome=_TEXT,
    ),
    "stored_posts": DOCUMENT_SCHEMA,
    "removals": _record(
        removal_id=_LONG, post_id=_TEXT, author=_TEXT, reason=_TEXT, noticed_at=_TIME
    ),
    "channels": _record(
        display_name=_TEXT, category=_TEXT, subscribers=_LONG, watched=BooleanType()
    ),
}
