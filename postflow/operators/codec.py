"""Serialize site posts to messages and deserialize them, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from postflow.functions.members import (
    STRING_MARKER,
    get_last_member_value,
    parse_marked_members,
)
from postflow.functions.wire import JSON_FORMATTERS
from postflow.schemas import POST_SCHEMA

# States of non-empty payloads that could not be fully parsed.
DECODE_ERRORS = ("malformed", "mistyped")


def flatten(site_posts: DataFrame) -> DataFrame:
    """Replace the author and subreddit structs with their names, or null if the struct is null."""
    return site_posts.withColumns(
        {"author": col("author.name"), "subreddit": col("subreddit.display_name")}
    )


def encode(
    posts: DataFrame, topic: Column, keyed: bool = False, layout: str = "compact"
) -> DataFrame:
    """Serialize each flattened post to ``topic``, ``msg_key`` and a UTF-8 JSON ``msg_value``."""
    key = col("id") if keyed else lit(None)
    return posts.select(
        topic.alias("topic"),
        key.cast("binary").alias("msg_key"),
        JSON_FORMATTERS[layout]().cast("binary").alias("msg_value"),
    )


def decode(
    records: DataFrame, schema: StructType = POST_SCHEMA, payload: str = "msg_value"
) -> DataFrame:
    """Parse each payload into the schema's fields and a ``payload_state``. No records are dropped.

    ``empty``      null or whitespace; all fields are null.
    ``malformed``  anything else that is not a complete JSON object; all fields are null.
    ``mistyped``   a field has a value of the wrong type; only that field is null.
    ``ok``         any other object. Missing keys become null and unknown keys are ignored.

    Valid payloads are parsed once. Only those that ``from_json`` flags as corrupt are parsed
    again, to distinguish malformed JSON from a type mismatch.
    """
    parse_schema = StructType([*schema, StructField("_doubtful", StringType())])
    parsed = from_json(
        col(payload).cast("string"),
        parse_schema,
        {"columnNameOfCorruptRecord": "_doubtful"},
    )
    is_valid = expr("_post._doubtful IS NULL")
    is_well_formed = expr("_members IS NOT NULL")

    fields, any_mismatch = {}, lit(False)
    for field in schema:
        is_readable = is_well_formed
        if not isinstance(field.dataType, StringType):
            type_mismatch = _has_type_mismatch(field)
            is_readable = is_well_formed & ~type_mismatch
            any_mismatch = any_mismatch | type_mismatch
        fields[field.name] = when(is_valid | is_readable, col(f"_post.{field.name}"))
    state = (
        when(isnull("_post"), "empty")
        .when(is_valid, "ok")
        .when(~is_well_formed, "malformed")
        .when(any_mismatch, "mistyped")
        .otherwise("ok")
    )
    # The generator blocks predicate pushdown, so downstream filters never reparse the payload.
    return (
        records.withColumn("_post", explode(array(parsed)))
        .withColumn("_members", parse_marked_members(col("_post._doubtful")))
        .withColumns({"payload_state": state, **fields})
        .drop("_post", "_members")
    )


def _has_type_mismatch(field: StructField) -> Column:
    """Check whether a field's last value in the payload is non-null and of the wrong type."""
    value = get_last_member_value("_members", STRING_MARKER + field.name)
    if isinstance(field.dataType, StructType):
        matches_type = value.startswith("{")
    elif isinstance(field.dataType, BooleanType):
        matches_type = value.isin("true", "false")
    elif isinstance(field.dataType, IntegerType | LongType | DoubleType):
        matches_type = value.try_cast(field.dataType).isNotNull()
    else:
        raise ValueError(f"cannot decode {field.simpleString()}: unsupported type")
    return value.isNotNull() & ~matches_type


def stamp(df: DataFrame, column: str = "processing_time") -> DataFrame:
    """Add the processing time. In a stream it is constant per micro-batch and stable on replay."""
    return df.withColumn(column, current_timestamp())
