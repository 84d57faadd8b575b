"""Batch jobs that decode, encode, preview and repair payloads without a shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType

from postflow.functions.members import (
    STRING_MARKER,
    NUMBER_MARKER,
    get_last_member_value,
    parse_literal_members,
    parse_json_members,
    unmark_string,
)
from postflow.functions.wire import indented_json
from postflow.operators.codec import decode, flatten
from postflow.schemas import POSITION_COLUMNS, POST_SCHEMA, POST_FIELDS
from postflow.settings import TOPIC
from postflow.sinks.console import PREVIEW_ROW_LIMIT, print_preview
from postflow.sources.tables import read_table, read_topic
from postflow.storage import materialize, run_folder, write_table


def decode_with_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the entire retained log, including each record's position and payload state."""
    decoded = decode(read_table(spark, data_dir, "topic_records"))
    return decoded.select(
        *POSITION_COLUMNS, "msg_timestamp", "payload_state", *POST_FIELDS
    )


def encode_wire_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the feed as indented ASCII JSON, for byte-level comparison with old messages."""
    posts = flatten(read_table(spark, data_dir, "feed_posts"))
    payloads = posts.select("id", "fetched_at", indented_json().alias("payload"))
    return payloads.withColumn("payload_bytes", octet_length("payload"))


def preview_posts(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Print and return a topic's record count and first twenty records, decoding only those."""
    records = read_topic(spark, data_dir, topic)
    sort_columns = ("msg_partition", "msg_offset")
    record_count = records.count()
    first_records = (
        records.select(*sort_columns, "msg_value")
        .sort(*sort_columns)
        .limit(PREVIEW_ROW_LIMIT)
    )
    posts = decode(materialize(first_records)).select(*sort_columns, *POST_FIELDS)
    print_preview(posts.sort(*sort_columns), topic, record_count)
    return posts.withColumn("batch_rows", lit(record_count).cast("long"))


def repaired(records: DataFrame) -> DataFrame:
    """Return the position and repaired post wherever lenient and standard parsing differ.

    Lenient parsing unwraps single-object arrays, matches keys ignoring ASCII case, extracts the
    name from an author object, and accepts digit strings or any whole-valued number as counts.
    """
    text = col("msg_value").cast("string")
    candidates = decode(records).filter(
        expr("payload_state IN ('malformed', 'mistyped') OR startswith(author, '{')")
        | _may_have_uppercase_key(text)
    )
    elements = from_json(text, "array<string>")
    is_single_object_array = text.rlike(r"^\s*\[\s*\{") & (size(elements) == 1)
    unwrapped = candidates.select(
        *POSITION_COLUMNS,
        struct(*POST_FIELDS).alias("_ordinary"),
        # The parser reads only the first JSON value, so the closing bracket can stay.
        when(is_single_object_array, regexp_replace(text, r"^\s*\[", ""))
        .otherwise(text)
        .alias("_object"),
    )
    parsed = unwrapped.withColumn(
        "_plain", parse_json_members(col("_object"))
    ).withColumn(
        "_marked", when(isnotnull("_plain"), parse_literal_members(col("_object")))
    )
    lenient_post = struct(
        *(_extract_lenient_value(name).alias(name) for name in POST_FIELDS)
    )
    return (
        parsed.withColumn("_forgiving", explode(array(lenient_post)))
        .filter("NOT _forgiving <=> _ordinary")
        .select(*POSITION_COLUMNS, "_forgiving.*")
    )


def _may_have_uppercase_key(text: Column) -> Column:
    """Return false only if no key contains an uppercase ASCII letter, literal or escaped."""
    return text.rlike(r"""[A-Z][A-Za-z_]{0,11}+(?:["']\s*+:|\\u00[5-7])|\\u00[45]""")


def _extract_lenient_value(field_name: str) -> Column:
    marked_value = get_last_member_value(
        "_marked", STRING_MARKER + field_name, any_case=True
    )
    if not isinstance(POST_SCHEMA[field_name].dataType, StringType):
        literal = regexp_extract(
            marked_value, rf"^(?:{NUMBER_MARKER}|{STRING_MARKER}(?=-?[0-9]+\z))(.+)", 1
        )
        return when(_is_integral(literal), literal.try_cast("double").try_cast("int"))
    plain_value = get_last_member_value("_plain", field_name, any_case=True)
    if field_name != "author":
        return plain_value
    author_name = from_json(marked_value, f"`{STRING_MARKER}name` string")[
        STRING_MARKER + "name"
    ]
    return when(marked_value.startswith("{"), unmark_string(author_name)).otherwise(
        plain_value
    )


def _is_integral(literal: Column) -> Column:
    """Return true if a numeric literal has no fractional part after applying its exponent."""
    digits = regexp_replace(literal, r"[eE].*|[-.]", "")
    significant_digits = length(rtrim(digits, lit("0")))
    decimal_places = length(regexp_extract(literal, r"\.([0-9]+)", 1))
    exponent = coalesce(
        regexp_extract(literal, "[eE](.+)", 1).try_cast("double"), lit(0)
    )
    return (significant_digits == 0) | (
        length(digits) - significant_digits + exponent >= decimal_places
    )


def repair_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the values that standard decoding loses and lenient parsing recovers."""
    posts = repaired(read_table(spark, data_dir, "topic_records"))
    return write_table(posts, run_folder(spark, "repair") / "repaired")
