"""Audits of the retained log: offset gaps, producer inactivity, partition load and payloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    isnotnull,
    lag,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from postflow.functions.clock import MICROS_PER_SECOND, MINUTE, time_bucket, utc_day
from postflow.functions.members import json_type, parse_marked_members, unmark_string
from postflow.functions.text import content_hash
from postflow.operators.codec import decode
from postflow.operators.intervals import join_intervals
from postflow.operators.logs import log_order
from postflow.schemas import (
    PARTITION,
    POSITION_COLUMNS,
    POST_SCHEMA,
    POST_FIELDS,
    select_fields,
)
from postflow.sources.tables import read_table
from postflow.storage import materialize

SILENCE_THRESHOLD_SECONDS = 600


def find_offset_gaps(records: DataFrame, acks: DataFrame) -> DataFrame:
    """Return each offset gap between consecutive records, with its count of acked offsets."""
    with_previous = log_order().with_previous(
        records.select(*POSITION_COLUMNS, "msg_timestamp"),
        "msg_offset",
        "msg_timestamp",
    )
    gaps = materialize(
        with_previous.filter("msg_offset - 1 > previous.msg_offset").selectExpr(
            *PARTITION,
            "previous.msg_offset + 1 AS start",
            "msg_offset AS end",
            "previous.msg_timestamp AS time_before",
            "msg_timestamp AS time_after",
        )
    )
    acked_offsets = acks.filter("error_code IS NULL").select(*POSITION_COLUMNS)
    acked_per_gap = (
        join_intervals(
            acked_offsets,
            gaps.select(*PARTITION, "start", "end"),
            PARTITION,
            "msg_offset",
        )
        .groupBy(*PARTITION, "start")
        .agg(expr("count(DISTINCT msg_offset) AS acked"))
    )
    return gaps.join(acked_per_gap, [*PARTITION, "start"], "left").selectExpr(
        *PARTITION,
        "start AS first_missing",
        "end - 1 AS last_missing",
        "end - start AS missing_offsets",
        "time_before",
        "time_after",
        "coalesce(acked, 0) AS acked_offsets",
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps that consumers silently skip, and the acked messages lost in them."""
    return find_offset_gaps(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "delivery_acks"),
    )


def find_silences(
    records: DataFrame, feed_posts: DataFrame, threshold_seconds: int
) -> DataFrame:
    """Return each topic's idle periods over ``threshold_seconds``, with counts of posts created.

    Such a period cannot fit inside a time bucket of that length, so only each bucket's first and
    last message matter. The sort therefore scales with the time range, not the message volume.
    """
    buckets = records.groupBy(
        "topic", time_bucket("msg_timestamp", threshold_seconds).alias("slot")
    ).agg(
        expr("unix_micros(min(msg_timestamp)) AS end"),
        expr("unix_micros(max(msg_timestamp)) AS last_sent"),
    )
    previous_sent = lag("last_sent").over(Window.partitionBy("topic").orderBy("slot"))
    idle_periods = materialize(
        buckets.select("topic", (previous_sent + 1).alias("start"), "end").filter(
            f"end - start >= {threshold_seconds * MICROS_PER_SECOND}"
        )
    )
    creation_times = feed_posts.selectExpr("id", "unix_micros(created_at) AS created")
    posts_per_period = (
        join_intervals(creation_times, idle_periods, [], "created")
        .groupBy("topic", "start")
        .agg(expr("count(DISTINCT id) AS posts"))
    )
    return idle_periods.join(posts_per_period, ["topic", "start"], "left").selectExpr(
        "topic",
        "timestamp_micros(start - 1) AS silent_from",
        "timestamp_micros(end) AS silent_until",
        f"(end - start + 1) / {MICROS_PER_SECOND} AS silent_seconds",
        "coalesce(posts, 0) AS posts_created",
    )


def producer_silences(
    spark: SparkSession, data_dir: str, seconds: int = SILENCE_THRESHOLD_SECONDS
) -> DataFrame:
    """Report idle periods per topic (over ten minutes by default) and count posts made in them."""
    records = read_table(spark, data_dir, "topic_records")
    return find_silences(records, read_table(spark, data_dir, "feed_posts"), seconds)


def compute_daily_load(records: DataFrame) -> DataFrame:
    """Compute each partition's daily records, bytes, peak rate and ratio to the topic mean."""
    per_minute = (
        records.selectExpr("*", "coalesce(length(msg_value), 0) AS size")
        .groupBy(*PARTITION, time_bucket("msg_timestamp", MINUTE).alias("minute"))
        .agg(
            expr("count(*) AS sent"),
            expr("sum(size) AS bytes"),
            expr("max(size) AS size"),
        )
    )
    day = utc_day(timestamp_seconds(col("minute") * MINUTE))
    per_day = per_minute.groupBy(*PARTITION, day.alias("day")).agg(
        expr("sum(sent) AS records"),
        expr("sum(bytes) AS payload_bytes"),
        expr("max(size) AS largest_payload"),
        expr("max(sent) AS peak_minute_records"),
    )
    topic_mean = avg("records").over(Window.partitionBy("topic", "day"))
    return per_day.withColumn("load_ratio", col("records") / topic_mean)


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic and skew per partition, for sizing topics and consumers."""
    return compute_daily_load(read_table(spark, data_dir, "topic_records"))


def profile_payload_keys(records: DataFrame) -> DataFrame:
    """Return record counts and first/last seen times per topic, top-level key and JSON type.

    Most payloads share a few schemas, so records are aggregated by schema before exploding keys.
    """
    members = parse_marked_members(col("msg_value").cast("string"))
    payload_schema = transform(
        members, lambda m: struct(m.key, json_type(m.value).alias("json_type"))
    )
    schema_stats = records.groupBy("topic", payload_schema.alias("shape")).agg(
        expr("count(*) AS records"),
        expr("min(msg_timestamp) AS first_seen"),
        expr("max(msg_timestamp) AS last_seen"),
    )
    # Deduplicate keys within an object, keeping the type of the last value.
    deduplicate_keys_sql = (
        "if(size(array_distinct(keys)) = size(keys), shape, filter(shape, (member, at) ->"
        " at = size(keys) - array_position(keys, member.key)))"
    )
    return (
        schema_stats.selectExpr("*", "reverse(shape.key) AS keys")
        .selectExpr("*", f"inline({deduplicate_keys_sql})")
        .groupBy("topic", unmark_string(col("key")).alias("key_name"), "json_type")
        .agg(
            expr("sum(records) AS records"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
        .withColumn("in_schema", col("key_name").isin(*POST_FIELDS))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and types observed in payloads, including those the consumer ignores."""
    return profile_payload_keys(read_table(spark, data_dir, "topic_records"))


def classify_traffic(records: DataFrame) -> DataFrame:
    """Count first sends, updates, exact duplicates and records without an id per topic and day.

    No sort is needed: a post counts as a first send on the earliest day it occurs, each distinct
    payload counts as new on its earliest day, and all other records with an id are duplicates.
    """
    payload_counts = materialize(
        decode(records, select_fields(POST_SCHEMA, "id"))
        .withColumn("payload", when(isnotnull("id"), content_hash("msg_value")))
        .groupBy("topic", "id", "payload", utc_day("msg_timestamp").alias("day"))
        .agg(expr("count(*) AS records"))
    )

    def get_first_occurrences(flag_column: str, key_column: str) -> DataFrame:
        grouped = payload_counts.filter("id IS NOT NULL").groupBy("topic", key_column)
        return grouped.agg(expr("min(day) AS day")).selectExpr(
            "topic", "day", f"1 AS {flag_column}"
        )

    return (
        payload_counts.selectExpr(
            "topic", "day", "records", "if(id IS NULL, records, 0) AS without_id"
        )
        .unionByName(
            get_first_occurrences("new_payloads", "payload"), allowMissingColumns=True
        )
        .unionByName(get_first_occurrences("new_posts", "id"), allowMissingColumns=True)
        .groupBy("topic", "day")
        .agg(
            expr("sum(records) AS records"),
            expr("sum(without_id) AS without_id"),
            expr("sum(records - without_id) - count(new_payloads) AS repeats"),
            expr("count(new_payloads) - count(new_posts) AS updates"),
            expr("count(new_posts) AS first_sends"),
        )
    )


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily traffic into new posts, updates and duplicates."""
    return classify_traffic(read_table(spark, data_dir, "topic_records"))
