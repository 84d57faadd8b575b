"""Estimate data loss for candidate retention periods and watermark delays from the retained log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros

from postflow.functions.clock import DAY, HOUR, MICROS_PER_SECOND, MINUTE
from postflow.operators.intervals import join_coverage
from postflow.operators.logs import get_committed_intervals, log_order
from postflow.schemas import PARTITION, POSITION_COLUMNS
from postflow.sources.tables import read_table
from postflow.storage import broadcast_if_small

DELAY_LIMITS_SECONDS = (MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY, 3 * DAY, 7 * DAY)


def count_over_limits(
    delays: DataFrame, keys: Sequence[str], limits: Sequence[int]
) -> DataFrame:
    """Count the records per key whose delay in ``micros`` exceeds each limit, given in seconds."""
    counts_sql = ", ".join(
        f"{limit}L, count_if(micros > {limit * MICROS_PER_SECOND})" for limit in limits
    )
    return (
        delays.groupBy(*keys)
        .agg(expr("count(*) AS records"), expr(f"map({counts_sql}) AS counts"))
        .selectExpr(
            *keys, "explode(counts) AS (limit_seconds, lost_records)", "records"
        )
        .selectExpr("*", "lost_records / records AS lost_share")
    )


def compute_commit_delays(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the delay in ``micros`` from each record's send time to each consumer's first commit.

    If a consumer of the topic never committed it, the delay runs to the log's latest timestamp.
    """
    subscriptions = broadcast_if_small(batches.select("consumer", "topic").distinct())
    send_times = records.selectExpr(
        *POSITION_COLUMNS, "unix_micros(msg_timestamp) AS sent"
    )
    expected_reads = send_times.join(subscriptions, "topic")
    committed_reads = join_coverage(
        expected_reads,
        get_committed_intervals(batches),
        ["consumer", *PARTITION],
        "msg_offset",
        expr("unix_micros(min(batch_time)) AS read_at"),
    )
    log_end_micros = records.agg(unix_micros(F.max("msg_timestamp"))).first()[0]
    delay = coalesce(F.min("read_at"), lit(log_end_micros)) - col("sent")
    return (
        committed_reads.unionByName(expected_reads, allowMissingColumns=True)
        .groupBy("consumer", *POSITION_COLUMNS, "sent")
        .agg(delay.alias("micros"))
    )


def size_topic_retention(
    spark: SparkSession, data_dir: str, limits: tuple[int, ...] = DELAY_LIMITS_SECONDS
) -> DataFrame:
    """Count the records that would have expired unread under each candidate retention period."""
    batches = read_table(spark, data_dir, "consumer_batches")
    delays = compute_commit_delays(
        batches, read_table(spark, data_dir, "topic_records")
    )
    return count_over_limits(delays, ["consumer", "topic"], limits)


def compute_lateness(records: DataFrame) -> DataFrame:
    """Compute each record's lateness in ``micros`` behind the latest send time at lower offsets."""
    send_times = records.selectExpr(
        *POSITION_COLUMNS, "unix_micros(msg_timestamp) AS at"
    )
    with_running_max = log_order().max_before(send_times, col("at"), "high_mark")
    return with_running_max.selectExpr(
        *POSITION_COLUMNS, "greatest(high_mark, at) - at AS micros"
    )


def size_watermark_delay(
    spark: SparkSession, data_dir: str, limits: tuple[int, ...] = DELAY_LIMITS_SECONDS
) -> DataFrame:
    """Count the records that would have arrived too late under each candidate watermark delay."""
    return count_over_limits(
        compute_lateness(read_table(spark, data_dir, "topic_records")),
        ["topic"],
        limits,
    )
