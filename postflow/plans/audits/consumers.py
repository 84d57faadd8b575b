"""Audit consumer lag, sink outages and offset coverage using the consumers' progress log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lead, least

from postflow.functions.clock import utc_day
from postflow.operators.intervals import join_intervals
from postflow.operators.logs import filter_committed
from postflow.operators.ordering import Ordering, block_index
from postflow.schemas import PARTITION, POSITION_COLUMNS
from postflow.sources.tables import read_table
from postflow.storage import materialize


def compute_daily_lag(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer's end-of-day committed offset and pending records per partition.

    The end-of-day offsets split a partition into ranges, each entirely before or entirely after a
    consumer's position. Records are therefore counted once, per range and day, and only those
    counts are joined to the end-of-day offsets.
    """
    dated_records = records.select(
        *POSITION_COLUMNS, "msg_timestamp", utc_day("msg_timestamp").alias("day")
    )
    day_end_offsets = materialize(_get_day_end_offsets(batches, dated_records))
    next_start = lead("start").over(Window.partitionBy(*PARTITION).orderBy("start"))
    offset_ranges = (
        day_end_offsets.selectExpr(*PARTITION, "pending_from AS start", "log_end")
        .distinct()
        .select(*PARTITION, "start", least(next_start, "log_end").alias("end"))
    )
    counts = (
        join_intervals(dated_records, offset_ranges, PARTITION, "msg_offset")
        .groupBy(*PARTITION, "start", "day")
        .agg(expr("count(*) AS records"), expr("min(msg_timestamp) AS oldest"))
    )
    is_pending = expr(
        "sent.topic = ends.topic AND sent.msg_partition = ends.msg_partition"
        " AND sent.day <= ends.day AND sent.start >= ends.pending_from"
    )
    return (
        day_end_offsets.alias("ends")
        .join(counts.alias("sent"), is_pending, "left")
        .groupBy(
            "consumer",
            "ends.topic",
            "ends.msg_partition",
            "ends.day",
            "committed_offset",
        )
        .agg(
            expr("coalesce(sum(records), 0) AS pending_records"),
            expr("min(oldest) AS oldest_pending"),
        )
    )


def _get_day_end_offsets(batches: DataFrame, dated_records: DataFrame) -> DataFrame:
    """Return each consumer's offset at the end of every day on which a partition had traffic."""
    consumer_keys = ["consumer", *PARTITION]
    daily_bounds = (
        dated_records.groupBy(*PARTITION, "day")
        .agg(expr("min(msg_offset) AS lowest"), expr("max(msg_offset) AS highest"))
        .join(batches.select("consumer", "topic").distinct(), "topic")
    )
    daily_commits = (
        filter_committed(batches)
        .groupBy(*consumer_keys, utc_day("batch_time").alias("day"))
        .agg(expr("max(until_offset) AS reached"))
    )
    consumer_window = Window.partitionBy(*consumer_keys)
    committed_offset = F.max("reached").over(consumer_window.orderBy("day"))
    return (
        daily_bounds.join(daily_commits, [*consumer_keys, "day"], "full")
        .withColumns(
            {
                "committed_offset": committed_offset,
                "pending_from": greatest(
                    committed_offset, F.min("lowest").over(consumer_window)
                ),
                "log_end": F.max("highest").over(consumer_window) + 1,
            }
        )
        .filter("lowest IS NOT NULL")
        .select(*consumer_keys, "day", "committed_offset", "pending_from", "log_end")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag per partition at the end of every day."""
    batches = read_table(spark, data_dir, "consumer_batches")
    return compute_daily_lag(batches, read_table(spark, data_dir, "topic_records"))


def find_outages(batches: DataFrame) -> DataFrame:
    """Find each run of consecutive failed batches and count the offsets it skipped.

    Failed batches belong to the same outage if they follow the same last successful batch.
    """
    batch_summaries = materialize(
        filter_committed(batches)
        .distinct()
        .groupBy("consumer", "batch_id")
        .agg(
            expr("bool_and(outcome = 'failed') AS lost"),
            expr("min(batch_time) AS started_at"),
            expr("max(batch_time) AS ended_at"),
            expr("sum(greatest(until_offset - from_offset, 0)) AS offsets"),
        )
    )
    ordering = Ordering(["consumer"], "batch_id", block_index("batch_id"))
    return (
        ordering.max_before(
            batch_summaries, expr("if(lost, NULL, batch_id)"), "last_written"
        )
        .filter("lost")
        .groupBy("consumer", "last_written")
        .agg(
            expr("min(batch_id) AS first_batch"),
            expr("max(batch_id) AS last_batch"),
            expr("count(*) AS batches"),
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(offsets) AS skipped_offsets"),
        )
        .drop("last_written")
    )


def sink_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sink outages, defined as runs of consecutive skipped batches in the progress log."""
    return find_outages(read_table(spark, data_dir, "consumer_batches"))


def find_gaps_and_overlaps(batches: DataFrame) -> DataFrame:
    """Find the offset ranges that a consumer's batch attempts skipped or read more than once.

    A sweep line adds 1 at the start of each range and subtracts 1 at its end. These deltas cancel
    out between contiguous batches, so a healthy log reduces to two rows per partition.
    """
    consumer_keys = ["consumer", *PARTITION]
    deltas = materialize(
        batches.filter("from_offset < until_offset")
        .distinct()
        .selectExpr(
            *consumer_keys, "stack(2, from_offset, 1, until_offset, -1) AS (at, step)"
        )
        .groupBy(*consumer_keys, "at")
        .agg(expr("sum(step) AS step"))
        .filter("step != 0")
    )
    ordering = Ordering(consumer_keys, "at", block_index("at"))
    return (
        ordering.with_previous(ordering.sum_before(deltas, col("step"), "reads"), "at")
        .filter("previous IS NOT NULL AND reads != 1")
        .selectExpr(
            *consumer_keys, "previous.at AS from_offset", "at AS until_offset", "reads"
        )
    )


def offset_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets that a consumer reprocessed (a source of duplicates) or never read."""
    return find_gaps_and_overlaps(read_table(spark, data_dir, "consumer_batches"))
