"""Audit the producers' delivery reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from postflow.functions.clock import utc_day
from postflow.operators.codec import decode
from postflow.operators.logs import get_offset_bounds
from postflow.schemas import PARTITION, POSITION_COLUMNS, POST_SCHEMA, select_fields
from postflow.sources.tables import read_table
from postflow.storage import broadcast_if_small


def summarise_deliveries(acks: DataFrame) -> DataFrame:
    """Count deliveries and failures per topic partition, ignoring duplicate reports."""
    outcomes = (
        acks.distinct()
        .groupBy(*PARTITION, "error_code")
        .agg(
            expr("count(*) AS reports"),
            expr("count(DISTINCT post_id) AS posts"),
            expr("min(msg_offset) AS lowest"),
            expr("max(msg_offset) AS highest"),
        )
        .selectExpr("*", "error_code IS NULL AS arrived")
    )
    return outcomes.groupBy(*PARTITION).agg(
        expr("sum(if(arrived, reports, 0)) AS delivered"),
        expr("sum(if(arrived, 0, reports)) AS failed"),
        expr("sum(if(arrived, posts, 0)) AS delivered_posts"),
        expr("min(lowest) FILTER (WHERE arrived) AS first_offset"),
        expr("max(highest) FILTER (WHERE arrived) AS last_offset"),
        expr("sum(if(arrived, 0, reports)) / sum(reports) AS failure_rate"),
        expr("min_by(error_code, (arrived, -reports, error_code)) AS top_error"),
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery counts, offset ranges, failures and the top error per topic partition."""
    return summarise_deliveries(read_table(spark, data_dir, "delivery_acks"))


def classify_deliveries(acks: DataFrame, records: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each successful delivery report, based on the record at its offset.

    ``confirmed``    the record contains the reported post.
    ``other_post``   the record contains a different post.
    ``unreadable``   the payload has no id.
    ``expired``      there is no record, and the offset precedes the partition's oldest record.
    ``missing``      there is no record, and retention does not explain it.
    ``no_position``  the report lacks a partition or an offset, so it cannot be verified.
    """
    successful_acks = acks.filter("error_code IS NULL").distinct()
    decoded_records = decode(records, select_fields(POST_SCHEMA, "id")).selectExpr(
        *POSITION_COLUMNS, "id", "true AS retained"
    )
    verdict = """
        CASE WHEN msg_partition IS NULL OR msg_offset IS NULL THEN 'no_position'
             WHEN id = post_id THEN 'confirmed'
             WHEN id != post_id THEN 'other_post'
             WHEN retained THEN 'unreadable'
             WHEN msg_offset < lowest THEN 'expired'
             ELSE 'missing' END AS verdict
    """
    return (
        successful_acks.join(decoded_records, list(POSITION_COLUMNS), "left")
        .join(broadcast_if_small(get_offset_bounds(records)), list(PARTITION), "left")
        .selectExpr(*acks.columns, verdict)
    )


def verify_delivery_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per day whether acknowledged messages are present in the log."""
    classified = classify_deliveries(
        read_table(spark, data_dir, "delivery_acks"),
        read_table(spark, data_dir, "topic_records"),
    )
    return classified.groupBy(
        "topic", utc_day("reported_at").alias("day"), "verdict"
    ).agg(expr("count(*) AS reports"), expr("count(DISTINCT post_id) AS posts"))
