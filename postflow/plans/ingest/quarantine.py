"""Quarantine corrupt messages and reprocess those that can be repaired."""

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.codec import stamp
from postflow.plans.ingest.common import (
    EXACTLY_ONCE_SETTINGS,
    POSITIONED_POST_COLUMNS,
    retained_log_address,
    build_consumer_settings,
)
from postflow.plans.ingest.payloads import repaired
from postflow.schemas import (
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    POST_FIELDS,
    select_fields,
)
from postflow.sinks.collections import Collection
from postflow.storage import run_folder
from postflow.streaming.consumer import Consumer


def _run_validating_consumer(spark: SparkSession, data_dir: str) -> Consumer:
    folder = run_folder(spark, "quarantine")
    settings = build_consumer_settings(
        folder,
        retained_log_address(data_dir),
        quarantine=f"{folder}/quarantine",
        **EXACTLY_ONCE_SETTINGS,
    )
    consumer = Consumer(spark, settings)
    consumer.run()
    return consumer


def consume_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed and mistyped messages as is, and report each record's destination."""
    consumer = _run_validating_consumer(spark, data_dir)
    accepted = consumer.stored().selectExpr(
        *POSITIONED_POST_COLUMNS, "'collection' AS destination"
    )
    rejected = consumer.quarantined().selectExpr(
        "msg_partition",
        "msg_offset",
        "'quarantine' AS destination",
        "fault",
        "length(msg_value) AS payload_bytes",
    )
    return rejected.unionByName(accepted, allowMissingColumns=True)


def reprocess_quarantined(quarantined: DataFrame, collection: Collection) -> None:
    """Repair quarantined records and append those that have an id and are not already stored."""
    posts = repaired(quarantined).filter("id IS NOT NULL").distinct()
    stored_positions = collection.read(
        select_fields(ENVELOPE_SCHEMA, *POSITION_COLUMNS)
    )
    collection.append(
        stamp(posts.join(stored_positions, list(POSITION_COLUMNS), "left_anti"))
    )


def readmit_quarantined_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the consumer's quarantined records and report whether each was recovered."""
    consumer = _run_validating_consumer(spark, data_dir)
    reprocess_quarantined(consumer.quarantined(), consumer.collection)
    outcomes = consumer.quarantined().join(
        consumer.stored(), list(POSITION_COLUMNS), "left"
    )
    return outcomes.selectExpr(
        "msg_partition",
        "msg_offset",
        "fault",
        "id IS NOT NULL AS readmitted",
        *POST_FIELDS,
    )
