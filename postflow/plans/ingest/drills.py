"""Simulate restarts, upgrades and sink failures on the retained log, and report what is stored.

Each drill runs the standard consumer on a copy of the log. Faults are injected by wrapping its
``store`` step, so the consumer needs no drill-specific code.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, expr, lit

from postflow.plans.ingest.common import (
    EXACTLY_ONCE_SETTINGS,
    POSITIONED_POST_COLUMNS,
    build_consumer_settings,
)
from postflow.schemas import POST_FIELDS
from postflow.settings import TOPIC, ConsumerSettings
from postflow.sources.tables import read_topic
from postflow.storage import empty_frame, run_folder
from postflow.streaming.consumer import Consumer
from postflow.streaming.deliveries import ChunkQueue, stage_by_offset_range
from postflow.streaming.runner import BatchFunction

logger = logging.getLogger(__name__)

INJECTED_FAULT_MESSAGE = "sink failure raised by a drill"
_BATCHED_POST_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "int(batch_id) AS batch_no",
    *POST_FIELDS,
)


def fail_before_write(store: BatchFunction, at_batch: int) -> BatchFunction:
    """Wrap ``store`` to raise before writing batch ``at_batch``."""

    def store_with_fault(batch: DataFrame, batch_id: int) -> None:
        if batch_id == at_batch:
            raise ConnectionError(INJECTED_FAULT_MESSAGE)
        store(batch, batch_id)

    return store_with_fault


def fail_during_write(store: BatchFunction, at_batch: int) -> BatchFunction:
    """Wrap ``store`` to fail mid-write at the highest offset of batch ``at_batch``."""

    def store_with_fault(batch: DataFrame, batch_id: int) -> None:
        if batch_id == at_batch:
            max_offset = batch.agg(F.max("msg_offset")).first()[0]
            batch = batch.filter(
                assert_true(
                    col("msg_offset") < max_offset, INJECTED_FAULT_MESSAGE
                ).isNull()
            )
        store(batch, batch_id)

    return store_with_fault


def fail_after_write(store: BatchFunction, at_batch: int) -> BatchFunction:
    """Wrap ``store`` to raise after fully writing batch ``at_batch``, simulating a lost ack."""

    def store_with_fault(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        if batch_id == at_batch:
            raise TimeoutError(INJECTED_FAULT_MESSAGE)

    return store_with_fault


@contextmanager
def _suppress_injected_fault() -> Iterator[None]:
    """Suppress a streaming query failure caused by an injected fault. Other errors propagate."""
    try:
        yield
    except StreamingQueryException as error:
        if INJECTED_FAULT_MESSAGE not in str(error):
            raise
        logger.warning("the consumer stopped: %s", INJECTED_FAULT_MESSAGE)


def _set_up_drill(
    spark: SparkSession, data_dir: str, portions: int, **overrides: Any
) -> tuple[ChunkQueue, ConsumerSettings]:
    chunks = stage_by_offset_range(read_topic(spark, data_dir, TOPIC), portions)
    folder = run_folder(spark, "drill")
    # Disable the byte limit so that each chunk is processed as a single batch.
    settings = build_consumer_settings(
        folder, chunks.inbox, keep_position=True, batch_bytes=None
    )
    return chunks, replace(settings, **overrides)


def _run_numbered_consumer(
    spark: SparkSession, settings: ConsumerSettings, run_number: int
) -> Consumer:
    consumer = Consumer(
        spark,
        settings,
        enrich=lambda posts: posts.withColumn("run_no", lit(run_number)),
    )
    consumer.run()
    return consumer


def consume_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop halfway through the log and restart twice, without reprocessing or losing records."""
    chunks, settings = _set_up_drill(spark, data_dir, portions=2)
    for run_number in (1, 2, 3):
        chunks.release()
        consumer = _run_numbered_consumer(spark, settings, run_number)
    return consumer.stored().select(
        *POSITIONED_POST_COLUMNS, "run_no", "processing_time"
    )


def consume_with_widened_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart halfway from the same checkpoint with two new fields, which older documents lack."""
    chunks, base_settings = _set_up_drill(spark, data_dir, portions=2)
    widened_settings = replace(
        base_settings, extra_fields="flair string, over_18 boolean"
    )
    for run_number, settings in enumerate((base_settings, widened_settings), start=1):
        chunks.release()
        consumer = _run_numbered_consumer(spark, settings, run_number)
    return consumer.stored().select(
        "msg_partition", "msg_offset", "run_no", *POST_FIELDS, "flair", "over_18"
    )


def consume_skip_failed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the second of three batch writes in ``skip`` mode, permanently losing that batch."""
    chunks, settings = _set_up_drill(spark, data_dir, portions=3, on_error="skip")
    consumer = Consumer(spark, settings)
    chunks.feed(consumer.job(fail_before_write(consumer.store, at_batch=1)))
    consumer.run()
    return consumer.stored().selectExpr(*_BATCHED_POST_COLUMNS, "processing_time")


def consume_fail_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sink's ack for the second of three batches in ``fail`` mode, storing it twice."""
    chunks, settings = _set_up_drill(
        spark, data_dir, portions=3, on_error="fail", stamp_column="time_stamp"
    )
    consumer = Consumer(spark, settings)
    with _suppress_injected_fault():
        chunks.feed(consumer.job(fail_after_write(consumer.store, at_batch=1)))
    chunks.feed(consumer.job())
    return consumer.stored().selectExpr(*_BATCHED_POST_COLUMNS, "time_stamp")


def consume_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail during one write and after another, and still store every record exactly once."""
    chunks, settings = _set_up_drill(
        spark, data_dir, portions=3, **EXACTLY_ONCE_SETTINGS
    )
    consumer = Consumer(spark, settings)
    for at_batch, inject_fault in enumerate((fail_during_write, fail_after_write)):
        with _suppress_injected_fault():
            chunks.feed(consumer.job(inject_fault(consumer.store, at_batch)))
    chunks.feed(consumer.job())
    return consumer.stored().select(*POSITIONED_POST_COLUMNS, "processing_time")


def consume_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of three batches and an empty one, with a running total of stored rows."""
    chunks, settings = _set_up_drill(spark, data_dir, portions=3)
    consumer = Consumer(spark, settings)
    job = consumer.job()
    chunks.feed(job)
    job.handle(empty_frame(spark, job.rows.schema), 3)

    stored_counts = (
        consumer.stored().groupBy("batch_id").agg(expr("count(*) AS stored"))
    )
    stored_total = expr("sum(coalesce(stored, 0))").over(Window.orderBy("batch_id"))
    return (
        consumer.log.read()
        .join(stored_counts, "batch_id", "left")
        .withColumn("stored_total", stored_total)
        .selectExpr(
            "int(batch_id) AS batch_no",
            "record_count",
            "all_null_count",
            "status",
            "stored_total",
        )
    )
