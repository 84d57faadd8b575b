"""Streaming views of message traffic: payload error rates, deduplication and late records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_micros, window
from pyspark.sql.types import StructType

from postflow.functions.clock import MICROS_PER_SECOND, MINUTE
from postflow.functions.text import content_hash
from postflow.operators.codec import decode
from postflow.operators.logs import log_order
from postflow.schemas import (
    ENVELOPE_SCHEMA,
    PARTITION,
    POSITION_COLUMNS,
    POST_SCHEMA,
    select_fields,
)
from postflow.settings import TOPIC
from postflow.sinks.collections import FolderCollection
from postflow.sinks.versioned import KeyedTable, VersionedTable
from postflow.storage import Folder, commit_once, drain_batch, broadcast_if_small
from postflow.streaming.state import deduplicate_stream
from postflow.streaming.views.base import LiveView

logger = logging.getLogger(__name__)


class FaultRates(LiveView):
    """Invalid payload counts per topic over one-hour windows that slide every 15 minutes.

    A window triggers an alert when at least two, and more than 10%, of its payloads are invalid.
    The streaming state is four counters per topic and window.
    """

    output_mode = "update"
    _BAD = ("empty", "malformed", "mistyped")

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = KeyedTable(
            folder / "windows",
            "topic string, window_start timestamp, records long, empty_count long,"
            " malformed_count long, mistyped_count long, alert boolean",
            keys=["topic", "window_start"],
        )

    def plan(self, records_df: DataFrame) -> DataFrame:
        count_exprs = (
            expr(f"count_if(payload_state = '{state}') AS {state}_count")
            for state in self._BAD
        )
        invalid_count_expr = " + ".join(f"{state}_count" for state in self._BAD)
        return (
            decode(records_df, select_fields(POST_SCHEMA, "score", "num_comments"))
            .groupBy("topic", window("msg_timestamp", "1 hour", "15 minutes"))
            .agg(expr("count(*) AS records"), *count_exprs)
            .selectExpr(
                "*",
                "window.start AS window_start",
                f"{invalid_count_expr} >= 2 AND 10 * ({invalid_count_expr}) > records AS alert",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch_id, batch_df):
            drain_batch(batch_df)
        if alert_count := self.table.changes(batch_id).filter("alert").count():
            logger.warning(
                "batch %d: %d windows have too many bad payloads", batch_id, alert_count
            )

    def read(self) -> DataFrame:
        return self.table.read()


def stream_fault_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the invalid payload rate over a one-hour sliding window to detect faulty producers."""
    return FaultRates.create(spark).catch_up(data_dir)


class UniqueMessages(LiveView):
    """A collection deduplicated on timestamp and payload to remove producer retries.

    Deduplication state is kept indefinitely unless ``forget_after`` sets a retention interval,
    such as ``7 days``.
    """

    _STORED = StructType([ENVELOPE_SCHEMA["msg_timestamp"], *POST_SCHEMA])

    def __init__(self, folder: Folder, forget_after: str | None = None):
        super().__init__(folder)
        self._forget_after = forget_after
        self.collection = FolderCollection(folder / "collection")

    def plan(self, records_df: DataFrame) -> DataFrame:
        messages_df = records_df.select("msg_timestamp", "msg_value")
        dedup_keys = ("msg_timestamp", content_hash("msg_value"))
        deduped_df = deduplicate_stream(
            messages_df, *dedup_keys, forget_after=self._forget_after
        )
        return decode(deduped_df).select(*self._STORED.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.collection.append(batch_df, f"{batch_id:012d}")

    def read(self) -> DataFrame:
        return self.collection.read(self._STORED)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each message once, deduplicating across partitions, micro-batches and restarts."""
    return UniqueMessages.create(spark).replay(data_dir, TOPIC)


class LateRecords(LiveView):
    """Raw records routed to a ``late`` or ``on_time`` table by lateness within their partition.

    Lateness is measured against the latest send time at any lower offset. Micro-batches must
    deliver each partition in offset order, as a broker does.
    """

    # Source files are not ordered by offset, so the backlog must be processed as a single batch.
    batch_bytes = None
    unused = ()

    TOLERANCE = 10 * MINUTE * MICROS_PER_SECOND
    _ROUTED = StructType([*ENVELOPE_SCHEMA]).add("late_micros", "long")

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = "topic string, msg_partition int, high_mark long"
        self._marks = VersionedTable(folder / "marks", schema)

    def plan(self, records_df: DataFrame) -> DataFrame:
        return records_df.withColumn("at", unix_micros("msg_timestamp"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        watermarks_df = self._marks.read(before=batch_id)
        batch_name = f"{batch_id:012d}"
        destination_expr = (
            f"if(late_micros > {self.TOLERANCE}, 'late', 'on_time') AS destination"
        )
        routed_df = (
            log_order()
            .max_before(batch_df, col("at"), "batch_mark")
            .join(broadcast_if_small(watermarks_df), list(PARTITION), "left")
            .selectExpr(
                *ENVELOPE_SCHEMA.names,
                "greatest(high_mark, batch_mark, at) - at AS late_micros",
            )
            .selectExpr("*", destination_expr)
        )
        commit_once(routed_df, self.folder, batch_name, partition_by=["destination"])
        # A record that advances its partition's high watermark is never late.
        on_time_df = self.plan(
            (self.folder / "destination=on_time" / batch_name).read(ENVELOPE_SCHEMA)
        )
        candidates_df = on_time_df.selectExpr(
            *PARTITION, "at AS high_mark"
        ).unionByName(watermarks_df)
        self._marks.replace(
            batch_id,
            candidates_df.groupBy(*PARTITION).agg(expr("max(high_mark) AS high_mark")),
        )

    def table(self, destination: str) -> DataFrame:
        records_df = (self.folder / f"destination={destination}").read(self._ROUTED)
        return records_df.withColumn("destination", lit(destination))

    def read(self) -> DataFrame:
        return self.table("on_time").unionByName(self.table("late"))


def stream_divert_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records over ten minutes behind their partition's high watermark to a side table."""
    routed_df = LateRecords.create(spark).replay(data_dir)
    return routed_df.select(
        *POSITION_COLUMNS, "msg_timestamp", "late_micros", "destination"
    )
