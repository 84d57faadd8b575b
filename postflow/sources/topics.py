"""A common interface and envelope schema for topics backed by Kafka or a folder.

A topic of ``None`` means all topics. Starting offsets are DataFrames with ``topic``,
``msg_partition`` and ``start_offset`` columns. Messages to publish have ``topic``, ``msg_key``
and ``msg_value`` columns, and optionally ``msg_timestamp``.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    greatest,
    lit,
    when,
)

from postflow.functions.clock import as_utc
from postflow.operators.ordering import number_rows
from postflow.schemas import ENVELOPE_SCHEMA, PARTITION
from postflow.storage import (
    BATCH_BYTES,
    Folder,
    commit_once,
    drain_batch,
    broadcast_if_small,
    materialize,
)

KAFKA_FORMAT = "kafka"
KAFKA_SCHEME = "kafka://"
FOLDER_PARTITIONS = 8

StartPosition = DataFrame | datetime | None

_RECEIPT_SCHEMA = (
    "topic string, msg_partition int, messages long, first_offset long, last_sent long,"
    " last_offset long"
)

# Maps envelope fields to the Kafka connector's column names.
_KAFKA_COLUMN_NAMES = {
    "topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_key": "key",
    "msg_value": "value",
    "msg_timestamp": "timestamp",
    "msg_timestamp_type": "timestampType",
}


@dataclass(frozen=True)
class DeliveryGuarantees:
    """Kafka producer acknowledgement and retry settings."""

    acks: str = "all"
    retries: int = 4
    retry_backoff_ms: int = 100


def _assign_partition(partitions: int) -> Column:
    """Assign a partition by hashing the message key, or the payload if the key is null."""
    return expr(f"int(pmod(xxhash64(coalesce(msg_key, msg_value)), {int(partitions)}))")


def _receipts(records_df: DataFrame) -> DataFrame:
    return records_df.groupBy(*PARTITION).agg(
        expr("count(*) AS messages"),
        expr("min(msg_offset) AS first_offset"),
        expr("max(msg_offset) AS last_offset"),
    )


class FolderTopics:
    """Topics stored as Parquet files of envelopes. Each folder supports one producer at a time."""

    def __init__(
        self,
        folder: Folder,
        partitions: int | None = None,
        batch_bytes: int | None = BATCH_BYTES,
    ):
        self.folder = folder
        self.partitions = partitions or FOLDER_PARTITIONS
        self.batch_bytes = batch_bytes

    def stream(self, topic: str | None, start: StartPosition = None) -> DataFrame:
        """Stream a topic from the earliest offsets, saved offsets or a timestamp.

        Offsets that no longer exist are skipped. A partition without a saved offset starts at its
        earliest record. With a timestamp, each partition starts at its first record at or after it.
        """
        return self._select(
            self.folder.stream(ENVELOPE_SCHEMA, self.batch_bytes), topic, start
        )

    def read(self, topic: str | None = None, start: StartPosition = None) -> DataFrame:
        """Read the records currently available to :meth:`stream` as a batch DataFrame."""
        return self._select(self.folder.read(ENVELOPE_SCHEMA), topic, start)

    def _select(
        self, records_df: DataFrame, topic: str | None, start: StartPosition
    ) -> DataFrame:
        if topic is not None:
            records_df = records_df.filter(col("topic") == topic)
        if start is None:
            return records_df
        if isinstance(start, datetime):
            start = self._positions_at(topic, start)
        return (
            records_df.join(broadcast_if_small(start), list(PARTITION), "left")
            .filter("start_offset IS NULL OR msg_offset >= start_offset")
            .drop("start_offset")
        )

    def _positions_at(self, topic: str | None, start_time: datetime) -> DataFrame:
        candidate_offset = when(
            col("msg_timestamp") >= as_utc(start_time), col("msg_offset")
        )
        start_offset = coalesce(F.min(candidate_offset), F.max("msg_offset") + 1)
        return (
            self.read(topic).groupBy(*PARTITION).agg(start_offset.alias("start_offset"))
        )

    def publish(self, messages_df: DataFrame, token: str) -> DataFrame:
        """Append messages at the next offsets and return per-partition counts and offset ranges.

        The write is atomic, and reusing an idempotency token publishes nothing new. Each receipt
        records the last offset of every partition, so only the latest receipt is ever read.
        """
        segment = self.folder / token
        receipt_index = self._count_receipts()
        if receipt_index:
            last_offsets_df = (
                self._receipt(receipt_index - 1)
                .read(_RECEIPT_SCHEMA)
                .select(*PARTITION, "last_offset")
            )
        else:
            last_offsets_df = _receipts(self.read()).select(*PARTITION, "last_offset")
        if segment.exists():
            drain_batch(messages_df)
        else:
            commit_once(self._place(messages_df, last_offsets_df), self.folder, token)
        segment_stats_df = _receipts(segment.read(ENVELOPE_SCHEMA)).withColumnRenamed(
            "last_offset", "last_sent"
        )
        receipt_df = segment_stats_df.join(
            last_offsets_df, list(PARTITION), "full"
        ).withColumn("last_offset", greatest("last_offset", "last_sent"))
        commit_once(receipt_df, self.folder / "_receipts", str(receipt_index))
        written_partitions_df = (
            self._receipt(receipt_index).read(_RECEIPT_SCHEMA).filter("messages > 0")
        )
        return written_partitions_df.selectExpr(
            *PARTITION, "messages", "first_offset", "last_sent AS last_offset"
        )

    def _receipt(self, index: int) -> Folder:
        return self.folder / "_receipts" / str(index)

    def _count_receipts(self) -> int:
        """Count receipts by exponential search. Contiguous numbering avoids a directory listing."""
        upper_bound = 1
        while self._receipt(upper_bound - 1).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda i: not self._receipt(i).exists(),
        )

    def _place(self, messages_df: DataFrame, last_offsets_df: DataFrame) -> DataFrame:
        has_timestamp = "msg_timestamp" in messages_df.columns
        routed_df = messages_df.withColumns(
            {
                "msg_partition": _assign_partition(self.partitions),
                "msg_timestamp": (
                    col("msg_timestamp") if has_timestamp else current_timestamp()
                ),
                "msg_timestamp_type": lit(0),
            }
        )
        order_by = ["msg_timestamp", "msg_key"] if has_timestamp else []
        numbered_df = number_rows(routed_df, PARTITION, "msg_offset", order_by)
        if not last_offsets_df.inputFiles():
            return numbered_df
        return (
            numbered_df.join(
                broadcast_if_small(last_offsets_df), list(PARTITION), "left"
            )
            .withColumn("msg_offset", expr("msg_offset + coalesce(last_offset + 1, 0)"))
            .drop("last_offset")
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster, accessed via the Spark connector."""

    spark: SparkSession
    servers: str
    partitions: int | None = None
    batch_limit: int | None = None
    guarantees: DeliveryGuarantees = DeliveryGuarantees()

    def source_options(
        self, topic: str | None, start: StartPosition = None
    ) -> dict[str, str]:
        """Build the Kafka source options. Saved offsets must cover every partition of the topic."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            **(
                {"subscribePattern": "[^_].*"}
                if topic is None
                else {"subscribe": topic}
            ),
            "failOnDataLoss": "false",
            # Without this, a single task would read an entire hot partition.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        if start is None:
            options["startingOffsets"] = "earliest"
        elif isinstance(start, datetime):
            options["startingTimestamp"] = str(int(as_utc(start).timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            offsets: dict[str, dict[int, int]] = {}
            for topic_name, partition, offset in start.select(
                *PARTITION, "start_offset"
            ).collect():
                offsets.setdefault(topic_name, {})[partition] = offset
            options["startingOffsets"] = json.dumps(offsets, sort_keys=True)
        return options

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": self.guarantees.acks,
            "kafka.retries": str(self.guarantees.retries),
            "kafka.retry.backoff.ms": str(self.guarantees.retry_backoff_ms),
        }

    def stream(self, topic: str | None, start: StartPosition = None) -> DataFrame:
        """Stream a topic from the earliest offsets, saved offsets or a timestamp."""
        options = self.source_options(topic, start)
        records_df = (
            self.spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )
        return records_df.select(
            *(
                col(kafka_name).alias(name)
                for name, kafka_name in _KAFKA_COLUMN_NAMES.items()
            )
        )

    def publish(self, messages_df: DataFrame, token: str) -> DataFrame:
        """Send messages, wait for broker acknowledgements and return per-partition counts.

        Delivery is at-least-once: the broker cannot use the idempotency token. The connector does
        not report offsets, and partitions are known only if the partition count is configured.
        """
        partition_col = (
            _assign_partition(self.partitions)
            if self.partitions
            else lit(None).cast("int")
        )
        routed_df = messages_df.withColumn("msg_partition", partition_col).persist()
        try:
            output_columns = (*PARTITION, "msg_key", "msg_value")
            kafka_df = routed_df.select(
                *(col(name).alias(_KAFKA_COLUMN_NAMES[name]) for name in output_columns)
            )
            kafka_df.write.format(KAFKA_FORMAT).mode("append").options(
                **self.sink_options()
            ).save()
            return materialize(
                _receipts(routed_df.withColumn("msg_offset", lit(None).cast("long")))
            )
        finally:
            routed_df.unpersist()


Topics = FolderTopics | KafkaTopics


def open_topics(
    spark: SparkSession,
    address: str,
    *,
    partitions: int | None = None,
    batch_limit: int | None = None,
    batch_bytes: int | None = BATCH_BYTES,
    guarantees: DeliveryGuarantees = DeliveryGuarantees(),
) -> Topics:
    """Open Kafka topics for ``kafka://host:port[,host:port]``, or folder topics otherwise."""
    if address.startswith(KAFKA_SCHEME):
        servers = address.removeprefix(KAFKA_SCHEME)
        return KafkaTopics(spark, servers, partitions, batch_limit, guarantees)
    return FolderTopics(Folder(spark, address), partitions, batch_bytes)
