"""Fail over to a second broker: mirror the topics, translate consumer offsets, and resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, md5
from pyspark.sql.types import StructType

from postflow.operators.logs import filter_committed, log_order
from postflow.plans.ingest.common import EXACTLY_ONCE_SETTINGS, build_consumer_settings
from postflow.schemas import ENVELOPE_SCHEMA, PARTITION, POSITION_COLUMNS
from postflow.sinks.versioned import VersionedTable
from postflow.sources.tables import read_table
from postflow.storage import Folder, commit_once, broadcast_if_small, write_table
from postflow.streaming.consumer import Consumer
from postflow.streaming.views.base import LiveView

MIRROR_SCHEMA = StructType([*ENVELOPE_SCHEMA]).add("source_offset", "long")


class MirroredTopics(LiveView):
    """A mirror of all topics with contiguous offsets starting at 0, consumable via ``broker``.

    Each record retains its ``source_offset``. Batches must deliver each partition in offset order,
    as a broker does.
    """

    # Files in a folder are not ordered by offset, so the backlog must not be split into batches.
    batch_bytes = None
    unused = ()

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.broker = (folder / "topics").create()
        self._sizes = VersionedTable(
            folder / "sizes", "topic string, msg_partition int, size long"
        )

    def plan(self, records: DataFrame) -> DataFrame:
        return records

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partition_sizes = self._sizes.read(before=batch_id)
        batch_name = f"{batch_id:012d}"
        renumbered = (
            log_order()
            .sum_before(batch, lit(1), "ahead")
            .join(broadcast_if_small(partition_sizes), list(PARTITION), "left")
            .withColumn("source_offset", col("msg_offset"))
            .withColumn("msg_offset", expr("coalesce(size, 0) + ahead"))
        )
        commit_once(renumbered.select(*MIRROR_SCHEMA.names), self.broker, batch_name)
        next_offsets = (
            (self.broker / batch_name)
            .read(ENVELOPE_SCHEMA)
            .selectExpr(*PARTITION, "msg_offset + 1")
        )
        updated_sizes = (
            partition_sizes.union(next_offsets)
            .groupBy(*PARTITION)
            .agg(expr("max(size) AS size"))
        )
        self._sizes.replace(batch_id, updated_sizes)

    def read(self) -> DataFrame:
        return self.broker.read(MIRROR_SCHEMA)

    def translate(self, positions: DataFrame) -> DataFrame:
        """Map each partition's source ``start_offset``, even one in a gap, to a mirror offset."""
        return (
            self.read()
            .join(broadcast_if_small(positions), list(PARTITION))
            .groupBy(*PARTITION)
            .agg(expr("count_if(source_offset < start_offset) AS start_offset"))
        )


def mirror_topics_and_fail_over(
    spark: SparkSession, data_dir: str, consumer: str = "main"
) -> DataFrame:
    """Mirror the log across a restart, fail a consumer over, and flag the records it stored."""
    mirror = MirroredTopics.create(spark)
    mirrored = mirror.replay(data_dir).withColumn("payload_md5", md5("msg_value"))
    committed_offsets = (
        filter_committed(read_table(spark, data_dir, "consumer_batches"))
        .filter(col("consumer") == consumer)
        .groupBy(*PARTITION)
        .agg(expr("max(until_offset) AS start_offset"))
    )
    folder = mirror.folder / "consumer"
    mirror_offsets = write_table(
        mirror.translate(committed_offsets), folder / "positions"
    )
    failover_consumer = Consumer(
        spark,
        build_consumer_settings(folder, mirror.broker, **EXACTLY_ONCE_SETTINGS),
        mirror_offsets,
    )
    failover_consumer.run()
    stored = failover_consumer.stored().selectExpr(
        *POSITION_COLUMNS, "true AS stored", "id"
    )
    return mirrored.join(stored, list(POSITION_COLUMNS), "left").selectExpr(
        *PARTITION,
        "msg_offset AS mirror_offset",
        "source_offset",
        "msg_timestamp",
        "payload_md5",
        "stored IS TRUE AS stored",
        "id AS stored_id",
    )
