"""Feed stored rows to a stream in chunks of a controlled size and order.

Spark's file source limits batches by file count or bytes, with no ordering guarantee. To limit a
batch by record count, or to replay history in order, rows are staged once as numbered chunks, and
each chunk is then moved into the stream's input directory.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, unix_seconds

from postflow.operators.intervals import join_intervals
from postflow.operators.logs import log_order, get_offset_bounds
from postflow.schemas import PARTITION, POSITION_COLUMNS
from postflow.storage import (
    Folder,
    ScratchFolder,
    empty_frame,
    broadcast_if_small,
    get_checkpoint_root,
)
from postflow.streaming.runner import StreamJob, throttle_batches


class ChunkQueue:
    """A file-based FIFO queue that releases staged chunks into ``inbox``."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.inbox = (folder / "inbox").create()
        self._waiting = folder / "waiting"

    def add(self, df: DataFrame, at_least: int = 0) -> None:
        """Enqueue one chunk per ``portion``. The first ``at_least`` are created even if empty."""
        staging_dir = ScratchFolder(self._waiting, "_draft")
        df.write.partitionBy("portion").parquet(staging_dir.path)
        for name in {f"portion={i}" for i in range(at_least)} - set(
            staging_dir.names()
        ):
            empty_df = empty_frame(df.sparkSession, df.drop("portion").schema)
            empty_df.write.parquet((staging_dir / name).path)
        staging_dir.move_to(self._waiting / f"{len(self._waiting.names()):06d}")

    def release(self) -> bool:
        """Atomically move the next chunk into ``inbox``. Return False if the queue is empty."""
        for load_id in self._waiting.names():
            chunk_ids = [
                int(name.partition("=")[2])
                for name in (self._waiting / load_id).names()
            ]
            if chunk_ids:
                chunk_dir = self._waiting / load_id / f"portion={min(chunk_ids)}"
                chunk_dir.move_to(self.inbox / f"{load_id}-{min(chunk_ids):09d}")
                return True
        return False

    def feed(self, job: StreamJob) -> None:
        """Run a job that reads ``inbox``, one chunk per batch, until the queue is empty."""
        throttled_job = replace(
            job, handle=throttle_batches(job.handle, job.pace_seconds), pace_seconds=0.0
        )
        # After a crash, the last released chunk may be uncommitted, so process it first.
        is_resuming = bool(self.inbox.names())
        with throttled_job.started() as query:
            if is_resuming:
                query.processAllAvailable()
            while self.release():
                query.processAllAvailable()


def stage_chunks(df: DataFrame, portions: int) -> ChunkQueue:
    """Stage rows by their ``portion`` column in a directory deleted at application exit."""
    folder = ScratchFolder(get_checkpoint_root(df.sparkSession))
    queue = ChunkQueue(folder)
    folder.remove_at_exit()
    queue.add(df, at_least=portions)
    return queue


def stage_by_offset_range(records: DataFrame, portions: int) -> ChunkQueue:
    """Stage a log so that each chunk covers an equal share of every partition's offset range."""
    # Use decimal arithmetic, since multiplying an offset may overflow 64 bits.
    chunk_id = f"int({portions}BD * (msg_offset - lowest) div (highest - lowest + 1BD)) AS portion"
    with_bounds = records.join(
        broadcast_if_small(get_offset_bounds(records)), list(PARTITION)
    )
    return stage_chunks(with_bounds.selectExpr(*records.columns, chunk_id), portions)


def stage_by_fetch_time(feed_df: DataFrame, portions: int) -> ChunkQueue:
    """Stage a feed so that each chunk covers an equal interval of ``fetched_at``."""
    seconds = unix_seconds("fetched_at")
    min_ts, max_ts = (
        bound or 0 for bound in feed_df.agg(F.min(seconds), F.max(seconds)).first()
    )
    chunk_id = floor(portions * (seconds - min_ts) / (max_ts - min_ts + 1))
    return stage_chunks(feed_df.withColumn("portion", chunk_id), portions)


def assign_chunks(records: DataFrame, limit: int) -> DataFrame:
    """Add a ``portion`` column that assigns at most ``limit`` records to each chunk.

    Order is preserved within each partition. Chunks are computed as offset ranges from the
    position columns alone and then joined back to the records, so payloads are not shuffled.
    """
    preceding = F.sum("count").over(Window.orderBy(*PARTITION)) - col("count")
    partitions = (
        records.groupBy(*PARTITION)
        .count()
        .select(*PARTITION, preceding.alias("earlier"))
    )
    offset_ranges = (
        log_order()
        .sum_before(records.select(*POSITION_COLUMNS), lit(1), "ahead")
        .join(broadcast_if_small(partitions), list(PARTITION))
        .groupBy(*PARTITION, expr(f"(earlier + ahead) div {int(limit)} AS portion"))
        .agg(expr("min(msg_offset) AS start"), expr("max(msg_offset) + 1 AS end"))
    )
    chunked_df = join_intervals(records, offset_ranges, PARTITION, "msg_offset")
    return chunked_df.select(*records.columns, "portion")
