"""Recovery jobs that republish undelivered posts and backfill records skipped by a consumer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from postflow.operators.codec import decode, encode, flatten, stamp
from postflow.operators.intervals import join_coverage
from postflow.operators.joins import balanced_join
from postflow.operators.logs import get_committed_intervals, log_order
from postflow.operators.picking import greatest_row
from postflow.schemas import (
    ENVELOPE_SCHEMA,
    PARTITION,
    POSITION_COLUMNS,
    POST_SCHEMA,
    POST_FIELDS,
    select_fields,
)
from postflow.sinks.collections import Collection, FolderCollection
from postflow.sinks.versioned import VersionedTable
from postflow.sources.tables import read_table
from postflow.sources.topics import FolderTopics, Topics
from postflow.storage import (
    Folder,
    broadcast_if_small,
    materialize,
    observe_metrics,
    run_folder,
    unique_name,
    write_table,
)
from postflow.streaming.producer import deliver

logger = logging.getLogger(__name__)

RECOVERED_SCHEMA = StructType(
    [
        *select_fields(ENVELOPE_SCHEMA, *POSITION_COLUMNS).add("batch_id", "long"),
        *POST_SCHEMA,
    ]
)


class Outbox:
    """An outbox that persists each post before delivering it to its topic exactly once."""

    def __init__(self, folder: Folder, topics: Topics):
        self.posts = VersionedTable(
            folder / "posts", StructType([ENVELOPE_SCHEMA["topic"], *POST_SCHEMA])
        )
        self._tokens = folder / "tokens"
        self._sent = folder / "sent"
        self._topics = topics

    def send(self, posts: DataFrame) -> None:
        """Send posts that are new to their ``topic``, and retry any left unsent by a crash."""
        new_posts = posts.join(self.posts.read(), ["topic", "id"], "left_anti")
        self.posts.append(self.posts.next_version(), new_posts)
        if not self._tokens.names():
            self._tokens.write_text(unique_name(), "")
        for version in self.posts.versions():
            idempotency_key = f"{self._tokens.names()[0]}-{version:012d}"
            if not (self._sent / idempotency_key).exists():
                deliver(
                    self._topics,
                    encode(self.posts.changes(version), col("topic")),
                    idempotency_key,
                )
                self._sent.write_text(idempotency_key, "")


def find_undelivered_posts(acks: DataFrame) -> DataFrame:
    """Count the ``failures`` of each topic and post ``id`` that has no successful delivery."""
    return (
        acks.filter("error_code IS NOT NULL")
        .distinct()
        .groupBy("topic", "post_id")
        .agg(expr("count(*) AS failures"))
        .join(
            acks.filter("error_code IS NULL").select("topic", "post_id").distinct(),
            ["topic", "post_id"],
            "left_anti",
        )
        .withColumnRenamed("post_id", "id")
    )


def republish(acks: DataFrame, feed_posts: DataFrame, outbox: Outbox) -> DataFrame:
    """Resend the latest version of each undelivered post; return all with a ``resent`` flag."""
    undelivered = materialize(find_undelivered_posts(acks))
    post_versions = balanced_join(
        flatten(feed_posts), undelivered.select("id"), "id", "left_semi"
    )
    order_columns = [
        "fetched_at",
        "score",
        "num_comments",
        "title",
        "author",
        "subreddit",
    ]
    latest = greatest_row(
        post_versions.select("fetched_at", *POST_FIELDS), ["id"], order_columns
    )
    outbox.send(undelivered.join(latest, "id"))

    sent = outbox.posts.read().withColumn("resent", lit(True))
    return undelivered.join(sent, ["topic", "id"], "left").selectExpr(
        "topic", "id", "failures", "resent IS NOT NULL AS resent", *POST_FIELDS[1:]
    )


def republish_failed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish undelivered posts and report which are no longer available in the feed."""
    folder = run_folder(spark, "republish")
    return republish(
        read_table(spark, data_dir, "delivery_acks"),
        read_table(spark, data_dir, "feed_posts"),
        Outbox(folder / "outbox", FolderTopics(folder / "topics")),
    )


def find_skipped_offsets(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Return retained offsets covered only by failed batches, each with its lowest ``batch_id``."""
    coverage = join_coverage(
        records.select(*POSITION_COLUMNS),
        get_committed_intervals(batches),
        PARTITION,
        "msg_offset",
        expr("min(batch_id) FILTER (WHERE outcome = 'failed') AS batch_id"),
        expr("bool_or(outcome = 'written') AS written"),
    )
    return (
        coverage.groupBy(*POSITION_COLUMNS)
        .agg(expr("min(batch_id) AS batch_id"), expr("bool_or(written) AS written"))
        .filter("NOT written")
        .drop("written")
    )


def backfill(batches: DataFrame, records: DataFrame, collection: Collection) -> None:
    """Append the records skipped by one consumer's failed batches, unless already stored.

    Missing records are identified by position alone, so only those records need decoding.
    """
    stored_offsets = collection.read(select_fields(ENVELOPE_SCHEMA, *POSITION_COLUMNS))
    missing = find_skipped_offsets(batches, records).join(
        stored_offsets, list(POSITION_COLUMNS), "left_anti"
    )
    posts = decode(
        records.join(broadcast_if_small(missing), list(POSITION_COLUMNS))
    ).select(*RECOVERED_SCHEMA.names)
    collection.append(stamp(posts))


def incomplete_ranges(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Return failed offset ranges that are not fully retained, with a ``missing_offsets`` count.

    A range's record count is the difference between the prefix sums at its end and its start.
    """
    failed = get_committed_intervals(batches).filter(
        "outcome = 'failed' AND start < end"
    )
    failed = failed.select(*PARTITION, "batch_id", "start", "end").distinct()
    bounds = failed.selectExpr("*", "stack(2, start, -1, end, 1) AS (msg_offset, sign)")
    offset_flags = (
        records.selectExpr(*POSITION_COLUMNS, "1 AS present")
        .unionByName(bounds.selectExpr(*POSITION_COLUMNS, "0 AS present"))
        .groupBy(*POSITION_COLUMNS)
        .agg(expr("max(present) AS present"), expr("min(present) = 0 AS is_bound"))
    )
    prefix_sums = (
        log_order().sum_before(offset_flags, col("present"), "below").filter("is_bound")
    )
    return (
        bounds.join(prefix_sums, list(POSITION_COLUMNS))
        .groupBy(*failed.columns)
        .agg(expr("end - start - sum(sign * below) AS missing_offsets"))
        .filter("missing_offsets > 0")
        .withColumnsRenamed({"start": "from_offset", "end": "until_offset"})
    )


def backfill_failed_batches(
    spark: SparkSession, data_dir: str, consumer: str = "main"
) -> DataFrame:
    """Backfill records dropped by a consumer's skip policy and report expired offset ranges."""
    folder = run_folder(spark, "backfill")
    batches = read_table(spark, data_dir, "consumer_batches").filter(
        col("consumer") == consumer
    )
    records = read_table(spark, data_dir, "topic_records")
    collection = FolderCollection(folder / "collection")
    backfill(batches, records, collection)

    expired_ranges, observation = observe_metrics(incomplete_ranges(batches, records))
    report_folder = folder / "incomplete-ranges"
    write_table(expired_ranges, report_folder)
    if count := observation.get["rows"]:
        logger.warning(
            "%d failed ranges are not fully retained; see %s", count, report_folder
        )
    return collection.read(RECOVERED_SCHEMA)
