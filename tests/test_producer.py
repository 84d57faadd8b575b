"""Test the producer, its output topics and the end-to-end producer/consumer pipeline."""

import json
import logging
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from postflow.operators.codec import decode
from postflow.plans.ingest.common import build_consumer_settings
from postflow.plans.ingest.publish import publish_feed_to_topic
from postflow.plans.ingest.recovery import Outbox, republish
from postflow.plans.ingest.routing import route_by_category
from postflow.plans.upkeep.rekey import rekey_topic_by_post
from postflow.schemas import MESSAGE_KEYS, POST_SCHEMA
from postflow.settings import ProducerSettings
from postflow.sinks.collections import FolderCollection
from postflow.sources.topics import FolderTopics
from postflow.streaming.producer import Producer
from postflow.streaming.relay import relay
from tests.support import (
    at,
    crash_before_commit,
    make_df,
    write_parquet_file,
    make_observation,
    collect_tuples,
)

MESSAGE_SCHEMA = "topic string, msg_key binary, msg_value binary"


def make_producer_settings(folder, **overrides):
    paths = {name: f"{folder}/{name}" for name in ("feed", "broker", "checkpoint")}
    return ProducerSettings(**paths, pace_seconds=0.0, **overrides)


def test_payload_preserves_key_order_and_null_fields(awkward):
    messages = awkward.run(publish_feed_to_topic)
    assert any(message["author"] is None for message in messages)
    for message in messages:
        fields = list(json.loads(message["payload"]).items())
        assert fields == [(key, message[key]) for key in MESSAGE_KEYS]


def test_logs_deliveries_per_partition_and_batch(spark, folder, caplog):
    for name in ("first", "second"):
        write_parquet_file(
            folder / f"feed/{name}.parquet",
            "feed_posts",
            [make_observation("a"), make_observation("b")],
        )
    producer = Producer(
        spark, make_producer_settings(folder, partitions=1, files_per_batch=1)
    )
    with caplog.at_level(logging.INFO, "postflow"):
        producer.run()
    assert caplog.messages == [
        "delivered 2 messages to posts[0] at offsets 0 to 1",
        "delivered 2 messages to posts[0] at offsets 2 to 3",
    ]
    assert set(collect_tuples(producer.topics.read(), "msg_key")) == {(None,)}


def test_reads_json_lines_feed(spark, tmp_path, folder):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "first.json").write_text(
        json.dumps(make_observation("a"), default=str)
    )
    producer = Producer(spark, make_producer_settings(folder, feed_format="json"))
    producer.run()
    assert collect_tuples(decode(producer.topics.read()), "id", "author") == [
        ("a", "ann")
    ]


def test_preview_prints_published_payloads(spark, folder, capsys):
    write_parquet_file(
        folder / "feed/first.parquet", "feed_posts", [make_observation("a")]
    )
    producer = Producer(spark, make_producer_settings(folder, preview=True))
    producer.run()
    ((payload,),) = collect_tuples(producer.topics.read(), "msg_value")
    assert payload.decode() in capsys.readouterr().out


def test_delivery_failure_is_logged_and_stops_producer(spark, tmp_path, folder, caplog):
    write_parquet_file(
        folder / "feed/first.parquet", "feed_posts", [make_observation("a")]
    )
    (tmp_path / "broker").write_text("a file where the topics should be")
    with pytest.raises(StreamingQueryException):
        Producer(spark, make_producer_settings(folder)).run()
    assert "failed" in caplog.text


def test_batch_replay_is_idempotent_and_preserves_deduplication_state(spark, folder):
    write_parquet_file(
        folder / "feed/first.parquet",
        "feed_posts",
        [make_observation("a"), make_observation("a")],
    )
    producer = Producer(spark, make_producer_settings(folder, changes_only=True))
    with pytest.raises(StreamingQueryException):
        crash_before_commit(producer.job()).run()
    second_batch = [
        make_observation("a", fetched_at=at(days=9)),
        make_observation("a", score=None),
    ]
    write_parquet_file(folder / "feed/second.parquet", "feed_posts", second_batch)
    producer.run()
    assert collect_tuples(decode(producer.topics.read()), "id", "score") == [
        ("a", None),
        ("a", 1),
    ]


def test_offsets_are_contiguous_and_key_partitioning_is_stable(spark, folder):
    topics = FolderTopics(folder, partitions=3)
    messages = make_df(
        spark, MESSAGE_SCHEMA, [("t", b"%d" % (n % 20), b"%d" % n) for n in range(100)]
    )
    for token in ("first", "second", "second"):
        topics.publish(messages.repartition(4), token)
    offsets = defaultdict(list)
    for partition, offset in collect_tuples(
        topics.read(), "msg_partition", "msg_offset"
    ):
        offsets[partition].append(offset)
    assert sum(map(len, offsets.values())) == 200
    assert all(
        partition_offsets == list(range(len(partition_offsets)))
        for partition_offsets in offsets.values()
    )
    assert len(set(collect_tuples(topics.read(), "msg_key", "msg_partition"))) == 20


def test_publish_reads_only_latest_receipt(spark, tmp_path, folder):
    for batch_id, topic in enumerate(
        ["rare", "usual", "usual", "usual", "usual", "rare"]
    ):
        for old_receipt in tmp_path.glob(f"_receipts/{batch_id - 2}/*.parquet"):
            # Corrupt the old receipt so that reading it would fail the delivery.
            old_receipt.write_text("not a table")
        messages = make_df(spark, MESSAGE_SCHEMA, [(topic, None, b"{}")])
        receipt = FolderTopics(folder, partitions=1).publish(
            messages, f"token-{-batch_id}"
        )
    assert collect_tuples(receipt) == [("rare", 0, 1, 1, 1)]


def test_routing_preserves_keys_payloads_and_timestamps(awkward, folder):
    records = awkward.read("topic_records")
    topics = FolderTopics(folder)
    topics.publish(route_by_category(records, awkward.read("channels")), "all")
    preserved_cols = ("msg_key", "msg_value", "msg_timestamp")
    assert collect_tuples(topics.read(), *preserved_cols) == collect_tuples(
        records, *preserved_cols
    )


def test_rekeyed_partitions_are_balanced_and_ordered_by_timestamp(sample):
    messages = sorted(
        sample.run(rekey_topic_by_post), key=lambda row: row["new_offset"]
    )
    partition_sizes = Counter(row["new_partition"] for row in messages)
    assert set(partition_sizes) == set(range(16))
    assert max(partition_sizes.values()) <= len(messages) / 8
    for partition, size in partition_sizes.items():
        partition_rows = [row for row in messages if row["new_partition"] == partition]
        assert [row["new_offset"] for row in partition_rows] == list(range(size))
        assert partition_rows == sorted(
            partition_rows, key=lambda row: row["msg_timestamp"]
        )


def test_republish_is_idempotent(awkward, folder):
    topics = FolderTopics(folder / "topics")
    for _ in range(2):
        outbox = Outbox(folder / "outbox", topics)
        report = republish(
            awkward.read("delivery_acks"), awkward.read("feed_posts"), outbox
        )
    resent = collect_tuples(report.filter("resent"), "topic", *POST_SCHEMA.names)
    assert resent
    assert collect_tuples(decode(topics.read()), "topic", *POST_SCHEMA.names) == resent


def test_relay_in_follow_mode_streams_posts_until_stage_fails(spark, tmp_path, folder):
    write_parquet_file(
        folder / "feed/first.parquet", "feed_posts", [make_observation("a")]
    )
    collection = FolderCollection(folder / "collection")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            relay,
            spark,
            make_producer_settings(folder, follow=True),
            build_consumer_settings(folder, ""),
        )
        deadline = time.monotonic() + 120
        while not (
            collection.folder.names() or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.1)
        # Inject a failure by adding an invalid Parquet file to the feed.
        (tmp_path / "broken").write_text("not a table")
        (tmp_path / "broken").rename(tmp_path / "feed" / "second.parquet")
        with pytest.raises(StreamingQueryException):
            future.result()
    assert collect_tuples(collection.read(POST_SCHEMA), "id") == [("a",)]
    assert not spark.streams.active
