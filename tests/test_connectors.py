"""Test the options and rows passed to the Kafka and MongoDB connectors.

The connectors are replaced by fake data sources that record their calls, so no
external service is contacted. All hosts and passwords are dummy values.
"""

import json
import pickle
import uuid

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from postflow.schemas import POST_FIELDS
from postflow.session import get_connector_packages
from postflow.settings import ConsumerSettings, ProducerSettings
from postflow.sinks.collections import open_collection
from postflow.sources.topics import open_topics
from postflow.streaming.consumer import Consumer
from postflow.streaming.producer import Producer
from tests.support import at, make_df, write_parquet_file, post, make_observation

BROKER = "kafka://one.example:9092,two.example:9092"
DATABASE = "mongodb+srv://reader:made-up@db.example/?w=majority"


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    """Stub every topic with one post and return a function that loads the recorded sink writes."""
    kafka_record = (None, json.dumps(post("a")).encode(), "posts", 3, 7, at(), 0)

    class SingleRecordReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": False}

        def read(self, start):
            return iter([] if start["read"] else [kafka_record]), {"read": True}

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, batch):
            call = (self.options, [row.asDict() for row in batch])
            (tmp_path / f"{uuid.uuid4()}.call").write_bytes(pickle.dumps(call))
            return WriterCommitMessage()

    def make_connector(name):
        class FakeConnector(DataSource):
            @classmethod
            def name(cls):
                return name

            def schema(self):
                return (
                    "key binary, value binary, topic string, partition int, offset long,"
                    " timestamp timestamp, timestampType int"
                )

            def simpleStreamReader(self, schema):
                return SingleRecordReader()

            def writer(self, schema, overwrite):
                return RecordingWriter(self.options)

        return FakeConnector

    def load_options_and_rows():
        calls = [pickle.loads(path.read_bytes()) for path in tmp_path.glob("*.call")]
        return calls[0][0], [row for _, rows in calls for row in rows]

    # Spark reserves the name "kafka" even when that connector is absent.
    monkeypatch.setattr("postflow.sources.topics.KAFKA_FORMAT", "recorded_kafka")
    for name in ("recorded_kafka", "mongodb"):
        spark.dataSource.register(make_connector(name))
    return load_options_and_rows


def test_kafka_source_starts_at_earliest_and_tolerates_data_loss(spark):
    assert open_topics(spark, BROKER, batch_limit=500).source_options("posts") == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }


def test_kafka_source_starts_at_timestamp_or_saved_offsets(spark):
    topics = open_topics(spark, BROKER)
    assert topics.source_options("posts", at())["startingTimestamp"] == "1744588800000"
    offsets_df = make_df(
        spark, "topic string, msg_partition int, start_offset long", [("posts", 1, 9)]
    )
    assert (
        topics.source_options("posts", offsets_df)["startingOffsets"]
        == '{"posts": {"1": 9}}'
    )


def test_producer_sets_acks_all_and_retries(spark, written, folder):
    write_parquet_file(
        folder / "feed/first.parquet", "feed_posts", [make_observation("a")]
    )
    settings = ProducerSettings(
        feed=f"{folder}/feed", broker=BROKER, checkpoint=f"{folder}/state"
    )
    Producer(spark, settings).run()
    options, (message,) = written()
    assert options["kafka.acks"] == "all"
    assert (options["kafka.retries"], options["kafka.retry.backoff.ms"]) == ("4", "100")
    assert json.loads(message.pop("value")) == post("a")
    assert message == {"topic": "posts", "partition": None, "key": None}


@pytest.mark.parametrize("exactly_once", [False, True])
def test_consumer_writes_kafka_record_to_mongodb(spark, written, folder, exactly_once):
    settings = ConsumerSettings(
        broker=BROKER,
        collection=DATABASE,
        sink_options={"database": "site", "collection": "posts"},
        checkpoint=f"{folder}/state",
        on_error="fail",
        exactly_once=exactly_once,
    )
    Consumer(spark, settings).run()
    options, (document,) = written()
    assert (options["database"], options["collection"]) == ("site", "posts")
    assert options["connection.uri"] == (
        f"{DATABASE}&serverSelectionTimeoutMS=30000&connectTimeoutMS=30000&socketTimeoutMS=30000"
    )
    assert {name: document[name] for name in POST_FIELDS} == post("a")
    if exactly_once:
        assert document["_id"] == "posts:3:7"
    else:
        assert list(document) == [*POST_FIELDS, "processing_time"]


def test_timeout_in_connection_uri_takes_precedence(spark):
    collection = open_collection(
        spark, "mongodb://db.example?sockettimeoutms=5", timeout_ms=9
    )
    assert collection.connector_options()["connection.uri"] == (
        "mongodb://db.example/?sockettimeoutms=5&serverSelectionTimeoutMS=9&connectTimeoutMS=9"
    )


def test_repr_does_not_leak_passwords(spark):
    settings = ConsumerSettings(broker=BROKER, collection=DATABASE, checkpoint="state")
    assert "made-up" not in repr(settings) + repr(open_collection(spark, DATABASE))


def test_returns_only_required_connector_packages():
    assert get_connector_packages("/topics", "/posts") == []
    kafka, mongodb = get_connector_packages(BROKER, DATABASE)
    assert "spark-sql-kafka-0-10_2.13" in kafka
    assert "mongo-spark-connector_2.13" in mongodb
