"""Test consumer restarts, sink error handling and optional outputs."""

import threading
import time
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from postflow.catalog import jobs
from postflow.plans.ingest import drills
from postflow.plans.ingest.common import EXACTLY_ONCE_SETTINGS, build_consumer_settings
from postflow.plans.ingest.consume import (
    consume_rate_limited,
    consume_topic_to_collection,
)
from postflow.plans.ingest.quarantine import reprocess_quarantined
from postflow.plans.ingest.recovery import backfill
from postflow.schemas import POST_FIELDS
from postflow.storage import empty_frame
from postflow.streaming.consumer import Consumer
from postflow.streaming.deliveries import assign_chunks
from tests.support import (
    at,
    write_parquet_file,
    physical_plan,
    post,
    record,
    collect_tuples,
)


@pytest.fixture
def arrive(folder):
    """Return a function that publishes one post, or the given payload, at each offset."""

    def publish_records(*offsets, payload=None, **metadata):
        records = [
            record(offset, payload or post(f"p{offset}"), **metadata)
            for offset in offsets
        ]
        write_parquet_file(
            folder / f"topics/{time.monotonic_ns()}.parquet", "topic_records", records
        )

    return publish_records


@pytest.fixture
def consumer(spark, folder):
    """Return a factory for consumers that share a topic directory, collection and checkpoint."""

    def make_consumer(handlers=(), enrich=None, **overrides):
        settings = build_consumer_settings(folder, folder / "topics", **overrides)
        return Consumer(spark, settings, enrich=enrich, handlers=handlers)

    return make_consumer


def stored_ids(consumer):
    return [post_id for (post_id,) in collect_tuples(consumer.stored(), "id")]


def test_documents_have_post_fields_and_batch_processing_time(awkward):
    start_time = datetime.now(UTC)
    documents = awkward.run(consume_topic_to_collection)
    assert list(documents[0]) == [*POST_FIELDS, "processing_time"]
    (processing_time,) = {document["processing_time"] for document in documents}
    assert start_time <= processing_time <= datetime.now(UTC)


@pytest.mark.parametrize(
    ("drill", "step", "column"),
    [
        (drills.consume_resume_after_stop, "run_no", "processing_time"),
        (drills.consume_skip_failed_batch, "batch_no", "processing_time"),
        (drills.consume_fail_and_replay, "batch_no", "time_stamp"),
    ],
)
def test_batch_timestamps_increase_and_are_stable_across_replay(
    awkward, drill, step, column
):
    batch_timestamps = sorted({(row[step], row[column]) for row in awkward.run(drill)})
    assert len(batch_timestamps) > 1
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(batch_timestamps))


def test_restart_reads_only_new_records_from_subscribed_topic(arrive, consumer):
    arrive(0, 1)
    consumer().run()
    arrive(5)
    arrive(6, topic="another")
    consumer().run()
    consumer().run()
    assert stored_ids(consumer()) == ["p0", "p1", "p5"]
    assert collect_tuples(consumer().log.read(), "batch_id", "record_count") == [
        (0, 2),
        (1, 1),
    ]


def test_empty_batch_skips_sink_write(spark, folder, arrive, consumer):
    arrive(0)
    job = consumer().job()
    job.handle(empty_frame(spark, job.rows.schema), 0)
    assert not (folder / "collection").exists()
    assert collect_tuples(consumer().log.read(), "status") == [("skipped",)]


def test_skipped_batch_is_logged_and_can_be_backfilled(
    tmp_path, arrive, consumer, caplog
):
    skipping_consumer = consumer(
        on_error="skip", keep_position=True, progress_log=f"{tmp_path}/progress"
    )
    arrive(0, 1)
    skipping_consumer.job(
        drills.fail_before_write(skipping_consumer.store, at_batch=0)
    ).run()
    arrive(2)
    skipping_consumer.run()
    assert "batch 0 failed: 2 records: ConnectionError" in caplog.text
    assert stored_ids(skipping_consumer) == ["p2"]
    progress_df = skipping_consumer.progress.read()
    assert collect_tuples(
        progress_df, "consumer", "from_offset", "until_offset", "outcome"
    ) == [
        ("main", 0, 2, "failed"),
        ("main", 2, 3, "written"),
    ]
    for _ in range(2):
        backfill(
            progress_df, skipping_consumer.topics.read(), skipping_consumer.collection
        )
        assert stored_ids(skipping_consumer) == ["p0", "p1", "p2"]


def test_failed_batch_stops_stream_and_is_replayed_on_restart(spark, arrive, consumer):
    arrive(0, 1)
    failing_consumer = consumer(on_error="fail")
    with pytest.raises(StreamingQueryException, match=drills.INJECTED_FAULT_MESSAGE):
        failing_consumer.job(
            drills.fail_before_write(failing_consumer.store, at_batch=0)
        ).run()
    assert not spark.streams.active
    failing_consumer.run()
    assert stored_ids(failing_consumer) == ["p0", "p1"]
    assert collect_tuples(failing_consumer.log.read(), "batch_id", "status") == [
        (0, "aborted"),
        (0, "written"),
    ]


def test_at_least_once_jobs_propagate_sink_errors(awkward, monkeypatch):
    def failing_store(*args):
        raise ConnectionError("sink down")

    monkeypatch.setattr(Consumer, "store", failing_store)
    names = """replay_from_time stream_enrich_with_channels feed_to_collection_end_to_end
        consume_resume_after_stop consume_rate_limited consume_past_lost_offsets consume_batch_log
        consume_with_widened_schema stream_flag_spam consume_without_removed"""
    selected_jobs = [jobs()[name] for name in names.split()]
    awkward.start(*selected_jobs)
    for job in selected_jobs:
        with pytest.raises(StreamingQueryException, match="sink down"):
            awkward.run(job)


def test_handler_failure_replays_batch_by_default(arrive, consumer):
    attempts = []

    def flaky_handler(batch_df, batch_id):
        attempts.append(batch_id)
        if len(attempts) == 1:
            raise OSError("handler down")

    arrive(0)
    with pytest.raises(StreamingQueryException, match="handler down"):
        consumer([flaky_handler], on_error=None).run()
    consumer([flaky_handler], on_error=None).run()
    assert attempts == [0, 0]


def test_skip_on_error_requires_single_sink(folder, arrive, consumer):
    arrive(0)
    assert consumer(on_error=None).job().handle.on_error == "skip"
    with pytest.raises(ValueError, match="second sink"):
        consumer(on_error="skip", archive=f"{folder}/archive")


def test_assign_chunks_does_not_shuffle_payloads(sample):
    plan = physical_plan(assign_chunks(sample.read("topic_records"), 1_000))
    assert ") Exchange" not in plan and "Window" not in plan


def test_stop_during_write_is_not_treated_as_sink_error(arrive, consumer):
    arrive(0)
    skipping_consumer = consumer(on_error="skip")
    write_started = threading.Event()

    def slow_store(batch_df, batch_id):
        write_started.set()
        sleep_expr = "reflect('java.lang.Thread', 'sleep', 60000L) AS pause"
        skipping_consumer.store(batch_df.selectExpr("*", sleep_expr), batch_id)

    with skipping_consumer.job(slow_store).started():
        assert write_started.wait(timeout=120)
        time.sleep(1)
    skipping_consumer.run()
    assert stored_ids(skipping_consumer) == ["p0"]


def test_source_read_error_is_never_skipped(tmp_path, arrive, consumer):
    arrive(*range(50))
    # Simulate a corrupt Parquet file.
    (tmp_path / "topics" / "broken.parquet").write_text("not a table")
    with pytest.raises(StreamingQueryException):
        consumer(on_error="skip").run()


def test_single_sink_evaluates_batch_once(spark, arrive, consumer):
    read_count = spark.sparkContext.accumulator(0)
    count_read = udf(lambda _: read_count.add(1), "int")
    arrive(*range(100))
    consumer(enrich=lambda df: df.withColumn("read", count_read("id"))).run()
    assert read_count.value == 100


def test_replay_after_handler_failure_writes_no_duplicates(folder, arrive, consumer):
    def failing_handler(batch_df, batch_id):
        raise OSError("handler down")

    outputs = {"quarantine": f"{folder}/quarantine", "archive": f"{folder}/archive"}
    arrive(0)
    # Simulate a payload truncated in the middle of a multi-byte UTF-8 character.
    arrive(1, payload=b'{"id":"\xc3', sent=at(days=1))
    with pytest.raises(StreamingQueryException, match="handler down"):
        consumer([failing_handler], **outputs, **EXACTLY_ONCE_SETTINGS).run()
    restarted_consumer = consumer(**outputs, **EXACTLY_ONCE_SETTINGS)
    restarted_consumer.run()
    assert stored_ids(restarted_consumer) == ["p0"]
    assert collect_tuples(restarted_consumer.quarantined(), "msg_value", "fault") == [
        (b'{"id":"\xc3', "malformed")
    ]
    assert collect_tuples(restarted_consumer.archived(), "msg_offset") == [(0,), (1,)]
    assert (folder / "archive/topic=posts").names() == [
        "day=2025-04-14",
        "day=2025-04-15",
    ]


def test_reprocess_quarantined_is_idempotent(folder, arrive, consumer):
    arrive(0, payload=post("p0", score="7"))
    validating_consumer = consumer(
        quarantine=f"{folder}/quarantine", keep_position=True
    )
    validating_consumer.run()
    for _ in range(2):
        reprocess_quarantined(
            validating_consumer.quarantined(), validating_consumer.collection
        )
    assert collect_tuples(validating_consumer.stored(), "id", "score") == [("p0", 7)]


def test_preview_prints_schema_and_twenty_untruncated_rows(arrive, consumer, capsys):
    title = "a long title " * 30 + "with an end"
    arrive(*range(25), payload=post("p", title=title))
    consumer(preview=True).run()
    stdout = capsys.readouterr().out
    assert "num_comments: integer" in stdout
    assert "batch 0: 25 records" in stdout
    assert stdout.count(title) == 20


def test_rate_limited_batches_respect_size_limit_and_offset_order(tables):
    stored_rows = tables.run(consume_rate_limited, pace_seconds=0.0)
    assert max(Counter(row["batch_id"] for row in stored_rows).values()) <= -(
        -len(stored_rows) // 4
    )
    batch_ids_by_partition = defaultdict(list)
    for row in sorted(stored_rows, key=lambda row: row["msg_offset"]):
        batch_ids_by_partition[row["msg_partition"]].append(row["batch_id"])
    assert all(
        batch_ids == sorted(batch_ids) for batch_ids in batch_ids_by_partition.values()
    )


def test_rate_limited_consumer_throttles_and_resumes(arrive, consumer):
    arrive(0, 1, 2)
    start_time = time.monotonic()
    consumer(batch_limit=2, pace_seconds=3.0).run()
    assert time.monotonic() - start_time >= 3.0
    arrive(3)
    consumer(batch_limit=2).run()
    assert stored_ids(consumer()) == ["p0", "p1", "p2", "p3"]
    assert collect_tuples(consumer().log.read(), "batch_id", "record_count") == [
        (0, 2),
        (1, 1),
        (2, 1),
    ]


def test_file_backlog_is_split_into_batches_by_size(arrive, consumer):
    arrive(0, 1)
    arrive(2, 3)
    consumer(batch_bytes=1).run()
    assert collect_tuples(consumer().log.read(), "batch_id", "record_count") == [
        (0, 2),
        (1, 2),
    ]


def test_long_running_consumer_stores_records_as_they_arrive(spark, arrive, consumer):
    arrive(0)
    streaming_consumer = consumer(sink_options={"format": "json"})
    with streaming_consumer.job().started() as query:
        query.processAllAvailable()
        arrive(1)
        query.processAllAvailable()
    assert stored_ids(streaming_consumer) == ["p0", "p1"]
    assert not spark.streams.active
