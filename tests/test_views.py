"""Streaming views produce the same results regardless of input order or crash recovery."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from postflow.schemas import TABLE_SCHEMAS
from postflow.storage import Folder
from postflow.streaming.views.authors import AuthorSessions, FloodAlerts
from postflow.streaming.views.base import FEED, TOPICS
from postflow.streaming.views.channels import HourlyCounts, TopPosts
from postflow.streaming.views.posts import CurrentPosts, PublishedObservations
from postflow.streaming.views.traffic import FaultRates, LateRecords, UniqueMessages
from tests.support import (
    BACKGROUND_EXECUTOR,
    assert_same_rows,
    at,
    crash_before_commit,
    write_parquet_file,
    measured,
    post,
    record,
    rows,
    make_observation,
    collect_tuples,
)

SOURCES = {FEED: "feed_posts", TOPICS: "topic_records"}
VIEWS = {
    "stream_author_sessions": AuthorSessions,
    "stream_flood_alerts": FloodAlerts,
    "stream_hourly_channel_counts": HourlyCounts,
    "stream_top_posts": TopPosts,
    "consume_upsert_by_id": CurrentPosts,
    "stream_match_feed_to_topic": PublishedObservations,
    "stream_fault_rate_alerts": FaultRates,
    "stream_drop_redeliveries": UniqueMessages,
    "stream_divert_late_records": LateRecords,
}


def stage_view_inputs(view, *batches):
    """Write one batch of rows for each of a view's inputs and return the job that reads them."""
    streams = []
    for source, batch in zip(view.inputs, batches):
        input_dir = view.folder / f"inbox-{source}"
        write_parquet_file(
            input_dir / f"{len(input_dir.names())}.parquet", SOURCES[source], batch
        )
        streams.append(input_dir.stream(TABLE_SCHEMAS[SOURCES[source]]))
    return view.job(*streams)


def after_shuffled_arrivals(awkward, folder, kind):
    """Return a view's rows after three batches of randomly ordered input, replaying the second."""
    inputs = [awkward.sql(f"FROM {SOURCES[source]}") for source in kind.inputs]
    for input_rows in inputs:
        random.Random(5).shuffle(input_rows)
    if kind in (CurrentPosts, UniqueMessages):
        inputs = [[row for row in inputs[0] if row["topic"] == "posts"]]
    if kind is CurrentPosts:
        kind(folder).seed(awkward.read("stored_posts"))
    if kind is LateRecords:
        inputs[0].sort(key=lambda row: row["msg_offset"])

    for batch_id, batch_slice in enumerate(
        [slice(200), slice(200, 400), slice(400, None)]
    ):
        job = stage_view_inputs(
            kind(folder), *(input_rows[batch_slice] for input_rows in inputs)
        )
        if batch_id == 1:
            with pytest.raises(
                StreamingQueryException, match="crashed before the commit"
            ):
                crash_before_commit(job).run()
        else:
            job.run()
    return rows(kind(folder).read())


@pytest.fixture(scope="module")
def outcomes(spark, awkward, tmp_path_factory):
    root = Folder(spark, tmp_path_factory.mktemp("views"))
    return {
        name: BACKGROUND_EXECUTOR.submit(
            after_shuffled_arrivals, awkward, root / name, kind
        )
        for name, kind in VIEWS.items()
    }


@pytest.mark.parametrize("name", VIEWS)
def test_out_of_order_input_and_batch_replay_do_not_change_results(
    awkward, outcomes, name
):
    assert_same_rows(outcomes[name].result(), awkward.defined(name))


def test_late_post_merges_two_sessions(folder):
    view = AuthorSessions(folder)
    stage_view_inputs(
        view, [make_observation("a", at()), make_observation("b", at(minutes=60))]
    ).run()
    assert view.read().count() == 2
    stage_view_inputs(
        view, [make_observation("c", at(minutes=30), subreddit="art")]
    ).run()
    assert collect_tuples(view.read()) == [("ann", at(), at(minutes=60), 3, 2)]


def test_late_post_triggers_flood_alert_for_previously_processed_post(folder):
    view = FloodAlerts(folder)
    stage_view_inputs(
        view,
        [make_observation(f"p{minute}", at(minutes=minute)) for minute in (1, 2, 3, 4)],
    ).run()
    assert view.read().count() == 0
    stage_view_inputs(view, [make_observation("late", at())]).run()
    assert collect_tuples(view.read()) == [("ann", "p4", at(minutes=4), 5, at())]


@pytest.mark.parametrize("depth", [5, 6, 50])
def test_score_decrease_promotes_next_post_into_top_posts(folder, monkeypatch, depth):
    monkeypatch.setattr(TopPosts, "DEPTH", depth)
    view = TopPosts(folder)
    stage_view_inputs(
        view, [record(score, post(f"p{score}", score=score)) for score in range(7)]
    ).run()
    stage_view_inputs(view, [record(7, post("p6", score=-1))]).run()
    assert collect_tuples(view.read(), "place", "id") == [
        (n, f"p{6 - n}") for n in range(1, 6)
    ]


@pytest.mark.parametrize(
    "kind", [AuthorSessions, FloodAlerts, HourlyCounts, PublishedObservations]
)
def test_late_row_reads_only_adjacent_day_partitions(tmp_path, folder, kind):
    def make_inputs(id_prefix, days):
        timestamps = [at(days=day) for day in days]
        feed_rows = [
            make_observation(f"{id_prefix}{n}", ts, ts)
            for ts in timestamps
            for n in range(5)
        ]
        topic_records = [record(0, post(f"{id_prefix}0"), sent=ts) for ts in timestamps]
        return [
            feed_rows if source == FEED else topic_records for source in kind.inputs
        ]

    view = kind(folder)
    stage_view_inputs(view, *make_inputs("early", range(30))).run()
    rows_before = set(collect_tuples(view.read()))
    first_day = int(at().timestamp()) // 86_400
    for day in range(first_day + 2, first_day + 28):
        (partition_file,) = tmp_path.glob(f"ledger/day={day}/*/*.parquet")
        # Deliberately corrupt the file so the batch fails if it reads this partition.
        partition_file.write_text("not a table")
    stage_view_inputs(view, *make_inputs("late", [0, 29])).run()
    changed_values = {
        value for row in set(collect_tuples(view.read())) - rows_before for value in row
    }
    assert changed_values & {at(days=day) for day in range(30)} == {at(), at(days=29)}


@pytest.mark.parametrize(
    ("forget_after", "stored"), [("1 day", "ab"), ("1 millisecond", "aab")]
)
def test_dedup_state_expiry_allows_duplicates_without_data_loss(
    folder, forget_after, stored
):
    view = UniqueMessages(folder, forget_after)
    stage_view_inputs(view, [record(0, post("a")), record(1, post("a"))]).run()
    stage_view_inputs(view, [record(2, post("b"), sent=at(days=-400))]).run()
    stage_view_inputs(view, [record(3, post("a"))]).run()
    assert collect_tuples(view.read(), "id") == list(zip(stored))


def test_current_posts_shuffles_each_row_once_across_write_and_read(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    title_expr = "array_join(transform(sequence(0, 15), n -> sha2(string(16 * id + n), 512)), '')"

    def make_posts(start, end):
        post_exprs = (
            "string(id) AS id",
            f"{title_expr} AS title",
            "string(id) AS object_id",
        )
        posts_df = spark.range(start, end).selectExpr(*post_exprs)
        return posts_df.to(TABLE_SCHEMAS["stored_posts"].toNullable())

    view = CurrentPosts(Folder(spark, tmp_path))
    with measured(spark) as metrics:
        view.seed(make_posts(0, 2_000))
        for batch_id in range(2):
            metadata_exprs = (
                f"timestamp({batch_id}) msg_timestamp",
                "0 msg_partition",
                "0L msg_offset",
            )
            view.apply(
                make_posts(1_500, 2_500).selectExpr("*", *metadata_exprs), batch_id
            )
        origin_counts = Counter(row["origin"] for row in rows(view.read()))
    assert origin_counts == {"kept": 1_500, "replaced": 500, "inserted": 500}
    assert 0 < metrics["shuffled"] < 1.25 * 4_000 * 2_048
