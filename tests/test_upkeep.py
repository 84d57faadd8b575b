"""Test that table maintenance jobs are idempotent and recover from crashes."""

import logging

import pytest

from postflow.plans.upkeep.collection import (
    compact_collection,
    export_json,
    apply_removal_notices,
    create_moderated_copy,
)
from postflow.plans.upkeep.history import PostHistory
from postflow.plans.upkeep.retirement import TieredCollection
from postflow.plans.upkeep.totals import DailyTotals
from postflow.plans.upkeep.warehouse import PostWarehouse
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    post,
    rows,
    make_observation,
    collect_tuples,
    write_tables,
)


def crash_before_write(monkeypatch, table, step):
    """Run `step`, injecting a failure just before it upserts into `table`."""

    def crash(*args, **kwargs):
        raise OSError("cut short")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut short"):
        patch.setattr(table, "upsert", crash)
        step()


def test_history_merge_recovers_from_crash_and_is_idempotent(
    awkward, folder, monkeypatch
):
    monkeypatch.setattr("postflow.plans.upkeep.history.BUSY_OBSERVATIONS", 3)
    documents = awkward.read("stored_posts")
    history = PostHistory(folder)
    first_batch = documents.filter("object_id < '8'")
    second_batch = documents.filter("object_id >= '8'")
    history.merge(first_batch)
    crash_before_write(monkeypatch, history.table, lambda: history.merge(second_batch))
    history.merge(first_batch)
    assert_same_rows(rows(history.table.read()), awkward.defined("merge_post_history"))


def test_totals_load_recovers_from_crash_and_is_idempotent(
    awkward, folder, monkeypatch
):
    observations = awkward.read("feed_posts")
    totals = DailyTotals(folder)
    first_batch = observations.filter("score <=> 1")
    second_batch = observations.filter("NOT score <=> 1")
    totals.load(first_batch)
    crash_before_write(monkeypatch, totals.table, lambda: totals.load(second_batch))
    totals.load(first_batch)
    assert_same_rows(
        rows(totals.table.read()), awkward.defined("refresh_daily_channel_totals")
    )


def test_daily_totals_drop_groups_with_no_remaining_posts(spark, folder):
    totals = DailyTotals(folder)
    for observation in (
        make_observation("a"),
        make_observation("a", fetched_at=at(days=8), subreddit="art", score=7),
    ):
        totals.load(make_df(spark, "feed_posts", [observation]))
    assert collect_tuples(totals.table.read()) == [("art", at().date(), 1, 7, 0)]


def test_interrupted_or_repeated_archival_moves_each_document_once(
    spark, folder, monkeypatch
):
    post_timestamps = [("a", at(days=-2)), ("a", None), ("b", at(days=-2)), ("b", at())]
    post_timestamps += [(None, at(days=-1)), (None, None)]
    data = [
        {"object_id": str(n), "id": post_id, "time_stamp": ts}
        for n, (post_id, ts) in enumerate(post_timestamps)
    ]
    tiers = TieredCollection(folder)
    tiers.seed(make_df(spark, "stored_posts", data))
    crash_before_write(monkeypatch, tiers.live, lambda: tiers.retire(1, at()))
    for _ in range(2):
        tiers.retire(1, at())
    archive_runs = [
        run for _, run in collect_tuples(tiers.read(), "object_id", "moved_in_run")
    ]
    assert archive_runs == [1, 1, None, None, 1, None]
    assert tiers.archive.folder.names() == ["day=2025-04-12", "day=2025-04-13"]


def test_warehouse_surrogate_keys_are_one_to_one_and_stable(awkward, folder):
    documents = awkward.read("stored_posts")
    warehouse = PostWarehouse(folder)
    warehouse.seed(awkward.read("channels"))
    warehouse.load(1, documents.filter("author < 'b'"))
    first_load = collect_tuples(warehouse.read())
    for _ in range(2):
        warehouse.load(2, documents.filter("(author < 'b') IS NOT TRUE"))
    facts = warehouse.read()
    assert first_load and collect_tuples(facts.filter("load_no = 1")) == first_load
    assert facts.count() == documents.filter("id IS NOT NULL").count()
    for key_col, name_col in (("channel_key", "subreddit"), ("author_key", "author")):
        keys, names = zip(*collect_tuples(facts.select(key_col, name_col).distinct()))
        assert len(set(keys)) == len(set(names)) == len(keys) and (
            keys[0],
            names[0],
        ) == (0, None)
    assert list(names[1:]) == sorted(names[1:], key=lambda author: author >= "b")


def test_applying_removal_notices_is_idempotent(awkward, folder):
    documents = awkward.read("stored_posts")
    expected = awkward.defined("apply_removals")
    table = create_moderated_copy(documents, folder)
    deleted_count, updated_count = apply_removal_notices(
        table, awkward.read("removals")
    )
    assert deleted_count == documents.count() - len(expected)
    assert updated_count == sum(row["author_erased"] for row in expected)
    assert apply_removal_notices(table, awkward.read("removals")) == (0, 0)
    assert_same_rows(rows(table.read()), expected)


def test_compaction_logs_read_dropped_and_deduplicated_counts(spark, tmp_path, caplog):
    duplicates = [
        post("a") | {name: at()}
        for name in ("processing_time", "time_stamp", "time_stamp")
    ]
    documents = [
        {"object_id": str(key), **fields}
        for key, fields in enumerate([*duplicates, {}])
    ]
    with caplog.at_level(logging.INFO, "postflow"):
        compact_collection(spark, write_tables(tmp_path, stored_posts=documents))
    assert caplog.messages == ["read 4 documents: dropped 1, folded 2"]


def test_export_partitions_by_day_and_detects_row_count_mismatch(spark, folder):
    data = [{"object_id": "1", "time_stamp": at(microseconds=-1)}, {"object_id": "2"}]
    documents = make_df(spark, "stored_posts", data)
    export_json(documents, folder)
    assert folder.names() == ["export_day=2025-04-13", "export_day=unknown"]
    with pytest.raises(OSError, match="restores 4 of 2"):
        export_json(documents, folder)
