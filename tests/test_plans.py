"""Test the physical plan properties that determine job cost on a cluster."""

import re

import pytest

from postflow.catalog import jobs
from postflow.operators.codec import decode
from postflow.plans.audits.collection import reconcile_feed_topic_collection
from postflow.plans.ingest.payloads import decode_with_envelope, encode_wire_payloads
from postflow.plans.reports.authors import author_cohort_retention
from postflow.plans.reports.posts import top_posts_per_channel
from tests.support import assert_same_rows, physical_plan

# Jobs that switch join strategy when one side is too large to broadcast.
JOINING_JOBS = (
    "coordinated_author_rings",
    "apply_removals",
    "author_leaderboard",
    "backfill_failed_batches",
    "consume_without_removed",
    "ingest_latency_by_day",
    "load_post_warehouse",
    "merge_post_history",
    "reposted_titles",
    "republish_failed_deliveries",
    "retire_inactive_posts",
    "search_stored_titles",
    "stream_author_sessions",
    "stream_flood_alerts",
    "track_post_edits",
)


@pytest.mark.parametrize("job", [decode_with_envelope, encode_wire_payloads])
def test_codec_avoids_shuffles_and_python_udfs(sample, job):
    assert not re.search(
        "Exchange|EvalPython", physical_plan(job(sample.spark, sample.path))
    )


def test_filters_are_pushed_down_and_payload_is_parsed_once(sample):
    posts = decode(sample.read("topic_records")).filter("topic = 'posts' AND score > 5")
    plan = physical_plan(posts)
    assert "EqualTo(topic,posts)" in plan
    assert plan.count("columnNameOfCorruptRecord") == 1


def test_report_prunes_unused_columns(sample):
    plan = physical_plan(author_cohort_retention(sample.spark, sample.path))
    (read_schema,) = re.findall("ReadSchema.*", plan)
    assert "title" not in read_schema


def test_top_n_limit_is_applied_before_shuffle(sample):
    plan = physical_plan(top_posts_per_channel(sample.spark, sample.path))
    assert "row_number(), 10, Partial" in plan


def test_three_way_reconciliation_uses_one_shuffle(sample):
    plan = physical_plan(reconcile_feed_topic_collection(sample.spark, sample.path))
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_jobs_return_same_rows_with_broadcast_disabled(awkward, without_broadcasts):
    selected_jobs = {name: jobs()[name] for name in JOINING_JOBS}
    awkward.start(*selected_jobs.values())
    for name, job in selected_jobs.items():
        assert_same_rows(awkward.run(job), awkward.defined(name))
