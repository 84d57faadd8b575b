"""Test the audit jobs against hand-computed expected rows."""

from postflow.plans.audits.senders import delivery_report, verify_delivery_acks
from postflow.plans.audits.sizing import size_topic_retention
from postflow.plans.ingest.recovery import incomplete_ranges
from tests.support import at, make_df, post, record, collect_tuples, write_tables


def batch(consumer, from_offset, until_offset, outcome, hour=0):
    return (
        from_offset,
        consumer,
        "posts",
        0,
        from_offset,
        until_offset,
        at(hours=hour),
        outcome,
    )


def test_retention_measures_unconsumed_record_lag_to_end_of_log(spark, tmp_path):
    records = [
        record(10 + n, post("p"), sent=at(hours=hour))
        for n, hour in enumerate([0, 1, 5, 10])
    ]
    batches = [
        batch("main", 10, 12, "written", hour=2),
        batch("main", 12, 14, "aborted", hour=5),
        batch("standby", 0, 5, "written", hour=-9),
    ]
    tables = write_tables(tmp_path, topic_records=records, consumer_batches=batches)
    # Per-record lag in hours: 2, 1, 5 and 0 for main; 10, 9, 5 and 0 for standby.
    assert collect_tuples(
        size_topic_retention(spark, tables, limits=(3_600, 18_000))
    ) == [
        ("main", "posts", 3_600, 2, 4, 0.5),
        ("main", "posts", 18_000, 0, 4, 0.0),
        ("standby", "posts", 3_600, 3, 4, 0.75),
        ("standby", "posts", 18_000, 2, 4, 0.5),
    ]


def test_classifies_every_delivery_ack(spark, tmp_path):
    positions = [(0, 5), (0, 5), (0, 4), (0, 6), (0, None), (None, 5), (None, None)]
    acks = [("p", "posts", *position, None, at()) for position in positions]
    tables = write_tables(
        tmp_path, topic_records=[record(5, post("p"))], delivery_acks=acks
    )
    verdicts = collect_tuples(verify_delivery_acks(spark, tables), "verdict", "reports")
    assert verdicts == [
        ("confirmed", 1),
        ("expired", 1),
        ("missing", 1),
        ("no_position", 3),
    ]
    assert collect_tuples(
        delivery_report(spark, tables).groupBy().sum("delivered")
    ) == [(6,)]


def test_incomplete_ranges_counts_missing_offsets_of_failed_batches(spark):
    records_df = make_df(
        spark, "topic_records", [record(offset, None) for offset in (3, 4, 5, 6, 8, 9)]
    )
    batches = [
        batch("main", *bounds, "failed") for bounds in [(0, 4), (0, 4), (4, 7), (7, 9)]
    ]
    progress_df = make_df(
        spark, "consumer_batches", [*batches, batch("main", 9, 20, "written")]
    )
    actual = collect_tuples(
        incomplete_ranges(progress_df, records_df), "from_offset", "missing_offsets"
    )
    assert actual == [(0, 3), (7, 1)]
