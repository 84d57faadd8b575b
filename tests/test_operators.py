"""Test the skew-handling operators against brute-force results, using small blocks and tiles."""

import random
from collections import defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, expr

from postflow.operators.intervals import join_coverage, join_intervals
from postflow.operators.joins import balanced_join
from postflow.operators.ordering import (
    Ordering,
    block_index,
    number_rows,
    values_at_ranks,
)
from postflow.operators.overlap import find_overlapping_pairs
from postflow.operators.picking import greatest_row_in_ranges
from postflow.operators.sliding import SlidingWindow
from tests.support import make_df, count_rows_per_task, collect_tuples


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture
def groups(dice):
    """Map each key to a sorted list of (position, value) pairs with distinct positions."""
    sizes = {"hot": 150, "warm": 20, "lone": 1}
    positions = {
        key: sorted(dice.sample(range(-100, 100), size)) for key, size in sizes.items()
    }
    values = [None, -3, 0, 5, 5, 5]
    return {
        key: [(pos, dice.choice(values)) for pos in group]
        for key, group in positions.items()
    }


@pytest.fixture
def events(spark, groups):
    data = [(key, *event) for key, group in groups.items() for event in group]
    return make_df(spark, "key string, at long, value long", data).repartition(5)


@pytest.fixture
def ordering(spark):
    return Ordering(["key"], "at", block_index("at", bits=3))


def reference_running_aggregate(groups, agg_func):
    """Return each key and position with the aggregate of the preceding values in its group."""
    return sorted(
        (key, pos, agg_func([value for _, value in group[:index]]))
        for key, group in groups.items()
        for index, (pos, _) in enumerate(group)
    )


def known(values):
    return [value for value in values if value is not None]


def test_running_sum_across_blocks(events, groups, ordering):
    actual = collect_tuples(
        ordering.sum_before(events, col("value"), "sum"), "key", "at", "sum"
    )
    assert actual == reference_running_aggregate(
        groups, lambda values: sum(known(values))
    )


def test_running_max_across_blocks(events, groups, ordering):
    actual = collect_tuples(
        ordering.max_before(events, col("value"), "max"), "key", "at", "max"
    )
    assert actual == reference_running_aggregate(
        groups, lambda values: max(known(values), default=None)
    )


def test_lag_across_blocks(events, groups, ordering):
    actual = collect_tuples(
        ordering.with_previous(events, "value"), "key", "at", "previous.value"
    )
    assert actual == reference_running_aggregate(
        groups, lambda values: values[-1] if values else None
    )


def test_run_numbering_across_blocks(events, groups, ordering):
    assert collect_tuples(
        ordering.number_runs(events, ["value"], "run"), "key", "at", "run"
    ) == sorted(
        (key, pos, run_number)
        for key, group in groups.items()
        for run_number, (_, run) in enumerate(
            groupby(group, lambda event: event[1]), start=1
        )
        for pos, _ in run
    )


def test_row_numbering_across_tasks(events, groups):
    numbered_df = number_rows(events, ["key"], "number", order=["at"])
    assert collect_tuples(
        numbered_df, "key", "at", "number"
    ) == reference_running_aggregate(groups, len)


def test_values_at_ranks_are_exact(events, groups):
    medians = values_at_ranks(
        events, ["key"], "at", {"middle": "total div 2 + 1"}, bits=2
    )
    assert collect_tuples(medians) == sorted(
        (key, len(group), group[len(group) // 2][0]) for key, group in groups.items()
    )


@pytest.mark.parametrize(("before", "after"), [(9, 0), (0, 9), (4, 7)])
def test_sliding_window_totals_across_buckets(events, groups, before, after):
    window = SlidingWindow("key", before, after)
    expected = []
    for key, group in groups.items():
        for pos, _ in group:
            in_window = [
                other
                for other, value in group
                if value and -before <= other - pos <= after
            ]
            expected.append((key, pos, len(in_window), min(in_window, default=None)))
    weighted_df = events.selectExpr("key", "at", "if(value != 0, 1, 0) AS weight")
    totals = window.totals(window.spread(weighted_df))
    assert collect_tuples(totals, "key", "at", "total", "earliest") == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join(spark, events, without_broadcasts, how):
    lookup_df = make_df(
        spark, "value long, name string", [(5, "a"), (5, "b"), (0, "c"), (None, "d")]
    )
    expected_df = events.join(lookup_df, "value", how)
    assert collect_tuples(
        balanced_join(events, lookup_df, "value", how)
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize("counted_in", [None, "count"])
def test_balanced_join_distributes_identical_rows_across_tasks(unaided, counted_in):
    keys = unaided.range(90_000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    rows_per_task = count_rows_per_task(
        balanced_join(keys, keys.groupBy("id").count(), "id", counted_in=counted_in)
    )
    assert sum(rows_per_task) == 90_000
    assert max(rows_per_task) < 90_000 / 5


def test_balanced_join_with_precomputed_counts_skips_input_scan(unaided):
    failing_df = unaided.range(9).selectExpr(
        "bigint(raise_error('read too early')) AS id"
    )
    counts_df = unaided.range(9).selectExpr("id", "1 AS uses")
    assert balanced_join(failing_df, counts_df, "id", counted_in="uses").columns == [
        "id",
        "uses",
    ]


def test_interval_join_matches_points_to_containing_intervals(spark, dice):
    lengths = [-2, 0, 1, 15, 16, 17, 255, 256, 700, 2**40]
    spans = [
        (start, start + dice.choice(lengths))
        for start in dice.sample(range(-600, 600), 80)
    ]
    expected = sorted(
        (point, *span)
        for point in range(-650, 650)
        for span in spans
        if point in range(*span)
    )
    points = spark.range(-650, 650)
    intervals = make_df(spark, "start long, end long", spans)
    assert collect_tuples(join_intervals(points, intervals, [], "id")) == expected

    coverage_df = join_coverage(points, intervals, [], "id", expr("count(*) AS depth"))
    depths = [
        (point, len(list(matches)))
        for point, matches in groupby(expected, lambda row: row[0])
    ]
    assert collect_tuples(coverage_df.groupBy("id").sum("depth")) == depths


def test_overlaps_are_exact_across_tiles(spark, dice, monkeypatch, without_broadcasts):
    monkeypatch.setattr("postflow.operators.overlap.TILE", 4)
    member_tokens = defaultdict(lambda: {0})
    for _ in range(150):
        member_tokens[dice.randrange(60)].add(
            dice.choice([0, 1, 1, dice.randrange(30)])
        )
    data = [
        (member, token) for member, tokens in member_tokens.items() for token in tokens
    ]
    overlaps = [
        (a, b, len(member_tokens[a] & member_tokens[b]))
        for a, b in combinations(sorted(member_tokens), 2)
    ]
    actual_df = find_overlapping_pairs(make_df(spark, "member int, token int", data))
    assert collect_tuples(actual_df) == [pair for pair in overlaps if pair[2] >= 2]


def test_overlap_requires_matching_cell_and_join_condition(
    spark, dice, without_broadcasts
):
    keys = {
        (dice.randrange(25), dice.randrange(4), dice.randrange(3)) for _ in range(200)
    }
    data = [(*key, dice.randrange(6)) for key in sorted(keys)]
    shared_tokens = defaultdict(set)
    for a, b in combinations(data, 2):
        if a[1:3] == b[1:3] and abs(a[3] - b[3]) <= 1:
            shared_tokens[a[0], b[0]].add(a[1])
    df = make_df(spark, "member int, token int, cell int, at int", data)
    assert collect_tuples(
        find_overlapping_pairs(df, expr("abs(a.at - b.at) <= 1"))
    ) == sorted(
        (*pair, len(tokens))
        for pair, tokens in shared_tokens.items()
        if len(tokens) >= 2
    )


def test_token_shared_by_all_members_is_not_expanded_into_pairs(spark):
    """A self-join on the shared token would produce five billion pairs."""
    members = spark.range(100_000).toDF("member")
    member_tokens = members.selectExpr(
        "member", "explode(array(-1, member div 2)) AS token"
    )
    assert find_overlapping_pairs(member_tokens).count() == 50_000


def test_selects_greatest_row_for_hot_and_rare_keys(events, groups, monkeypatch):
    monkeypatch.setattr("postflow.operators.picking.CROWD", 20)
    actual_df = greatest_row_in_ranges(events, ["key"], ["at"])
    assert collect_tuples(actual_df) == sorted(
        (key, *group[-1]) for key, group in groups.items()
    )
