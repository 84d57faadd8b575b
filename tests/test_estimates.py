"""Test that every estimate is within its error bound of the exact result."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
import regex

from postflow.operators.bloom import build_bloom_filter, with_membership
from postflow.plans.estimates.authors import approx_rolling_authors
from postflow.plans.estimates.membership import approx_already_stored
from postflow.plans.estimates.scores import approx_score_quantiles
from postflow.storage import write_table
from postflow.streaming.views.terms import FrequentTerms, approx_frequent_terms
from tests.support import rows


@pytest.fixture(params=["awkward", "large"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_author_counts_are_within_error_bounds(tables):
    authors = defaultdict(list)
    for row in tables.defined("stamped_documents"):
        if None not in (row["author"], row["subreddit"], row["day"]):
            authors[row["subreddit"], row["day"]].append(row["author"])
    actual = {
        (row["subreddit"], row["day"]): row
        for row in tables.run(approx_rolling_authors)
    }
    assert {key: row["row_count"] for key, row in actual.items()} == {
        key: len(names) for key, names in authors.items()
    }
    for column, days in (("authors_day", 1), ("authors_week", 7)):
        num_within_tolerance = 0
        for (channel, day), row in actual.items():
            window_authors = (
                authors[channel, day - timedelta(days_ago)] for days_ago in range(days)
            )
            exact = len(set().union(*window_authors))
            assert row[column] >= 1
            assert abs(row[column] - exact) <= max(0.15 * exact, 3)
            num_within_tolerance += abs(row[column] - exact) <= max(0.05 * exact, 2)
        assert num_within_tolerance >= 0.99 * len(actual)


def test_score_quantiles_are_within_rank_error(tables):
    channels = tables.sql(
        "SELECT subreddit, list(score ORDER BY score) AS scores FROM stored_posts"
        " WHERE subreddit IS NOT NULL AND score IS NOT NULL GROUP BY subreddit"
    )
    actual = {row["subreddit"]: row for row in tables.run(approx_score_quantiles)}
    assert len(actual) == len(channels)
    for channel in channels:
        row, scores, count = (
            actual[channel["subreddit"]],
            channel["scores"],
            len(channel["scores"]),
        )
        assert row["score_count"] == count
        assert (row["min_score"], row["max_score"]) == (scores[0], scores[-1])
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert row[column] in scores[max(min_rank - 1, 0) : max_rank]


def assert_frequent_terms(tables, actual):
    titles = (row["title"] or "" for row in tables.defined("decoded_records"))
    exact = Counter(regex.findall(r"[\p{L}\p{Nd}]+", " ".join(titles).lower()))
    total = exact.total()
    estimates = {row["term"]: row["estimated_count"] for row in actual}
    assert len(estimates) == len(actual)
    assert {row["total_terms"] for row in actual} == {total}
    assert {
        term for term, count in exact.items() if count >= total / 1000
    } <= estimates.keys()
    for term, estimate in estimates.items():
        assert exact[term] >= total / 2000 >= abs(estimate - exact[term])


def test_includes_frequent_terms_and_excludes_rare_terms(tables):
    assert_frequent_terms(tables, tables.run(approx_frequent_terms))


def test_frequent_terms_state_stays_bounded_across_batches(sample, folder):
    view = FrequentTerms(folder)
    assert_frequent_terms(sample, rows(view.replay(sample.path, runs=5)))
    assert view.table.read().count() <= view.COUNTERS + 1


def test_membership_has_no_false_negatives_and_few_false_positives(tables):
    stored_ids = {row["id"] for row in tables.sql("SELECT id FROM stored_posts")}
    observation_counts = Counter(
        row["id"] for row in tables.sql("SELECT id FROM feed_posts")
    )
    actual = tables.run(approx_already_stored)
    assert sorted((row["id"], row["sightings"]) for row in actual) == sorted(
        observation_counts.items()
    )
    positive_ids = {row["id"] for row in actual if row["maybe_stored"]}
    assert observation_counts.keys() & stored_ids <= positive_ids
    assert (
        len(positive_ids - stored_ids)
        <= 0.02 * len(observation_counts.keys() - stored_ids) + 3
    )


def test_saved_bloom_filter_uses_under_two_bytes_per_key(spark, folder):
    keys_df = spark.range(200_000).selectExpr("id", "conv(id, 10, 36) AS key")
    bloom_df = write_table(
        build_bloom_filter(keys_df.filter("id < 100000"), "key"), folder / "filter"
    )
    assert (folder / "filter").size() < 2 * 100_000
    assert (
        100_000
        <= with_membership(keys_df, "key", bloom_df, "seen").filter("seen").count()
        <= 101_000
    )
