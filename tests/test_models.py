"""Test that each model beats its baseline on held-out data without data leakage."""

import json
import math
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from postflow.plans.models.channel import predict_channel_from_title
from postflow.plans.models.common import TRAINING_END
from postflow.plans.models.forecast import FORECAST_START, forecast_hourly_volume
from postflow.plans.models.recommend import recommend_channels
from postflow.plans.models.score import predict_post_score
from postflow.plans.models.spam import label_posts, stream_flag_spam
from postflow.plans.models.themes import NO_THEME, ThemeModel, discover_title_themes
from tests.support import (
    Tables,
    at,
    make_df,
    sort_rows,
    post,
    collect_tuples,
    write_tables,
)

MODELS = (
    predict_channel_from_title,
    predict_post_score,
    stream_flag_spam,
    recommend_channels,
    forecast_hourly_volume,
    discover_title_themes,
)


@pytest.fixture(scope="module", autouse=True)
def start_training(awkward, large):
    for model in MODELS:
        awkward.start(model)
        large.start(model)


@pytest.fixture(params=["awkward", "large"])
def tables(request):
    """Provide each dataset. `awkward` is random, so only `large` has a learnable signal."""
    return request.getfixturevalue(request.param)


def split(posts):
    train_rows = [row for row in posts if row["stamp"] < TRAINING_END]
    return train_rows, [row for row in posts if row["stamp"] >= TRAINING_END]


def make_document(post_id, days, **overrides):
    return {
        "object_id": post_id,
        **post(post_id, **overrides),
        "processing_time": at(days=days),
    }


def test_channel_prediction_beats_majority_class_baseline(tables, large):
    posts = [
        row for row in tables.defined("earliest_posts") if row["title"] is not None
    ]
    train_rows, test_rows = split(posts)
    channel_counts = Counter(
        row["subreddit"] for row in train_rows if row["subreddit"] is not None
    )
    actual = tables.run(predict_channel_from_title)
    assert sorted(row["id"] for row in actual) == sorted(row["id"] for row in test_rows)
    predictions = {row["id"]: row["predicted_subreddit"] for row in actual}
    assert set(predictions.values()) <= channel_counts.keys()
    by_title = {(row["title"], predictions[row["id"]]) for row in test_rows}
    assert len(by_title) == len(dict(by_title))
    if tables is large:
        baseline = sum(
            row["subreddit"] == max(channel_counts, key=channel_counts.get)
            for row in test_rows
        )
        assert (
            sum(row["subreddit"] == predictions[row["id"]] for row in test_rows)
            >= 2 * baseline
        )


def test_score_prediction_beats_mean_baseline(tables, large):
    posts = [
        row for row in tables.defined("earliest_posts") if row["score"] is not None
    ]
    train_labels, test_labels = (
        {row["id"]: math.log1p(max(row["score"], 0)) for row in subset}
        for subset in split(posts)
    )
    actual = pd.DataFrame(tables.run(predict_post_score))
    assert sorted(actual.id) == sorted(test_labels)
    assert np.allclose(actual.log_score, actual.id.map(test_labels))
    assert np.isfinite(actual.predicted_log_score).all()
    if tables is large:
        baseline = np.linalg.norm(
            actual.log_score - np.mean(list(train_labels.values()))
        )
        assert (
            np.linalg.norm(actual.log_score - actual.predicted_log_score)
            <= 0.9 * baseline
        )


def test_held_out_posts_do_not_leak_into_predictions(spark, tmp_path):
    documents = [
        make_document("early", -1, title="old words"),
        make_document("low", 0, title="new words", subreddit="art", score=0),
        make_document(
            "high", 0, title="new words", subreddit="art", score=9_999, num_comments=500
        ),
    ]
    tables = Tables(spark, write_tables(tmp_path, stored_posts=documents))
    assert (
        len({row["predicted_log_score"] for row in tables.run(predict_post_score)}) == 1
    )
    predictions = tables.run(predict_channel_from_title)
    assert {row["predicted_subreddit"] for row in predictions} == {"news"}


def test_spam_scores_rank_reported_posts_higher(tables, large):
    records = pd.DataFrame(tables.defined("decoded_records")).query("topic == 'posts'")
    records = records.dropna(subset="id")
    actual = pd.DataFrame(tables.run(stream_flag_spam))
    scored = records.merge(actual, on=["msg_partition", "msg_offset", "id"])
    assert len(scored) == len(records) == len(actual)
    assert scored.spam_score.between(0, 1).all()
    assert scored.groupby("msg_value").spam_score.nunique().max() == 1
    if tables is large:
        reported_ids = {
            row["post_id"] for row in tables.sql("FROM removals WHERE reason = 'spam'")
        }
        is_spam = scored.id.isin(reported_ids)
        auc = (scored.spam_score.rank()[is_spam].mean() - (is_spam.sum() + 1) / 2) / (
            ~is_spam
        ).sum()
        assert auc >= 0.85


def test_labels_use_only_spam_notices_before_cutoff(spark):
    documents = [make_document(name, -1) for name in ("spam", "late", "deleted")] + [
        make_document("new", 0)
    ]
    notices = [
        (1, "spam", None, "spam", at(microseconds=-1)),
        (2, "spam", None, "spam", at(hours=-1)),
        (3, "late", None, "spam", at()),
        (4, "deleted", None, "user_deleted", at(hours=-1)),
    ]
    posts = label_posts(
        make_df(spark, "stored_posts", documents),
        make_df(spark, "removals", notices),
        until=at(),
    )
    assert collect_tuples(posts, "id", "label") == [
        ("deleted", 0),
        ("late", 0),
        ("spam", 1),
    ]


def test_recommendations_exclude_visited_channels_and_beat_popularity_baseline(
    tables, large
):
    rows = tables.defined("stamped_documents")
    valid_rows = [
        row
        for row in rows
        if None not in (row["author"], row["subreddit"], row["stamp"])
    ]
    train_pairs, test_pairs = (
        {(row["author"], row["subreddit"]) for row in subset}
        for subset in split(valid_rows)
    )
    author_counts = Counter(channel for _, channel in train_pairs)
    popular = sorted(
        author_counts, key=lambda channel: (-author_counts[channel], channel)
    )
    recommendations = defaultdict(list)
    hits = 0
    baseline = 0
    for author, *recommendation in sort_rows(tables.run(recommend_channels)):
        recommendations[author].append(recommendation)
    for author in {author for author, _ in train_pairs} | recommendations.keys():
        unvisited = [
            channel for channel in popular if (author, channel) not in train_pairs
        ]
        ranks, channels, affinities = (
            zip(*recommendations[author]) if recommendations[author] else ((), (), ())
        )
        assert list(ranks) == [1, 2, 3, 4, 5][: len(unvisited)]
        assert len(set(channels) & set(unvisited)) == len(channels)
        assert list(affinities) == sorted(
            filter(math.isfinite, affinities), reverse=True
        )
        hits += sum((author, channel) in test_pairs for channel in channels)
        baseline += sum((author, channel) in test_pairs for channel in unvisited[:5])
    if tables is large:
        assert hits >= 1.1 * baseline


def test_forecast_beats_three_week_mean_baseline(tables, large):
    def get_hour_offset(timestamp):
        return (timestamp - FORECAST_START) // pd.Timedelta(hours=1)

    counts = defaultdict(Counter)
    for row in tables.sql(
        "SELECT topic, msg_partition, msg_timestamp FROM topic_records"
    ):
        counts[row["topic"], row["msg_partition"]][
            get_hour_offset(row["msg_timestamp"])
        ] += 1
    forecasts = sort_rows(tables.run(forecast_hourly_volume))
    assert [(*row[:2], get_hour_offset(row[2]), row[3]) for row in forecasts] == [
        (*partition, hour, hourly_counts[hour])
        for partition, hourly_counts in sorted(counts.items())
        if min(hourly_counts) < 0
        for hour in range(168)
    ]
    assert all(0 <= row[4] < math.inf for row in forecasts)
    if tables is large:
        history = range(-21 * 24, 0)
        means = {
            key: np.mean([hourly_counts[hour] for hour in history])
            for key, hourly_counts in counts.items()
        }
        baseline = sum(abs(row[3] - means[row[:2]]) for row in forecasts)
        assert (
            sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
            <= 0.85 * baseline
        )


def test_themes_cover_all_posts_and_recover_categories(tables, large):
    posts = pd.DataFrame(tables.defined("earliest_posts"))
    actual = tables.run(discover_title_themes)
    labelled = posts.merge(pd.DataFrame(actual), on="id")
    assert len(labelled) == len(posts) == len(actual)
    assert (labelled.keywords.isna() == (labelled.theme == NO_THEME)).all()
    shares = pd.crosstab(labelled.week_start, labelled.theme, normalize="index")
    trends = labelled.groupby(["week_start", "theme"]).first()
    assert np.allclose(trends.week_share, shares.stack()[trends.index])
    changes = shares.diff().stack().reindex(trends.index)
    assert np.allclose(trends.share_change, changes, equal_nan=True)
    if tables is large:
        # The model never reads the channels table, but themes should each map mostly to one category.
        categories = {
            row["display_name"]: row["category"] for row in tables.sql("FROM channels")
        }
        contingency = pd.crosstab(
            labelled.theme, labelled.subreddit.map(categories), normalize="all"
        )
        assert contingency.max(axis=1).sum() >= 0.7


def test_assigns_themes_to_rare_term_titles_in_large_vocabulary(spark):
    posts = spark.range(30_000).selectExpr(
        "id",
        "string(id div 15000) AS subreddit",
        "array(concat('word', id div 2)) AS terms",
    )
    themes = ThemeModel(posts, themes=2).label(posts).select("theme").distinct()
    assert collect_tuples(themes) == [(0,), (1,)]


def test_raises_when_fit_does_not_converge(awkward, monkeypatch):
    monkeypatch.setattr("postflow.plans.models.common.RUNAWAY_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        predict_post_score(awkward.spark, awkward.path)


def test_saves_evaluation_metrics_with_predictions(spark, tmp_path):
    documents = [make_document(name, -1) for name in "ab"]
    documents += [
        make_document(str(day), day, title="paint", subreddit="art") for day in (-1, 1)
    ]
    predictions = predict_channel_from_title(
        spark, write_tables(tmp_path, stored_posts=documents)
    )
    metrics_path = (
        Path(urlparse(predictions.inputFiles()[0]).path).parents[1] / "quality.json"
    )
    assert json.loads(metrics_path.read_text()) == {
        "rows": 1,
        "accuracy": 1,
        "baseline_accuracy": 0,
    }
