"""Test that recommendations are exact regardless of tiling and only top candidates are shuffled."""

import random

import numpy as np
import pytest

from postflow.plans.models.recommend import ChannelRecommender
from tests.support import make_df, measured, collect_tuples


def test_recommendations_match_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("postflow.operators.pulls.TILE_VISITS", 100)
    monkeypatch.setattr("postflow.operators.pulls.TILE_EDGES", 300)
    rng = random.Random(3)
    visits = np.zeros((121, 30))
    for author_visits in visits:
        author_visits[rng.sample(range(29), rng.randint(1, 6))] = 1
    visits[0], visits[1, 3:], visits[2] = 1, 1, np.arange(30) == 29
    cooccurrence = visits.T @ visits * (1 - np.eye(30))
    cooccurrence[cooccurrence < 2] = 0
    popularity_ranks = np.argsort(np.argsort(-visits.sum(axis=0), kind="stable"))
    weights = (cooccurrence / cooccurrence.sum(axis=1, keepdims=True)) ** 2
    affinities = visits @ weights + ChannelRecommender.POPULARITY_WEIGHT / (
        1 + popularity_ranks
    )
    expected = [
        (
            f"{author:03}",
            rank,
            f"{channel:02}",
            pytest.approx(scores[channel], rel=1e-12),
        )
        for author, (author_visits, scores) in enumerate(zip(visits, affinities))
        for rank, channel in enumerate(
            [idx for idx in np.argsort(-scores) if not author_visits[idx]][:5], 1
        )
    ]
    pairs = [
        (f"{author:03}", f"{channel:02}") for author, channel in np.argwhere(visits)
    ]
    model = ChannelRecommender(make_df(spark, "author string, subreddit string", pairs))
    assert collect_tuples(model.suggest(model.most_popular())) == expected


def test_shuffle_size_does_not_scale_with_authors_times_channels(
    spark, without_broadcasts
):
    def measure_shuffle(num_channels):
        users = spark.range(10_000).selectExpr(
            "string(id)", f"string(id % {num_channels})"
        )
        bots = spark.range(num_channels).selectExpr(
            "explode(array('bot', 'twin'))", "string(id)"
        )
        model = ChannelRecommender(users.union(bots).toDF("author", "subreddit"))
        with measured(spark) as metrics:
            assert (
                len(collect_tuples(model.suggest(model.most_popular()))) == 5 * 10_000
            )
        return metrics["shuffled"]

    assert 0 < measure_shuffle(num_channels=150) < 2 * measure_shuffle(num_channels=15)
