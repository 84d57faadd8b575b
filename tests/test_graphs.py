"""Test connected components, PageRank and community detection against matrix-based solutions."""

import random
from datetime import timedelta
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from postflow.operators.communities import find_communities
from postflow.operators.graphs import connected_components, page_rank
from postflow.plans.networks.authors import (
    author_influence_rank,
    find_author_rings,
    coordinated_author_rings,
)
from postflow.plans.networks.channels import channel_communities
from tests.support import (
    Tables,
    assert_same_rows,
    at,
    make_df,
    sort_rows,
    make_observation,
    collect_tuples,
    write_tables,
)

EDGE_SCHEMA = "src string, dst string, weight long"


@pytest.fixture(scope="module", autouse=True)
def start_jobs(awkward, sample, large):
    awkward.start(author_influence_rank, channel_communities)
    sample.start(author_influence_rank, channel_communities)
    large.start(channel_communities)


def to_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes),) * 2)
    for src, dst, weight in edges:
        weights[index[src], index[dst]] += weight
    return nodes, weights


def exact_pagerank(weights):
    num_nodes = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )


def test_long_chain_and_star_each_form_one_component(spark, without_broadcasts):
    edges = [*pairwise(range(300)), *((1_000, leaf) for leaf in range(1_001, 1_200))]
    components_df = connected_components(make_df(spark, "src int, dst int", edges))
    assert collect_tuples(components_df.groupBy("component").count(), "count") == [
        (200,),
        (300,),
    ]


def test_author_burst_forms_one_ring_without_pairwise_join(spark):
    """A pairwise join would yield over a billion pairs. The one-minute burst spans two time buckets."""
    observations_df = spark.range(50_000).selectExpr(
        "named_struct('name', concat('u', id)) AS author",
        "named_struct('display_name', 'news') AS subreddit",
        "explode(array('first title', 'second title', concat('own title ', id))) AS title",
    )
    created_at_expr = "timestamp_micros(570000000 + pmod(xxhash64(author, title), 60000000)) AS created_at"
    rings_df = find_author_rings(observations_df.selectExpr("*", created_at_expr))
    summary_df = rings_df.groupBy("ring", "ring_size", "links").count()
    assert collect_tuples(summary_df) == [("u0", 50_000, 49_999, 50_000)]


def test_rings_are_exact_at_time_window_boundaries(spark, tmp_path):
    rng, feed = random.Random(3), []
    for author, title in product(range(150), range(3)):
        start = at(hours=author % 10, seconds=rng.randrange(2 + author % 10) * 300)
        created_at = start + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
        feed.append(
            make_observation(
                "p", created_at, author=f"u{author}", title=f"title {title}"
            )
        )
    tables = Tables(spark, write_tables(tmp_path, feed_posts=rng.sample(feed, 400)))
    expected = tables.defined("coordinated_author_rings")
    assert_same_rows(tables.run(coordinated_author_rings), expected)


def test_pagerank_is_correct_when_hub_edges_are_salted(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr("postflow.operators.graphs.EDGES_PER_LANE", 7)
    edges = [("hub", f"leaf{i}", i + 1) for i in range(30)]
    edges += [("a", "b", 1), ("b", "a", 2), *((f"fan{i}", "a", 1) for i in range(200))]
    nodes, weights = to_adjacency_matrix(edges)
    expected = dict(zip(nodes, exact_pagerank(weights)))
    assert dict(
        collect_tuples(page_rank(make_df(spark, EDGE_SCHEMA, edges)))
    ) == pytest.approx(expected, rel=0.001)


def test_author_influence_matches_exact_pagerank_within_tolerance(tables):
    first_author_by_title, edges = {}, []
    for row in sorted(
        tables.defined("earliest_posts"), key=lambda row: (row["stamp"], row["id"])
    ):
        if row["author"] is not None and row["title_key"]:
            first_author = first_author_by_title.setdefault(
                row["title_key"], row["author"]
            )
            if first_author != row["author"]:
                edges.append((row["author"], first_author, 1))
    nodes, weights = to_adjacency_matrix(edges)
    authors, in_weights, influence = zip(*sort_rows(tables.run(author_influence_rank)))
    assert (list(authors), list(in_weights)) == (nodes, list(weights.sum(axis=0)))
    assert influence == pytest.approx(exact_pagerank(weights), rel=0.001)
    assert sum(influence) == pytest.approx(1)


def test_cliques_joined_by_weak_edges_form_separate_communities(spark):
    cliques = [[f"{prefix}{i}" for i in range(5)] for prefix in "abc"]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    communities_df = find_communities(
        make_df(spark, EDGE_SCHEMA, [*edges, ("a4", "b4", 1), ("b3", "c3", 1)])
    )
    assert collect_tuples(communities_df, "node", "community") == [
        (node, clique[0]) for clique in cliques for node in clique
    ]


def to_membership_matrix(labels):
    return np.array(
        [[label == other for other in set(labels)] for label in labels], dtype=float
    )


@pytest.mark.parametrize("data", ["awkward", "sample", "large"])
def test_channel_communities_have_locally_optimal_modularity(request, data):
    tables = request.getfixturevalue(data)
    overlaps = tables.defined("channel_audience_overlap")
    edges = [
        (overlap["channel_a"], overlap["channel_b"], overlap["shared_authors"])
        for overlap in overlaps
    ]
    nodes, weights = to_adjacency_matrix(edges)
    weights = weights + weights.T
    names, strengths, labels = zip(*sort_rows(tables.run(channel_communities)))
    assert (list(names), list(strengths)) == (nodes, list(weights.sum(axis=0)))
    assert all(label == names[labels.index(label)] for label in labels)

    modularity_matrix = (
        weights / weights.sum() - np.outer(strengths, strengths) / weights.sum() ** 2
    )
    np.fill_diagonal(modularity_matrix, 0)
    membership = to_membership_matrix(labels)
    node_gains = modularity_matrix @ membership
    community_matrix = membership.T @ modularity_matrix @ membership
    best_move_gains = np.maximum(node_gains.max(axis=1), 0) - (
        node_gains * membership
    ).sum(axis=1)
    assert 2 * best_move_gains.max() <= 0.001
    assert 2 * np.triu(community_matrix, 1).max() <= 0.001

    categories = {
        row["display_name"]: row["category"] for row in tables.sql("FROM channels")
    }
    category_membership = to_membership_matrix(
        [categories.get(name) or (name,) for name in names]
    )
    assert (
        community_matrix.trace()
        >= (category_membership.T @ modularity_matrix @ category_membership).trace()
        - 0.02
    )
