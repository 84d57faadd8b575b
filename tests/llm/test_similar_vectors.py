"""Test the LSH cosine similarity join against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from postflow.llm import reports
from postflow.llm.similar_vectors import StableHashes, link_similar_vectors
from tests.llm.support import min_id_per_component, sort_rows, table
from tests.support import rows, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(data):
    ids, vectors, labels = map(np.array, zip(*data))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    component_ids = min_id_per_component(ids.tolist(), zip(*np.nonzero(adjacency)))
    return sort_rows(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


@pytest.mark.parametrize("vectors", [1, 10**7])
def test_lsh_meets_target_miss_rate_at_threshold(vectors):
    rng = np.random.default_rng(0)
    hashes = StableHashes.planned(0.93, 0.02, vectors)
    base = unit(rng.normal(size=(5000, 64)))
    orthogonal = rng.normal(size=(5000, 64))
    orthogonal = unit(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    assert (hashes.buckets(base) == hashes.buckets(similar)).any(axis=1).mean() >= 0.97
    assert (hashes.buckets(base) == hashes.buckets(orthogonal)).mean() <= 1000 / vectors


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    data = [(20 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    data += [(1, [1, 0], 0), (1, [1, 0], 0), (None, [1e300, 1], 0), (2, [1e-300, 0], 0)]
    data += [(3, [1, 0], 1), (4, [1, 0], None), (5, [1, 0], None), (6, [1, 0, 0], 0)]
    data += [(7, [-1, 0], 0), (None, [0, 1], 0)]
    assert collect_tuples(
        link_similar_vectors(table(spark, data, EMBEDDINGS_SCHEMA))
    ) == [
        (None, 0, None, True),
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        *(
            (singleton_id, 0, singleton_id, True)
            for singleton_id in [*range(3, 8), *range(20, 32)]
        ),
    ]


def test_handles_empty_input(spark):
    assert rows(link_similar_vectors(table(spark, [], EMBEDDINGS_SCHEMA))) == []


@pytest.mark.parametrize("crowded", [60, 10_000])
def test_tiles_and_cliques_count_each_similar_pair_once(spark, monkeypatch, crowded):
    monkeypatch.setattr("postflow.llm.linking.TILE_ROWS", 50)
    monkeypatch.setattr("postflow.llm.similar_vectors.CROWDED", crowded)
    rng = np.random.default_rng(1)
    centroids = unit(rng.normal(size=(30, 16)))[rng.zipf(1.5, 700) % 30]
    vectors = centroids + rng.normal(size=(700, 16)) * rng.choice(
        [0, 0.02, 0.08], (700, 1)
    )
    data = [(i * 37 % 701, vector, i % 2) for i, vector in enumerate(vectors.tolist())]
    result_df = link_similar_vectors(
        table(spark, data, EMBEDDINGS_SCHEMA), miss_rate=1e-8
    )
    assert collect_tuples(result_df) == brute_force(data)


def test_report_matches_brute_force(sample, corpus):
    data = [tuple(row.values()) for row in corpus("embeddings")]
    assert collect_tuples(
        reports.similar_vector_report(sample.spark, sample.path)
    ) == brute_force(data)
