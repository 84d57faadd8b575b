"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np

from postflow.llm import reports
from postflow.llm.arrays import Lists
from postflow.llm.near_copies import JaccardJoin, sparse_product
from tests.llm.support import (
    min_id_per_component,
    make_edge_case_documents,
    sort_rows,
    table,
)
from tests.support import rows, collect_tuples


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def links(shingle_sets):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b), 1)
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]


def components(data):
    ids = [doc_id for doc_id, _ in data]
    shingle_sets = [shingles(text) for _, text in data]
    return sort_rows(
        zip(ids, map(len, shingle_sets), min_id_per_component(ids, links(shingle_sets)))
    )


def words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def generate_near_duplicates(count):
    """Generate texts by chaining small edits, so many pairs are near the similarity threshold."""
    rng = random.Random(1)
    texts = [words(n * 40, n * 40 + 90).split() for n in range(6)]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randrange(4)] = [
                f"e{rng.randrange(3)}"
            ] * rng.randrange(3)
        texts.append(text)
    return list(zip(rng.sample(range(1000, 9000), count), map(" ".join, texts)))


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    matrix = rng.random((90, 1500)) < rng.random(1500) ** 3
    weights = rng.integers(1, 9, 1500)
    columns = np.nonzero(matrix)[1]
    lengths = matrix.sum(axis=1)
    left, right = np.arange(50), np.arange(30, 90)
    actual = sparse_product(
        Lists(-columns, lengths), Lists(weights[columns], lengths), left, right
    )
    assert (actual == (matrix[left] * weights) @ matrix[right].T).all()


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    data = make_edge_case_documents()
    data += [(200, words(0, 8)), (201, words(0, 9)), (202, words(100, 107))]
    data += [
        (203, words(100, 108)),
        (204, "Few\tWORDS"),
        (205, "few words\n"),
        (None, "b"),
    ]
    data += [(206, "É x"), (207, "é x"), (208, "few\xa0words"), (209, "words few")]
    result_df = JaccardJoin(table(spark, data)).components()
    assert collect_tuples(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == components(data)
    assert collect_tuples(result_df.filter("NOT kept"), "doc_id") == [
        (None,),
        (201,),
        (205,),
    ]


def test_handles_empty_input(spark):
    assert rows(JaccardJoin(table(spark, [])).components()) == []


def test_small_blocks_and_tiles_find_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr("postflow.llm.incidence.ROW_BLOCK_BYTES", 30_000)
    monkeypatch.setattr("postflow.llm.incidence.COLUMN_BLOCK_BYTES", 50_000)
    monkeypatch.setattr("postflow.llm.linking.TILE_ROWS", 16)
    data = generate_near_duplicates(600)
    join = JaccardJoin(table(spark, data))
    assert collect_tuples(
        join.components(), "doc_id", "n_shingles", "component_id"
    ) == components(data)

    min_ids = {
        frozenset(shingles(text)): doc_id for doc_id, text in sorted(data, reverse=True)
    }
    shingle_sets = sorted(min_ids, key=min_ids.get)
    pairs = [(shingle_sets[i], shingle_sets[j]) for i, j in links(shingle_sets)]
    assert collect_tuples(join.pairs()) == [
        (min_ids[a], min_ids[b], len(a & b), len(a | b)) for a, b in pairs
    ]
    members = sorted(
        (doc_id, min_ids[frozenset(shingles(text))]) for doc_id, text in data
    )
    assert collect_tuples(join.membership(), "doc_id", "representative_id") == members


def test_handles_large_duplicate_clusters_and_shared_passage(spark):
    text_expr = f"""CASE id % 3
        WHEN 0 THEN '{words(0, 60)}'
        WHEN 1 THEN replace('{words(100, 160)}', concat('w', 100 + id % 59), concat('own', id))
        ELSE concat('{words(200, 230)}', repeat(concat(' a', id, ' b', id, ' c', id), 3)) END"""
    documents_df = spark.range(45_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    result_df = JaccardJoin(documents_df).components()
    assert (
        result_df.filter(
            "component_id = if(doc_id % 3 = 2, doc_id, doc_id % 3)"
        ).count()
        == 45_000
    )


def test_report_matches_brute_force(sample, corpus):
    data = [(row["doc_id"], row["text"]) for row in corpus("documents")]
    assert collect_tuples(
        reports.near_copy_report(sample.spark, sample.path)
    ) == components(data)
