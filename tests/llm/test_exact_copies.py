import hashlib

import duckdb

from postflow.definitions import load_sql
from postflow.llm import reports
from postflow.llm.corpus import filter_by_verdicts
from postflow.llm.cuckoo import CuckooFilter
from postflow.llm.exact_copies import DigestIndex, Entry, Shard, find_exact_duplicates
from tests.llm.support import table
from tests.support import assert_same_rows, rows, count_rows_per_task, collect_tuples


def make_entry(doc_id):
    content = b"text %d" % doc_id
    return Entry(hashlib.sha256(content).digest(), content, doc_id, 0)


def test_cuckoo_filter_has_no_false_negatives_after_resize_and_delete():
    shard = Shard()
    initial_buckets = CuckooFilter().buckets
    for i in range(5000):
        shard.insert(make_entry(i))
    for i in range(0, 6000, 2):
        shard.delete(make_entry(i))
    reloaded = CuckooFilter(bytes(shard.filter))
    assert initial_buckets < reloaded.buckets <= 2048
    assert sorted(entry.keep_id for entry in shard) == list(range(1, 5000, 2))
    assert all(entry.digest in reloaded for entry in shard)
    assert sum(make_entry(i).digest in reloaded for i in range(0, 40_000, 2)) < 10


def test_false_positive_does_not_merge_or_delete_entries():
    shard, original = Shard(), make_entry(1)
    # Force a collision with a different digest that has the same fingerprint and buckets.
    colliding = Entry(original.digest[:18] + bytes(14), b"other text", 2, 0)
    shard.insert(original)
    assert colliding.digest in shard.filter
    shard.delete(colliding)
    shard.insert(colliding)
    assert [(entry.keep_id, entry.group_size) for entry in shard] == [(1, 1), (2, 1)]
    shard.delete(original)
    assert list(shard) == [colliding] and colliding.digest in shard.filter


def test_deduplication_handles_edge_cases(spark, monkeypatch):
    monkeypatch.setattr("postflow.llm.exact_copies.BLOCK_BYTES", 600)
    long_text = "x" * 3_000_000
    data = [
        (1, "Abc"),
        (-2, "aBC"),
        (None, "abc"),
        (3, "É"),
        (4, "é"),
        (5, None),
        (6, ""),
    ]
    data += [
        (7, long_text + "a"),
        (8, long_text + "b"),
        (9, "twice"),
        (9, "twice"),
        (None, "alone"),
    ]
    result_df = find_exact_duplicates(table(spark, data))
    assert collect_tuples(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (-2, 1, 3, False),
        (1, 1, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 2, True),
        (9, 9, 2, True),
    ]
    assert rows(find_exact_duplicates(table(spark, []))) == []


def test_hot_key_is_distributed_across_tasks(unaided):
    documents_df = unaided.range(8000, numPartitions=16).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'the same', string(id)) AS text"
    )
    result_df = find_exact_duplicates(documents_df)
    assert max(count_rows_per_task(result_df)) < 8000 / 3
    assert collect_tuples(result_df.groupBy("group_size", "kept").count()) == [
        (1, True, 4000),
        (4000, False, 3999),
        (4000, True, 1),
    ]
    deduped_df = filter_by_verdicts(
        documents_df.union(documents_df), result_df.union(result_df)
    )
    assert collect_tuples(deduped_df, "doc_id") == sorted(
        [(7998,), *zip(range(1, 8000, 2))]
    )


def test_persisted_index_supports_inserts_and_deletes(spark, tmp_path):
    def make_documents(indices, id_offset=0):
        return table(spark, [(i + id_offset, f"Text {i}") for i in indices])

    DigestIndex.empty(spark, 3).insert(make_documents(range(500))).save(
        str(tmp_path / "first")
    )
    index = DigestIndex.load(spark, str(tmp_path / "first"))
    index = index.delete(make_documents(range(200))).insert(
        make_documents(range(100, 300), 1000)
    )
    assert collect_tuples(
        index.save(str(tmp_path / "second")).find(make_documents(range(600)))
    ) == [
        *((i, None, 0) for i in range(100)),
        *((i, i + 1000, 1) for i in range(100, 200)),
        *((i, i + 1000, 2) for i in range(200, 300)),
        *((i, i, 1) for i in range(300, 500)),
        *((i, None, 0) for i in range(500, 600)),
    ]


def test_report_matches_reference_sql(sample):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample.path}/documents.parquet'")
    expected = (
        connection.sql(load_sql("exact_copy_report")).to_arrow_table().to_pylist()
    )
    assert_same_rows(sample.run(reports.exact_copy_report), expected)
