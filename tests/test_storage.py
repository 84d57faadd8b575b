"""Test atomic writes, materialized results and versioned tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from postflow.sinks.versioned import KeyedTable, VersionedTable
from postflow.storage import (
    Folder,
    Saved,
    commit_once,
    scratch_scope,
    get_checkpoint_root,
)
from tests.support import make_df, measured, physical_plan, collect_tuples

ENTRY_SCHEMA = "key string, value int"


def test_failed_write_leaves_no_partial_output(spark, tmp_path, folder):
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "last row").isNull()
    )
    with pytest.raises(Exception, match="last row"):
        commit_once(failing_df, folder, "load")
    assert not list(tmp_path.iterdir())


def test_repeated_commit_writes_only_missing_partitions(spark, folder):
    commit_once(make_df(spark, ENTRY_SCHEMA, [("a", 1)]), folder, "load", ["key"])
    commit_once(
        make_df(spark, ENTRY_SCHEMA, [("a", 2), ("b", 3)]), folder, "load", ["key"]
    )
    assert collect_tuples(folder.read("value int")) == [(1,), (3,)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_root(configured_session).path == "hdfs:///shared/postflow"


def test_saved_result_uses_shared_storage_and_exposes_metrics(spark):
    saved = Saved(spark.range(10), top=F.max("id"))
    assert (saved.count, saved.measures["top"]) == (10, 9)
    root = get_checkpoint_root(spark).path.removeprefix("file:")
    assert all(root in path for path in saved.rows.inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    (unscoped_file,) = Saved(spark.range(1, numPartitions=1)).rows.inputFiles()
    with scratch_scope():
        (scoped_file,) = Saved(spark.range(1, numPartitions=1)).rows.inputFiles()
    assert Folder(spark, unscoped_file).exists()
    assert not Folder(spark, scoped_file).exists()


@pytest.mark.parametrize(
    ("most_rows", "most_bytes"), [(10, 1 << 20), (9, 1 << 20), (10, 1)]
)
def test_broadcasts_only_within_row_and_byte_limits(
    spark, without_broadcasts, monkeypatch, most_rows, most_bytes
):
    monkeypatch.setattr("postflow.storage.BROADCAST_ROWS", most_rows)
    monkeypatch.setattr("postflow.storage.BROADCAST_BYTES", most_bytes)
    joined_df = spark.range(100).join(Saved(spark.range(10)).for_join(), "id")
    assert ("Broadcast" in physical_plan(joined_df)) == (
        most_rows == 10 and most_bytes > 1
    )


@pytest.mark.parametrize("wrapping", ["{}", "struct({})", "array(struct(array({})))"])
def test_broadcast_limit_applies_to_uncompressed_size(spark, wrapping):
    assert not Saved(
        spark.range(400).selectExpr(wrapping.format("repeat('x', 100000)"))
    ).is_small
    assert Saved(
        spark.range(400).selectExpr(wrapping.format("repeat('x', 1000)"))
    ).is_small


def test_commits_are_idempotent_and_earlier_versions_stay_readable(spark, folder):
    table = VersionedTable(folder, ENTRY_SCHEMA)
    assert collect_tuples(table.read()) == []
    assert table.append(0, make_df(spark, ENTRY_SCHEMA, [("a", 1)]))
    assert not table.append(0, make_df(spark, ENTRY_SCHEMA, [("a", 9)]))
    table.append(1, make_df(spark, ENTRY_SCHEMA, [("b", 2)]))
    table.replace(2, make_df(spark, ENTRY_SCHEMA, [("c", 3)]))
    assert collect_tuples(table.read(before=2)) == [("a", 1), ("b", 2)]
    assert collect_tuples(table.read()) == [("c", 3)]


def test_writer_removes_only_its_own_superseded_commits(spark, folder):
    VersionedTable(folder, ENTRY_SCHEMA).replace(
        0, make_df(spark, ENTRY_SCHEMA, [("a", 0)])
    )
    (existing_commit,) = folder.names()
    table = VersionedTable(folder, ENTRY_SCHEMA)
    for version in range(1, 5):
        table.replace(version, make_df(spark, ENTRY_SCHEMA, [("a", version)]))
    assert table.versions() == [0, 3, 4] and table.superseded() == [existing_commit]


def test_appended_rows_are_never_rewritten(spark, folder, monkeypatch):
    monkeypatch.setattr("postflow.sinks.versioned.COMPACT_AFTER", 4)
    table = VersionedTable(folder, ENTRY_SCHEMA)
    files = set()
    for version in range(7):
        table.append(version, make_df(spark, ENTRY_SCHEMA, [("a", version)]))
        files.update(table.changes(version).inputFiles())
    assert files == set(folder.read(ENTRY_SCHEMA).inputFiles())


def test_keyed_table_matches_reference_dict_across_compactions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("postflow.sinks.versioned.COMPACT_AFTER", 4)
    steps = [
        ("ab", ""),
        ("bc", "a"),
        ("d", "b"),
        ("a", "x"),
        ("", "cd"),
        ("c", ""),
        ("", ""),
    ]
    for base_size in (0, 5_000):
        table = KeyedTable(folder / str(base_size), ENTRY_SCHEMA, ["key"])
        expected = {"x": 0} | {f"k{i}": i for i in range(base_size)}
        table.replace(0, make_df(spark, ENTRY_SCHEMA, list(expected.items())))
        for version, (upsert_keys, delete_keys) in enumerate(steps, start=1):
            upserts, previous = (
                dict.fromkeys(upsert_keys, version - 1 or None),
                expected,
            )
            deletes_df = make_df(spark, "key string", list(zip(delete_keys)))
            table.exchange(
                version, make_df(spark, ENTRY_SCHEMA, list(upserts.items())), deletes_df
            )
            expected = {
                key: value for key, value in previous.items() if key not in delete_keys
            } | upserts
            assert collect_tuples(table.read()) == sorted(expected.items())
            assert collect_tuples(table.read_whole()) == sorted(expected.items())
        assert collect_tuples(table.read(before=len(steps))) == sorted(previous.items())
        # Small deltas are compacted together without rewriting a large base snapshot.
        assert len(table.folder.names()) <= 4 and (0 in table.versions()) == bool(
            base_size
        )


def test_stored_row_count_is_at_most_twice_live_row_count(spark, folder):
    table = KeyedTable(folder, ENTRY_SCHEMA, ["key"])
    keyed_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "md5(string(id)) AS key", "int(id) AS value"
    )
    table.replace(0, keyed_df)
    for version in range(1, 30):
        table.upsert(version, keyed_df.filter(f"value % 10 = {version % 10}"))
        assert folder.read(ENTRY_SCHEMA).count() <= 2 * 2_000


def test_small_lookup_avoids_full_table_scan(spark, folder):
    table = KeyedTable(folder, ENTRY_SCHEMA, ["key"])
    table.replace(
        0, spark.range(500_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    actual_df = table.around(make_df(spark, "key string", [("100007",), ("499999",)]))
    assert sorted(row.value for row in actual_df.collect()) == [100_007, 499_999]
    scan = actual_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 100_000


def test_large_lookup_computes_key_ranges_without_shuffling_keys(spark, folder):
    table = KeyedTable(folder, ENTRY_SCHEMA, ["key"])
    table.replace(0, make_df(spark, ENTRY_SCHEMA, [("a1", 1), ("z", 2)]))
    with measured(spark) as metrics:
        actual_df = table.around(
            spark.range(0, 50_000, 1, 2).selectExpr("md5(string(id)) AS key")
        )
    assert collect_tuples(actual_df) == [("a1", 1)]
    assert 0 < metrics["shuffled"] < 250_000
