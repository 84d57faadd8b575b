"""Versioned Parquet tables for state and results that persist across batches.

Commits are atomic and idempotent: recommitting a version is a no-op. Until the next commit,
``read(before=n)`` returns the snapshot preceding commit ``n``, so a job that crashed between
writes to two tables computes the same changes on replay.

A writer deletes its own commits once they are superseded. Commits from earlier runs are
retained; :meth:`VersionedTable.superseded` lists them.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    left,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from postflow.operators.picking import greatest_row
from postflow.storage import (
    Folder,
    CommitManager,
    Saved,
    empty_frame,
    broadcast_if_small,
)

# Compaction limits a keyed table to roughly this many commits.
COMPACT_AFTER = 16

# Maximum number of key ranges scanned per lookup, and maximum length of each range's prefix.
KEY_RANGES = 64
PREFIX_LENGTH = 12


class _Commit(NamedTuple):
    """A commit folder covering versions ``since`` through ``version``."""

    version: int
    since: int

    @property
    def name(self) -> str:
        return f"{self.version:012d}-since-{self.since}"


class VersionedTable:
    """A table whose commits either append or overwrite. Appended rows are never rewritten."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()
        self._own = CommitManager(folder)

    def versions(self) -> list[int]:
        return sorted({commit.version for commit in self._commits()})

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def append(self, version: int, rows: DataFrame) -> bool:
        """Append rows. Return False without evaluating them if the version is already committed."""
        return self._commit(_Commit(version, version), self._conform(rows))

    def replace(self, version: int, rows: DataFrame) -> bool:
        """Overwrite the table with ``rows``. Return False if the version is already committed."""
        return self._commit(_Commit(version, 0), self._conform(rows))

    def read(self, before: int | None = None) -> DataFrame:
        return self._load(self._current(before), self.schema)

    def changes(self, version: int) -> DataFrame:
        """Return the rows appended in the given version."""
        return self._load([_Commit(version, version)], self.schema)

    def superseded(self) -> list[str]:
        """List the subfolders not needed by the current snapshot or a replay of the last commit."""
        required_commits = {
            *self._current(None),
            *self._current(self.next_version() - 1),
        }
        return [
            commit.name for commit in self._commits() if commit not in required_commits
        ]

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)

    def _commit(self, commit: _Commit, rows: DataFrame) -> bool:
        if commit.version < self.next_version():
            return False
        self._own.commit(rows, commit.name)
        self._tidy(commit.version)
        return True

    def _tidy(self, version: int) -> None:
        self._own.remove(self.superseded())

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*map(int, name.split("-since-"))) for name in self.folder.names()
        ]

    def _current(self, before: int | None) -> list[_Commit]:
        """Return the minimal set of commits that make up the snapshot, oldest first."""
        snapshot_commits = []
        for commit in sorted(
            self._commits(), key=lambda commit: (-commit.version, commit.since)
        ):
            if before is None or commit.version < before:
                snapshot_commits.append(commit)
                before = commit.since
        return snapshot_commits[::-1]

    def _load(self, commits: Sequence[_Commit], schema: StructType) -> DataFrame:
        spark = self.folder.spark
        if not commits:
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(
            *(f"{self.folder}/{commit.name}" for commit in commits)
        )


class KeyedTable(VersionedTable):
    """A table with one row per key and last-write-wins semantics. Keys must not be null.

    Files are sorted by key, so a filter on the leading key skips most of them. Small commits are
    compacted together, and merged into a larger one only once they reach half its size. Write
    amplification is therefore logarithmic, regardless of the number of batches.
    """

    def __init__(self, folder: Folder, schema: StructType | str, keys: Sequence[str]):
        super().__init__(folder, schema)
        self.keys = list(keys)
        self._stored = (
            StructType([*self.schema])
            .add("_version", "long")
            .add("_deleted", "boolean")
        )

    def upsert(
        self, version: int, rows: DataFrame, delete_where: str = "false"
    ) -> bool:
        """Upsert rows, writing tombstones for those that match ``delete_where``.

        Keys must be unique within ``rows``.
        """
        tombstone_expr = f"if({delete_where}, true, NULL) AS _deleted"
        changes_df = rows.selectExpr(
            *self.schema.names, f"{version}L AS _version", tombstone_expr
        )
        sorted_df = changes_df.to(self._stored).sortWithinPartitions(*self.keys)
        return self._commit(_Commit(version, version), sorted_df)

    def exchange(self, version: int, rows: DataFrame, deletes_df: DataFrame) -> bool:
        """Upsert ``rows`` and delete the keys in ``deletes_df``. The key sets must be disjoint."""
        tombstones_df = deletes_df.selectExpr(*self.keys, "true AS _gone")
        return self.upsert(
            version, rows.unionByName(tombstones_df, allowMissingColumns=True), "_gone"
        )

    def append(self, version: int, rows: DataFrame) -> bool:
        return self.upsert(version, rows)

    def replace(self, version: int, rows: DataFrame) -> bool:
        return super().replace(version, self._in_key_ranges(rows))

    def superseding(
        self, rows: DataFrame, order_by: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        """Return the latest row per key by ``order_by``, if it is new or newer than the stored row.

        The stored row's ``order_by`` and ``extra_columns`` are added as the struct ``stored``.
        """
        stored_df = self.read()
        if self.versions():
            incoming = Saved(rows)
            rows = incoming.rows
            stored_df = self.around(incoming.rows)
            if incoming.is_small:
                stored_df = stored_df.join(incoming.for_join(), self.keys, "left_semi")
        stored_df = stored_df.select(
            *self.keys, struct(*order_by, *extra_columns).alias("stored")
        )
        is_newer = struct(*order_by) > struct(*(f"stored.{name}" for name in order_by))
        # The join reuses the partitioning from deduplication, so these rows are shuffled only once.
        latest_df = greatest_row(rows, self.keys, order_by)
        return latest_df.join(stored_df, self.keys, "left").filter(
            isnull("stored") | is_newer
        )

    def around(self, rows: DataFrame) -> DataFrame:
        """Read a few prefix ranges covering the leading key of ``rows``, which must be a string."""
        leading_key = self.keys[0]
        prefix_cols = [
            left(leading_key, lit(length)) for length in range(PREFIX_LENGTH + 1)
        ]
        # Use HLL estimates to rule out high-cardinality prefix lengths before collecting prefixes.
        estimates_df = rows.agg(
            *(hll_sketch_estimate(hll_sketch_agg(col)) for col in prefix_cols)
        )
        candidate_cols = [
            col
            for col, estimate in zip(prefix_cols, estimates_df.first())
            if estimate <= 2 * KEY_RANGES
        ]
        prefix_sets = rows.agg(*map(collect_set, candidate_cols)).first()
        longest_prefixes = [
            prefixes for prefixes in prefix_sets if len(prefixes) <= KEY_RANGES
        ][-1]
        predicates = map(F.col(leading_key).startswith, longest_prefixes)
        return self.read().filter(reduce(or_, predicates, lit(False)))

    def read(self, before: int | None = None) -> DataFrame:
        return self._without_deleted(self._newest(self._current(before)))

    def read_whole(self) -> DataFrame:
        """Like :meth:`read`, but for full scans: only keys and row positions are shuffled.

        Superseded rows are identified eagerly and tracked as per-file bitmasks (deletion vectors).
        """
        commits = self._current(None)
        if len(commits) < 2:
            return self.read()
        indexed_df = self._load(commits, self._stored).selectExpr(
            "*",
            "xxhash64(_metadata.file_path) AS _file",
            "_metadata.row_index div 64 AS _word",
            "int(_metadata.row_index % 64) AS _bit",
        )
        delta_keys_df = self._load(commits[1:], self._stored).selectExpr(
            *self.keys, "_version AS _later"
        )
        deletion_masks_df = (
            indexed_df.join(delta_keys_df, self.keys)
            .filter("_version IS NULL OR _version < _later")
            .groupBy("_file", "_word")
            .agg(expr("bit_or(shiftleft(1L, _bit)) AS _mask"))
        )
        masked_df = indexed_df.join(
            broadcast_if_small(deletion_masks_df), ["_file", "_word"], "left"
        )
        return self._without_deleted(
            masked_df.filter("_mask IS NULL OR getbit(_mask, _bit) = 0")
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in ``version``, which must be the latest commit."""
        return self._without_deleted(
            self._load([_Commit(version, version)], self._stored)
        )

    def _newest(self, commits: Sequence[_Commit]) -> DataFrame:
        """Return the latest row per key. The base commit, usually largest, is only anti-joined."""
        df = self._load(commits[:1], self._stored)
        if len(commits) > 1:
            deltas_df = self._load(commits[1:], self._stored)
            latest_df = (
                greatest_row(deltas_df, self.keys, ["_version"])
                if len(commits) > 2
                else deltas_df
            )
            df = df.join(deltas_df, self.keys, "left_anti").unionByName(latest_df)
        return df

    def _tidy(self, version: int) -> None:
        prior_commits = self._current(before=version)
        if to_compact := self._due(prior_commits):
            compacted_df = self._newest(to_compact)
            if to_compact == prior_commits:
                compacted_df = compacted_df.filter("_deleted IS NULL")
            self._own.commit(
                self._in_key_ranges(compacted_df),
                _Commit(to_compact[-1].version, to_compact[0].since).name,
            )
        super()._tidy(version)

    def _due(self, commits: list[_Commit]) -> list[_Commit]:
        """Return the commits to compact, or an empty list if compaction is not yet worth a job.

        Compaction starts at the oldest commit whose successors total at least half its size.
        """
        if len(commits) < 4:
            return []
        sizes = [(self.folder / commit.name).size() for commit in commits]
        candidate_indices = (
            i for i, size in enumerate(sizes) if 2 * sum(sizes[i + 1 :]) >= size
        )
        start_index = next(candidate_indices, len(commits) - 2)
        return (
            commits[start_index:]
            if start_index == 0 or len(commits) >= COMPACT_AFTER
            else []
        )

    def _in_key_ranges(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)

    def _without_deleted(self, rows: DataFrame) -> DataFrame:
        return rows.filter("_deleted IS NULL").select(*self.schema.names)
