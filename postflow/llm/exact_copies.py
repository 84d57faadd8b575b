"""Exact text deduplication using a sharded cuckoo-filter index.

Texts are duplicates if they are identical after ASCII lowercasing, and are sharded by SHA-256
digest. A filter miss guarantees that a text is new. A hit may be a false positive, so it is
verified against the stored contents with the same fingerprint.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from postflow.llm.arrays import SLICE_BYTES, iter_bounded_slices, iter_text_blocks
from postflow.llm.corpus import select_hashed_texts, estimate_partition_count
from postflow.llm.cuckoo import CuckooFilter, fingerprint
from postflow.llm.workers import map_blocks
from postflow.operators.joins import balanced_join
from postflow.storage import empty_frame, broadcast_if_small

SHARD_BYTES = 1 << 20

# Duplicates are pre-aggregated before the shuffle, so a hot key sends only one row per block.
BLOCK_BYTES = 48 << 20

# Row kinds, in the order a shard processes them.
_FILTER, _STORED, _INSERT, _DELETE = range(4)

_ENTRY_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "kind": pa.int32(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "keep_hash": pa.int64(),
        "group_size": pa.int64(),
    }
)


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group exact duplicates and flag which rows to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash`` per row.
    Each group keeps the row with the largest id (nulls rank lowest), breaking ties by the largest
    ``text_hash``. Rows with the same id and text are all counted and get the same result.
    Null text is treated as empty, and long texts are compared in full.
    Other columns are ignored, and empty input returns no rows.
    """
    empty_index = DigestIndex.empty(
        documents.sparkSession, estimate_partition_count(documents, SHARD_BYTES)
    )
    # Most texts are unique and need no lookup. The index has counts for the rest, even hot keys.
    duplicates = (
        empty_index.insert(documents).entries.where("group_size > 1").drop("content")
    )
    # Rebalance to avoid writing one small file per index task.
    duplicates = duplicates.hint("rebalance")
    joined = balanced_join(
        _digest_documents(documents),
        duplicates,
        "digest",
        "left",
        counted_in="group_size",
    )
    return joined.selectExpr(
        "doc_id",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "group_size IS NULL OR (doc_id <=> keep_id AND text_hash = keep_hash) AS kept",
        "digest",
        "text_hash",
    )


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of distinct texts, with one cuckoo filter of digests per shard.

    Updates return a new index and leave the old one valid, so tasks are safe to retry. Each update
    scans all stored texts, so prefer large batches. A task holds one shard in memory at a time:
    choose ``shards`` so that each has a few megabytes of distinct text.
    """

    rows: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> "DigestIndex":
        return cls(empty_frame(spark, from_arrow_schema(_ENTRY_SCHEMA)), shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        rows = spark.read.parquet(path)
        return cls(rows, rows.schema["shard"].metadata["shards"])

    def save(self, path: str) -> "DigestIndex":
        """Write the index to a directory that must not already exist."""
        self.rows.withMetadata("shard", {"shards": self.shards}).write.parquet(path)
        return self.load(self.rows.sparkSession, path)

    @property
    def entries(self) -> DataFrame:
        """One row per indexed text, with its retained document and occurrence count."""
        return self.rows.where(col("kind") == _STORED).drop("shard", "kind")

    def insert(self, documents: DataFrame) -> "DigestIndex":
        return self._changed(documents, _INSERT)

    def delete(self, documents: DataFrame) -> "DigestIndex":
        """Remove these texts and all their duplicates. Texts not in the index are ignored."""
        return self._changed(documents, _DELETE)

    def find(self, documents: DataFrame) -> DataFrame:
        """Look up the ``keep_id`` and ``group_size`` (0 if not indexed) of each document's text.

        Only digests are sent to the filters, and contents are compared only for filter hits.
        """
        queries = _digest_documents(documents)
        shard = expr(
            f"bigint(conv(hex(substring(digest, 1, 7)), 16, 10)) % {self.shards}"
        )
        probes = (
            queries.select(shard.alias("shard"), "digest").distinct().groupBy("shard")
        )
        filters = self.rows.where(col("kind") == _FILTER).select("shard", "content")
        hits = probes.cogroup(filters.groupBy("shard")).applyInArrow(
            _probe_shard, "digest binary"
        )
        candidates = self.entries.join(broadcast_if_small(hits), "digest", "left_semi")
        verified = balanced_join(queries, candidates, ["digest", "content"], "left")
        return verified.selectExpr(
            "doc_id", "keep_id", "coalesce(group_size, 0) AS group_size"
        )

    def _changed(self, documents: DataFrame, kind: int) -> "DigestIndex":
        changes = map_blocks(
            select_hashed_texts(documents),
            partial(_pre_aggregate_entries, kind, self.shards),
            _ENTRY_SCHEMA,
        )
        by_shard = self.rows.union(changes).repartition("shard")
        ordered = by_shard.sortWithinPartitions("shard", "kind")
        return replace(
            self, rows=map_blocks(ordered, partial(_apply, self.shards), _ENTRY_SCHEMA)
        )


@dataclass
class Entry:
    """A normalised text with its retained document and occurrence count."""

    digest: bytes
    content: bytes
    keep_id: int | None
    keep_hash: int
    group_size: int = 1

    def absorb(self, other: "Entry") -> None:
        winner = max(self, other, key=Entry._priority)
        self.keep_id, self.keep_hash = winner.keep_id, winner.keep_hash
        self.group_size += other.group_size

    def _priority(self) -> tuple:
        return self.keep_id is not None, self.keep_id or 0, self.keep_hash


class Shard:
    """A cuckoo filter and its entries, bucketed by fingerprint."""

    def __init__(self):
        self.filter = CuckooFilter()
        self._buckets: dict[int, list[Entry]] = defaultdict(list)

    def __iter__(self) -> Iterator[Entry]:
        return (entry for bucket in self._buckets.values() for entry in bucket)

    def store(self, entry: Entry) -> None:
        self._buckets[fingerprint(entry.digest)].append(entry)

    def insert(self, entry: Entry) -> None:
        if existing := self._verified_hit(entry):
            existing.absorb(entry)
            return
        self.store(entry)
        if not self.filter.insert(entry.digest):
            self.filter = self.filter.resized([stored.digest for stored in self])

    def delete(self, entry: Entry) -> None:
        if existing := self._verified_hit(entry):
            self._buckets[fingerprint(entry.digest)].remove(existing)
            self.filter.delete(entry.digest)

    def _verified_hit(self, entry: Entry) -> Entry | None:
        if entry.digest not in self.filter:
            return None
        bucket = self._buckets[fingerprint(entry.digest)]
        return next(
            (stored for stored in bucket if stored.content == entry.content), None
        )


def _digest_documents(documents: DataFrame) -> DataFrame:
    schema = "digest binary, content binary, doc_id long, text_hash long"
    return select_hashed_texts(documents).mapInArrow(_digest_batches, schema)


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["text"]):
            rows = batch[row_slice]
            contents = pc.ascii_lower(rows["text"]).cast(pa.binary())
            digests = [
                hashlib.sha256(content).digest() for content in contents.to_pylist()
            ]
            ids = {"doc_id": rows["doc_id"], "text_hash": rows["text_hash"]}
            yield pa.record_batch({"digest": digests, "content": contents, **ids})


def _pre_aggregate_entries(
    kind: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        seen: dict[bytes, Entry] = {}
        for row in _iter_tuples(_digest_batches(block)):
            entry = Entry(*row)
            if (existing := seen.setdefault(entry.content, entry)) is not entry:
                existing.absorb(entry)
        yield from _entries_to_batches(seen.values(), kind, shards)


def _apply(shards: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply inserts and deletes to each shard in a partition in a single streaming pass."""
    for shard_id, rows in groupby(_iter_tuples(batches), itemgetter(0)):
        shard = Shard()
        handlers = {_STORED: shard.store, _INSERT: shard.insert, _DELETE: shard.delete}
        for _, kind, *fields in rows:
            entry = Entry(*fields)
            if kind == _FILTER:
                shard.filter = CuckooFilter(entry.content)
            else:
                handlers[kind](entry)
        filter_row = {
            "shard": shard_id,
            "kind": _FILTER,
            "content": bytes(shard.filter),
        }
        yield pa.RecordBatch.from_pylist([filter_row], _ENTRY_SCHEMA)
        yield from _entries_to_batches(shard, _STORED, shards)


def _probe_shard(asked: pa.Table, saved: pa.Table) -> pa.Table:
    cuckoo_filter = CuckooFilter(*saved["content"].to_pylist())
    hits = [digest for digest in asked["digest"].to_pylist() if digest in cuckoo_filter]
    return pa.table({"digest": pa.array(hits, pa.binary())})


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["content"]):
            yield from zip(*batch[row_slice].to_pydict().values())


def _entries_to_batches(
    entries: Iterable[Entry], kind: int, shards: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for entry in entries:
        shard_id = int.from_bytes(entry.digest[:7]) % shards
        rows.append({"shard": shard_id, "kind": kind, **vars(entry)})
        n_bytes += len(entry.content)
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
