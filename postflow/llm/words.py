"""Compute a result once per distinct pre-token in a corpus and join it back to the documents.

1. Each block of documents is exploded into pre-tokens ("words") and dictionary-encoded: the block
   stores every word once, and its documents refer to words by dictionary index ("slot").
2. The words of all blocks are hash-partitioned. Each distinct word is processed exactly once.
3. The results are shuffled back and joined to their block's documents.

A word is shuffled once per block, regardless of its frequency. All words sent from one block to one
bucket are packed into a single row, because one row per word would be several times the corpus size.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, explode, expr
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh32_intdigest

from postflow.llm.arrays import (
    Lists,
    compact,
    restore_compacted,
    find_runs,
    iter_text_blocks,
)
from postflow.llm.chunks import iter_string_batches, dictionary_encode_chunks
from postflow.llm.corpus import select_texts
from postflow.llm.workers import map_blocks
from postflow.storage import Saved

BLOCK_BYTES = 40 << 20

# A task caches the distinct words of one bucket at a time.
WORDS_PER_BUCKET = 250_000

# This byte never occurs in UTF-8.
_SEPARATOR = b"\xff"

_COMPACT_TYPE = pa.list_(pa.binary())
_EXPLODED_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "words": pa.list_(pa.binary()),
        "doc_ids": pa.list_(pa.int64()),
        "uses": pa.list_(_COMPACT_TYPE),
    }
)
_WORD_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "slots": _COMPACT_TYPE,
        "words": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "slots": _COMPACT_TYPE,
        "values": _COMPACT_TYPE,
        "lengths": _COMPACT_TYPE,
    }
)


class WordJob(Protocol):
    """The job-specific steps of :func:`map_distinct_words`."""

    columns: str

    def split(self, chunk: str) -> Sequence[str]:
        """Split a chunk of text into words."""

    def describe(self, word_slots: Lists, texts: pa.Array) -> Sequence[np.ndarray]:
        """Return the occurrence data that ``combine`` needs, given each text's word slots in order."""

    def work_out(self, word: str) -> Sequence[int]:
        """Compute the result for one word."""

    def combine(self, occurrences: Sequence[np.ndarray], results: Lists) -> dict:
        """Build the texts' ``columns`` from the output of ``describe`` and the per-slot results."""


def map_distinct_words(documents: DataFrame, job: WordJob) -> DataFrame:
    """Return ``doc_id`` and the job's output columns for each row of ``documents``."""
    encoded_blocks = map_blocks(
        select_texts(documents), partial(_explode_blocks, job), _EXPLODED_SCHEMA
    )
    source_partition = expr("int(block >> 32)")
    exploded = Saved(
        encoded_blocks, compression="zstd", tasks=F.max(source_partition) + 1
    )
    words = exploded.rows.where("words IS NOT NULL").select("block", "words")
    occurrences = exploded.rows.where("doc_ids IS NOT NULL").select(
        "block", "doc_ids", "uses"
    )
    distinct_count = (
        words.select(explode("words")).agg(approx_count_distinct("col")).first()[0]
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(4 * parallelism, distinct_count // WORDS_PER_BUCKET)

    def apply_job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _process_bucket(job, batches)

    results = (
        map_blocks(words, partial(_assign_buckets, num_buckets), _WORD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(apply_job, from_arrow_schema(_RESULT_SCHEMA))
    )
    # Sort-merge join on block: results sort first, so the block's documents can be streamed.
    return (
        results.unionByName(occurrences, allowMissingColumns=True)
        .repartitionById(exploded.measures["tasks"] or 1, source_partition)
        .sortWithinPartitions("block", col("doc_ids").isNotNull())
        .mapInArrow(partial(_join_results, job), f"doc_id long, {job.columns}")
    )


def _explode_blocks(
    job: WordJob, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row with its word dictionary and one row per document slice."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, slices in enumerate(
        iter_text_blocks(batches, BLOCK_BYTES), first_block_id
    ):
        words, encoded_slices = _dictionary_encode_words(
            job, [batch["text"] for batch in slices]
        )
        yield pa.RecordBatch.from_pylist(
            [{"block": block_id, "words": words}], _EXPLODED_SCHEMA
        )
        for batch, slots in zip(slices, encoded_slices):
            occurrences = [
                compact(array) for array in job.describe(slots, batch["text"])
            ]
            row = {
                "block": block_id,
                "doc_ids": batch["doc_id"].to_pylist(),
                "uses": occurrences,
            }
            yield pa.RecordBatch.from_pylist([row], _EXPLODED_SCHEMA)


def _dictionary_encode_words(
    job: WordJob, slices: list[pa.Array]
) -> tuple[list[str], Iterator[Lists]]:
    """Return the distinct words, most frequent first to keep slots small, and each text's slots."""
    chunks, chunked_texts = dictionary_encode_chunks(slices)
    word_to_id = defaultdict(count().__next__)
    word_ids = []
    lengths = []
    for chunk_batch in iter_string_batches(chunks):
        for chunk_words in map(job.split, chunk_batch):
            word_ids.extend(map(word_to_id.__getitem__, chunk_words))
            lengths.append(len(chunk_words))
    word_ids = np.array(word_ids, np.int64)
    lengths = np.array(lengths, np.int64)

    chunk_counts = sum(
        np.bincount(text.values, minlength=len(chunks)) for text in chunked_texts
    )
    order = np.argsort(
        -np.bincount(word_ids, np.repeat(chunk_counts, lengths)), kind="stable"
    )
    chunk_slots = Lists(np.argsort(order)[word_ids], lengths)
    words = np.array(list(word_to_id), object)[order].tolist()
    return words, (text.expand(chunk_slots) for text in chunked_texts)


def _assign_buckets(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's words into buckets."""
    for row in _rows(batches):
        words = np.array(row["words"], object)
        bucket_ids = np.fromiter(map(xxh32_intdigest, words), np.int64) % buckets
        slots = np.argsort(bucket_ids, kind="stable")
        bucket_rows = []
        for start, length in zip(*find_runs(bucket_ids[slots])):
            bucket_slots = slots[start : start + length]
            bucket_rows.append(
                {
                    "bucket": bucket_ids[bucket_slots[0]],
                    "block": row["block"],
                    "slots": compact(np.diff(bucket_slots, prepend=0)),
                    "words": zstandard.compress(_SEPARATOR.join(words[bucket_slots])),
                }
            )
        yield pa.RecordBatch.from_pylist(bucket_rows, _WORD_SCHEMA)


def _process_bucket(
    job: WordJob, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache: dict[bytes, bytes] = {}
    for row in _rows(batches):
        words = zstandard.decompress(row["words"]).split(_SEPARATOR)
        for word in set(words).difference(cache):
            cache[word] = np.array(job.work_out(word.decode()), np.int32).tobytes()
        results = list(map(cache.__getitem__, words))
        row["values"] = compact(np.frombuffer(b"".join(results), np.int32))
        row["lengths"] = compact(np.fromiter(map(len, results), np.int64) // 4)
        yield pa.RecordBatch.from_pylist([row], _RESULT_SCHEMA)


def _join_results(
    job: WordJob, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = None
    for row in _rows(batches):
        if row["block"] != block_id:
            block_id = row["block"]
            result_rows = []
            results = None
        if row["doc_ids"] is None:
            result_rows.append(row)
            continue
        results = results or _order_results_by_slot(result_rows)
        columns = job.combine(
            [restore_compacted(array) for array in row["uses"]], results
        )
        yield pa.record_batch(
            {"doc_id": pa.array(row["doc_ids"], pa.int64()), **columns}
        )


def _order_results_by_slot(result_rows: list[dict]) -> Lists:
    def concat_int32(arrays: Iterable[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int32), *arrays], dtype=np.int32)

    slots = concat_int32(
        restore_compacted(row["slots"]).cumsum() for row in result_rows
    )
    values = concat_int32(restore_compacted(row["values"]) for row in result_rows)
    lengths = concat_int32(restore_compacted(row["lengths"]) for row in result_rows)
    return Lists(values, lengths).take(np.argsort(slots))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield row.as_py()
