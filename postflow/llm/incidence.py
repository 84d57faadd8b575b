"""Build a sparse document-shingle incidence matrix, pruned for computing pairwise overlaps.

The matrix is partitioned into row blocks (documents) and column blocks (shingle hash ranges), then
shuffled once by column block. Columns with a single entry cannot contribute to an overlap and are
dropped. Identical columns are merged into one weighted column, so a passage shared by many
documents becomes a single column. The remaining entries are shuffled back to their row blocks.

Each row block emits one entry per column, referencing the set of rows that contain it. Even a
shingle found in a third of all documents is therefore shuffled only once per row block.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from postflow.llm.arrays import Lists, lengths_to_offsets, find_runs, iter_text_blocks
from postflow.llm.corpus import select_hashed_texts, estimate_partition_count
from postflow.llm.workers import map_blocks, release_memory

# Bytes of input text per block.
ROW_BLOCK_BYTES = 12 << 20
COLUMN_BLOCK_BYTES = 6 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
# A row block's document metadata and indexed row sets, passed through the column shuffle unchanged.
_LAYOUT_TYPE = pa.struct(
    {
        "doc_id": _LONGS,
        "text_hash": _LONGS,
        "n_shingles": _LONGS,
        "node": _LONGS,
        "row_sets": pa.list_(_INTS),
    }
)
# The entries at the intersection of one row block and one column block.
_BLOCK_SCHEMA = pa.schema(
    {
        "row_block": pa.int64(),
        "column_block": pa.int32(),
        "column": _LONGS,
        "row_set": _INTS,
        "height": _INTS,
        "weight": _LONGS,
        "layout": _LAYOUT_TYPE,
    }
)
_ROW_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, node long, columns array<long>, "
    "weights array<long>, n_leading long, n_opening long, commonness double"
)


def build_incidence_matrix(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``n_shingles`` and sparse matrix row.

    A document that shares too few shingles to reach ``percent`` similarity with any other has a
    null ``node`` and no entries. Otherwise ``node`` is a hash of its shingle set, and ``columns``
    and ``weights`` hold its entries, rarest first. For prefix filtering, the first column shared by
    two similar documents is within the first ``n_leading`` of both and the first ``n_opening`` of
    the smaller. ``commonness`` is the mean log document frequency of the document's shingles.
    """
    column_blocks = estimate_partition_count(documents, COLUMN_BLOCK_BYTES)
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    n_partitions = min(
        column_blocks,
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Sort so that a retried task builds the same blocks regardless of input order.
    sorted_texts = select_hashed_texts(documents).sortWithinPartitions(
        "text_hash", "doc_id"
    )
    return (
        map_blocks(
            sorted_texts,
            partial(_split_into_blocks, width, column_blocks),
            _BLOCK_SCHEMA,
        )
        # Blocks are equally sized, so round-robin balances them better than hash partitioning.
        .repartitionById(n_partitions, "column_block")
        .groupBy("column_block")
        .applyInArrow(_merge_columns, schema)
        .groupBy("row_block")
        .applyInArrow(lambda block: _assemble_rows(block, percent), _ROW_SCHEMA)
    )


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted 64-bit hashes of the distinct ``width``-word shingles.

    A text with fewer than ``width`` words is hashed as a single shingle.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(width, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    hashes.sort()
    return hashes[find_runs(hashes)[0]]


def _split_into_blocks(
    width: int, column_blocks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, slices in enumerate(
        iter_text_blocks(batches, ROW_BLOCK_BYTES), first_block_id
    ):
        yield from _build_row_block(
            block_id, pa.concat_batches(slices), width, column_blocks
        )


def _build_row_block(
    block_id: int, rows: pa.RecordBatch, width: int, column_blocks: int
) -> Iterator[pa.RecordBatch]:
    sizes, nodes, columns, postings = _build_inverted_index(rows["text"], width)
    row_sets, row_set_ids = _deduplicate_row_sets(postings)
    layout = [rows["doc_id"], rows["text_hash"], sizes, nodes, row_sets.to_arrow()]
    layout_row = [pa.ListArray.from_arrays([0, len(field)], field) for field in layout]
    yield _build_block_batch(
        row_block=[block_id],
        column_block=_mix_hash(np.array([block_id])) % column_blocks,
        layout=pa.StructArray.from_arrays(layout_row, type=_LAYOUT_TYPE),
    )
    column_block_ids = ((columns >> 32) * np.uint64(column_blocks) >> 32).view(np.int64)
    starts, lengths = find_runs(column_block_ids)
    yield _build_block_batch(
        row_block=np.full(len(starts), block_id),
        column_block=column_block_ids[starts],
        column=Lists(columns.view(np.int64), lengths).to_arrow(),
        row_set=Lists(row_set_ids, lengths).to_arrow(),
        height=Lists(postings.lengths, lengths).to_arrow(),
    )


def _build_inverted_index(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, Lists]:
    """Return each shingle set's size and hash, the sorted shingles, and their posting lists."""
    shingle_sets = [
        hash_shingles(text.as_py(), width) for text in texts.cast(pa.binary())
    ]
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    nodes = np.fromiter(map(xxh3_64_intdigest, shingle_sets), np.uint64).view(np.int64)
    shingles = np.concatenate(shingle_sets)
    shingle_sets.clear()
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[np.argsort(shingles)]
    shingles.sort()
    starts, doc_freqs = find_runs(shingles)
    return sizes, nodes, shingles[starts], Lists(rows, doc_freqs)


def _deduplicate_row_sets(postings: Lists) -> tuple[Lists, np.ndarray]:
    """Return the distinct row sets and each column's set id. The singleton ``{n}`` has id ``n``."""
    singletons = np.arange(postings.values.max(initial=0) + 1, dtype=np.int32)
    row_set_ids = postings.values[postings.offsets[:-1]]
    shared_columns = np.flatnonzero(postings.lengths > 1)
    shared_postings = postings.take(shared_columns)
    signatures = Lists(
        _mix_hash(shared_postings.values), shared_postings.lengths
    ).sums()
    _, first_indices, inverse = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    row_set_ids[shared_columns] = len(singletons) + inverse
    distinct = shared_postings.take(first_indices)
    lengths = np.concatenate([np.ones_like(singletons), distinct.lengths])
    return Lists(np.concatenate([singletons, distinct.values]), lengths), row_set_ids


def _merge_columns(block: pa.Table) -> pa.Table:
    """Merge identical shared columns, keyed by a hash of their rows and weighted by count."""
    is_layout = block["layout"].is_valid()
    layouts = block.filter(is_layout)
    block = block.filter(pc.invert(is_layout))
    shingles = Lists.of(block["column"])
    order = np.argsort(shingles.values)
    _, run_lengths = find_runs(shingles.values[order])
    doc_freqs = Lists(Lists.of(block["height"]).values[order], run_lengths).sums()
    is_shared = doc_freqs > 1
    order = order[np.repeat(is_shared, run_lengths)]
    run_lengths = run_lengths[is_shared]

    row_blocks = np.repeat(block["row_block"].to_numpy(), shingles.lengths)[order]
    row_set_ids = Lists.of(block["row_set"]).values[order]
    column_ids = Lists(
        _mix_hash(_mix_hash(row_blocks) + row_set_ids), run_lengths
    ).sums()
    entries = {
        "row_block": row_blocks,
        "column": np.repeat(column_ids, run_lengths),
        "row_set": row_set_ids,
        # Document frequencies are only used for ordering, so clipping them to int32 is safe.
        "height": np.repeat(
            doc_freqs[is_shared].clip(max=np.iinfo(np.int32).max), run_lengths
        ),
    }
    merged = _sum_weights(entries, np.ones(len(order), np.int64))
    starts, lengths = find_runs(row_blocks := merged.pop("row_block"))
    lists = {name: Lists(values, lengths).to_arrow() for name, values in merged.items()}
    merged_blocks = pa.table(_build_block_batch(row_block=row_blocks[starts], **lists))
    return pa.concat_tables([layouts.cast(_BLOCK_SCHEMA), merged_blocks])


def _assemble_rows(block: pa.Table, percent: int) -> pa.Table:
    # The column-block stage has finished, so its memory can be released.
    release_memory()
    layout = {
        name: field.values for name, field in block["layout"].drop_null()[0].items()
    }
    sizes = layout["n_shingles"].to_numpy()
    keys = {
        name: pc.list_flatten(block[name]) for name in ("height", "column", "row_set")
    }
    merged = _sum_weights(keys, pc.list_flatten(block["weight"]))

    postings = Lists.of(layout["row_sets"]).take(merged["row_set"])
    rows, entries = postings.values, postings.owners()
    shared_counts = np.bincount(rows, merged["weight"][entries], len(sizes))
    is_candidate = (100 * shared_counts >= percent * sizes) & (sizes > 0)
    order = np.flatnonzero(is_candidate[rows])
    order = order[np.argsort(rows[order], kind="stable")]
    rows, entries = rows[order], entries[order]

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(sizes))

    weights = Lists(merged["weight"][entries], np.bincount(rows, minlength=len(sizes)))
    cumulative_weights = lengths_to_offsets(weights.values)
    # Upper bound on the overlap of two rows whose first shared column is this one.
    max_overlap = (
        cumulative_weights[weights.offsets[1:]][rows] - cumulative_weights[:-1]
    )
    in_long_prefix = 100 * max_overlap >= percent * sizes[rows]
    in_short_prefix = (100 + percent) * max_overlap >= 2 * percent * sizes[rows]
    log_freq_sums = sum_by_row(weights.values * np.log(merged["height"][entries]))
    return pa.table(
        {
            "doc_id": layout["doc_id"],
            "text_hash": layout["text_hash"],
            "n_shingles": sizes,
            "node": pa.array(layout["node"].to_numpy(), mask=~is_candidate),
            "columns": Lists(merged["column"][entries], weights.lengths).to_arrow(),
            "weights": weights.to_arrow(),
            "n_leading": sum_by_row(in_long_prefix).astype(np.int64),
            "n_opening": sum_by_row(in_short_prefix).astype(np.int64),
            "commonness": log_freq_sums / np.maximum(sizes, 1),
        }
    )


def _sum_weights(
    keys: dict, weights: np.ndarray | pa.ChunkedArray
) -> dict[str, np.ndarray]:
    """Group by ``keys``, sum the weights into ``weight``, and sort by the first two keys."""
    grouped = pa.table({**keys, "weight": weights}).group_by(
        list(keys), use_threads=False
    )
    summed = grouped.aggregate([("weight", "sum")]).rename_columns(
        {"weight_sum": "weight"}
    )
    ordered = summed.sort_by([(name, "ascending") for name in list(keys)[:2]])
    return {name: ordered[name].to_numpy() for name in ordered.column_names}


def _mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash so that sums over different sets are unlikely to collide."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for _ in range(3):
        mixed = (mixed ^ mixed >> 31) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 31).view(np.int64)


def _build_block_batch(**columns) -> pa.RecordBatch:
    """Build a record batch with ``_BLOCK_SCHEMA``, filling omitted columns with nulls."""
    n_rows = len(columns["row_block"])
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in _BLOCK_SCHEMA
    ]
    return pa.record_batch(arrays, _BLOCK_SCHEMA)
