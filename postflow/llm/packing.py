"""Harmonic packing (Lee and Lee, 1985) of tokenised documents into training sequences.

A piece of class ``k`` is longer than ``capacity / (k + 1)`` and at most ``capacity / k`` long, and
a sequence of that class takes exactly ``k`` pieces. That needs no sorting and no knowledge of other
pieces, so every task tokenises and packs its own documents, and nothing is shuffled.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, rpad
from tokenizers import Tokenizer

from postflow.llm.arrays import Lists, lengths_to_offsets, iter_text_blocks
from postflow.llm.chunks import (
    iter_string_batches,
    dictionary_encode_chunks,
    is_word_start,
)
from postflow.llm.corpus import select_texts
from postflow.llm.workers import map_blocks

# Within a block, equal words are tokenised once.
BLOCK_BYTES = 40 << 20

ID_BYTES = 4

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "size_class": pa.int64(),
    }
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class Bin(NamedTuple):
    size_class: int | None
    pieces: list[Piece]


def pack_documents(
    documents: DataFrame,
    tokenizer: str | Path,
    capacity: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.05,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` ids.

    A document's ids are those of ``tokenizer``, a byte-level JSON file of the tokenizers library,
    followed by ``end_id``. A piece is ``length`` of its ``doc_tokens`` ids from ``start`` on. It
    has them in ``ids`` as little-endian 32-bit integers, and lies at ``offset`` of ``sequence_id``.

    A document is cut only where its class would leave more than the share ``max_padding`` of a
    sequence empty; 1 keeps every document whole that fits. The sequences that are still open at
    the end of a task are merged first-fit, and have a null ``size_class``.

    Every input row is a document, also if its id is null or repeated. A null or empty text is the
    end id alone. A long text fills several sequences.
    Other columns are ignored, and an empty table gives no rows.
    """
    packer = _Packer(
        Path(tokenizer).read_text(encoding="utf-8"), capacity, end_id, max_padding
    )
    return map_blocks(select_texts(documents), packer.pack, _PIECE_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Each ``sequence_id`` with its ``n_tokens``, the ``offsets`` of its pieces and its ``ids``.

    The ids are padded to ``capacity``, unless their number is a power of two.
    """
    in_order = expr("sort_array(collect_list(struct(offset, ids))) AS parts")
    content = expr("aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))")
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    width = expr(f"int(if(bit_count(n_tokens) = 1, n_tokens, {capacity}))")
    return (
        pieces.groupBy("sequence_id")
        .agg(expr("sum(length) AS n_tokens"), in_order)
        .withColumn("offsets", col("parts.offset"))
        .withColumn("ids", rpad(content, ID_BYTES * width, padding))
        .drop("parts")
    )


def iter_piece_lengths(length: int, capacity: int, max_padding: float) -> Iterator[int]:
    """Cut off the largest piece that fills its class exactly, until the rest fits well enough."""
    while length:
        size_class = capacity // length
        if size_class and (
            size_class * length >= (1 - max_padding) * capacity
            or length == capacity // size_class
        ):
            piece = length
        else:
            piece = capacity // (size_class + 1)
        yield piece
        length -= piece


class HarmonicBins:
    """One open bin per class."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: dict[int, list[Piece]] = {}

    def fill(self, pieces: Iterable[Piece]) -> Iterator[Bin]:
        """Add pieces, and give up each bin as it becomes full."""
        for piece in pieces:
            size_class = self._capacity // piece.length
            self._open.setdefault(size_class, []).append(piece)
            if len(self._open[size_class]) == size_class:
                yield Bin(size_class, self._open.pop(size_class))

    def remainder(self) -> Iterator[Bin]:
        """The pieces of the open bins, in as few mixed bins as first-fit decreasing finds."""
        waiting = sorted(chain(*self._open.values()), key=lambda piece: -piece.length)
        while waiting:
            room, taken, passed = self._capacity, [], []
            for piece in waiting:
                if piece.length <= room:
                    taken.append(piece)
                    room -= piece.length
                else:
                    passed.append(piece)
            yield Bin(None, taken)
            waiting = passed


@dataclass(frozen=True)
class _Packer:
    tokenizer_definition: str
    capacity: int
    end_id: int
    max_padding: float

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, encoder = HarmonicBins(self.capacity), None
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for slices in iter_text_blocks(batches, BLOCK_BYTES):
            encoder = encoder or _ChunkEncoder(self.tokenizer_definition)
            chunks, chunked_texts = dictionary_encode_chunks(
                [rows["text"] for rows in slices]
            )
            chunk_ids = encoder.encode(chunks)
            for rows, chunked in zip(slices, chunked_texts):
                pieces = self._pieces(rows["doc_id"], chunked.expand(chunk_ids))
                yield from _placed(bins.fill(pieces), sequence_ids)
        yield from _placed(bins.remainder(), sequence_ids)

    def _pieces(self, doc_ids: pa.Array, encoded: Lists) -> Iterator[Piece]:
        for doc_id, content in zip(
            doc_ids.to_pylist(), encoded.to_binary().to_pylist()
        ):
            ids = content + self.end_id.to_bytes(ID_BYTES, "little")
            start, total = 0, len(ids) // ID_BYTES
            for length in iter_piece_lengths(total, self.capacity, self.max_padding):
                own = ids[ID_BYTES * start : ID_BYTES * (start + length)]
                yield Piece(doc_id, start, length, total, own)
                start += length


def _placed(
    bins: Iterable[Bin], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    rows = []
    for (size_class, pieces), sequence_id in zip(bins, sequence_ids):
        offset = 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset, size_class))
            offset += piece.length
    if rows:
        yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)


class _ChunkEncoder:
    """Encodes many chunks per call of the library, and parts their ids again by byte length."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, chunks: pa.Array) -> Lists:
        parts = map(self._encode_all, iter_string_batches(chunks))
        ids = np.concatenate([np.zeros(0, np.uint32), *parts])
        token_edges = lengths_to_offsets(self._token_bytes[ids])
        chunk_edges = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
        if token_edges[-1] != chunk_edges[-1]:
            raise ValueError(
                "packing needs a byte-level tokenizer that leaves the text unchanged"
            )
        return Lists(ids, np.diff(np.searchsorted(token_edges, chunk_edges)))

    def _encode_all(self, chunks: list[str]) -> np.ndarray:
        starts = [
            place
            for place, chunk in enumerate(chunks)
            if not (place and is_word_start(chunk))
        ]
        runs = [
            "".join(chunks[start:stop])
            for start, stop in zip(starts, [*starts[1:], None])
        ]
        encoded = self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(run.ids for run in encoded), np.uint32)
