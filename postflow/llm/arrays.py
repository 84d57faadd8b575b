"""Array helpers used within tasks: size-bounded slices, ragged arrays and integer compression."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 2 << 20

# Per-row memory overhead in a task, excluding the text itself.
ROW_BYTES = 256


def iter_bounded_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    ends = lengths_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group rows into blocks of about ``target_bytes`` of ``text``, each a list of small slices."""
    block, block_bytes = [], 0
    for batch in batches:
        for row_slice in iter_bounded_slices(
            batch["text"], min(target_bytes, SLICE_BYTES)
        ):
            block.append(batch[row_slice])
            block_bytes += block[-1].nbytes + ROW_BYTES * block[-1].num_rows
            if block_bytes >= target_bytes:
                yield block
                block, block_bytes = [], 0
    if block:
        yield block


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return offsets[:-1], np.diff(offsets)


@dataclass(frozen=True)
class Lists:
    """A ragged array, stored as flat values and per-list lengths."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Lists":
        return cls(
            pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()
        )

    @classmethod
    def of_binary(cls, column: pa.Array) -> "Lists":
        """Deserialise a column produced by :meth:`to_binary`."""
        values = np.frombuffer(b"".join(column.to_pylist()), "<u4")
        return cls(values, pc.binary_length(column).to_numpy() // 4)

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def take(self, indices: np.ndarray) -> "Lists":
        lengths = self.lengths[indices]
        value_indices = np.repeat(
            self.offsets[indices] - lengths_to_offsets(lengths)[:-1], lengths
        )
        value_indices += np.arange(len(value_indices))
        return Lists(self.values[value_indices], lengths)

    def expand(self, lookup: "Lists") -> "Lists":
        """Replace each value with the elements of the list at that index in ``lookup``."""
        expanded = lookup.take(self.values)
        return Lists(expanded.values, np.diff(expanded.offsets[self.offsets]))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialise each list as little-endian unsigned 32-bit integers."""
        offsets = pa.array(4 * self.offsets, pa.int32()).buffers()[1]
        data = pa.py_buffer(self.values.astype("<u4", copy=False))
        return pa.Array.from_buffers(
            pa.binary(), len(self.lengths), [None, offsets, data]
        )


def compact(values: np.ndarray) -> list[bytes]:
    """Encode non-negative integers as varints, with one zstd-compressed layer per 7-bit digit.

    Small values take only a few bits.
    """
    layers = []
    while len(values):
        has_more = values > 127
        digits = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        layers.append(zstandard.compress(digits.tobytes(), 1))
        values = values[np.flatnonzero(has_more)] >> 7
    return layers


def restore_compacted(layers: Sequence[bytes]) -> np.ndarray:
    """Decode the integers encoded by :func:`compact`."""
    values = np.zeros(0, np.int64)
    for layer in reversed(layers):
        digits = np.frombuffer(zstandard.decompress(layer), np.uint8)
        high_bits = values
        values = (digits & 127).astype(np.int64)
        values[np.flatnonzero(digits > 127)] |= high_bits << 7
    return values
