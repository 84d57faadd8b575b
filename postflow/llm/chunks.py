"""Split texts at boundaries shared by all common pre-tokenizers, and deduplicate the chunks.

There are two such boundaries: before a space that starts a word, and between an ASCII letter and a
full stop or comma. A chunk therefore tokenises identically in any context, so the much slower
pre-tokenizer only needs to process each distinct chunk once.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from postflow.llm.arrays import Lists, iter_bounded_slices

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_WORD_START = np.array(
    [bytes([byte]).isalnum() or byte > 127 for byte in range(256)]
)
_IS_WORD_START[_UNICODE_SPACE_LEAD_BYTES] = False


def dictionary_encode_chunks(
    slices: Sequence[pa.Array],
) -> tuple[pa.Array, list[Lists]]:
    """Return the distinct chunks across the text arrays, and each text as chunk indices."""
    chunks, counts = zip(*map(_split_into_chunks, slices))
    encoded = pa.chunked_array(chunks).dictionary_encode()
    indices = pa.chunked_array([part.indices for part in encoded.chunks], pa.int32())
    encoded_texts, start = [], 0
    for part, lengths in zip(chunks, counts):
        encoded_texts.append(Lists(indices.slice(start, len(part)).to_numpy(), lengths))
        start += len(part)
    return (
        encoded.chunk(0).dictionary if start else pa.array([], pa.string())
    ), encoded_texts


def iter_string_batches(chunks: pa.Array) -> Iterator[list[str]]:
    """Yield the chunks as size-bounded batches of Python strings."""
    for batch_slice in iter_bounded_slices(chunks):
        # Several times faster than converting them one by one.
        yield chunks[batch_slice].to_numpy(zero_copy_only=False).tolist()


def is_word_start(chunk: str) -> bool:
    """Return whether a pre-tokenizer splits before this chunk regardless of the preceding text."""
    return chunk[0] == " " and chunk[1:2].isalnum()


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks as a zero-copy view, along with the chunk count per text."""
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_IS_WORD_START[data[spaces + 1]] & ~is_boundary[spaces + 1]]] = (
        True
    )
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)
    return chunks, np.diff(np.searchsorted(boundaries, offsets))
