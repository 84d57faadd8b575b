"""Byte-level BPE: encode each distinct word of a corpus once, and decode with a lookup join."""

import base64
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, length, lit, when

from postflow.llm.arrays import Lists, iter_bounded_slices
from postflow.llm.words import map_distinct_words

# Pre-tokenizer pattern for byte-level vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern's character classes that vary by Unicode version, each mapped to a stable member.
_CLASS_EXAMPLES = {r"\p{L}": "x", r"\p{N}": "0", r"[^\s\p{L}\p{N}]": "#"}

# The token lookup table is broadcast, so its size is capped.
MAX_VOCABULARY_BYTES = 16 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a map of token bytes to rank, which is also the token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return each document's ``doc_id`` and its token ``ids``, packed as little-endian uint32.

    Texts are exploded into the matches of ``pattern`` with their positions. Each distinct match in
    the corpus is BPE-encoded once, and its ids are joined back and ordered by position. No match
    may span a chunk boundary defined by :mod:`postflow.llm.chunks`. There are no special tokens.

    Every input row produces one output row, even if its id is null or duplicated. Null text is
    treated as empty and has no ids. Long texts are not truncated.
    Other columns are ignored, and empty input produces no rows.
    """
    return map_distinct_words(documents, _TokenIdJob(dict(ranks), pattern))


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any column of that name.

    Each task joins its ids to a local copy of the vocabulary, one batch at a time, so tokens are
    never exploded into rows or shuffled. Null or empty ids decode to empty bytes. A value with an
    unknown id, or whose length is not a multiple of four bytes, decodes to null.
    """
    vocabulary = pa.table(
        {"id": pa.array(ranks.values(), pa.uint32()), "token": list(ranks)}
    )
    if vocabulary.nbytes > MAX_VOCABULARY_BYTES:
        raise ValueError("the vocabulary is too large to broadcast")

    @arrow_udf("binary")
    def join_token_bytes(column: pa.Array) -> pa.Array:
        parts = []
        for row_slice in iter_bounded_slices(column):
            ids = Lists.of_binary(column[row_slice])
            indices = pc.index_in(ids.values, vocabulary["id"])
            tokens = Lists(
                vocabulary["token"].take(indices).combine_chunks(), ids.lengths
            )
            parts.append(pc.binary_join(tokens.to_arrow(), b""))
        return pa.chunked_array(parts, pa.binary()).combine_chunks()

    ids = expr("coalesce(ids, X'')")
    has_valid_length = length(ids) % 4 == 0
    decoded = join_token_bytes(when(has_valid_length, ids).otherwise(lit(b"")))
    return encoded_df.withColumn("decoded", when(has_valid_length, decoded))


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _stand_ins() -> dict[int, str]:
    """Map each character that tiktoken and regex classify differently to one in tiktoken's class.

    The libraries may use different Unicode versions, and tiktoken does not expose its own splits.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    substitutions = {}
    for char_class, example in _CLASS_EXAMPLES.items():
        others = regex.sub(f"{char_class}+", "", all_chars)
        mismatched = bytes(
            _build_encoding(char_class, byte_ranks).encode_ordinary(others)
        ).decode()
        substitutions |= dict.fromkeys(map(ord, mismatched), example)
    return substitutions


class _TokenIdJob:
    columns = "ids binary"

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins()

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """BPE encoder that treats its entire input as a single word."""
        return _build_encoding("(?s).+", self._ranks)

    def split(self, chunk: str) -> list[str]:
        normalised = chunk if chunk.isascii() else chunk.translate(self._stand_ins)
        if normalised == chunk:
            return self._pattern.findall(chunk)
        return [
            chunk[slice(*match.span())] for match in self._pattern.finditer(normalised)
        ]

    def describe(self, words: Lists, source: pa.Array) -> list[np.ndarray]:
        return [words.values, words.lengths]

    def work_out(self, word: str) -> list[int]:
        return self._merger.encode_ordinary(word)

    def combine(self, occurrences: Sequence[np.ndarray], word_token_ids: Lists) -> dict:
        return {"ids": Lists(*occurrences).expand(word_token_ids).to_binary()}
