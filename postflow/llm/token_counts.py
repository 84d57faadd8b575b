"""Count tokens without materializing them: subwords per distinct pre-token times its frequency."""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from postflow.llm.arrays import Lists, find_runs
from postflow.llm.words import map_distinct_words


def count_tokens(documents: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    ``tokenizer`` is the path to a JSON file from the tokenizers library. It must split texts into
    words as described in :mod:`postflow.llm.chunks`. Counts match the library's with no special
    tokens added; a special token that appears in a text counts as one token. Each distinct
    pre-token in the corpus is tokenized once, and only its subword count is joined back.

    Every input row produces one output row, even if its id is null or duplicated. Null text is
    treated as empty and has no tokens. Long texts are not truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    return map_distinct_words(
        documents, _TokenCountJob(Path(tokenizer).read_text(encoding="utf-8"))
    )


class _TokenCountJob:
    columns = "n_bytes long, n_tokens long"

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._special = {
            token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _steps(self) -> tuple:
        tokenizer = self._tokenizer
        normalise = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        return normalise, tokenizer.pre_tokenizer.pre_tokenize_str

    def split(self, chunk: str) -> list[str]:
        normalise, pre_tokenize = self._steps
        words = []
        for part in self._around_special.split(chunk):
            if part in self._special:
                words.append(part)
            else:
                words += [word for word, _ in pre_tokenize(normalise(part))]
        return words

    def describe(self, word_slots: Lists, texts: pa.Array) -> list[np.ndarray]:
        """Return the texts' byte lengths and a sparse text-by-slot frequency matrix."""
        num_slots = word_slots.values.max(initial=0) + 1
        flat_indices = np.sort(word_slots.owners() * num_slots + word_slots.values)
        starts, frequencies = find_runs(flat_indices)
        byte_lengths = pc.binary_length(texts).to_numpy()
        return [
            byte_lengths,
            np.array([num_slots]),
            np.diff(flat_indices[starts], prepend=0),
            frequencies,
        ]

    def work_out(self, word: str) -> list[int]:
        return [
            1 if word in self._special else len(self._tokenizer.model.tokenize(word))
        ]

    def combine(self, occurrences: Sequence[np.ndarray], results: Lists) -> dict:
        byte_lengths, num_slots, index_deltas, frequencies = occurrences
        text_indices, slots = np.divmod(index_deltas.cumsum(), num_slots)
        token_counts = Lists(
            frequencies * results.values[slots],
            np.bincount(text_indices, minlength=len(byte_lengths)),
        )
        return {"n_bytes": byte_lengths, "n_tokens": token_counts.sums()}
