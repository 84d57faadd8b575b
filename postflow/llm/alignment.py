"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def find_lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    indices = [i for i, item in enumerate(left) if item in common]
    left_items = [left[i] for i in indices]
    right_items = [item for item in right if item in common]
    if left_items == right_items:
        return indices
    return [
        indices[i]
        for i in sorted(_align(np.array(left_items), np.array(right_items), 0))
    ]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    yield from range(offset, offset + prefix_len)
    left = left[prefix_len:]
    right = right[prefix_len:]
    offset = offset + prefix_len
    suffix_len = _common_prefix_length(left[::-1], right[::-1])
    yield from range(offset + len(left) - suffix_len, offset + len(left))
    left = left[: len(left) - suffix_len]
    right = right[: len(right) - suffix_len]
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        forward_lengths = _lcs_lengths(left[:mid], right)
        backward_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int(np.argmax(forward_lengths + backward_lengths))
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == item)), out=row[1:]
        )
    return row
