"""Longest common subsequence (LCS) in linear space."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(
    source: Sequence[int], target: Sequence[int]
) -> list[int]:
    """Return the ascending positions in ``source`` of a longest common subsequence with ``target``."""
    common = set(source).intersection(target)
    positions = [position for position, item in enumerate(source) if item in common]
    aligned = _align_hirschberg(
        [source[position] for position in positions],
        [item for item in target if item in common],
    )
    return [positions[index] for index in aligned]


def _align_hirschberg(source: list[int], target: list[int]) -> list[int]:
    """Return the LCS positions in ``source`` using Hirschberg's algorithm.

    The common prefix and suffix are matched first, which resolves most page pairs.
    """
    if source == target:
        return list(range(len(source)))
    min_len = min(len(source), len(target))
    prefix_len = next((n for n in range(min_len) if source[n] != target[n]), min_len)
    suffix_len = next(
        (n for n in range(min_len - prefix_len) if source[-1 - n] != target[-1 - n]),
        min_len - prefix_len,
    )
    left = source[prefix_len : len(source) - suffix_len]
    right = target[prefix_len : len(target) - suffix_len]
    if not left or not right:
        middle = []
    elif len(left) == 1:
        middle = [0] if left[0] in right else []
    else:
        mid = len(left) // 2
        split = int(
            np.argmax(
                _compute_lcs_lengths(left[:mid], right)
                + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        middle = _align_hirschberg(left[:mid], right[:split]) + [
            mid + n for n in _align_hirschberg(left[mid:], right[split:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + n for n in middle),
        *range(len(source) - suffix_len, len(source)),
    ]


def _compute_lcs_lengths(source: list[int], target: list[int]) -> np.ndarray:
    """Return the LCS length of ``source`` with each prefix of ``target``."""
    target_items = np.array(target)
    lengths = np.zeros(len(target) + 1, np.int32)
    for item in source:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (target_items == item))
        )
    return lengths
