"""Suffix array construction and maximal repeat detection for integer sequences."""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with its predecessor.

    Symbols must be non-negative. Prefix doubling re-sorts only the suffixes that are still tied, which in prose are
    few after two passes. LCP lengths are then computed by binary lifting over the ranks from each pass.
    """
    terminated = np.append(symbols, -1)
    suffixes = np.argsort(terminated)
    positions = np.arange(len(terminated))
    keys = terminated[suffixes]
    rank = np.empty(len(terminated), np.int64)
    ranks_by_level = []
    while len(positions):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes[positions]] = np.maximum.accumulate(positions * is_group_start)
        positions = positions[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffixes[positions]
        keys = rank[tied] * len(terminated) + rank[tied + 2 ** len(ranks_by_level)]
        ranks_by_level.append(rank.astype(np.int32))
        sort_order = np.argsort(keys)
        suffixes[positions], keys = tied[sort_order], keys[sort_order]

    match_indices = np.flatnonzero(np.diff(terminated[suffixes]) == 0)
    left = suffixes[match_indices]
    right = suffixes[match_indices + 1]
    for level in reversed(range(len(ranks_by_level) - 1)):
        step = (ranks_by_level[level][left] == ranks_by_level[level][right]) * 2**level
        left, right = left + step, right + step
    lcp = np.zeros(len(symbols), np.int64)
    lcp[match_indices] = left - suffixes[match_indices]
    return suffixes[1:], lcp


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets, both ascending, of repeats that are not contained in a longer repeat.

    The deepest LCP interval around a suffix gives the longest repeat that starts there. It is maximal unless the
    repeat that starts one symbol earlier extends as far.
    """
    suffixes, lcp = build_suffix_array(symbols)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffixes] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, starts + repeat_lengths[starts]
