"""Suffix mergesort with logarithmic-time comparisons.

Each suffix is a zero-padded matrix row with a polynomial hash for each prefix. Binary search over
the hashes finds the longest common prefix (LCP) of two suffixes, and the next symbol determines
their order. Hashes can collide, so the result is verified symbol by symbol, and the sort is retried
with another base if verification fails. See Karp and Rabin, "Efficient Randomized Pattern-Matching
Algorithms" (1987).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

import numpy as np

_MODULUS = (1 << 31) - 1
_FIRST_BASE = 911_382_323


def symbol_matrix(suffixes: Sequence[bytes]) -> np.ndarray:
    """Encode each suffix as a row of byte values plus one, right-padded with at least one zero."""
    lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
    matrix = np.zeros((len(suffixes), lengths.max(initial=0) + 1), np.uint16)
    symbol_mask = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[symbol_mask] = np.frombuffer(b"".join(suffixes), np.uint8)
    return matrix + symbol_mask


def sort_suffixes(
    matrix: np.ndarray, groups: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the rows within each group. ``groups`` must be in ascending order.

    Returns the sorted row indices and each row's LCP length with the previous row, or -1 at the
    start of a group. Both are exact.
    """
    for base in bases or itertools.count(_FIRST_BASE):
        hashes = _prefix_hashes(matrix, base)
        order = _mergesort(matrix, hashes, groups)
        successors = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        left_rows = order[successors - 1]
        right_rows = order[successors]
        mismatch_cols = _common_extension(hashes, left_rows, right_rows)
        if _is_verified(matrix[left_rows], matrix[right_rows], mismatch_cols):
            lcp = np.full(len(matrix), -1)
            lcp[successors] = np.minimum(
                mismatch_cols, np.count_nonzero(matrix, axis=1)[left_rows]
            )
            return order, lcp
    raise ArithmeticError("hashes collided under every base")


def _prefix_hashes(matrix: np.ndarray, base: int) -> np.ndarray:
    """Return a matrix whose column j holds the hash of each row's first j + 1 symbols."""
    powers = [pow(base, exponent, _MODULUS) for exponent in range(matrix.shape[1])]
    terms = matrix * np.array(powers, np.int64)
    return (np.cumsum(terms, axis=1, out=terms) % _MODULUS).astype(np.int32)


def _common_extension(
    hashes: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the first column where each row pair's hashes differ, or the last column if none."""
    low = np.zeros(len(left_rows), np.int64)
    high = np.full(len(left_rows), hashes.shape[1] - 1)
    for _ in range(hashes.shape[1].bit_length()):
        middle = (low + high) // 2
        is_equal = hashes[left_rows, middle] == hashes[right_rows, middle]
        high = np.where(is_equal, high, middle)
        low = np.where(is_equal, np.minimum(middle + 1, high), low)
    return low


def _mergesort(
    matrix: np.ndarray, hashes: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Mergesort all groups at once, bottom-up. Each row binary-searches its sibling run."""
    indices = np.arange(len(groups))
    group_start = np.searchsorted(groups, groups)
    group_end = np.searchsorted(groups, groups, "right")
    order, width = indices, 1
    while width < (group_end - group_start).max(initial=0):
        run, rank = np.divmod(indices - group_start, width)
        is_right_run = run % 2 == 1
        sibling_start = np.minimum(group_start + (run ^ 1) * width, group_end)
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, group_end)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            rows, middle_rows = order[active], order[middle]
            column = _common_extension(hashes, rows, middle_rows)
            symbol = matrix[rows, column]
            middle_symbol = matrix[middle_rows, column]
            sorts_after = (middle_symbol < symbol) | (
                (middle_symbol == symbol) & is_right_run[active]
            )
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        merged_positions = group_start + (run & ~1) * width + rank + low - sibling_start
        order = order[np.argsort(merged_positions, kind="stable")]
        width = 2 * width
    return order


def _is_verified(
    left: np.ndarray, right: np.ndarray, mismatch_cols: np.ndarray
) -> bool:
    """Check that each row pair is in sorted order and first differs at the hash-derived column."""
    differs = left != right
    differs[:, -1] = True
    idx = np.arange(len(mismatch_cols)), mismatch_cols
    return bool(
        (differs.argmax(axis=1) == mismatch_cols).all()
        and (left[idx] <= right[idx]).all()
    )
